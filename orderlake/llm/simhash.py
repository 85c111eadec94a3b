"""Near-duplicate texts by SimHash fingerprints and pigeonring filtering.

A fingerprint has 64 bits: a bit is 1 if it is set in more than half of the
text's shingle hashes. Two fingerprints are linked if they differ in few bits.
Cut into ``segments`` segments on a ring, a linked pair must have a start from
which every chain of consecutive segments stays within its share of the allowed
differences. The segments whose share is below one bit must therefore be equal: they
form the join key, and the longer chains prune candidates before the full count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import connected_components

BITS = 64
SEED = 42


def text_fingerprint(text: str, words: int) -> int:
    """SimHash of a text's ``words``-word shingles, A-Z lower-cased, as a signed 64-bit integer."""
    import xxhash

    parts = text.encode().lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    ends = np.cumsum(sizes + 1) - 1
    starts = (ends - sizes).tolist()
    ends = ends[min(words, len(parts)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts, ends)), np.uint64, len(ends))
    ones = np.zeros(BITS, np.int64)
    for k in range(0, len(hashes), 65_536):
        block = hashes[k:k + 65_536].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprint(text: Column, words: int) -> Column:
    """SimHash of ``text`` as a bigint. Fewer words than a shingle make one shingle; no words, or null, give 0."""
    @F.pandas_udf("long")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([text_fingerprint(t or "", words) for t in texts], dtype="int64")

    return hashed(text)


def chain_budgets(segments: int, distance: int) -> list[int]:
    """Bits in which a chain of 1, 2, ... ``segments`` segments may differ."""
    return [distance * length // segments for length in range(1, segments + 1)]


def linked_fingerprints(prints: DataFrame, distance: int, segments: int = 5) -> DataFrame:
    """Pairs of distinct fingerprints at most ``distance`` bits apart.

    ``prints`` has one row per fingerprint: ``bits`` and ``rep``, an id of its
    own. Returns (``a``, ``b``), the ids of the pairs. A fingerprint has a bounded
    number of others within ``distance`` bits, so copies never square the result.
    """
    budgets = chain_budgets(segments, distance)
    exact = budgets.count(0)
    if not exact:
        raise ValueError("more segments than allowed differences are needed")
    edges = [BITS * k // segments for k in range(segments + 1)]
    masks = [((1 << b) - (1 << a)) - (1 << 64 if b == BITS else 0) for a, b in zip(edges, edges[1:])]
    ring = lambda start, length: [masks[(start + k) % segments] for k in range(length)]
    keyed = prints.select("rep", "bits", F.posexplode(F.array(*[
        F.col("bits").bitwiseAND(F.lit(sum(ring(s, exact)))) for s in range(segments)])).alias("start", "key"))
    left, right = keyed.alias("x"), keyed.alias("y")
    apart = F.col("x.bits").bitwiseXOR(F.col("y.bits"))
    within = F.lit(False)
    for start in range(segments):
        chain = F.col("x.start") == start
        for length in range(exact + 1, segments + 1):
            mask = sum(ring(start, length))
            chain &= F.bit_count(apart.bitwiseAND(F.lit(mask))) <= budgets[length - 1]
        within |= chain
    return (left.join(right, (F.col("x.start") == F.col("y.start")) & (F.col("x.key") == F.col("y.key"))
                      & (F.col("x.bits") < F.col("y.bits")) & within)
            .select(F.col("x.rep").alias("a"), F.col("y.rep").alias("b")))


def near_duplicates(docs: DataFrame, key: str, text: str, words: int, distance: int) -> DataFrame:
    """Group texts whose SimHash fingerprints differ in at most ``distance`` bits, also by way of others.

    Returns one row per row of ``docs``: ``key``, ``bits`` (the fingerprint as a
    bigint) and ``component`` (the smallest ``key`` of the group). Texts with equal fingerprints
    are one node, however many they are. Null and empty texts share fingerprint 0.
    """
    from ..sources.staging import stage

    prints = stage(docs.select(F.col(key), fingerprint(F.col(text), words).alias("bits")), name="simhash")
    nodes = prints.groupBy("bits").agg(F.min(key).cast("long").alias("rep"))
    groups = connected_components(linked_fingerprints(nodes, distance))
    named = (nodes.join(groups, nodes["rep"] == groups["node"], "left")
             .select("bits", F.coalesce("component", "rep").alias("component")))
    return prints.join(named, "bits").select(key, "bits", "component")


def drop_near_duplicates(docs: DataFrame, key: str, text: str, words: int, distance: int) -> DataFrame:
    """The rows of ``docs`` that have the smallest ``key`` of their group; rows with a null ``key`` stay."""
    groups = near_duplicates(docs.where(F.col(key).isNotNull()), key, text, words, distance)
    copies = groups.where(F.col(key) != F.col("component")).select(F.col(key).alias("_copy")).distinct()
    return docs.join(copies, F.col(key) == F.col("_copy"), "left_anti")

"""A manifest that proves which documents a dataset holds.

Each document is a leaf: the digest of its fields. The leaves of one source, in order of their key, form
a tree in which every ``FAN`` consecutive digests are hashed into one, and the roots of the sources form the
tree above. A document, the digests beside its path and the root suffice to check that the document
belongs to the dataset unchanged.

``BLOCK`` consecutive nodes lie in one row, each of their levels as one string of digests of equal width. Parents and
siblings are substrings of it, so a source of any size is many small rows, and the digests of the
rows are the nodes of the next round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.ranking import SortKey, global_rank
from ..sources.staging import stage

WIDTH = 64  # hexadecimal digits of a digest
FAN = 16
BLOCK = FAN * FAN
NO_PATH = "array<struct<left:string,right:string>>"


def leaf_digest(*fields: Column) -> Column:
    """Digest of a row: each field as its length in bytes, a colon and its value, or ``-`` if it is null."""
    value = lambda f: F.coalesce(F.concat(F.octet_length(f.cast("string")), F.lit(":"), f.cast("string")), F.lit("-"))
    return F.sha2(F.concat(*map(value, fields)), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the digests beside its path."""
    return F.aggregate(path, leaf, lambda node, beside: F.sha2(F.concat(beside["left"], node, beside["right"]), 256))


def siblings(path: Column) -> Column:
    """The digests beside a path as one string, level by level, from left to right."""
    return F.array_join(F.transform(path, lambda beside: F.concat(beside["left"], beside["right"])), "")


def manifest(docs: DataFrame, key: str, source: str, leaf: str, carried: tuple[str, ...] = ()) -> DataFrame:
    """Prove every row of ``docs``, whose digest is in column ``leaf``.

    Returns ``key``, ``leaf``, the ``carried`` columns, ``subroot`` (of the row's source), ``root`` and ``path``, an array of
    (``left``, ``right``): the digests beside the row's node on each level, for :func:`fold`.

    Sources and keys are ordered by value, a null source or key comes first and counts as a value of its own.
    Rows with equal keys are ordered by their digest. An empty table has no rows and no root.
    """
    own = stage(docs.select(F.col(source).alias("source"), F.col(key).alias("key"), F.col(leaf).alias("node"),
                            F.struct(F.col(key).alias("key"), *carried).alias("member")), name="leaves")
    ranked = global_rank(own, [SortKey("source"), SortKey("key"), SortKey("node")], "rank")
    trees = ranked.groupBy("source").agg(F.min("rank").alias("tree"), F.count("*").alias("size"))
    low = _climb(ranked.join(trees, ranked["source"].eqNullSafe(trees["source"])).select(
        "tree", "size", (F.col("rank") - F.col("tree")).alias("place"), "node", "member"))
    subroots = low[-1].select("tree", F.col("top").alias("node"), F.struct("tree", "top").alias("member"))
    count = subroots.count()
    high = _climb(global_rank(subroots, [SortKey("tree")], "rank", total=count).select(
        F.lit(0).alias("tree"), F.lit(count).alias("size"), (F.col("rank") - 1).alias("place"), "node", "member"))
    start = high[-1].select("tree", "block", F.array().cast(NO_PATH).alias("path"), F.struct("top").alias("known"))
    tops = _descend(high, start).select("member.tree", F.lit(0).cast("long").alias("block"), "path",
                                        F.struct(F.col("member.top").alias("subroot"), F.col("known.top").alias("root")).alias("known"))
    return _descend(low, tops).select(F.col("member.key").alias(key), F.col("node").alias(leaf),
                                      *[F.col("member")[c].alias(c) for c in carried], "known.subroot", "known.root", "path")


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """Blocks of the trees' nodes, then blocks of these blocks' digests, until every tree is one block.

    ``nodes``: ``tree``, ``size`` (its number of nodes), ``place`` (from 0), ``node``, ``member`` (anything to keep).
    """
    layers = []
    while True:
        layer = stage(_blocks(nodes), name="levels")
        layers.append(layer)
        if layer.where(F.col("size") > BLOCK).isEmpty():
            return layers
        nodes = layer.select("tree", F.ceil(F.col("size") / BLOCK).alias("size"), F.col("block").alias("place"),
                             F.col("top").alias("node"), F.lit(None).cast("int").alias("member"))


def _blocks(nodes: DataFrame) -> DataFrame:
    grouped = nodes.groupBy("tree", "size", F.floor(F.col("place") / BLOCK).alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("place", "node", "member"))).alias("members"))
    size = F.col("size")
    return (grouped.withColumn("low", F.array_join("members.node", ""))
            .withColumn("high", F.when(size > 1, _parents(F.col("low"))))
            .withColumn("top", F.when(size > FAN, _parents(F.col("high"))).when(size > 1, F.col("high")).otherwise(F.col("low"))))


def _parents(level: Column) -> Column:
    """The level above: the digests of every ``FAN`` nodes."""
    starts = F.sequence(F.lit(1), F.length(level), F.lit(FAN * WIDTH))
    return F.array_join(F.transform(starts, lambda at: F.sha2(F.substring(level, at, F.lit(FAN * WIDTH)), 256)), "")


def _beside(level: str, place: Column) -> Column:
    """What flanks the node at ``place`` among the nodes that are hashed with it."""
    digits = F.col(level).cast("binary")  # a substring of bytes is found without reading all before it
    part = lambda start, nodes: F.substring(digits, start * WIDTH + 1, nodes * WIDTH).cast("string")
    within = place % FAN
    return F.struct(part(place - within, within).alias("left"), part(place + 1, FAN - 1 - within).alias("right"))


def _descend(layers: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The path of every node of the lowest layer; ``tops`` has those of the uppermost blocks (``tree``, ``block``, ``path``, ``known``)."""
    for layer in reversed(layers):
        each = layer.join(tops, ["tree", "block"]).select(
            "tree", "size", "low", "high", "path", "known", F.posexplode("members").alias("at", "each"))
        first, second = _beside("low", F.col("at")), _beside("high", F.floor(F.col("at") / FAN).cast("int"))
        own = (F.when(F.col("size") > FAN, F.array(first, second)).when(F.col("size") > 1, F.array(first))
               .otherwise(F.array().cast(NO_PATH)))
        tops = each.select("tree", F.col("each.place").alias("block"), F.concat(own, "path").alias("path"), "known",
                           "each.node", "each.member")
    return tops

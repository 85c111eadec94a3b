"""Joins to lookup sides whose size has a known bound."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a lookup side may hold and still be broadcast to every executor.
BROADCAST_ROW_LIMIT = 1_000_000

# The same for a side of hashes alone, as each is a 64-bit number.
HASH_LIMIT = 8_000_000


def broadcast_bounded(lookup: DataFrame, row_bound: int, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``lookup`` when its stated row bound is within ``limit``.

    ``row_bound`` is a bound that holds by construction (the days of a
    calendar, the partitions of a range split, one row of a global
    aggregate). Beyond the limit the side is left to the planner, which
    sort-merges or, with adaptive execution, broadcasts from the measured
    size.
    """
    return F.broadcast(lookup) if row_bound <= limit else lookup


def split_by_keys(df: DataFrame, wanted: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """The rows of ``df`` whose ``keys`` are in ``wanted``, and all others, also those with a null key.

    ``wanted`` is stored and holds ``keys`` alone. Its hashes are broadcast, so only rows that share one are moved to be compared.
    """
    value = F.xxhash64(*keys)
    hashes = broadcast_bounded(wanted.select(value.alias("_hash")).distinct().withColumn("_near", F.lit(True)), wanted.count(), HASH_LIMIT)
    marked = df.withColumn("_hash", value).join(hashes, "_hash", "left").select(*df.columns, "_near")
    near = marked.filter("_near").drop("_near")
    far = marked.filter(F.col("_near").isNull()).drop("_near")
    return (near.join(wanted, list(keys), "left_semi").select(*df.columns),
            far.unionByName(near.join(wanted, list(keys), "left_anti").select(*df.columns)))


def attach_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row frame (a global aggregate) to every row."""
    return df.crossJoin(F.broadcast(one_row))

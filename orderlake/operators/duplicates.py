"""Duplicate keys and identical repeated rows, without per-key windows.

Both operators aggregate first (Spark combines map-side, so a key that
holds a large share of the rows costs one partial row per task) and never
send every row of one key to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.staging import stage
from .joins import HASH_LIMIT, broadcast_bounded

# Upper bound on the rows one generated array may hold when a repeat group
# is expanded back to rows; larger groups are expanded chunk by chunk.
REPEAT_CHUNK_ROWS = 65536


def _marked_repeats(df: DataFrame, columns: Sequence[str], mark: str) -> DataFrame:
    """Mark the rows whose hash over ``columns`` occurs again, without moving them.

    No row that is repeated there is missed; one that only shares its hash may be marked too.
    Counting hashes moves a few bytes a row, whatever the columns hold.
    """
    value = F.xxhash64(*columns)
    counted = df.groupBy(value.alias("_hash")).agg(F.count(F.lit(1)).alias("_rows"))
    stored = stage(counted.filter(F.col("_rows") > 1).select("_hash", F.lit(True).alias(mark)), name="repeated-hashes")
    repeated = broadcast_bounded(stored, stored.count(), HASH_LIMIT)
    return (df.withColumn("_hash", value).join(repeated, "_hash", "left").drop("_hash")
            .withColumn(mark, F.coalesce(F.col(mark), F.lit(False))))


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Distinct non-null values of ``key`` that occur on more than one row."""
    return (df.select(key).filter(F.col(key).isNotNull())
            .groupBy(key).agg(F.count(F.lit(1)).alias("_key_rows"))
            .filter(F.col("_key_rows") > 1).select(key))


def flag_duplicate_keys(df: DataFrame, key: str, flag_column: str) -> DataFrame:
    """Mark every row whose non-null ``key`` occurs on another row too.

    No copy survives unflagged. The repeated keys are found among the rows
    whose hashes repeat and stored, so their number is known before
    the join: unless they are very many they are broadcast, and the rows
    themselves are not shuffled.
    """
    keys = df.select(key).filter(F.col(key).isNotNull())
    stored = stage(duplicate_keys(_marked_repeats(keys, [key], "_again").filter("_again"), key), name="duplicate-keys")
    dups = broadcast_bounded(stored.withColumn(flag_column, F.lit(True)), stored.count())
    joined = df.join(dups, on=key, how="left")
    return joined.withColumn(flag_column, F.coalesce(F.col(flag_column), F.lit(False)))


def repeat_groups(df: DataFrame, columns: Sequence[str], size_column: str = "_group_size") -> DataFrame:
    """One row per group of rows equal on ``columns`` (nulls equal), with its size."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).cast("int").alias(size_column))


def repeat_groups_in_place(df: DataFrame, columns: Sequence[str], size_column: str = "_group_size") -> DataFrame:
    """The groups of :func:`repeat_groups`, where only rows that may have a copy are shuffled; all others stay where they are."""
    marked = _marked_repeats(df.select(*columns), columns, "_again")
    single = marked.filter(~F.col("_again")).select(*columns, F.lit(1).alias(size_column))
    return single.unionByName(repeat_groups(marked.filter("_again"), columns, size_column))


def number_repeats(df: DataFrame, columns: Sequence[str], size_column: str,
                   occurrence_column: str) -> DataFrame:
    """Rows equal on ``columns`` get their group size and occurrence numbers 1..size.

    The result holds exactly the input multiset projected on ``columns``.
    Rows of one group are identical there, so which copy carries which
    number does not matter; the rows are regenerated from the group counts.
    """
    return expand_groups(repeat_groups(df, columns, size_column), size_column, occurrence_column)


def expand_groups(groups: DataFrame, size_column: str, occurrence_column: str) -> DataFrame:
    """One row per occurrence 1..size of every group row.

    Groups are expanded in chunks of at most :data:`REPEAT_CHUNK_ROWS`, so
    no generated array grows with the size of a hot group. The chunks of groups
    that have several are dealt out before they become rows, so a hot group is
    expanded by many tasks; all others are expanded where they are.
    """
    chunk = REPEAT_CHUNK_ROWS
    tasks = int(groups.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # a given number is not coalesced
    hot = groups.filter(F.col(size_column) > chunk).withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col(size_column) - 1) / chunk).cast("int"))))
    chunks = groups.filter(F.col(size_column) <= chunk).withColumn("_chunk", F.lit(0)).unionByName(
        hot.repartition(tasks, *groups.columns, "_chunk"))
    start = F.col("_chunk") * chunk + 1
    stop = F.least(F.col(size_column), (F.col("_chunk") + 1) * chunk)
    return (chunks.withColumn(occurrence_column, F.explode(F.sequence(start.cast("int"), stop.cast("int"))))
            .drop("_chunk"))

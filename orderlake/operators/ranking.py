"""Exact global ranks without a single-partition window.

A window with no partition key sends every row to one task. Instead, split
points on the full sort key (value columns, then a unique tie-break
column) are chosen once from a bounded sample and held as literals, so a
row's range follows from its own values and never changes on a retry. Each
range is ranked by a window partitioned by range, and a prefix sum of the
per-range counts (one small row per range, broadcast) turns local ranks
into global ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cmp_to_key

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from .joins import broadcast_bounded

# Sample rows taken per range when choosing split points.
SAMPLE_ROWS_PER_RANGE = 64
SAMPLE_SEED = 17


@dataclass(frozen=True)
class SortKey:
    """A sort column and its direction."""

    column: str
    ascending: bool = True


def _compare(keys: Sequence[SortKey]):
    def cmp(a, b):
        for i, key in enumerate(keys):
            x, y = a[i], b[i]
            if x == y:
                continue
            if x is None or y is None:
                less = x is None  # nulls first when ascending, as in Spark
                result = -1 if less else 1
            else:
                result = -1 if x < y else 1
            return result if key.ascending else -result
        return 0
    return cmp


def _range_of(df: DataFrame, keys: Sequence[SortKey], splits: Sequence[Sequence[object]]) -> Column:
    """The number of split points a row sorts after.

    The split points are one array per key, searched by halving steps, so the
    expression does not grow with their number.
    """
    if not splits:
        return F.lit(0)
    points = [F.array(*[F.lit(split[i]) for split in splits]).cast(ArrayType(df.schema[key.column].dataType))
              for i, key in enumerate(keys)]

    def after(place: Column) -> Column:
        condition = F.lit(False)
        for key, values in reversed(list(zip(keys, points))):
            own, split = F.col(key.column), F.get(values, place - 1)
            more, less = (own, split) if key.ascending else (split, own)  # nulls count as the smallest value
            beyond = F.coalesce(more > less, F.lit(False)) | (more.isNotNull() & less.isNull())
            condition = beyond | (own.eqNullSafe(split) & condition)
        return condition

    steps = F.array(*[F.lit(1 << k) for k in reversed(range(len(splits).bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda found, step: F.when(
        (found + step <= len(splits)) & after(found + step), found + step).otherwise(found))


def choose_splits(df: DataFrame, keys: Sequence[SortKey], ranges: int, total: int) -> list[tuple]:
    """Up to ``ranges - 1`` split points drawn from a sample of bounded size."""
    if ranges <= 1 or total <= 1:
        return []
    wanted = ranges * SAMPLE_ROWS_PER_RANGE
    fraction = min(1.0, 2.0 * wanted / total)
    sample = df.select(*[k.column for k in keys]).sample(False, fraction, seed=SAMPLE_SEED).collect()
    points = sorted((tuple(r) for r in sample), key=cmp_to_key(_compare(keys)))
    if len(points) < 2:
        return []
    step = len(points) / ranges
    splits = []
    for i in range(1, ranges):
        point = points[min(len(points) - 1, int(i * step))]
        if not splits or _compare(keys)(splits[-1], point) < 0:
            splits.append(point)
    return splits


def global_rank(df: DataFrame, keys: Sequence[SortKey], rank_column: str, ranges: int | None = None,
                total: int | None = None, splits: Sequence[Sequence[object]] | None = None,
                stored: DataFrame | None = None) -> DataFrame:
    """Add ``rank_column``: the 1-based position of each row in the strict order ``keys``.

    The last key must make the order strict (a unique column). ``total`` is
    the row count when the caller already knows it; ``splits`` are split
    points chosen beforehand with :func:`choose_splits`. ``stored`` has the
    same rows where they are cheap to read again; the ranges are counted there,
    so ranks added one after another do not repeat the earlier ones for it.
    """
    spark = df.sparkSession
    if ranges is None:
        ranges = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    if splits is None:
        if total is None:
            total = df.count()
        splits = choose_splits(df, keys, ranges, total)
    columns = df.columns
    ranged = df.select("*", _range_of(df, keys, splits).alias("_range"))
    order = [F.col(k.column).asc_nulls_first() if k.ascending else F.col(k.column).desc_nulls_last()
             for k in keys]
    local = ranged.select("*", F.row_number().over(Window.partitionBy("_range").orderBy(*order)).alias("_local"))
    preceding = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    counted = ranged if stored is None else stored.select(_range_of(stored, keys, splits).alias("_range"))
    offsets = counted.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows")).select(
        "_range", F.coalesce(F.sum("_rows").over(preceding), F.lit(0)).alias("_offset"))
    offsets = broadcast_bounded(offsets, len(splits) + 1)
    return local.join(offsets, on="_range", how="inner").select(
        *columns, (F.col("_offset") + F.col("_local")).cast("long").alias(rank_column))


def percent_rank_score(rank: Column, total: Column, buckets: int = 5) -> Column:
    """``least(buckets, floor(buckets * percent_rank) + 1)`` in exact integer arithmetic."""
    score = F.least(F.lit(buckets), F.call_function("div", (rank - 1) * buckets, total - 1) + 1)
    return F.when(total == 1, F.lit(1)).otherwise(score).cast("int")


def ntile_of(rank: Column, total: Column, tiles: int = 5) -> Column:
    """The ``ntile(tiles)`` of a 1-based rank: group sizes differ by at most one, larger first."""
    q = F.call_function("div", total, F.lit(tiles))
    m = total % tiles
    big = m * (q + 1)
    first = F.call_function("div", rank - 1, q + 1) + 1
    rest = m + F.call_function("div", rank - 1 - big, q) + 1
    return F.when(rank <= big, first).otherwise(rest).cast("int")

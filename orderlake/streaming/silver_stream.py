"""Continuous Silver validation of order lines and continuous daily sales.

Each micro-batch does its row work once: arriving lines are typed and
stored, together with the batch's partial count per line id; arriving
options are reduced to partial counts per repeat group. Only the checks
that depend on all rows so far are evaluated when the current result is
read: a line id is duplicated when its summed count exceeds one, and an
option group's size is its summed count. So a line whose id is reused by a
later line turns ``QUARANTINED`` (and leaves the sales totals) as soon as
the later line has arrived, and nothing is dropped for arriving late: there
is no watermark that could discard it.

Every micro-batch overwrites only its own ``batch_id`` folders, so a batch
replayed after a stop replaces itself and no row is lost or doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.duplicates import repeat_groups
from ..operators.joins import broadcast_bounded
from ..plans import gold, silver
from ..sources.staging import stage
from .arrivals import source_stream

LINE_ROWS = "line_rows"
LINE_KEYS = "line_keys"
OPTION_GROUPS = "option_groups"


def _folder(store: str, part: str, batch_id: int | None = None) -> str:
    base = f"{store.rstrip('/')}/{part}"
    return base if batch_id is None else f"{base}/batch_id={batch_id}"


def _start(stream: DataFrame, handle, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def start_line_stream(spark: SparkSession, incoming: str, schema, store: str, checkpoint: str,
                      files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Type arriving order lines and keep partial line-id counts, batch by batch."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        typed = silver.type_order_items(batch)
        typed.write.mode("overwrite").parquet(_folder(store, LINE_ROWS, batch_id))
        (typed.filter(F.col("lineitem_id").isNotNull()).groupBy("lineitem_id")
         .agg(F.count(F.lit(1)).alias("_rows"))
         .write.mode("overwrite").parquet(_folder(store, LINE_KEYS, batch_id)))
    return _start(source_stream(spark, incoming, schema, files_per_batch), handle, checkpoint, available_now)


def start_option_stream(spark: SparkSession, incoming: str, schema, store: str, checkpoint: str,
                        files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Reduce arriving options to partial counts per repeat group, batch by batch."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        groups = repeat_groups(silver.type_order_item_options(batch), silver.OPTION_COLUMNS, "_rows")
        groups.write.mode("overwrite").parquet(_folder(store, OPTION_GROUPS, batch_id))
    return _start(source_stream(spark, incoming, schema, files_per_batch), handle, checkpoint, available_now)


def current_silver_order_items(spark: SparkSession, store: str, dates: DataFrame) -> DataFrame:
    """Silver lines over every line stored so far; ``dates`` is the raw calendar (static)."""
    typed = spark.read.parquet(_folder(store, LINE_ROWS))
    found = stage(spark.read.parquet(_folder(store, LINE_KEYS)).groupBy("lineitem_id")
                  .agg(F.sum("_rows").alias("_rows")).filter(F.col("_rows") > 1)
                  .select("lineitem_id", F.lit(True).alias("_duplicate_lineitem_id")), name="duplicate-keys")
    duplicated = broadcast_bounded(found, found.count())
    flagged = (typed.drop("batch_id").join(duplicated, on="lineitem_id", how="left")
               .withColumn("_duplicate_lineitem_id", F.coalesce("_duplicate_lineitem_id", F.lit(False))))
    return silver.validate_typed_order_items(flagged, silver.silver_date_dim(dates))


def current_silver_order_item_options(spark: SparkSession, store: str, items: DataFrame) -> DataFrame:
    """Silver options over every option stored so far, checked against ``items`` (Silver lines)."""
    groups = (spark.read.parquet(_folder(store, OPTION_GROUPS)).groupBy(*silver.OPTION_COLUMNS)
              .agg(F.sum("_rows").cast("int").alias("_source_repeat_group_size")))
    return silver.validate_option_groups(groups, items)


def current_daily_sales(spark: SparkSession, line_store: str, option_store: str, dates: DataFrame) -> DataFrame:
    """Daily sales over every line and option stored so far."""
    silver_dates = silver.silver_date_dim(dates)
    items = stage(current_silver_order_items(spark, line_store, dates), name="stream-lines")
    options = current_silver_order_item_options(spark, option_store, items)
    return gold.daily_sales(gold.fact_order_line(items, gold.option_summary(options), silver_dates))

"""Source tables of the order workload, read from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

ORDER_ITEMS = "order_items"
ORDER_ITEM_OPTIONS = "order_item_options"
DATE_DIM = "date_dim"
RUN_MANIFESTS = "run_manifests"
LANDED_FILES = "landed_files"
LANDED_EXPORTS = "landed_exports"

# Tables whose late arrivals lie in a table of their own, with the same columns.
LATE_TABLES = {ORDER_ITEMS: "late_order_items", ORDER_ITEM_OPTIONS: "late_order_item_options"}

SOURCE_TABLES = (ORDER_ITEMS, ORDER_ITEM_OPTIONS, DATE_DIM)

# Columns of each source table as documented by the source system, with the
# source type of each column.
DOCUMENTED_COLUMNS: dict[str, list[tuple[str, str]]] = {
    ORDER_ITEMS: [
        ("app_name", "NVARCHAR(100)"), ("restaurant_id", "VARCHAR(50)"),
        ("creation_time_utc", "DATETIME2(3)"), ("order_id", "VARCHAR(50)"),
        ("user_id", "VARCHAR(50)"), ("printed_card_number", "VARCHAR(20)"),
        ("is_loyalty", "BIT"), ("currency", "CHAR(3)"), ("lineitem_id", "VARCHAR(50)"),
        ("item_category", "NVARCHAR(150)"), ("item_name", "NVARCHAR(150)"),
        ("item_price", "DECIMAL(12,2)"), ("item_quantity", "INT"),
    ],
    ORDER_ITEM_OPTIONS: [
        ("order_id", "VARCHAR(50)"), ("lineitem_id", "VARCHAR(50)"),
        ("option_group_name", "NVARCHAR(100)"), ("option_name", "NVARCHAR(150)"),
        ("option_price", "DECIMAL(12,2)"), ("option_quantity", "INT"),
    ],
    DATE_DIM: [
        ("date_key", "DATE"), ("year", "SMALLINT"), ("month", "TINYINT"), ("week", "TINYINT"),
        ("day_of_week", "VARCHAR(10)"), ("is_weekend", "BIT"), ("is_holiday", "BIT"),
        ("holiday_name", "NVARCHAR(100)"),
    ],
}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet") if "://" not in root else f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def read_sources(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The three raw source tables, all columns text as extracted."""
    return {name: read_table(spark, root, name) for name in SOURCE_TABLES}


def read_late(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Order lines and options that arrived after the source tables."""
    return {name: read_table(spark, root, late) for name, late in LATE_TABLES.items()}

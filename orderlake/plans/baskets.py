"""Menu items that customers buy in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.joins import attach_one_row
from ..sources.staging import stage

BLOCK_ITEMS = 64  # items of an order that are paired with as many others at once


def items_bought_together(lines: DataFrame) -> DataFrame:
    """Every pair of different items with a common order: how many orders hold both, and the usual measures of association.

    Orders with the same items are counted once with their number. The items of a large order are split into blocks, and the
    pairs of blocks are dealt out over all tasks, so no order's pairs are made by one of them.
    """
    baskets = stage(lines.groupBy("order_id").agg(F.array_sort(F.collect_set("item_name")).alias("items"))
                    .groupBy("items").agg(F.count("*").alias("orders")), name="baskets")
    held = baskets.select(F.explode("items").alias("item"), "orders").groupBy("item").agg(F.sum("orders").alias("item_orders"))
    blocks = F.sequence(F.lit(0), F.floor((F.size("items") - 1) / BLOCK_ITEMS).cast("int"))
    block = lambda n: F.slice("items", n * BLOCK_ITEMS + 1, F.lit(BLOCK_ITEMS))
    tasks = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    split = (baskets.where(F.size("items") > 1).withColumn("first", F.explode(blocks))
             .withColumn("second", F.explode(F.filter(blocks, lambda n: n >= F.col("first"))))
             .select("orders", block(F.col("first")).alias("first"), block(F.col("second")).alias("second")).repartition(tasks, "first", "second"))
    pairs = (split.select("orders", "second", F.explode("first").alias("item_a")).select("orders", "item_a", F.explode("second").alias("item_b"))
             .where("item_a < item_b").groupBy("item_a", "item_b").agg(F.sum("orders").alias("common_orders")))
    joined = pairs.join(held.toDF("item_a", "item_a_orders"), "item_a").join(held.toDF("item_b", "item_b_orders"), "item_b")
    common, a, b, n = (F.col(c).cast("double") for c in ("common_orders", "item_a_orders", "item_b_orders", "all_orders"))
    return attach_one_row(joined, baskets.agg(F.sum("orders").alias("all_orders"))).select(
        "item_a", "item_b", "common_orders", "item_a_orders", "item_b_orders", (common / n).alias("support"),
        (common / a).alias("confidence_a_to_b"), (common / b).alias("confidence_b_to_a"), (common * n / (a * b)).alias("lift"))


# Equivalent SQL (DuckDB dialect): all lines of an order joined with each other.
ITEMS_BOUGHT_TOGETHER_SQL = """
WITH held AS (SELECT DISTINCT order_id, item_name FROM gold_fact_order_line),
item AS (SELECT item_name, count(*) AS n FROM held GROUP BY item_name), total AS (SELECT count(DISTINCT order_id) AS n FROM held)
SELECT a.item_name AS item_a, b.item_name AS item_b, count(*) AS common_orders, any_value(x.n) AS item_a_orders, any_value(y.n) AS item_b_orders,
       count(*) / any_value(total.n) AS support, count(*) / any_value(x.n) AS confidence_a_to_b, count(*) / any_value(y.n) AS confidence_b_to_a,
       count(*)::DOUBLE * any_value(total.n) / (any_value(x.n)::DOUBLE * any_value(y.n)) AS lift
FROM held a JOIN held b ON a.order_id = b.order_id AND a.item_name < b.item_name
JOIN item x ON x.item_name = a.item_name JOIN item y ON y.item_name = b.item_name, total GROUP BY 1, 2
"""

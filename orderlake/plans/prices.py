"""What menu items really sold for, month by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DISCOUNT_TENTHS = 9  # a line below so many tenths of the usual price is discounted
ROUNDING = 1e-12  # share of a price that dividing may be off by, so that exactly nine tenths are no discount
MONTH_KEYS = ["item_name", "currency", "order_month_start"]


def item_price_history(lines: DataFrame) -> DataFrame:
    """Usual, lowest and highest unit price of each item per currency and month, and what was given away below the usual one.

    The source has no discount field, so a line counts as discounted if its unit price is below 90 percent of the month's median.
    Lines are first counted per price and quantity, so that a best seller leaves few rows to order for its median.
    """
    priced = (lines.groupBy("item_name", "currency", F.trunc("order_date", "month").alias("order_month_start"), "item_revenue", "item_quantity")
              .agg(F.count("*").alias("lines")).withColumn("price", F.col("item_revenue").cast("double") / F.col("item_quantity")))
    month = Window.partitionBy(*MONTH_KEYS)
    ranked = priced.withColumns({"all_lines": F.sum("lines").over(month),
                                 "up_to": F.sum("lines").over(month.orderBy("price").rowsBetween(Window.unboundedPreceding, 0))})
    middle = lambda rank: F.min(F.when(F.col("up_to") >= rank, F.col("price"))).over(month)
    usual = ranked.withColumn("usual", (middle(F.expr("(all_lines + 1) div 2")) + middle(F.expr("all_lines div 2 + 1"))) / 2)
    cut = F.col("usual") * DISCOUNT_TENTHS - F.col("price") * 10 > F.abs("usual") * ROUNDING
    given = (F.col("usual") - F.col("price")) * F.col("item_quantity") * F.col("lines")
    months = usual.groupBy(*MONTH_KEYS).agg(
        F.sum("lines").alias("line_count"), F.sum(F.col("item_quantity") * F.col("lines")).alias("units_sold"),
        F.sum(F.col("item_revenue") * F.col("lines")).cast("decimal(30,2)").alias("item_revenue"),
        F.first("usual").alias("median_unit_price"), F.min("price").alias("minimum_unit_price"), F.max("price").alias("maximum_unit_price"),
        F.sum(F.when(cut, F.col("lines")).otherwise(0)).alias("discounted_line_count"),
        F.sum(F.when(cut, given).otherwise(0.0)).alias("discount_amount"))
    previous = F.lag("median_unit_price").over(Window.partitionBy("item_name", "currency").orderBy("order_month_start"))
    change = 100 * (F.col("median_unit_price") - F.col("previous")) / F.nullif("previous", F.lit(0.0))
    return months.withColumn("previous", previous).withColumn("price_change_percent", change).drop("previous")


# Equivalent SQL (DuckDB dialect): the median over the lines themselves.
ITEM_PRICE_HISTORY_SQL = """
WITH line AS (SELECT item_name, currency, date_trunc('month', order_date)::DATE AS order_month_start, item_revenue, item_quantity,
                     item_revenue::DOUBLE / item_quantity AS price FROM gold_fact_order_line),
usual AS (SELECT item_name, currency, order_month_start, median(price) AS usual FROM line GROUP BY ALL),
judged AS (SELECT line.*, usual, usual * 9 - price * 10 > abs(usual) * 1e-12 AS cut FROM line JOIN usual
           ON line.item_name IS NOT DISTINCT FROM usual.item_name AND line.currency = usual.currency AND line.order_month_start = usual.order_month_start),
months AS (SELECT item_name, currency, order_month_start, count(*) AS line_count, sum(item_quantity)::BIGINT AS units_sold,
                  sum(item_revenue)::DECIMAL(30,2) AS item_revenue, any_value(usual) AS median_unit_price, min(price) AS minimum_unit_price,
                  max(price) AS maximum_unit_price, count(*) FILTER (cut) AS discounted_line_count,
                  coalesce(sum((usual - price) * item_quantity) FILTER (cut), 0) AS discount_amount FROM judged GROUP BY 1, 2, 3)
SELECT *, 100 * (median_unit_price - lag(median_unit_price) OVER w) / nullif(lag(median_unit_price) OVER w, 0) AS price_change_percent
FROM months WINDOW w AS (PARTITION BY item_name, currency ORDER BY order_month_start)
"""

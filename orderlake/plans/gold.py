"""Gold layer: the line and order facts, daily sales, and their reconciliation.

Options are reduced to line grain before they meet the lines, so the line
join never fans out. Every measure stays a decimal; revenue is the price as
given (it already covers the quantity) and is never multiplied.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import CALENDAR_COLUMNS, calendar_attributes
from ..operators.joins import broadcast_bounded
from ..operators.quality import accepted, codes_column
from .silver import CALENDAR_ROW_BOUND, accepted_dates, order_item_flags

MONEY = "decimal(20,2)"

FACT_ORDER_LINE_COLUMNS = [
    "app_name", "restaurant_id", "creation_time_utc", "order_date", "order_id", "user_id",
    "printed_card_number", "is_loyalty", "currency", "lineitem_id", "item_category", "item_name",
    "item_revenue", "item_quantity", "option_revenue", "option_quantity", "option_row_count",
    "repeated_option_occurrence_count", "date_dimension_match", "silver_quality_flag_codes",
    "line_revenue", "has_repeated_options", *CALENDAR_COLUMNS, "is_holiday", "holiday_name",
]

ORDER_HEADER_COLUMNS = [
    "app_name", "restaurant_id", "creation_time_utc", "order_date", "user_id", "is_loyalty", "currency",
    *CALENDAR_COLUMNS, "date_dimension_match", "is_holiday", "holiday_name",
]

FACT_ORDER_COLUMNS = ["order_id", *ORDER_HEADER_COLUMNS, "item_revenue", "option_revenue", "order_revenue",
                      "line_count", "item_quantity", "option_quantity", "option_row_count",
                      "repeated_option_occurrence_count", "has_repeated_options", "has_identified_customer"]

DAILY_SALES_KEYS = ["order_date", *CALENDAR_COLUMNS, "date_dimension_match", "is_holiday", "holiday_name",
                    "restaurant_id", "app_name", "item_category", "is_loyalty", "currency"]

# Header fields an order's lines must agree on, and the conflict column of each.
HEADER_CHECKS = [("app_name", "app_name_conflict"), ("restaurant_id", "restaurant_id_conflict"),
                 ("creation_time_utc", "creation_time_conflict"), ("user_id", "user_id_conflict"),
                 ("is_loyalty", "is_loyalty_conflict"), ("currency", "currency_conflict")]


def option_summary(silver_options: DataFrame) -> DataFrame:
    """Accepted options reduced to one row per (order_id, lineitem_id), dealt out by order.

    Repeats of an option are alike, so only the first is moved and stands for all of them.
    """
    first = accepted(silver_options).filter(F.col("_source_repeat_occurrence_number") == 1)
    size = F.col("_source_repeat_group_size")
    return first.repartition("order_id").groupBy("order_id", "lineitem_id").agg(
        F.sum(F.col("option_price") * size).cast(MONEY).alias("option_revenue"),
        F.sum(F.col("option_quantity").cast("long") * size).cast("long").alias("option_quantity"),
        F.sum(size).alias("option_row_count"),
        F.sum(size - 1).alias("repeated_option_occurrence_count"),
    )


def fact_order_line(silver_items: DataFrame, summary: DataFrame, silver_dates: DataFrame) -> DataFrame:
    """Every accepted line with option totals, line revenue, calendar and holiday.

    Lines and option totals meet dealt out by order, so rolling the result up
    to orders needs no further shuffle.
    """
    lines = accepted(silver_items).repartition("order_id")
    holidays = broadcast_bounded(
        accepted_dates(silver_dates).select(F.col("date_key").alias("order_date"),
                                            F.col("is_holiday").alias("_dim_is_holiday"),
                                            F.col("holiday_name").alias("_dim_holiday_name")),
        CALENDAR_ROW_BOUND)
    joined = (lines.withColumnRenamed("_order_date", "order_date")
              .join(summary.repartition("order_id"), on=["order_id", "lineitem_id"], how="left")
              .join(holidays, on="order_date", how="left"))
    zero_money = F.lit(0).cast(MONEY)
    option_revenue = F.coalesce(F.col("option_revenue").cast(MONEY), zero_money)
    repeats = F.coalesce(F.col("repeated_option_occurrence_count"), F.lit(0)).cast("long")
    out = joined.withColumns({
        "item_revenue": F.col("item_price").cast(MONEY),
        "item_quantity": F.col("item_quantity").cast("long"),
        "option_revenue": option_revenue,
        "option_quantity": F.coalesce(F.col("option_quantity"), F.lit(0)).cast("long"),
        "option_row_count": F.coalesce(F.col("option_row_count"), F.lit(0)).cast("long"),
        "repeated_option_occurrence_count": repeats,
        "date_dimension_match": F.col("_date_dimension_match"),
        "silver_quality_flag_codes": codes_column(order_item_flags()),  # follow from the line, so they are not moved
        "line_revenue": (F.col("item_price").cast(MONEY) + option_revenue).cast(MONEY),
        "has_repeated_options": repeats > 0,
        **calendar_attributes("order_date"),
        "is_holiday": F.coalesce(F.col("_dim_is_holiday"), F.lit(False)),
        "holiday_name": F.col("_dim_holiday_name"),
    })
    return out.select(*FACT_ORDER_LINE_COLUMNS)


def _header_conflict_aggregates() -> list:
    aggs = []
    for column, flag in HEADER_CHECKS:
        aggs.append(F.coalesce(F.min(column) != F.max(column), F.lit(False)).alias(flag))
    aggs.append(((F.count_if(F.col("user_id").isNull()) > 0)
                 & (F.count_if(F.col("user_id").isNotNull()) > 0)).alias("mixed_user_nulls"))
    return aggs


HEADER_FLAGS = [flag for _, flag in HEADER_CHECKS] + ["mixed_user_nulls"]


def _conflicts(grouped: DataFrame) -> DataFrame:
    flags = HEADER_FLAGS
    any_conflict = F.lit(False)
    for flag in flags:
        any_conflict = any_conflict | F.col(flag)
    return grouped.filter(any_conflict).select("order_id", "line_count", *flags)


def order_header_conflicts(lines: DataFrame) -> DataFrame:
    """Orders whose lines disagree on a header field (``min != max`` per field)."""
    grouped = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("line_count"),
                                            *_header_conflict_aggregates())
    return _conflicts(grouped)


def fact_order_with_checks(lines: DataFrame) -> DataFrame:
    """One aggregate per order: the fact columns plus the header conflict flags.

    Building the fact and checking its header in the same aggregate costs a
    single shuffle of the lines.
    """
    return lines.groupBy("order_id").agg(
        *[F.max(c).alias(c) for c in ORDER_HEADER_COLUMNS],
        F.sum("item_revenue").cast(MONEY).alias("item_revenue"),
        F.sum("option_revenue").cast(MONEY).alias("option_revenue"),
        F.sum("line_revenue").cast(MONEY).alias("order_revenue"),
        F.count(F.lit(1)).alias("line_count"),
        F.sum("item_quantity").cast("long").alias("item_quantity"),
        F.sum("option_quantity").cast("long").alias("option_quantity"),
        F.sum("option_row_count").cast("long").alias("option_row_count"),
        F.sum("repeated_option_occurrence_count").cast("long").alias("repeated_option_occurrence_count"),
        F.bool_or("has_repeated_options").alias("has_repeated_options"),
        *_header_conflict_aggregates(),
    ).withColumn("has_identified_customer", F.col("user_id").isNotNull())


def fact_order(lines: DataFrame, headers_checked: bool = False) -> DataFrame:
    """Order lines rolled up to one row per order.

    ``headers_checked``: the lines already passed :func:`order_header_conflicts`
    with no row, so each order has one header. The header fields then join
    the grouping key and the whole roll-up is a hash aggregate. Otherwise the
    headers are checked in the same aggregate, and an order whose lines disagree is an error.
    """
    if not headers_checked:
        checked = fact_order_with_checks(lines)
        conflict = reduce(Column.__or__, [F.coalesce(F.col(c), F.lit(False)) for c in HEADER_FLAGS])
        error = F.raise_error(F.concat(F.lit("the lines of an order disagree on its header: "), F.col("order_id")))
        return (checked.filter(F.when(conflict, error.cast("boolean")).otherwise(True)).select(*FACT_ORDER_COLUMNS))
    # The calendar columns follow from the date, so they are not moved.
    header = [c for c in ORDER_HEADER_COLUMNS if c not in CALENDAR_COLUMNS]
    return lines.groupBy("order_id", *header).agg(
        F.sum("item_revenue").cast(MONEY).alias("item_revenue"),
        F.sum("option_revenue").cast(MONEY).alias("option_revenue"),
        F.sum("line_revenue").cast(MONEY).alias("order_revenue"),
        F.count(F.lit(1)).alias("line_count"),
        F.sum("item_quantity").cast("long").alias("item_quantity"),
        F.sum("option_quantity").cast("long").alias("option_quantity"),
        F.sum("option_row_count").cast("long").alias("option_row_count"),
        F.sum("repeated_option_occurrence_count").cast("long").alias("repeated_option_occurrence_count"),
        F.bool_or("has_repeated_options").alias("has_repeated_options"),
    ).withColumns({**calendar_attributes("order_date"), "has_identified_customer": F.col("user_id").isNotNull()}).select(*FACT_ORDER_COLUMNS)


def daily_sales(lines: DataFrame, by_order: bool = True) -> DataFrame:
    """Sales per date, location, channel, category, loyalty flag and currency.

    Lines are first reduced to (group, order, user) grain, where one row of
    each order is marked to count it. The rows of a group then meet in one
    shuffle. The calendar columns follow from the date, so they are not moved.

    ``by_order``: the lines are dealt out by order, as :func:`fact_order_line` leaves them, and are reduced before the
    shuffle. Stored lines are not, so their groups meet first and the rest is done in place.
    """
    keys = [k for k in DAILY_SALES_KEYS if k not in CALENDAR_COLUMNS]
    # All categories of an order go to one place, so that what its rows share is compressed on the way.
    place = [k for k in keys if k != "item_category"]
    if not by_order:
        lines = lines.repartition(*place)
    per_order = lines.groupBy(*keys, "order_id", "user_id").agg(
        F.sum("item_revenue").alias("_item"), F.sum("option_revenue").alias("_option"),
        F.count(F.lit(1)).alias("_lines"), F.sum("item_quantity").alias("_units"),
        F.sum("option_row_count").alias("_option_rows"),
        F.sum("repeated_option_occurrence_count").alias("_repeats"))
    number = F.row_number().over(Window.partitionBy("order_id", *keys).orderBy("user_id"))
    counted = per_order.withColumn("_order", (F.col("order_id").isNotNull() & (number == 1)).cast("int")).drop("order_id")
    sales = (counted.repartition(*place) if by_order else counted).groupBy(*keys).agg(
        F.sum("_item").cast(MONEY).alias("item_revenue"),
        F.sum("_option").cast(MONEY).alias("option_revenue"),
        F.sum("_order").cast("long").alias("order_count"),
        F.sum("_lines").cast("long").alias("line_count"),
        F.sum("_units").cast("long").alias("units_sold"),
        F.count_distinct("user_id").alias("identified_customer_count"),
        F.sum("_option_rows").cast("long").alias("option_row_count"),
        F.sum("_repeats").cast("long").alias("repeated_option_occurrence_count"),
    )
    total = (F.col("item_revenue") + F.col("option_revenue")).cast(MONEY)
    return sales.withColumns({**calendar_attributes("order_date"), "total_revenue": total}).select(
        *DAILY_SALES_KEYS, "item_revenue", "option_revenue", "total_revenue", "order_count", "line_count", "units_sold",
        "identified_customer_count", "option_row_count", "repeated_option_occurrence_count")


CHECK = "decimal(38,2)"

RECONCILIATION_CHECKS = [
    "summarised_options_equal_silver_options",
    "silver_items_equal_gold_lines",
    "silver_options_equal_joined_options",
    "line_revenue_equals_item_plus_option",
    "order_revenue_equals_line_revenue",
    "customer_revenue_equals_identified_order_revenue",
    "daily_sales_revenue_equals_line_revenue",
]


def reconciliation_checks(silver_items: DataFrame, silver_options: DataFrame, summary: DataFrame,
                          lines: DataFrame, orders: DataFrame, customers: DataFrame,
                          sales: DataFrame) -> DataFrame:
    """The seven exact checks between Silver and Gold, one row per check.

    Each side is a one-row global aggregate; they are cross joined (one row
    each) and stacked to ``check_name, left_value, right_value, passed``.
    """
    totals = (
        summary.agg(F.sum("option_row_count").cast(CHECK).alias("summary_rows"))
        .crossJoin(accepted(silver_options).agg(F.count(F.lit(1)).cast(CHECK).alias("silver_options")))
        .crossJoin(accepted(silver_items).agg(F.count(F.lit(1)).cast(CHECK).alias("silver_items")))
        .crossJoin(lines.agg(F.count(F.lit(1)).cast(CHECK).alias("gold_lines"),
                             F.sum("option_row_count").cast(CHECK).alias("joined_options"),
                             F.sum("line_revenue").cast(CHECK).alias("line_revenue"),
                             F.sum("item_revenue").cast(CHECK).alias("item_revenue"),
                             F.sum("option_revenue").cast(CHECK).alias("option_revenue")))
        .crossJoin(orders.agg(F.sum("order_revenue").cast(CHECK).alias("order_revenue"),
                              F.sum(F.when(F.col("user_id").isNotNull(), F.col("order_revenue")))
                              .cast(CHECK).alias("identified_revenue")))
        .crossJoin(customers.agg(F.sum("lifetime_revenue").cast(CHECK).alias("customer_revenue")))
        .crossJoin(sales.agg(F.sum("total_revenue").cast(CHECK).alias("daily_revenue")))
    )
    zero = F.lit(0).cast(CHECK)
    def z(name):
        return F.coalesce(F.col(name), zero)
    pairs = [
        (z("summary_rows"), z("silver_options")),
        (z("silver_items"), z("gold_lines")),
        (z("silver_options"), z("joined_options")),
        (z("line_revenue"), (z("item_revenue") + z("option_revenue")).cast(CHECK)),
        (z("order_revenue"), z("line_revenue")),
        (z("customer_revenue"), z("identified_revenue")),
        (z("daily_revenue"), z("line_revenue")),
    ]
    rows = F.array(*[F.struct(F.lit(name).alias("check_name"), left.cast(CHECK).alias("left_value"),
                              right.cast(CHECK).alias("right_value"))
                     for name, (left, right) in zip(RECONCILIATION_CHECKS, pairs)])
    return (totals.select(F.inline(rows))
            .withColumn("passed", F.col("left_value") == F.col("right_value")))


# Equivalent SQL (DuckDB dialect) reading the Silver views by name.

OPTION_SUMMARY_SQL = """
SELECT order_id, lineitem_id, CAST(sum(option_price) AS DECIMAL(20,2)) AS option_revenue,
       CAST(sum(option_quantity) AS BIGINT) AS option_quantity, count(*) AS option_row_count,
       count(*) FILTER (WHERE list_contains(_quality_flag_codes, 'REPEATED_SOURCE_OCCURRENCE'))
         AS repeated_option_occurrence_count
FROM silver_order_item_options WHERE _quality_status = 'ACCEPTED'
GROUP BY order_id, lineitem_id
"""

FACT_ORDER_LINE_SQL = """
SELECT l.app_name, l.restaurant_id, l.creation_time_utc, l._order_date AS order_date, l.order_id, l.user_id,
       l.printed_card_number, l.is_loyalty, l.currency, l.lineitem_id, l.item_category, l.item_name,
       CAST(l.item_price AS DECIMAL(20,2)) AS item_revenue, CAST(l.item_quantity AS BIGINT) AS item_quantity,
       CAST(coalesce(s.option_revenue, 0) AS DECIMAL(20,2)) AS option_revenue,
       CAST(coalesce(s.option_quantity, 0) AS BIGINT) AS option_quantity,
       CAST(coalesce(s.option_row_count, 0) AS BIGINT) AS option_row_count,
       CAST(coalesce(s.repeated_option_occurrence_count, 0) AS BIGINT) AS repeated_option_occurrence_count,
       l._date_dimension_match AS date_dimension_match, l._quality_flag_codes AS silver_quality_flag_codes,
       CAST(l.item_price + coalesce(s.option_revenue, 0) AS DECIMAL(20,2)) AS line_revenue,
       coalesce(s.repeated_option_occurrence_count, 0) > 0 AS has_repeated_options,
       year(l._order_date) AS order_year, month(l._order_date) AS order_month,
       weekofyear(l._order_date) AS order_week, dayname(l._order_date) AS order_day_of_week,
       dayofweek(l._order_date) IN (0, 6) AS order_is_weekend,
       coalesce(d.is_holiday, false) AS is_holiday, d.holiday_name
FROM silver_order_items l
LEFT JOIN option_summary s ON l.order_id = s.order_id AND l.lineitem_id = s.lineitem_id
LEFT JOIN (SELECT date_key, is_holiday, holiday_name FROM silver_date_dim
           WHERE _quality_status = 'ACCEPTED') d ON l._order_date = d.date_key
WHERE l._quality_status = 'ACCEPTED'
"""

FACT_ORDER_SQL = """
SELECT order_id, max(app_name) AS app_name, max(restaurant_id) AS restaurant_id,
       max(creation_time_utc) AS creation_time_utc, max(order_date) AS order_date, max(user_id) AS user_id,
       bool_or(is_loyalty) AS is_loyalty, max(currency) AS currency, max(order_year) AS order_year,
       max(order_month) AS order_month, max(order_week) AS order_week,
       max(order_day_of_week) AS order_day_of_week, bool_or(order_is_weekend) AS order_is_weekend,
       bool_or(date_dimension_match) AS date_dimension_match, bool_or(is_holiday) AS is_holiday,
       max(holiday_name) AS holiday_name,
       CAST(sum(item_revenue) AS DECIMAL(20,2)) AS item_revenue,
       CAST(sum(option_revenue) AS DECIMAL(20,2)) AS option_revenue,
       CAST(sum(line_revenue) AS DECIMAL(20,2)) AS order_revenue, count(*) AS line_count,
       CAST(sum(item_quantity) AS BIGINT) AS item_quantity, CAST(sum(option_quantity) AS BIGINT) AS option_quantity,
       CAST(sum(option_row_count) AS BIGINT) AS option_row_count,
       CAST(sum(repeated_option_occurrence_count) AS BIGINT) AS repeated_option_occurrence_count,
       bool_or(has_repeated_options) AS has_repeated_options, max(user_id) IS NOT NULL AS has_identified_customer
FROM gold_fact_order_line GROUP BY order_id
"""

DAILY_SALES_SQL = """
SELECT order_date, order_year, order_month, order_week, order_day_of_week, order_is_weekend,
       date_dimension_match, is_holiday, holiday_name, restaurant_id, app_name, item_category, is_loyalty,
       currency, CAST(sum(item_revenue) AS DECIMAL(20,2)) AS item_revenue,
       CAST(sum(option_revenue) AS DECIMAL(20,2)) AS option_revenue,
       CAST(sum(line_revenue) AS DECIMAL(20,2)) AS total_revenue, count(DISTINCT order_id) AS order_count,
       count(*) AS line_count, CAST(sum(item_quantity) AS BIGINT) AS units_sold,
       count(DISTINCT user_id) AS identified_customer_count,
       CAST(sum(option_row_count) AS BIGINT) AS option_row_count,
       CAST(sum(repeated_option_occurrence_count) AS BIGINT) AS repeated_option_occurrence_count
FROM gold_fact_order_line
GROUP BY ALL
"""

ORDER_HEADER_CONFLICTS_SQL = """
SELECT * FROM (
  SELECT order_id, count(*) AS line_count,
         count(DISTINCT app_name) > 1 AS app_name_conflict,
         count(DISTINCT restaurant_id) > 1 AS restaurant_id_conflict,
         count(DISTINCT creation_time_utc) > 1 AS creation_time_conflict,
         count(DISTINCT user_id) > 1 AS user_id_conflict,
         count(DISTINCT is_loyalty) > 1 AS is_loyalty_conflict,
         count(DISTINCT currency) > 1 AS currency_conflict,
         count(user_id) > 0 AND count(user_id) < count(*) AS mixed_user_nulls
  FROM silver_order_items WHERE _quality_status = 'ACCEPTED' GROUP BY order_id
) WHERE app_name_conflict OR restaurant_id_conflict OR creation_time_conflict OR user_id_conflict
     OR is_loyalty_conflict OR currency_conflict OR mixed_user_nulls
"""

GOLD_VIEWS = [("option_summary", OPTION_SUMMARY_SQL), ("gold_fact_order_line", FACT_ORDER_LINE_SQL),
              ("gold_fact_order", FACT_ORDER_SQL), ("gold_daily_sales", DAILY_SALES_SQL)]

_RECONCILIATION_TOTALS_SQL = """
  SELECT (SELECT CAST(sum(option_row_count) AS DECIMAL(38,2)) FROM option_summary) AS summary_rows,
         (SELECT CAST(count(*) AS DECIMAL(38,2)) FROM silver_order_item_options
          WHERE _quality_status = 'ACCEPTED') AS silver_options,
         (SELECT CAST(count(*) AS DECIMAL(38,2)) FROM silver_order_items WHERE _quality_status = 'ACCEPTED')
           AS silver_items,
         (SELECT CAST(count(*) AS DECIMAL(38,2)) FROM gold_fact_order_line) AS gold_lines,
         (SELECT CAST(sum(option_row_count) AS DECIMAL(38,2)) FROM gold_fact_order_line) AS joined_options,
         (SELECT CAST(sum(line_revenue) AS DECIMAL(38,2)) FROM gold_fact_order_line) AS line_revenue,
         (SELECT CAST(sum(item_revenue) + sum(option_revenue) AS DECIMAL(38,2)) FROM gold_fact_order_line)
           AS item_plus_option,
         (SELECT CAST(sum(order_revenue) AS DECIMAL(38,2)) FROM gold_fact_order) AS order_revenue,
         (SELECT CAST(sum(order_revenue) AS DECIMAL(38,2)) FROM gold_fact_order WHERE user_id IS NOT NULL)
           AS identified_revenue,
         (SELECT CAST(sum(lifetime_revenue) AS DECIMAL(38,2)) FROM customer_measures) AS customer_revenue,
         (SELECT CAST(sum(total_revenue) AS DECIMAL(38,2)) FROM gold_daily_sales) AS daily_revenue
"""

RECONCILIATION_CHECKS_SQL = f"""
SELECT check_name, left_value, right_value, left_value = right_value AS passed FROM (
  SELECT 'summarised_options_equal_silver_options' AS check_name, summary_rows AS left_value,
         silver_options AS right_value FROM ({_RECONCILIATION_TOTALS_SQL}) t
  UNION ALL SELECT 'silver_items_equal_gold_lines', silver_items, gold_lines FROM ({_RECONCILIATION_TOTALS_SQL}) t
  UNION ALL SELECT 'silver_options_equal_joined_options', silver_options, joined_options
    FROM ({_RECONCILIATION_TOTALS_SQL}) t
  UNION ALL SELECT 'line_revenue_equals_item_plus_option', line_revenue, item_plus_option
    FROM ({_RECONCILIATION_TOTALS_SQL}) t
  UNION ALL SELECT 'order_revenue_equals_line_revenue', order_revenue, line_revenue FROM ({_RECONCILIATION_TOTALS_SQL}) t
  UNION ALL SELECT 'customer_revenue_equals_identified_order_revenue', customer_revenue, identified_revenue
    FROM ({_RECONCILIATION_TOTALS_SQL}) t
  UNION ALL SELECT 'daily_sales_revenue_equals_line_revenue', daily_revenue, line_revenue
    FROM ({_RECONCILIATION_TOTALS_SQL}) t
)
"""

PUBLISHED_TOTALS_SQL = """
SELECT (SELECT count(*) FROM gold_fact_order_line) AS fact_order_line_rows,
       (SELECT count(*) FROM gold_fact_order) AS fact_order_rows,
       (SELECT count(*) FROM gold_fact_order WHERE user_id IS NOT NULL) AS identified_order_rows,
       (SELECT count(*) FROM gold_customer_daily_clv) AS customer_daily_clv_rows,
       (SELECT count(*) FROM customer_measures) AS customer_profile_rows,
       (SELECT count(*) FROM gold_daily_sales) AS daily_sales_rows,
       (SELECT CAST(sum(item_revenue) AS DECIMAL(30,2)) FROM gold_fact_order_line) AS item_revenue,
       (SELECT CAST(sum(option_revenue) AS DECIMAL(30,2)) FROM gold_fact_order_line) AS option_revenue,
       (SELECT CAST(sum(line_revenue) AS DECIMAL(30,2)) FROM gold_fact_order_line) AS line_revenue,
       (SELECT CAST(sum(order_revenue) AS DECIMAL(30,2)) FROM gold_fact_order) AS order_revenue,
       (SELECT CAST(sum(order_revenue) AS DECIMAL(30,2)) FROM gold_fact_order WHERE user_id IS NOT NULL)
         AS identified_order_revenue,
       (SELECT CAST(sum(lifetime_revenue) AS DECIMAL(30,2)) FROM customer_measures) AS customer_lifetime_revenue,
       (SELECT CAST(sum(total_revenue) AS DECIMAL(30,2)) FROM gold_daily_sales) AS daily_sales_revenue
"""

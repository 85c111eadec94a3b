"""Business reports and dashboard datasets over the Gold tables.

Reports round money and means half up to 2 places from exact values;
dashboard datasets return unrounded doubles. Every report is an aggregate
Spark distributes with partial aggregation; rankings over aggregates use
the range-partitioned global rank, and top-k lists use ``orderBy().limit``
(each task keeps its own k before the merge).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.arithmetic import double_ratio, exact_mean, percent, round_half_up_ratio
from ..functions.labels import segment_label, short_label
from ..operators.joins import attach_one_row
from ..operators.ranking import SortKey, global_rank
from ..sources.staging import stage

TOTAL = "decimal(30,2)"


def _tier_order():
    """HIGH, MEDIUM, LOW."""
    return F.when(F.col("clv_tier") == "HIGH", 1).when(F.col("clv_tier") == "MEDIUM", 2).otherwise(3)


def _month_label(year: str, month: str):
    return F.concat(F.lpad(F.col(year).cast("string"), 4, "0"), F.lit("-"),
                    F.lpad(F.col(month).cast("string"), 2, "0"))


# Dashboard datasets (unrounded doubles).

def sales_overview(orders: DataFrame) -> DataFrame:
    return orders.agg(
        F.sum("order_revenue").alias("_rev"), F.count(F.lit(1)).alias("total_orders"),
        F.sum("item_quantity").cast("long").alias("units_sold"),
        F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date"),
    ).select(F.col("_rev").cast("double").alias("total_revenue"), "total_orders", "units_sold",
             double_ratio(F.col("_rev"), F.col("total_orders")).alias("average_order_value"),
             "first_order_date", "last_order_date")


def customer_overview(profile: DataFrame) -> DataFrame:
    return profile.agg(
        F.count(F.lit(1)).alias("identified_customers"),
        F.count_if(F.col("churn_status") == "AT_RISK").alias("at_risk_customers"),
        F.count_if(F.col("churn_status") == "ACTIVE").alias("active_customers"),
        F.sum("lifetime_revenue").alias("_rev"), F.sum("lifetime_order_count").alias("_orders"),
    ).select("identified_customers", "at_risk_customers", "active_customers",
             double_ratio(F.col("_rev"), F.col("identified_customers")).alias("average_customer_value"),
             double_ratio(F.col("_orders"), F.col("identified_customers")).alias("average_lifetime_orders"))


def monthly_trend(orders: DataFrame) -> DataFrame:
    return (orders.groupBy(F.trunc("order_date", "month").alias("order_month"))
            .agg(F.sum("order_revenue").cast("double").alias("revenue"), F.count(F.lit(1)).alias("orders"))
            .orderBy("order_month"))


def clv_tier_breakdown(profile: DataFrame) -> DataFrame:
    return (profile.groupBy("clv_tier")
            .agg(F.count(F.lit(1)).alias("customer_count"), F.sum("lifetime_revenue").alias("_rev"))
            .select("clv_tier", "customer_count",
                    double_ratio(F.col("_rev"), F.col("customer_count")).alias("average_lifetime_revenue"),
                    F.col("_rev").cast("double").alias("total_lifetime_revenue"))
            .orderBy(_tier_order()))


def segment_breakdown(profile: DataFrame) -> DataFrame:
    return (profile.groupBy("customer_segment")
            .agg(F.count(F.lit(1)).alias("customer_count"), F.sum("days_since_last_order").alias("_days"),
                 F.sum("lifetime_revenue").alias("_rev"))
            .select("customer_segment", "customer_count",
                    double_ratio(F.col("_days"), F.col("customer_count")).alias("average_days_since_last_order"),
                    F.col("_rev").cast("double").alias("total_lifetime_revenue"))
            .orderBy(F.col("customer_count").desc(), "customer_segment"))


def loyalty_breakdown(orders: DataFrame) -> DataFrame:
    order_type = F.when(F.col("is_loyalty"), F.lit("Loyalty")).otherwise(F.lit("Non-Loyalty"))
    return (orders.groupBy(order_type.alias("order_type"))
            .agg(F.count(F.lit(1)).alias("order_count"), F.sum("order_revenue").alias("_rev"),
                 F.count_if(F.col("user_id").isNotNull()).alias("identified_customer_orders"))
            .select("order_type", "order_count", F.col("_rev").cast("double").alias("total_revenue"),
                    double_ratio(F.col("_rev"), F.col("order_count")).alias("average_order_value"),
                    "identified_customer_orders")
            .orderBy("order_type"))


def sales_channels(orders: DataFrame) -> DataFrame:
    return (orders.groupBy("app_name")
            .agg(F.count(F.lit(1)).alias("order_count"), F.sum("order_revenue").alias("_rev"),
                 F.count_distinct("user_id").alias("identified_customer_count"))
            .select("app_name", "order_count", F.col("_rev").cast("double").alias("total_revenue"),
                    double_ratio(F.col("_rev"), F.col("order_count")).alias("average_order_value"),
                    "identified_customer_count")
            .orderBy(F.col("total_revenue").desc(), "app_name"))


def location_overview(orders: DataFrame) -> DataFrame:
    return orders.agg(F.count_distinct("restaurant_id").alias("total_locations"),
                      F.sum("order_revenue").alias("_rev")).select(
        "total_locations", double_ratio(F.col("_rev"), F.col("total_locations")).alias("average_revenue_per_location"))


def loyalty_shares(orders: DataFrame) -> DataFrame:
    loyal = F.col("is_loyalty")
    return orders.agg(
        F.count_if(loyal).alias("_loyal_orders"), F.count(F.lit(1)).alias("_orders"),
        F.coalesce(F.sum(F.when(loyal, F.col("order_revenue"))), F.lit(0)).alias("_loyal_rev"),
        F.sum("order_revenue").alias("_rev"),
    ).select(percent(F.col("_loyal_orders"), F.col("_orders")).alias("loyalty_order_share"),
             percent(F.col("_loyal_rev"), F.col("_rev")).alias("loyalty_revenue_share"))


def _location_aggregate(orders: DataFrame) -> DataFrame:
    return orders.groupBy("restaurant_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.count_distinct("order_date").alias("active_sales_days"),
        F.sum("order_revenue").alias("_rev"),
        F.count_distinct("user_id").alias("identified_customer_count"),
        F.count_if(F.col("is_loyalty")).alias("loyalty_order_count"))


def top_locations(orders: DataFrame, k: int = 15) -> DataFrame:
    locations = _location_aggregate(orders)
    top = locations.orderBy(F.col("_rev").desc(), F.col("restaurant_id").asc()).limit(k)
    return top.select(
        "restaurant_id", "order_count", "active_sales_days", F.col("_rev").cast("double").alias("total_revenue"),
        double_ratio(F.col("_rev"), F.col("order_count")).alias("average_order_value"),
        "identified_customer_count",
        percent(F.col("loyalty_order_count"), F.col("order_count")).alias("loyalty_order_percent"),
        short_label("restaurant_id").alias("location_label"))


# Business reports (rounded half up to 2 places from exact values).

def clv_tier_summary(profile: DataFrame) -> DataFrame:
    tiers = profile.groupBy("clv_tier").agg(
        F.count(F.lit(1)).alias("customer_count"), F.sum("lifetime_order_count").alias("_orders"),
        F.sum("lifetime_revenue").alias("_rev"))
    total = profile.agg(F.sum("lifetime_revenue").alias("_all"))
    return (attach_one_row(tiers, total).select(
        "clv_tier", "customer_count",
        exact_mean(F.col("_orders"), F.col("customer_count")).alias("average_orders"),
        exact_mean(F.col("_rev"), F.col("customer_count"), money=True).alias("average_lifetime_revenue"),
        F.col("_rev").cast(TOTAL).alias("total_lifetime_revenue"),
        F.when(F.col("_all") != 0, round_half_up_ratio(F.col("_rev") * 100, F.col("_all"), 2, numerator_scale=2,
                                                            denominator_scale=2))
        .alias("identified_revenue_percent"))
        .orderBy(_tier_order()))


def rfm_segment_summary(profile: DataFrame) -> DataFrame:
    seg = profile.groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.count_if(F.col("churn_status") == "AT_RISK").alias("at_risk_customer_count"),
        F.sum("days_since_last_order").alias("_days"), F.sum("lifetime_order_count").alias("_orders"),
        F.sum("lifetime_revenue").alias("_rev"), F.sum("rfm_recency_score").alias("_r"),
        F.sum("rfm_frequency_score").alias("_f"), F.sum("rfm_monetary_score").alias("_m"))
    n = F.col("customer_count")
    return seg.select(
        "customer_segment", "customer_count", "at_risk_customer_count",
        exact_mean(F.col("_days"), n).alias("average_days_since_last_order"),
        exact_mean(F.col("_orders"), n).alias("average_lifetime_orders"),
        F.col("_rev").cast(TOTAL).alias("total_lifetime_revenue"),
        exact_mean(F.col("_rev"), n, money=True).alias("average_lifetime_revenue"),
        exact_mean(F.col("_r"), n).alias("average_recency_score"),
        exact_mean(F.col("_f"), n).alias("average_frequency_score"),
        exact_mean(F.col("_m"), n).alias("average_monetary_score"),
    ).orderBy(F.col("total_lifetime_revenue").desc(), "customer_segment")


def monthly_sales(orders: DataFrame) -> DataFrame:
    return (orders.groupBy("order_year", "order_month").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("item_revenue").cast(TOTAL).alias("item_revenue"),
        F.sum("option_revenue").cast(TOTAL).alias("option_revenue"),
        F.sum("order_revenue").cast(TOTAL).alias("total_revenue"),
        F.count_if(F.col("user_id").isNotNull()).alias("identified_customer_orders"),
        F.count_if(F.col("is_loyalty")).alias("loyalty_orders"))
        .withColumn("average_order_value", exact_mean(F.col("total_revenue"), F.col("order_count"), money=True))
        .select("order_year", "order_month", "order_count", "item_revenue", "option_revenue", "total_revenue",
                "average_order_value", "identified_customer_orders", "loyalty_orders")
        .orderBy("order_year", "order_month"))


def loyalty_performance(orders: DataFrame) -> DataFrame:
    group = F.when(F.col("is_loyalty"), F.lit("LOYALTY_ORDER")).otherwise(F.lit("NON_LOYALTY_ORDER"))
    tagged = orders.withColumn("loyalty_group", group)
    order_side = tagged.groupBy("loyalty_group").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("order_revenue").alias("_rev"),
        F.count_if(F.col("user_id").isNull()).alias("orders_without_user_id"))
    per_customer = (tagged.filter(F.col("user_id").isNotNull()).groupBy("loyalty_group", "user_id")
                    .agg(F.count(F.lit(1)).alias("_n"), F.sum("order_revenue").alias("_crev")))
    customer_side = per_customer.groupBy("loyalty_group").agg(
        F.count(F.lit(1)).alias("identified_customer_count"),
        F.count_if(F.col("_n") > 1).alias("repeat_customer_count"),
        F.sum("_n").alias("_cn"), F.sum("_crev").alias("_cr"))
    joined = order_side.join(customer_side, on="loyalty_group", how="left")
    return joined.select(
        "loyalty_group", "order_count", F.col("_rev").cast(TOTAL).alias("total_revenue"),
        exact_mean(F.col("_rev"), F.col("order_count"), money=True).alias("average_order_value"),
        "orders_without_user_id", "identified_customer_count", "repeat_customer_count",
        exact_mean(F.col("_cn"), F.col("identified_customer_count")).alias("average_orders_per_customer"),
        exact_mean(F.col("_cr"), F.col("identified_customer_count"), money=True).alias("average_revenue_per_customer"),
    ).orderBy("loyalty_group")


def dense_rank_desc(df: DataFrame, value: str, rank_column: str) -> DataFrame:
    """Dense rank by ``value`` descending: the rank of the value among the distinct values.

    ``df`` is stored first, as counting, sampling and ranking all read it.
    """
    df = stage(df, name="ranked")
    distinct_values = df.select(value).distinct()
    ranked = global_rank(distinct_values, [SortKey(value, ascending=False)], rank_column)
    return df.join(ranked, on=value, how="inner")


def location_performance(orders: DataFrame) -> DataFrame:
    locations = _location_aggregate(orders).withColumn("total_revenue", F.col("_rev").cast(TOTAL))
    ranked = dense_rank_desc(locations, "total_revenue", "revenue_rank")
    return ranked.select(
        F.col("revenue_rank").cast("int").alias("revenue_rank"), "restaurant_id", "order_count",
        "active_sales_days", "total_revenue",
        exact_mean(F.col("_rev"), F.col("order_count"), money=True).alias("average_order_value"),
        "identified_customer_count", "loyalty_order_count",
        percent(F.col("loyalty_order_count"), F.col("order_count"), places=2).alias("loyalty_order_percent"),
    ).orderBy("revenue_rank", "restaurant_id")


DISCOUNT_CONCLUSION = "Discount and profitability metrics are not supported by the supplied fields."


def discount_data_availability(orders: DataFrame) -> DataFrame:
    return orders.agg(
        F.count(F.lit(1)).alias("order_count"),
        F.count_if(F.col("item_revenue") < 0).alias("orders_with_negative_item_revenue"),
        F.count_if(F.col("option_revenue") < 0).alias("orders_with_negative_option_revenue"),
        F.count_if(F.col("order_revenue") < 0).alias("orders_with_negative_total_revenue"),
    ).withColumns({
        "explicit_discount_field_available": F.lit("NO"),
        "standard_price_field_available": F.lit("NO"),
        "product_cost_field_available": F.lit("NO"),
        "supported_conclusion": F.lit(DISCOUNT_CONCLUSION),
    })


TOP_CUSTOMER_COLUMNS = ["user_id", "clv_tier", "customer_segment", "churn_status", "lifetime_order_count",
                        "lifetime_revenue", "average_order_value", "days_since_last_order",
                        "first_order_timestamp", "last_order_timestamp"]


def top_customers(profile: DataFrame, k: int = 20) -> DataFrame:
    return (profile.orderBy(F.col("lifetime_revenue").desc(), F.col("user_id").asc()).limit(k)
            .select(*TOP_CUSTOMER_COLUMNS))


def top_customer_clv_evolution(lifetime: DataFrame, daily: DataFrame) -> DataFrame:
    """Daily history of the customer with the highest lifetime revenue (ties by ``user_id``)."""
    top = lifetime.orderBy(F.col("lifetime_revenue").desc(), F.col("user_id").asc()).limit(1).select("user_id")
    return (daily.join(F.broadcast(top), on="user_id", how="inner")
            .select("user_id", "order_date", "daily_order_count", "daily_revenue", "cumulative_order_count",
                    "customer_lifetime_value")
            .orderBy("order_date"))


def clv_evolution_summary(evolution: DataFrame) -> DataFrame:
    return evolution.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("active_order_dates"),
        F.min("order_date").alias("first_order_date"), F.max("order_date").alias("latest_order_date"),
        F.max_by("cumulative_order_count", "order_date").alias("final_cumulative_orders"),
        F.max_by("customer_lifetime_value", "order_date").alias("final_customer_lifetime_value"))


def monthly_coverage(monthly: DataFrame) -> DataFrame:
    labelled = monthly.withColumn("_key", F.col("order_year") * 100 + F.col("order_month"))
    return labelled.agg(
        F.min_by(F.struct("order_year", "order_month"), "_key").alias("_first"),
        F.max_by(F.struct("order_year", "order_month"), "_key").alias("_last"),
        F.count(F.lit(1)).alias("months_present"),
        F.sum("order_count").cast("long").alias("total_orders"),
        F.sum("total_revenue").cast(TOTAL).alias("total_revenue"),
    ).select(
        F.concat(F.lpad(F.col("_first.order_year").cast("string"), 4, "0"), F.lit("-"),
                 F.lpad(F.col("_first.order_month").cast("string"), 2, "0")).alias("first_month"),
        F.concat(F.lpad(F.col("_last.order_year").cast("string"), 4, "0"), F.lit("-"),
                 F.lpad(F.col("_last.order_month").cast("string"), 2, "0")).alias("last_month"),
        "months_present", "total_orders", "total_revenue")


def recent_months(monthly: DataFrame, k: int = 12) -> DataFrame:
    latest = monthly.orderBy(F.col("order_year").desc(), F.col("order_month").desc()).limit(k)
    return latest.select(_month_label("order_year", "order_month").alias("month"), "order_count", "item_revenue",
                         "option_revenue", "total_revenue", "average_order_value").orderBy("month")


def customer_display_labels(profile: DataFrame) -> DataFrame:
    return profile.select("user_id", short_label("user_id").alias("user_label"), "customer_segment",
                          segment_label("customer_segment").alias("segment_label"))


# Equivalent SQL (DuckDB dialect) over the Gold views and the customer profile.

def _mean_sql(total: str, count: str, money: bool = False) -> str:
    """SQL: exact mean rounded half up to 2 places, as a double."""
    scale = 100 if money else 1
    num = f"CAST(({total}) * {scale * 100} AS HUGEINT)"
    den = f"CAST(({count}) * {scale} AS HUGEINT)"
    return (f"(CAST((CASE WHEN {num} < 0 THEN -1 ELSE 1 END) * ((2 * abs({num}) + {den}) // (2 * {den})) "
            f"AS DOUBLE) / 100)")


SALES_OVERVIEW_SQL = """
SELECT CAST(sum(order_revenue) AS DOUBLE) AS total_revenue, count(*) AS total_orders,
       CAST(sum(item_quantity) AS BIGINT) AS units_sold,
       CAST(sum(order_revenue) AS DOUBLE) / count(*) AS average_order_value,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM gold_fact_order
"""

CUSTOMER_OVERVIEW_SQL = """
SELECT count(*) AS identified_customers, count(*) FILTER (WHERE churn_status = 'AT_RISK') AS at_risk_customers,
       count(*) FILTER (WHERE churn_status = 'ACTIVE') AS active_customers,
       CAST(sum(lifetime_revenue) AS DOUBLE) / count(*) AS average_customer_value,
       CAST(sum(lifetime_order_count) AS DOUBLE) / count(*) AS average_lifetime_orders
FROM customer_profile
"""

MONTHLY_TREND_SQL = """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, CAST(sum(order_revenue) AS DOUBLE) AS revenue,
       count(*) AS orders
FROM gold_fact_order GROUP BY 1
"""

CLV_TIER_BREAKDOWN_SQL = """
SELECT clv_tier, count(*) AS customer_count, CAST(sum(lifetime_revenue) AS DOUBLE) / count(*) AS average_lifetime_revenue,
       CAST(sum(lifetime_revenue) AS DOUBLE) AS total_lifetime_revenue
FROM customer_profile GROUP BY clv_tier
"""

SEGMENT_BREAKDOWN_SQL = """
SELECT customer_segment, count(*) AS customer_count,
       CAST(sum(days_since_last_order) AS DOUBLE) / count(*) AS average_days_since_last_order,
       CAST(sum(lifetime_revenue) AS DOUBLE) AS total_lifetime_revenue
FROM customer_profile GROUP BY customer_segment
"""

LOYALTY_BREAKDOWN_SQL = """
SELECT CASE WHEN is_loyalty THEN 'Loyalty' ELSE 'Non-Loyalty' END AS order_type, count(*) AS order_count,
       CAST(sum(order_revenue) AS DOUBLE) AS total_revenue,
       CAST(sum(order_revenue) AS DOUBLE) / count(*) AS average_order_value,
       count(user_id) AS identified_customer_orders
FROM gold_fact_order GROUP BY 1
"""

SALES_CHANNELS_SQL = """
SELECT app_name, count(*) AS order_count, CAST(sum(order_revenue) AS DOUBLE) AS total_revenue,
       CAST(sum(order_revenue) AS DOUBLE) / count(*) AS average_order_value,
       count(DISTINCT user_id) AS identified_customer_count
FROM gold_fact_order GROUP BY app_name
"""

LOCATION_OVERVIEW_SQL = """
SELECT count(DISTINCT restaurant_id) AS total_locations,
       CAST(sum(order_revenue) AS DOUBLE) / count(DISTINCT restaurant_id) AS average_revenue_per_location
FROM gold_fact_order
"""

LOYALTY_SHARES_SQL = """
SELECT CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE is_loyalty) AS DOUBLE) * 100.0 / count(*) END
         AS loyalty_order_share,
       CASE WHEN sum(order_revenue) <> 0 THEN CAST(coalesce(sum(order_revenue) FILTER (WHERE is_loyalty), 0) AS DOUBLE)
         * 100.0 / CAST(sum(order_revenue) AS DOUBLE) END AS loyalty_revenue_share
FROM gold_fact_order
"""

TOP_LOCATIONS_SQL = """
SELECT restaurant_id, count(*) AS order_count, count(DISTINCT order_date) AS active_sales_days,
       CAST(sum(order_revenue) AS DOUBLE) AS total_revenue,
       CAST(sum(order_revenue) AS DOUBLE) / count(*) AS average_order_value,
       count(DISTINCT user_id) AS identified_customer_count,
       CAST(count(*) FILTER (WHERE is_loyalty) AS DOUBLE) * 100.0 / count(*) AS loyalty_order_percent,
       CASE WHEN length(restaurant_id) <= 18 THEN restaurant_id
            ELSE left(restaurant_id, 8) || '…' || right(restaurant_id, 5) END AS location_label
FROM gold_fact_order GROUP BY restaurant_id
ORDER BY sum(order_revenue) DESC, restaurant_id LIMIT 15
"""

CLV_TIER_SUMMARY_SQL = f"""
SELECT clv_tier, count(*) AS customer_count,
       {_mean_sql('sum(lifetime_order_count)', 'count(*)')} AS average_orders,
       {_mean_sql('sum(lifetime_revenue)', 'count(*)', money=True)} AS average_lifetime_revenue,
       CAST(sum(lifetime_revenue) AS DECIMAL(30,2)) AS total_lifetime_revenue,
       CASE WHEN max(t.total) <> 0 THEN {_mean_sql('sum(lifetime_revenue) * 100', 'max(t.total)', money=True)}
       END AS identified_revenue_percent
FROM customer_profile, (SELECT sum(lifetime_revenue) AS total FROM customer_profile) t
GROUP BY clv_tier
"""

RFM_SEGMENT_SUMMARY_SQL = f"""
SELECT customer_segment, count(*) AS customer_count,
       count(*) FILTER (WHERE churn_status = 'AT_RISK') AS at_risk_customer_count,
       {_mean_sql('sum(days_since_last_order)', 'count(*)')} AS average_days_since_last_order,
       {_mean_sql('sum(lifetime_order_count)', 'count(*)')} AS average_lifetime_orders,
       CAST(sum(lifetime_revenue) AS DECIMAL(30,2)) AS total_lifetime_revenue,
       {_mean_sql('sum(lifetime_revenue)', 'count(*)', money=True)} AS average_lifetime_revenue,
       {_mean_sql('sum(rfm_recency_score)', 'count(*)')} AS average_recency_score,
       {_mean_sql('sum(rfm_frequency_score)', 'count(*)')} AS average_frequency_score,
       {_mean_sql('sum(rfm_monetary_score)', 'count(*)')} AS average_monetary_score
FROM customer_profile GROUP BY customer_segment
"""

MONTHLY_SALES_SQL = f"""
SELECT order_year, order_month, count(*) AS order_count,
       CAST(sum(item_revenue) AS DECIMAL(30,2)) AS item_revenue,
       CAST(sum(option_revenue) AS DECIMAL(30,2)) AS option_revenue,
       CAST(sum(order_revenue) AS DECIMAL(30,2)) AS total_revenue,
       {_mean_sql('sum(order_revenue)', 'count(*)', money=True)} AS average_order_value,
       count(user_id) AS identified_customer_orders, count(*) FILTER (WHERE is_loyalty) AS loyalty_orders
FROM gold_fact_order GROUP BY order_year, order_month
"""

LOYALTY_PERFORMANCE_SQL = f"""
SELECT o.loyalty_group, o.order_count, o.total_revenue, o.average_order_value, o.orders_without_user_id,
       c.identified_customer_count, c.repeat_customer_count,
       CASE WHEN c.identified_customer_count > 0 THEN {_mean_sql('c.orders', 'c.identified_customer_count')} END
         AS average_orders_per_customer,
       CASE WHEN c.identified_customer_count > 0 THEN {_mean_sql('c.revenue', 'c.identified_customer_count', money=True)}
       END AS average_revenue_per_customer
FROM (
  SELECT CASE WHEN is_loyalty THEN 'LOYALTY_ORDER' ELSE 'NON_LOYALTY_ORDER' END AS loyalty_group,
         count(*) AS order_count, CAST(sum(order_revenue) AS DECIMAL(30,2)) AS total_revenue,
         {_mean_sql('sum(order_revenue)', 'count(*)', money=True)} AS average_order_value,
         count(*) FILTER (WHERE user_id IS NULL) AS orders_without_user_id
  FROM gold_fact_order GROUP BY 1
) o LEFT JOIN (
  SELECT loyalty_group, count(*) AS identified_customer_count, count(*) FILTER (WHERE n > 1) AS repeat_customer_count,
         sum(n) AS orders, sum(rev) AS revenue
  FROM (SELECT CASE WHEN is_loyalty THEN 'LOYALTY_ORDER' ELSE 'NON_LOYALTY_ORDER' END AS loyalty_group, user_id,
               count(*) AS n, sum(order_revenue) AS rev
        FROM gold_fact_order WHERE user_id IS NOT NULL GROUP BY 1, 2)
  GROUP BY loyalty_group
) c USING (loyalty_group)
"""

LOCATION_PERFORMANCE_SQL = f"""
SELECT CAST(dense_rank() OVER (ORDER BY total_revenue DESC) AS INTEGER) AS revenue_rank, *
FROM (
  SELECT restaurant_id, count(*) AS order_count, count(DISTINCT order_date) AS active_sales_days,
         CAST(sum(order_revenue) AS DECIMAL(30,2)) AS total_revenue,
         {_mean_sql('sum(order_revenue)', 'count(*)', money=True)} AS average_order_value,
         count(DISTINCT user_id) AS identified_customer_count,
         count(*) FILTER (WHERE is_loyalty) AS loyalty_order_count,
         {_mean_sql('count(*) FILTER (WHERE is_loyalty) * 100', 'count(*)')} AS loyalty_order_percent
  FROM gold_fact_order GROUP BY restaurant_id
)
"""

DISCOUNT_DATA_AVAILABILITY_SQL = """
SELECT count(*) AS order_count, count(*) FILTER (WHERE item_revenue < 0) AS orders_with_negative_item_revenue,
       count(*) FILTER (WHERE option_revenue < 0) AS orders_with_negative_option_revenue,
       count(*) FILTER (WHERE order_revenue < 0) AS orders_with_negative_total_revenue,
       'NO' AS explicit_discount_field_available, 'NO' AS standard_price_field_available,
       'NO' AS product_cost_field_available,
       'Discount and profitability metrics are not supported by the supplied fields.' AS supported_conclusion
FROM gold_fact_order
"""

TOP_CUSTOMERS_SQL = """
SELECT user_id, clv_tier, customer_segment, churn_status, lifetime_order_count, lifetime_revenue,
       average_order_value, days_since_last_order, first_order_timestamp, last_order_timestamp
FROM customer_profile ORDER BY lifetime_revenue DESC, user_id LIMIT 20
"""

TOP_CUSTOMER_CLV_EVOLUTION_SQL = """
SELECT user_id, order_date, daily_order_count, daily_revenue, cumulative_order_count, customer_lifetime_value
FROM gold_customer_daily_clv
WHERE user_id = (SELECT user_id FROM customer_measures ORDER BY lifetime_revenue DESC, user_id LIMIT 1)
"""

CLV_EVOLUTION_SUMMARY_SQL = """
SELECT user_id, count(*) AS active_order_dates, min(order_date) AS first_order_date,
       max(order_date) AS latest_order_date, arg_max(cumulative_order_count, order_date) AS final_cumulative_orders,
       arg_max(customer_lifetime_value, order_date) AS final_customer_lifetime_value
FROM top_customer_clv_evolution GROUP BY user_id
"""

MONTHLY_COVERAGE_SQL = """
SELECT printf('%04d-%02d', arg_min(order_year, order_year * 100 + order_month),
              arg_min(order_month, order_year * 100 + order_month)) AS first_month,
       printf('%04d-%02d', arg_max(order_year, order_year * 100 + order_month),
              arg_max(order_month, order_year * 100 + order_month)) AS last_month,
       count(*) AS months_present, CAST(sum(order_count) AS BIGINT) AS total_orders,
       CAST(sum(total_revenue) AS DECIMAL(30,2)) AS total_revenue
FROM monthly_sales
"""

RECENT_MONTHS_SQL = """
SELECT printf('%04d-%02d', order_year, order_month) AS month, order_count, item_revenue, option_revenue,
       total_revenue, average_order_value
FROM monthly_sales ORDER BY order_year DESC, order_month DESC LIMIT 12
"""

CUSTOMER_DISPLAY_LABELS_SQL = """
SELECT user_id, CASE WHEN length(user_id) <= 18 THEN user_id ELSE left(user_id, 8) || '…' || right(user_id, 5) END
         AS user_label, customer_segment,
       CASE customer_segment WHEN 'CHURN_RISK' THEN 'Churn Risk' WHEN 'NEW_CUSTOMER' THEN 'New Customer'
            WHEN 'OTHER_ACTIVE' THEN 'Other Active' WHEN 'VIP' THEN 'VIP' END AS segment_label
FROM customer_profile
"""


# Added reports: menu items and trading hours.

def item_performance(lines: DataFrame) -> DataFrame:
    """Per menu item and category: lines, units, orders, item and option revenue, and a dense revenue rank.

    Lines are first reduced to (item, order) grain, so distinct orders need
    no distinct aggregate over lines.
    """
    per_order = lines.groupBy("item_category", "item_name", "order_id").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("item_quantity").alias("_units"),
        F.sum("item_revenue").alias("_item"), F.sum("option_revenue").alias("_option"))
    items = per_order.groupBy("item_category", "item_name").agg(
        F.sum("_lines").cast("long").alias("line_count"), F.sum("_units").cast("long").alias("units_sold"),
        F.count(F.lit(1)).alias("order_count"), F.sum("_item").cast(TOTAL).alias("item_revenue"),
        F.sum("_option").cast(TOTAL).alias("option_revenue"))
    items = items.withColumn("total_revenue", (F.col("item_revenue") + F.col("option_revenue")).cast(TOTAL))
    ranked = dense_rank_desc(items, "total_revenue", "revenue_rank")
    return ranked.select(F.col("revenue_rank").cast("int").alias("revenue_rank"), "item_category", "item_name",
                         "line_count", "units_sold", "order_count", "item_revenue", "option_revenue", "total_revenue",
                         exact_mean(F.col("total_revenue"), F.col("units_sold"), money=True)
                         .alias("average_revenue_per_unit"))


def daypart_sales(orders: DataFrame) -> DataFrame:
    """Orders and revenue per weekday and UTC hour of the order time, for trading-hour planning."""
    return (orders.groupBy(F.col("order_day_of_week").alias("day_of_week"),
                           F.hour("creation_time_utc").alias("order_hour"))
            .agg(F.count(F.lit(1)).alias("order_count"), F.sum("order_revenue").cast(TOTAL).alias("total_revenue"),
                 F.count_if(F.col("is_loyalty")).alias("loyalty_orders"))
            .withColumn("average_order_value", exact_mean(F.col("total_revenue"), F.col("order_count"), money=True))
            .orderBy("day_of_week", "order_hour"))


ITEM_PERFORMANCE_SQL = f"""
SELECT CAST(dense_rank() OVER (ORDER BY total_revenue DESC) AS INTEGER) AS revenue_rank, item_category, item_name,
       line_count, units_sold, order_count, item_revenue, option_revenue, total_revenue,
       {_mean_sql('total_revenue', 'units_sold', money=True)} AS average_revenue_per_unit
FROM (
  SELECT item_category, item_name, count(*) AS line_count, CAST(sum(item_quantity) AS BIGINT) AS units_sold,
         count(DISTINCT order_id) AS order_count, CAST(sum(item_revenue) AS DECIMAL(30,2)) AS item_revenue,
         CAST(sum(option_revenue) AS DECIMAL(30,2)) AS option_revenue,
         CAST(sum(item_revenue) + sum(option_revenue) AS DECIMAL(30,2)) AS total_revenue
  FROM gold_fact_order_line GROUP BY item_category, item_name
)
"""

DAYPART_SALES_SQL = f"""
SELECT order_day_of_week AS day_of_week, hour(creation_time_utc) AS order_hour, count(*) AS order_count,
       CAST(sum(order_revenue) AS DECIMAL(30,2)) AS total_revenue, count(*) FILTER (WHERE is_loyalty) AS loyalty_orders,
       {_mean_sql('sum(order_revenue)', 'count(*)', money=True)} AS average_order_value
FROM gold_fact_order GROUP BY 1, 2
"""

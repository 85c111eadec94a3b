"""Customer metrics: lifetime value, RFM, spend change, gaps, scores, tiers and churn.

All per-customer measures come from one aggregate over the identified
orders. The analysis date is a one-row global aggregate attached by a
broadcast cross join, so the plan stays lazy. Scores and tiers are exact
global ranks computed range by range (see :mod:`orderlake.operators.ranking`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..context import RunContext
from ..functions.arithmetic import exact_mean
from ..operators.joins import attach_one_row
from ..sources.staging import stage
from ..operators.ranking import SortKey, choose_splits, global_rank, ntile_of, percent_rank_score

MONEY = "decimal(20,2)"

LIFETIME_COLUMNS = ["user_id", "first_order_timestamp", "last_order_timestamp", "lifetime_order_count",
                    "lifetime_revenue", "average_order_value", "days_since_last_order",
                    "loyalty_activity_group", "analysis_date"]

PROFILE_COLUMNS = [
    "user_id", "first_order_timestamp", "last_order_timestamp", "lifetime_order_count", "lifetime_revenue",
    "average_order_value", "rfm_frequency", "rfm_monetary", "recent_period_revenue", "prior_period_revenue",
    "average_gap_days", "analysis_date", "days_since_last_order", "spend_change_percent",
    "spend_change_status", "loyalty_activity_group", "rfm_recency_score", "rfm_frequency_score",
    "rfm_monetary_score", "clv_quintile", "clv_tier", "churn_status", "customer_segment",
    "rfm_lookback_days", "spend_period_days", "churn_threshold_days",
]


def analysis_date(orders: DataFrame) -> DataFrame:
    """One row: the latest order date over all orders, anonymous ones included."""
    return orders.agg(F.max("order_date").alias("analysis_date"))


def identified_orders(orders: DataFrame) -> DataFrame:
    """Orders with a customer; anonymous orders never enter customer metrics."""
    return orders.filter(F.col("user_id").isNotNull())


def customer_measures(orders: DataFrame, ctx: RunContext) -> DataFrame:
    """Every per-customer measure in one aggregate over the identified orders.

    The mean gap between consecutive orders needs no window: orders sorted
    by time have non-decreasing dates, so the gaps telescope to the days
    between the first and the last order, divided by orders minus one.
    """
    a = F.col("analysis_date")
    rfm_start = F.date_sub(a, ctx.rfm_lookback_days - 1)
    recent_start = F.date_sub(a, ctx.spend_period_days - 1)
    prior_end = F.date_sub(a, ctx.spend_period_days)
    prior_start = F.date_sub(a, 2 * ctx.spend_period_days - 1)
    d = F.col("order_date")
    revenue = F.col("order_revenue")
    zero = F.lit(0).cast(MONEY)
    base = attach_one_row(identified_orders(orders), analysis_date(orders))
    agg = base.groupBy("user_id").agg(
        F.min("creation_time_utc").alias("first_order_timestamp"),
        F.max("creation_time_utc").alias("last_order_timestamp"),
        F.count(F.lit(1)).alias("lifetime_order_count"),
        F.sum(revenue).alias("_revenue"),
        F.count_if(d >= rfm_start).alias("rfm_frequency"),
        F.sum(F.when(d >= rfm_start, revenue).otherwise(zero)).alias("_rfm_monetary"),
        F.sum(F.when(d >= recent_start, revenue).otherwise(zero)).alias("_recent"),
        F.sum(F.when((d >= prior_start) & (d <= prior_end), revenue).otherwise(zero)).alias("_prior"),
        F.bool_or("is_loyalty").alias("_loyal"),
        F.max("analysis_date").alias("analysis_date"),
    )
    n = F.col("lifetime_order_count")
    gap_total = F.datediff(F.to_date("last_order_timestamp"), F.to_date("first_order_timestamp"))
    recent, prior = F.col("recent_period_revenue"), F.col("prior_period_revenue")
    return agg.withColumns({
        "lifetime_revenue": F.col("_revenue").cast(MONEY),
        "average_order_value": exact_mean(F.col("_revenue"), n, money=True, as_double=False).cast(MONEY),
        "rfm_monetary": F.col("_rfm_monetary").cast(MONEY),
        "recent_period_revenue": F.col("_recent").cast(MONEY),
        "prior_period_revenue": F.col("_prior").cast(MONEY),
        "days_since_last_order": F.datediff(F.col("analysis_date"), F.to_date("last_order_timestamp")),
        "loyalty_activity_group": F.when(F.col("_loyal"), F.lit("HAS_LOYALTY_ACTIVITY"))
        .otherwise(F.lit("NO_LOYALTY_ACTIVITY")),
        "gap_count": (n - 1).cast("long"),
        "average_gap_days": F.when(n > 1, exact_mean(gap_total, n - 1)),
        "rfm_lookback_days": F.lit(ctx.rfm_lookback_days),
        "spend_period_days": F.lit(ctx.spend_period_days),
        "churn_threshold_days": F.lit(ctx.churn_threshold_days),
    }).withColumns({
        "spend_change_percent": F.when(
            prior > 0, F.round((recent - prior) / prior * 100, 2)).cast("decimal(28,2)"),
        "spend_change_status": F.when(prior > 0, F.lit("COMPARABLE")).otherwise(F.lit("NO_PRIOR_PERIOD_SPEND")),
    }).drop("_revenue", "_rfm_monetary", "_recent", "_prior", "_loyal")


def customer_lifetime_measures(measures: DataFrame) -> DataFrame:
    return measures.select(*LIFETIME_COLUMNS)


def rfm_measures(measures: DataFrame) -> DataFrame:
    return measures.select("user_id", "rfm_frequency", "rfm_monetary", "rfm_lookback_days")


def period_spend_change(measures: DataFrame) -> DataFrame:
    return measures.select("user_id", "recent_period_revenue", "prior_period_revenue", "spend_change_percent",
                           "spend_change_status", "spend_period_days")


def order_gaps(measures: DataFrame) -> DataFrame:
    return measures.select("user_id", "average_gap_days", "gap_count")


RECENCY_ORDER = [SortKey("days_since_last_order", ascending=False), SortKey("user_id")]
FREQUENCY_ORDER = [SortKey("rfm_frequency"), SortKey("user_id")]
MONETARY_ORDER = [SortKey("rfm_monetary"), SortKey("user_id")]
VALUE_ORDER = [SortKey("lifetime_revenue"), SortKey("user_id")]


def ranked_customers(measures: DataFrame, scores: bool = True, tiers: bool = True) -> DataFrame:
    """Add RFM scores and value tiers from exact global ranks.

    The measures are staged first (written once below the session's shared
    work folder) so counting, sampling split points and ranking read one
    stored copy instead of recomputing the facts.
    """
    base = stage(measures, name="customer-measures")
    total = base.count()
    spark = base.sparkSession
    ranges = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    orders = []
    if scores:
        orders += [("_recency_rank", RECENCY_ORDER), ("_frequency_rank", FREQUENCY_ORDER),
                   ("_monetary_rank", MONETARY_ORDER)]
    if tiers:
        orders.append(("_value_rank", VALUE_ORDER))
    splits = {name: choose_splits(base, keys, ranges, total) for name, keys in orders}
    # Rank a narrow projection (id and sort keys), then join the ranks back once, so the
    # per-range windows shuffle a few columns instead of whole customer rows.
    narrow = base.select("user_id", *sorted({k.column for _, keys in orders for k in keys} - {"user_id"}))
    for name, keys in orders:
        narrow = global_rank(narrow, keys, name, ranges=ranges, total=total, splits=splits[name], stored=base)
    out = base.join(narrow.select("user_id", *[name for name, _ in orders]), on="user_id", how="inner")
    return with_scores(out, F.lit(total), scores, tiers)


def with_scores(ranked: DataFrame, n: Column, scores: bool = True, tiers: bool = True) -> DataFrame:
    """Replace each customer's ranks among ``n`` by RFM scores and the value tier."""
    columns = {}
    if scores:
        columns.update({
            "rfm_recency_score": percent_rank_score(F.col("_recency_rank"), n),
            "rfm_frequency_score": percent_rank_score(F.col("_frequency_rank"), n),
            "rfm_monetary_score": percent_rank_score(F.col("_monetary_rank"), n),
        })
    if tiers:
        columns["clv_quintile"] = ntile_of(F.col("_value_rank"), n)
    out = ranked.withColumns(columns)
    if tiers:
        out = out.withColumn("clv_tier", F.when(F.col("clv_quintile") == 5, F.lit("HIGH"))
                             .when(F.col("clv_quintile") == 1, F.lit("LOW")).otherwise(F.lit("MEDIUM")))
    return out.drop("_recency_rank", "_frequency_rank", "_monetary_rank", "_value_rank")


def with_churn_and_segment(ranked: DataFrame) -> DataFrame:
    """Churn status and the first matching business segment."""
    days = F.col("days_since_last_order")
    threshold = F.col("churn_threshold_days")
    vip = ((F.col("rfm_recency_score") >= 4) & (F.col("rfm_frequency_score") >= 4)
           & (F.col("rfm_monetary_score") >= 4))
    return ranked.withColumns({
        "churn_status": F.when(days > threshold, F.lit("AT_RISK")).otherwise(F.lit("ACTIVE")),
        "customer_segment": F.when(vip, F.lit("VIP"))
        .when((F.col("lifetime_order_count") == 1) & (days <= threshold), F.lit("NEW_CUSTOMER"))
        .when(days > threshold, F.lit("CHURN_RISK"))
        .otherwise(F.lit("OTHER_ACTIVE")),
    })


def customer_profile(measures: DataFrame) -> DataFrame:
    """One row per identified customer with every measure, score, tier and label."""
    return with_churn_and_segment(ranked_customers(measures)).select(*PROFILE_COLUMNS)


def customer_daily_clv(orders: DataFrame) -> DataFrame:
    """Purchases per customer and purchase date with running count and value.

    The running window is partitioned by customer over daily rows, so a
    customer holds at most one row per calendar day however many orders it
    places.
    """
    daily = identified_orders(orders).groupBy("user_id", "order_date").agg(
        F.count(F.lit(1)).alias("daily_order_count"),
        F.sum("item_revenue").cast(MONEY).alias("daily_item_revenue"),
        F.sum("option_revenue").cast(MONEY).alias("daily_option_revenue"),
        F.sum("order_revenue").cast(MONEY).alias("daily_revenue"))
    running = Window.partitionBy("user_id").orderBy("order_date").rowsBetween(Window.unboundedPreceding, 0)
    out = daily.withColumns({
        "cumulative_order_count": F.sum("daily_order_count").over(running).cast("long"),
        "customer_lifetime_value": F.sum("daily_revenue").over(running).cast(MONEY),
    })
    return attach_one_row(out, analysis_date(orders)).select(
        "user_id", "order_date", "daily_order_count", "daily_item_revenue", "daily_option_revenue",
        "daily_revenue", "cumulative_order_count", "customer_lifetime_value", "analysis_date")


# Equivalent SQL (DuckDB dialect) reading the Gold views by name. Gaps use a
# lag window and ranks use window functions, independently of the plans above.

def _half_up(numerator: str, denominator: str) -> str:
    """SQL for ``numerator / denominator`` rounded half up to a whole number (integral inputs)."""
    return (f"(CASE WHEN ({numerator}) < 0 THEN -1 ELSE 1 END) * "
            f"((2 * abs(CAST({numerator} AS HUGEINT)) + CAST({denominator} AS HUGEINT)) "
            f"// (2 * CAST({denominator} AS HUGEINT)))")


CUSTOMER_MEASURES_SQL = f"""
SELECT c.*, g.average_gap_days, c.lifetime_order_count - 1 AS gap_count,
       CASE WHEN prior_period_revenue > 0 THEN CAST(
         {_half_up('(recent_period_revenue - prior_period_revenue) * 1000000', 'prior_period_revenue * 100')}
         AS DECIMAL(38,0)) * 0.01 END::DECIMAL(28,2) AS spend_change_percent,
       CASE WHEN prior_period_revenue > 0 THEN 'COMPARABLE' ELSE 'NO_PRIOR_PERIOD_SPEND' END
         AS spend_change_status
FROM (
  SELECT user_id, min(creation_time_utc) AS first_order_timestamp, max(creation_time_utc) AS last_order_timestamp,
         count(*) AS lifetime_order_count, CAST(sum(order_revenue) AS DECIMAL(20,2)) AS lifetime_revenue,
         CAST(CAST({_half_up('sum(order_revenue) * 100', 'count(*)')} AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2))
           AS average_order_value,
         count(*) FILTER (WHERE order_date >= a - ({{rfm}} - 1)) AS rfm_frequency,
         CAST(coalesce(sum(order_revenue) FILTER (WHERE order_date >= a - ({{rfm}} - 1)), 0) AS DECIMAL(20,2))
           AS rfm_monetary,
         CAST(coalesce(sum(order_revenue) FILTER (WHERE order_date >= a - ({{spend}} - 1)), 0) AS DECIMAL(20,2))
           AS recent_period_revenue,
         CAST(coalesce(sum(order_revenue) FILTER (WHERE order_date BETWEEN a - (2 * {{spend}} - 1)
                                                   AND a - {{spend}}), 0) AS DECIMAL(20,2)) AS prior_period_revenue,
         CAST(a - CAST(max(creation_time_utc) AS DATE) AS INTEGER) AS days_since_last_order,
         CASE WHEN bool_or(is_loyalty) THEN 'HAS_LOYALTY_ACTIVITY' ELSE 'NO_LOYALTY_ACTIVITY' END
           AS loyalty_activity_group,
         a AS analysis_date, {{rfm}} AS rfm_lookback_days, {{spend}} AS spend_period_days,
         {{churn}} AS churn_threshold_days
  FROM gold_fact_order, (SELECT max(order_date) AS a FROM gold_fact_order)
  WHERE user_id IS NOT NULL GROUP BY user_id, a
) c
LEFT JOIN (
  SELECT user_id, CAST({_half_up('sum(gap) * 100', 'count(gap)')} AS DOUBLE) / 100 AS average_gap_days
  FROM (SELECT user_id, CAST(creation_time_utc AS DATE) - CAST(lag(creation_time_utc) OVER (
               PARTITION BY user_id ORDER BY creation_time_utc, order_id) AS DATE) AS gap
        FROM gold_fact_order WHERE user_id IS NOT NULL)
  GROUP BY user_id HAVING count(gap) > 0
) g USING (user_id)
""".format(rfm=365, spend=90, churn=45)

CUSTOMER_PROFILE_SQL = """
SELECT *, CASE WHEN days_since_last_order > churn_threshold_days THEN 'AT_RISK' ELSE 'ACTIVE' END AS churn_status,
       CASE WHEN rfm_recency_score >= 4 AND rfm_frequency_score >= 4 AND rfm_monetary_score >= 4 THEN 'VIP'
            WHEN lifetime_order_count = 1 AND days_since_last_order <= churn_threshold_days THEN 'NEW_CUSTOMER'
            WHEN days_since_last_order > churn_threshold_days THEN 'CHURN_RISK'
            ELSE 'OTHER_ACTIVE' END AS customer_segment
FROM (
  SELECT *, CASE clv_quintile WHEN 5 THEN 'HIGH' WHEN 1 THEN 'LOW' ELSE 'MEDIUM' END AS clv_tier
  FROM (
    SELECT m.*,
      CAST(CASE WHEN n = 1 THEN 1 ELSE least(5, 5 * (row_number() OVER (ORDER BY days_since_last_order DESC, user_id) - 1)
                // (n - 1) + 1) END AS INTEGER) AS rfm_recency_score,
      CAST(CASE WHEN n = 1 THEN 1 ELSE least(5, 5 * (row_number() OVER (ORDER BY rfm_frequency, user_id) - 1)
                // (n - 1) + 1) END AS INTEGER) AS rfm_frequency_score,
      CAST(CASE WHEN n = 1 THEN 1 ELSE least(5, 5 * (row_number() OVER (ORDER BY rfm_monetary, user_id) - 1)
                // (n - 1) + 1) END AS INTEGER) AS rfm_monetary_score,
      CAST(ntile(5) OVER (ORDER BY lifetime_revenue, user_id) AS INTEGER) AS clv_quintile
    FROM customer_measures m, (SELECT count(*) AS n FROM customer_measures)
  )
)
"""

CUSTOMER_DAILY_CLV_SQL = """
SELECT user_id, order_date, daily_order_count, daily_item_revenue, daily_option_revenue, daily_revenue,
       CAST(sum(daily_order_count) OVER w AS BIGINT) AS cumulative_order_count,
       CAST(sum(daily_revenue) OVER w AS DECIMAL(20,2)) AS customer_lifetime_value,
       (SELECT max(order_date) FROM gold_fact_order) AS analysis_date
FROM (
  SELECT user_id, order_date, count(*) AS daily_order_count,
         CAST(sum(item_revenue) AS DECIMAL(20,2)) AS daily_item_revenue,
         CAST(sum(option_revenue) AS DECIMAL(20,2)) AS daily_option_revenue,
         CAST(sum(order_revenue) AS DECIMAL(20,2)) AS daily_revenue
  FROM gold_fact_order WHERE user_id IS NOT NULL GROUP BY user_id, order_date
)
WINDOW w AS (PARTITION BY user_id ORDER BY order_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

CUSTOMER_VIEWS = [("customer_measures", CUSTOMER_MEASURES_SQL), ("customer_profile", CUSTOMER_PROFILE_SQL)]

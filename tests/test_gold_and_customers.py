import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from orderlake.context import RunContext
from orderlake.operators.gates import GateError, fail_on_rows
from orderlake.plans import customers
from orderlake.plans.workload import OrderWorkload
from tests.helpers import ITEM_COLUMNS, OPTION_COLUMNS, calendar_2023, line, option, text_frame


def _workload(spark, items, options):
    return OrderWorkload({"order_items": text_frame(spark, ITEM_COLUMNS, items),
                          "order_item_options": text_frame(spark, OPTION_COLUMNS, options),
                          "date_dim": calendar_2023(spark)})


def test_line_revenue_never_multiplies_quantity_and_counts_repeats(spark):
    w = _workload(spark, [line(item_price="11.98", item_quantity="2")], [option(), option(), option()])
    fact = w.fact_order_line.first()
    assert fact.line_revenue == Decimal("13.48")
    assert (fact.option_row_count, fact.repeated_option_occurrence_count, fact.has_repeated_options) == (3, 2, True)
    assert fact.is_holiday is True and fact.holiday_name == "Spring Day"
    checks = {r.check_name: r.passed for r in w.reconciliation_checks.collect()}
    assert all(checks.values()) and len(checks) == 7


def test_order_outside_calendar_is_kept_without_holiday(spark):
    w = _workload(spark, [line(creation_time_utc="2021-06-01 08:00:00")], [])
    fact = w.fact_order_line.first()
    assert (fact.date_dimension_match, fact.is_holiday, fact.holiday_name) == (False, False, None)
    assert fact.option_revenue == Decimal("0.00")


def test_mixed_user_nulls_stop_gold(spark):
    w = _workload(spark, [line(lineitem_id="a"), line(lineitem_id="b", user_id=None)], [])
    conflicts = w.order_header_conflicts.collect()
    assert len(conflicts) == 1 and conflicts[0].mixed_user_nulls and not conflicts[0].user_id_conflict
    with pytest.raises(GateError):
        fail_on_rows(w.order_header_conflicts, "header conflicts")


def test_one_order_in_two_categories_counts_in_each_daily_row(spark):
    w = _workload(spark, [line(lineitem_id="a", item_category="Burgers"),
                          line(lineitem_id="b", item_category="Drinks")], [])
    rows = w.daily_sales.collect()
    assert len(rows) == 2 and all(r.order_count == 1 and r.identified_customer_count == 1 for r in rows)
    assert w.fact_order.first().line_count == 2


def _orders(spark, rows):
    """Order facts from (user_id, order_id, timestamp, revenue) tuples (invented values)."""
    df = spark.createDataFrame(rows, "user_id string, order_id string, ts string, rev string")
    return df.select("user_id", "order_id", F.to_timestamp("ts").alias("creation_time_utc"),
                     F.to_date(F.to_timestamp("ts")).alias("order_date"),
                     F.col("rev").cast("decimal(20,2)").alias("order_revenue"),
                     F.lit(False).alias("is_loyalty"))


def test_period_boundaries_and_churn_threshold(spark):
    a = dt.date(2024, 2, 21)
    def day(n):
        return (a - dt.timedelta(days=n)).isoformat() + " 10:00:00"
    rows = [("anchor", "o0", day(0), "1.00"), ("r89", "o1", day(89), "10.00"), ("p90", "o2", day(90), "10.00"),
            ("p179", "o3", day(179), "10.00"), ("n180", "o4", day(180), "10.00"), ("in364", "o5", day(364), "5.00"),
            ("out365", "o6", day(365), "5.00"), ("a45", "o7", day(45), "1.00"), ("a46", "o8", day(46), "1.00")]
    m = {r.user_id: r for r in customers.customer_measures(_orders(spark, rows), RunContext()).collect()}
    assert m["r89"].recent_period_revenue == Decimal("10.00") and m["r89"].prior_period_revenue == 0
    assert m["p90"].prior_period_revenue == Decimal("10.00") and m["p179"].prior_period_revenue == Decimal("10.00")
    assert m["n180"].recent_period_revenue == 0 and m["n180"].prior_period_revenue == 0
    assert m["in364"].rfm_frequency == 1 and m["out365"].rfm_frequency == 0
    assert m["p90"].spend_change_percent == Decimal("-100.00") and m["p90"].spend_change_status == "COMPARABLE"
    assert m["r89"].spend_change_status == "NO_PRIOR_PERIOD_SPEND" and m["r89"].spend_change_percent is None
    profile = {r.user_id: r for r in customers.with_churn_and_segment(
        customers.ranked_customers(customers.customer_measures(_orders(spark, rows), RunContext()))).collect()}
    assert profile["a45"].churn_status == "ACTIVE" and profile["a46"].churn_status == "AT_RISK"


def test_gap_mean_equals_lag_window(spark):
    import random
    random.seed(4)
    rows = []
    for u in range(30):
        for k in range(random.randint(1, 6)):
            rows.append((f"u{u}", f"o{u}_{k}", f"2023-0{random.randint(1, 9)}-1{random.randint(0, 9)} "
                         f"{random.randint(10, 23)}:00:00", "1.00"))
    orders = _orders(spark, rows)
    got = {r.user_id: r.average_gap_days for r in customers.order_gaps(
        customers.customer_measures(orders, RunContext())).collect()}
    w = Window.partitionBy("user_id").orderBy("creation_time_utc", "order_id")
    lagged = orders.withColumn("gap", F.datediff("order_date", F.lag("order_date").over(w)))
    ref = {r.user_id: r.g for r in lagged.groupBy("user_id").agg(F.round(F.avg("gap"), 2).alias("g")).collect()}
    assert got == ref


def test_seven_equal_revenues_get_tiles_by_user_id(spark):
    rows = [(f"c{i}", f"o{i}", "2023-05-01 10:00:00", "9.99") for i in range(7)]
    ranked = customers.ranked_customers(customers.customer_measures(_orders(spark, rows), RunContext()))
    tiles = [r.clv_quintile for r in ranked.orderBy("user_id").collect()]
    assert tiles == [1, 1, 2, 2, 3, 4, 5]


def test_lone_customer_scores_one_and_is_low(spark):
    ranked = customers.ranked_customers(customers.customer_measures(
        _orders(spark, [("solo", "o1", "2023-05-01 10:00:00", "3.00")]), RunContext())).first()
    assert (ranked.rfm_recency_score, ranked.rfm_frequency_score, ranked.rfm_monetary_score, ranked.clv_tier) == \
        (1, 1, 1, "LOW")

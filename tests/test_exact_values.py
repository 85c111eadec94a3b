"""Results worked out by hand for inputs that the sample tables lack."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from helpers import ITEM_COLUMNS, calendar_2023, line, text_frame
from orderlake.functions.cleaning import parse_utc_timestamp
from orderlake.plans import gold, profiling, reports


def landed(spark, text, name="landing/order_items/a.csv"):
    return spark.createDataFrame([(name, bytearray(text.encode()))], "path string, content binary")


def test_long_fractions_are_times(spark):
    got = spark.range(1).select(parse_utc_timestamp(F.lit("2023-01-01T10:00:00.123456789Z")).cast("string")).first()[0]
    assert got == "2023-01-01 10:00:00.123456"


def test_tier_shares_come_from_exact_totals(spark):
    rows = [("Top", 1, Decimal("10.40")), ("Low", 1, Decimal("5.09"))]
    schema = "clv_tier string, lifetime_order_count long, lifetime_revenue decimal(20,2)"
    share = lambda r: {x.clv_tier: x.identified_revenue_percent for x in reports.clv_tier_summary(
        spark.createDataFrame(r, schema)).collect()}
    assert share(rows) == {"Top": 67.14, "Low": 32.86}
    assert share([("Top", 1, Decimal("0.30")), ("Low", 1, Decimal("0.10"))]) == {"Top": 75.0, "Low": 25.0}


def test_price_comparison_takes_only_finite_quantities(spark):
    rows = [line(item_price="10", item_quantity=q) for q in ("1", "2.5", "NaN", "99999999999", "Infinity", "-1")]
    got = profiling.price_quantity_comparison(text_frame(spark, ITEM_COLUMNS, rows)).collect()
    assert sorted(r.item_quantity for r in got) == [2.5, 99999999999.0]


def test_empty_table_has_a_profile(spark):
    got = profiling.column_profile({"date_dim": calendar_2023(spark).limit(0)}).collect()
    assert len(got) == 8 and {(r.row_count, r.null_percent, r.complete_and_unique_single_column) for r in got} == {(0, 0.0, "no")}


def order_lines(spark, users):
    base = dict(item_revenue=Decimal(2), option_revenue=Decimal(1), line_revenue=Decimal(3), item_quantity=1,
                option_quantity=0, option_row_count=0, repeated_option_occurrence_count=0, has_repeated_options=False)
    text = [c for c in dict.fromkeys([*gold.ORDER_HEADER_COLUMNS, *gold.DAILY_SALES_KEYS]) if c not in ("user_id", "order_id")]
    frame = spark.createDataFrame([("o1", u) for u in users], "order_id string, user_id string")
    return frame.withColumns({c: F.lit("x") for c in text} | {k: F.lit(v) for k, v in base.items()})


def test_order_with_two_users(spark):
    lines = order_lines(spark, ["u1", "u2", "u2"])
    sales = gold.daily_sales(lines).first()
    assert (sales.order_count, sales.identified_customer_count, sales.line_count) == (1, 2, 3)
    assert gold.fact_order(order_lines(spark, ["u1", "u1"])).first().line_count == 2
    with pytest.raises(Exception, match="disagree on its header: o1"):
        gold.fact_order(lines).collect()

"""How often rows are shuffled on their way from source rows to orders and sales."""

import os

from pyspark.sql import functions as F
from orderlake.operators.duplicates import flag_duplicate_keys, repeat_groups_in_place
from orderlake.operators.joins import split_by_keys
from orderlake.plans import gold, silver
from orderlake.plans.workload import OrderWorkload
from orderlake.session import apply_session_defaults
from orderlake.sources.staging import briefly_kept, stage

from helpers import ITEM_COLUMNS, OPTION_COLUMNS, calendar_2023, line, option, text_frame


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]


def line_fact(spark):
    """Two orders of made-up lines, one line with a repeated option."""
    apply_session_defaults(spark)
    dates = silver.silver_date_dim(calendar_2023(spark))
    items = stage(silver.silver_order_items(text_frame(spark, ITEM_COLUMNS, [
        line(), line(lineitem_id="l2"), line(order_id="o2", lineitem_id="l3", user_id="u2")]), dates))
    options = stage(silver.silver_order_item_options(text_frame(spark, OPTION_COLUMNS, [option(), option()]), items))
    return gold.fact_order_line(items, gold.option_summary(options), dates)


def test_rows_stay_in_place_when_few_keys_are_repeated(spark):
    rows = spark.range(1000).select((F.col("id") % 999).cast("string").alias("key"), F.lit("x").alias("value"))
    flagged = flag_duplicate_keys(rows, "key", "again")
    assert "Exchange hashpartitioning" not in plan(flagged)
    assert flagged.where("again").count() == 2


def test_lines_are_not_shuffled_again_for_orders(spark):
    lines = line_fact(spark)
    orders = gold.fact_order(lines)
    assert plan(orders).count("Exchange hashpartitioning") == plan(lines).count("Exchange hashpartitioning")
    assert {(r.order_id, r.line_count, str(r.order_revenue)) for r in orders.collect()} == {("o1", 2, "21.00"), ("o2", 1, "10.00")}


def test_sales_count_orders_and_customers_without_copies_of_the_rows(spark):
    lines = line_fact(spark)
    sales = gold.daily_sales(lines)
    assert "Expand" not in plan(sales)
    assert plan(sales).count("Exchange hashpartitioning") == plan(lines).count("Exchange hashpartitioning") + 1
    row = sales.first()
    assert (row.order_count, row.identified_customer_count, row.line_count, row.order_year) == (2, 2, 3, 2023)


def test_an_order_of_two_customers_counts_once(spark):
    lines = line_fact(spark).withColumn("user_id", F.col("lineitem_id"))
    row = gold.daily_sales(lines).first()
    assert (row.order_count, row.identified_customer_count) == (2, 3)


def test_stored_lines_are_shuffled_once_for_sales(spark):
    lines = line_fact(spark).withColumn("user_id", F.col("lineitem_id"))
    sales = gold.daily_sales(stage(lines), by_order=False)
    assert plan(sales).count("Exchange hashpartitioning") == 1
    assert sales.collect() == gold.daily_sales(lines).collect()


def test_rows_without_a_copy_stay_in_place_when_repeats_are_grouped(spark):
    rows = spark.range(100, numPartitions=4).select(F.when(F.col("id") >= 2, F.col("id")).alias("k"), F.lit("x").alias("v"))
    placed = rows.filter("k is not null").withColumn("v", F.spark_partition_id())
    groups = repeat_groups_in_place(placed, ["k", "v"], "n")
    assert groups.where(F.col("v") == F.spark_partition_id()).count() == 98
    assert sorted(r.n for r in repeat_groups_in_place(rows, ["k", "v"], "n").collect()) == [1] * 98 + [2]


def test_only_rows_near_wanted_keys_are_moved(spark):
    rows = spark.range(100, numPartitions=4).select(F.when(F.col("id") > 0, F.col("id")).alias("k")).withColumn("at", F.spark_partition_id())
    wanted = stage(spark.createDataFrame([(7,), (500,)], "k long"))
    found, others = split_by_keys(rows, wanted, ["k"])
    assert [r.k for r in found.collect()] == [7]
    assert others.count() == 99 and others.where(F.col("at") == F.spark_partition_id()).count() == 99


def test_option_totals_are_shuffled_once_and_count_every_repeat(spark):
    apply_session_defaults(spark)
    items = stage(silver.silver_order_items(text_frame(spark, ITEM_COLUMNS, [line()]), silver.silver_date_dim(calendar_2023(spark))))
    options = stage(silver.silver_order_item_options(text_frame(spark, OPTION_COLUMNS, [option(), option(), option(option_name="Mustard")]), items))
    totals = gold.option_summary(options)
    assert plan(totals.repartition("order_id")).count("Exchange hashpartitioning") == 1
    row = totals.first()
    assert (str(row.option_revenue), row.option_quantity, row.option_row_count, row.repeated_option_occurrence_count) == ("1.50", 3, 3, 1)


def test_kept_lines_are_not_shuffled_again_for_orders(spark):
    with briefly_kept(line_fact(spark)) as lines:
        assert lines.count() == 3
        orders = gold.fact_order(lines, headers_checked=True)
        shuffles = lambda df: df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")
        assert shuffles(orders) == shuffles(lines.select("order_id"))
        assert orders.count() == 2


def test_categories_of_an_order_are_moved_together_for_sales(spark):
    lines = line_fact(spark).withColumn("item_category", F.col("lineitem_id"))
    for sales in (gold.daily_sales(lines), gold.daily_sales(stage(lines), by_order=False)):
        shuffles = [x for x in plan(sales).splitlines() if "Exchange hashpartitioning(order_date" in x]
        assert len(shuffles) == 1 and "item_category" not in shuffles[0].split("REPARTITION")[0]
        assert sorted((r.item_category, r.order_count) for r in sales.collect()) == [("l1", 1), ("l2", 1), ("l3", 1)]


def test_checks_keep_fact_lines_only_for_their_run(spark, scratch):
    apply_session_defaults(spark)
    sources = {"date_dim": calendar_2023(spark), "order_items": text_frame(spark, ITEM_COLUMNS, [line(), line(lineitem_id="l2")]),
               "order_item_options": text_frame(spark, OPTION_COLUMNS, [option(), option()])}
    layers = frozenset({"silver_order_items", "silver_order_item_options", "fact_order_line", "fact_order"})
    checks = OrderWorkload(sources, stage_dir=scratch, staged=layers).reconciliation_checks.collect()
    assert [r.passed for r in checks] == [True] * 7 and str(checks[4].left_value) == "21.00"
    assert set(os.listdir(scratch)) == layers - {"fact_order_line"}
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()

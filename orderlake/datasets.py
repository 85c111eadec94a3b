"""Named datasets computed from a folder of source tables.

Each function takes a session and the folder holding the raw tables
(``order_items``, ``order_item_options``, ``date_dim``, ``run_manifests``,
``landed_files`` as Parquet) and returns the dataset as a lazy DataFrame
built by the library's operators. The ``*_SQL`` constants beside them
state the same results in DuckDB SQL over the raw tables, for testing.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession

from .context import RunContext
from .functions.sqltext import with_views
from .plans import (audit, baskets, churn, customer_history, customers, gold, incremental, jobs, landing, prices,
                    profiling, reports, silver, table_load)
from .plans.workload import OrderWorkload
from .session import apply_session_defaults, new_run_folder
from .sources.snapshots import read_snapshot
from .sources.tables import (DATE_DIM, LANDED_EXPORTS, LANDED_FILES, ORDER_ITEM_OPTIONS, ORDER_ITEMS, RUN_MANIFESTS, read_late,
                             read_sources, read_table)


def dataset(fn):
    """Mark a dataset function; it runs with the session settings the library relies on (UTC, ANSI)."""
    @functools.wraps(fn)
    def run(spark: SparkSession, root: str) -> DataFrame:
        apply_session_defaults(spark)
        return fn(spark, root)
    return run


# Frames that more than one step of a dataset reads, and are therefore stored once.
LINES = frozenset({"silver_order_items"})
ORDERS = frozenset({"silver_order_items", "fact_order"})
ALL_LAYERS = frozenset({"silver_order_items", "silver_order_item_options", "fact_order"})


def workload(spark: SparkSession, root: str, staged: frozenset[str] = frozenset()) -> OrderWorkload:
    """The workload over ``root``; the ``staged`` frames are stored in a fresh folder below the shared work folder."""
    stage_dir = new_run_folder(spark, "stage") if staged else None
    return OrderWorkload.from_folder(spark, root, stage_dir=stage_dir, staged=staged)


_CORE_VIEWS = silver.SILVER_VIEWS + gold.GOLD_VIEWS + customers.CUSTOMER_VIEWS + [
    ("gold_customer_daily_clv", customers.CUSTOMER_DAILY_CLV_SQL),
    ("monthly_sales", reports.MONTHLY_SALES_SQL),
    ("top_customer_clv_evolution", reports.TOP_CUSTOMER_CLV_EVOLUTION_SQL),
]


def _sql(final: str) -> str:
    return with_views(_CORE_VIEWS, final)


def _select(view: str, columns: list[str]) -> str:
    return _sql(f"SELECT {', '.join(columns)} FROM {view}")


# Silver

@dataset
def silver_date_dim(spark: SparkSession, root: str) -> DataFrame:
    return workload(spark, root).silver_dates


@dataset
def silver_order_items(spark: SparkSession, root: str) -> DataFrame:
    return workload(spark, root).silver_items


@dataset
def silver_order_item_options(spark: SparkSession, root: str) -> DataFrame:
    return workload(spark, root).silver_options


@dataset
def option_repeat_stats(spark: SparkSession, root: str) -> DataFrame:
    return silver.option_repeat_stats(read_sources(spark, root)[ORDER_ITEM_OPTIONS])


@dataset
def option_orphan_stats(spark: SparkSession, root: str) -> DataFrame:
    w = workload(spark, root, LINES)
    return silver.option_orphan_stats(w.silver_options, w.silver_items)


SILVER_DATE_DIM_SQL = _sql("SELECT * FROM silver_date_dim")
SILVER_ORDER_ITEMS_SQL = _sql("SELECT * FROM silver_order_items")
SILVER_ORDER_ITEM_OPTIONS_SQL = _sql("SELECT * FROM silver_order_item_options")
OPTION_REPEAT_STATS_SQL = _sql(silver.OPTION_REPEAT_STATS_SQL)
OPTION_ORPHAN_STATS_SQL = _sql(silver.OPTION_ORPHAN_STATS_SQL)


# Gold

@dataset
def option_summary(spark: SparkSession, root: str) -> DataFrame:
    return workload(spark, root, LINES).option_summary


@dataset
def gold_fact_order_line(spark: SparkSession, root: str) -> DataFrame:
    return workload(spark, root, LINES).fact_order_line


@dataset
def gold_fact_order(spark: SparkSession, root: str) -> DataFrame:
    return workload(spark, root, LINES).fact_order


@dataset
def gold_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    return workload(spark, root, LINES).daily_sales


@dataset
def order_header_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return workload(spark, root).order_header_conflicts


@dataset
def gold_reconciliation_checks(spark: SparkSession, root: str) -> DataFrame:
    return workload(spark, root, ALL_LAYERS).reconciliation_checks


@dataset
def gold_customer_daily_clv(spark: SparkSession, root: str) -> DataFrame:
    return workload(spark, root, ORDERS).customer_daily_clv


@dataset
def gold_customer_profile(spark: SparkSession, root: str) -> DataFrame:
    return workload(spark, root, ORDERS).customer_profile


OPTION_SUMMARY_SQL = _sql("SELECT * FROM option_summary")
GOLD_FACT_ORDER_LINE_SQL = _sql("SELECT * FROM gold_fact_order_line")
GOLD_FACT_ORDER_SQL = _sql("SELECT * FROM gold_fact_order")
GOLD_DAILY_SALES_SQL = _sql("SELECT * FROM gold_daily_sales")
ORDER_HEADER_CONFLICTS_SQL = _sql(gold.ORDER_HEADER_CONFLICTS_SQL)
GOLD_CUSTOMER_DAILY_CLV_SQL = _sql("SELECT * FROM gold_customer_daily_clv")
GOLD_CUSTOMER_PROFILE_SQL = _select("customer_profile", customers.PROFILE_COLUMNS)


# Customers

@dataset
def analysis_date(spark: SparkSession, root: str) -> DataFrame:
    # Every accepted line belongs to an order of the same date, so no order needs to be built.
    return customers.analysis_date(workload(spark, root).accepted_items.withColumnRenamed("_order_date", "order_date"))


@dataset
def customer_lifetime_measures(spark: SparkSession, root: str) -> DataFrame:
    return customers.customer_lifetime_measures(workload(spark, root, ORDERS).customer_measures)


@dataset
def rfm_measures(spark: SparkSession, root: str) -> DataFrame:
    return customers.rfm_measures(workload(spark, root, ORDERS).customer_measures)


@dataset
def period_spend_change(spark: SparkSession, root: str) -> DataFrame:
    return customers.period_spend_change(workload(spark, root, ORDERS).customer_measures)


@dataset
def order_gaps(spark: SparkSession, root: str) -> DataFrame:
    return customers.order_gaps(workload(spark, root, ORDERS).customer_measures)


@dataset
def rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    ranked = customers.ranked_customers(workload(spark, root, ORDERS).customer_measures, scores=True, tiers=False)
    return ranked.select("user_id", "rfm_recency_score", "rfm_frequency_score", "rfm_monetary_score")


@dataset
def clv_tiers(spark: SparkSession, root: str) -> DataFrame:
    ranked = customers.ranked_customers(workload(spark, root, ORDERS).customer_measures, scores=False, tiers=True)
    return ranked.select("user_id", "clv_quintile", "clv_tier")


@dataset
def churn_and_segments(spark: SparkSession, root: str) -> DataFrame:
    return workload(spark, root, ORDERS).customer_profile.select("user_id", "churn_status", "customer_segment",
                                                         "churn_threshold_days")


ANALYSIS_DATE_SQL = _sql("SELECT max(order_date) AS analysis_date FROM gold_fact_order")
CUSTOMER_LIFETIME_MEASURES_SQL = _select("customer_measures", customers.LIFETIME_COLUMNS)
RFM_MEASURES_SQL = _select("customer_measures", ["user_id", "rfm_frequency", "rfm_monetary", "rfm_lookback_days"])
PERIOD_SPEND_CHANGE_SQL = _select("customer_measures", [
    "user_id", "recent_period_revenue", "prior_period_revenue", "spend_change_percent", "spend_change_status",
    "spend_period_days"])
ORDER_GAPS_SQL = _select("customer_measures", ["user_id", "average_gap_days", "gap_count"])
RFM_SCORES_SQL = _select("customer_profile", ["user_id", "rfm_recency_score", "rfm_frequency_score",
                                              "rfm_monetary_score"])
CLV_TIERS_SQL = _select("customer_profile", ["user_id", "clv_quintile", "clv_tier"])
CHURN_AND_SEGMENTS_SQL = _select("customer_profile", ["user_id", "churn_status", "customer_segment",
                                                      "churn_threshold_days"])


@dataset
def customer_snapshot_backfill(spark: SparkSession, root: str) -> DataFrame:
    w = workload(spark, root, ORDERS)
    return customer_history.store_history(customer_history.customer_history(w.fact_order, w.ctx), new_run_folder(spark, "customer-history"))


@dataset
def customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return customer_history.cohort_retention(workload(spark, root, ORDERS).fact_order)


@dataset
def customer_churn_prediction(spark: SparkSession, root: str) -> DataFrame:
    return churn.churn_prediction(workload(spark, root, ORDERS).fact_order, RunContext())


CUSTOMER_SNAPSHOT_BACKFILL_SQL = _sql(customer_history.CUSTOMER_HISTORY_SQL)
CUSTOMER_COHORT_RETENTION_SQL = _sql(f"SELECT * FROM ({customer_history.COHORT_RETENTION_SQL})")


# Reports and dashboard datasets

@dataset
def sales_overview(spark: SparkSession, root: str) -> DataFrame:
    return reports.sales_overview(workload(spark, root, LINES).fact_order)


@dataset
def customer_overview(spark: SparkSession, root: str) -> DataFrame:
    return reports.customer_overview(workload(spark, root, ORDERS).customer_profile)


@dataset
def monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_trend(workload(spark, root, LINES).fact_order)


@dataset
def clv_tier_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return reports.clv_tier_breakdown(workload(spark, root, ORDERS).customer_profile)


@dataset
def segment_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return reports.segment_breakdown(workload(spark, root, ORDERS).customer_profile)


@dataset
def loyalty_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return reports.loyalty_breakdown(workload(spark, root, LINES).fact_order)


@dataset
def sales_channels(spark: SparkSession, root: str) -> DataFrame:
    return reports.sales_channels(workload(spark, root, LINES).fact_order)


@dataset
def location_overview(spark: SparkSession, root: str) -> DataFrame:
    return reports.location_overview(workload(spark, root, LINES).fact_order)


@dataset
def loyalty_shares(spark: SparkSession, root: str) -> DataFrame:
    return reports.loyalty_shares(workload(spark, root, LINES).fact_order)


@dataset
def top_locations(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_locations(workload(spark, root, LINES).fact_order)


@dataset
def clv_tier_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.clv_tier_summary(workload(spark, root, ORDERS).customer_profile)


@dataset
def rfm_segment_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.rfm_segment_summary(workload(spark, root, ORDERS).customer_profile)


@dataset
def monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_sales(workload(spark, root, LINES).fact_order)


@dataset
def loyalty_performance(spark: SparkSession, root: str) -> DataFrame:
    return reports.loyalty_performance(workload(spark, root, LINES).fact_order)


@dataset
def location_performance(spark: SparkSession, root: str) -> DataFrame:
    return reports.location_performance(workload(spark, root, ORDERS).fact_order)


@dataset
def discount_data_availability(spark: SparkSession, root: str) -> DataFrame:
    return reports.discount_data_availability(workload(spark, root, LINES).fact_order)


@dataset
def top_customers(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_customers(workload(spark, root, ORDERS).customer_profile)


@dataset
def top_customer_clv_evolution(spark: SparkSession, root: str) -> DataFrame:
    w = workload(spark, root, ORDERS)
    return reports.top_customer_clv_evolution(w.customer_measures, w.customer_daily_clv)


@dataset
def clv_evolution_summary(spark: SparkSession, root: str) -> DataFrame:
    w = workload(spark, root, ORDERS)
    return reports.clv_evolution_summary(reports.top_customer_clv_evolution(w.customer_measures,
                                                                            w.customer_daily_clv))


@dataset
def monthly_coverage(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_coverage(reports.monthly_sales(workload(spark, root, LINES).fact_order))


@dataset
def recent_months(spark: SparkSession, root: str) -> DataFrame:
    return reports.recent_months(reports.monthly_sales(workload(spark, root, LINES).fact_order))


@dataset
def customer_display_labels(spark: SparkSession, root: str) -> DataFrame:
    return reports.customer_display_labels(workload(spark, root, ORDERS).customer_profile)


SALES_OVERVIEW_SQL = _sql(reports.SALES_OVERVIEW_SQL)
CUSTOMER_OVERVIEW_SQL = _sql(reports.CUSTOMER_OVERVIEW_SQL)
MONTHLY_TREND_SQL = _sql(reports.MONTHLY_TREND_SQL)
CLV_TIER_BREAKDOWN_SQL = _sql(reports.CLV_TIER_BREAKDOWN_SQL)
SEGMENT_BREAKDOWN_SQL = _sql(reports.SEGMENT_BREAKDOWN_SQL)
LOYALTY_BREAKDOWN_SQL = _sql(reports.LOYALTY_BREAKDOWN_SQL)
SALES_CHANNELS_SQL = _sql(reports.SALES_CHANNELS_SQL)
LOCATION_OVERVIEW_SQL = _sql(reports.LOCATION_OVERVIEW_SQL)
LOYALTY_SHARES_SQL = _sql(reports.LOYALTY_SHARES_SQL)
TOP_LOCATIONS_SQL = _sql(reports.TOP_LOCATIONS_SQL)
CLV_TIER_SUMMARY_SQL = _sql(reports.CLV_TIER_SUMMARY_SQL)
RFM_SEGMENT_SUMMARY_SQL = _sql(reports.RFM_SEGMENT_SUMMARY_SQL)
MONTHLY_SALES_SQL = _sql("SELECT * FROM monthly_sales")
LOYALTY_PERFORMANCE_SQL = _sql(reports.LOYALTY_PERFORMANCE_SQL)
LOCATION_PERFORMANCE_SQL = _sql(reports.LOCATION_PERFORMANCE_SQL)
DISCOUNT_DATA_AVAILABILITY_SQL = _sql(reports.DISCOUNT_DATA_AVAILABILITY_SQL)
TOP_CUSTOMERS_SQL = _sql(reports.TOP_CUSTOMERS_SQL)
TOP_CUSTOMER_CLV_EVOLUTION_SQL = _sql("SELECT * FROM top_customer_clv_evolution")
CLV_EVOLUTION_SUMMARY_SQL = _sql(reports.CLV_EVOLUTION_SUMMARY_SQL)
MONTHLY_COVERAGE_SQL = _sql(reports.MONTHLY_COVERAGE_SQL)
RECENT_MONTHS_SQL = _sql(reports.RECENT_MONTHS_SQL)
CUSTOMER_DISPLAY_LABELS_SQL = _sql(reports.CUSTOMER_DISPLAY_LABELS_SQL)


# Source profiling and investigation

@dataset
def duplicate_row_stats(spark: SparkSession, root: str) -> DataFrame:
    return profiling.duplicate_row_stats(read_sources(spark, root))


@dataset
def column_profile(spark: SparkSession, root: str) -> DataFrame:
    return profiling.column_profile(read_sources(spark, root))


@dataset
def column_samples(spark: SparkSession, root: str) -> DataFrame:
    return profiling.column_samples(read_sources(spark, root))


@dataset
def candidate_key_checks(spark: SparkSession, root: str) -> DataFrame:
    return profiling.candidate_key_checks(read_sources(spark, root))


@dataset
def relationship_checks(spark: SparkSession, root: str) -> DataFrame:
    return profiling.relationship_checks(read_sources(spark, root))


@dataset
def date_range_summary(spark: SparkSession, root: str) -> DataFrame:
    src = read_sources(spark, root)
    return profiling.date_range_summary(src[ORDER_ITEMS], src[DATE_DIM])


@dataset
def date_coverage_by_year(spark: SparkSession, root: str) -> DataFrame:
    src = read_sources(spark, root)
    return profiling.date_coverage_by_year(src[ORDER_ITEMS], src[DATE_DIM])


@dataset
def exception_summary(spark: SparkSession, root: str) -> DataFrame:
    src = read_sources(spark, root)
    return profiling.exception_summary(src[ORDER_ITEMS], src[ORDER_ITEM_OPTIONS])


@dataset
def price_quantity_comparison(spark: SparkSession, root: str) -> DataFrame:
    return profiling.price_quantity_comparison(read_table(spark, root, ORDER_ITEMS))


@dataset
def top_price_examples(spark: SparkSession, root: str) -> DataFrame:
    return profiling.top_price_examples(profiling.price_quantity_comparison(read_table(spark, root, ORDER_ITEMS)))


@dataset
def revenue_logic_summary(spark: SparkSession, root: str) -> DataFrame:
    src = read_sources(spark, root)
    return profiling.revenue_logic_summary(src[ORDER_ITEMS], src[ORDER_ITEM_OPTIONS])


DUPLICATE_ROW_STATS_SQL = profiling.DUPLICATE_ROW_STATS_SQL
COLUMN_PROFILE_SQL = profiling.COLUMN_PROFILE_SQL
COLUMN_SAMPLES_SQL = profiling.COLUMN_SAMPLES_SQL
CANDIDATE_KEY_CHECKS_SQL = profiling.CANDIDATE_KEY_CHECKS_SQL
RELATIONSHIP_CHECKS_SQL = profiling.RELATIONSHIP_CHECKS_SQL
DATE_RANGE_SUMMARY_SQL = profiling.DATE_RANGE_SUMMARY_SQL
DATE_COVERAGE_BY_YEAR_SQL = profiling.DATE_COVERAGE_BY_YEAR_SQL
EXCEPTION_SUMMARY_SQL = profiling.EXCEPTION_SUMMARY_SQL
PRICE_QUANTITY_COMPARISON_SQL = profiling.PRICE_QUANTITY_COMPARISON_SQL
TOP_PRICE_EXAMPLES_SQL = profiling.TOP_PRICE_EXAMPLES_SQL
REVENUE_LOGIC_SUMMARY_SQL = profiling.REVENUE_LOGIC_SUMMARY_SQL


# Landed files and run manifests

@dataset
def read_landed_csv(spark: SparkSession, root: str) -> DataFrame:
    return landing.read_landed_csv(read_table(spark, root, LANDED_FILES))


@dataset
def landed_file_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    return landing.landed_file_fingerprints(read_table(spark, root, LANDED_FILES))


@dataset
def source_inventory(spark: SparkSession, root: str) -> DataFrame:
    return landing.source_inventory(read_table(spark, root, LANDED_FILES))


@dataset
def prepare_date_dim_load(spark: SparkSession, root: str) -> DataFrame:
    return landing.prepare_date_dim(read_table(spark, root, LANDED_FILES))[1]


@dataset
def prepare_order_items_load(spark: SparkSession, root: str) -> DataFrame:
    return landing.prepare_order_items(read_table(spark, root, LANDED_FILES))[1]


@dataset
def load_preparation_run(spark: SparkSession, root: str) -> DataFrame:
    return landing.load_preparation_run(read_table(spark, root, LANDED_FILES), new_run_folder(spark, "load-files"))


@dataset
def source_table_load(spark: SparkSession, root: str) -> DataFrame:
    return table_load.load_source_table(read_table(spark, root, LANDED_EXPORTS), new_run_folder(spark, "source-table"))


@dataset
def workflow_run_audit(spark: SparkSession, root: str) -> DataFrame:
    return audit.workflow_run_audit(read_table(spark, root, RUN_MANIFESTS))


LANDED_FILE_FINGERPRINTS_SQL = landing.LANDED_FILE_FINGERPRINTS_SQL
WORKFLOW_RUN_AUDIT_SQL = audit.WORKFLOW_RUN_AUDIT_SQL


# Silver quality summaries

@dataset
def silver_quality_code_counts(spark: SparkSession, root: str) -> DataFrame:
    w = workload(spark, root, LINES)
    return silver.silver_quality_code_counts({DATE_DIM: w.silver_dates, ORDER_ITEMS: w.silver_items,
                                              ORDER_ITEM_OPTIONS: w.silver_options})


@dataset
def silver_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    w = workload(spark, root, LINES)
    return silver.silver_reconciliation(w.sources, {DATE_DIM: w.silver_dates, ORDER_ITEMS: w.silver_items,
                                                    ORDER_ITEM_OPTIONS: w.silver_options})


SILVER_QUALITY_CODE_COUNTS_SQL = _sql(silver.SILVER_QUALITY_CODE_COUNTS_SQL)
SILVER_RECONCILIATION_SQL = _sql(silver.SILVER_RECONCILIATION_SQL)


# Runs that store their output in a lake folder of their own below the
# session's shared work folder (``spark.checkpoint.dir``).

@dataset
def bronze_snapshot_ingest(spark: SparkSession, root: str) -> DataFrame:
    lake = new_run_folder(spark, "lake")
    return jobs.bronze_snapshot_ingest(read_sources(spark, root), lake, RunContext())


@dataset
def gold_business_metrics_run(spark: SparkSession, root: str) -> DataFrame:
    lake = new_run_folder(spark, "lake")
    ctx = RunContext()
    sources = read_sources(spark, root)
    jobs.bronze_snapshot_ingest(sources, lake, ctx)
    jobs.silver_date_dim_job(spark, lake, ctx)
    jobs.silver_order_items_job(spark, lake, ctx)
    with jobs.lines_by_order(spark, lake, ctx) as lines:
        jobs.silver_order_item_options_job(spark, lake, ctx, lines)
        return jobs.gold_business_metrics_job(spark, lake, ctx, lines)


@dataset
def daily_order_run(spark: SparkSession, root: str) -> DataFrame:
    lake = new_run_folder(spark, "lake")
    return jobs.daily_order_run(read_sources(spark, root), lake, RunContext())


@dataset
def gold_published_totals(spark: SparkSession, root: str) -> DataFrame:
    lake = new_run_folder(spark, "lake")
    jobs.daily_order_run(read_sources(spark, root), lake, RunContext())
    return jobs.gold_published_totals(spark, lake)


@dataset
def business_report_run(spark: SparkSession, root: str) -> DataFrame:
    lake = new_run_folder(spark, "lake")
    jobs.daily_order_run(read_sources(spark, root), lake, RunContext())
    return jobs.business_report_run(spark, lake, new_run_folder(spark, "reports"))


@dataset
def gold_run_manifest(spark: SparkSession, root: str) -> DataFrame:
    lake = new_run_folder(spark, "lake")
    jobs.daily_order_run(read_sources(spark, root), lake, RunContext())
    return jobs.gold_run_manifest(spark, lake)


# Two daily loads: the source tables, and these with the late arrivals added.
EARLIER_DATE, LATER_DATE = "2024-02-21", "2024-02-22"


def _two_loads(spark: SparkSession, root: str) -> tuple[str, DataFrame]:
    """A lake that holds both loads, and the summary of the run that brought the later one up to date."""
    lake = new_run_folder(spark, "lake")
    jobs.daily_order_run(read_sources(spark, root), lake, RunContext(load_date=EARLIER_DATE))
    return lake, incremental.gold_incremental_job(spark, lake, read_late(spark, root), EARLIER_DATE, RunContext(load_date=LATER_DATE))


@dataset
def gold_incremental_run(spark: SparkSession, root: str) -> DataFrame:
    return _two_loads(spark, root)[1]


@dataset
def sales_restatement(spark: SparkSession, root: str) -> DataFrame:
    lake, _ = _two_loads(spark, root)
    return incremental.sales_restatement(*(read_snapshot(spark, lake, "gold", "daily_sales", d) for d in (EARLIER_DATE, LATER_DATE)))


GOLD_INCREMENTAL_RUN_SQL = incremental.incremental_run_sql(_CORE_VIEWS)
SALES_RESTATEMENT_SQL = incremental.restatement_sql(_CORE_VIEWS)

BRONZE_SNAPSHOT_INGEST_SQL = """
SELECT 'dbo.order_items' AS source_table, count(*) AS row_count FROM order_items
UNION ALL SELECT 'dbo.order_item_options', count(*) FROM order_item_options
UNION ALL SELECT 'dbo.date_dim', count(*) FROM date_dim
"""


GOLD_RECONCILIATION_CHECKS_SQL = _sql(gold.RECONCILIATION_CHECKS_SQL)
BUSINESS_REPORT_RUN_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS query_name, 'SUCCEEDED' AS status, (SELECT count(*) FROM ({sql})) AS row_count, '{name}.csv' AS result_file"
    for name, sql in (
        ("02_clv_tier_summary", CLV_TIER_SUMMARY_SQL), ("03_top_customers_by_clv", TOP_CUSTOMERS_SQL),
        ("04_customer_clv_evolution", TOP_CUSTOMER_CLV_EVOLUTION_SQL), ("05_rfm_segments_and_churn", RFM_SEGMENT_SUMMARY_SQL),
        ("06_monthly_sales_trends", MONTHLY_SALES_SQL), ("07_loyalty_performance", LOYALTY_PERFORMANCE_SQL),
        ("08_location_performance", LOCATION_PERFORMANCE_SQL), ("09_discount_data_availability", DISCOUNT_DATA_AVAILABILITY_SQL)))
LOAD_PREPARATION_RUN_SQL = landing.LOAD_PREPARATION_RUN_SQL
GOLD_RUN_MANIFEST_SQL = _sql(jobs.GOLD_RUN_MANIFEST_SQL)
GOLD_PUBLISHED_TOTALS_SQL = _sql(gold.PUBLISHED_TOTALS_SQL)
READ_LANDED_CSV_SQL = landing.READ_LANDED_CSV_SQL
SOURCE_INVENTORY_SQL = landing.SOURCE_INVENTORY_SQL
PREPARE_DATE_DIM_LOAD_SQL = landing.PREPARE_DATE_DIM_LOAD_SQL
PREPARE_ORDER_ITEMS_LOAD_SQL = landing.PREPARE_ORDER_ITEMS_LOAD_SQL


# Added reports

@dataset
def items_bought_together(spark: SparkSession, root: str) -> DataFrame:
    return baskets.items_bought_together(workload(spark, root, LINES).fact_order_line)


@dataset
def item_price_history(spark: SparkSession, root: str) -> DataFrame:
    return prices.item_price_history(workload(spark, root, LINES).fact_order_line)


@dataset
def item_performance(spark: SparkSession, root: str) -> DataFrame:
    return reports.item_performance(workload(spark, root, LINES).fact_order_line)


@dataset
def daypart_sales(spark: SparkSession, root: str) -> DataFrame:
    return reports.daypart_sales(workload(spark, root, LINES).fact_order)


ITEMS_BOUGHT_TOGETHER_SQL = _sql(f"SELECT * FROM ({baskets.ITEMS_BOUGHT_TOGETHER_SQL})")
ITEM_PRICE_HISTORY_SQL = _sql(f"SELECT * FROM ({prices.ITEM_PRICE_HISTORY_SQL})")
ITEM_PERFORMANCE_SQL = _sql(reports.ITEM_PERFORMANCE_SQL)
DAYPART_SALES_SQL = _sql(reports.DAYPART_SALES_SQL)
DAILY_ORDER_RUN_SQL = _sql(jobs.DAILY_ORDER_RUN_SQL)
GOLD_BUSINESS_METRICS_RUN_SQL = _sql(jobs.GOLD_BUSINESS_METRICS_RUN_SQL)

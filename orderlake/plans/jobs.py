"""Runnable stages of the daily chain: Bronze ingest, the three Silver jobs and the Gold job.

Every stage reads its inputs from the lake folder, runs its checks before
it writes, replaces only its own ``load_date``, and writes its control
document last. ``daily_order_run`` runs the stages serially with one run
context and stops at the first failure; rerunning a date replaces that
date's output in every layer, so a rerun after a stop or a success leaves
the same data and counts as one uninterrupted run.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..context import RunContext
from ..operators.gates import GateError, fail_on_rows, require_rows
from ..operators.quality import ACCEPTED, FLAGS_COLUMN, REASONS_COLUMN, STATUS_COLUMN
from ..session import freed_shuffles
from ..sources.files import write_named_csv
from ..sources.manifests import read_manifests, write_manifest
from ..sources.snapshots import Publication, published_versions, read_layer, read_snapshot, write_snapshot, write_validated
from ..sources.staging import briefly_kept, briefly_staged
from ..sources.tables import DATE_DIM, ORDER_ITEM_OPTIONS, ORDER_ITEMS, SOURCE_TABLES
from . import customers, gold, reports, silver

SOURCE_SYSTEM = "rds_sqlserver"
SOURCE_SCHEMA = "dbo"
GOLD_TABLES = ["fact_order_line", "fact_order", "customer_daily_clv", "customer_profile", "daily_sales"]
SUCCEEDED = "SUCCEEDED"


def _now() -> str:
    return datetime.now(timezone.utc).isoformat()


def stamp_lineage(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add constant audit columns (text)."""
    return df.withColumns({name: F.lit(value).cast("string") for name, value in columns.items()})


def bronze_snapshot_ingest(sources: dict[str, DataFrame], root: str, ctx: RunContext) -> DataFrame:
    """Copy each source table unchanged into ``bronze/<table>/load_date=...`` with lineage columns.

    Every table is checked for rows before any is written, so an empty
    source leaves all stored snapshots of that date as they were.
    """
    spark = next(iter(sources.values())).sparkSession
    for name in SOURCE_TABLES:
        require_rows(sources[name], f"source table {name}")
    counts = []
    for name in SOURCE_TABLES:
        stamped = stamp_lineage(sources[name], {
            "_source_system": SOURCE_SYSTEM, "_source_schema": SOURCE_SCHEMA, "_source_table": name,
            "_load_date": ctx.load_date, "_run_id": ctx.run_id, "_ingested_at_utc": ctx.processed_at_utc})
        counts.append((f"{SOURCE_SCHEMA}.{name}", write_snapshot(stamped, root, "bronze", name, ctx.load_date)))
    write_manifest(spark, root, "bronze", ctx.load_date, ctx.run_id, "bronze_ingestion_summary", {
        "status": SUCCEEDED, "job_name": "bronze-ingest", "run_id": ctx.run_id, "load_date": ctx.load_date,
        "completed_at_utc": _now(),
        "tables": [{"source_table": t, "row_count": n,
                    "output_path": f"bronze/{t.split('.', 1)[1]}/load_date={ctx.load_date}/"} for t, n in counts]})
    return spark.createDataFrame(counts, "source_table string, row_count bigint")


def _code_count_maps(validated: DataFrame, name: str) -> tuple[dict, dict]:
    counts = silver.silver_quality_code_counts({name: validated}).collect()
    reasons = {r["code"]: r["row_count"] for r in counts if r["code_kind"] == "reason"}
    flags = {r["code"]: r["row_count"] for r in counts if r["code_kind"] == "flag"}
    return reasons, flags


@freed_shuffles()
def _run_silver(spark: SparkSession, root: str, ctx: RunContext, table: str, raw: DataFrame,
                validated: DataFrame, extra: Callable[[DataFrame], dict] | None = None) -> tuple[int, int]:
    """Check, write and document one Silver table; returns (accepted, quarantined).

    ``extra`` gives further entries of the document from the validated rows, which are then stored for it.
    Without it their codes are enough for the checks, and the rows are stored once.
    """
    stamped = stamp_lineage(validated, {"_silver_run_id": ctx.run_id,
                                        "_silver_processed_at_utc": ctx.processed_at_utc})
    codes = [c for c in stamped.columns if c in (REASONS_COLUMN, FLAGS_COLUMN, STATUS_COLUMN)]
    with briefly_staged(stamped if extra else stamped.select(*codes), f"silver-{table}") as checked:
        recon = silver.silver_reconciliation({table: raw}, {table: checked}).first()
        if not recon["reconciliation_passed"]:
            raise GateError(f"silver {table}: input rows do not equal accepted plus quarantined rows")
        if recon["accepted_count"] == 0:
            raise GateError(f"silver {table}: no row was accepted; stored output was kept")
        reasons, flags = _code_count_maps(checked, table)
        accepted_rows, quarantined_rows = write_validated(checked if extra else stamped, root, table, ctx.load_date)
        document = {
            "status": SUCCEEDED, "job_name": f"silver-{table.replace('_', '-')}", "run_id": ctx.run_id,
            "load_date": ctx.load_date, "completed_at_utc": _now(), "input_count": recon["input_count"],
            "accepted_count": accepted_rows, "quarantined_count": quarantined_rows,
            "quality_reason_counts": reasons, "quality_flag_counts": flags, "reconciliation_passed": True,
            **(extra(checked) if extra else {})}
    write_manifest(spark, root, f"silver/{table}", ctx.load_date, ctx.run_id, f"silver_{table}_summary", document)
    return accepted_rows, quarantined_rows


def silver_date_dim_job(spark: SparkSession, root: str, ctx: RunContext) -> tuple[int, int]:
    raw = read_snapshot(spark, root, "bronze", DATE_DIM, ctx.load_date)
    require_rows(raw, f"bronze {DATE_DIM}")
    return _run_silver(spark, root, ctx, DATE_DIM, raw, silver.silver_date_dim(raw))


def silver_order_items_job(spark: SparkSession, root: str, ctx: RunContext) -> tuple[int, int]:
    raw = read_snapshot(spark, root, "bronze", ORDER_ITEMS, ctx.load_date)
    require_rows(raw, f"bronze {ORDER_ITEMS}")
    dates = read_snapshot(spark, root, "silver", DATE_DIM, ctx.load_date).withColumn(STATUS_COLUMN, F.lit(ACCEPTED))
    require_rows(dates, f"silver {DATE_DIM}")
    return _run_silver(spark, root, ctx, ORDER_ITEMS, raw, silver.silver_order_items(raw, dates))


@contextmanager
def lines_by_order(spark: SparkSession, root: str, ctx: RunContext) -> Iterator[DataFrame]:
    """The stored Silver lines of ``ctx.load_date``, kept dealt out by order for the length of a ``with`` block.

    Options are checked against them and facts are built from them. Given to both jobs, they are shuffled once for both.
    """
    stored = read_snapshot(spark, root, "silver", ORDER_ITEMS, ctx.load_date)
    wanted = [*silver.ORDER_ITEM_COLUMNS, "_order_date", "_date_dimension_match", STATUS_COLUMN]
    with freed_shuffles(), briefly_kept(stored.select(*wanted).repartition("order_id")) as lines:
        lines.count()  # so that they are known to be dealt out by order
        yield lines


def silver_order_item_options_job(spark: SparkSession, root: str, ctx: RunContext, lines: DataFrame | None = None) -> tuple[int, int]:
    """``lines``: the stored lines as :func:`lines_by_order` keeps them; they are read when omitted."""
    raw = read_snapshot(spark, root, "bronze", ORDER_ITEM_OPTIONS, ctx.load_date)
    require_rows(raw, f"bronze {ORDER_ITEM_OPTIONS}")
    items = read_snapshot(spark, root, "silver", ORDER_ITEMS, ctx.load_date) if lines is None else lines
    require_rows(items, f"silver {ORDER_ITEMS}")
    validated = silver.silver_order_item_options(raw, items)

    def statistics(stored: DataFrame) -> dict:
        groups = stored.where("_source_repeat_occurrence_number = 1").withColumnRenamed("_source_repeat_group_size", "_n")
        return {"repeat_statistics": silver.repeat_group_stats(groups).first().asDict(),
                "orphan_statistics": silver.option_orphan_stats(stored, items).first().asDict()}
    return _run_silver(spark, root, ctx, ORDER_ITEM_OPTIONS, raw, validated, statistics)


def _gold_revenue_totals(tables: dict[str, DataFrame]) -> dict[str, str]:
    """Exact revenue totals of the Gold tables, as text."""
    revenue = lambda column: F.coalesce(F.sum(column).cast("decimal(30,2)").cast("string"), F.lit("0"))
    identified = F.when(F.col("user_id").isNotNull(), F.col("order_revenue"))
    totals = {
        "fact_order_line": {name: revenue(name) for name in ("item_revenue", "option_revenue", "line_revenue")},
        "fact_order": {"order_revenue": revenue("order_revenue"), "identified_order_revenue": revenue(identified)},
        "customer_profile": {"customer_lifetime_revenue": revenue("lifetime_revenue")},
        "daily_sales": {"daily_sales_revenue": revenue("total_revenue")},
    }
    found = {}
    for table, sums in totals.items():
        found |= tables[table].agg(*[value.alias(name) for name, value in sums.items()]).first().asDict()
    return found


@freed_shuffles()
def gold_business_metrics_job(spark: SparkSession, root: str, ctx: RunContext, lines: DataFrame | None = None) -> DataFrame:
    """Build, gate, reconcile and publish the five Gold tables for ``ctx.load_date``.

    Each table is written once, to folders of this run. The header gate and the seven reconciliation checks run on the stored
    tables, and only when all pass does one commit make the five tables visible under ``gold/`` for the
    date. Until then readers find the complete earlier result. They can be queried as the views ``gold_<table>``, and the
    manifest is written last.

    ``lines``: the stored lines as :func:`lines_by_order` keeps them; they are read when omitted.
    """
    items = read_snapshot(spark, root, "silver", ORDER_ITEMS, ctx.load_date) if lines is None else lines
    options = read_snapshot(spark, root, "silver", ORDER_ITEM_OPTIONS, ctx.load_date)
    dates = read_snapshot(spark, root, "silver", DATE_DIM, ctx.load_date)
    require_rows(items, f"silver {ORDER_ITEMS}")
    status = F.lit(ACCEPTED)
    items, options, dates = (items.withColumn(STATUS_COLUMN, status), options.withColumn(STATUS_COLUMN, status),
                             dates.withColumn(STATUS_COLUMN, status))
    lineage = {"_gold_run_id": ctx.run_id, "_gold_processed_at_utc": ctx.processed_at_utc}
    publication = Publication(spark, root, "gold", ctx.load_date)
    counts = {}

    def stored(name: str, df: DataFrame) -> DataFrame:
        counts[name] = publication.write(name, stamp_lineage(df, lineage))
        return publication.read(name).drop(*lineage)

    with ExitStack() as kept:
        # Counted before it is joined, so that it is known to be dealt out by order.
        summary = kept.enter_context(briefly_kept(gold.option_summary(options)))
        summarised = spark.createDataFrame(summary.agg(F.sum("option_row_count")).collect(), "option_row_count long")
        by_order = kept.enter_context(briefly_kept(gold.fact_order_line(items, summary, dates)))
        fact_lines = stored("fact_order_line", by_order)
        fail_on_rows(gold.order_header_conflicts(by_order), "order header conflicts stop the Gold build")
        orders = stored("fact_order", gold.fact_order(by_order, headers_checked=True))
        adate = customers.analysis_date(orders).first()["analysis_date"]
        if adate is None:
            raise GateError("gold fact_order has no order_date; no analysis date")
        sales = stored("daily_sales", gold.daily_sales(by_order))
    staged = {"fact_order_line": fact_lines, "fact_order": orders,
              "customer_daily_clv": stored("customer_daily_clv", customers.customer_daily_clv(orders)),
              "customer_profile": stored("customer_profile", customers.customer_profile(customers.customer_measures(orders, ctx))),
              "daily_sales": sales}
    checks = gold.reconciliation_checks(items, options, summarised, staged["fact_order_line"], staged["fact_order"],
                                        staged["customer_profile"], staged["daily_sales"]).collect()
    failed = [c["check_name"] for c in checks if not c["passed"]]
    if failed:
        raise GateError(f"gold reconciliation failed: {', '.join(failed)}")
    publication.commit()
    register_gold_views(spark, root)
    identified = staged["fact_order"].filter(F.col("user_id").isNotNull()).count()
    write_manifest(spark, root, "gold", ctx.load_date, ctx.run_id, "gold_business_metrics_summary", {
        "status": SUCCEEDED, "job_name": "gold-business-metrics", "run_id": ctx.run_id, "load_date": ctx.load_date,
        "completed_at_utc": _now(), "analysis_date": str(adate),
        "parameters": {"rfm_lookback_days": ctx.rfm_lookback_days, "spend_period_days": ctx.spend_period_days,
                       "churn_threshold_days": ctx.churn_threshold_days},
        "silver_input_counts": {DATE_DIM: dates.count(), ORDER_ITEMS: items.count(), ORDER_ITEM_OPTIONS: options.count()},
        "order_header_inconsistency_count": 0, "identified_order_count": identified,
        "output_counts": counts, "revenue_totals": _gold_revenue_totals(staged),
        "reconciliation": {c["check_name"]: bool(c["passed"]) for c in checks
                           if c["check_name"] != "summarised_options_equal_silver_options"},
        "reconciliation_passed": True})
    return spark.createDataFrame([(
        ctx.load_date, str(adate), counts["fact_order_line"], counts["fact_order"], counts["customer_daily_clv"],
        counts["customer_profile"], counts["daily_sales"], identified, 0, ctx.rfm_lookback_days,
        ctx.spend_period_days, ctx.churn_threshold_days)],
        "load_date string, analysis_date string, fact_order_line_rows bigint, fact_order_rows bigint, "
        "customer_daily_clv_rows bigint, customer_profile_rows bigint, daily_sales_rows bigint, "
        "identified_order_count bigint, order_header_inconsistency_count bigint, rfm_lookback_days int, "
        "spend_period_days int, churn_threshold_days int").select(
        F.to_date("load_date").alias("load_date"), F.to_date("analysis_date").alias("analysis_date"),
        "fact_order_line_rows", "fact_order_rows", "customer_daily_clv_rows", "customer_profile_rows",
        "daily_sales_rows", "identified_order_count", "order_header_inconsistency_count", "rfm_lookback_days",
        "spend_period_days", "churn_threshold_days")


GOLD_MANIFEST = """status string, analysis_date string, order_header_inconsistency_count string, identified_order_count string,
    parameters map<string,string>, silver_input_counts map<string,string>, output_counts map<string,string>,
    revenue_totals map<string,string>, reconciliation map<string,string>"""


def gold_run_manifest(spark: SparkSession, root: str) -> DataFrame:
    """What the newest control document of a Gold run records, one row (``section``, ``name``, ``value``) per entry."""
    stored = read_manifests(spark, root).where(F.col("object_key").startswith("control/gold/"))
    newest = stored.agg(F.max_by("body", F.struct("last_modified", "object_key")).alias("body"))
    document = newest.select(F.from_json("body", GOLD_MANIFEST).alias("d")).select("d.*")
    maps = [c for c, kind in document.dtypes if kind.startswith("map")]
    run = F.create_map(*[x for c in document.columns if c not in maps for x in (F.lit(c), F.col(c))])
    sections = F.create_map(F.lit("run"), run, *[x for c in maps for x in (F.lit(c), F.col(c))])
    return document.select(F.explode(sections).alias("section", "entries")).select("section", F.explode("entries").alias("name", "value"))


def business_report_run(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Write the eight business reports on the newest published Gold tables as CSV files in ``folder``, and a summary of the run.

    The first report that fails stops the run. Running again replaces the files.
    """
    newest = max(published_versions(spark, root, "gold"))
    orders, profile, history = (read_snapshot(spark, root, "gold", t, newest) for t in ("fact_order", "customer_profile", "customer_daily_clv"))
    found = {
        "02_clv_tier_summary": reports.clv_tier_summary(profile),
        "03_top_customers_by_clv": reports.top_customers(profile),
        "04_customer_clv_evolution": reports.top_customer_clv_evolution(profile, history),
        "05_rfm_segments_and_churn": reports.rfm_segment_summary(profile),
        "06_monthly_sales_trends": reports.monthly_sales(orders),
        "07_loyalty_performance": reports.loyalty_performance(orders),
        "08_location_performance": reports.location_performance(orders),
        "09_discount_data_availability": reports.discount_data_availability(orders),
    }
    rows = [(name, SUCCEEDED, write_named_csv(report, folder, f"{name}.csv"), f"{name}.csv") for name, report in found.items()]
    summary = spark.createDataFrame(rows, "query_name string, status string, row_count bigint, result_file string")
    write_named_csv(summary, folder, "run_summary.csv")
    return summary


def daily_order_run(sources: dict[str, DataFrame], root: str, ctx: RunContext) -> DataFrame:
    """Bronze, the three Silver jobs and Gold for one load date, serially, with one context."""
    spark = next(iter(sources.values())).sparkSession
    rows = []
    bronze = bronze_snapshot_ingest(sources, root, ctx).collect()
    rows += [("bronze_snapshot_ingest", r["source_table"].split(".", 1)[1], r["row_count"], 0) for r in bronze]
    rows.append(("silver_date_dim", DATE_DIM, *silver_date_dim_job(spark, root, ctx)))
    rows.append(("silver_order_items", ORDER_ITEMS, *silver_order_items_job(spark, root, ctx)))
    with lines_by_order(spark, root, ctx) as lines:
        rows.append(("silver_order_item_options", ORDER_ITEM_OPTIONS, *silver_order_item_options_job(spark, root, ctx, lines)))
        summary = gold_business_metrics_job(spark, root, ctx, lines).first()
    for name in GOLD_TABLES:
        rows.append(("gold_business_metrics_run", name, summary[f"{name}_rows"], 0))
    return spark.createDataFrame([(s, t, int(n), int(q), SUCCEEDED) for s, t, n, q in rows],
                                 "stage string, table_name string, rows_written bigint, quarantined_rows bigint, "
                                 "status string")


def register_gold_views(spark: SparkSession, root: str, prefix: str = "gold_") -> list[str]:
    """Temp views over every stored date of the five Gold tables, ``load_date`` as a partition column."""
    names = []
    for name in GOLD_TABLES:
        view = f"{prefix}{name}"
        read_layer(spark, root, "gold", name).createOrReplaceTempView(view)
        names.append(view)
    return names


GOLD_PUBLISHED_TOTALS_QUERY = """
WITH newest AS (SELECT max(load_date) AS d FROM {prefix}fact_order),
line AS (SELECT * FROM {prefix}fact_order_line WHERE load_date = (SELECT max(load_date) FROM {prefix}fact_order_line)),
ord AS (SELECT * FROM {prefix}fact_order WHERE load_date = (SELECT d FROM newest)),
clv AS (SELECT * FROM {prefix}customer_daily_clv
        WHERE load_date = (SELECT max(load_date) FROM {prefix}customer_daily_clv)),
prof AS (SELECT * FROM {prefix}customer_profile WHERE load_date = (SELECT max(load_date) FROM {prefix}customer_profile)),
ds AS (SELECT * FROM {prefix}daily_sales WHERE load_date = (SELECT max(load_date) FROM {prefix}daily_sales))
SELECT (SELECT count(*) FROM line) AS fact_order_line_rows,
       (SELECT count(*) FROM ord) AS fact_order_rows,
       (SELECT count(*) FROM ord WHERE user_id IS NOT NULL) AS identified_order_rows,
       (SELECT count(*) FROM clv) AS customer_daily_clv_rows,
       (SELECT count(*) FROM prof) AS customer_profile_rows,
       (SELECT count(*) FROM ds) AS daily_sales_rows,
       (SELECT CAST(coalesce(sum(item_revenue), 0) AS DECIMAL(30,2)) FROM line) AS item_revenue,
       (SELECT CAST(coalesce(sum(option_revenue), 0) AS DECIMAL(30,2)) FROM line) AS option_revenue,
       (SELECT CAST(coalesce(sum(line_revenue), 0) AS DECIMAL(30,2)) FROM line) AS line_revenue,
       (SELECT CAST(coalesce(sum(order_revenue), 0) AS DECIMAL(30,2)) FROM ord) AS order_revenue,
       (SELECT CAST(coalesce(sum(order_revenue), 0) AS DECIMAL(30,2)) FROM ord WHERE user_id IS NOT NULL)
         AS identified_order_revenue,
       (SELECT CAST(coalesce(sum(lifetime_revenue), 0) AS DECIMAL(30,2)) FROM prof) AS customer_lifetime_revenue,
       (SELECT CAST(coalesce(sum(total_revenue), 0) AS DECIMAL(30,2)) FROM ds) AS daily_sales_revenue
"""


def gold_published_totals(spark: SparkSession, root: str) -> DataFrame:
    """Row counts and revenue totals of the newest published Gold date, recomputed by Spark SQL."""
    prefix = "published_gold_"
    register_gold_views(spark, root, prefix)
    return spark.sql(GOLD_PUBLISHED_TOTALS_QUERY.format(prefix=prefix))


# Equivalent SQL (DuckDB dialect) over the core Silver and Gold views; the load date is the run's (today, UTC).

DAILY_ORDER_RUN_SQL = """
SELECT 'bronze_snapshot_ingest' AS stage, 'order_items' AS table_name, count(*) AS rows_written,
       CAST(0 AS BIGINT) AS quarantined_rows, 'SUCCEEDED' AS status FROM order_items
UNION ALL SELECT 'bronze_snapshot_ingest', 'order_item_options', count(*), 0, 'SUCCEEDED' FROM order_item_options
UNION ALL SELECT 'bronze_snapshot_ingest', 'date_dim', count(*), 0, 'SUCCEEDED' FROM date_dim
UNION ALL SELECT 'silver_date_dim', 'date_dim', count(*) FILTER (WHERE _quality_status = 'ACCEPTED'),
       count(*) FILTER (WHERE _quality_status = 'QUARANTINED'), 'SUCCEEDED' FROM silver_date_dim
UNION ALL SELECT 'silver_order_items', 'order_items', count(*) FILTER (WHERE _quality_status = 'ACCEPTED'),
       count(*) FILTER (WHERE _quality_status = 'QUARANTINED'), 'SUCCEEDED' FROM silver_order_items
UNION ALL SELECT 'silver_order_item_options', 'order_item_options',
       count(*) FILTER (WHERE _quality_status = 'ACCEPTED'),
       count(*) FILTER (WHERE _quality_status = 'QUARANTINED'), 'SUCCEEDED' FROM silver_order_item_options
UNION ALL SELECT 'gold_business_metrics_run', 'fact_order_line', count(*), 0, 'SUCCEEDED' FROM gold_fact_order_line
UNION ALL SELECT 'gold_business_metrics_run', 'fact_order', count(*), 0, 'SUCCEEDED' FROM gold_fact_order
UNION ALL SELECT 'gold_business_metrics_run', 'customer_daily_clv', count(*), 0, 'SUCCEEDED'
       FROM gold_customer_daily_clv
UNION ALL SELECT 'gold_business_metrics_run', 'customer_profile', count(*), 0, 'SUCCEEDED' FROM customer_measures
UNION ALL SELECT 'gold_business_metrics_run', 'daily_sales', count(*), 0, 'SUCCEEDED' FROM gold_daily_sales
"""

GOLD_BUSINESS_METRICS_RUN_SQL = """
SELECT CAST(current_date AS DATE) AS load_date, (SELECT max(order_date) FROM gold_fact_order) AS analysis_date,
       (SELECT count(*) FROM gold_fact_order_line) AS fact_order_line_rows,
       (SELECT count(*) FROM gold_fact_order) AS fact_order_rows,
       (SELECT count(*) FROM gold_customer_daily_clv) AS customer_daily_clv_rows,
       (SELECT count(*) FROM customer_measures) AS customer_profile_rows,
       (SELECT count(*) FROM gold_daily_sales) AS daily_sales_rows,
       (SELECT count(*) FROM gold_fact_order WHERE user_id IS NOT NULL) AS identified_order_count,
       CAST(0 AS BIGINT) AS order_header_inconsistency_count, 365 AS rfm_lookback_days, 90 AS spend_period_days,
       45 AS churn_threshold_days
"""

_IDENTIFIED_REVENUE = "SELECT sum(order_revenue) FROM gold_fact_order WHERE user_id IS NOT NULL"
_MANIFEST_COUNTS = {
    "silver_input_counts": {t: f"silver_{t} WHERE _quality_status = 'ACCEPTED'" for t in SOURCE_TABLES},
    "output_counts": {"fact_order_line": "gold_fact_order_line", "fact_order": "gold_fact_order",
                      "customer_daily_clv": "gold_customer_daily_clv", "customer_profile": "customer_measures", "daily_sales": "gold_daily_sales"}}
_MANIFEST_REVENUES = {
    "item_revenue": "SELECT sum(item_revenue) FROM gold_fact_order_line", "option_revenue": "SELECT sum(option_revenue) FROM gold_fact_order_line",
    "line_revenue": "SELECT sum(line_revenue) FROM gold_fact_order_line", "order_revenue": "SELECT sum(order_revenue) FROM gold_fact_order",
    "identified_order_revenue": _IDENTIFIED_REVENUE, "customer_lifetime_revenue": _IDENTIFIED_REVENUE,
    "daily_sales_revenue": "SELECT sum(total_revenue) FROM gold_daily_sales"}

GOLD_RUN_MANIFEST_SQL = " UNION ALL ".join([
    "SELECT 'run' AS section, 'status' AS name, 'SUCCEEDED' AS value",
    "SELECT 'run', 'analysis_date', (SELECT CAST(max(order_date) AS VARCHAR) FROM gold_fact_order)",
    "SELECT 'run', 'order_header_inconsistency_count', '0'",
    "SELECT 'run', 'identified_order_count', (SELECT CAST(count(user_id) AS VARCHAR) FROM gold_fact_order)",
    "SELECT 'parameters', unnest(['rfm_lookback_days', 'spend_period_days', 'churn_threshold_days']), unnest(['365', '90', '45'])",
    *[f"SELECT '{section}', '{name}', (SELECT CAST(count(*) AS VARCHAR) FROM {source})"
      for section, counts in _MANIFEST_COUNTS.items() for name, source in counts.items()],
    *[f"SELECT 'revenue_totals', '{name}', coalesce(CAST(CAST(({total}) AS DECIMAL(30,2)) AS VARCHAR), '0')"
      for name, total in _MANIFEST_REVENUES.items()],
    f"SELECT 'reconciliation', unnest({gold.RECONCILIATION_CHECKS[1:]}), 'true'"])

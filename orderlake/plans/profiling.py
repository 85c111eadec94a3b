"""Profiling and investigation of the raw source tables.

These answer questions about the sources before any validation: repeated
rows, per-column completeness and uniqueness, candidate keys, relationship
coverage, date ranges and the evidence that a line price already covers its
quantity. Column-wise profiles unpivot all columns into one long frame, so
the number of passes over the data does not grow with the column count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.arithmetic import percent, round_half_up_ratio
from ..functions.cleaning import parse_iso_date, parse_lenient_number, parse_utc_timestamp, strip_text
from ..sources.tables import DATE_DIM, DOCUMENTED_COLUMNS, ORDER_ITEM_OPTIONS, ORDER_ITEMS

# Buckets a column's distinct values are spread over before the smallest are picked.
SAMPLE_BUCKETS = 64


def normalized(df: DataFrame) -> DataFrame:
    """Every column stripped of edge white space (any Unicode), blank to null."""
    return df.select(*[strip_text(c).alias(c) for c in df.columns])


def duplicate_row_stats(tables: dict[str, DataFrame]) -> DataFrame:
    """Fully repeated rows per table, raw and after normalisation (nulls equal)."""
    parts = []
    for name, df in tables.items():
        raw = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n")).agg(
            F.sum("_n").cast("long").alias("row_count"),
            F.sum(F.col("_n") - 1).cast("long").alias("duplicate_rows_after_first"),
            F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).cast("long")
            .alias("rows_in_duplicate_groups"))
        norm = normalized(df).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n")).agg(
            F.sum(F.col("_n") - 1).cast("long").alias("normalized_duplicate_rows_after_first"))
        parts.append(raw.crossJoin(norm).select(
            F.lit(name).alias("table_name"),
            F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"),
            F.coalesce("duplicate_rows_after_first", F.lit(0)).cast("long").alias("duplicate_rows_after_first"),
            "rows_in_duplicate_groups",
            F.coalesce("normalized_duplicate_rows_after_first", F.lit(0)).cast("long")
            .alias("normalized_duplicate_rows_after_first")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _cells(name: str, df: DataFrame) -> DataFrame:
    """Long form: one row per (column, raw value) of ``df``."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("raw"))
                      for c in df.columns])
    return df.select(F.lit(name).alias("table_name"), F.inline(cells))


def _long_cells(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [_cells(name, df) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("value", strip_text("raw"))


def _documented_types(tables: dict[str, DataFrame]) -> DataFrame:
    spark = next(iter(tables.values())).sparkSession
    rows = [(t, c, dict(DOCUMENTED_COLUMNS.get(t, [])).get(c, "Not documented"))
            for t, df in tables.items() for c in df.columns]
    return spark.createDataFrame(rows, "table_name string, column_name string, documented_data_type string")


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Completeness and uniqueness of every column, from one long-form pass."""
    per_value = _long_cells(tables).groupBy("table_name", "column_name", "value").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("raw").isNull()).alias("_raw_nulls"),
        F.count_if(F.col("raw").isNotNull() & F.col("value").isNull()).alias("_ws"))
    per_column = per_value.groupBy("table_name", "column_name").agg(
        F.sum("_rows").cast("long").alias("row_count"),
        F.sum("_raw_nulls").cast("long").alias("raw_null_count"),
        F.sum("_ws").cast("long").alias("whitespace_only_count"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("_rows"))), F.lit(0)).cast("long")
        .alias("normalized_null_count"),
        F.count_if(F.col("value").isNotNull()).alias("distinct_non_null"))
    counts = ["row_count", "raw_null_count", "whitespace_only_count", "normalized_null_count", "distinct_non_null"]
    rows = F.col("row_count")
    non_null = rows - F.col("normalized_null_count")
    every = _documented_types(tables).join(per_column, on=["table_name", "column_name"], how="left").fillna(0, counts)
    return every.select(
        "table_name", "column_name", "documented_data_type", "row_count", "raw_null_count",
        "whitespace_only_count", "normalized_null_count",
        F.coalesce(percent(F.col("normalized_null_count"), rows, places=4), F.lit(0.0)).alias("null_percent"),
        non_null.cast("long").alias("non_null_count"), "distinct_non_null",
        F.coalesce(percent(F.col("distinct_non_null"), non_null, places=4), F.lit(0.0))
        .alias("uniqueness_percent_non_null"),
        F.when((rows > 0) & (F.col("normalized_null_count") == 0) & (F.col("distinct_non_null") == rows),
               F.lit("yes")).otherwise(F.lit("no")).alias("complete_and_unique_single_column"))


def column_samples(tables: dict[str, DataFrame], n: int = 3) -> DataFrame:
    """The ``n`` smallest distinct normalised values of every column, escaped and cut to 80 characters.

    Distinct values are spread over hash buckets; each bucket keeps its
    ``n`` smallest, and only those few candidates per column meet in the
    final aggregate.
    """
    from pyspark.sql import Window

    distinct = (_long_cells(tables).filter(F.col("value").isNotNull())
                .select("table_name", "column_name", "value").distinct()
                .withColumn("_bucket", F.pmod(F.xxhash64("value"), F.lit(SAMPLE_BUCKETS))))
    local = distinct.withColumn("_rn", F.row_number().over(
        Window.partitionBy("table_name", "column_name", "_bucket").orderBy("value"))).filter(F.col("_rn") <= n)
    picked = local.groupBy("table_name", "column_name").agg(
        F.slice(F.array_sort(F.collect_list("value")), 1, n).alias("_values"))
    shown = F.transform("_values", lambda v: F.substring(
        F.replace(F.replace(v, F.lit("\r"), F.lit("\\r")), F.lit("\n"), F.lit("\\n")), 1, 80))
    columns = _documented_types(tables).select("table_name", "column_name")
    return (F.broadcast(columns).join(picked, on=["table_name", "column_name"], how="left")
            .select("table_name", "column_name",
                    F.coalesce(F.array_join(shown, " | "), F.lit("")).alias("sample_values")))


# Candidate keys checked on the sources: (table, candidate name, key columns).
CANDIDATE_KEYS = [
    (ORDER_ITEMS, "lineitem_id", ["lineitem_id"]),
    (ORDER_ITEMS, "order_id_and_lineitem_id", ["order_id", "lineitem_id"]),
    (ORDER_ITEM_OPTIONS, "order_id_and_lineitem_id", ["order_id", "lineitem_id"]),
    (ORDER_ITEM_OPTIONS, "order_lineitem_group_and_option",
     ["order_id", "lineitem_id", "option_group_name", "option_name"]),
    (ORDER_ITEM_OPTIONS, "all_source_columns",
     ["order_id", "lineitem_id", "option_group_name", "option_name", "option_price", "option_quantity"]),
    (DATE_DIM, "date_key", ["date_key"]),
]


def check_candidate_key(df: DataFrame, table_name: str, candidate_name: str, columns: Sequence[str]) -> DataFrame:
    """Completeness and uniqueness of one candidate key over normalised values."""
    norm = normalized(df.select(*columns))
    complete = F.lit(True)
    for c in columns:
        complete = complete & F.col(c).isNotNull()
    keyed = norm.withColumn("_complete", complete)
    groups = keyed.groupBy("_complete", *columns).agg(F.count(F.lit(1)).alias("_n"))
    stats = groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("row_count"),
        F.coalesce(F.sum(F.when(~F.col("_complete"), F.col("_n"))), F.lit(0)).cast("long")
        .alias("rows_with_missing_key"),
        F.coalesce(F.sum(F.when(F.col("_complete"), F.col("_n"))), F.lit(0)).cast("long").alias("complete_key_rows"),
        F.count_if(F.col("_complete")).alias("distinct_key_combinations"),
        F.coalesce(F.sum(F.when(F.col("_complete") & (F.col("_n") > 1), F.col("_n"))), F.lit(0)).cast("long")
        .alias("rows_in_duplicate_groups"))
    return stats.select(
        F.lit(table_name).alias("table_name"), F.lit(candidate_name).alias("candidate_name"),
        F.lit("; ".join(columns)).alias("key_columns"), "row_count", "rows_with_missing_key", "complete_key_rows",
        "distinct_key_combinations",
        (F.col("complete_key_rows") - F.col("distinct_key_combinations")).cast("long").alias("duplicate_rows_after_first"),
        "rows_in_duplicate_groups",
        F.when((F.col("row_count") > 0) & (F.col("rows_with_missing_key") == 0)
               & (F.col("complete_key_rows") == F.col("distinct_key_combinations")), F.lit("yes"))
        .otherwise(F.lit("no")).alias("complete_and_unique"))


def candidate_key_checks(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [check_candidate_key(tables[t], t, name, cols) for t, name, cols in CANDIDATE_KEYS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_relationship(child: DataFrame, parent: DataFrame, name: str, child_table: str, parent_table: str,
                       child_columns: Sequence[str], parent_columns: Sequence[str]) -> DataFrame:
    """Coverage of child keys by distinct complete parent keys (``child`` and ``parent`` hold the key columns)."""
    keys = [f"_k{i}" for i in range(len(child_columns))]
    c = child.select(*[F.col(a).alias(k) for a, k in zip(child_columns, keys)])
    p = parent.select(*[F.col(a).alias(k) for a, k in zip(parent_columns, keys)])
    complete_p = F.lit(True)
    for k in keys:
        complete_p = complete_p & F.col(k).isNotNull()
    parents = p.filter(complete_p).distinct()
    parent_count = parents.agg(F.count(F.lit(1)).alias("parent_distinct_keys"))
    complete_c = F.lit(True)
    for k in keys:
        complete_c = complete_c & F.col(k).isNotNull()
    matched = c.join(parents.withColumn("_hit", F.lit(True)), on=keys, how="left")
    stats = matched.agg(
        F.count(F.lit(1)).alias("child_row_count"),
        F.count_if(~complete_c).alias("child_rows_with_missing_key"),
        F.count_if(complete_c).alias("complete_child_rows"),
        F.count_if(complete_c & F.col("_hit").isNotNull()).alias("matched_child_rows"))
    return stats.crossJoin(parent_count).select(
        F.lit(name).alias("relationship_name"), F.lit(child_table).alias("child_table"),
        F.lit(parent_table).alias("parent_table"), F.lit("; ".join(child_columns)).alias("child_columns"),
        F.lit("; ".join(parent_columns)).alias("parent_columns"), "child_row_count",
        "child_rows_with_missing_key", "complete_child_rows", "parent_distinct_keys", "matched_child_rows",
        (F.col("complete_child_rows") - F.col("matched_child_rows")).alias("unmatched_child_rows"),
        F.coalesce(percent(F.col("matched_child_rows"), F.col("complete_child_rows"), places=4), F.lit(0.0))
        .alias("match_rate_percent"))


def order_dates(items: DataFrame) -> DataFrame:
    """UTC order date of every line (null when the time is missing or invalid)."""
    return items.select(F.to_date(parse_utc_timestamp("creation_time_utc")).alias("order_date"))


def calendar_dates(dates: DataFrame) -> DataFrame:
    return dates.select(parse_iso_date("date_key").alias("date_key"))


def relationship_checks(tables: dict[str, DataFrame]) -> DataFrame:
    items = normalized(tables[ORDER_ITEMS])
    options = normalized(tables[ORDER_ITEM_OPTIONS])
    rel = [
        check_relationship(options, items, "option_order_to_order", ORDER_ITEM_OPTIONS, ORDER_ITEMS,
                           ["order_id"], ["order_id"]),
        check_relationship(options, items, "option_lineitem_to_order_lineitem", ORDER_ITEM_OPTIONS, ORDER_ITEMS,
                           ["order_id", "lineitem_id"], ["order_id", "lineitem_id"]),
        check_relationship(order_dates(tables[ORDER_ITEMS]).withColumnRenamed("order_date", "creation_time_utc"),
                           calendar_dates(tables[DATE_DIM]), "order_date_to_date_dimension", ORDER_ITEMS, DATE_DIM,
                           ["creation_time_utc"], ["date_key"]),
    ]
    return rel[0].unionByName(rel[1]).unionByName(rel[2])


def date_range_summary(items: DataFrame, dates: DataFrame) -> DataFrame:
    def summary(source: str, d: DataFrame, column: str) -> DataFrame:
        return d.agg(F.min(column).alias("minimum_date"), F.max(column).alias("maximum_date"),
                     F.count_distinct(column).alias("distinct_dates"),
                     F.count_if(F.col(column).isNull()).alias("invalid_or_missing_dates")) \
            .select(F.lit(source).alias("source"), "minimum_date", "maximum_date", "distinct_dates",
                    "invalid_or_missing_dates")
    return summary(ORDER_ITEMS, order_dates(items), "order_date").unionByName(
        summary(DATE_DIM, calendar_dates(dates), "date_key"))


def date_coverage_by_year(items: DataFrame, dates: DataFrame) -> DataFrame:
    """Lines per order year whose date is a valid calendar date (before validation)."""
    calendar = calendar_dates(dates).filter(F.col("date_key").isNotNull()).distinct().withColumn("_hit", F.lit(True))
    lines = order_dates(items).groupBy("order_date").agg(F.count("*").alias("_rows"))  # few dates remain to be joined
    joined = lines.join(calendar, lines["order_date"] == calendar["date_key"], "left")
    return joined.groupBy(F.year("order_date").alias("order_year")).agg(
        F.sum("_rows").alias("order_item_rows"),
        F.sum(F.when(F.col("_hit"), F.col("_rows")).otherwise(0)).alias("matched_date_rows"),
    ).select("order_year", "order_item_rows", "matched_date_rows",
             (F.col("order_item_rows") - F.col("matched_date_rows")).alias("unmatched_date_rows"),
             percent(F.col("matched_date_rows"), F.col("order_item_rows"), places=4).alias("match_rate_percent")
             ).orderBy(F.col("order_year").asc_nulls_last())


def exception_summary(items: DataFrame, options: DataFrame) -> DataFrame:
    """Six metrics on lines without an id and options without a parent line."""
    items_n = normalized(items)
    options_n = normalized(options)
    parent_orders = items_n.select("order_id").filter(F.col("order_id").isNotNull()).distinct() \
        .withColumn("_order_hit", F.lit(True))
    parent_pairs = (items_n.select("order_id", "lineitem_id")
                    .filter(F.col("order_id").isNotNull() & F.col("lineitem_id").isNotNull()).distinct()
                    .withColumn("_pair_hit", F.lit(True)))
    checked = (options_n.join(parent_pairs, on=["order_id", "lineitem_id"], how="left")
               .join(parent_orders, on="order_id", how="left"))
    fails_order = F.col("_order_hit").isNull()
    fails_pair = F.col("_pair_hit").isNull()
    orphans = checked.filter(fails_pair)
    metrics = checked.agg(
        F.count_if(fails_pair).alias("orphan_option_rows"),
        F.count_distinct(F.when(fails_pair, F.col("order_id"))).alias("distinct_missing_order_ids"),
        F.bool_and(fails_order == fails_pair).alias("_same"))
    pairs = orphans.select("order_id", "lineitem_id").distinct().agg(
        F.count(F.lit(1)).alias("distinct_orphan_order_lineitem_pairs"))
    dup = orphans.groupBy(*options.columns).agg(F.count(F.lit(1)).alias("_n")).agg(
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("exact_duplicate_orphan_rows_after_first"))
    missing = items_n.agg(F.count_if(F.col("lineitem_id").isNull()).alias("rows_missing_lineitem_id"))
    wide = missing.crossJoin(metrics).crossJoin(pairs).crossJoin(dup)
    rows = [
        ("order_items key", "rows_missing_lineitem_id", F.col("rows_missing_lineitem_id").cast("string")),
        ("option relationship", "orphan_option_rows", F.col("orphan_option_rows").cast("string")),
        ("option relationship", "distinct_missing_order_ids", F.col("distinct_missing_order_ids").cast("string")),
        ("option relationship", "distinct_orphan_order_lineitem_pairs",
         F.col("distinct_orphan_order_lineitem_pairs").cast("string")),
        ("option relationship", "same_rows_fail_order_and_lineitem_checks",
         F.when(F.coalesce(F.col("_same"), F.lit(True)), F.lit("yes")).otherwise(F.lit("no"))),
        ("option relationship", "exact_duplicate_orphan_rows_after_first",
         F.col("exact_duplicate_orphan_rows_after_first").cast("string")),
    ]
    stacked = F.array(*[F.struct(F.lit(cat).alias("category"), F.lit(m).alias("metric"), v.alias("value"))
                        for cat, m, v in rows])
    return wide.select(F.inline(stacked))


def price_quantity_comparison(items: DataFrame) -> DataFrame:
    """Higher-quantity line prices against the same item's quantity-one median.

    Prices are first counted per (item, quantity, price), so the exact
    median of a group is taken from its distinct prices with their
    frequencies; no group's rows are ever collected.
    """
    lines = items.select(
        F.col("item_name"), parse_lenient_number("item_price").alias("price"),
        parse_lenient_number("item_quantity").alias("quantity"))
    usable = lines.filter((F.col("item_name") != "") & F.col("price").isNotNull() & (F.col("quantity") > 0))
    counted = usable.groupBy("item_name", "quantity", "price").agg(F.count(F.lit(1)).alias("_n"))
    groups = counted.groupBy("item_name", "quantity").agg(
        F.sum("_n").cast("long").alias("rows"),
        F.expr("percentile(price, 0.5, _n)").alias("median_item_price"),
        F.min("price").alias("minimum_item_price"), F.max("price").alias("maximum_item_price"))
    one = groups.filter(F.col("quantity") == 1).select(
        "item_name", F.col("rows").alias("quantity_one_rows"),
        F.col("median_item_price").alias("quantity_one_median_price"))
    higher = groups.filter(F.col("quantity") > 1)
    joined = higher.join(one, on="item_name", how="inner")
    implied = F.col("median_item_price") / F.col("quantity")
    ratio = F.try_divide(F.col("implied_unit_amount"), F.col("quantity_one_median_price"))
    return (joined.withColumn("implied_unit_amount", implied)
            .withColumn("implied_unit_to_quantity_one_ratio",
                        F.when(F.col("quantity_one_median_price") != 0, ratio))
            .select("item_name", F.col("quantity").alias("item_quantity"), "rows", "median_item_price",
                    "minimum_item_price", "maximum_item_price", "quantity_one_rows", "quantity_one_median_price",
                    "implied_unit_amount", "implied_unit_to_quantity_one_ratio",
                    F.coalesce(F.col("implied_unit_to_quantity_one_ratio").between(0.90, 1.10), F.lit(False))
                    .alias("implied_unit_within_10_percent")))


def top_price_examples(comparison: DataFrame, k: int = 20) -> DataFrame:
    return (comparison.orderBy(F.col("rows").desc(), F.col("item_name").asc(), F.col("item_quantity").asc())
            .limit(k).select("item_name", "item_quantity", "rows", "median_item_price", "quantity_one_median_price",
                             "implied_unit_to_quantity_one_ratio", "implied_unit_within_10_percent"))


# The revenue logic metrics in output order, each with how it is computed.
REVENUE_LOGIC_MEANINGS = [
    ("order_item_rows", "count(order_items)"),
    ("rows_with_quantity_greater_than_one", "count(order_items) with item_quantity > 1"),
    ("rows_with_non_positive_quantity", "count(order_items) with item_quantity <= 0"),
    ("qualified_item_quantity_comparison_groups",
     "count(price_quantity_comparison) with quantity_one_rows >= 20, rows >= 5, quantity_one_median_price > 0; below: qualified"),
    ("groups_with_consistent_implied_unit_amount", "count(qualified) with implied_unit_to_quantity_one_ratio in [0.9, 1.1]; below: consistent"),
    ("extended_line_amount_pattern_support_percent", "100 * consistent / qualified; near 100, item_price must not be multiplied again"),
    ("negative_option_price_rows", "count(order_item_options) with option_price < 0"),
    ("distinct_option_quantity_values", "count(distinct option_quantity)"),
    ("minimum_option_quantity", "min(option_quantity)"),
    ("maximum_option_quantity", "max(option_quantity)"),
]


def revenue_logic_summary(items: DataFrame, options: DataFrame) -> DataFrame:
    """Ten metrics on whether prices include quantity and whether options could carry discounts."""
    quantity = parse_lenient_number("item_quantity")
    item_side = items.agg(
        F.count(F.lit(1)).alias("order_item_rows"),
        F.count_if(quantity > 1).alias("rows_with_quantity_greater_than_one"),
        F.count_if(quantity <= 0).alias("rows_with_non_positive_quantity"))
    comparison = price_quantity_comparison(items)
    qualified = comparison.filter((F.col("quantity_one_rows") >= 20) & (F.col("rows") >= 5)
                                  & (F.col("quantity_one_median_price") > 0))
    group_side = qualified.agg(
        F.count(F.lit(1)).alias("qualified_item_quantity_comparison_groups"),
        F.count_if(F.col("implied_unit_within_10_percent")).alias("groups_with_consistent_implied_unit_amount"))
    option_qty = parse_lenient_number("option_quantity")
    option_side = options.agg(
        F.count_if(parse_lenient_number("option_price") < 0).alias("negative_option_price_rows"),
        F.count_distinct(option_qty).alias("distinct_option_quantity_values"),
        F.min(option_qty).alias("minimum_option_quantity"), F.max(option_qty).alias("maximum_option_quantity"))
    wide = item_side.crossJoin(group_side).crossJoin(option_side).withColumn(
        "extended_line_amount_pattern_support_percent",
        F.when(F.col("qualified_item_quantity_comparison_groups") > 0,
               round_half_up_ratio(F.col("groups_with_consistent_implied_unit_amount") * 100,
                                   F.col("qualified_item_quantity_comparison_groups"), 2)))
    stacked = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"),
                                 F.lit(meaning).alias("meaning")) for m, meaning in REVENUE_LOGIC_MEANINGS])
    return wide.select(F.inline(stacked))


# Equivalent SQL (DuckDB dialect) over the raw tables.

_WS = r"[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]"


def _strip_sql(column: str) -> str:
    return "nullif(regexp_replace(" + column + ", '^" + _WS + "+|" + _WS + "+$', '', 'g'), '')"


def _table_columns_sql() -> str:
    rows = ", ".join(f"('{t}', '{c}', '{ty}')" for t, cols in DOCUMENTED_COLUMNS.items() for c, ty in cols)
    return f"(VALUES {rows}) AS d(table_name, column_name, documented_data_type)"


_SOURCE_CELLS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, column_name, raw FROM {t} UNPIVOT INCLUDE NULLS "
    f"(raw FOR column_name IN ({', '.join(c for c, _ in cols)}))"
    for t, cols in DOCUMENTED_COLUMNS.items())


def _dup_sql(t: str) -> str:
    cols = [c for c, _ in DOCUMENTED_COLUMNS[t]]
    norm = ", ".join(f"{_strip_sql(c)} AS {c}" for c in cols)
    return (f"SELECT '{t}' AS table_name, r.row_count, r.duplicate_rows_after_first, r.rows_in_duplicate_groups, "
            f"n.normalized_duplicate_rows_after_first FROM "
            f"(SELECT CAST(sum(n) AS BIGINT) AS row_count, CAST(sum(n - 1) AS BIGINT) AS duplicate_rows_after_first, "
            f"CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) AS rows_in_duplicate_groups "
            f"FROM (SELECT count(*) AS n FROM {t} GROUP BY {', '.join(cols)})) r, "
            f"(SELECT CAST(sum(n - 1) AS BIGINT) AS normalized_duplicate_rows_after_first "
            f"FROM (SELECT count(*) AS n FROM (SELECT {norm} FROM {t}) GROUP BY {', '.join(cols)})) n")


DUPLICATE_ROW_STATS_SQL = " UNION ALL ".join(_dup_sql(t) for t in DOCUMENTED_COLUMNS)


def _pct_sql(part: str, whole: str) -> str:
    return (f"CASE WHEN ({whole}) > 0 THEN CAST((2 * CAST({part} AS HUGEINT) * 1000000 + ({whole})) "
            f"// (2 * CAST({whole} AS HUGEINT)) AS DOUBLE) / 10000 ELSE 0.0 END")


COLUMN_PROFILE_SQL = f"""
SELECT p.table_name, p.column_name, d.documented_data_type, row_count, raw_null_count, whitespace_only_count,
       normalized_null_count, {_pct_sql('normalized_null_count', 'row_count')} AS null_percent,
       row_count - normalized_null_count AS non_null_count, distinct_non_null,
       {_pct_sql('distinct_non_null', 'row_count - normalized_null_count')} AS uniqueness_percent_non_null,
       CASE WHEN row_count > 0 AND normalized_null_count = 0 AND distinct_non_null = row_count THEN 'yes' ELSE 'no' END
         AS complete_and_unique_single_column
FROM (
  SELECT table_name, column_name, count(*) AS row_count, count(*) FILTER (WHERE raw IS NULL) AS raw_null_count,
         count(*) FILTER (WHERE raw IS NOT NULL AND v IS NULL) AS whitespace_only_count,
         count(*) FILTER (WHERE v IS NULL) AS normalized_null_count, count(DISTINCT v) AS distinct_non_null
  FROM (SELECT table_name, column_name, raw, {_strip_sql('raw')} AS v FROM ({_SOURCE_CELLS_SQL}))
  GROUP BY table_name, column_name
) p JOIN {_table_columns_sql()} USING (table_name, column_name)
"""

COLUMN_SAMPLES_SQL = f"""
SELECT d.table_name, d.column_name, coalesce(s.sample_values, '') AS sample_values
FROM {_table_columns_sql()} LEFT JOIN (
  SELECT table_name, column_name,
         string_agg(substring(replace(replace(v, chr(13), '\\r'), chr(10), '\\n'), 1, 80), ' | ' ORDER BY v)
           AS sample_values
  FROM (SELECT *, row_number() OVER (PARTITION BY table_name, column_name ORDER BY v) AS rn
        FROM (SELECT DISTINCT table_name, column_name, {_strip_sql('raw')} AS v FROM ({_SOURCE_CELLS_SQL}))
        WHERE v IS NOT NULL)
  WHERE rn <= 3 GROUP BY table_name, column_name
) s USING (table_name, column_name)
"""


def _key_sql(t: str, name: str, cols: Sequence[str]) -> str:
    norm = ", ".join(f"{_strip_sql(c)} AS {c}" for c in cols)
    complete = " AND ".join(f"{c} IS NOT NULL" for c in cols)
    keys = ", ".join(cols)
    return (f"SELECT '{t}' AS table_name, '{name}' AS candidate_name, '{'; '.join(cols)}' AS key_columns, "
            f"(SELECT count(*) FROM {t}) AS row_count, "
            f"(SELECT count(*) FROM (SELECT {norm} FROM {t}) WHERE NOT ({complete})) AS rows_with_missing_key, "
            f"c.complete_key_rows, c.distinct_key_combinations, "
            f"c.complete_key_rows - c.distinct_key_combinations AS duplicate_rows_after_first, "
            f"c.rows_in_duplicate_groups, CASE WHEN (SELECT count(*) FROM {t}) > 0 AND "
            f"(SELECT count(*) FROM (SELECT {norm} FROM {t}) WHERE NOT ({complete})) = 0 "
            f"AND c.complete_key_rows = c.distinct_key_combinations THEN 'yes' ELSE 'no' END AS complete_and_unique "
            f"FROM (SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS complete_key_rows, count(*) AS distinct_key_combinations, "
            f"CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) AS rows_in_duplicate_groups "
            f"FROM (SELECT {keys}, count(*) AS n FROM (SELECT {norm} FROM {t}) WHERE {complete} GROUP BY ALL)) c")


CANDIDATE_KEY_CHECKS_SQL = " UNION ALL ".join(_key_sql(t, n, c) for t, n, c in CANDIDATE_KEYS)

_ORDER_DATE_SQL = (r"CASE WHEN regexp_matches(trim(creation_time_utc), "
                   r"'^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?$') "
                   r"THEN CAST(try_cast(trim(creation_time_utc) AS TIMESTAMP) AS DATE) END")
_CALENDAR_DATE_SQL = r"CASE WHEN regexp_matches(trim(date_key), '^\d{4}-\d{2}-\d{2}$') THEN try_cast(trim(date_key) AS DATE) END"


def _relationship_sql(name, child_t, parent_t, child_sel, parent_sel, child_cols, parent_cols, keys):
    complete_c = " AND ".join(f"c.{k} IS NOT NULL" for k in keys)
    complete_p = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    on = " AND ".join(f"c.{k} = p.{k}" for k in keys)
    return (f"SELECT '{name}' AS relationship_name, '{child_t}' AS child_table, '{parent_t}' AS parent_table, "
            f"'{'; '.join(child_cols)}' AS child_columns, '{'; '.join(parent_cols)}' AS parent_columns, "
            f"count(*) AS child_row_count, count(*) FILTER (WHERE NOT ({complete_c})) AS child_rows_with_missing_key, "
            f"count(*) FILTER (WHERE {complete_c}) AS complete_child_rows, "
            f"(SELECT count(*) FROM (SELECT DISTINCT * FROM ({parent_sel}) WHERE {complete_p})) AS parent_distinct_keys, "
            f"count(*) FILTER (WHERE {complete_c} AND p.hit) AS matched_child_rows, "
            f"count(*) FILTER (WHERE {complete_c} AND p.hit IS NULL) AS unmatched_child_rows, "
            f"{_pct_sql(f'count(*) FILTER (WHERE {complete_c} AND p.hit)', f'count(*) FILTER (WHERE {complete_c})')} "
            f"AS match_rate_percent "
            f"FROM ({child_sel}) c LEFT JOIN (SELECT DISTINCT *, true AS hit FROM ({parent_sel}) WHERE {complete_p}) p "
            f"ON {on}")


RELATIONSHIP_CHECKS_SQL = " UNION ALL ".join([
    _relationship_sql("option_order_to_order", ORDER_ITEM_OPTIONS, ORDER_ITEMS,
                      f"SELECT {_strip_sql('order_id')} AS k0 FROM order_item_options",
                      f"SELECT {_strip_sql('order_id')} AS k0 FROM order_items", ["order_id"], ["order_id"], ["k0"]),
    _relationship_sql("option_lineitem_to_order_lineitem", ORDER_ITEM_OPTIONS, ORDER_ITEMS,
                      f"SELECT {_strip_sql('order_id')} AS k0, {_strip_sql('lineitem_id')} AS k1 FROM order_item_options",
                      f"SELECT {_strip_sql('order_id')} AS k0, {_strip_sql('lineitem_id')} AS k1 FROM order_items",
                      ["order_id", "lineitem_id"], ["order_id", "lineitem_id"], ["k0", "k1"]),
    _relationship_sql("order_date_to_date_dimension", ORDER_ITEMS, DATE_DIM,
                      f"SELECT {_ORDER_DATE_SQL} AS k0 FROM order_items",
                      f"SELECT {_CALENDAR_DATE_SQL} AS k0 FROM date_dim",
                      ["creation_time_utc"], ["date_key"], ["k0"]),
])

DATE_RANGE_SUMMARY_SQL = f"""
SELECT 'order_items' AS source, min(d) AS minimum_date, max(d) AS maximum_date, count(DISTINCT d) AS distinct_dates,
       count(*) FILTER (WHERE d IS NULL) AS invalid_or_missing_dates
FROM (SELECT {_ORDER_DATE_SQL} AS d FROM order_items)
UNION ALL
SELECT 'date_dim', min(d), max(d), count(DISTINCT d), count(*) FILTER (WHERE d IS NULL)
FROM (SELECT {_CALENDAR_DATE_SQL} AS d FROM date_dim)
"""

DATE_COVERAGE_BY_YEAR_SQL = f"""
SELECT year(d) AS order_year, count(*) AS order_item_rows, count(c.k) AS matched_date_rows,
       count(*) - count(c.k) AS unmatched_date_rows, {_pct_sql('count(c.k)', 'count(*)')} AS match_rate_percent
FROM (SELECT {_ORDER_DATE_SQL} AS d FROM order_items) l
LEFT JOIN (SELECT DISTINCT {_CALENDAR_DATE_SQL} AS k FROM date_dim) c ON l.d = c.k
GROUP BY year(d)
"""

_OPTION_KEYS = ", ".join(c for c, _ in DOCUMENTED_COLUMNS[ORDER_ITEM_OPTIONS])
_OPTION_NORM = ", ".join(f"{_strip_sql(c)} AS {c}" for c, _ in DOCUMENTED_COLUMNS[ORDER_ITEM_OPTIONS])

EXCEPTION_SUMMARY_SQL = f"""
WITH o AS (SELECT {_OPTION_NORM} FROM order_item_options),
i AS (SELECT {_strip_sql('order_id')} AS order_id, {_strip_sql('lineitem_id')} AS lineitem_id FROM order_items),
chk AS (
  SELECT o.*, o.order_id IS NULL OR o.order_id NOT IN (SELECT order_id FROM i WHERE order_id IS NOT NULL) AS fail_order,
         NOT EXISTS (SELECT 1 FROM i WHERE i.order_id = o.order_id AND i.lineitem_id = o.lineitem_id) AS fail_pair
  FROM o
),
orph AS (SELECT * EXCLUDE (fail_order, fail_pair) FROM chk WHERE fail_pair)
SELECT 'order_items key' AS category, 'rows_missing_lineitem_id' AS metric,
       CAST((SELECT count(*) FROM i WHERE lineitem_id IS NULL) AS VARCHAR) AS value
UNION ALL SELECT 'option relationship', 'orphan_option_rows', CAST((SELECT count(*) FROM orph) AS VARCHAR)
UNION ALL SELECT 'option relationship', 'distinct_missing_order_ids',
       CAST((SELECT count(DISTINCT order_id) FROM orph) AS VARCHAR)
UNION ALL SELECT 'option relationship', 'distinct_orphan_order_lineitem_pairs',
       CAST((SELECT count(*) FROM (SELECT DISTINCT order_id, lineitem_id FROM orph)) AS VARCHAR)
UNION ALL SELECT 'option relationship', 'same_rows_fail_order_and_lineitem_checks',
       CASE WHEN (SELECT count(*) FROM chk WHERE fail_order <> fail_pair) = 0 THEN 'yes' ELSE 'no' END
UNION ALL SELECT 'option relationship', 'exact_duplicate_orphan_rows_after_first',
       CAST((SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM orph GROUP BY {_OPTION_KEYS})) AS VARCHAR)
"""

PRICE_QUANTITY_COMPARISON_SQL = """
WITH g AS (
  SELECT item_name, q, count(*) AS rows, median(p) AS median_item_price, min(p) AS minimum_item_price,
         max(p) AS maximum_item_price
  FROM (SELECT item_name, try_cast(trim(item_price) AS DOUBLE) AS p, try_cast(trim(item_quantity) AS DOUBLE) AS q
        FROM order_items)
  WHERE item_name <> '' AND isfinite(p) AND isfinite(q) AND q > 0 GROUP BY item_name, q
)
SELECT h.item_name, h.q AS item_quantity, h.rows, h.median_item_price, h.minimum_item_price,
       h.maximum_item_price, o.rows AS quantity_one_rows, o.median_item_price AS quantity_one_median_price,
       h.median_item_price / h.q AS implied_unit_amount,
       CASE WHEN o.median_item_price <> 0 THEN h.median_item_price / h.q / o.median_item_price END
         AS implied_unit_to_quantity_one_ratio,
       coalesce(h.median_item_price / h.q / nullif(o.median_item_price, 0) BETWEEN 0.90 AND 1.10, false)
         AS implied_unit_within_10_percent
FROM g h JOIN g o ON h.item_name = o.item_name AND o.q = 1
WHERE h.q > 1
"""

TOP_PRICE_EXAMPLES_SQL = f"""
SELECT item_name, item_quantity, rows, median_item_price, quantity_one_median_price,
       implied_unit_to_quantity_one_ratio, implied_unit_within_10_percent
FROM ({PRICE_QUANTITY_COMPARISON_SQL}) ORDER BY rows DESC, item_name, item_quantity LIMIT 20
"""

_MEANINGS_SQL = ", ".join(f"('{m}', {i}, '{meaning}')" for i, (m, meaning) in enumerate(REVENUE_LOGIC_MEANINGS))

REVENUE_LOGIC_SUMMARY_SQL = f"""
WITH c AS ({PRICE_QUANTITY_COMPARISON_SQL}),
q AS (SELECT * FROM c WHERE quantity_one_rows >= 20 AND rows >= 5 AND quantity_one_median_price > 0),
v AS (
  SELECT 'order_item_rows' AS metric, CAST(count(*) AS DOUBLE) AS value FROM order_items
  UNION ALL SELECT 'rows_with_quantity_greater_than_one',
    CAST(count(*) FILTER (WHERE try_cast(trim(item_quantity) AS DOUBLE) > 1) AS DOUBLE) FROM order_items
  UNION ALL SELECT 'rows_with_non_positive_quantity',
    CAST(count(*) FILTER (WHERE try_cast(trim(item_quantity) AS DOUBLE) <= 0) AS DOUBLE) FROM order_items
  UNION ALL SELECT 'qualified_item_quantity_comparison_groups', CAST(count(*) AS DOUBLE) FROM q
  UNION ALL SELECT 'groups_with_consistent_implied_unit_amount',
    CAST(count(*) FILTER (WHERE implied_unit_within_10_percent) AS DOUBLE) FROM q
  UNION ALL SELECT 'extended_line_amount_pattern_support_percent',
    CASE WHEN count(*) > 0 THEN CAST((2 * CAST(count(*) FILTER (WHERE implied_unit_within_10_percent) AS HUGEINT)
      * 10000 + count(*)) // (2 * count(*)) AS DOUBLE) / 100 END FROM q
  UNION ALL SELECT 'negative_option_price_rows',
    CAST(count(*) FILTER (WHERE try_cast(trim(option_price) AS DOUBLE) < 0) AS DOUBLE) FROM order_item_options
  UNION ALL SELECT 'distinct_option_quantity_values',
    CAST(count(DISTINCT try_cast(trim(option_quantity) AS DOUBLE)) AS DOUBLE) FROM order_item_options
  UNION ALL SELECT 'minimum_option_quantity', min(try_cast(trim(option_quantity) AS DOUBLE)) FROM order_item_options
  UNION ALL SELECT 'maximum_option_quantity', max(try_cast(trim(option_quantity) AS DOUBLE)) FROM order_item_options
)
SELECT v.metric, v.value, m.meaning FROM v JOIN (VALUES {_MEANINGS_SQL}) AS m(metric, pos, meaning) USING (metric)
ORDER BY m.pos
"""

"""Silver layer: typing, validation and quarantine of the three source tables.

Each function returns every input row with typed columns, the reason codes
that quarantine it, flag codes where the table has flags, and the quality
status. Reasons and flags follow a fixed catalogue in a fixed order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.cleaning import (clean_text, normalized_boolean, parse_iso_date, parse_money,
                                  parse_utc_timestamp, parse_whole_number)
from ..operators.duplicates import expand_groups, flag_duplicate_keys, repeat_groups, repeat_groups_in_place
from ..operators.gates import require_columns
from ..operators.joins import broadcast_bounded
from ..operators.quality import FLAGS_COLUMN, REASONS_COLUMN, STATUS_COLUMN, Rule, accepted, apply_rules, codes_column

# Days with a four-digit year: the most rows that a table keyed by date_key can hold. That is too many to
# broadcast unseen, so the planner decides from the calendar's measured size.
CALENDAR_ROW_BOUND = 3_652_425

DATE_DIM_COLUMNS = ["date_key", "year", "month", "week", "day_of_week", "is_weekend", "is_holiday",
                    "holiday_name"]
ORDER_ITEM_COLUMNS = ["app_name", "restaurant_id", "creation_time_utc", "order_id", "user_id",
                      "printed_card_number", "is_loyalty", "currency", "lineitem_id", "item_category",
                      "item_name", "item_price", "item_quantity"]
OPTION_COLUMNS = ["order_id", "lineitem_id", "option_group_name", "option_name", "option_price",
                  "option_quantity"]


def type_date_dim(raw: DataFrame) -> DataFrame:
    """Typed calendar columns; a blank day name stays blank."""
    return raw.select(
        parse_iso_date("date_key").alias("date_key"),
        parse_whole_number("year").alias("year"),
        parse_whole_number("month").alias("month"),
        parse_whole_number("week").alias("week"),
        F.trim(F.col("day_of_week").cast("string")).alias("day_of_week"),
        normalized_boolean("is_weekend").alias("is_weekend"),
        normalized_boolean("is_holiday").alias("is_holiday"),
        clean_text("holiday_name").alias("holiday_name"),
    )


def silver_date_dim(raw: DataFrame) -> DataFrame:
    """Validate calendar rows against their own date (15 reason codes)."""
    typed = flag_duplicate_keys(type_date_dim(raw), "date_key", "_duplicate_date_key")
    d = F.col("date_key")
    known = d.isNotNull()
    reasons = [
        ("MISSING_OR_INVALID_DATE_KEY", d.isNull()),
        ("DUPLICATE_DATE_KEY", known & F.col("_duplicate_date_key")),
        ("MISSING_OR_INVALID_YEAR", F.col("year").isNull()),
        ("YEAR_MISMATCH", known & F.col("year").isNotNull() & (F.col("year") != F.year(d))),
        ("MISSING_OR_INVALID_MONTH", F.col("month").isNull()),
        ("MONTH_MISMATCH", known & F.col("month").isNotNull() & (F.col("month") != F.month(d))),
        ("MISSING_OR_INVALID_WEEK", F.col("week").isNull()),
        ("WEEK_MISMATCH", known & F.col("week").isNotNull() & (F.col("week") != F.weekofyear(d))),
        ("MISSING_DAY_OF_WEEK", F.col("day_of_week").isNull() | (F.length("day_of_week") == 0)),
        ("DAY_OF_WEEK_MISMATCH", known & F.col("day_of_week").isNotNull()
         & (F.lower("day_of_week") != F.lower(F.date_format(d, "EEEE")))),
        ("MISSING_OR_INVALID_IS_WEEKEND", F.col("is_weekend").isNull()),
        ("WEEKEND_FLAG_MISMATCH", known & F.col("is_weekend").isNotNull()
         & (F.col("is_weekend") != F.dayofweek(d).isin(1, 7))),
        ("MISSING_OR_INVALID_IS_HOLIDAY", F.col("is_holiday").isNull()),
        ("HOLIDAY_NAME_MISSING", (F.col("is_holiday") == F.lit(True)) & F.col("holiday_name").isNull()),
        ("HOLIDAY_NAME_WITH_FALSE_FLAG", (F.col("is_holiday") == F.lit(False))
         & F.col("holiday_name").isNotNull()),
    ]
    return apply_rules(typed, reasons).select(*DATE_DIM_COLUMNS, REASONS_COLUMN, STATUS_COLUMN)


def accepted_dates(silver_dates: DataFrame) -> DataFrame:
    """Distinct accepted calendar dates with their holiday attributes."""
    return (accepted(silver_dates).select("date_key", "is_holiday", "holiday_name")
            .dropDuplicates(["date_key"]))


def type_order_items(raw: DataFrame) -> DataFrame:
    created = parse_utc_timestamp("creation_time_utc")
    return raw.select(
        clean_text("app_name").alias("app_name"),
        clean_text("restaurant_id").alias("restaurant_id"),
        created.alias("creation_time_utc"),
        clean_text("order_id").alias("order_id"),
        clean_text("user_id").alias("user_id"),
        clean_text("printed_card_number").alias("printed_card_number"),
        normalized_boolean("is_loyalty").alias("is_loyalty"),
        F.upper(clean_text("currency")).alias("currency"),
        clean_text("lineitem_id").alias("lineitem_id"),
        clean_text("item_category").alias("item_category"),
        clean_text("item_name").alias("item_name"),
        parse_money("item_price").alias("item_price"),
        parse_whole_number("item_quantity").alias("item_quantity"),
        F.to_date(created).alias("_order_date"),
    )


def silver_order_items(raw: DataFrame, silver_dates: DataFrame) -> DataFrame:
    """Validate order lines (14 reasons, 4 flags) and match their date to the calendar.

    ``silver_dates`` is the output of :func:`silver_date_dim`; only its
    accepted dates count as covered. Duplicate line ids are found with a
    partial aggregate, not a window over all rows of a key.
    """
    require_columns(raw, ORDER_ITEM_COLUMNS, "order_items")
    typed = flag_duplicate_keys(type_order_items(raw), "lineitem_id", "_duplicate_lineitem_id")
    return validate_typed_order_items(typed, silver_dates)


def order_item_flags() -> list[Rule]:
    """The flags of an order line, which follow from its own columns and its match with the calendar."""
    return [
        ("MISSING_USER_ID", F.col("user_id").isNull()),
        ("MISSING_PRINTED_CARD_NUMBER", F.col("printed_card_number").isNull()),
        ("DATE_OUTSIDE_SUPPLIED_DIMENSION", ~F.col("_date_dimension_match")),
        ("DEVELOPMENT_APP", F.lower(F.col("app_name")).contains("development")),
    ]


def validate_typed_order_items(typed: DataFrame, silver_dates: DataFrame) -> DataFrame:
    """Rules over typed lines that already carry ``_duplicate_lineitem_id``."""
    covered = broadcast_bounded(
        accepted(silver_dates).select(F.col("date_key").alias("_matched_date")).distinct(),
        CALENDAR_ROW_BOUND)
    joined = typed.join(covered, typed["_order_date"] == covered["_matched_date"], "left")
    c = F.col
    reasons = [
        ("MISSING_APP_NAME", c("app_name").isNull()),
        ("MISSING_RESTAURANT_ID", c("restaurant_id").isNull()),
        ("MISSING_OR_INVALID_CREATION_TIME_UTC", c("creation_time_utc").isNull()),
        ("MISSING_ORDER_ID", c("order_id").isNull()),
        ("MISSING_OR_INVALID_IS_LOYALTY", c("is_loyalty").isNull()),
        ("MISSING_CURRENCY", c("currency").isNull()),
        ("MISSING_LINEITEM_ID", c("lineitem_id").isNull()),
        ("DUPLICATE_LINEITEM_ID", c("lineitem_id").isNotNull() & c("_duplicate_lineitem_id")),
        ("MISSING_ITEM_CATEGORY", c("item_category").isNull()),
        ("MISSING_ITEM_NAME", c("item_name").isNull()),
        ("MISSING_OR_INVALID_ITEM_PRICE", c("item_price").isNull()),
        ("NEGATIVE_ITEM_PRICE", c("item_price") < 0),
        ("MISSING_OR_INVALID_ITEM_QUANTITY", c("item_quantity").isNull()),
        ("NON_POSITIVE_ITEM_QUANTITY", c("item_quantity").isNotNull() & (c("item_quantity") <= 0)),
    ]
    validated = apply_rules(joined.withColumn("_date_dimension_match", c("_matched_date").isNotNull()), reasons, order_item_flags())
    return validated.select(*ORDER_ITEM_COLUMNS, "_order_date", "_date_dimension_match",
                            REASONS_COLUMN, FLAGS_COLUMN, STATUS_COLUMN)


def type_order_item_options(raw: DataFrame) -> DataFrame:
    return raw.select(
        clean_text("order_id").alias("order_id"),
        clean_text("lineitem_id").alias("lineitem_id"),
        clean_text("option_group_name").alias("option_group_name"),
        clean_text("option_name").alias("option_name"),
        parse_money("option_price").alias("option_price"),
        parse_whole_number("option_quantity").alias("option_quantity"),
    )


def option_parent_match(options: DataFrame, silver_items: DataFrame) -> DataFrame:
    """Add ``_parent_order`` and ``_parent_pair``: existence among accepted lines.

    Two left joins to the accepted keys (order-line pairs, and their orders).
    All sides are dealt out by order, so each is shuffled once for both joins.
    """
    # An accepted line always has both ids, and no two have the same line id.
    lines = accepted(silver_items)
    pairs = lines.select("order_id", "lineitem_id").repartition("order_id").withColumn("_parent_pair", F.lit(True))
    orders = lines.select("order_id").distinct().withColumn("_parent_order", F.lit(True))
    return (options.repartition("order_id").join(pairs, on=["order_id", "lineitem_id"], how="left")
            .join(orders, on="order_id", how="left")
            .withColumns({"_parent_pair": F.coalesce(F.col("_parent_pair"), F.lit(False)),
                          "_parent_order": F.coalesce(F.col("_parent_order"), F.lit(False))}))


def silver_order_item_options(raw: DataFrame, silver_items: DataFrame) -> DataFrame:
    """Validate options (10 reasons, 1 flag), numbering identical repeats.

    Rows equal on all six typed values form a repeat group; each row gets
    the group size and an occurrence number, and occurrences after the
    first are flagged but kept. Parents are the accepted Silver lines.
    """
    require_columns(raw, OPTION_COLUMNS, "order_item_options")
    groups = repeat_groups_in_place(type_order_item_options(raw), OPTION_COLUMNS, "_source_repeat_group_size")
    return validate_option_groups(groups, silver_items)


def option_value_rules() -> list[Rule]:
    """The rules on an option's own values; those on its parent line need the Silver lines."""
    c = F.col
    return [
        ("MISSING_ORDER_ID", c("order_id").isNull()),
        ("MISSING_LINEITEM_ID", c("lineitem_id").isNull()),
        ("MISSING_OPTION_GROUP_NAME", c("option_group_name").isNull()),
        ("MISSING_OPTION_NAME", c("option_name").isNull()),
        ("MISSING_OR_INVALID_OPTION_PRICE", c("option_price").isNull()),
        ("NEGATIVE_OPTION_PRICE", c("option_price") < 0),
        ("MISSING_OR_INVALID_OPTION_QUANTITY", c("option_quantity").isNull()),
        ("NON_POSITIVE_OPTION_QUANTITY", c("option_quantity").isNotNull() & (c("option_quantity") <= 0)),
    ]


def validate_option_groups(groups: DataFrame, silver_items: DataFrame) -> DataFrame:
    """Rules over option repeat groups (six typed columns and ``_source_repeat_group_size``).

    The rows of a group are alike, so each group is checked once, also against the accepted
    Silver lines, and then expanded back to one row per occurrence.
    """
    joined = option_parent_match(groups, silver_items)
    c = F.col
    reasons = [
        *option_value_rules(),
        ("ORPHAN_ORDER_ID", c("order_id").isNotNull() & ~c("_parent_order")),
        ("ORPHAN_ORDER_LINEITEM", c("order_id").isNotNull() & c("lineitem_id").isNotNull()
         & ~c("_parent_pair")),
    ]
    checked = apply_rules(joined, reasons).drop("_parent_order", "_parent_pair")
    numbered = expand_groups(checked, "_source_repeat_group_size", "_source_repeat_occurrence_number")
    flags = [("REPEATED_SOURCE_OCCURRENCE", c("_source_repeat_occurrence_number") > 1)]
    return numbered.withColumn(FLAGS_COLUMN, codes_column(flags)).select(
        *OPTION_COLUMNS, "_source_repeat_group_size", "_source_repeat_occurrence_number",
        REASONS_COLUMN, FLAGS_COLUMN, STATUS_COLUMN)


def option_repeat_stats(raw: DataFrame) -> DataFrame:
    """One row of repeat-group statistics over the typed option rows."""
    return repeat_group_stats(repeat_groups(type_order_item_options(raw), OPTION_COLUMNS, "_n"))


def repeat_group_stats(groups: DataFrame) -> DataFrame:
    """The same statistics from repeat groups whose size is ``_n``."""
    return groups.agg(
        F.count_if(F.col("_n") > 1).alias("repeated_groups"),
        F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n").cast("long"))), F.lit(0)).cast("long")
        .alias("rows_in_repeated_groups"),
        F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n").cast("long") - 1)), F.lit(0)).cast("long")
        .alias("repeated_rows_after_first"),
        F.coalesce(F.max("_n"), F.lit(1)).cast("long").alias("maximum_repeat_group_size"),
    )


def option_orphan_stats(silver_options: DataFrame, silver_items: DataFrame) -> DataFrame:
    """Orphan rows, orders and pairs, and the parent key counts they were checked against."""
    orphans = silver_options.filter(F.array_contains(REASONS_COLUMN, "ORPHAN_ORDER_LINEITEM"))
    orphan_side = orphans.agg(
        F.count(F.lit(1)).alias("orphan_rows"),
        F.count_distinct("order_id").alias("orphan_orders"),
        F.count_distinct("order_id", "lineitem_id").alias("orphan_pairs"))
    lines = accepted(silver_items)
    parent_orders = lines.select("order_id").filter(F.col("order_id").isNotNull()).distinct() \
        .agg(F.count(F.lit(1)).alias("parent_orders"))
    parent_pairs = lines.agg(F.count(F.lit(1)).alias("parent_pairs"))  # no two accepted lines have the same line id
    return orphan_side.crossJoin(parent_orders).crossJoin(parent_pairs)


# Equivalent SQL (DuckDB dialect) over the raw tables, used to test the Spark
# plans above against an independent formulation of the same rules.

_TEXT = "nullif(trim({c}), '')"
_BOOL = ("CASE WHEN lower(trim({c})) IN ('true', '1') THEN true "
         "WHEN lower(trim({c})) IN ('false', '0') THEN false END")
_WHOLE = r"CASE WHEN regexp_matches(trim({c}), '^[+-]?\d+$') THEN try_cast(trim({c}) AS INTEGER) END"
_CODES = "list_filter([{items}], lambda x: x IS NOT NULL)"


def _codes(pairs: list[tuple[str, str]]) -> str:
    return _CODES.format(items=", ".join(f"CASE WHEN {cond} THEN '{code}' END" for code, cond in pairs))


SILVER_DATE_DIM_SQL = f"""
SELECT date_key, "year", "month", week, day_of_week, is_weekend, is_holiday, holiday_name,
       _quality_reason_codes,
       CASE WHEN len(_quality_reason_codes) = 0 THEN 'ACCEPTED' ELSE 'QUARANTINED' END AS _quality_status
FROM (
  SELECT *, {_codes([
      ("MISSING_OR_INVALID_DATE_KEY", "date_key IS NULL"),
      ("DUPLICATE_DATE_KEY", "date_key IS NOT NULL AND _n > 1"),
      ("MISSING_OR_INVALID_YEAR", '"year" IS NULL'),
      ("YEAR_MISMATCH", 'date_key IS NOT NULL AND "year" IS NOT NULL AND "year" <> year(date_key)'),
      ("MISSING_OR_INVALID_MONTH", '"month" IS NULL'),
      ("MONTH_MISMATCH", 'date_key IS NOT NULL AND "month" IS NOT NULL AND "month" <> month(date_key)'),
      ("MISSING_OR_INVALID_WEEK", "week IS NULL"),
      ("WEEK_MISMATCH", "date_key IS NOT NULL AND week IS NOT NULL AND week <> weekofyear(date_key)"),
      ("MISSING_DAY_OF_WEEK", "day_of_week IS NULL OR length(day_of_week) = 0"),
      ("DAY_OF_WEEK_MISMATCH", "date_key IS NOT NULL AND day_of_week IS NOT NULL "
                               "AND lower(day_of_week) <> lower(dayname(date_key))"),
      ("MISSING_OR_INVALID_IS_WEEKEND", "is_weekend IS NULL"),
      ("WEEKEND_FLAG_MISMATCH", "date_key IS NOT NULL AND is_weekend IS NOT NULL "
                                "AND is_weekend <> (dayofweek(date_key) IN (0, 6))"),
      ("MISSING_OR_INVALID_IS_HOLIDAY", "is_holiday IS NULL"),
      ("HOLIDAY_NAME_MISSING", "is_holiday = true AND holiday_name IS NULL"),
      ("HOLIDAY_NAME_WITH_FALSE_FLAG", "is_holiday = false AND holiday_name IS NOT NULL"),
  ])} AS _quality_reason_codes
  FROM (
    SELECT *, count(*) OVER (PARTITION BY date_key) AS _n
    FROM (
      SELECT CASE WHEN regexp_matches(trim(date_key), '^\\d{{4}}-\\d{{2}}-\\d{{2}}$')
                  THEN try_cast(trim(date_key) AS DATE) END AS date_key,
             {_WHOLE.format(c='"year"')} AS "year",
             {_WHOLE.format(c='"month"')} AS "month",
             {_WHOLE.format(c='week')} AS week,
             trim(day_of_week) AS day_of_week,
             {_BOOL.format(c='is_weekend')} AS is_weekend,
             {_BOOL.format(c='is_holiday')} AS is_holiday,
             {_TEXT.format(c='holiday_name')} AS holiday_name
      FROM date_dim
    ) typed
  ) counted
) coded
"""

SILVER_ORDER_ITEMS_SQL = f"""
SELECT app_name, restaurant_id, creation_time_utc, order_id, user_id, printed_card_number, is_loyalty,
       currency, lineitem_id, item_category, item_name, item_price, item_quantity, _order_date,
       _date_dimension_match, _quality_reason_codes, _quality_flag_codes,
       CASE WHEN len(_quality_reason_codes) = 0 THEN 'ACCEPTED' ELSE 'QUARANTINED' END AS _quality_status
FROM (
  SELECT t.*, c.date_key IS NOT NULL AS _date_dimension_match,
    {_codes([
        ("MISSING_APP_NAME", "app_name IS NULL"),
        ("MISSING_RESTAURANT_ID", "restaurant_id IS NULL"),
        ("MISSING_OR_INVALID_CREATION_TIME_UTC", "creation_time_utc IS NULL"),
        ("MISSING_ORDER_ID", "order_id IS NULL"),
        ("MISSING_OR_INVALID_IS_LOYALTY", "is_loyalty IS NULL"),
        ("MISSING_CURRENCY", "currency IS NULL"),
        ("MISSING_LINEITEM_ID", "lineitem_id IS NULL"),
        ("DUPLICATE_LINEITEM_ID", "lineitem_id IS NOT NULL AND _n > 1"),
        ("MISSING_ITEM_CATEGORY", "item_category IS NULL"),
        ("MISSING_ITEM_NAME", "item_name IS NULL"),
        ("MISSING_OR_INVALID_ITEM_PRICE", "item_price IS NULL"),
        ("NEGATIVE_ITEM_PRICE", "item_price < 0"),
        ("MISSING_OR_INVALID_ITEM_QUANTITY", "item_quantity IS NULL"),
        ("NON_POSITIVE_ITEM_QUANTITY", "item_quantity IS NOT NULL AND item_quantity <= 0"),
    ])} AS _quality_reason_codes,
    {_codes([
        ("MISSING_USER_ID", "user_id IS NULL"),
        ("MISSING_PRINTED_CARD_NUMBER", "printed_card_number IS NULL"),
        ("DATE_OUTSIDE_SUPPLIED_DIMENSION", "c.date_key IS NULL"),
        ("DEVELOPMENT_APP", "contains(lower(app_name), 'development')"),
    ])} AS _quality_flag_codes
  FROM (
    SELECT *, CAST(creation_time_utc AS DATE) AS _order_date,
           count(*) OVER (PARTITION BY lineitem_id) AS _n
    FROM (
      SELECT {_TEXT.format(c='app_name')} AS app_name,
             {_TEXT.format(c='restaurant_id')} AS restaurant_id,
             CASE WHEN regexp_matches(trim(creation_time_utc),
                    '^\\d{{4}}-\\d{{2}}-\\d{{2}}[T ]\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,6}})?Z?$')
                  THEN try_cast(trim(creation_time_utc) AS TIMESTAMP) END AS creation_time_utc,
             {_TEXT.format(c='order_id')} AS order_id,
             {_TEXT.format(c='user_id')} AS user_id,
             {_TEXT.format(c='printed_card_number')} AS printed_card_number,
             {_BOOL.format(c='is_loyalty')} AS is_loyalty,
             upper({_TEXT.format(c='currency')}) AS currency,
             {_TEXT.format(c='lineitem_id')} AS lineitem_id,
             {_TEXT.format(c='item_category')} AS item_category,
             {_TEXT.format(c='item_name')} AS item_name,
             try_cast(trim(item_price) AS DECIMAL(18,2)) AS item_price,
             {_WHOLE.format(c='item_quantity')} AS item_quantity
      FROM order_items
    ) typed
  ) t
  LEFT JOIN (SELECT DISTINCT date_key FROM silver_date_dim WHERE _quality_status = 'ACCEPTED') c
    ON t._order_date = c.date_key
) coded
"""

SILVER_ORDER_ITEM_OPTIONS_SQL = f"""
SELECT order_id, lineitem_id, option_group_name, option_name, option_price, option_quantity,
       _source_repeat_group_size, _source_repeat_occurrence_number, _quality_reason_codes,
       _quality_flag_codes,
       CASE WHEN len(_quality_reason_codes) = 0 THEN 'ACCEPTED' ELSE 'QUARANTINED' END AS _quality_status
FROM (
  SELECT o.*,
    {_codes([
        ("MISSING_ORDER_ID", "o.order_id IS NULL"),
        ("MISSING_LINEITEM_ID", "o.lineitem_id IS NULL"),
        ("MISSING_OPTION_GROUP_NAME", "option_group_name IS NULL"),
        ("MISSING_OPTION_NAME", "option_name IS NULL"),
        ("MISSING_OR_INVALID_OPTION_PRICE", "option_price IS NULL"),
        ("NEGATIVE_OPTION_PRICE", "option_price < 0"),
        ("MISSING_OR_INVALID_OPTION_QUANTITY", "option_quantity IS NULL"),
        ("NON_POSITIVE_OPTION_QUANTITY", "option_quantity IS NOT NULL AND option_quantity <= 0"),
        ("ORPHAN_ORDER_ID", "o.order_id IS NOT NULL AND po.order_id IS NULL"),
        ("ORPHAN_ORDER_LINEITEM", "o.order_id IS NOT NULL AND o.lineitem_id IS NOT NULL "
                                  "AND pp.order_id IS NULL"),
    ])} AS _quality_reason_codes,
    {_codes([("REPEATED_SOURCE_OCCURRENCE", "_source_repeat_occurrence_number > 1")])} AS _quality_flag_codes
  FROM (
    SELECT *,
      CAST(count(*) OVER (PARTITION BY order_id, lineitem_id, option_group_name, option_name,
                                       option_price, option_quantity) AS INTEGER) AS _source_repeat_group_size,
      CAST(row_number() OVER (PARTITION BY order_id, lineitem_id, option_group_name, option_name,
                                           option_price, option_quantity) AS INTEGER)
        AS _source_repeat_occurrence_number
    FROM (
      SELECT {_TEXT.format(c='order_id')} AS order_id,
             {_TEXT.format(c='lineitem_id')} AS lineitem_id,
             {_TEXT.format(c='option_group_name')} AS option_group_name,
             {_TEXT.format(c='option_name')} AS option_name,
             try_cast(trim(option_price) AS DECIMAL(18,2)) AS option_price,
             {_WHOLE.format(c='option_quantity')} AS option_quantity
      FROM order_item_options
    ) typed
  ) o
  LEFT JOIN (SELECT DISTINCT order_id, lineitem_id FROM silver_order_items
             WHERE _quality_status = 'ACCEPTED' AND order_id IS NOT NULL AND lineitem_id IS NOT NULL) pp
    ON o.order_id = pp.order_id AND o.lineitem_id = pp.lineitem_id
  LEFT JOIN (SELECT DISTINCT order_id FROM silver_order_items
             WHERE _quality_status = 'ACCEPTED' AND order_id IS NOT NULL) po
    ON o.order_id = po.order_id
) coded
"""

SILVER_VIEWS = [("silver_date_dim", SILVER_DATE_DIM_SQL), ("silver_order_items", SILVER_ORDER_ITEMS_SQL),
                ("silver_order_item_options", SILVER_ORDER_ITEM_OPTIONS_SQL)]

OPTION_REPEAT_STATS_SQL = """
SELECT count(*) FILTER (WHERE n > 1) AS repeated_groups,
       coalesce(sum(n) FILTER (WHERE n > 1), 0)::BIGINT AS rows_in_repeated_groups,
       coalesce(sum(n - 1) FILTER (WHERE n > 1), 0)::BIGINT AS repeated_rows_after_first,
       coalesce(max(n), 1)::BIGINT AS maximum_repeat_group_size
FROM (SELECT _source_repeat_group_size AS n FROM silver_order_item_options
      WHERE _source_repeat_occurrence_number = 1)
"""

OPTION_ORPHAN_STATS_SQL = """
SELECT (SELECT count(*) FROM silver_order_item_options
        WHERE list_contains(_quality_reason_codes, 'ORPHAN_ORDER_LINEITEM')) AS orphan_rows,
       (SELECT count(DISTINCT order_id) FROM silver_order_item_options
        WHERE list_contains(_quality_reason_codes, 'ORPHAN_ORDER_LINEITEM')) AS orphan_orders,
       (SELECT count(*) FROM (SELECT DISTINCT order_id, lineitem_id FROM silver_order_item_options
        WHERE list_contains(_quality_reason_codes, 'ORPHAN_ORDER_LINEITEM'))) AS orphan_pairs,
       (SELECT count(DISTINCT order_id) FROM silver_order_items WHERE _quality_status = 'ACCEPTED')
         AS parent_orders,
       (SELECT count(*) FROM (SELECT DISTINCT order_id, lineitem_id FROM silver_order_items
        WHERE _quality_status = 'ACCEPTED' AND order_id IS NOT NULL AND lineitem_id IS NOT NULL))
         AS parent_pairs
"""


def silver_quality_code_counts(validated: dict[str, DataFrame]) -> DataFrame:
    """Rows per reason (quarantined rows) and per flag (all rows) for each Silver table."""
    from ..operators.quality import code_counts

    parts = [code_counts(df, name, with_flags=FLAGS_COLUMN in df.columns) for name, df in validated.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def silver_reconciliation(raw: dict[str, DataFrame], validated: dict[str, DataFrame]) -> DataFrame:
    """Input rows against accepted plus quarantined rows, per Silver table."""
    from ..operators.quality import status_counts

    parts = []
    for name, df in validated.items():
        counts = status_counts(df).drop("input_count")
        inputs = raw[name].agg(F.count(F.lit(1)).alias("input_count"))
        parts.append(inputs.crossJoin(counts).select(
            F.lit(name).alias("table_name"), "input_count", "accepted_count", "quarantined_count",
            (F.col("input_count") == F.col("accepted_count") + F.col("quarantined_count"))
            .alias("reconciliation_passed")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


SILVER_QUALITY_CODE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, 'reason' AS code_kind, code, count(*) AS row_count FROM "
    f"(SELECT unnest(list_distinct(_quality_reason_codes)) AS code FROM silver_{t} "
    f"WHERE _quality_status = 'QUARANTINED') GROUP BY code"
    + ("" if t == "date_dim" else
       f" UNION ALL SELECT '{t}', 'flag', code, count(*) FROM "
       f"(SELECT unnest(list_distinct(_quality_flag_codes)) AS code FROM silver_{t}) GROUP BY code")
    for t in ("date_dim", "order_items", "order_item_options"))

SILVER_RECONCILIATION_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS input_count, "
    f"count(*) FILTER (WHERE _quality_status = 'ACCEPTED') AS accepted_count, "
    f"count(*) FILTER (WHERE _quality_status = 'QUARANTINED') AS quarantined_count, "
    f"(SELECT count(*) FROM {t}) = count(*) FILTER (WHERE _quality_status IN ('ACCEPTED', 'QUARANTINED')) "
    f"AS reconciliation_passed FROM silver_{t}"
    for t in ("date_dim", "order_items", "order_item_options"))

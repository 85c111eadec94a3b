
from orderlake.plans import silver
from tests.helpers import DATE_COLUMNS, ITEM_COLUMNS, OPTION_COLUMNS, calendar_2023, line, option, text_frame


def _codes(df, key="lineitem_id"):
    return {r[key]: (list(r["_quality_reason_codes"]), r["_quality_status"]) for r in df.collect()}


def test_line_reasons_in_catalogue_order(spark):
    dates = silver.silver_date_dim(calendar_2023(spark))
    rows = [
        line(lineitem_id="ok"),
        line(lineitem_id="four", item_category=" ", item_name="", item_quantity="0"),
        line(lineitem_id="price", item_price="abc"),
        line(lineitem_id="neg", item_price="-1"),
        line(lineitem_id="zero", item_price="0"),
        line(lineitem_id="flag", is_loyalty="yes"),
        line(lineitem_id="time", creation_time_utc="not a time"),
    ]
    out = _codes(silver.silver_order_items(text_frame(spark, ITEM_COLUMNS, rows), dates))
    assert out["ok"] == ([], "ACCEPTED")
    assert out["four"][0] == ["MISSING_ITEM_CATEGORY", "MISSING_ITEM_NAME", "NON_POSITIVE_ITEM_QUANTITY"]
    assert out["price"][0] == ["MISSING_OR_INVALID_ITEM_PRICE"]
    assert out["neg"][0] == ["NEGATIVE_ITEM_PRICE"]
    assert out["zero"] == ([], "ACCEPTED")
    assert out["flag"][0] == ["MISSING_OR_INVALID_IS_LOYALTY"]
    assert out["time"][0] == ["MISSING_OR_INVALID_CREATION_TIME_UTC"]


def test_missing_id_line_has_four_reasons(spark):
    dates = silver.silver_date_dim(calendar_2023(spark))
    rows = [line(lineitem_id=None, item_category=None, item_name=" ", item_quantity="0")]
    got = silver.silver_order_items(text_frame(spark, ITEM_COLUMNS, rows), dates).first()
    assert list(got["_quality_reason_codes"]) == ["MISSING_LINEITEM_ID", "MISSING_ITEM_CATEGORY",
                                                  "MISSING_ITEM_NAME", "NON_POSITIVE_ITEM_QUANTITY"]


def test_flags_and_date_match(spark):
    dates = silver.silver_date_dim(calendar_2023(spark))
    rows = [line(lineitem_id="in"), line(lineitem_id="out", creation_time_utc="2021-01-01T00:00:00Z",
                                         user_id=None, printed_card_number=" ", app_name="Web - DEVELOPMENT")]
    out = {r.lineitem_id: r for r in silver.silver_order_items(text_frame(spark, ITEM_COLUMNS, rows), dates).collect()}
    assert out["in"]["_date_dimension_match"] is True and list(out["in"]["_quality_flag_codes"]) == []
    assert list(out["out"]["_quality_flag_codes"]) == ["MISSING_USER_ID", "MISSING_PRINTED_CARD_NUMBER",
                                                       "DATE_OUTSIDE_SUPPLIED_DIMENSION", "DEVELOPMENT_APP"]
    assert out["out"]["_quality_status"] == "ACCEPTED"


def test_duplicate_line_ids_quarantine_all_copies_and_orphan_options(spark):
    dates = silver.silver_date_dim(calendar_2023(spark))
    items = silver.silver_order_items(text_frame(spark, ITEM_COLUMNS, [
        line(order_id="o1", lineitem_id="dup"), line(order_id="o2", lineitem_id="dup"),
        line(order_id="o3", lineitem_id="fine")]), dates)
    statuses = sorted((r.order_id, r._quality_status) for r in items.collect())
    assert statuses == [("o1", "QUARANTINED"), ("o2", "QUARANTINED"), ("o3", "ACCEPTED")]
    options = silver.silver_order_item_options(text_frame(spark, OPTION_COLUMNS, [
        option(order_id="o1", lineitem_id="dup"), option(order_id="o2", lineitem_id="dup"),
        option(order_id="o3", lineitem_id="fine"), option(order_id="Xo3", lineitem_id="fine")]), items)
    got = {(r.order_id, r.lineitem_id): list(r._quality_reason_codes) for r in options.collect()}
    assert got[("o1", "dup")] == ["ORPHAN_ORDER_ID", "ORPHAN_ORDER_LINEITEM"]
    assert got[("o3", "fine")] == []
    assert got[("Xo3", "fine")] == ["ORPHAN_ORDER_ID", "ORPHAN_ORDER_LINEITEM"]


def test_option_repeats_numbered_and_flagged(spark):
    dates = silver.silver_date_dim(calendar_2023(spark))
    items = silver.silver_order_items(text_frame(spark, ITEM_COLUMNS, [line()]), dates)
    raw = text_frame(spark, OPTION_COLUMNS, [option(), option(), option(option_price="0.5"), option(option_name="Mayo")])
    out = silver.silver_order_item_options(raw, items)
    rows = sorted((r.option_name, r._source_repeat_group_size, r._source_repeat_occurrence_number,
                   list(r._quality_flag_codes)) for r in out.collect())
    assert rows == [("Ketchup", 3, 1, []), ("Ketchup", 3, 2, ["REPEATED_SOURCE_OCCURRENCE"]),
                    ("Ketchup", 3, 3, ["REPEATED_SOURCE_OCCURRENCE"]), ("Mayo", 1, 1, [])]
    stats = silver.option_repeat_stats(raw).first().asDict()
    assert stats == {"repeated_groups": 1, "rows_in_repeated_groups": 3, "repeated_rows_after_first": 2,
                     "maximum_repeat_group_size": 3}


def test_date_dim_rules(spark):
    rows = [
        ["2023-01-01", "2023", "1", "52", "Sunday", "TRUE", "FALSE", None],
        ["2023-01-02", "2023", "1", "1", " ", "FALSE", "FALSE", None],
        ["2023-13-01", "2023", "13", "", "Friday", "no", "FALSE", ""],
        ["2023-01-03", "2022", "2", "5", "WEDNESDAY", "TRUE", "TRUE", None],
        ["2023-01-04", "2023", "1", "1", "Wednesday", "0", "FALSE", "Not A Holiday"],
        ["2023-01-04", "2023", "1", "1", "Wednesday", "0", "TRUE", "Dup Day"],
    ]
    out = silver.silver_date_dim(text_frame(spark, DATE_COLUMNS, rows)).collect()
    codes = [list(r._quality_reason_codes) for r in out]
    assert [] in codes
    assert ["MISSING_DAY_OF_WEEK", "DAY_OF_WEEK_MISMATCH"] in codes
    assert ["MISSING_OR_INVALID_DATE_KEY", "MISSING_OR_INVALID_WEEK", "MISSING_OR_INVALID_IS_WEEKEND"] in codes
    assert ["YEAR_MISMATCH", "MONTH_MISMATCH", "WEEK_MISMATCH", "DAY_OF_WEEK_MISMATCH", "WEEKEND_FLAG_MISMATCH",
            "HOLIDAY_NAME_MISSING"] in codes
    assert ["DUPLICATE_DATE_KEY", "HOLIDAY_NAME_WITH_FALSE_FLAG"] in codes
    assert ["DUPLICATE_DATE_KEY"] in codes


def test_reconciliation_and_code_counts(spark):
    dates_raw = calendar_2023(spark)
    dates = silver.silver_date_dim(dates_raw)
    raw = text_frame(spark, ITEM_COLUMNS, [line(lineitem_id="a"), line(lineitem_id="b", item_price="x", user_id=None)])
    items = silver.silver_order_items(raw, dates)
    recon = silver.silver_reconciliation({"order_items": raw}, {"order_items": items}).first()
    assert (recon.input_count, recon.accepted_count, recon.quarantined_count, recon.reconciliation_passed) == \
        (2, 1, 1, True)
    counts = {(r.code_kind, r.code): r.row_count
              for r in silver.silver_quality_code_counts({"order_items": items}).collect()}
    assert counts[("reason", "MISSING_OR_INVALID_ITEM_PRICE")] == 1
    assert counts[("flag", "MISSING_USER_ID")] == 1

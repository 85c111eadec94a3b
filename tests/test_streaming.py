"""Streams: results equal the batch results whatever the batch boundaries, and a restart resumes."""

from orderlake.plans import silver
from orderlake.streaming import silver_stream
from tests.helpers import ITEM_COLUMNS, calendar_2023, line, text_frame


def _compare(df):
    return sorted((r.lineitem_id, r.order_id, r._quality_status, tuple(r._quality_reason_codes)) for r in df.collect())


def test_later_duplicate_quarantines_an_earlier_line_and_restart_resumes(spark, scratch):
    first = text_frame(spark, ITEM_COLUMNS, [line(order_id="o1", lineitem_id="a"), line(order_id="o1", lineitem_id="b")])
    second = text_frame(spark, ITEM_COLUMNS, [line(order_id="o2", lineitem_id="c")])
    third = text_frame(spark, ITEM_COLUMNS, [line(order_id="o3", lineitem_id="a", item_price="x")])
    incoming, store, checkpoint = f"{scratch}/in", f"{scratch}/store", f"{scratch}/cp"
    dates = calendar_2023(spark)
    first.write.parquet(f"{incoming}/part-1")
    silver_stream.start_line_stream(spark, f"{incoming}/*", first.schema, store, checkpoint).awaitTermination()
    early = {r.lineitem_id: r._quality_status for r in silver_stream.current_silver_order_items(spark, store, dates).collect()}
    assert early == {"a": "ACCEPTED", "b": "ACCEPTED"}
    second.write.parquet(f"{incoming}/part-2")
    third.write.parquet(f"{incoming}/part-3")
    silver_stream.start_line_stream(spark, f"{incoming}/*", first.schema, store, checkpoint).awaitTermination()
    streamed = silver_stream.current_silver_order_items(spark, store, dates)
    batch = silver.silver_order_items(first.unionByName(second).unionByName(third), silver.silver_date_dim(dates))
    assert _compare(streamed) == _compare(batch)
    statuses = [r._quality_status for r in streamed.filter("lineitem_id = 'a'").collect()]
    assert statuses == ["QUARANTINED", "QUARANTINED"]

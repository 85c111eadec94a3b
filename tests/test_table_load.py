"""CSV exports: any block size gives what a plain CSV reader gives, and records that break a rule are refused."""

import csv
import io
import random

import pytest

from orderlake.plans.table_load import load_source_table
from orderlake.sources.csv_blocks import csv_records
from helpers import ITEM_COLUMNS, line


def written(rows, end, mark="", last=True):
    out = io.StringIO(newline="")
    csv.writer(out, lineterminator=end).writerows(rows)
    text = out.getvalue()
    return (mark + (text if last else text[:-len(end)])).encode()


@pytest.mark.parametrize("block", [1, 7, 64, 1 << 20])
def test_records_equal_those_of_a_plain_reader(spark, block):
    rng = random.Random(9)
    parts = ["a", "é", "😀", ",", '"', "\n", "\r\n", " ", "x" * 30, "1,2\n3,4\n"]
    size = 12 if block == 1 else 120
    tables = {f"f{i}": [[("".join(rng.choices(parts, k=rng.randint(0, 5)))) or "-" for _ in range(3)] for _ in range(size)] for i in range(3)}
    files = [("f0", written(tables["f0"], "\n")), ("f1", written(tables["f1"], "\r\n", "\ufeff", False)),
             ("f2", written(tables["f2"], "\n")+ b"\n\r\n\n"), ("empty", b"")]
    frame = spark.createDataFrame([(p, bytearray(c)) for p, c in files], "path string, content binary")
    got = {}
    for r in csv_records(frame, block).orderBy("record_number").collect():
        assert r.record_number == len(got.setdefault(r.path, []))
        got[r.path].append(r.fields)
    assert got == tables


def test_records_that_break_a_rule_are_refused(spark, scratch):
    rows = [line(), line(item_name='Notes:\n"no, onions"', is_loyalty=" false ", item_price="1.005", creation_time_utc="2023-03-10T12:00:00.123999Z"),
            line(user_id="", lineitem_id="", item_name=""), line(app_name=""), line(item_price="abc"), line(item_quantity="2.0"),
            line(currency="USDX"), line(is_loyalty="1"), line(item_name="é" * 150), line(item_name="é" * 151), line()[:-1]]
    order = ITEM_COLUMNS[::-1]
    turned = [[*map(str.upper, order)], *[r[::-1] for r in rows]]
    frame = spark.createDataFrame([("landing/exports/a.csv", bytearray(written(turned, "\r\n")))], "path string, content binary")
    loaded = {r.record_number: r for r in load_source_table(frame, scratch, 100).collect()}
    assert sorted(loaded) == [1, 2, 3, 9]
    second = loaded[2]
    assert (second.item_name, second.is_loyalty, str(second.item_price), second.creation_time_utc.microsecond) == ('Notes:\n"no, onions"', False, "1.01", 123000)
    assert loaded[3].user_id is loaded[3].item_name is None
    refused = {r.record_number: r.reasons for r in spark.read.parquet(f"{scratch}/refused").collect()}
    assert sorted(refused) == [4, 5, 6, 7, 8, 10, 11] and refused[5] == ["item_price does not convert"]
    assert refused[4] == ["app_name is null"] and refused[10] == ["item_name is longer than 150"] and "wrong number of fields" in refused[11]

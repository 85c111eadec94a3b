from pyspark.sql import functions as F

from orderlake.functions.arithmetic import exact_mean, rounded_quotient
from orderlake.functions.cleaning import (clean_text, normalized_boolean, parse_money, parse_utc_timestamp,
                                          parse_whole_number, strip_text)
from orderlake.functions.labels import short_label


def test_booleans(spark):
    df = spark.createDataFrame([(" TRUE ",), ("0",), ("yes",), ("False",), ("",), (None,)], "v string")
    got = [r[0] for r in df.select(normalized_boolean("v")).collect()]
    assert got == [True, False, None, False, None, None]


def test_prices_and_quantities(spark):
    df = spark.createDataFrame([("abc",), ("-1",), ("0",), ("2.0",), ("1.005",)], "v string")
    rows = df.select(parse_money("v").alias("m"), parse_whole_number("v").alias("q")).collect()
    assert [None if r.m is None else str(r.m) for r in rows] == [None, "-1.00", "0.00", "2.00", "1.01"]
    assert [r.q for r in rows] == [None, -1, 0, None, None]


def test_timestamps(spark):
    df = spark.createDataFrame([("2020-04-22T18:17:04.043Z",), ("2020-06-02 19:42:15",), ("",),
                                ("2023-02-30 10:00:00",), ("2020-04-21",)], "v string")
    got = [r[0] for r in df.select(F.date_format(parse_utc_timestamp("v"), "yyyy-MM-dd HH:mm:ss.SSS")).collect()]
    assert got == ["2020-04-22 18:17:04.043", "2020-06-02 19:42:15.000", None, None, None]


def test_trim_modes(spark):
    df = spark.createDataFrame([(" a\t",), ("　",), ("  ",)], "v string")
    rows = df.select(clean_text("v").alias("c"), strip_text("v").alias("s")).collect()
    assert [r.c for r in rows] == ["a\t", "　", None]
    assert [r.s for r in rows] == ["a", None, None]


def test_exact_rounding(spark):
    df = spark.createDataFrame([(1, 2), (-1, 2), (5, 3), (2, 3)], "a long, b long")
    rows = df.select(rounded_quotient(F.col("a"), F.col("b")).alias("q"),
                     exact_mean(F.col("a"), F.col("b")).alias("m")).collect()
    assert [r.q for r in rows] == [1, -1, 2, 1]
    assert [r.m for r in rows] == [0.5, -0.5, 1.67, 0.67]


def test_short_label(spark):
    df = spark.createDataFrame([("STR-1",), ("abcdefghijklmnopqrstuvwxyz",)], "v string")
    assert [r[0] for r in df.select(short_label("v")).collect()] == ["STR-1", "abcdefgh…vwxyz"]

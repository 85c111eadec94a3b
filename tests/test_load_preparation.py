"""Load preparation and report files. All file contents are made up for the test."""

import os

import pytest

from orderlake.functions.cleaning import parse_lenient_number


def landed(spark, files):
    return spark.createDataFrame([(f"landing/{p}", bytearray(c.encode())) for p, c in files.items()], "path string, content binary")


def test_only_decimal_text_is_a_number(spark):
    texts = ["2d", "0x1p3", "1e3", " 2.50 ", ".5", "5.", "-1", "NaN", "Infinity", "", "1_0", "1e999", None]
    frame = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in frame.select(parse_lenient_number("t")).collect()] == [None, None, 1000.0, 2.5, 0.5, 5.0, -1.0] + [None] * 6

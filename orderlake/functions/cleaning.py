"""Cleaning and typing of raw text columns.

Every function returns a Column built from Spark built-ins, so the work
stays inside whole-stage code generation. Parsing never raises: a value
that does not convert becomes null and a quality rule reports it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 order times: date, a space or 'T', time, optional fraction, optional 'Z'.
ISO_UTC_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?Z?$"
# Whole numbers: optional sign, then digits only ('2.0' is not a whole number).
WHOLE_NUMBER_PATTERN = r"^[+-]?\d+$"
# Numbers with an optional fraction and exponent ('2d' or '0x1p3' are none).
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
# Calendar keys: yyyy-MM-dd.
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"
# Unicode white space: ASCII controls that count as space, NEL and every separator (Z*).
WHITESPACE_CLASS = r"[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]"
# Any Unicode white space at either end of a value.
EDGE_WHITESPACE_PATTERN = rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"


def _c(column: str | Column) -> Column:
    return F.col(column) if isinstance(column, str) else column


def clean_text(column: str | Column) -> Column:
    """Trim spaces; a blank value becomes null (Silver cleaning)."""
    value = F.trim(_c(column).cast("string"))
    return F.when(F.length(value) == 0, F.lit(None).cast("string")).otherwise(value)


def strip_text(column: str | Column) -> Column:
    """Strip every kind of Unicode white space at both ends; blank becomes null.

    This is the profiling normalisation, stricter than :func:`clean_text`,
    which removes only spaces.
    """
    value = F.regexp_replace(_c(column).cast("string"), EDGE_WHITESPACE_PATTERN, "")
    return F.when(F.length(value) == 0, F.lit(None).cast("string")).otherwise(value)


def normalized_boolean(column: str | Column) -> Column:
    """``true``/``1`` and ``false``/``0`` in any case and padding; anything else null."""
    value = F.lower(F.trim(_c(column).cast("string")))
    return (F.when(value.isin("true", "1"), F.lit(True))
            .when(value.isin("false", "0"), F.lit(False))
            .otherwise(F.lit(None).cast("boolean")))


def parse_utc_timestamp(column: str | Column) -> Column:
    """ISO-8601 UTC text (space or 'T', optional fraction and 'Z') to a timestamp."""
    value = F.trim(_c(column).cast("string"))
    return F.when(value.rlike(ISO_UTC_TIMESTAMP_PATTERN),
                  value.try_cast("timestamp")).otherwise(F.lit(None).cast("timestamp"))


def parse_iso_date(column: str | Column) -> Column:
    """``yyyy-MM-dd`` text to a date; impossible dates become null."""
    value = F.trim(_c(column).cast("string"))
    return F.when(value.rlike(ISO_DATE_PATTERN),
                  F.try_to_date(value, "yyyy-MM-dd")).otherwise(F.lit(None).cast("date"))


def parse_money(column: str | Column, precision: int = 18, scale: int = 2) -> Column:
    """A decimal number rounded half up to ``scale`` places; otherwise null."""
    return F.trim(_c(column).cast("string")).try_cast(f"decimal({precision},{scale})")


def parse_whole_number(column: str | Column) -> Column:
    """Sign and digits only, as an int; anything else (also overflow) null."""
    value = F.trim(_c(column).cast("string"))
    return F.when(value.rlike(WHOLE_NUMBER_PATTERN),
                  value.try_cast("int")).otherwise(F.lit(None).cast("int"))


def parse_lenient_number(column: str | Column) -> Column:
    """Any text of a finite number (``2.0`` is 2) as a double; otherwise null."""
    text = F.trim(_c(column).cast("string"))
    value = F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
    return F.when(F.abs(value) < float("inf"), value)

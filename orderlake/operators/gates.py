"""Gates that stop a job: required columns, non-empty input, failing rows."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame


class GateError(RuntimeError):
    """A run-time check failed; the job must not publish its output."""


def require_columns(df: DataFrame, columns: Iterable[str], what: str) -> None:
    missing = sorted(set(columns).difference(df.columns))
    if missing:
        raise GateError(f"{what} is missing expected columns: {', '.join(missing)}")


def require_rows(df: DataFrame, what: str) -> None:
    if df.isEmpty():
        raise GateError(f"{what} has no rows")


def fail_on_rows(df: DataFrame, what: str, sample: int = 5) -> None:
    """Raise when ``df`` has any row, quoting a few of them."""
    rows = df.take(sample)
    if rows:
        raise GateError(f"{what}: {df.count()} failing row(s), e.g. {rows}")


def check_dataset(df: DataFrame, columns: Iterable[str], what: str, expected_rows: int | None = None) -> int:
    """Required columns present, rows present and, when given, exactly ``expected_rows``; returns the count."""
    require_columns(df, columns, what)
    rows = df.count()
    if rows == 0:
        raise GateError(f"{what} has no rows")
    if expected_rows is not None and rows != expected_rows:
        raise GateError(f"{what} has {rows} rows, expected {expected_rows}.")
    return rows

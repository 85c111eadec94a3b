"""Rule evaluation and quarantine split.

A rule is a ``(code, predicate)`` pair. Every rule is evaluated on every
row; the codes of the rules that hold are kept in rule order. A null
predicate is not a hit. A row with no reason code is ``ACCEPTED``; any
reason makes it ``QUARANTINED``. Flags are recorded but never quarantine.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Rule = tuple[str, Column]

ACCEPTED = "ACCEPTED"
QUARANTINED = "QUARANTINED"
REASONS_COLUMN = "_quality_reason_codes"
FLAGS_COLUMN = "_quality_flag_codes"
STATUS_COLUMN = "_quality_status"


def codes_column(rules: Sequence[Rule]) -> Column:
    """An ``array<string>`` of the codes whose predicate is true, in rule order."""
    if not rules:
        return F.array().cast("array<string>")
    hits = [F.when(predicate, F.lit(code)) for code, predicate in rules]
    return F.array_compact(F.array(*hits))


def apply_rules(df: DataFrame, reasons: Sequence[Rule], flags: Sequence[Rule] | None = None) -> DataFrame:
    """Add reason codes, optional flag codes and the quality status."""
    columns = {REASONS_COLUMN: codes_column(reasons)}
    if flags is not None:
        columns[FLAGS_COLUMN] = codes_column(flags)
    out = df.withColumns(columns)
    return out.withColumn(
        STATUS_COLUMN,
        F.when(F.size(F.col(REASONS_COLUMN)) == 0, F.lit(ACCEPTED)).otherwise(F.lit(QUARANTINED)))


def accepted(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col(STATUS_COLUMN) == ACCEPTED)


def quarantined(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col(STATUS_COLUMN) == QUARANTINED)


def status_counts(validated: DataFrame) -> DataFrame:
    """One row: ``input_count``, ``accepted_count``, ``quarantined_count``."""
    return validated.agg(
        F.count(F.lit(1)).alias("input_count"),
        F.count_if(F.col(STATUS_COLUMN) == ACCEPTED).alias("accepted_count"),
        F.count_if(F.col(STATUS_COLUMN) == QUARANTINED).alias("quarantined_count"),
    )


def code_counts(validated: DataFrame, table_name: str, with_flags: bool = True) -> DataFrame:
    """Rows per reason code (quarantined rows) and per flag code (all rows).

    Returns ``table_name, code_kind, code, row_count``; codes that never
    fire have no row. Each code is counted once per row that holds it.
    """
    reason_rows = (validated.filter(F.col(STATUS_COLUMN) == QUARANTINED)
                   .select(F.lit("reason").alias("code_kind"),
                           F.explode(F.array_distinct(F.col(REASONS_COLUMN))).alias("code")))
    parts = reason_rows
    if with_flags:
        flag_rows = validated.select(F.lit("flag").alias("code_kind"),
                                     F.explode(F.array_distinct(F.col(FLAGS_COLUMN))).alias("code"))
        parts = reason_rows.unionByName(flag_rows)
    return (parts.groupBy("code_kind", "code").agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(table_name).alias("table_name"), "code_kind", "code", "row_count"))

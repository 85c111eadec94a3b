"""Display labels for dashboards."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain names of the customer segment codes, as shown on the dashboard.
SEGMENT_LABELS = {
    "CHURN_RISK": "Churn Risk",
    "NEW_CUSTOMER": "New Customer",
    "OTHER_ACTIVE": "Other Active",
    "VIP": "VIP",
}

# Identifiers longer than this are shortened to their first 8 and last 5 characters.
LABEL_MAX_CHARS = 18
ELLIPSIS = "…"


def short_label(column: str | Column) -> Column:
    """The id itself up to 18 characters, else first 8, an ellipsis and last 5 (characters)."""
    c = F.col(column) if isinstance(column, str) else column
    return F.when(F.char_length(c) <= LABEL_MAX_CHARS, c).otherwise(
        F.concat(F.substring(c, 1, 8), F.lit(ELLIPSIS), F.substring(c, -5, 5)))


def segment_label(column: str | Column) -> Column:
    c = F.col(column) if isinstance(column, str) else column
    expr = None
    for code, label in SEGMENT_LABELS.items():
        expr = F.when(c == code, F.lit(label)) if expr is None else expr.when(c == code, F.lit(label))
    return expr

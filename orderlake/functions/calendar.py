"""Calendar attributes of a date column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_attributes(date_column: str, prefix: str = "order_") -> dict[str, Column]:
    """Calendar year, month, ISO week, English day name and weekend flag.

    The year is the calendar year while the week is the ISO week, so
    2023-01-01 is year 2023, week 52.
    """
    d = F.col(date_column).try_cast("date")
    return {
        f"{prefix}year": F.year(d),
        f"{prefix}month": F.month(d),
        f"{prefix}week": F.weekofyear(d),
        f"{prefix}day_of_week": F.date_format(d, "EEEE"),
        f"{prefix}is_weekend": F.dayofweek(d).isin(1, 7),
    }


CALENDAR_COLUMNS = ["order_year", "order_month", "order_week", "order_day_of_week", "order_is_weekend"]

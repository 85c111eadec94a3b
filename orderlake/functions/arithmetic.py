"""Exact rounding helpers.

Averages and percentages are rounded half up from their exact value. They
are computed from integral sums and counts with integral division, so the
result never depends on a floating point intermediate or on the scale a
decimal division happens to keep.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _integral(value: Column) -> Column:
    return value.cast("decimal(38,0)")


def rounded_quotient(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` rounded half up (away from zero) to a whole number.

    Both inputs must hold integral values. Returns a long; null when the
    denominator is null or not positive.
    """
    num = _integral(numerator)
    den = _integral(denominator)
    magnitude = F.call_function("div", F.abs(num) * 2 + den, den * 2)
    units = F.when(den > 0, magnitude)
    return F.when(num < 0, -units).otherwise(units)


def round_half_up_ratio(numerator: Column, denominator: Column, places: int,
                        numerator_scale: int = 0, as_double: bool = True, denominator_scale: int = 0) -> Column:
    """``numerator / denominator`` rounded half up to ``places`` decimals.

    ``numerator_scale`` and ``denominator_scale`` say how many decimals each
    carries (2 for money); both are shifted to integers first so the division is exact.
    Returns a double, or a ``decimal(38, places)`` when ``as_double`` is false.
    """
    shifted = (numerator * F.lit(10 ** numerator_scale)).cast("decimal(38,0)") \
        if numerator_scale else _integral(numerator)
    scaled = shifted * F.lit(10 ** (places + denominator_scale)).cast("decimal(38,0)")
    whole = (denominator * F.lit(10 ** denominator_scale)).cast("decimal(38,0)") \
        if denominator_scale else _integral(denominator)
    units = rounded_quotient(scaled, whole * F.lit(10 ** numerator_scale))
    value = units.cast("decimal(38,0)") / F.lit(10 ** places).cast("decimal(38,0)")
    return value.cast("double") if as_double else value.cast(f"decimal(38,{places})")


def exact_mean(total: Column, count: Column, places: int = 2, money: bool = False,
               as_double: bool = True) -> Column:
    """Mean from an exact sum and a count, rounded half up to ``places``."""
    return round_half_up_ratio(total, count, places, numerator_scale=2 if money else 0,
                               as_double=as_double)


def percent(part: Column, whole: Column, places: int | None = None) -> Column:
    """``100 * part / whole``; unrounded double, or rounded half up when ``places`` is set.

    Null when ``whole`` is zero.
    """
    if places is None:
        return F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double"))
    return round_half_up_ratio(part * F.lit(100), whole, places)


def double_ratio(numerator: Column, denominator: Column) -> Column:
    """Unrounded double quotient of an exact numerator; null when dividing by zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))

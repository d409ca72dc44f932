"""Numeric parsing, rounding and formatting."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from dockledger.functions.text import SPACE

# Stricter than Spark's cast, which also accepts "5d", "NaN" and "inf".
PLAIN_NUMBER = rf"\A{SPACE}*+([+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?){SPACE}*+\z"

# Floating-point sums vary with row order, so values this close to a rounding tie count as ties.
TIE_TOLERANCE = 1e-9
# Plausible floating-point error of a sum, relative to the sum of absolute values.
SUM_NOISE = 1e-13


def plain_number(cell: Column | str) -> Column:
    """Parse a finite number in ASCII digits with an optional sign, decimal point and exponent.

    Returns null for anything else, such as ``1,200`` or ``12 lbs``.
    """
    # With an array of zero or one matches, each step references the cell once, so it is parsed once.
    values = F.regexp_extract_all(cell, F.lit(PLAIN_NUMBER)).cast("array<double>")
    return F.get(F.array_remove(F.array_remove(values, math.inf), -math.inf), 0)


def coerce_number(cell: Column | str, default: float = 0.0) -> Column:
    """Parse a cell with ``plain_number``, replacing null with ``default``."""
    return F.coalesce(plain_number(cell), F.lit(float(default)))


def sum_or_zero(amount: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(amount), F.lit(0.0))


def net_sum(amount: Column | str) -> Column:
    """Sum a column, returning exactly 0 when values cancel out so zero-divisor checks are reliable.

    The result differs from the plain sum by less than ``TIE_TOLERANCE``.
    """
    total = F.sum(amount)
    tolerance = F.least(SUM_NOISE * F.sum(F.abs(amount)), F.lit(TIE_TOLERANCE))
    return F.when(F.abs(total) < tolerance, 0.0).otherwise(total)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is not positive."""
    return F.when(denominator > 0, F.try_divide(numerator, denominator))


def round_metric(value: Column, digits: int = 4) -> Column:
    """Round to ``digits`` decimal places using half-even (banker's) rounding."""
    scale = 10.0**digits
    scaled = value * scale
    nearest_half = F.rint(scaled * 2) / 2
    is_tie = F.abs(scaled - nearest_half) <= TIE_TOLERANCE * scale
    return _normalize_negative_zero(
        F.rint(F.when(is_tie, nearest_half).otherwise(scaled)) / scale
    )


def round_half_up(value: Column) -> Column:
    """Round to the nearest integer, as a double. Ties round up: 2.5 to 3 and -2.5 to -2."""
    nearest = F.rint(value)
    return _normalize_negative_zero(
        F.when(value - nearest == 0.5, nearest + 1).otherwise(nearest)
    )


def format_quantity(value: Column, unit: str) -> Column:
    """Format a quantity with its unit, such as ``1,235 lbs``. Null is treated as 0."""
    rounded = round_half_up(F.coalesce(value, F.lit(0.0)))
    return F.concat(F.format_number(rounded, 0), F.lit(f" {unit}"))


def _normalize_negative_zero(value: Column) -> Column:
    return value + 0.0

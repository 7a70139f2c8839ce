"""Null-safe arithmetic: undefined results are null, never NaN, infinity or an error."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str
"""A Column or a column name."""


def column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null (Spark orders NaN above infinity)."""
    return F.when(F.abs(value) < math.inf, column(value))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    return finite_or_null(F.try_divide(numerator, denominator))


def safe_subtract(left: ColumnOrName, right: ColumnOrName) -> Column:
    return finite_or_null(column(left) - column(right))


def safe_multiply(left: ColumnOrName, right: ColumnOrName) -> Column:
    return finite_or_null(column(left) * column(right))


def mean_ignore_nulls(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Return the mean of two values, ignoring nulls."""
    return F.coalesce(column(first) / 2 + column(second) / 2, first, second)


def clip(value: ColumnOrName, low: float, high: float) -> Column:
    """Clip values to ``[low, high]``. Unlike ``greatest`` and ``least``, this preserves nulls."""
    value = column(value)
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def band(
    value: ColumnOrName, edges: Sequence[float], labels: Sequence[object]
) -> Column:
    """Return the label of the value's right-closed bin ``(edges[i], edges[i + 1]]``, or null if out of range."""
    value = column(value)
    bin_label = F.when(value <= edges[0], None)
    for upper, label in zip(edges[1:], labels, strict=True):
        bin_label = bin_label.when(value <= upper, label)
    return bin_label


def z_score(value: ColumnOrName, mean: ColumnOrName, stddev: ColumnOrName) -> Column:
    """Return the z-score, or null if the standard deviation is only floating-point noise."""
    return F.when(
        column(stddev) >= 1e-9, safe_divide(column(value) - column(mean), stddev)
    )


def format_percent(fraction: ColumnOrName) -> Column:
    """Format a fraction as a percentage, e.g. 0.254 as ``25.40%``. Uses decimals for exact half-even rounding."""
    return F.concat(
        F.bround(column(fraction).cast("decimal(22,20)") * 100, 2).cast("string"),
        F.lit("%"),
    )

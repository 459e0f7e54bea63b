"""Ratios with explicit division-by-zero handling, independent of ANSI mode."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from metrogauge.functions.columns import Expression, column, columns


def divide(numerator: Expression, divisor: Expression) -> Column:
    """Divide two expressions, returning signed infinity for a nonzero value divided by zero.

    This keeps a drop to zero visible in the results. An undefined result (zero over zero,
    infinity over infinity) is null rather than NaN, because Spark sorts NaN above every number.
    """
    numerator, divisor = columns(numerator, divisor)
    quotient = F.when(divisor == 0, numerator * math.inf).otherwise(
        F.try_divide(numerator, divisor)
    )
    return F.nanvl(quotient, F.lit(None))


def percent_change(current: Expression, previous: Expression) -> Column:
    return (divide(current, previous) - 1) * 100


def growth_index(pct_change: Expression) -> Column:
    """Convert a percent change to a growth factor, e.g. 25 to 1.25."""
    return 1 + column(pct_change) / 100


def positive_ratio(numerator: Expression, divisor: Expression) -> Column:
    """Return the ratio if both operands are positive, otherwise null."""
    numerator, divisor = columns(numerator, divisor)
    return F.when((numerator > 0) & (divisor > 0), F.try_divide(numerator, divisor))


def is_finite_positive(value: Expression) -> Column:
    value = column(value)
    return (value > 0) & (value < math.inf)


def finite_or_null(value: Expression) -> Column:
    value = column(value)
    return F.when(F.abs(value) < math.inf, value)


def sorted_median(name: str) -> Column:
    """Return the median of the sorted array column ``name``, averaging the middle two elements for even lengths."""
    return F.expr(
        f"(double(get({name}, int((size({name}) - 1) / 2))) + get({name}, int(size({name}) / 2))) / 2"
    )

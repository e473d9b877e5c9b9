"""Return arithmetic on price columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def absolute_return(close: Column, prev: Column) -> Column:
    """Change in price: ``close - prev``; NULL when either side is NULL."""
    return close - prev


def percent_return(close: Column, prev: Column) -> Column:
    """Change in percent, unrounded: ``(close - prev) / prev * 100``.

    Divides first and multiplies after, so 100 -> 107 gives 7.000000000000001.
    A zero or NULL divisor gives NULL; NaN spreads.
    """
    return F.try_divide(close - prev, prev) * F.lit(100.0)


def finite(c: Column) -> Column:
    """True for a number that is neither NULL, NaN nor infinite."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))

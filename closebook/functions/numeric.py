"""Numeric expressions that handle null and non-finite values consistently across operators."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    covar_samp,
    greatest,
    least,
    lit,
    stddev_samp,
    try_divide,
    when,
)

from closebook.functions.names import named


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(named(col_name)) < math.inf, named(col_name))


def zero_if_null(value: Column | str) -> Column:
    """Replace nulls with 0."""
    return coalesce(value, lit(0.0))


def has_multiple_values(col_name: str) -> Column:
    """Aggregate: return whether a group has at least two distinct values.

    Compares min and max because a standard deviation merged across partitions can be slightly
    above 0 even when all values are equal.
    """
    return F.min(col_name) < F.max(col_name)


def correlation(left: str, right: str) -> Column:
    """Aggregate: return the correlation of two non-null columns, or null if either is constant."""
    corr = try_divide(covar_samp(left, right), stddev_samp(left) * stddev_samp(right))
    return when(
        has_multiple_values(left) & has_multiple_values(right), clip(corr, -1.0, 1.0)
    )


def clip(value: Column, low: float, high: float) -> Column:
    """Clip a non-null value to the range ``[low, high]``."""
    return least(greatest(value, lit(low)), lit(high))

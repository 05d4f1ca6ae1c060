"""Arithmetic helpers that preserve 64-bit integer precision and avoid division by zero."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers and round down, including for negative values."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def coalesce_zero(col_name: str) -> Column:
    """Replace nulls with 0, for example in a count column after an outer join."""
    return F.coalesce(col_name, F.lit(0))


def share_of_total(df: DataFrame, col_name: str) -> Column:
    """Return `col_name` as a fraction of its sum over `df`, or null if the sum is 0."""
    return F.try_divide(col_name, df.agg(F.sum(col_name)).scalar())

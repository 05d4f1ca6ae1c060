"""Exact quantiles for groups of any size.

Spark's `percentile` holds all of a group's distinct values in one task's memory. This module
instead counts each distinct value, ranks the values with a parallel running sum, and selects those
at the target ranks with a regular aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pigeonhole.functions.numbers import floor_div
from pigeonhole.operators.ordered import group_sum, in_order, sum_before
from pigeonhole.operators.skew import materialize_if_large


def rank_values(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Return each distinct non-null `value` per group, with the counts that determine its rank.

    `equal` counts rows with that value, `below` rows with a smaller value, and `total` all rows in
    the group with a non-null value.
    """
    value_counts = (
        df.select(*keys, value.alias("value"))
        .where(F.col("value").isNotNull())
        .groupBy(*keys, "value")
        .agg(F.count("*").alias("equal"))
    )
    return (
        in_order(materialize_if_large(value_counts), keys, ["value"])
        .with_columns(below=sum_before(F.col("equal")), total=group_sum(F.col("equal")))
        .rows()
    )


def _value_at(rank: Column) -> Column:
    return F.max(F.when(F.col("below") <= rank, F.col("value")))


def percentile(fraction: float) -> Column:
    """Aggregate `rank_values` output to the interpolated value at rank `fraction` * (n - 1)."""
    rank = (F.col("total") - 1) * fraction
    lower = _value_at(F.floor(rank))
    upper = _value_at(F.ceil(rank))
    return lower + (upper - lower) * F.max(rank - F.floor(rank))


def lower_median() -> Column:
    """Aggregate `rank_values` output to the median, using the lower middle value if n is even."""
    return _value_at(floor_div(F.col("total") - 1, 2))

"""Compact row versions into one row per key. Both operators support batch and streaming."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pigeonhole.functions.nesting import latest


def get_latest_values(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], order_by: Column
) -> DataFrame:
    """Return each column's last non-null value per key. Values may come from different versions."""
    return df.groupBy(*keys).agg(
        *(latest(name, order_by).alias(name) for name in columns)
    )


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Return the latest row per key according to `order_by`, preserving its null values."""
    value_cols = [name for name in df.columns if name not in keys]
    return (
        df.groupBy(*keys)
        .agg(F.max_by(F.struct(*value_cols), order_by).alias("_row"))
        .select(*keys, "_row.*")
        .select(*df.columns)
    )

"""Snapshot layout: one partition directory per day, with one key range per file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pigeonhole.functions.times import to_utc_date
from pigeonhole.operators.skew import is_small

DAY_PARTITION_COLUMN = "partition_day"


def day_partition_value(column: str) -> Column:
    """Return the UTC date as a string that sorts chronologically, with null dates last."""
    day = to_utc_date(column)
    return (
        F.when(day.isNull(), "undated")
        .when(day < "0001-01-01", "0001-01-01")
        .when(day > "9999-12-31", "9999-12-31")
        .otherwise(day.cast("string"))
    )


def day_of_folder(folder: str) -> str:
    """Return a folder's day partition value, or an empty string if it is unpartitioned."""
    return folder.partition(f"/{DAY_PARTITION_COLUMN}=")[2]


def range_partition_and_sort(df: DataFrame, sort_columns: Sequence[str]) -> DataFrame:
    """Range-partition by `sort_columns` and sort within each partition.

    Small tables are hash-partitioned on the first column instead, to avoid the cost of sampling.
    """
    if is_small(df):
        df = df.repartition(
            df.sparkSession.sparkContext.defaultParallelism, sort_columns[0]
        )
    else:
        df = df.repartitionByRange(*sort_columns)
    return df.sortWithinPartitions(*sort_columns)

"""Window functions that stay parallel on skewed data.

A Spark window sorts each group in a single task. Here, hot groups are range-partitioned into slices
by sort key. Each slice is windowed independently, and one-row slice summaries carry state across
the boundaries, such as the adjacent row or running sum. Without hot groups, the plan is one window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pigeonhole.operators.skew import SLICE, slice_hot_groups
from pigeonhole.scratch import materialize

# Spark sorts fastest when the 8-byte sort prefix distinguishes rows. Keys such as barcodes share a
# common prefix, so sort by a hash of the key first.
_HASH = "_hash"


@dataclass(frozen=True)
class MergeableWindowFunction:
    """A window function that can be computed per slice of a group and then merged.

    `over` is applied to the rows within a slice, and again across the per-slice `summary` values.
    `merge` takes the two results, in that order.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summary: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column] = F.coalesce


def _earlier(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def lag_row(*columns: Column | str) -> MergeableWindowFunction:
    """Return `columns` from the previous row as a struct, or null on a group's first row."""
    return MergeableWindowFunction(
        F.struct(*columns), lambda value, window: F.lag(value).over(window), F.max_by
    )


def lead_row(*columns: Column | str) -> MergeableWindowFunction:
    """Return `columns` from the next row as a struct, or null on a group's last row."""
    return MergeableWindowFunction(
        F.struct(*columns), lambda value, window: F.lead(value).over(window), F.min_by
    )


def last_non_null_before(column: Column) -> MergeableWindowFunction:
    """Return the last non-null value in the preceding rows."""
    return MergeableWindowFunction(
        column,
        lambda value, window: F.last(value, ignorenulls=True).over(_earlier(window)),
        lambda value, sort_key: F.max_by(value, F.when(value.isNotNull(), sort_key)),
    )


def max_before(column: Column) -> MergeableWindowFunction:
    """Return the maximum over the preceding rows."""
    return MergeableWindowFunction(
        column,
        lambda value, window: F.max(value).over(_earlier(window)),
        lambda value, _: F.max(value),
        F.greatest,
    )


def sum_before(column: Column) -> MergeableWindowFunction:
    """Return the sum over the preceding rows, or 0 on a group's first row."""
    return MergeableWindowFunction(
        column,
        lambda value, window: F.coalesce(F.sum(value).over(_earlier(window)), F.lit(0)),
        lambda value, _: F.sum(value),
        lambda local_sum, carried_sum: local_sum + F.coalesce(carried_sum, F.lit(0)),
    )


def group_sum(column: Column) -> MergeableWindowFunction:
    """Return the sum over the whole group."""
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return MergeableWindowFunction(
        column,
        lambda value, window: F.sum(value).over(window.rowsBetween(*unbounded_frame)),
        lambda value, _: F.sum(value),
        lambda local_sum, group_total: F.coalesce(group_total, local_sum),
    )


@dataclass(frozen=True)
class OrderedGroups:
    """A grouped, ordered DataFrame. Chained operations share one shuffle and one set of slices."""

    _rows: DataFrame
    _keys: Sequence[str]
    _order: Sequence[str]

    def with_columns(self, **window_funcs: MergeableWindowFunction) -> OrderedGroups:
        """Add a column for each window function."""
        is_sliced = SLICE in self._rows.columns
        partition_cols = [_HASH, *self._keys, *([SLICE] if is_sliced else [])]
        window = Window.partitionBy(*partition_cols).orderBy(*self._order)
        df = self._rows.withColumns(
            {name: func.over(func.value, window) for name, func in window_funcs.items()}
        )
        if is_sliced:
            merged_cols = {
                name: func.merge(F.col(name), F.col("_carried")[name])
                for name, func in window_funcs.items()
            }
            carried_df = self._carried(window_funcs)
            df = (
                df.join(carried_df, partition_cols, "left")
                .withColumns(merged_cols)
                .select(*df.columns)
            )
        return replace(self, _rows=df)

    def where(self, condition: Column) -> OrderedGroups:
        """Filter the rows seen by subsequent operations."""
        return replace(self, _rows=self._rows.where(condition))

    def rows(self) -> DataFrame:
        """Return the resulting DataFrame without the internal hash and slice columns."""
        return self._rows.drop(_HASH, SLICE)

    def _carried(self, window_funcs: dict[str, MergeableWindowFunction]) -> DataFrame:
        """Compute the values carried into each slice of a hot group from its other slices."""
        sort_key = F.struct(*self._order)
        slice_window = Window.partitionBy(*self._keys).orderBy(SLICE)
        carried_cols = [
            func.over(F.col(name), slice_window).alias(name)
            for name, func in window_funcs.items()
        ]
        return (
            self._rows.where(F.col(SLICE).isNotNull())
            .groupBy(_HASH, *self._keys, SLICE)
            .agg(
                *(
                    func.summary(func.value, sort_key).alias(name)
                    for name, func in window_funcs.items()
                )
            )
            .select(
                _HASH, *self._keys, SLICE, F.struct(*carried_cols).alias("_carried")
            )
        )


def in_order(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> OrderedGroups:
    """Group `df` by `keys`, sorted ascending by `order_by`, which must be unique within a group."""
    sliced_df = slice_hot_groups(df, keys, order_by)
    df, partition_cols = (
        (df, keys) if sliced_df is None else (sliced_df, [*keys, SLICE])
    )
    return OrderedGroups(
        df.withColumn(_HASH, F.xxhash64(*partition_cols)), keys, order_by
    )


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_col: str, start: int = 1
) -> DataFrame:
    """Assign consecutive global row numbers by `order_by`, avoiding a single-partition sort.

    Each range partition is numbered independently. The numbers are materialized so that a retry
    cannot change them, then offset by the row count of the preceding partitions.
    """
    numbered_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                output_col: F.monotonically_increasing_id(),
            }
        )
    )
    # One row per shuffle partition, regardless of table size.
    partition_stats = numbered_df.groupBy("_range").agg(
        F.count("*").alias("size"), F.min(output_col).alias("lowest")
    )
    preceding_count = F.sum("size").over(Window.orderBy("_range")) - F.col("size")
    offsets = partition_stats.select(
        "_range", (preceding_count + start - F.col("lowest")).alias("_shift")
    )
    return numbered_df.join(F.broadcast(offsets), "_range").select(
        *df.columns, (F.col(output_col) + F.col("_shift")).alias(output_col)
    )


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows of each group, with their rank in `rank_col`.

    Spark also applies small rank limits before the shuffle, so hot groups do not need slicing.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, rank).where(F.col(rank_col) <= limit)

"""Incremental sessionization, where late-arriving events can extend or merge existing sessions.

A span has key columns, `first`, `last` and `records`. Merging spans produces spans, so existing
sessions and newly aggregated events share one input schema.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pigeonhole.functions.numbers import floor_div
from pigeonhole.functions.times import epoch_millis
from pigeonhole.operators.ordered import in_order, last_non_null_before, max_before
from pigeonhole.operators.skew import materialize_if_large


def aggregate_spans(
    events: DataFrame, keys: Sequence[str], time_column: str, gap: timedelta
) -> DataFrame:
    """Aggregate events into one span per key and tumbling window of length `gap`.

    Events in the same window always belong to the same session. Partial aggregation reduces even
    a hot key to a few rows before the shuffle.
    """
    time_bucket = floor_div(epoch_millis(time_column), gap // timedelta(milliseconds=1))
    return (
        events.groupBy(*keys, time_bucket.alias("_stretch"))
        .agg(
            F.min(time_column).alias("first"),
            F.max(time_column).alias("last"),
            F.count("*").alias("records"),
        )
        .drop("_stretch")
    )


def merge_spans(spans: DataFrame, keys: Sequence[str], gap: timedelta) -> DataFrame:
    """Merge spans with the same key that overlap or are at most `gap` apart."""

    def aggregate_by_start(df: DataFrame) -> DataFrame:
        aggregates = F.max("last").alias("last"), F.sum("records").alias("records")
        return df.groupBy(*keys, "first").agg(*aggregates)

    # Use epoch milliseconds because the difference between two timestamps can overflow an interval.
    idle_ms = epoch_millis("first") - epoch_millis("_reach")
    session_start = F.when(
        idle_ms.isNull() | (idle_ms > gap // timedelta(milliseconds=1)), F.col("first")
    )
    return aggregate_by_start(
        in_order(materialize_if_large(aggregate_by_start(spans)), keys, ["first"])
        .with_columns(_reach=max_before(F.col("last")))
        .with_columns(_opened=last_non_null_before(session_start))
        .rows()
        .withColumn("first", F.coalesce(session_start, "_opened"))
    )

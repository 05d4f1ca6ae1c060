"""Helpers for jobs that must retract an earlier result when a later batch invalidates it.

Spark's streaming aggregations emit new values but not previous ones, and its deduplication keeps
whichever record is processed first. These jobs therefore compare each batch with a state table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pigeonhole.functions.times import epoch_micros
from pigeonhole.operators.compact import get_latest_rows
from pigeonhole.operators.skew import materialize_if_large
from pigeonhole.scratch import materialize
from pigeonhole.sinks.tables import KeyedTable
from pigeonhole.sinks.writes import BatchId


def advance_clock(clock_micros: int | None, df: DataFrame) -> int | None:
    """Return the updated log clock: the maximum `appended_at` so far, in epoch microseconds."""
    return df.agg(
        F.greatest(epoch_micros(F.max("appended_at")), F.lit(clock_micros))
    ).first()[0]


def earliest_offset_version() -> Column:
    """Return a version expression that ranks the lowest offset highest."""
    return F.bitwise_not("log_offset")


def filter_first_occurrences(batch_df: DataFrame, seen: KeyedTable) -> DataFrame:
    """Return the records in `batch_df` with the lowest `log_offset` so far for their key.

    Files can arrive out of order, so such a record may supersede a row already in `seen`. The
    `displaced` column holds the superseded row, or null if there is none.
    """
    earliest_df = get_latest_rows(batch_df, seen.keys, earliest_offset_version())
    if seen.is_new():
        return earliest_df.withColumn(
            "displaced", F.lit(None).cast(seen.schema.toNullable())
        )
    earliest_df = materialize(earliest_df)
    seen_df = seen.lookup(earliest_df.select(*seen.keys))
    return earliest_df.join(
        seen_df.select(*seen.keys, F.struct(*seen_df.columns).alias("displaced")),
        seen.keys,
        "left",
    ).where("displaced IS NULL OR log_offset < displaced.log_offset")


def apply_count_deltas(
    deltas: DataFrame, totals: KeyedTable, batch_id: BatchId
) -> None:
    """Add signed `deltas` to the count columns of `totals`. Idempotent per batch ID.

    A key is deleted when its first count column reaches 0.
    """
    count_columns = [name for name in totals.schema.names if name not in totals.keys]
    sum_exprs = [F.sum(name).alias(name) for name in count_columns]
    updated_df = deltas.groupBy(*totals.keys).agg(*sum_exprs)
    if not totals.is_new():
        updated_df = materialize_if_large(updated_df)
        updated_df = updated_df.unionByName(
            totals.lookup(updated_df.select(*totals.keys))
        )
        updated_df = updated_df.groupBy(*totals.keys).agg(*sum_exprs)
    totals.upsert(updated_df, delete_when=F.col(count_columns[0]) == 0, step=batch_id)

"""Extract source rows with an initial snapshot followed by incremental polls.

Each job commits its cursor atomically with the rows, so an interrupted job neither loses nor
duplicates rows. A cursor captures inserts only. Updates, deletes and late-committing ids are
detected by `quality.capture` and repaired by `jobs.repair`.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pigeonhole.functions.nesting import compact_json
from pigeonhole.functions.times import (
    epoch_micros,
    timestamp_literal,
    millis_to_clamped_timestamp,
    micros_to_timestamp,
    utc_now,
)
from pigeonhole.operators.convert import to_wire, wire_schema
from pigeonhole.operators.ordered import number_rows
from pigeonhole.plans.mail import DEFAULT_AS_OF, LOG_NAMES, MAILPIECES, SCANS
from pigeonhole.plans.spec import TableSpec
from pigeonhole.scratch import discarding_intermediates, materialize, new_scratch_folder
from pigeonhole.sinks.tables import AppendTable
from pigeonhole.sources.datasets import (
    new_append_table,
    open_log,
    open_source,
    table_path,
)
from pigeonhole.sources.logs import Log, LogSink
from pigeonhole.sources.relational import IdRange, SourceTable

logger = logging.getLogger(__name__)

# A source table and the log that it is polled into.
Feed = tuple[SourceTable, Log]

# Default log name prefix and delay between polls.
LOG_PREFIX = "source-"
POLL_INTERVAL = timedelta(seconds=5)

_MAX_SPARSE_OFFSET = 2**62


def open_table_log(
    spark: SparkSession,
    logs_dir: str,
    spec: TableSpec,
    prefix: str = LOG_PREFIX,
    base: str | None = None,
) -> Log:
    """Open the log that a table is polled into, named `prefix` followed by the table name."""
    name = f"{prefix}{spec.name}"
    return Log(spark, f"{logs_dir}/{name}", name, wire_schema(spec.schema), base)


def snapshot(source: SourceTable, landing: AppendTable) -> int | None:
    """Copy the full table to `landing` in wire types, and return its max id, saved as the cursor.

    Subsequent calls on the same landing table append only the rows above that cursor.
    """
    cursor = landing.properties().get("cursor")
    for id_range in source.ranges_above(cursor):
        cursor = id_range.high
        landing.append(
            to_wire(source.read_range(id_range)), properties={"cursor": cursor}
        )
    return cursor


def get_current_cursor(log: LogSink, id_column: str) -> int | None:
    """Return the log's saved cursor, falling back to the max id of its parseable records."""
    properties = log.properties()
    return properties["cursor"] if "cursor" in properties else log.highest(id_column)


def to_log_records(
    df: DataFrame, id_column: str, id_range: IdRange, first_offset: int
) -> DataFrame:
    """Convert source rows to JSON log records, assigning offsets from `first_offset` in id order."""
    # Offsets may have gaps, so deriving them from the ids avoids a sort and a shuffle.
    if first_offset + id_range.high - id_range.low <= _MAX_SPARSE_OFFSET:
        numbered = df.withColumn(
            "log_offset", F.col(id_column) - id_range.low + first_offset
        )
    else:
        numbered = number_rows(materialize(df), [id_column], "log_offset", first_offset)
    return to_wire(numbered).select(
        F.col("log_offset").cast("long"),
        timestamp_literal(utc_now()).alias("appended_at"),
        compact_json(F.struct(*df.columns)).alias("payload"),
    )


def append_new_rows(source: SourceTable, log: LogSink) -> None:
    """Append the source rows above the log's cursor, advancing it once they are committed."""
    id_column = source.spec.id_column
    cursor = get_current_cursor(log, id_column)
    for id_range in source.ranges_above(cursor):
        records = to_log_records(
            source.read_range(id_range), id_column, id_range, log.next_offset()
        )
        log.append(records, properties={"cursor": id_range.high})
        logger.info("polled ids %d to %d into %s", *id_range, log.name)
    if "cursor" not in log.properties():
        # Persist the recovered cursor, or every idle poll would decode the log again.
        log.save({"cursor": cursor})


def poll(source: SourceTable, log: Log) -> DataFrame:
    """Append the source rows above the log's cursor, and return the appended records."""
    previous_write = log.last_write()
    append_new_rows(source, log)
    return log.read_since(previous_write)


def poll_all(feeds: Iterable[tuple[SourceTable, LogSink]]) -> None:
    """Poll each source into its log once."""
    for source, log in feeds:
        with discarding_intermediates(source.spark):
            append_new_rows(source, log)


def poll_sources(
    feeds: Sequence[Feed],
    interval: timedelta = POLL_INTERVAL,
    until: Callable[[], bool] = lambda: False,
) -> None:
    """Poll each source into its log until `until()` is true, sleeping `interval` between polls."""
    poll_all(feeds)
    while not until():
        time.sleep(interval.total_seconds())
        poll_all(feeds)


class TimeCursor(NamedTuple):
    """A keyset cursor for a table ordered by timestamp (epoch microseconds) and then by id."""

    micros: int
    id: int


def _get_max_cursor(
    df: DataFrame, time_column: str, id_column: str
) -> TimeCursor | None:
    max_key = df.agg(F.max(F.struct(epoch_micros(time_column), id_column))).first()[0]
    return max_key and TimeCursor(*max_key)


def get_logged_time_cursor(
    log: Log, time_column: str, id_column: str, cutoff: datetime
) -> TimeCursor | None:
    """Return the max logged (timestamp, id) before `cutoff`.

    The cutoff prevents a future-dated record from advancing the cursor past unextracted rows.
    """
    records = log.usable(time_column, id_column).withColumn(
        time_column, millis_to_clamped_timestamp(time_column)
    )
    return _get_max_cursor(
        records.where(F.col(time_column) < timestamp_literal(cutoff)),
        time_column,
        id_column,
    )


def extract_by_timestamp(
    source: SourceTable,
    landing: AppendTable,
    time_column: str,
    cutoff: datetime,
    initial_cursor: TimeCursor | None = None,
) -> DataFrame:
    """Append to `landing` and return the rows after the saved cursor and strictly before `cutoff`.

    `initial_cursor` is used until a cursor is saved. If `time_column` is a modification timestamp,
    this also captures updates.
    """
    saved_cursor = landing.properties().get("time_cursor")
    cursor = TimeCursor(*saved_cursor) if saved_cursor else initial_cursor
    row_time = F.col(time_column)
    row_id = F.col(source.spec.id_column)
    df = source.read().where(row_time < timestamp_literal(cutoff))
    if cursor is not None:
        cursor_time = micros_to_timestamp(cursor.micros)
        df = df.where(
            (row_time >= cursor_time)
            & ((row_time > cursor_time) | (row_id > cursor.id))
        )
    # Read the source only once, so that the cursor exactly matches the rows written.
    df = materialize(df)
    previous_write = landing.last_write()
    if next_cursor := _get_max_cursor(df, time_column, source.spec.id_column):
        landing.append(df, properties={"time_cursor": next_cursor})
    return landing.read_since(previous_write)


def open_feed(
    spark: SparkSession, data_dir: str, spec: TableSpec, logs_dir: str | None = None
) -> Feed:
    """Open a source table in `data_dir` and a working copy of the log that it is polled into."""
    base = table_path(data_dir, LOG_NAMES[spec.name])
    log = open_table_log(
        spark, logs_dir or new_scratch_folder(spark, "logs"), spec, base=base
    )
    return open_source(spark, data_dir, spec), log


def _run_initial_extract(
    spark: SparkSession, data_dir: str, spec: TableSpec
) -> DataFrame:
    landing = new_append_table(spark, "landing", wire_schema(spec.schema))
    snapshot(open_source(spark, data_dir, spec), landing)
    return landing.read()


def snapshot_mailpieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial full extract of the mailpiece table and return the extracted rows."""
    return _run_initial_extract(spark, data_dir, MAILPIECES)


def snapshot_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial full extract of the scan table and return the extracted rows.

    Timestamps are written as epoch milliseconds and flags as 0 or 1. The max id is saved with the
    rows, so that later extracts resume from it.
    """
    return _run_initial_extract(spark, data_dir, SCANS)


def poll_mailpieces_to_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new mailpieces to their log, and return the appended records.

    A row is new if its id exceeds the max id in the log. Older rows are never sent, even if they
    have since changed or are missing from the log.
    """
    return _with_ids(poll(*open_feed(spark, data_dir, MAILPIECES)), MAILPIECES)


def poll_scans_to_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new scans to their log, and return the appended records."""
    return _with_ids(poll(*open_feed(spark, data_dir, SCANS)), SCANS)


def _with_ids(records: DataFrame, spec: TableSpec) -> DataFrame:
    row_id = F.get_json_object("payload", f"$.{spec.id_column}").cast("long")
    return records.select(row_id.alias(spec.id_column), "log_offset", "payload")


def pull_scans_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the next poll by returning the scans above the max logged id. Nothing is written."""
    cursor = get_current_cursor(open_log(spark, data_dir, "scan_log"), SCANS.id_column)
    return open_source(spark, data_dir, SCANS).read_above(cursor)


def extract_scans_by_timestamp(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Extract the scans after the latest logged (scan time, id).

    Scans at or after `as_of` are deferred to a later extract. A scan inserted with a timestamp
    before the cursor is never captured, which is why polling by id is the default.
    """
    log = open_log(spark, data_dir, "scan_log")
    initial_cursor = get_logged_time_cursor(
        log, "scan_datetime", SCANS.id_column, as_of
    )
    landing = new_append_table(spark, "landing", SCANS.schema)
    return extract_by_timestamp(
        open_source(spark, data_dir, SCANS),
        landing,
        "scan_datetime",
        as_of,
        initial_cursor,
    )

"""Streaming event-time metrics per scanning site. Late scans update earlier results."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pigeonhole.functions.mail import site
from pigeonhole.functions.nesting import flag
from pigeonhole.functions.times import (
    MILLIS_PER_HOUR,
    epoch_millis,
    millis_to_clamped_timestamp,
    millis_to_timestamp,
)
from pigeonhole.operators.compare import diff_rows
from pigeonhole.operators.sessions import merge_spans, aggregate_spans
from pigeonhole.plans.types import LONG, TEXT, TIMESTAMP_NTZ, struct
from pigeonhole.scratch import materialize
from pigeonhole.sinks.tables import KeyedTable
from pigeonhole.sinks.writes import BatchId
from pigeonhole.sources import payloads
from pigeonhole.sources.datasets import open_log
from pigeonhole.sources.logs import LogSource
from pigeonhole.streaming.incremental import (
    apply_count_deltas,
    filter_first_occurrences,
)
from pigeonhole.streaming.run import StreamRun

SESSION_GAP = timedelta(minutes=30)


def _read_scans_with_event_time(
    run: StreamRun, job_name: str, scan_log: LogSource, millis: Column, *keys: str
) -> DataFrame:
    """Stream valid scans with `millis` as their `time`, quarantining times outside Spark's range."""
    keys = ("imb", "scan_datetime", "scan_zipcode", *keys)
    event_time = millis_to_timestamp(millis)
    large_number_records = run.records(scan_log).where(
        F.col("payload").rlike(r":\s*-?\d{16}")
    )
    candidates = payloads.usable(
        large_number_records, scan_log.payload, keys, keep_payload=True
    )
    run.quarantine(
        job_name,
        candidates.where(event_time.isNull()).withColumn(
            "reason", F.lit("time_out_of_range")
        ),
    )
    return (
        run.usable(scan_log, *keys)
        .withColumn("time", event_time)
        .where("time IS NOT NULL")
    )


def start_hourly_counts(run: StreamRun, scan_log: LogSource) -> KeyedTable:
    """Maintain a table of scan counts per site and hour, deduplicated by scan id."""
    counts = {
        "scans": F.lit(1),
        "returned_scans": flag("is_returned").cast("int"),
        "forwarded_scans": flag("is_forwarded").cast("int"),
    }
    hour_start = F.try_subtract(
        "scan_datetime", F.pmod("scan_datetime", F.lit(MILLIS_PER_HOUR))
    )
    scans = _read_scans_with_event_time(
        run, "site_hours", scan_log, hour_start, "delivery_scan_id"
    ).select(
        "delivery_scan_id",
        "log_offset",
        site().alias("site"),
        F.col("time").alias("hour_start"),
        *(count.alias(name) for name, count in counts.items()),
    )
    counted_scans = run.table("counted_scans", scans.schema, ["delivery_scan_id"])
    schema = struct(site=TEXT, hour_start=TIMESTAMP_NTZ, **dict.fromkeys(counts, LONG))
    hourly_counts = run.table("site_hours", schema, ["site", "hour_start"])

    def count_new_scans(batch: DataFrame, batch_id: BatchId) -> None:
        new_scans = materialize(filter_first_occurrences(batch, counted_scans))
        retractions = (
            new_scans.where(F.col("displaced").isNotNull())
            .select("displaced.*")
            .withColumns({name: -F.col(name) for name in counts})
        )
        # Write the counts first: a retried batch must still see its scans as new.
        apply_count_deltas(
            new_scans.drop("displaced").unionByName(retractions),
            hourly_counts,
            batch_id,
        )
        counted_scans.upsert(new_scans, step=batch_id)

    run.each_batch("site_hours", scans, count_new_scans)
    return hourly_counts


def start_sessionization(
    run: StreamRun, scan_log: LogSource, gap: timedelta = SESSION_GAP
) -> KeyedTable:
    """Maintain a table of scan sessions per site, split by inactivity longer than `gap`.

    Spark's session windows would need a watermark, which drops late scans, or would emit every
    session with every batch. Here a batch writes only the sessions that it updates or merges.
    """
    scans = _read_scans_with_event_time(
        run, "site_sessions", scan_log, F.col("scan_datetime")
    )
    scans = scans.select(site().alias("site"), "time")
    # Key sessions by end time so that lookups skip those that closed before the batch's first scan.
    schema = struct(site=TEXT, first=TIMESTAMP_NTZ, last=TIMESTAMP_NTZ, records=LONG)
    sessions = run.table("site_sessions", schema, ["site", "last"])

    def update_sessions(batch: DataFrame, batch_id: BatchId) -> None:
        spans = materialize(aggregate_spans(batch, ["site"], "time", gap))
        start_millis = spans.agg(epoch_millis(F.min("first"))).first()[0]
        if start_millis is None:
            return
        may_merge = F.col("last") >= millis_to_clamped_timestamp(
            F.lit(start_millis - gap // timedelta(milliseconds=1))
        )
        stored = sessions.lookup(spans.select("site").distinct(), within=may_merge)
        merged = merge_spans(spans.unionByName(stored), ["site"], gap)
        changes = diff_rows(merged, stored, sessions.keys)
        sessions.upsert(changes, delete_when=F.col("action") == "delete", step=batch_id)

    run.each_batch("site_sessions", scans, update_sessions)
    return sessions


def stream_site_hourly(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Stream the scan log into hourly counts per site, and return them.

    Hours are based on the scanner's timestamp. A redelivered scan is not counted again.
    """
    with StreamRun(spark, state_dir) as run:
        hourly_counts = start_hourly_counts(run, open_log(spark, data_dir, "scan_log"))
    return hourly_counts.read()


def stream_site_sessions(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Stream the scan log into each site's sessions of continuous scanning, and return them.

    A gap of more than 30 minutes ends a session, so sessions show when a site was active.
    """
    with StreamRun(spark, state_dir) as run:
        sessions = start_sessionization(run, open_log(spark, data_dir, "scan_log"))
    return sessions.read().withColumnsRenamed(
        {"first": "first_scan_at", "last": "last_scan_at"}
    )

"""Stateless sinks that upsert a log into a keyed table, which resolves conflicts by offset."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pigeonhole.operators.convert import Transform, millis_to_dates
from pigeonhole.plans.mail import (
    DEFAULT_BARCODE,
    MAIL_DOCUMENT,
    MAILPIECES,
    SCANS,
    scans_as_json,
)
from pigeonhole.sinks.external import Target
from pigeonhole.sinks.tables import KeyedTable
from pigeonhole.sinks.writes import BatchId
from pigeonhole.sources import payloads
from pigeonhole.sources.datasets import copy_documents, open_log
from pigeonhole.sources.logs import Log, LogSource
from pigeonhole.streaming.incremental import earliest_offset_version
from pigeonhole.streaming.run import StreamRun

DOCUMENT_TRANSFORMS = (millis_to_dates(*MAIL_DOCUMENT.dates),)


def start_upsert(
    run: StreamRun, log: LogSource, target: Target, transforms: Sequence[Transform] = ()
) -> None:
    """Apply `transforms` to each record, then upsert it by the target's keys.

    A record replaces the whole row, nulls included. The transforms may derive or change its key,
    and a record whose key is null afterwards is quarantined.
    """
    valid_records = run.screened(log, target.keys, transforms).drop("appended_at")
    query_name = f"upsert-{log.name}"
    offset = F.col("log_offset")
    run.each_batch(
        query_name, valid_records, lambda batch, _: target.upsert(batch, version=offset)
    )


def start_mirror(run: StreamRun, log: LogSource, id_column: str) -> KeyedTable:
    """Maintain a flat mirror of a source table, holding the latest logged record for each id."""
    mirror = run.table(f"mirror-{log.name}", log.payload, [id_column])
    start_upsert(run, log, mirror)
    return mirror


def start_scan_deduplication(run: StreamRun, scan_log: LogSource) -> KeyedTable:
    """Deduplicate scans by id, keeping the first record no matter how late duplicates arrive.

    A record without an id cannot be deduplicated, so it is keyed by its own offset.
    """
    fallback_key = F.when(F.col(SCANS.id_column).isNull(), F.col("log_offset"))
    scans = (
        run.usable(scan_log, "imb")
        .drop("appended_at")
        .withColumn("unidentified", fallback_key)
    )
    table = run.table("distinct_scans", scans.schema, [SCANS.id_column, "unidentified"])
    version = earliest_offset_version()
    run.each_batch(
        "distinct_scans", scans, lambda batch, _: table.upsert(batch, version=version)
    )
    return table


def filter_records_by_key(
    records: DataFrame, log: LogSource, key: str, value: str
) -> DataFrame:
    """Return parsable records whose `key` equals `value`, pre-filtering to parse few others."""
    candidates = records.where(payloads.peek(key).isin(value, payloads.UNKNOWN))
    return (
        payloads.usable(candidates, log.payload)
        .where(F.col(key) == value)
        .drop("appended_at")
    )


def watch(
    run: StreamRun, log: LogSource, key: str, value: str, count: int
) -> KeyedTable:
    """Stream a log from the start, store the first `count` records for a key, and stop the run."""
    matching_records = filter_records_by_key(run.records(log), log, key, value)
    matches = run.table("matches", matching_records.schema, ["log_offset"])

    def take_earliest(df: DataFrame) -> DataFrame:
        return df.orderBy("log_offset").limit(count)

    def upsert_matches(batch: DataFrame, batch_id: BatchId) -> None:
        matches.upsert(take_earliest(batch), step=batch_id)
        match_count, max_offset = (
            matches.read().agg(F.count("*"), F.max("log_offset")).first()
        )
        if match_count < count:
            return
        if run.max_files_per_batch and isinstance(log, Log):
            # A batch that covers only part of a write may have skipped lower offsets.
            earlier_records = log.read().where(F.col("log_offset") <= max_offset)
            matches.load(
                take_earliest(filter_records_by_key(earlier_records, log, key, value))
            )
        elif match_count > count:
            matches.rewrite(take_earliest)
        run.finish()

    run.each_batch("watch", matching_records, upsert_matches)
    return matches


def sink_upsert_documents(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Apply the document changelog to a copy of the stored documents, and return that copy.

    The latest version for each barcode replaces the stored document, with its three time fields
    converted to dates. The sink never deletes; `sink_expire` handles that.
    """
    with StreamRun(spark, state_dir) as run:
        target = copy_documents(spark, data_dir, run.state_dir)
        start_upsert(
            run, open_log(spark, data_dir, "document_log"), target, DOCUMENT_TRANSFORMS
        )
    return scans_as_json(target.read())


def sink_mirror_mailpieces(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Stream the mailpiece log into a flat mirror of its source table, and return the mirror.

    It holds the latest full record for each id, in wire types. Mirrored rows never expire.
    """
    with StreamRun(spark, state_dir) as run:
        mirror = start_mirror(
            run, open_log(spark, data_dir, "mailpiece_log"), MAILPIECES.id_column
        )
    return mirror.read()


def sink_mirror_scans(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Stream the scan log into a flat mirror of its source table, and return the mirror."""
    with StreamRun(spark, state_dir) as run:
        mirror = start_mirror(
            run, open_log(spark, data_dir, "scan_log"), SCANS.id_column
        )
    return mirror.read()


def stream_dedup_scans(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Deduplicate the at-least-once scan log into a typed table with one row per scan.

    The first record per id is kept, even if a later one differs. Records without an id are all kept.
    """
    with StreamRun(spark, state_dir) as run:
        table = start_scan_deduplication(run, open_log(spark, data_dir, "scan_log"))
    return table.read().drop("unidentified")


def stream_watch_key(
    spark: SparkSession, data_dir: str, imb: str = DEFAULT_BARCODE, count: int = 1
) -> DataFrame:
    """Stream the changelog until one barcode has changed `count` times; return those versions."""
    with StreamRun(spark) as run:
        matches = watch(
            run, open_log(spark, data_dir, "document_log"), "imb", imb, count
        )
    return scans_as_json(matches.read())

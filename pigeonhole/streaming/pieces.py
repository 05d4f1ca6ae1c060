"""Streaming per-mailpiece tables: outcomes, return notices, confirmations and overdue alerts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pigeonhole.functions.mail import ADDRESS_FIELDS, FINAL_STATUSES, outcome, status_in
from pigeonhole.functions.nesting import flag, latest
from pigeonhole.functions.numbers import floor_div, share_of_total
from pigeonhole.functions.times import millis_to_clamped_timestamp
from pigeonhole.operators.convert import union_all
from pigeonhole.operators.documents import deduplicate_parents
from pigeonhole.operators.matching import filter_by_key_ranges, filter_by_keys
from pigeonhole.operators.skew import materialize_if_large, salted_join
from pigeonhole.plans.mail import ADDRESS, MAIL_DOCUMENT, MAILPIECES
from pigeonhole.plans.types import LONG, TEXT, TIMESTAMP_NTZ, struct, get_field_types
from pigeonhole.scratch import materialize
from pigeonhole.sinks.tables import KeyedTable
from pigeonhole.sinks.writes import BatchId
from pigeonhole.sources import payloads
from pigeonhole.sources.datasets import open_log, open_source, open_source_logs
from pigeonhole.sources.logs import LogSource
from pigeonhole.sources.relational import SourceTable
from pigeonhole.streaming.incremental import (
    apply_count_deltas,
    advance_clock,
    earliest_offset_version,
    filter_first_occurrences,
)
from pigeonhole.streaming.run import StreamRun


def keep_outcome_counts(
    run: StreamRun, piece_log: LogSource, scan_log: LogSource
) -> KeyedTable:
    """Maintain piece counts by latest status. A status change updates the old and new counts."""
    pieces = run.usable(piece_log, "imb").select("imb", F.lit(True).alias("is_piece"))
    scans = run.usable(scan_log, "imb").select("imb", "log_offset", "delivery_status")
    latest_status = latest("delivery_status", F.col("log_offset"))
    changes = (
        union_all([pieces, scans])
        .groupBy("imb")
        .agg(
            F.max("is_piece").alias("is_piece"),
            outcome(F.count("log_offset") > 0, latest_status).alias("outcome"),
        )
        .where("is_piece")
        .drop("is_piece")
    )
    outcomes = run.table("piece_outcomes", changes.schema, ["imb"])
    counts = run.table("outcome_counts", struct(outcome=TEXT, pieces=LONG), ["outcome"])

    def update_counts(batch: DataFrame, batch_id: BatchId) -> None:
        previous = outcomes.lookup(batch.select("imb"))
        deltas = union_all(
            [
                batch.withColumn("pieces", F.lit(1)),
                previous.withColumn("pieces", F.lit(-1)),
            ]
        )
        # Write the counts first: a retried batch must still see the previous outcomes.
        apply_count_deltas(deltas, counts, batch_id)
        outcomes.upsert(batch, step=batch_id)

    run.each_batch("outcome_counts", changes, update_counts, reused=True)
    return counts


def start_return_notices(
    run: StreamRun, scan_log: LogSource, pieces: SourceTable
) -> KeyedTable:
    """Maintain one notice per returned barcode, enriched with the address from `pieces` if any.

    Each batch re-reads `pieces`, so a long-running stream sees pieces inserted after it started.
    """
    returns = (
        run.usable(scan_log, "imb")
        .where(flag("is_returned"))
        .withColumn("returned_at", millis_to_clamped_timestamp("scan_datetime"))
        .select("imb", "log_offset", "returned_at", "scan_zipcode")
    )
    schema = struct(
        **get_field_types(returns.schema), cust_id=LONG, name=TEXT, address=ADDRESS
    )
    notices = run.table("return_notices", schema, ["imb"])
    recipient_columns = (
        "imb",
        "mailpiece_id",
        "cust_id",
        "name",
        F.struct(*ADDRESS_FIELDS).alias("address"),
    )

    def upsert_notices(batch: DataFrame, batch_id: BatchId) -> None:
        new_returns = materialize(
            filter_first_occurrences(batch, notices).drop("displaced")
        )
        barcodes = new_returns.select("imb")
        recipients = filter_by_keys(
            filter_by_key_ranges(pieces.read(), barcodes).select(*recipient_columns),
            barcodes,
        )
        notices.upsert(
            new_returns.join(
                deduplicate_parents(recipients, MAIL_DOCUMENT), "imb", "left"
            ),
            step=batch_id,
        )

    run.each_batch("return_notices", returns, upsert_notices)
    return notices


def keep_confirmations(
    run: StreamRun, piece_log: LogSource, scan_log: LogSource
) -> KeyedTable:
    """Maintain a table of each piece's earliest scan between its statement time and print deadline.

    Correcting a piece can make any earlier scan the confirming one, so all scan times are retained.
    They are stored as table rows because a hot key would overflow a per-barcode list in the state.
    """

    def with_offset(name: str) -> Column:
        versioned_value = F.struct("log_offset", F.col(name).alias("millis"))
        return F.when(F.col(name).isNotNull(), versioned_value)

    pieces = run.usable(piece_log, "imb").select(
        "imb",
        with_offset("statement_gen_date").alias("opens"),
        with_offset("print_sla_date").alias("closes"),
    )
    scans = run.usable(scan_log, "imb", "scan_datetime").select(
        "imb", "scan_datetime", "log_offset", "scan_zipcode"
    )
    windows = run.table("print_windows", pieces.schema, ["imb"])
    scan_history = run.table("sightings", scans.schema, ["imb", "scan_datetime"])
    schema = struct(
        imb=TEXT,
        confirmed_at=TIMESTAMP_NTZ,
        scan_offset=LONG,
        scan_zipcode=TEXT,
        seconds_to_spare=LONG,
    )
    confirmations = run.table("confirmations", schema, ["imb"])

    def update_confirmations(events: DataFrame, batch_id: BatchId) -> None:
        new_scans = events.where(F.col("scan_datetime").isNotNull()).select(
            *scans.columns
        )
        affected_windows = materialize(
            union_all([events, windows.lookup(events.select("imb").distinct())])
            .groupBy("imb")
            .agg(F.max("opens").alias("opens"), F.max("closes").alias("closes"))
        )
        time_range = affected_windows.agg(
            F.min("opens.millis"), F.max("closes.millis")
        ).first()
        stored_scans = scan_history.lookup(
            affected_windows.select("imb"), F.col("scan_datetime").between(*time_range)
        )
        confirmed = _find_confirming_scans(
            affected_windows, union_all([new_scans, materialize_if_large(stored_scans)])
        )
        confirmations.upsert(
            confirmed, delete_when=F.col("scan_offset").isNull(), step=batch_id
        )
        windows.upsert(affected_windows, step=batch_id)
        scan_history.upsert(new_scans, version=earliest_offset_version(), step=batch_id)

    run.each_batch(
        "confirmations", union_all([pieces, scans]), update_confirmations, reused=True
    )
    return confirmations


def _find_confirming_scans(windows: DataFrame, scans: DataFrame) -> DataFrame:
    """Return the earliest scan within each of `windows`, with null scan columns if there is none."""
    scan_time = F.col("scan_datetime")
    window_start = F.col("opens.millis")
    window_end = F.col("closes.millis")
    earliest_scans = (
        salted_join(scans, windows, ["imb"], "log_offset")
        .where(scan_time.between(window_start, window_end))
        .groupBy("imb")
        .agg(F.min(F.struct(scan_time, "log_offset", "scan_zipcode")).alias("scan"))
    )
    return windows.join(earliest_scans, "imb", "left").select(
        "imb",
        millis_to_clamped_timestamp("scan.scan_datetime").alias("confirmed_at"),
        F.col("scan.log_offset").alias("scan_offset"),
        "scan.scan_zipcode",
        floor_div(F.try_subtract(window_end, "scan.scan_datetime"), 1_000).alias(
            "seconds_to_spare"
        ),
    )


def keep_overdue_alerts(
    run: StreamRun, piece_log: LogSource, scan_log: LogSource
) -> KeyedTable:
    """Maintain a table of undelivered pieces that are past their deadline by the log clock.

    The clock is the latest `appended_at` of any record, so a replay raises the same alerts. Pending
    pieces are partitioned by deadline day, and a batch reads only the days the clock advances over.
    """

    def read_with_append_time(log: LogSource) -> DataFrame:
        records = payloads.decode(run.records(log), log.payload)
        return records.select("log_offset", "appended_at", "record.*")

    scans = read_with_append_time(scan_log).withColumn("is_scan", F.lit(True))
    offset = F.col("log_offset")
    # Invalid records are grouped under a null barcode and only advance the clock.
    changes = (
        union_all([read_with_append_time(piece_log), scans])
        .groupBy("imb")
        .agg(
            latest("cust_id", offset).alias("cust_id"),
            latest("delivery_sla_date", offset).alias("deadline"),
            F.count("is_scan").alias("scan_records"),
            F.count_if(status_in(*FINAL_STATUSES)).alias("arrivals"),
            F.max("appended_at").alias("appended_at"),
        )
        .withColumn("delivery_sla_date", millis_to_clamped_timestamp("deadline"))
    )
    alert_fields = {
        "imb": TEXT,
        "cust_id": LONG,
        "delivery_sla_date": TIMESTAMP_NTZ,
        "scan_records": LONG,
    }
    alerts = run.table("overdue_alerts", struct(**alert_fields), ["imb"])
    schema = struct(**alert_fields, deadline=LONG)
    pending_pieces = run.table(
        "awaited_pieces", schema, ["imb"], day_column="delivery_sla_date"
    )
    deadline = F.col("deadline")
    is_resolved = deadline.isNull() | (F.col("arrivals") > 0)

    def is_overdue_at(micros: int) -> Column:
        return deadline <= (micros - 1) // 1_000

    def update_alerts(batch: DataFrame, batch_id: BatchId) -> None:
        previous_clock = alerts.properties().get("clock")
        if (clock := advance_clock(previous_clock, batch)) is None:
            return
        pieces = batch.where(F.col("imb").isNotNull())
        newly_overdue = (
            pending_pieces.read()
            .where(
                is_overdue_at(clock)
                & ~is_overdue_at(clock if previous_clock is None else previous_clock)
            )
            .join(pieces, "imb", "left_anti")
        )
        pending_pieces.upsert(pieces, delete_when=is_resolved, step=batch_id)
        alerts.upsert(
            union_all([pieces, newly_overdue]),
            delete_when=is_resolved | ~is_overdue_at(clock),
            step=batch_id,
            properties={"clock": clock},
        )

    run.each_batch("overdue_alerts", changes, update_alerts, reused=True)
    return alerts


def stream_outcome_counts(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Stream both logs and return the count and share of pieces per latest status.

    Statuses are not normalized. A piece without scans is counted under `NO_SCANS`, and scans count
    only once their piece record has been ingested.
    """
    with StreamRun(spark, state_dir) as run:
        table = keep_outcome_counts(run, *open_source_logs(spark, data_dir))
    counts = table.read()
    return counts.withColumn("share", share_of_total(counts, "pieces"))


def stream_return_notices(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Stream the scan log into one notice per returned piece, and return all notices.

    A notice holds the first scan flagged as returned, plus the recipient so that the address can
    be corrected. It is created even if the piece is missing from the source table.
    """
    with StreamRun(spark, state_dir) as run:
        scan_log = open_log(spark, data_dir, "scan_log")
        notices = start_return_notices(
            run, scan_log, open_source(spark, data_dir, MAILPIECES)
        )
    return notices.read()


def stream_first_scan_confirmations(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Stream both logs and return confirmations for pieces mailed by their print deadline.

    A piece is confirmed by its earliest scan between its statement time and that deadline. A
    correction to the piece can update or delete its confirmation, no matter how late it arrives.
    """
    with StreamRun(spark, state_dir) as run:
        confirmations = keep_confirmations(run, *open_source_logs(spark, data_dir))
    return confirmations.read()


def stream_overdue_alerts(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Stream both logs to the end, and return the overdue alerts that are still open.

    An alert closes when the piece reaches any final status, including return to sender, or when
    its deadline is postponed.
    """
    with StreamRun(spark, state_dir) as run:
        alerts = keep_overdue_alerts(run, *open_source_logs(spark, data_dir))
    return alerts.read()

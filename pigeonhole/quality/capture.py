"""Monitor polling progress and detect capture gaps: missed rows, updates and deletes."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pigeonhole.functions.rules import first_match
from pigeonhole.jobs.extract import Feed, get_current_cursor, open_feed
from pigeonhole.jobs.versions import compact_mailpieces
from pigeonhole.operators.compact import get_latest_rows
from pigeonhole.operators.convert import union_with_labels, to_wire
from pigeonhole.operators.documents import deduplicate_parents
from pigeonhole.plans.mail import MAIL_DOCUMENT, MAILPIECES, SCANS
from pigeonhole.plans.spec import TableSpec
from pigeonhole.scratch import materialize
from pigeonhole.sources.datasets import open_log, read_pieces, read_scans
from pigeonhole.sources.logs import Log
from pigeonhole.sources.relational import SourceTable


def _get_feed_status(source: SourceTable, log: Log) -> DataFrame:
    id_column = source.spec.id_column
    cursor = get_current_cursor(log, source.spec.id_column)
    pending_count = source.read_above(cursor).agg(F.count(id_column))
    return log.read().agg(
        F.lit(cursor).cast("long").alias("cursor"),
        pending_count.scalar().alias("pending_rows"),
        F.count("*").alias("log_records"),
        F.max("appended_at").alias("last_appended_at"),
    )


def get_polling_status(feeds: Iterable[Feed]) -> DataFrame:
    """Return the cursor, pending row count and log statistics for each source table.

    Once a log has saved its cursor, this reads only the new ids and one column of the log.
    """
    statuses = {
        source.spec.name: _get_feed_status(source, log) for source, log in feeds
    }
    return union_with_labels(statuses, "table_name")


def find_capture_gaps(source_df: DataFrame, log: Log, table: TableSpec) -> DataFrame:
    """Return the ids that differ between a table and its log, with a `finding` and both versions."""
    row_id = F.col(table.id_column)
    source = F.col("source")
    logged = F.col("logged")
    values = F.struct(*table.values)
    records = materialize(
        log.usable(table.id_column).select(row_id, "log_offset", values.alias("logged"))
    )
    latest_records = get_latest_rows(records, [table.id_column], "log_offset").drop(
        "log_offset"
    )
    cursor = records.agg(F.max(row_id)).scalar()
    finding = first_match(
        {
            "missed": logged.isNull() & (row_id <= cursor),
            "pending": logged.isNull(),
            "deleted": source.isNull(),
            "changed": source != logged,
        }
    )
    return (
        to_wire(source_df)
        .select(row_id, values.alias("source"))
        .join(latest_records, table.id_column, "full")
        .withColumn("finding", finding)
        .where(F.col("finding").isNotNull())
    )


def flow_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report polling progress and the last log append time for both source tables."""
    return get_polling_status(
        open_feed(spark, data_dir, table) for table in (MAILPIECES, SCANS)
    )


def audit_scan_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the source scans with the scan log to find capture gaps.

    Each id whose source row differs from its latest log record is classified as `missed`,
    `pending`, `changed` or `deleted`. Further polling resolves only the pending ones.
    """
    gaps = find_capture_gaps(
        read_scans(spark, data_dir), open_log(spark, data_dir, "scan_log"), SCANS
    )
    imb = F.coalesce("source.imb", "logged.imb")
    return gaps.select("delivery_scan_id", imb.alias("imb"), "finding")


def detect_source_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List column-level differences between source mailpieces and their latest logged state.

    These are updates that id-based polling did not capture. Both values are cast to strings.
    Barcodes present on only one side are covered by `reconcile_counts` instead.
    """
    columns = MAIL_DOCUMENT.parent_columns
    pieces = to_wire(deduplicate_parents(read_pieces(spark, data_dir), MAIL_DOCUMENT))
    logged_pieces = compact_mailpieces(spark, data_dir)
    source, logged = F.col("source"), F.col("logged")
    value_pairs = [
        F.struct(
            F.lit(name).alias("column_name"),
            source[name].cast("string").alias("source_value"),
            logged[name].cast("string").alias("logged_value"),
        )
        for name in columns
    ]
    return (
        pieces.select("imb", F.struct(*columns).alias("source"))
        .join(logged_pieces.select("imb", F.struct(*columns).alias("logged")), "imb")
        .where(source != logged)
        .select("imb", F.inline(F.array(*value_pairs)))
        .where("source_value IS DISTINCT FROM logged_value")
    )

"""Batch jobs over the logs: decoding, compaction, version history and change feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pigeonhole.operators.changes import build_change_feed, build_state_history
from pigeonhole.operators.compact import get_latest_rows, get_latest_values
from pigeonhole.plans.mail import MAIL_DOCUMENT
from pigeonhole.scratch import new_scratch_folder
from pigeonhole.sources import payloads
from pigeonhole.sources.datasets import open_changelog, open_log, save_as_table
from pigeonhole.sources.logs import Log


def compact_log(source_log: Log, key: str, target_log: Log) -> None:
    """Write the latest valid record for each key to a new keyed log, preserving its offset."""
    if not target_log.is_new():
        raise FileExistsError(f"{target_log.path} already holds a log")
    keyed_records = (
        payloads.decode(source_log.records(), source_log.payload)
        .withColumn(target_log.key_column, F.col("record")[key].cast("string"))
        .where(F.col(target_log.key_column).isNotNull())
        .select(*target_log.schema.names)
    )
    target_log.append(
        get_latest_rows(keyed_records, [target_log.key_column], "log_offset")
    )


def decode_scan_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the scan log as typed rows, one per parseable record, for ad hoc analysis."""
    return open_log(spark, data_dir, "scan_log").usable()


def compact_mailpieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each mailpiece's current state from the log in one batch pass, without streaming."""
    records = open_log(spark, data_dir, "mailpiece_log").usable("imb")
    return get_latest_values(
        records, ["imb"], MAIL_DOCUMENT.parent_columns, F.col("log_offset")
    )


def mailpiece_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an SCD Type 2 history table of the mailpieces in the log.

    A version is valid from `from_offset` until `to_offset`, which is null for the current version.
    This supports point-in-time lookups of a mailpiece at any log offset.
    """
    records = open_log(spark, data_dir, "mailpiece_log").usable("imb")
    history = build_state_history(records, "imb", MAIL_DOCUMENT.parent_columns)
    return save_as_table(history, "mailpiece_history")


def changelog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the full-document changelog into a feed of the changes in each version.

    Each version of a barcode is classified as `first`, `repeat`, `scans_appended` (with no other
    changes) or `revised`, so consumers can filter by change type.
    """
    return build_change_feed(
        open_log(spark, data_dir, "document_log").usable("imb"), MAIL_DOCUMENT
    )


def compact_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the changelog to each document's latest version, so new sinks bootstrap faster."""
    compacted_log = open_changelog(spark, new_scratch_folder(spark, "changelog"))
    compact_log(open_log(spark, data_dir, "document_log"), "imb", compacted_log)
    return compacted_log.read()

"""Enforce retention on the source logs by deleting the records of expired mailpieces."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pigeonhole.functions.nesting import latest
from pigeonhole.functions.times import millis_to_date
from pigeonhole.operators.convert import union_with_labels
from pigeonhole.operators.matching import without_keys
from pigeonhole.operators.skew import salted_join
from pigeonhole.plans.mail import DEFAULT_AS_OF, MAILPIECES, RETENTION, SCANS
from pigeonhole.plans.spec import Retention
from pigeonhole.scratch import discarding_intermediates, materialize
from pigeonhole.sources.datasets import open_source_logs
from pigeonhole.sources.logs import Log


def trim_expired(
    piece_log: Log, scan_log: Log, retention: Retention, as_of: datetime
) -> None:
    """Delete all valid records from both logs for barcodes whose document has expired.

    Barcodes with a log's maximum id are retained so that the cursors can still be recovered.
    Each payload is parsed once. The mailpiece log determines which barcodes have expired, so it is
    trimmed last. This makes an interrupted trim safe to retry.
    """
    with discarding_intermediates(piece_log.spark):
        piece_keys = _keys(piece_log, MAILPIECES.id_column, retention.date_column)
        scan_keys = _keys(scan_log, SCANS.id_column)
        latest_date = millis_to_date(latest(retention.date_column, F.col("log_offset")))
        expired_barcodes = materialize(
            piece_keys.groupBy("imb")
            .agg(latest_date.alias(retention.date_column))
            .where(~retention.keeps(as_of))
            .join(
                _get_cursor_barcodes(piece_keys).union(_get_cursor_barcodes(scan_keys)),
                "imb",
                "left_anti",
            )
        )
        for log, keys in ((scan_log, scan_keys), (piece_log, piece_keys)):
            valid_keys = keys.where("imb IS NOT NULL")
            expired_keys = salted_join(
                valid_keys, expired_barcodes, ["imb"], "log_offset", "left_semi"
            )
            expired_offsets = materialize(expired_keys.select("log_offset"))
            if not expired_offsets.isEmpty():
                log.trim(partial(without_keys, unwanted=expired_offsets))


def _keys(log: Log, id_column: str, *extra_columns: str) -> DataFrame:
    records = log.usable().withColumnRenamed(id_column, "id")
    return materialize(records.select("log_offset", "imb", "id", *extra_columns))


def _get_cursor_barcodes(keys: DataFrame) -> DataFrame:
    cursor = keys.agg(F.max("id")).first()[0]
    return keys.where(F.col("id") == cursor).select("imb").distinct()


def trim_logs(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    retention: Retention = RETENTION,
) -> DataFrame:
    """Trim copies of both source logs and return the remaining records.

    Invalid records, undated mailpieces and orphaned scans are retained. The trimmed logs produce
    the same cursors and unexpired documents as the originals.
    """
    logs = open_source_logs(spark, data_dir)
    trim_expired(*logs, retention, as_of)
    return union_with_labels({log.name: log.read() for log in logs}, "log_name")

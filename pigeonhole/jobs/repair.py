"""Reconcile a document table with its source and enforce its retention period."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pigeonhole.functions.times import to_utc_date
from pigeonhole.operators.compare import diff_rows
from pigeonhole.operators.documents import (
    build_documents_from_tables,
    prefilter_children,
    deduplicate_parents,
)
from pigeonhole.operators.matching import filter_by_skewed_keys, filter_by_keys
from pigeonhole.operators.skew import materialize_if_large
from pigeonhole.plans.mail import DEFAULT_AS_OF, MAIL_DOCUMENT, RETENTION, scans_as_json
from pigeonhole.plans.spec import Retention
from pigeonhole.scratch import materialize
from pigeonhole.sinks.external import Target
from pigeonhole.sinks.tables import KeyedTable
from pigeonhole.sources.datasets import copy_documents, read_pieces, read_scans


def delete_expired_documents(
    target: Target, retention: Retention, as_of: datetime
) -> None:
    """Delete the documents that have expired at `as_of`, in one idempotent operation.

    A file-based table drops whole date partitions without rewriting data. An unpartitioned one,
    such as a working copy of plain Parquet, is rewritten into date partitions, omitting the
    expired dates.
    """
    if isinstance(target, KeyedTable) and not target.is_laid_out():
        target.rewrite(
            lambda df: df.where(retention.keeps(as_of)), retention.date_column
        )
    else:
        target.expire(retention, as_of)


def _merge_differences(
    expected: DataFrame, actual: DataFrame, target: KeyedTable
) -> DataFrame:
    changes = materialize(diff_rows(expected, actual, target.keys))
    target.upsert(changes, delete_when=F.col("action") == "delete")
    return changes


def resync(expected: DataFrame, target: KeyedTable) -> DataFrame:
    """Sync the target to `expected` in one atomic write of only the rows that differ.

    Returns the applied changes. A second run finds none.
    """
    return _merge_differences(expected, target.read(), target)


def resync_days(
    pieces: DataFrame, scans: DataFrame, target: KeyedTable, days: DataFrame
) -> DataFrame:
    """Resync only the mail documents whose statement date is in the `day` column of `days`.

    Given the days with checksum mismatches, this repairs the target without building, shuffling or
    comparing the documents of any other day.
    """
    days = materialize(days.select("day"))

    def filter_by_days(df: DataFrame) -> DataFrame:
        return filter_by_keys(
            df.withColumn("day", to_utc_date("statement_gen_date")), days
        ).drop("day")

    pieces = materialize_if_large(
        filter_by_days(deduplicate_parents(pieces, MAIL_DOCUMENT))
    )
    scans = filter_by_skewed_keys(
        scans, materialize(pieces.select("imb")), "delivery_scan_id"
    )
    expected = build_documents_from_tables(
        pieces, materialize_if_large(scans), MAIL_DOCUMENT
    )
    return _merge_differences(expected, filter_by_days(target.read()), target)


def sink_expire(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    retention: Retention = RETENTION,
) -> DataFrame:
    """Delete the stored documents that are past their retention period, and return the rest.

    Expiry depends only on the statement date, regardless of recent scans. Documents without a
    statement date never expire. Retained documents are unchanged.
    """
    target = copy_documents(spark, data_dir)
    delete_expired_documents(target, retention, as_of)
    return scans_as_json(target.read())


def resync_documents(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Apply and return the inserts, updates and deletes that polling did not capture.

    Each returned row is an `insert`, `replace` or `delete` with the expected document built from
    the source. Expired documents are also deleted, and up-to-date documents are not rewritten.
    """
    pieces = read_pieces(spark, data_dir)
    scans = read_scans(spark, data_dir)
    scans = prefilter_children(pieces, scans, MAIL_DOCUMENT, RETENTION.keeps(as_of))
    expected = build_documents_from_tables(pieces, scans, MAIL_DOCUMENT).where(
        RETENTION.keeps(as_of)
    )
    return scans_as_json(resync(expected, copy_documents(spark, data_dir)))

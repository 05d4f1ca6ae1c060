"""Batch migrations from tables or logs to a table of nested documents."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pigeonhole.functions.times import timestamp_literal
from pigeonhole.jobs.extract import Feed, open_feed, poll_all
from pigeonhole.operators.convert import union_all
from pigeonhole.operators.documents import (
    build_documents_from_records,
    build_documents_from_tables,
    prefilter_children,
)
from pigeonhole.operators.matching import filter_by_skewed_keys
from pigeonhole.plans.mail import (
    DEFAULT_AS_OF,
    DOCUMENT_SCHEMA,
    MAIL_DOCUMENT,
    MAILPIECES,
    RETENTION,
    SCANS,
    scans_as_json,
)
from pigeonhole.plans.orders import ORDER_DOCUMENT
from pigeonhole.plans.spec import DocumentSpec
from pigeonhole.scratch import materialize
from pigeonhole.sinks.external import ConnectorTarget, Target
from pigeonhole.sinks.tables import KeyedTable
from pigeonhole.sinks.writes import BatchId, Table
from pigeonhole.sources import payloads
from pigeonhole.sources.datasets import (
    new_keyed_table,
    open_source_logs,
    read_pieces,
    read_scans,
    read_table,
)
from pigeonhole.sources.logs import Log


def replace_documents(
    documents: DataFrame,
    target: Target,
    keep_when: Column,
    batch_id: BatchId | None = None,
) -> None:
    """Upsert `documents` by key, and delete those that fail `keep_when`.

    A paginated document is replaced in full: the same write deletes any stale trailing pages.
    """
    changes, (key, *other_keys) = documents.withColumn("_gone", ~keep_when), target.keys
    if other_keys == ["page"]:
        changes = materialize(changes)
        stored_pages = target.lookup(changes.where("page = 0").select(key)).select(
            key, "page"
        )
        stale_pages = stored_pages.join(changes, [key, "page"], "left_anti").withColumn(
            "_gone", F.lit(True)
        )
        changes = union_all([changes, stale_pages])
    target.upsert(changes, delete_when=F.col("_gone"), step=batch_id)


def upsert_documents(
    documents: DataFrame, target: Target, keep_when: Column | None = None
) -> None:
    """Upsert the `documents` that satisfy `keep_when` into the target.

    A store that does not support deletes is expected to expire its own documents.
    """
    keep_when = F.lit(True) if keep_when is None else keep_when
    if isinstance(target, KeyedTable) and target.is_new():
        target.load(documents.where(keep_when))
    elif isinstance(target, ConnectorTarget) and not target.delete_options():
        target.upsert(documents.where(keep_when))
    else:
        replace_documents(documents, target, keep_when)


def read_records_by_keys(log: Log, key: str, keys_df: DataFrame) -> DataFrame:
    """Read the valid records whose `key` is in the single-column `keys_df`.

    Prefiltering on the raw payload avoids parsing most other records.
    """
    unknown_key = log.spark.range(1).select(F.lit(payloads.UNKNOWN))
    keyed_records = log.records().withColumn("_key", payloads.peek(key))
    candidates = filter_by_skewed_keys(
        keyed_records, keys_df.union(unknown_key).toDF("_key"), "log_offset"
    )
    valid_records = payloads.usable(candidates, log.payload, [key])
    return filter_by_skewed_keys(valid_records, keys_df.toDF(key), "log_offset")


def catch_up(
    parent_feed: Feed,
    child_feed: Feed,
    target: Target,
    spec: DocumentSpec,
    keep_when: Column,
    checkpoint: Table | None = None,
) -> DataFrame:
    """Poll both sources, rebuild the affected documents, and return those satisfying `keep_when`.

    `checkpoint` stores the last processed write of each log. It defaults to the target, which must
    then be a file-based table. If a run stops after polling, the next run processes its records; a
    completed run leaves no backlog.
    """
    poll_all([parent_feed, child_feed])
    logs = [(parent_feed[1], spec.key), (child_feed[1], spec.child_key)]
    checkpoint = checkpoint or target
    processed_writes = checkpoint.properties().get("followed", {})
    latest_writes = {log.name: log.last_write() for log, _ in logs}
    if latest_writes == processed_writes:
        return build_documents_from_records(
            *(log.usable(key).limit(0) for log, key in logs), spec
        )

    def read_new_keys(log: Log, key: str) -> DataFrame:
        records = log.read_since(processed_writes.get(log.name, 0))
        return payloads.usable(records, log.payload, [key]).select(
            F.col(key).alias(spec.key)
        )

    affected_keys = materialize(
        union_all(read_new_keys(log, key) for log, key in logs).distinct()
    )
    records = (read_records_by_keys(log, key, affected_keys) for log, key in logs)
    rebuilt = materialize(build_documents_from_records(*records, spec))
    replace_documents(rebuilt, target, keep_when)
    checkpoint.save({"followed": latest_writes})
    return rebuilt.where(keep_when)


def replay(
    parent_log: Log, child_log: Log, spec: DocumentSpec, as_of: datetime
) -> DataFrame:
    """Build documents from records appended at or before `as_of`, without applying retention."""

    def read_as_of(log: Log, key: str) -> DataFrame:
        records = log.records().where(F.col("appended_at") <= timestamp_literal(as_of))
        return payloads.usable(records, log.payload, [key])

    parents = read_as_of(parent_log, spec.key)
    children = read_as_of(child_log, spec.child_key)
    return build_documents_from_records(parents, children, spec)


def _write_to_new_target(
    documents: DataFrame, keys: list[str], keep_when: Column | None = None
) -> DataFrame:
    partition_column = None if keep_when is None else RETENTION.date_column
    target = new_keyed_table(
        documents.sparkSession, "documents", documents.schema, keys, partition_column
    )
    upsert_documents(documents, target, keep_when)
    return target.read()


def denormalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a document for every mailpiece, without applying retention or storing the result.

    The address becomes a sub-document and the three timestamps become dates. Scans are ordered by
    id, with their timestamps in epoch milliseconds.
    """
    pieces = read_pieces(spark, data_dir)
    scans = read_scans(spark, data_dir)
    return scans_as_json(build_documents_from_tables(pieces, scans, MAIL_DOCUMENT))


def migrate_backfill(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Backfill a new table of unexpired documents from both source tables, and return it.

    Use this for the initial load: one batch gives the same result as streaming the full history.
    Mailpieces that have expired at `as_of` are excluded and remain in the source.
    """
    pieces = read_pieces(spark, data_dir)
    scans = read_scans(spark, data_dir)
    scans = prefilter_children(pieces, scans, MAIL_DOCUMENT, RETENTION.keeps(as_of))
    documents = build_documents_from_tables(pieces, scans, MAIL_DOCUMENT)
    return scans_as_json(
        _write_to_new_target(documents, ["imb"], RETENTION.keeps(as_of))
    )


def migrate_in_pages(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    page_size: int = 100,
) -> DataFrame:
    """Migrate into documents of bounded size by paginating long scan histories.

    Every page repeats the mailpiece's fields. Nearly all mailpieces have only page 0, which then
    matches the document produced by `migrate_backfill`.
    """
    pieces = read_pieces(spark, data_dir)
    scans = read_scans(spark, data_dir)
    scans = prefilter_children(pieces, scans, MAIL_DOCUMENT, RETENTION.keeps(as_of))
    pages = build_documents_from_tables(pieces, scans, MAIL_DOCUMENT, page_size)
    return scans_as_json(
        _write_to_new_target(pages, ["imb", "page"], RETENTION.keeps(as_of))
    )


def migrate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the orders schema to one document per order, with its line items nested."""
    orders = read_table(spark, data_dir, "orders")
    line_items = read_table(spark, data_dir, "lineitem")
    return _write_to_new_target(
        build_documents_from_tables(orders, line_items, ORDER_DOCUMENT),
        [ORDER_DOCUMENT.key],
    )


def migrate_catch_up(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Resume the pipeline after an outage, and return the rebuilt documents.

    Both sources are polled into their logs. The document for each barcode with new rows is then
    rebuilt from its full record history. Other documents are unchanged.
    """
    rebuilt = catch_up(
        open_feed(spark, data_dir, MAILPIECES),
        open_feed(spark, data_dir, SCANS),
        new_keyed_table(spark, "documents", DOCUMENT_SCHEMA, ["imb"]),
        MAIL_DOCUMENT,
        RETENTION.keeps(as_of),
    )
    return scans_as_json(rebuilt)


def documents_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2025, 4, 10)
) -> DataFrame:
    """Rebuild a point-in-time snapshot of the document table, for recovery or audit.

    Records are selected by log append time rather than event time. Retention is also evaluated at
    `as_of`, so the result never changes as the logs grow.
    """
    documents = replay(*open_source_logs(spark, data_dir), MAIL_DOCUMENT, as_of)
    return scans_as_json(
        _write_to_new_target(documents, ["imb"], RETENTION.keeps(as_of))
    )

"""The continuous migration pipeline, with each stage also available as a standalone job.

No stage uses a watermark: late scans are never dropped, and scans that precede their mailpiece are
buffered. Aggregations order by offset, so results do not depend on batch boundaries or file order.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pigeonhole.functions.nesting import compact_json, latest
from pigeonhole.functions.times import timestamp_literal, utc_now
from pigeonhole.jobs.extract import open_feed, poll_all, open_table_log
from pigeonhole.jobs.migrate import replace_documents
from pigeonhole.jobs.reshape import SCAN_SUMMARIES
from pigeonhole.operators.compact import get_latest_rows, get_latest_values
from pigeonhole.operators.convert import millis_to_dates, union_all
from pigeonhole.operators.nest import (
    child_element,
    document_columns,
    greatest,
    paginate_documents,
)
from pigeonhole.plans.mail import (
    DEFAULT_AS_OF,
    DOCUMENT_SCHEMA,
    MAIL_DOCUMENT,
    MAILPIECES,
    RETENTION,
    SCANS,
    scans_as_json,
)
from pigeonhole.plans.spec import DocumentSpec, Retention
from pigeonhole.sinks.external import Target, open_target
from pigeonhole.sinks.tables import KeyedTable
from pigeonhole.sinks.writes import BatchId
from pigeonhole.sources import payloads
from pigeonhole.sources.datasets import (
    copy_documents,
    open_changelog,
    open_log,
    open_source,
    open_source_logs,
    table_path,
)
from pigeonhole.sources.logs import LogSink, LogSource
from pigeonhole.streaming.histories import HistoryAggregator
from pigeonhole.streaming.run import BatchHandler, StreamRun

_ROW_BITS = 33
_MAX_PARTITIONS = 2**20


def publish(
    documents: DataFrame, changelog: LogSink, key: str, batch_id: BatchId
) -> None:
    """Append one version of each document to the end of the changelog."""
    # A batch has one version per key, so its offsets only need to be unique. Interleaving row
    # numbers across partitions achieves that without a shuffle.
    row_number = F.monotonically_increasing_id().bitwiseAND(2**_ROW_BITS - 1)
    offset = (
        row_number * _MAX_PARTITIONS + F.spark_partition_id() + changelog.next_offset()
    )
    records = documents.select(
        offset.alias("log_offset"),
        timestamp_literal(utc_now()).alias("appended_at"),
        F.col(key).cast("string").alias(changelog.key_column),
        compact_json(F.struct(*documents.columns)).alias("payload"),
    )
    changelog.append(records, batch_id)


def start_compaction(
    run: StreamRun, log: LogSource, spec: DocumentSpec = MAIL_DOCUMENT
) -> KeyedTable:
    """Maintain a table of the latest non-null value of each parent field per key."""
    records = run.screened(log, [spec.key])
    compacted_df = get_latest_values(
        records, [spec.key], spec.parent_columns, F.col("log_offset")
    )
    return run.keep_table("compacted", compacted_df, [spec.key])


def start_scan_summaries(run: StreamRun, scan_log: LogSource) -> KeyedTable:
    """Maintain a table of each barcode's latest status, detours and full scan history."""
    scans = run.screened(scan_log, ["imb"]).withColumn(
        "scans", child_element(MAIL_DOCUMENT)
    )
    schema = scans.select(
        "imb", *SCAN_SUMMARIES, F.array("scans").alias("scans")
    ).schema
    table = run.table("scan_summaries", schema, ["imb"])
    aggregator = HistoryAggregator(
        run, "scan_summaries", scans, "imb", "scans", SCAN_SUMMARIES
    )
    aggregator.expect_hot_keys_of(scan_log, "imb")
    aggregator.each_change(
        lambda changed_df, batch_id: table.upsert(changed_df, step=batch_id)
    )
    return table


def foreach_changed_document(
    run: StreamRun,
    name: str,
    parent_log: LogSource,
    child_log: LogSource,
    spec: DocumentSpec,
    handler: BatchHandler,
) -> None:
    """Call `handler` with the full documents, in wire types, whose parent or children changed.

    Spark cannot join two streaming aggregations, and a watermark would drop late children. Both
    sides share a grouping key, so a single aggregation over their union replaces the join. Early
    children are buffered in its state until their parent arrives.
    """
    parents = run.screened(parent_log, [spec.key]).select(
        spec.key, "log_offset", *spec.parent_columns, F.lit(True).alias("_has_parent")
    )
    children = run.screened(child_log, [spec.child_key]).select(
        F.col(spec.child_key).alias(spec.key),
        "log_offset",
        child_element(spec).alias(spec.children),
    )
    summaries = {"_has_parent": greatest} | dict.fromkeys(spec.parent_columns, latest)
    aggregator = HistoryAggregator(
        run, name, union_all([parents, children]), spec.key, spec.children, summaries
    )
    aggregator.expect_hot_keys_of(child_log, spec.child_key)

    def emit_documents(changed_df: DataFrame, batch_id: BatchId) -> None:
        children_or_null = F.when(F.size(spec.children) > 0, F.col(spec.children))
        documents = changed_df.where("_has_parent").withColumn(
            spec.children, children_or_null
        )
        handler(documents.select(*document_columns(spec)), batch_id)

    aggregator.each_change(emit_documents)


def start_publishing(
    run: StreamRun,
    parent_log: LogSource,
    child_log: LogSource,
    changelog: LogSink,
    spec: DocumentSpec = MAIL_DOCUMENT,
) -> None:
    """Publish a key's full document to the changelog whenever its parent or children change."""

    def process_batch(documents: DataFrame, batch_id: BatchId) -> None:
        publish(documents, changelog, spec.key, batch_id)

    foreach_changed_document(run, "publish", parent_log, child_log, spec, process_batch)


def start_expiry(
    run: StreamRun, target: Target, retention: Retention, clock: Callable[[], datetime]
) -> None:
    """Apply retention to the target in the background, now and whenever the cutoff date changes."""
    last_cutoff = None

    def expire_if_due() -> None:
        nonlocal last_cutoff
        now = clock()
        if last_cutoff != retention.last_expired_day(now):
            target.expire(retention, now)
            last_cutoff = retention.last_expired_day(now)

    run.alongside(expire_if_due)


def start_migration(
    run: StreamRun,
    parent_log: LogSource,
    child_log: LogSource,
    changelog: LogSink,
    target: Target,
    clock: Callable[[], datetime] = utc_now,
    spec: DocumentSpec = MAIL_DOCUMENT,
    retention: Retention = RETENTION,
    page_size: int | None = None,
) -> None:
    """Start the full pipeline: publish and store changed documents, and expire old ones.

    Retention applies only to the target, where a document is deleted if its new version has already
    expired. With `page_size`, the target is paginated while the changelog keeps full documents.
    """

    def process_batch(documents: DataFrame, batch_id: BatchId) -> None:
        publish(documents, changelog, spec.key, batch_id)
        output_df = documents.transform(millis_to_dates(*spec.dates))
        if page_size is not None:
            output_df = paginate_documents(output_df, spec, page_size)
        replace_documents(output_df, target, retention.keeps(clock()), batch_id)

    start_expiry(run, target, retention, clock)
    foreach_changed_document(run, "migrate", parent_log, child_log, spec, process_batch)


def stream_compact_mailpieces(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Stream the mailpiece log into a table of the latest values per barcode, and return it.

    Each field keeps its latest non-null value, so partial records never clear existing values.
    """
    with StreamRun(spark, state_dir) as run:
        table = start_compaction(run, open_log(spark, data_dir, "mailpiece_log"))
    return table.read()


def stream_rollup_scans(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Stream the scan log into a table of summaries and histories per barcode, and return it.

    The result matches `rollup_scans` in log order. Redelivered scans are not deduplicated.
    """
    with StreamRun(spark, state_dir) as run:
        table = start_scan_summaries(run, open_log(spark, data_dir, "scan_log"))
    return scans_as_json(table.read())


def stream_denormalize(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Join both logs into a changelog of documents, and return the latest version of each.

    A barcode is published when its mailpiece arrives, and again for every later record. Timestamps
    remain in epoch milliseconds; type conversion and retention are left to the sink.
    """
    with StreamRun(spark, state_dir) as run:
        changelog = open_changelog(spark, f"{run.state_dir}/changelog")
        start_publishing(run, *open_source_logs(spark, data_dir), changelog)
    latest_df = get_latest_rows(changelog.read(), ["imb_key"], "log_offset")
    decoded_df = payloads.decode(latest_df, changelog.payload)
    return scans_as_json(decoded_df.select("imb_key", "record.*"))


def migrate_continuous(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    state_dir: str | None = None,
) -> DataFrame:
    """Update a copy of the stored documents from both logs, and return it.

    Documents for barcodes in the logs are fully replaced. Other stored documents are retained until
    they expire. Every version is also published to a changelog in the state directory.
    """
    with StreamRun(spark, state_dir) as run:
        target = copy_documents(spark, data_dir, run.state_dir)
        changelog = open_changelog(spark, f"{run.state_dir}/changelog")
        start_migration(
            run, *open_source_logs(spark, data_dir), changelog, target, lambda: as_of
        )
    return scans_as_json(target.read())


def migrate_end_to_end(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    state_dir: str | None = None,
) -> DataFrame:
    """Run the full pipeline from scratch: poll both tables into new logs and migrate them."""
    sources = [open_source(spark, data_dir, table) for table in (MAILPIECES, SCANS)]
    with StreamRun(spark, state_dir) as run:
        logs = [
            open_table_log(spark, f"{run.state_dir}/logs", source.spec)
            for source in sources
        ]
        run.alongside(lambda: poll_all(zip(sources, logs)), wait=True)
        target = run.table("documents", DOCUMENT_SCHEMA, ["imb"])
        changelog = open_changelog(spark, f"{run.state_dir}/changelog")
        start_migration(run, *logs, changelog, target, lambda: as_of)
    return scans_as_json(target.read())


def migrate_to_external_target(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    state_dir: str | None = None,
    target_kind: str = "plain",
    target_options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Poll both tables, stream their logs into an external target, and return its contents.

    The default target is plain Parquet, partitioned by statement date and seeded with the stored
    documents. See `open_target` for other target kinds; the `path` option sets the location.
    Expired documents are deleted from the target concurrently with polling and writing.
    """
    with StreamRun(spark, state_dir) as run:
        options = {"path": f"{run.state_dir}/documents", **(target_options or {})}
        base_path = table_path(data_dir, "stored_documents")
        date_column = RETENTION.date_column
        target = open_target(
            spark,
            target_kind,
            options,
            DOCUMENT_SCHEMA,
            ["imb"],
            base_path,
            date_column,
        )
        logs_dir = f"{run.state_dir}/logs"
        feeds = [
            open_feed(spark, data_dir, table, logs_dir) for table in (MAILPIECES, SCANS)
        ]
        run.alongside(lambda: poll_all(feeds), wait=True)
        changelog = open_changelog(spark, f"{run.state_dir}/changelog")
        start_migration(
            run, *(log for _, log in feeds), changelog, target, lambda: as_of
        )
    return scans_as_json(target.read())

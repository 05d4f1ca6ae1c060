"""Streaming commands that consume logs. Each resumes from its state directory."""

from __future__ import annotations

from argparse import Namespace
from functools import partial

from pyspark.sql import SparkSession

from pigeonhole.cli import opening
from pigeonhole.cli.options import (
    ANY_TARGET_OPTIONS,
    BROKER_OPTIONS,
    CHANGELOG_OPTIONS,
    RETENTION_OPTIONS,
    FEED_OPTIONS,
    SINGLE_LOG_OPTIONS,
    SOURCE_LOGS_OPTIONS,
    PAGINATION_OPTIONS,
    LOG_PREFIX_OPTIONS,
    SOURCE_KIND_OPTIONS,
    SOURCE_TABLES_OPTIONS,
    STREAM_OPTIONS,
    TABLE_OPTIONS,
    command,
    option,
    key_value_option,
)
from pigeonhole.jobs.extract import poll_all
from pigeonhole.operators.convert import Transform, set_field
from pigeonhole.plans.mail import (
    DOCUMENT_SCHEMA,
    LOG_NAMES,
    MAILPIECES,
    RETENTION,
    TABLES,
)
from pigeonhole.sinks.topics import FILES, Transport
from pigeonhole.sources.logs import LogSource
from pigeonhole.streaming import migration, pieces, sinks, sites
from pigeonhole.streaming.bounded import BoundedMigration
from pigeonhole.streaming.relay import DOCUMENT_TOPIC, start_relay
from pigeonhole.streaming.run import StreamRun
from pigeonhole.streaming.throughput import start_throughput_metrics

BOUNDED_OPTIONS = PAGINATION_OPTIONS + option(
    "--bounded",
    action="store_true",
    help="forget expired barcodes, and keep no changelog",
)

SET_FIELD_OPTIONS = option(
    "--set",
    action="append",
    default=[],
    metavar="FIELD=SQL",
    help="change a field of each record before it is written; may be repeated",
)

# Start function for each streaming table, called with (run, piece_log, scan_log).
STREAMING_TABLES = {
    "mailpieces": lambda run, piece_log, _: migration.start_compaction(run, piece_log),
    "scan-summaries": lambda run, _, scan_log: migration.start_scan_summaries(
        run, scan_log
    ),
    "distinct-scans": lambda run, _, scan_log: sinks.start_scan_deduplication(
        run, scan_log
    ),
    "site-hours": lambda run, _, scan_log: sites.start_hourly_counts(run, scan_log),
    "site-sessions": lambda run, _, scan_log: sites.start_sessionization(run, scan_log),
    "throughput": lambda run, *logs: start_throughput_metrics(run, logs, "imb"),
    "outcome-counts": pieces.keep_outcome_counts,
    "confirmations": pieces.keep_confirmations,
    "overdue-alerts": pieces.keep_overdue_alerts,
}


def _parse_transforms(args: Namespace) -> list[Transform]:
    return [set_field(*assignment.split("=", 1)) for assignment in args.set]


def _start_migration(run: StreamRun, args: Namespace, logs: list[LogSource]) -> None:
    target = opening.documents(run.spark, args)
    clock = partial(opening.as_of, args)
    migration_options = {
        "retention": opening.retention(args),
        "page_size": args.page_size,
    }
    if args.bounded:
        BoundedMigration(target, clock, **migration_options).start(run, *logs)
    else:
        changelog = opening.changelog(run.spark, args)
        migration.start_migration(
            run, *logs, changelog, target, clock, **migration_options
        )


@command(
    FEED_OPTIONS,
    CHANGELOG_OPTIONS,
    ANY_TARGET_OPTIONS,
    BOUNDED_OPTIONS,
    RETENTION_OPTIONS,
    STREAM_OPTIONS,
)
def flow(spark: SparkSession, args: Namespace) -> None:
    """Run the end-to-end pipeline in one job: poll both source tables and update the documents."""
    feeds = opening.open_feeds(spark, args)
    with opening.create_stream_run(spark, args) as run:
        run.alongside(partial(poll_all, feeds), wait=True)
        _start_migration(run, args, [log for _, log in feeds])


@command(
    SOURCE_LOGS_OPTIONS,
    BROKER_OPTIONS,
    CHANGELOG_OPTIONS,
    ANY_TARGET_OPTIONS,
    BOUNDED_OPTIONS,
    RETENTION_OPTIONS,
    STREAM_OPTIONS,
)
def migrate(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update the document table from both logs."""
    with opening.create_stream_run(spark, args) as run:
        _start_migration(run, args, opening.logs(spark, args))


@command(SOURCE_LOGS_OPTIONS, BROKER_OPTIONS, CHANGELOG_OPTIONS, STREAM_OPTIONS)
def publish(spark: SparkSession, args: Namespace) -> None:
    """Join both logs and publish each changed document to a changelog for downstream sinks."""
    with opening.create_stream_run(spark, args) as run:
        migration.start_publishing(
            run, *opening.logs(spark, args), opening.changelog(spark, args)
        )


@command(
    SOURCE_TABLES_OPTIONS,
    LOG_PREFIX_OPTIONS,
    option("--topic", default=DOCUMENT_TOPIC, help="the topic of the documents"),
    option(
        "--topics",
        required=True,
        help="folder for the topics, or for a broker's cursors",
    ),
    option(
        "--transport",
        default=FILES,
        help="files, or the format of a broker's connector",
    ),
    key_value_option("--transport-option", "an option of the connector"),
    option(
        "--partitions", type=int, default=Transport.partitions, help="of each topic"
    ),
    STREAM_OPTIONS,
)
def relay(spark: SparkSession, args: Namespace) -> None:
    """Publish both source tables to topics and join those into a document topic."""
    options = dict(args.transport_option)
    transport = Transport(spark, args.topics, args.transport, options, args.partitions)
    with opening.create_stream_run(spark, args) as run:
        start_relay(
            run, *opening.sources(spark, args), transport, args.prefix, args.topic
        )


@command(
    SINGLE_LOG_OPTIONS,
    BROKER_OPTIONS,
    ANY_TARGET_OPTIONS,
    option("--key", nargs="+", default=["imb"], help="the fields to match by"),
    SET_FIELD_OPTIONS,
    STREAM_OPTIONS,
)
def sink(spark: SparkSession, args: Namespace) -> None:
    """Upsert documents from a changelog into a target by key."""
    log = opening.log(spark, args, args.log, "document_log")
    target = opening.open_any_target(spark, args, DOCUMENT_SCHEMA, args.key, RETENTION)
    with opening.create_stream_run(spark, args) as run:
        sinks.start_upsert(
            run, log, target, [*sinks.DOCUMENT_TRANSFORMS, *_parse_transforms(args)]
        )


@command(
    TABLE_OPTIONS,
    SINGLE_LOG_OPTIONS,
    BROKER_OPTIONS,
    ANY_TARGET_OPTIONS,
    SET_FIELD_OPTIONS,
    STREAM_OPTIONS,
)
def mirror(spark: SparkSession, args: Namespace) -> None:
    """Maintain a flat replica of a source table from its log."""
    log = opening.log(spark, args, args.log, LOG_NAMES[args.table])
    target = opening.open_any_target(
        spark, args, log.payload, [TABLES[args.table].id_column]
    )
    with opening.create_stream_run(spark, args) as run:
        sinks.start_upsert(run, log, target, _parse_transforms(args))


@command(
    option("names", nargs="+", choices=STREAMING_TABLES),
    SOURCE_LOGS_OPTIONS,
    BROKER_OPTIONS,
    STREAM_OPTIONS,
)
def track(spark: SparkSession, args: Namespace) -> None:
    """Maintain streaming tables such as counts, sessions and alerts, and print their paths."""
    logs = opening.logs(spark, args)
    with opening.create_stream_run(spark, args) as run:
        for name in args.names:
            print(STREAMING_TABLES[name](run, *logs).path)


@command(
    SINGLE_LOG_OPTIONS,
    BROKER_OPTIONS,
    option("--pieces", required=True, help="path or JDBC URL of the mailpieces"),
    SOURCE_KIND_OPTIONS,
    STREAM_OPTIONS,
)
def notify(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of one notice per returned mailpiece in the scan log and print its path."""
    log = opening.log(spark, args, args.log, "scan_log")
    recipients = opening.source(spark, args, MAILPIECES, args.pieces)
    with opening.create_stream_run(spark, args) as run:
        print(pieces.start_return_notices(run, log, recipients).path)

"""Resolve sources, logs, targets and time settings from command-line arguments."""

from __future__ import annotations

from argparse import Namespace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from pigeonhole.folder import Folder
from pigeonhole.functions.times import as_utc, utc_now
from pigeonhole.jobs.extract import Feed, open_table_log
from pigeonhole.plans import mail
from pigeonhole.plans.spec import Retention, TableSpec
from pigeonhole.scratch import materialize, new_scratch_folder
from pigeonhole.sinks.external import Target, open_target
from pigeonhole.sinks.tables import KeyedTable
from pigeonhole.sinks.writes import is_table_folder
from pigeonhole.sources.datasets import open_changelog
from pigeonhole.sources.logs import Log, LogSource, TopicLog
from pigeonhole.sources.relational import SourceTable
from pigeonhole.streaming.run import StreamRun


def source(
    spark: SparkSession, args: Namespace, spec: TableSpec, location: str
) -> SourceTable:
    """Open a source table of the configured kind."""
    kind = args.source_kind
    options = dict(args.source_option)
    return SourceTable(
        spark, spec, location, kind, options, args.connections, args.ids_per_write
    )


def sources(spark: SparkSession, args: Namespace) -> list[SourceTable]:
    """Open the mailpiece and scan source tables."""
    locations = (mail.MAILPIECES, args.pieces), (mail.SCANS, args.scans)
    return [source(spark, args, spec, location) for spec, location in locations]


def read_source_tables(spark: SparkSession, args: Namespace) -> list[DataFrame]:
    """Read all mailpieces and scans, materializing JDBC sources so each is read only once."""
    source_dfs = [table.read() for table in sources(spark, args)]
    return (
        list(map(materialize, source_dfs)) if args.source_kind == "jdbc" else source_dfs
    )


def open_feeds(spark: SparkSession, args: Namespace) -> list[Feed]:
    """Return a (source table, log) pair for each source."""
    return [
        (table, open_table_log(spark, args.logs, table.spec, args.prefix, base))
        for table, base in zip(
            sources(spark, args), (args.piece_log_base, args.scan_log_base)
        )
    ]


def _resolve_read_paths(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """Return the table directory and base data path for reading a table or plain Parquet."""
    if not Folder(spark, path).visible_names():
        raise FileNotFoundError(f"there is no table at {path}")
    return (
        (path, None)
        if is_table_folder(spark, path)
        else (new_scratch_folder(spark, "view"), path)
    )


def log(spark: SparkSession, args: Namespace, location: str, name: str) -> LogSource:
    """Open a log for reading. `name` selects the payload schema."""
    if broker_options := dict(getattr(args, "broker_option", [])):
        return TopicLog(spark, location, mail.PAYLOAD_SCHEMAS[name], broker_options)
    table_dir, base = _resolve_read_paths(spark, location)
    return Log(spark, table_dir, name, mail.PAYLOAD_SCHEMAS[name], base)


def logs(spark: SparkSession, args: Namespace) -> list[LogSource]:
    """Open the mailpiece and scan logs."""
    locations = {"mailpiece_log": args.piece_log, "scan_log": args.scan_log}
    return [log(spark, args, location, name) for name, location in locations.items()]


def changelog(spark: SparkSession, args: Namespace) -> Log:
    """Open the changelog that document versions are published to."""
    return open_changelog(spark, args.changelog or f"{args.state}/changelog")


def documents(spark: SparkSession, args: Namespace) -> Target:
    """Open the mail document target for writing."""
    if getattr(args, "page_size", None):
        return open_any_target(
            spark, args, mail.PAGE_SCHEMA, ["imb", "page"], mail.RETENTION
        )
    return open_any_target(spark, args, mail.DOCUMENT_SCHEMA, ["imb"], mail.RETENTION)


def examined_documents(spark: SparkSession, args: Namespace) -> KeyedTable:
    """Open the mail document table, or a plain Parquet dataset, for reading."""
    table_dir, base = _resolve_read_paths(spark, args.target)
    return KeyedTable(spark, table_dir, mail.DOCUMENT_SCHEMA, ["imb"], base)


def open_any_target(
    spark: SparkSession,
    args: Namespace,
    schema: StructType,
    keys: list[str],
    retention_policy: Retention | None = None,
) -> Target:
    """Open the configured target, defaulting to `folder` for commands without `--target-kind`."""
    kind = getattr(args, "target_kind", "folder")
    options = {"path": args.target} | dict(getattr(args, "target_option", []))
    base = getattr(args, "target_base", None)
    date_column = retention_policy and retention_policy.date_column
    return open_target(spark, kind, options, schema, keys, base, date_column)


def as_of(args: Namespace) -> datetime:
    """Return the `--as-of` time in UTC, defaulting to the current time."""
    return as_utc(args.as_of) if args.as_of else utc_now()


def retention(args: Namespace) -> Retention:
    """Build the mail document retention policy from `--retention-days`."""
    return Retention(mail.RETENTION.date_column, timedelta(days=args.retention_days))


def live(args: Namespace) -> Column:
    """Return a predicate matching mail documents that are unexpired at the as-of time."""
    return retention(args).keeps(as_of(args))


def create_stream_run(spark: SparkSession, args: Namespace) -> StreamRun:
    """Create a streaming run that stops at the end of its logs unless `--follow` is set."""
    interval = timedelta(seconds=args.interval) if args.follow else None
    return StreamRun(spark, args.state, interval, args.max_files_per_batch)

"""Batch commands for building, repairing and expiring documents."""

from __future__ import annotations

from argparse import Namespace
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from pigeonhole.cli import opening
from pigeonhole.cli.options import (
    ANY_TARGET_OPTIONS,
    RETENTION_OPTIONS,
    FEED_OPTIONS,
    SINGLE_LOG_OPTIONS,
    SOURCE_LOGS_OPTIONS,
    PAGINATION_OPTIONS,
    SOURCE_TABLES_OPTIONS,
    TARGET_OPTIONS,
    command,
    option,
)
from pigeonhole.jobs import migrate, repair
from pigeonhole.jobs.export import export_json
from pigeonhole.jobs.reshape import write_flat_tables
from pigeonhole.jobs.trim import trim_expired
from pigeonhole.jobs.versions import compact_log
from pigeonhole.operators.documents import (
    build_documents_from_tables,
    prefilter_children,
)
from pigeonhole.plans.mail import MAIL_DOCUMENT
from pigeonhole.plans.spec import DocumentSpec
from pigeonhole.plans.types import struct
from pigeonhole.sinks.tables import KeyedTable, open_table, read_rows
from pigeonhole.sinks.writes import Table
from pigeonhole.sources.datasets import open_changelog

OUTPUT_OPTIONS = option("--output", required=True, help="a new folder")


def _build_source_documents(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build documents from the sources. Expired ones may lack scans and are only for deletes."""
    pieces, scans = opening.read_source_tables(spark, args)
    scans = prefilter_children(pieces, scans, MAIL_DOCUMENT, opening.live(args))
    return build_documents_from_tables(pieces, scans, MAIL_DOCUMENT, args.page_size)


@command(
    SOURCE_TABLES_OPTIONS, ANY_TARGET_OPTIONS, PAGINATION_OPTIONS, RETENTION_OPTIONS
)
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill the document table from both source tables in a single run."""
    target = opening.documents(spark, args)
    migrate.upsert_documents(
        _build_source_documents(spark, args), target, opening.live(args)
    )
    repair.delete_expired_documents(
        target, opening.retention(args), opening.as_of(args)
    )


@command(
    option(
        "--spec", type=Path, required=True, help="TOML file that describes the document"
    ),
    option(
        "--parents", required=True, help="Parquet of the rows that become documents"
    ),
    option(
        "--children", required=True, help="Parquet of the rows that are nested in them"
    ),
    ANY_TARGET_OPTIONS,
    PAGINATION_OPTIONS,
)
def nest(spark: SparkSession, args: Namespace) -> None:
    """Migrate any parent and child table into nested documents defined by a spec file."""
    spec = DocumentSpec.from_toml(args.spec.read_text())
    parents = read_rows(spark, args.parents)
    children = read_rows(spark, args.children)
    documents = build_documents_from_tables(parents, children, spec, args.page_size)
    keys = [spec.key, "page"] if args.page_size else [spec.key]
    migrate.upsert_documents(
        documents, opening.open_any_target(spark, args, documents.schema, keys)
    )


@command(
    FEED_OPTIONS,
    ANY_TARGET_OPTIONS,
    option("--state", help="folder for the progress"),
    RETENTION_OPTIONS,
)
def catch_up(spark: SparkSession, args: Namespace) -> None:
    """Poll both sources after an outage and rebuild only the documents that changed."""
    feeds = opening.open_feeds(spark, args)
    target = opening.documents(spark, args)
    if not args.state and not isinstance(target, KeyedTable):
        raise ValueError("this kind of target cannot hold the progress; give --state")
    state_table = args.state and Table(spark, args.state, struct())
    rebuilt_df = migrate.catch_up(
        *feeds, target, MAIL_DOCUMENT, opening.live(args), state_table
    )
    print("rebuilt:", rebuilt_df.count())


@command(SOURCE_LOGS_OPTIONS, TARGET_OPTIONS, RETENTION_OPTIONS)
def replay(spark: SparkSession, args: Namespace) -> None:
    """Replay both logs into a new table to reconstruct the documents at the as-of time."""
    target = opening.documents(spark, args)
    if not target.is_new():
        raise FileExistsError(f"{args.target} already holds a table")
    documents = migrate.replay(
        *opening.logs(spark, args), MAIL_DOCUMENT, opening.as_of(args)
    )
    migrate.upsert_documents(documents, target, opening.live(args))


@command(SOURCE_TABLES_OPTIONS, TARGET_OPTIONS, PAGINATION_OPTIONS, RETENTION_OPTIONS)
def resync(spark: SparkSession, args: Namespace) -> None:
    """Resync the document table with the source, applying updates and deletes missed by polling."""
    expected_df = _build_source_documents(spark, args).where(opening.live(args))
    changes_df = repair.resync(expected_df, opening.documents(spark, args))
    changes_df.groupBy("action").count().orderBy("action").show()


@command(ANY_TARGET_OPTIONS, PAGINATION_OPTIONS, RETENTION_OPTIONS)
def expire(spark: SparkSession, args: Namespace) -> None:
    """Delete expired documents and list the table's superseded directories."""
    target = opening.documents(spark, args)
    is_keyed_table = isinstance(target, KeyedTable)
    if is_keyed_table and target.is_new():
        raise FileNotFoundError(f"there is no table at {args.target}")
    repair.delete_expired_documents(
        target, opening.retention(args), opening.as_of(args)
    )
    if is_keyed_table:
        print(*target.superseded_paths(), sep="\n")


@command(FEED_OPTIONS, RETENTION_OPTIONS)
def trim(spark: SparkSession, args: Namespace) -> None:
    """Delete records for expired mailpieces from both logs and list the superseded directories."""
    logs = [log for _, log in opening.open_feeds(spark, args)]
    trim_expired(*logs, opening.retention(args), opening.as_of(args))
    print(*(path for log in logs for path in log.superseded_paths()), sep="\n")


@command(option("folder", help="a keyed table that no job is writing"))
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a keyed table's changes into its snapshot and list the superseded directories."""
    table = open_table(spark, args.folder)
    if not isinstance(table, KeyedTable):
        raise TypeError(f"{args.folder} only grows, so there is nothing to compact")
    table.compact()
    print(*table.superseded_paths(), sep="\n")


@command(SINGLE_LOG_OPTIONS, OUTPUT_OPTIONS)
def compact_changelog(spark: SparkSession, args: Namespace) -> None:
    """Copy the latest version of each document to a new changelog for bootstrapping new sinks."""
    log = opening.log(spark, args, args.log, "document_log")
    compact_log(log, MAIL_DOCUMENT.key, open_changelog(spark, args.output))


@command(option("folder", help="a table of documents"), OUTPUT_OPTIONS)
def flatten(spark: SparkSession, args: Namespace) -> None:
    """Flatten documents back into separate mailpiece and scan tables."""
    write_flat_tables(read_rows(spark, args.folder), args.output)


@command(option("folder", help="a table"), OUTPUT_OPTIONS)
def export(spark: SparkSession, args: Namespace) -> None:
    """Export a table as gzipped JSON Lines for bulk loading or archiving."""
    export_json(read_rows(spark, args.folder), args.output)

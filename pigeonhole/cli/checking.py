"""Commands for validating the pipeline and inspecting tables and query results."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pigeonhole.catalog import discover_queries
from pigeonhole.cli import opening
from pigeonhole.cli.options import (
    BROKER_OPTIONS,
    RETENTION_OPTIONS,
    FEED_OPTIONS,
    SINGLE_LOG_OPTIONS,
    ROW_LIMIT_OPTIONS,
    SOURCE_TABLES_OPTIONS,
    STREAM_OPTIONS,
    command,
    option,
)
from pigeonhole.functions.nesting import compact_json
from pigeonhole.jobs.repair import resync_days
from pigeonhole.quality import migration
from pigeonhole.quality.capture import get_polling_status
from pigeonhole.quality.checksums import compute_daily_checksums
from pigeonhole.scratch import materialize
from pigeonhole.sinks.tables import read_rows
from pigeonhole.streaming import sinks

CHECK_TARGET_OPTIONS = option(
    "--target", required=True, help="the document table, or plain Parquet"
)


def _print_json(rows: DataFrame, count: int) -> None:
    for row in rows.select(compact_json(F.struct("*"))).take(count):
        print(row[0])


@command(FEED_OPTIONS)
def status(spark: SparkSession, args: Namespace) -> None:
    """Show the polling progress and pending row count for each source table."""
    get_polling_status(opening.open_feeds(spark, args)).show(truncate=False)


@command(
    SOURCE_TABLES_OPTIONS, CHECK_TARGET_OPTIONS, RETENTION_OPTIONS, ROW_LIMIT_OPTIONS
)
def validate(spark: SparkSession, args: Namespace) -> int:
    """Reconcile the document table against the source. Exits with 1 if the counts differ."""
    pieces, scans = opening.read_source_tables(spark, args)
    target = opening.examined_documents(spark, args)
    as_of = opening.as_of(args)
    result = migration.validate(pieces, scans, target, as_of, opening.retention(args))
    for name, count in result.totals.items():
        print(f"{name}: {count} rows")
    result.outcomes.orderBy(F.desc(F.abs("difference")), "outcome").show(args.rows)
    counts_match = result.counts_agree()
    print("The counts agree." if counts_match else "The counts differ.")
    return 0 if counts_match else 1


@command(
    SOURCE_TABLES_OPTIONS,
    CHECK_TARGET_OPTIONS,
    RETENTION_OPTIONS,
    ROW_LIMIT_OPTIONS,
    option(
        "--repair", action="store_true", help="also resync the documents of those days"
    ),
)
def checksum(spark: SparkSession, args: Namespace) -> int:
    """List the statement days with mismatched checksums. Exits with 1 if any are found."""
    pieces, scans = opening.read_source_tables(spark, args)
    target = (opening.documents if args.repair else opening.examined_documents)(
        spark, args
    )
    checksums_df = compute_daily_checksums(
        pieces, scans, target.read(), opening.live(args)
    )
    mismatched_df = materialize(checksums_df.where("NOT agree"))
    mismatched_df.orderBy("day").show(args.rows)
    if mismatched_df.isEmpty():
        return 0
    if args.repair:
        print("repaired:", resync_days(pieces, scans, target, mismatched_df).count())
    return 1


@command(option("imb"), CHECK_TARGET_OPTIONS, option("--page", type=int, default=0))
def lookup(spark: SparkSession, args: Namespace) -> None:
    """Print the stored document for a barcode, or one page if it is paginated."""
    df = read_rows(spark, args.target, within=F.col("imb") == args.imb)
    _print_json(df.where(F.col("page") == args.page) if "page" in df.columns else df, 1)


@command(
    option("imb"),
    SINGLE_LOG_OPTIONS,
    BROKER_OPTIONS,
    option("--count", type=int, default=1),
    STREAM_OPTIONS,
)
def watch(spark: SparkSession, args: Namespace) -> None:
    """Stream a changelog and print the first changes for a barcode."""
    log = opening.log(spark, args, args.log, "document_log")
    with opening.create_stream_run(spark, args) as run:
        changes_table = sinks.watch(run, log, "imb", args.imb, args.count)
    _print_json(changes_table.read().orderBy("log_offset"), args.count)


@command(
    option("folder"),
    option("--where", default="true", help="a condition in SQL"),
    ROW_LIMIT_OPTIONS,
)
def show(spark: SparkSession, args: Namespace) -> None:
    """Preview the current rows of any table, log or quarantine as JSON."""
    _print_json(read_rows(spark, args.folder).where(args.where), args.rows)


@command(
    option(
        "name", choices=discover_queries(), metavar="NAME", help="one of: %(choices)s"
    ),
    option(
        "--data", required=True, help="folder that holds each table as NAME.parquet"
    ),
    option("--output", help="a new folder for the whole result, as Parquet"),
    ROW_LIMIT_OPTIONS,
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query on a data directory and show or save the result."""
    result = discover_queries()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows)

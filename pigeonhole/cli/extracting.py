"""Commands for loading and extracting source tables."""

from __future__ import annotations

from argparse import Namespace
from datetime import timedelta

from pyspark.sql import SparkSession

from pigeonhole.cli import opening
from pigeonhole.cli.options import (
    AS_OF_OPTIONS,
    FEED_OPTIONS,
    FOLLOW_OPTIONS,
    SINGLE_SOURCE_OPTIONS,
    TABLE_OPTIONS,
    command,
    option,
)
from pigeonhole.jobs import extract
from pigeonhole.jobs.load import TableLoader
from pigeonhole.jobs.recover import redrive, backfill_missed_rows
from pigeonhole.operators.convert import wire_schema
from pigeonhole.plans.mail import MAILPIECES, TABLES, request_schema
from pigeonhole.sinks.tables import AppendTable

LANDING_OPTIONS = option(
    "--landing", required=True, help="folder for the rows and their cursor"
)


@command(
    TABLE_OPTIONS,
    option("--requests", required=True, help="Parquet of insert requests"),
    option("--folder", required=True, help="holds the tables, ledgers and quarantines"),
    option("--base", help="Parquet of the rows that the table starts with"),
    option("--pieces-base", help="Parquet of the mailpieces that scans may refer to"),
)
def load(spark: SparkSession, args: Namespace) -> None:
    """Load insert requests into a source table, quarantining rows that violate its constraints."""
    spec = TABLES[args.table]
    loader = TableLoader.open(spark, spec, args.folder, args.base)
    pieces = TableLoader.open(spark, MAILPIECES, args.folder, args.pieces_base).table
    loader.load(
        spark.read.schema(request_schema(spec)).parquet(args.requests), pieces.read()
    )
    loader.receipts().groupBy("verdict").count().orderBy("verdict").show()


@command(SINGLE_SOURCE_OPTIONS, LANDING_OPTIONS)
def snapshot(spark: SparkSession, args: Namespace) -> None:
    """Extract a full source table using the wire schema and save its max id as the cursor."""
    source = opening.source(spark, args, TABLES[args.table], args.source)
    landing = AppendTable(spark, args.landing, wire_schema(source.spec.schema))
    print("cursor:", extract.snapshot(source, landing))


@command(
    SINGLE_SOURCE_OPTIONS,
    LANDING_OPTIONS,
    option("--time-column", required=True),
    AS_OF_OPTIONS,
)
def pull(spark: SparkSession, args: Namespace) -> None:
    """Incrementally extract source rows after the (timestamp, id) cursor, up to the as-of time."""
    source = opening.source(spark, args, TABLES[args.table], args.source)
    landing = AppendTable(spark, args.landing, source.spec.schema)
    new_df = extract.extract_by_timestamp(
        source, landing, args.time_column, opening.as_of(args)
    )
    print("pulled:", new_df.count())


@command(FEED_OPTIONS, FOLLOW_OPTIONS)
def poll(spark: SparkSession, args: Namespace) -> None:
    """Poll both source tables and append new rows to their logs."""
    interval = timedelta(seconds=args.interval)
    extract.poll_sources(
        opening.open_feeds(spark, args), interval, until=lambda: not args.follow
    )


@command(FEED_OPTIONS)
def recover(spark: SparkSession, args: Namespace) -> None:
    """Backfill missing log rows from the source, falling back to redriving malformed records."""
    for source, log in opening.open_feeds(spark, args):
        backfilled_df = backfill_missed_rows(source, log)
        redriven_df = redrive(log, source.spec)
        print(
            f"{log.name}: {backfilled_df.count()} resent, {redriven_df.count()} mended"
        )

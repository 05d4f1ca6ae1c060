"""Tests that expiry drops whole day partitions without rewriting data or blocking the pipeline."""

from __future__ import annotations

import threading
from datetime import date, datetime, timedelta
from functools import partial
from itertools import pairwise

import duckdb
import pytest
from pyspark.sql import functions as F

from pigeonhole.jobs.extract import poll_all, open_table_log
from pigeonhole.jobs.repair import delete_expired_documents
from pigeonhole.plans.mail import DOCUMENT_SCHEMA, TABLES
from pigeonhole.plans.spec import Retention
from pigeonhole.plans.types import DATE, TEXT, struct
from pigeonhole.sinks import writes
from pigeonhole.sinks.days import day_of_folder
from pigeonhole.sinks.tables import KeyedTable, PlainTable
from pigeonhole.sources.datasets import open_changelog, open_source
from pigeonhole.streaming.migration import start_migration, migrate_to_external_target
from pigeonhole.streaming.run import StreamRun
from tests.sample_data import START, piece, write_tables
from tests.support import assert_same_rows, run_sql_definition, make_df, values

SCHEMA = struct(key=TEXT, made=DATE)
ZERO_RETENTION = Retention("made", timedelta(0))


@pytest.fixture
def rows(spark):
    """Provide a function that builds a DataFrame from `key=day` pairs, dated in March 2025."""

    def make_dated_df(**days: int | None):
        return make_df(
            spark,
            SCHEMA,
            [(key, day and date(2025, 3, day)) for key, day in days.items()],
        )

    return make_dated_df


@pytest.fixture
def table(spark, tmp_path, rows):
    partitioned_table = KeyedTable(
        spark, tmp_path / "table", SCHEMA, ["key"], day_column="made"
    )
    partitioned_table.load(rows(a=1, b=2, c=3, d=4, e=None))
    return partitioned_table


def test_expiry_drops_partition_without_rewriting_others(table):
    expired_dir, *retained_dirs = table.folders()
    delete_expired_documents(table, ZERO_RETENTION, datetime(2025, 3, 1))
    assert (table.superseded_paths(), table.folders()) == ([expired_dir], retained_dirs)
    assert values(table.read(), "key") == ["b", "c", "d", "e"]


def test_upserted_date_determines_row_expiry(table, rows):
    table.upsert(rows(a=4, d=1))
    table.expire(ZERO_RETENTION, datetime(2025, 3, 2))
    assert values(table.read(), "key") == ["a", "c", "e"]
    assert values(table.lookup(rows(a=1, b=1, d=1).select("key")), "key") == ["a"]
    table.compact()
    assert values(table.read(), "key") == ["a", "c", "e"]


def test_compaction_rewrites_only_changed_partitions(table, rows):
    original_dirs = table.folders()
    table.upsert(rows(a=2))
    table.compact()
    assert [day_of_folder(f) for f in table.folders() if f not in original_dirs] == [
        "2025-03-02"
    ]
    assert len(table.folders()) == 4


def test_compaction_does_not_undo_concurrent_expiry(table, rows, monkeypatch):
    table.upsert(rows(a=4, f=2))
    original_write = writes.write_parquet

    def write_then_expire(*args) -> None:
        original_write(*args)
        table.expire(ZERO_RETENTION, datetime(2025, 3, 3))

    monkeypatch.setattr(writes, "write_parquet", write_then_expire)
    table.compact()
    assert values(table.read(), "key") == ["a", "d", "e"]


def test_large_partition_files_have_disjoint_key_ranges(spark, table, tiny_slices):
    table.load(
        spark.range(600_000).selectExpr(
            "md5(string(id)) AS key", "DATE '2025-03-01' made"
        )
    )
    by_file = spark.read.parquet(*table.folders()).groupBy("_metadata.file_name")
    key_ranges = values(
        by_file.agg(F.min("key").alias("low"), F.max("key").alias("high")),
        "low",
        "high",
    )
    assert len(key_ranges) > 1 and all(
        left[1] < right[0] for left, right in pairwise(key_ranges)
    )


def test_external_parquet_reader_sees_current_plain_table_rows(spark, tmp_path, rows):
    table = PlainTable(spark, tmp_path / "plain", SCHEMA, ["key"], day_column="made")
    table.upsert(rows(a=1, b=2, c=2, d=3))
    table.upsert(rows(b=3, c=9), delete_when=F.dayofmonth("made") == 9)
    table.expire(ZERO_RETENTION, datetime(2025, 3, 1))
    files = [f"{folder}/*.parquet" for folder in table.folders()]
    actual = duckdb.read_parquet(files, hive_partitioning=False).order("key").fetchall()
    assert actual == [("b", date(2025, 3, 3)), ("d", date(2025, 3, 3))]


def test_plain_table_migration_recovers_from_crash_after_any_write(
    spark, awkward_dir, tmp_path, despite_crashes
):
    run_migration = partial(
        migrate_to_external_target, spark, awkward_dir, state_dir=tmp_path
    )
    assert_same_rows(
        despite_crashes(run_migration),
        run_sql_definition(awkward_dir, "migrate_to_external_target"),
    )


def test_expiry_does_not_block_polling_or_upserts(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data")
    upsert_done = threading.Event()

    class BlockingExpiryTable(PlainTable):
        def expire(self, *args) -> None:
            write_tables(tmp_path / "staged", mailpieces=[piece(1, "a")])
            (staged_file,) = (tmp_path / "staged/mailpieces.parquet").iterdir()
            staged_file.rename(tmp_path / "data/mailpieces.parquet/inserted.parquet")
            assert upsert_done.wait(180), "the sweep holds up the flow"
            super().expire(*args)
            run.finish()

        def upsert(self, *args, **kwargs) -> None:
            super().upsert(*args, **kwargs)
            upsert_done.set()

    target = BlockingExpiryTable(
        spark, tmp_path / "documents", DOCUMENT_SCHEMA, ["imb"]
    )
    with StreamRun(spark, interval=timedelta(milliseconds=200)) as run:
        sources = [open_source(spark, data_dir, table) for table in TABLES.values()]
        logs = [
            open_table_log(spark, tmp_path / "logs", table) for table in TABLES.values()
        ]
        run.alongside(lambda: poll_all(zip(sources, logs)), wait=True)
        start_migration(
            run, *logs, open_changelog(spark, tmp_path / "log"), target, lambda: START
        )
    assert values(target.read(), "imb") == ["a"]

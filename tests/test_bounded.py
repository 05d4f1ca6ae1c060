"""Tests that the bounded migration produces the same live documents and evicts expired state."""

from __future__ import annotations

from datetime import timedelta

import pytest

from pigeonhole.plans.mail import DOCUMENT_SCHEMA, PAGE_SCHEMA
from pigeonhole.sinks.tables import KeyedTable
from pigeonhole.sources.datasets import open_source_logs
from pigeonhole.streaming.bounded import BoundedMigration
from pigeonhole.streaming.run import StreamRun
from tests.sample_data import hours, piece, record, scan, write_tables
from tests.support import values


def days(count: int):
    return hours(24 * count)


@pytest.fixture
def advance(spark, tmp_path):
    """Provide a function that appends log records, resumes a migration and returns its state table."""

    def append_and_run(migration: BoundedMigration, **logs):
        data_dir = write_tables(tmp_path / "data", **logs)
        with StreamRun(spark, tmp_path / "state") as run:
            return migration.start(run, *open_source_logs(spark, data_dir))

    return append_and_run


@pytest.fixture
def target(spark, tmp_path):
    return KeyedTable(spark, tmp_path / "documents", DOCUMENT_SCHEMA, ["imb"])


def make_migration_on_day(day: int, target: KeyedTable, **options) -> BoundedMigration:
    return BoundedMigration(target, lambda: days(day), **options)


def test_bad_record_timestamps_do_not_trigger_expiry(target, advance):
    advance(make_migration_on_day(1, target), mailpiece_log=[record(0, piece(1, "a"))])
    misdated_records = [
        record(0, scan(1, "a"), days(365)),
        record(1, scan(2, "a"), days(-365)),
    ]
    advance(make_migration_on_day(1, target), scan_log=misdated_records)
    advance(make_migration_on_day(2, target), scan_log=[record(2, scan(3, "a"))])
    assert values(target.read(), "scans.delivery_scan_id") == [[1, 2, 3]]


def test_evicts_expired_and_orphaned_barcodes(
    tmp_path, target, advance, despite_crashes
):
    scans = [
        record(n, scan(n, imb)) for n, imb in enumerate(["old", "early", "orphan"])
    ]
    scans.append(record(3, scan(3, "from a wrong clock"), days(100_000)))
    state = advance(
        make_migration_on_day(0, target),
        mailpiece_log=[record(0, piece(1, "old"))],
        scan_log=scans,
    )
    all_keys = {"old", "early", "orphan", "from a wrong clock"}
    assert set(values(state.read(), "key")) == all_keys

    write_tables(
        tmp_path / "data",
        mailpiece_log=[record(1, piece(2, "early", days(9)), days(60))],
    )
    state = despite_crashes(lambda: advance(make_migration_on_day(89, target)))
    assert set(values(state.read(), "key")) == all_keys

    state = advance(
        make_migration_on_day(90, target),
        scan_log=[record(5, scan(5, "early"), days(90))],
    )
    assert set(values(state.read(), "key")) == {"early"}
    assert values(target.read(), "imb", "scans.delivery_scan_id") == [("early", [1, 5])]


def test_orphan_timeout_starts_from_latest_child_record(target, advance):
    arrivals = [("given up", 0), ("waiting", 0), ("waiting", 2)]
    scans = [
        record(n, scan(n, imb), days(day)) for n, (imb, day) in enumerate(arrivals)
    ]
    advance(make_migration_on_day(2, target), scan_log=scans)
    state = advance(make_migration_on_day(14, target, patience=timedelta(days=14)))
    assert values(state.read(), "key") == ["waiting", "waiting"]


def test_growing_scan_history_overflows_to_new_pages(spark, tmp_path, advance):
    target = KeyedTable(spark, tmp_path / "pages", PAGE_SCHEMA, ["imb", "page"])
    migration = make_migration_on_day(0, target, page_size=2)
    scans = [record(n, scan(n, "a")) for n in range(5)]
    advance(migration, mailpiece_log=[record(0, piece(1, "a"))], scan_log=scans[1:4])
    advance(migration, scan_log=[scans[4], scans[0]])
    pages = values(target.read(), "page", "scans.delivery_scan_id")
    assert pages == [(0, [0, 1]), (1, [2, 3]), (2, [4])]

"""Log trimming preserves cursors and documents for both existing and new streams."""

from __future__ import annotations

import pytest

from pigeonhole.jobs.extract import get_current_cursor, open_feed, poll_all
from pigeonhole.jobs.trim import trim_expired
from pigeonhole.plans.mail import RETENTION, TABLES
from pigeonhole.sinks.tables import AppendTable
from pigeonhole.streaming.run import StreamRun
from tests.sample_data import hours, piece, record, scan, write_tables
from tests.support import values

NINETY_DAYS_LATER = hours(90 * 24)
PIECES = [
    piece(1, "expired"),
    piece(2, "live", hours(24)),
    piece(3, "redated"),
    piece(3, "redated", hours(24)),
    piece(4, "undated", statement_gen_date=None),
    piece(5, "holds the scan cursor"),
    piece(9, "holds the piece cursor"),
    piece(1, "expired", statement_gen_date=None),
]
SCANS = [
    scan(1, "expired"),
    scan(2, "expired", is_returned="mistyped"),
    scan(3, "no piece"),
    scan(4, "redated"),
    scan(5, "holds the piece cursor"),
    scan(8, "holds the scan cursor"),
    scan(6, "expired", NINETY_DAYS_LATER),
]


@pytest.fixture
def feeds(spark, tmp_path):
    """Return a function that opens both source tables with their logs."""
    data_dir = write_tables(
        tmp_path / "data",
        mailpiece_log=[record(*pair) for pair in enumerate(PIECES)],
        scan_log=[record(*pair) for pair in enumerate(SCANS)],
    )
    return lambda: [
        open_feed(spark, data_dir, t, f"{tmp_path}/logs") for t in TABLES.values()
    ]


def trim(feeds):
    logs = [log for _, log in feeds()]
    trim_expired(*logs, RETENTION, NINETY_DAYS_LATER)
    return logs


def test_trim_removes_only_valid_records_of_expired_barcodes(feeds, despite_crashes):
    piece_log, scan_log = despite_crashes(lambda: trim(feeds))
    assert values(piece_log.read(), "log_offset") == [1, 2, 3, 4, 5, 6]
    assert values(scan_log.read(), "log_offset") == [1, 2, 3, 4, 5]
    assert get_current_cursor(piece_log, "mailpiece_id") == 9
    assert get_current_cursor(scan_log, "delivery_scan_id") == 8
    assert (piece_log.next_offset(), scan_log.last_write()) == (8, 1)


def test_streams_started_before_and_after_trim_read_each_record_once(
    spark, tmp_path, feeds
):
    def consume_offsets(job: str) -> list[int]:
        _, log = feeds()[1]
        sink = AppendTable(spark, tmp_path / job / "seen", log.schema)
        with StreamRun(spark, tmp_path / job / "state") as run:
            run.each_batch("copy", run.records(log), sink.append)
        return values(sink.read(), "log_offset")

    def insert_and_poll(row: dict) -> None:
        write_tables(tmp_path / "data", delivery_scans=[row])
        poll_all(feeds())

    consume_offsets("before")
    insert_and_poll(scan(10, "live"))
    _, scan_log = trim(feeds)
    assert [path[-2:] for path in scan_log.superseded_paths()] == ["01"]
    insert_and_poll(scan(11, "live"))
    assert consume_offsets("before") == list(range(9))
    assert consume_offsets("after") == [1, 2, 3, 4, 7, 8]

"""Test that loads process each request once and keep table, ledger and quarantine consistent."""

from __future__ import annotations

from datetime import timedelta

import pytest

from pigeonhole.jobs.load import TableLoader
from pigeonhole.plans.mail import MAILPIECES, SCANS, request_schema
from tests.sample_data import START, piece, make_insert_request, scan
from tests.support import make_df, values


def requests(spark, table, rows: list[dict]):
    return make_df(
        spark,
        request_schema(table),
        [make_insert_request(n, row) for n, row in enumerate(rows)],
    )


def test_load_is_idempotent_across_crashes_and_reruns(spark, tmp_path, despite_crashes):
    rows = [
        piece(0, "a", print_sla_date=None, delivery_sla_date=None),
        piece(0, "a", START + timedelta(milliseconds=500)),
        piece(0, "a"),
        piece(0, "b", state="QAX"),
        piece(0, "a"),
        piece(0, "b"),
    ]

    def load(row_count: int) -> TableLoader:
        loader = TableLoader.open(spark, MAILPIECES, tmp_path)
        loader.load(requests(spark, MAILPIECES, rows[:row_count]))
        return loader

    despite_crashes(lambda: load(4))
    loader = load(6)
    expected_rows = [piece(1, "a", START + timedelta(seconds=1)), piece(2, "b")]
    assert values(loader.table.read()) == [tuple(row.values()) for row in expected_rows]
    assert values(loader.quarantine.read(), "request_id", "verdict") == [
        (0, "missing_value"),
        (2, "duplicate_imb"),
        (3, "too_long"),
        (4, "duplicate_imb"),
    ]


def test_scans_require_valid_flags_and_exact_foreign_key_match(spark, tmp_path):
    rows = [
        scan(0, "a ", is_returned=2),
        scan(0, "a "),
        *[scan(0, "a", is_forwarded=True)] * 2,
    ]
    loader = TableLoader.open(spark, SCANS, tmp_path)
    with pytest.raises(ValueError, match="refers to"):
        loader.load(requests(spark, SCANS, rows))
    loader.load(requests(spark, SCANS, rows), make_df(spark, "imb string", [("a",)]))
    assert values(loader.table.read(), "delivery_scan_id", "is_forwarded") == [
        (1, True),
        (2, True),
    ]
    assert values(loader.quarantine.read(), "verdict") == ["bad_flag", "unknown_imb"]

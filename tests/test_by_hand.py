"""Boundary tests for quality checks and reports, with hand-computed expected results."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from pigeonhole.plans.mail import DEFAULT_AS_OF
from pigeonhole.quality.migration import (
    reconcile_counts,
    validate_migration,
    verify_documents,
)
from pigeonhole.reports.deadlines import (
    delivery_sla_report,
    overdue_pieces,
    print_sla_report,
)
from pigeonhole.reports.sites import site_quiet_gaps
from tests.sample_data import START, document, hours, piece, scan, write_tables
from tests.support import values

SECOND = timedelta(seconds=1)
FIRST_LIVE_DATE = datetime(2025, 2, 1)


@pytest.fixture
def rows_of(spark, tmp_path):
    return lambda query, **tables: values(
        query(spark, write_tables(tmp_path, **tables))
    )


def test_validation_counts_raw_final_status_by_arrival_order(rows_of):
    pieces = [
        piece(1, "a", FIRST_LIVE_DATE),
        piece(2, "b"),
        piece(3, "c"),
        piece(4, "d"),
    ]
    expired = piece(5, "e", FIRST_LIVE_DATE - SECOND)
    scans = [
        scan(1, "a", hours(9)),
        scan(2, "a", hours(1), delivery_status="DELIVERED"),
        scan(3, "b", delivery_status="delivered"),
        scan(4, "c ", delivery_status="DELIVERED"),
    ]
    documents = [
        document(pieces[0], [scans[1], scans[0] | {"delivery_status": None}]),
        document(pieces[1], []) | {"statement_gen_date": None},
        document(expired, scans),
    ]
    tables = {
        "mailpieces": [*pieces, expired],
        "delivery_scans": scans,
        "stored_documents": documents,
    }
    assert rows_of(validate_migration, **tables) == [
        ("DELIVERED", 1, 0, -1, 0.25, 0.0),
        ("NO_SCANS", 2, 1, -1, 0.5, 0.5),
        ("NO_STATUS", 0, 1, 1, 0.0, 0.5),
        ("delivered", 1, 0, -1, 0.25, 0.0),
    ]


def test_reconciliation_uses_stored_date_when_document_exists(rows_of):
    expired_date = FIRST_LIVE_DATE - SECOND
    statement_dates = {
        "live": FIRST_LIVE_DATE,
        "undated": expired_date,
        "aged": START,
        "missing": FIRST_LIVE_DATE,
        "gone": expired_date,
    }
    documents = [
        document(piece(0, "live", FIRST_LIVE_DATE), None),
        document(piece(0, "undated"), None) | {"statement_gen_date": None},
        document(piece(0, "aged", expired_date), None),
        document(piece(0, "left over", expired_date), None),
        document(piece(0, "missing "), None),
    ]
    pieces = [piece(n, imb, ts) for n, (imb, ts) in enumerate(statement_dates.items())]
    counts = dict(
        rows_of(reconcile_counts, mailpieces=pieces, stored_documents=documents)
    )
    assert counts == {
        "matched": 2,
        "missing": 1,
        "expired": 1,
        "extra": 1,
        "unswept": 2,
    }


def test_verification_distinguishes_modified_duplicate_and_out_of_order_scans(rows_of):
    pieces = {imb: piece(n, imb, hours(23)) for n, imb in enumerate("abcde")}
    scans = {
        imb: [scan(2 * n, imb), scan(2 * n + 1, imb)] for n, imb in enumerate("abc")
    }
    documents = [
        document(pieces["a"], scans["a"][::-1]),
        document(pieces["b"], scans["b"][::-1] + scans["b"]),
        document(pieces["c"], [scans["c"][0], scans["c"][1] | {"is_returned": True}]),
        document(pieces["d"], []),
        document(pieces["e"] | {"name": "ADA QUILL"}, None) | {"address": None},
        document(piece(9, "unmatched"), scans["a"]),
    ]
    source_tables = {
        "mailpieces": [*pieces.values()],
        "delivery_scans": sum(scans.values(), []),
    }
    assert rows_of(verify_documents, stored_documents=documents, **source_tables) == [
        ("a", [], 0, 0, True),
        ("b", [], 0, 2, False),
        ("c", [], 1, 1, False),
        ("e", ["address_line_1", "city", "name", "state", "zip_code"], 0, 0, False),
    ]


def test_delivery_sla_assigns_first_matching_category(rows_of):
    pieces = [piece(n, imb, state=" qa") for n, imb in enumerate("abcd")]
    pieces.append(piece(9, "e", hours(48), delivery_sla_date=DEFAULT_AS_OF))
    scans = [
        scan(1, "a", hours(168), delivery_status=" forward_delivered"),
        scan(2, "b", hours(169.5), delivery_status="DELIVERED", is_returned=True),
        scan(3, "b", hours(200), delivery_status="DELIVERED"),
        scan(
            4, "c", DEFAULT_AS_OF, delivery_status="RETURN_DELIVERED", is_returned=True
        ),
        scan(5, "d", START - SECOND, delivery_status="DELIVERED"),
        scan(6, "d", DEFAULT_AS_OF + SECOND, delivery_status="DELIVERED"),
    ]
    assert rows_of(delivery_sla_report, mailpieces=pieces, delivery_scans=scans) == [
        ("state", "QA", "ALL", 5, 1, 1, 1, 1, 1, 1.5),
        ("state_week", "QA", "2025-02-24", 4, 1, 1, 1, 1, 0, 1.5),
        ("state_week", "QA", "2025-03-03", 1, 0, 0, 0, 0, 1, None),
        ("total", "ALL", "ALL", 5, 1, 1, 1, 1, 1, 1.5),
    ]


def test_print_sla_rate_excludes_pending_pieces(rows_of):
    pieces = [piece(n, f"00310904417{n}") for n in range(4)]
    pieces.append(piece(9, "0031077", print_sla_date=DEFAULT_AS_OF))
    scan_times = [START, hours(48), hours(48) + SECOND, START - SECOND]
    scans = [scan(n, pieces[n]["imb"], ts) for n, ts in enumerate(scan_times)]
    assert rows_of(print_sla_report, mailpieces=pieces, delivery_scans=scans) == [
        (date(2025, 3, 1), "77", 1, 0, 0, 0, 1, None),
        (date(2025, 3, 1), "904417", 4, 2, 1, 1, 0, 0.5),
    ]


def test_overdue_pieces_report_latest_scan(rows_of):
    deadlines = [DEFAULT_AS_OF - SECOND * seconds for seconds in (7_199, 1, 0, 1)]
    pieces = [
        piece(n, imb, delivery_sla_date=deadlines[n]) for n, imb in enumerate("abcd")
    ]
    scans = [
        scan(1, "a", hours(5)),
        scan(2, "a", hours(5), scan_zipcode="00001", delivery_status=" held"),
        scan(3, "a", hours(4)),
        scan(4, "d", hours(4), delivery_status="return_delivered"),
    ]
    assert rows_of(overdue_pieces, mailpieces=pieces, delivery_scans=scans) == [
        (0, "a", 1, 1, hours(5), "00001", "HELD"),
        (1, "b", 1, 0, None, None, None),
    ]


def test_gaps_are_ranked_by_exact_duration(rows_of):
    scan_times = [START + SECOND * seconds for seconds in (0, 10.1, 21)]
    scans = [scan(n, "a", ts) for n, ts in enumerate(scan_times)]
    assert rows_of(site_quiet_gaps, delivery_scans=scans) == [
        ("47310", 1, scan_times[1], scan_times[2], 10),
        ("47310", 2, scan_times[0], scan_times[1], 10),
    ]

"""Test batch migrations on a small mailing whose expected results can be computed by hand."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pigeonhole.jobs import migrate, repair
from pigeonhole.jobs.extract import open_table_log
from pigeonhole.operators.documents import (
    build_documents_from_tables,
    prefilter_children,
)
from pigeonhole.plans.mail import (
    DEFAULT_AS_OF,
    DETOURS,
    DOCUMENT_SCHEMA,
    MAIL_DOCUMENT,
    PAGE_SCHEMA,
    RETENTION,
    TABLES,
)
from pigeonhole.plans.orders import ORDER_DOCUMENT
from pigeonhole.plans.spec import DocumentSpec
from pigeonhole.quality.checksums import compute_daily_checksums
from pigeonhole.quality.migration import find_document_mismatches, validate
from pigeonhole.sinks.tables import KeyedTable
from pigeonhole.sources.datasets import open_source, read_pieces, read_scans
from tests.sample_data import document, hours, piece, scan, write_tables
from tests.support import assert_same_rows, make_df, values

# Number of mailpieces per final delivery status.
FINAL_STATUS_COUNTS = {
    "DELIVERED": 50,
    "IN_TRANSIT": 10,
    "RETURN_DELIVERED": 15,
    "RETURN_IN_TRANSIT": 10,
    "FORWARD_DELIVERED": 10,
    "FORWARD_IN_TRANSIT": 5,
}


def journey(parent: dict, ending: str) -> list[dict]:
    """Build six scans four hours apart. Any return or forward starts at the fourth scan."""
    statuses = [
        *["IN_TRANSIT"] * 3,
        *[ending.replace("DELIVERED", "IN_TRANSIT")] * 2,
        ending,
    ]
    scan_times = [
        parent["statement_gen_date"] + timedelta(hours=4 * n) for n in range(1, 7)
    ]
    scans = []
    for row_id, (scan_time, status) in enumerate(
        zip(scan_times, statuses), parent["mailpiece_id"] * 6
    ):
        scans.append(scan(row_id, parent["imb"], scan_time, delivery_status=status))
        for detour in (d for d in DETOURS if status.startswith(d.kind)):
            scans[-1] |= {detour.flag: True, detour.start_date: scan_times[3]}
    return scans


# One mailpiece per day for the last 100 days.
PIECES = [
    piece(n, f"{n:031d}", DEFAULT_AS_OF - timedelta(days=n)) for n in range(1, 101)
]
JOURNEYS = list(map(journey, PIECES, Counter(FINAL_STATUS_COUNTS).elements()))
DOCUMENTS = list(map(document, PIECES, JOURNEYS))


@pytest.fixture(scope="module")
def mailing(spark, tmp_path_factory):
    scans = [row for journey_scans in JOURNEYS for row in journey_scans][::-1]
    tmp_dir = tmp_path_factory.mktemp("mailing")
    data_dir = write_tables(tmp_dir, mailpieces=PIECES, delivery_scans=scans)
    return read_pieces(spark, data_dir), read_scans(spark, data_dir)


@pytest.fixture
def live(spark):
    return RETENTION.keeps(DEFAULT_AS_OF)


@pytest.fixture
def target(spark, tmp_path):
    return KeyedTable(spark, tmp_path / "documents", DOCUMENT_SCHEMA, ["imb"])


def test_backfill_stores_last_90_days_and_is_idempotent(spark, mailing, target, live):
    for _ in range(2):
        migrate.upsert_documents(
            build_documents_from_tables(*mailing, MAIL_DOCUMENT), target, live
        )
        assert_same_rows(target.read(), make_df(spark, DOCUMENT_SCHEMA, DOCUMENTS[:89]))
    result = validate(*mailing, target, DEFAULT_AS_OF)
    assert result.counts_agree()
    assert result.totals == {"mailpieces": 100, "delivery_scans": 600, "documents": 89}
    assert find_document_mismatches(target.read(), *mailing).isEmpty()


def test_backfill_prefilters_expired_scans_and_still_deletes_their_documents(
    spark, mailing, target, live, tiny_slices
):
    target.load(make_df(spark, DOCUMENT_SCHEMA, DOCUMENTS))
    scans_df = prefilter_children(*mailing, MAIL_DOCUMENT, live)
    assert scans_df.count() == 89 * 6
    migrate.upsert_documents(
        build_documents_from_tables(mailing[0], scans_df, MAIL_DOCUMENT), target, live
    )
    assert_same_rows(target.read(), make_df(spark, DOCUMENT_SCHEMA, DOCUMENTS[:89]))


def test_documents_contain_all_scans(mailing):
    scans_df = build_documents_from_tables(*mailing, MAIL_DOCUMENT).select(
        F.inline("scans")
    )
    assert dict(values(scans_df.groupBy("delivery_status").count())) == {
        "IN_TRANSIT": 430,
        "DELIVERED": 50,
        "RETURN_IN_TRANSIT": 60,
        "RETURN_DELIVERED": 15,
        "FORWARD_IN_TRANSIT": 35,
        "FORWARD_DELIVERED": 10,
    }


def test_pages_cover_full_scan_history_in_order(mailing):
    pages_df = build_documents_from_tables(*mailing, MAIL_DOCUMENT, page_size=4).where(
        "mailpiece_id = 1"
    )
    assert values(pages_df, "page", "scans.delivery_scan_id") == [
        (0, [6, 7, 8, 9]),
        (1, [10, 11]),
    ]


def test_paginated_backfill_removes_stale_pages(spark, mailing, tmp_path, live):
    pieces_df, scans_df = mailing
    target = KeyedTable(spark, tmp_path / "pages", PAGE_SCHEMA, ["imb", "page"])

    def backfill_and_read_pages(scans_df, page_size: int) -> list:
        migrate.upsert_documents(
            build_documents_from_tables(pieces_df, scans_df, MAIL_DOCUMENT, page_size),
            target,
            live,
        )
        return values(target.read().where("mailpiece_id = 1"), "scans.delivery_scan_id")

    assert backfill_and_read_pages(scans_df, 2) == [[6, 7], [8, 9], [10, 11]]
    assert backfill_and_read_pages(
        scans_df.where("delivery_scan_id NOT IN (7, 8)"), 2
    ) == [[6, 9], [10, 11]]
    assert backfill_and_read_pages(scans_df, 9) == [[6, 7, 8, 9, 10, 11]]


def test_checksums_detect_corrupted_days_and_resync_repairs_them(
    spark, mailing, target, live, despite_crashes
):
    def find_mismatched_days() -> list:
        return values(
            compute_daily_checksums(*mailing, target.read(), live).where("NOT agree"),
            "day",
        )

    shifted_address = {
        "address_line_1": None,
        "address_line_2": PIECES[0]["address_line_1"],
    }
    corrupted_documents = [
        document(PIECES[1] | shifted_address, JOURNEYS[1]),
        document(PIECES[2], JOURNEYS[2][::-1]),
        document(PIECES[3], JOURNEYS[3] + JOURNEYS[3][-1:] * 2),
        document(PIECES[4], [*JOURNEYS[4][:5], JOURNEYS[4][5] | {"is_returned": True}]),
        document(PIECES[5] | {"imb": "deleted since"}, JOURNEYS[5]),
    ]
    target.upsert(make_df(spark, DOCUMENT_SCHEMA, corrupted_documents + DOCUMENTS[6:]))
    assert find_mismatched_days() == sorted(
        row["statement_gen_date"] for row in DOCUMENTS[:6]
    )

    *earlier_days, yesterday = find_mismatched_days()
    days_df = make_df(spark, "day date", [(earlier_days[0],), (yesterday,)])
    changes_df = repair.resync_days(*mailing, target, days_df)
    assert values(changes_df, "action") == ["delete", "insert", "insert"]
    assert find_mismatched_days() == earlier_days[1:]

    expected_df = build_documents_from_tables(*mailing, MAIL_DOCUMENT).where(live)
    assert despite_crashes(lambda: repair.resync(expected_df, target)).isEmpty()
    assert_same_rows(target.read(), expected_df)
    assert find_mismatched_days() == []


def test_earlier_or_interrupted_retention_cleanup_does_not_affect_later_runs(
    spark, target, despite_crashes
):
    target.upsert(make_df(spark, DOCUMENT_SCHEMA, DOCUMENTS))
    repair.delete_expired_documents(
        target, RETENTION, DEFAULT_AS_OF - timedelta(days=5)
    )
    assert target.read().count() == 94
    despite_crashes(
        lambda: repair.delete_expired_documents(target, RETENTION, DEFAULT_AS_OF)
    )
    assert (target.read().count(), target.last_write()) == (89, 3)
    repair.delete_expired_documents(
        target, RETENTION, DEFAULT_AS_OF + timedelta(days=90)
    )
    assert target.read().isEmpty()


def test_validation_reports_field_with_type_mismatch(spark, mailing, tmp_path):
    documents_df = make_df(spark, DOCUMENT_SCHEMA, DOCUMENTS)
    address_with_int_zip = F.col("address").withField("zip_code", F.lit(1234))
    documents_df.withColumn("address", address_with_int_zip).write.parquet(
        str(tmp_path / "base")
    )
    target = KeyedTable(
        spark, tmp_path / "copy", DOCUMENT_SCHEMA, ["imb"], tmp_path / "base"
    )
    with pytest.raises(TypeError, match="address.zip_code: expected string, found int"):
        validate(*mailing, target, DEFAULT_AS_OF)


def test_catch_up_recovers_from_crash_at_any_stage(
    spark, tmp_path, target, live, despite_crashes
):
    data_dir = tmp_path / "data"

    def catch_up():
        feeds = [
            (
                open_source(spark, data_dir, table),
                open_table_log(spark, tmp_path / "logs", table),
            )
            for table in TABLES.values()
        ]
        return migrate.catch_up(*feeds, target, MAIL_DOCUMENT, live)

    write_tables(
        data_dir,
        mailpieces=[piece(1, "a"), piece(2, "b")],
        delivery_scans=[scan(1, "a")],
    )
    despite_crashes(catch_up)
    write_tables(
        data_dir, delivery_scans=[scan(2, "a", hours(-5)), scan(3, "no piece")]
    )
    assert values(catch_up(), "imb") == ["a"]
    assert catch_up().isEmpty()
    assert values(target.read(), "imb", "scans.delivery_scan_id") == [
        ("a", [1, 2]),
        ("b", None),
    ]


def test_document_spec_loads_from_toml():
    toml_text = (Path(__file__).parents[1] / "examples" / "orders.toml").read_text()
    assert DocumentSpec.from_toml(toml_text) == ORDER_DOCUMENT
    with pytest.raises(ValueError, match="o_shipdate"):
        DocumentSpec.from_toml(
            toml_text.replace('dates = ["o_orderdate"]', 'dates = ["o_shipdate"]')
        )

"""Test that snapshots, polls, pulls and recovery emit each row once across batches and crashes."""

from __future__ import annotations

import json
from dataclasses import replace
from datetime import timedelta

import pytest

from pigeonhole.jobs import extract
from pigeonhole.jobs.recover import redrive, redrive_scan_log, backfill_missed_rows
from pigeonhole.operators.convert import wire_schema
from pigeonhole.plans.mail import MAILPIECES, SCANS
from pigeonhole.sinks.tables import AppendTable
from pigeonhole.sinks.writes import ConcurrentWriteError
from pigeonhole.sources.relational import IdRange, SourceTable
from tests.sample_data import (
    START,
    hours,
    millis,
    piece,
    record,
    scan,
    to_wire_row,
    write_tables,
)
from tests.support import (
    assert_same_rows,
    make_df,
    get_physical_plan,
    get_shared_data_dir,
    run_sql,
    values,
)


@pytest.fixture
def scan_table(spark, tmp_path):
    """Provide a function that inserts rows into the scan source table and returns the table."""

    def insert(*rows: dict) -> SourceTable:
        data_dir = write_tables(tmp_path / "data", delivery_scans=list(rows))
        return SourceTable(spark, SCANS, f"{data_dir}/delivery_scans.parquet")

    return insert


@pytest.fixture
def scan_log(spark, tmp_path):
    """Provide a function that reopens the scan log, as on restart, with optional `seed_records`."""

    def reopen(*seed_records: dict):
        base = (
            seed_records
            and write_tables(tmp_path / "data", scan_log=seed_records)
            + "/scan_log.parquet"
        )
        return extract.open_table_log(
            spark, tmp_path / "logs", SCANS, base=base or None
        )

    return reopen


def logged_ids(log) -> list[int]:
    return [
        row_id for _, row_id in values(log.usable(), "log_offset", "delivery_scan_id")
    ]


@pytest.mark.parametrize(
    ("query", "table", "source", "log"),
    [
        (
            extract.poll_mailpieces_to_log,
            MAILPIECES,
            "${snapshot_mailpieces}",
            "${logged_pieces}",
        ),
        (extract.poll_scans_to_log, SCANS, "${snapshot_scans}", "${logged_scans}"),
    ],
)
def test_poll_appends_rows_above_cursor(spark, awkward_dir, query, table, source, log):
    for data_dir in (awkward_dir, get_shared_data_dir("sf0.01")):
        high_water_marks_sql = (
            f"SELECT max({table.id_column}), max(log_offset) FROM {log}"
        )
        cursor, last_offset = (
            run_sql(data_dir, high_water_marks_sql).to_pylist()[0].values()
        )
        new_rows = run_sql(
            data_dir, f"FROM {source} WHERE {table.id_column} > {cursor} ORDER BY 1"
        )
        ids, offsets, payloads = zip(*values(query(spark, data_dir)))
        assert list(map(json.loads, payloads)) == new_rows.to_pylist()
        assert list(ids) == new_rows[table.id_column].to_pylist()
        assert list(offsets) == sorted(set(offsets)) and offsets[0] > last_offset


def test_payload_is_compact_json_with_minimal_escaping(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, mailpieces=[piece(7, "007", name='é/"\\\t\x1f\x7f😀')]
    )
    assert extract.poll_mailpieces_to_log(spark, data_dir).first().payload == (
        '{"mailpiece_id":7,"cust_id":1,"name":"é/\\"\\\\\\t\\u001F\x7f😀",'
        '"address_line_1":"7 Wren Lane","address_line_2":null,"city":"Elmford","state":"QA",'
        '"zip_code":"01234","imb":"007","statement_gen_date":1740787200000,'
        '"print_sla_date":1740960000000,"delivery_sla_date":1741392000000}'
    )


def test_poll_resumes_and_ignores_rows_below_cursor(
    scan_table, scan_log, despite_crashes
):
    extract.poll(scan_table(scan(5, "a"), scan(2, "a")), scan_log())
    source = scan_table(scan(9, "a"), scan(3, "committed late"))
    despite_crashes(lambda: extract.poll(source, scan_log()))
    assert extract.poll(source, scan_log()).isEmpty()
    assert logged_ids(scan_log()) == [2, 5, 9]
    assert scan_log().last_write() == 2
    assert scan_log().path.endswith("/source-delivery_scans")


# The malformed payloads are synthetic test data.
@pytest.mark.parametrize(
    ("early", "newest", "cursor"),
    [
        ('{"delivery_scan_id":3,"imb":"a"}', '{"delivery_scan_id":5}', 5),
        ('{"delivery_scan_id":9,"imb":"a"}', '{"delivery_scan_id":5}', 9),
        ('{"delivery_scan_id":9,"imb":"cut off', '{"delivery_scan_id":5}', 5),
        ('{"delivery_scan_id" : 9}', '{"delivery_scan_id":5}', 9),
        (
            '{"x":{"delivery_scan_id":1},"\\u0064elivery_scan_id":9}',
            '{"delivery_scan_id":5}',
            9,
        ),
        (
            '{"delivery_scan_id":9,"x":{"delivery_scan_id":1}}',
            '{"delivery_scan_id":5}',
            9,
        ),
        ('{"delivery_scan_id":3}', '{"delivery_scan_id":"5"}', 3),
        (None, None, None),
    ],
)
def test_missing_cursor_is_recovered_from_any_log_offset(
    scan_log, tiny_slices, early, newest, cursor
):
    log = scan_log(record(0, early), record(10**6, newest))
    assert extract.get_current_cursor(log, SCANS.id_column) == cursor


def test_concurrent_poller_fails_instead_of_duplicating_rows(scan_table, scan_log):
    source = scan_table(scan(1, "a"))
    first_log = scan_log()
    second_log = scan_log()
    extract.poll(source, first_log)
    with pytest.raises(ConcurrentWriteError):
        extract.poll(source, second_log)
    assert logged_ids(scan_log()) == [1]


def test_large_poll_writes_in_batches_and_skips_id_gaps(
    scan_table, scan_log, despite_crashes
):
    ids = [1, 2, 3, 4, 10**12, 10**12 + 2, 10**15]
    source = replace(
        scan_table(*(scan(row_id, "a") for row_id in ids)), ids_per_write=3
    )
    assert despite_crashes(lambda: extract.poll(source, scan_log())).count() == 4
    assert (logged_ids(scan_log()), scan_log().last_write()) == (ids, 4)


def test_offsets_increase_when_ids_span_full_64_bit_range(scan_table, scan_log):
    ids = [-(2**63), 0, 2**63 - 1]
    extract.poll(scan_table(*(scan(row_id, "a") for row_id in ids)), scan_log())
    assert logged_ids(scan_log()) == ids


def test_polling_continues_until_stop_is_requested(scan_table, scan_log):
    pending_rows = [scan(3, "a"), scan(2, "a")]

    def insert_or_stop() -> bool:
        return not (pending_rows and scan_table(pending_rows.pop()))

    extract.poll_sources(
        [(scan_table(scan(1, "a")), scan_log())], timedelta(0), insert_or_stop
    )
    assert logged_ids(scan_log()) == [1, 2, 3]


@pytest.mark.parametrize("kind", ["parquet", "orc", "json", "csv"])
def test_snapshot_reads_each_file_format_and_saves_cursor(spark, tmp_path, kind):
    rows = [scan(1, "007", hours(194.5), is_returned=True), scan(2**40, "a,b")]
    make_df(spark, SCANS.schema, rows).write.save(str(tmp_path / "source"), kind)
    source = SourceTable(spark, SCANS, str(tmp_path / "source"), kind)
    landing = AppendTable(spark, tmp_path / "landing", wire_schema(SCANS.schema))
    assert (
        extract.snapshot(source, landing) == extract.snapshot(source, landing) == 2**40
    )
    assert values(landing.read()) == [tuple(to_wire_row(row).values()) for row in rows]


def test_jdbc_read_is_partitioned_with_cursor_pushdown(spark, tmp_path, scan_log):
    # Use the embedded in-memory Derby database bundled with Spark, which needs no server or port.
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "engine.log")
    )
    url = "jdbc:derby:memory:mail;create=true"
    source = SourceTable(spark, SCANS, url, "jdbc", connections=3)

    def insert(*ids: int):
        df = make_df(
            spark,
            SCANS.schema,
            [scan(row_id, "007", is_returned=True) for row_id in ids],
        )
        df.toDF(*map(str.upper, df.columns)).write.jdbc(url, SCANS.name, "append")
        return df

    initial_df = insert(1, 2, 50, 2**40)
    assert_same_rows(source.read(), initial_df)
    extract.poll(source, scan_log())
    insert(2**40 + 1)
    extract.poll(source, scan_log())
    assert logged_ids(scan_log()) == [1, 2, 50, 2**40, 2**40 + 1]
    plan = get_physical_plan(source.read_range(IdRange(2, 50)))
    assert (
        "numPartitions=3" in plan and "GreaterThanOrEqual(DELIVERY_SCAN_ID,2)" in plan
    )


def test_timestamp_extracts_with_increasing_bounds_return_each_row_once(
    spark, tmp_path, scan_table
):
    def extract_ids(source: SourceTable, upper_bound_hours: float) -> list[int]:
        landing = AppendTable(spark, tmp_path / "landing", SCANS.schema)
        start_cursor = extract.TimeCursor(millis(START) * 1_000, 5)
        extracted_df = extract.extract_by_timestamp(
            source, landing, "scan_datetime", hours(upper_bound_hours), start_cursor
        )
        return values(extracted_df, "delivery_scan_id")

    hours_by_id = {5: 0, 6: 0, 99: -1, 2: 1, 3: 2}
    source = scan_table(
        *(scan(row_id, "a", hours(hour)) for row_id, hour in hours_by_id.items())
    )
    assert (extract_ids(source, 2), extract_ids(source, 2)) == ([2, 6], [])
    assert extract_ids(
        scan_table(scan(1, "a", hours(1)), scan(4, "a", hours(1))), 3
    ) == [3, 4]


def test_missed_rows_are_backfilled_once_without_moving_cursor(scan_table, scan_log):
    source = scan_table(*(scan(row_id, "a") for row_id in (1, 2, 3, 4)))
    log = scan_log(record(0, scan(1, "a")), record(1, scan(3, "a")))
    assert values(backfill_missed_rows(source, log), "delivery_scan_id") == [2]
    assert backfill_missed_rows(source, log).isEmpty()
    extract.poll(source, log)
    assert logged_ids(log) == [1, 3, 2, 4]


def test_redrive_repairs_only_unambiguous_records(scan_log):
    # Synthetic payloads, intentionally malformed.
    payloads = [
        scan(1, "a") | {"scan_datetime": "2025-03-01T00:00:00.000Z"},
        scan(2, "a") | {"delivery_scan_id": "2", "is_returned": "false"},
        {name.upper(): value for name, value in scan(3, "a").items()},
        {name.upper(): value for name, value in scan(3, "a").items()},
        scan(4, "a") | {"scan_datetime": "2025-03-01T00:00:00+02:00"},
        scan(5, "a") | {"return_start_date": "yesterday"},
        scan(6, None),
        scan(7, "a") | {"is_returned": "0"},
        scan(7, "a"),
        scan(8, "a") | {"is_returned": "0"},
    ]
    log = scan_log(
        *(record(offset, payload) for offset, payload in enumerate(payloads))
    )
    assert values(redrive(log, SCANS)) == [
        tuple(to_wire_row(scan(n, "a")).values()) for n in (1, 2, 3)
    ]
    assert redrive(log, SCANS).isEmpty()


def test_repaired_scans_match_source_timestamp_and_barcode(spark):
    data_dir = get_shared_data_dir("sf0.01")
    columns = ("delivery_scan_id", "imb", "scan_datetime")
    missed_rows = (
        run_sql(data_dir, "FROM ${resend_missed_scans}").select(columns).to_pylist()
    )
    source_rows_by_id = {
        row["delivery_scan_id"]: tuple(row.values()) for row in missed_rows
    }
    repaired_rows = values(redrive_scan_log(spark, data_dir), *columns)
    matched_rows = [row for row in repaired_rows if row[0] in source_rows_by_id]
    assert matched_rows and all(
        row == source_rows_by_id[row[0]] for row in matched_rows
    )

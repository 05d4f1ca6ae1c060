"""Streaming results match batch results regardless of batching, file order and failures."""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from pigeonhole.catalog import discover_queries
from pigeonhole.functions.times import epoch_millis
from pigeonhole.jobs.extract import poll_all, open_table_log
from pigeonhole.operators.convert import set_field
from pigeonhole.plans.mail import DOCUMENT_SCHEMA, MAILPIECES, PAYLOAD_SCHEMAS, TABLES
from pigeonhole.plans.types import LONG, TEXT, struct
from pigeonhole.sinks.tables import read_rows
from pigeonhole.sources.datasets import (
    open_changelog,
    open_log,
    open_source,
    open_source_logs,
)
from pigeonhole.sources.logs import TopicLog
from pigeonhole.streaming import histories, migration, pieces, sinks, sites
from pigeonhole.streaming.run import StreamRun
from pigeonhole.streaming.throughput import stream_log_throughput
from tests.sample_data import (
    START,
    make_edge_case_tables,
    hours,
    millis,
    piece,
    record,
    scan,
    write_tables,
)
from tests.support import assert_same_rows, run_sql_definition, make_df, values

RESUMABLE_QUERIES = [
    "migrate_continuous",
    "stream_compact_mailpieces",
    "stream_rollup_scans",
    "stream_denormalize",
    "sink_upsert_documents",
    "sink_mirror_mailpieces",
    "sink_mirror_scans",
    "stream_dedup_scans",
    "stream_site_hourly",
    "stream_site_sessions",
    "stream_outcome_counts",
    "stream_return_notices",
    "stream_first_scan_confirmations",
    "stream_overdue_alerts",
    "stream_log_throughput",
    "stream_migrate_bounded_state",
]

# Extreme epoch-millisecond values: long before year 1, and from a producer sending microseconds.
FAR_PAST_MILLIS = -72_000_000_000_000
START_MICROS = millis(START) * 1_000


@pytest.fixture
def resume(spark, tmp_path):
    """Return a function that appends log records and resumes a query from its checkpoint."""

    def append_and_run(query, **logs):
        return query(
            spark, write_tables(tmp_path / "data", **logs), state_dir=tmp_path / "state"
        )

    return append_and_run


@pytest.mark.parametrize("name", RESUMABLE_QUERIES)
def test_out_of_order_batches_with_crashes_match_sql_definition(
    request, resume, despite_crashes, awkward_dir, name
):
    query = discover_queries()[name]
    tables = make_edge_case_tables()
    first, second, third = (
        {log: tables[log][n::3] for log in PAYLOAD_SCHEMAS} for n in range(3)
    )
    resume(query, **tables | first)
    pending_batches = iter([second])
    despite_crashes(lambda: resume(query, **next(pending_batches, {})))
    # Run the last batch through the large-table code path, with hot keys and no broadcasts.
    request.getfixturevalue("tiny_slices")
    assert_same_rows(resume(query, **third), run_sql_definition(awkward_dir, name))


def test_publishes_only_changed_documents_and_quarantines_once(
    spark, tmp_path, despite_crashes
):
    changelog = open_changelog(spark, tmp_path / "changelog")

    def publish():
        logs = open_source_logs(spark, tmp_path / "data")
        with StreamRun(spark, tmp_path / "state") as run:
            migration.start_publishing(run, *logs, changelog)
        return run.quarantined(logs[1])

    write_tables(
        tmp_path / "data",
        mailpiece_log=[record(0, piece(1, "quiet"))],
        scan_log=[
            record(0, scan(1, "early")),
            record(1, scan(2, None)),
            record(2, None),
        ],
    )
    publish()
    write_tables(
        tmp_path / "data",
        mailpiece_log=[record(1, piece(2, "early"))],
        scan_log=[
            record(3, scan(3, "early", hours(-9_000))),
            record(4, scan(1, "early")),
        ],
    )
    quarantine_df = despite_crashes(publish)
    versions = values(changelog.usable(), "log_offset", "imb", "scans.delivery_scan_id")
    assert [version[1:] for version in versions] == [
        ("quiet", None),
        ("early", [1, 3, 1]),
    ]
    assert values(quarantine_df, "log_offset", "reason") == [
        (1, "null_key"),
        (2, "no_payload"),
    ]


def test_backlog_is_processed_in_multiple_batches(spark, tmp_path):
    for offset, changes in enumerate(
        [{"address_line_2": "Apt 1"}, {"name": "Bo"}, {"name": None}]
    ):
        write_tables(tmp_path, mailpiece_log=[record(offset, piece(1, "a", **changes))])
    with StreamRun(spark, max_files_per_batch=1) as run:
        table = migration.start_compaction(
            run, open_log(spark, tmp_path, "mailpiece_log")
        )
    assert table.last_write() == 3
    assert values(table.read(), "name", "address_line_2") == [("Bo", "Apt 1")]


def test_continuous_run_polls_upserts_and_expires_while_logs_are_idle(spark, tmp_path):
    data_dir = write_tables(tmp_path, mailpieces=[piece(1, "a")])
    now = [START]
    snapshots = []
    deadline = datetime.now() + timedelta(minutes=2)

    def advance_scenario() -> None:
        scan_ids = values(target.read(), "scans.delivery_scan_id")
        if scan_ids not in snapshots[-1:]:
            snapshots.append(scan_ids)
            if scan_ids == [None]:
                write_tables(tmp_path, delivery_scans=[scan(7, "a")])
            elif scan_ids == [[7]]:
                now[0] += timedelta(days=90)
        if len(snapshots) == 4 or datetime.now() > deadline:
            run.finish()

    with StreamRun(spark, interval=timedelta(milliseconds=100)) as run:
        sources = [open_source(spark, data_dir, table) for table in TABLES.values()]
        logs = [
            open_table_log(spark, tmp_path / "logs", table) for table in TABLES.values()
        ]
        target = run.table("documents", DOCUMENT_SCHEMA, ["imb"])
        changelog = open_changelog(spark, tmp_path / "changelog")
        run.between_batches(advance_scenario)
        run.alongside(lambda: poll_all(zip(sources, logs)), wait=True)
        migration.start_migration(run, *logs, changelog, target, lambda: now[0])
    assert snapshots == [[], [None], [[7]], []]
    assert not spark.streams.active


def test_query_failure_stops_run_and_other_queries(spark, awkward_dir):
    def fail(*_) -> None:
        raise LookupError("no way on")

    with pytest.raises(StreamingQueryException, match="no way on"):
        with StreamRun(spark, interval=timedelta(milliseconds=100)) as run:
            records = run.screened(open_log(spark, awkward_dir, "scan_log"), ["imb"])
            run.each_batch("failing", records, fail)
    assert not spark.streams.active


def test_sink_applies_transforms_in_order_and_upserts_by_target_key(spark, tmp_path):
    rows = [
        piece(1, "a", name="x"),
        piece(2, "b", name="y"),
        piece(3, "c", cust_id=None),
    ]
    data_dir = write_tables(
        tmp_path, mailpiece_log=[record(*pair) for pair in enumerate(rows)]
    )
    transforms = [
        lambda df: df.withColumn("name", F.concat("name", F.lit("z"))),
        lambda df: df.withColumn("name", F.upper("name")),
    ]
    log = open_log(spark, data_dir, "mailpiece_log")
    with StreamRun(spark) as run:
        target = run.table(
            "names", struct(cust_id=LONG, city=TEXT, name=TEXT), ["cust_id", "city"]
        )
        sinks.start_upsert(run, log, target, transforms)
    assert values(target.read()) == [(1, "Elmford", "YZ")]
    assert values(run.quarantined(log), "log_offset") == [2]


def test_topic_log_reads_kafka_connector_schema(spark, tmp_path):
    messages = [
        (7, json.dumps({"imb": "a", "name": "Bo"}).encode()),
        (5, b'{"imb":"a","name":""}'),
    ]
    topic = make_df(spark, "offset bigint, value binary", messages)
    topic.withColumn("timestamp", F.timestamp_seconds("offset")).write.parquet(
        f"{tmp_path}/topic"
    )
    options = {"path": f"{tmp_path}/topic"}
    log = TopicLog(
        spark, "pieces", PAYLOAD_SCHEMAS["mailpiece_log"], options, format="parquet"
    )
    spark.conf.set("spark.sql.streaming.schemaInference", "true")
    with StreamRun(spark) as run:
        table = run.keep_table("records", run.usable(log, "imb"), ["log_offset"])
    spark.conf.unset("spark.sql.streaming.schemaInference")
    assert values(table.read(), "log_offset", "appended_at", "name") == [
        (5, datetime(1970, 1, 1, second=5), ""),
        (7, datetime(1970, 1, 1, second=7), "Bo"),
    ]


def test_watch_stops_continuous_run_after_first_matches(spark, tmp_path):
    versions = [record(offset, {"imb": imb}) for offset, imb in enumerate("babaa")]
    log = open_log(
        spark, write_tables(tmp_path, document_log=versions[::-1]), "document_log"
    )
    with StreamRun(spark, interval=timedelta(milliseconds=100)) as run:
        matches = sinks.watch(run, log, "imb", "a", 2)
    assert values(matches.read(), "log_offset") == [1, 3]


def test_late_scan_merges_two_sessions(resume):
    def make_scans(*scan_hours: float) -> list[dict]:
        return [
            record(int(hour * 10), scan(1, "a", hours(hour))) for hour in scan_hours
        ]

    assert resume(sites.stream_site_sessions, scan_log=make_scans(0, 1, 5)).count() == 3
    assert values(resume(sites.stream_site_sessions, scan_log=make_scans(0.5))) == [
        ("47310", hours(0), hours(1), 3),
        ("47310", hours(5), hours(5), 1),
    ]


def test_overdue_alerts_fire_on_elapsed_time_and_are_retracted_by_updates(resume):
    def run_alerts(**logs) -> list[str]:
        return values(resume(pieces.stream_overdue_alerts, **logs), "imb")

    assert (
        run_alerts(
            mailpiece_log=[record(n, piece(n, imb)) for n, imb in enumerate("abc")]
        )
        == []
    )
    assert run_alerts(scan_log=[record(0, None, hours(169))]) == ["a", "b", "c"]
    postponed = record(9, piece(1, "b", delivery_sla_date=hours(200)))
    delivered = record(1, scan(1, "a", delivery_status=" delivered"))
    assert run_alerts(mailpiece_log=[postponed], scan_log=[delivered]) == ["c"]


def test_piece_correction_updates_or_retracts_confirmation(resume):
    def run_confirmations(offset: int, created_hour: float, **logs) -> list[int]:
        version = [record(offset, piece(1, "a", hours(created_hour)))]
        confirmed_df = resume(
            pieces.stream_first_scan_confirmations, mailpiece_log=version, **logs
        )
        return values(confirmed_df, "scan_offset")

    scans = [record(0, scan(1, "a", hours(1))), record(1, scan(2, "a", hours(60)))]
    assert run_confirmations(0, 0, scan_log=scans) == [0]
    assert run_confirmations(1, 30) == [1]
    assert run_confirmations(2, 2) == []


def test_throughput_counts_late_records_after_far_future_timestamp(resume):
    future_records = [record(0, None, hours(400))]
    resume(stream_log_throughput, mailpiece_log=future_records, scan_log=future_records)
    late_records = [
        record(n, scan(n, "a"), hours(h)) for n, h in enumerate([400.5, 100, 1], 1)
    ]
    counts_df = resume(stream_log_throughput, scan_log=late_records).where(
        "log_name = 'scan_log'"
    )
    assert values(counts_df, "hour_start", "records", "unusable_records") == [
        (hours(1), 1, 0),
        (hours(100), 1, 0),
        (hours(400), 2, 1),
    ]


@pytest.mark.parametrize(
    ("query", "job", "time"),
    [
        (sites.stream_site_hourly, "site_hours", "hour_start"),
        (sites.stream_site_sessions, "site_sessions", "first_scan_at"),
    ],
)
def test_extreme_scan_timestamps_are_counted_unless_out_of_range(
    spark, resume, tmp_path, query, job, time
):
    scan_times = [FAR_PAST_MILLIS, START_MICROS, START_MICROS * 1_000]
    result = resume(
        query, scan_log=[record(n, scan(n, "a", t)) for n, t in enumerate(scan_times)]
    )
    assert (
        values(result.select(epoch_millis(time).alias("millis")), "millis")
        == scan_times[:2]
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/state/quarantine/{job}")
    assert values(quarantine_df, "log_offset", "reason") == [(2, "time_out_of_range")]


def test_expiry_alerts_and_confirmations_handle_extreme_timestamps(spark, tmp_path):
    def make_record(offset: int, imb: str, timestamp: int) -> dict:
        return record(
            offset, piece(offset, imb) | dict.fromkeys(MAILPIECES.times, timestamp)
        )

    past_records = [
        make_record(1, "past", FAR_PAST_MILLIS),
        make_record(2, "beyond", -(2**63)),
    ]
    data_dir = write_tables(
        tmp_path,
        mailpiece_log=[*past_records, make_record(3, "ahead", START_MICROS)],
        scan_log=[record(0, scan(1, "ahead", START_MICROS))],
    )
    live_df = migration.migrate_continuous(spark, data_dir)
    assert values(live_df.select("imb", F.year("statement_gen_date"))) == [
        ("ahead", 57133)
    ]
    assert values(pieces.stream_overdue_alerts(spark, data_dir), "imb") == [
        "beyond",
        "past",
    ]
    confirmed_df = pieces.stream_first_scan_confirmations(spark, data_dir)
    assert values(confirmed_df.select(epoch_millis("confirmed_at"))) == [
        (START_MICROS,)
    ]


@pytest.mark.parametrize(
    ("key", "transform", "stored", "quarantined"),
    [
        ("code", lambda df: df.withColumnRenamed("imb", "code"), ["a", "b"], [2, 3]),
        ("imb", set_field("imb", "coalesce(imb, 'filled')"), ["a", "b", "filled"], [3]),
        ("imb", set_field("imb", "nullif(imb, 'a')"), ["b"], [0, 2, 3]),
    ],
)
def test_sink_validates_key_after_transforms(
    spark, tmp_path, key, transform, stored, quarantined
):
    payloads = [piece(1, "a"), piece(2, "b"), piece(3, None), None]
    data_dir = write_tables(
        tmp_path, mailpiece_log=[record(*pair) for pair in enumerate(payloads)]
    )
    log = open_log(spark, data_dir, "mailpiece_log")
    with StreamRun(spark) as run:
        target = run.table("names", struct(**{key: TEXT}, name=TEXT), [key])
        sinks.start_upsert(run, log, target, [transform])
    assert values(target.read(), key) == stored
    assert values(run.quarantined(log), "log_offset") == quarantined


def test_watch_with_small_batches_stops_early_with_lowest_offset(spark, tmp_path):
    for offset, imb in [(5, "a"), (2, "a"), (1, "b"), (9, "a")]:
        write_tables(tmp_path, document_log=[record(offset, {"imb": imb})])
    with StreamRun(spark, interval=timedelta(seconds=30), max_files_per_batch=1) as run:
        matches = sinks.watch(
            run, open_log(spark, tmp_path, "document_log"), "imb", "a", 1
        )
    assert values(matches.read(), "log_offset") == [2]
    assert not Path(run.state_dir, "checkpoints/watch/offsets/3").exists()


def test_new_scan_of_hot_barcode_updates_one_small_state_row(
    spark, resume, tmp_path, tiny_slices
):
    def get_state_sizes() -> dict[int | None, int]:
        state_df = spark.read.load(
            f"{tmp_path}/state/checkpoints/scan_summaries", "statestore"
        )
        sizes_df = state_df.where("key.imb = 'hot'").selectExpr(
            "key._stretch", "length(value.buf)"
        )
        return dict(sizes_df.collect())

    scans = [record(n, scan(n, "hot" if n % 3 == 0 else str(n))) for n in range(91)]
    resume(migration.stream_rollup_scans, scan_log=scans[:90])
    before = get_state_sizes()
    summaries_df = resume(migration.stream_rollup_scans, scan_log=scans[90:])
    after = get_state_sizes()
    assert [segment for segment in after if after[segment] != before.get(segment)] == [
        30
    ]
    assert max(after.values()) == after[30]
    history = json.loads(summaries_df.where("imb = 'hot'").first().scans)
    assert [element["delivery_scan_id"] for element in history] == list(range(0, 91, 3))


def test_barcode_that_becomes_hot_is_split_mid_stream(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(histories, "min_slice_rows", lambda _: 3)
    for offsets in ([1, 4, 7, 10], [0, 8], [9]):
        write_tables(tmp_path, scan_log=[record(n, scan(n, "a")) for n in offsets])
    with StreamRun(spark, max_files_per_batch=1) as run:
        table = migration.start_scan_summaries(
            run, open_log(spark, tmp_path, "scan_log")
        )
    assert values(table.read(), "scans.delivery_scan_id") == [[0, 1, 4, 7, 8, 9, 10]]
    segments_df = read_rows(spark, f"{run.state_dir}/tables/scan_summaries_stretches")
    assert values(segments_df, "_entries.log_offset") == [[0], [8], [9]]

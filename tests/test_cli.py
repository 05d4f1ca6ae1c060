"""End-to-end CLI tests that chain commands the way an operator would."""

from __future__ import annotations

import gzip
import json
from pathlib import Path

import pytest

from pigeonhole.catalog import discover_queries
from pigeonhole.cli.main import build_parser, main
from pigeonhole.plans.mail import TABLES, scans_as_json
from pigeonhole.sinks.tables import read_rows
from pigeonhole.sources.datasets import read_scans
from tests.sample_data import piece, make_insert_request, scan, write_tables
from tests.support import assert_same_rows, run_sql_definition, values

ROOT = Path(__file__).parents[1]

SOURCE_ARGS = "--pieces {data}/mailpieces.parquet --scans {data}/delivery_scans.parquet"
LOG_ARGS = "--piece-log {data}/mailpiece_log.parquet --scan-log {data}/scan_log.parquet"
FEED_ARGS = (
    f"{SOURCE_ARGS} --logs {{out}}/logs {LOG_ARGS.replace('-log ', '-log-base ')}"
)
TARGET_ARGS = "--target {out}/documents --as-of 2025-05-01"
TARGET_BASE_ARGS = "--target-base {data}/stored_documents.parquet"
ORDER_ARGS = "--parents {data}/orders.parquet --children {data}/lineitem.parquet"


@pytest.fixture
def run(spark, awkward_dir, tmp_path, capsys):
    """Provide a function that runs a CLI command, checks its exit status and returns stdout."""
    dirs = {"data": awkward_dir, "out": tmp_path, "root": ROOT}

    def run_command(line: str, status: int = 0) -> str:
        assert (
            main(["--quiet", *(arg.format(**dirs) for arg in line.split())]) == status
        )
        return capsys.readouterr().out

    return run_command


def test_inserted_piece_is_migrated_end_to_end(run, tmp_path):
    write_tables(
        tmp_path,
        mailpiece_intake=[make_insert_request(1, piece(0, "007"))],
        scan_intake=[make_insert_request(1, scan(0, "007"))],
    )
    run(
        "load --table mailpieces --requests {out}/mailpiece_intake.parquet --folder {out}/db"
    )
    run(
        "load --table delivery_scans --requests {out}/scan_intake.parquet --folder {out}/db"
    )
    source_args = "--source-kind folder --pieces {out}/db/mailpieces --scans {out}/db/delivery_scans"
    run(f"flow {source_args} --logs {{out}}/logs --state {{out}}/flow {TARGET_ARGS}")

    assert '\\"imb\\":\\"007\\"' in run("show {out}/logs/source-mailpieces")
    changelog_doc = json.loads(
        run("watch 007 --log {out}/flow/changelog --state {out}/watch")
    )
    stored_doc = json.loads(run("lookup 007 --target {out}/documents"))
    assert changelog_doc["statement_gen_date"] == 1_740_787_200_000
    assert (stored_doc["mailpiece_id"], stored_doc["statement_gen_date"]) == (
        1,
        "2025-03-01",
    )
    assert [element["is_returned"] for element in stored_doc["scans"]] == [False]
    assert "The counts agree." in run(f"validate {source_args} {TARGET_ARGS}")


@pytest.mark.parametrize(
    ("name", "line"),
    {
        "migrate_backfill": f"backfill {SOURCE_ARGS} {TARGET_ARGS}",
        "migrate_in_pages": f"backfill {SOURCE_ARGS} {TARGET_ARGS} --page-size 100",
        "migrate_catch_up": f"catch-up {FEED_ARGS} {TARGET_ARGS}",
        "migrate_continuous": f"migrate {LOG_ARGS} {TARGET_ARGS} {TARGET_BASE_ARGS} --state {{out}}/state",
        "migrate_to_external_target": f"flow {FEED_ARGS} {TARGET_ARGS} {TARGET_BASE_ARGS} --state {{out}}/state"
        " --target-kind plain",
        "stream_migrate_bounded_state": f"migrate {LOG_ARGS} {TARGET_ARGS} --state {{out}}/state --bounded",
        "documents_as_of": f"replay {LOG_ARGS} --target {{out}}/documents --as-of 2025-04-10",
        "sink_upsert_documents": "sink --log {data}/document_log.parquet --state {out}/state"
        f" --target {{out}}/documents {TARGET_BASE_ARGS}",
        "sink_expire": f"expire {TARGET_ARGS} {TARGET_BASE_ARGS}",
    }.items(),
)
def test_command_documents_match_sql_definition(
    spark, run, awkward_dir, tmp_path, name, line
):
    run(line)
    documents_df = scans_as_json(read_rows(spark, tmp_path / "documents"))
    assert_same_rows(documents_df, run_sql_definition(awkward_dir, name))


@pytest.mark.parametrize(
    ("name", "line"),
    {
        "migrate_orders": f"nest --spec {{root}}/examples/orders.toml {ORDER_ARGS} --target",
        "snapshot_scans": "snapshot --table delivery_scans --source {data}/delivery_scans.parquet"
        " --landing",
        "sink_mirror_scans": "mirror --table delivery_scans --log {data}/scan_log.parquet"
        " --state {out}/state --target-kind parquet --target",
        "check_barcodes": "query check_barcodes --data {data} --output",
    }.items(),
)
def test_command_rows_match_sql_definition(
    spark, run, awkward_dir, tmp_path, name, line
):
    run(line + " {out}/rows")
    assert_same_rows(
        read_rows(spark, tmp_path / "rows"), run_sql_definition(awkward_dir, name)
    )


def test_checks_fail_until_target_is_repaired(run, tmp_path):
    stale_target_args = "--target {data}/stored_documents.parquet --as-of 2025-05-01"
    assert "The counts differ." in run(
        f"validate {SOURCE_ARGS} {stale_target_args}", status=1
    )
    run(f"checksum {SOURCE_ARGS} {stale_target_args}", status=1)
    run(f"resync {SOURCE_ARGS} {TARGET_ARGS} {TARGET_BASE_ARGS}")
    assert run("compact {out}/documents").strip().endswith("write=0000000001")
    run(f"checksum {SOURCE_ARGS} {TARGET_ARGS}")

    run("export {out}/documents --output {out}/export")
    files = (tmp_path / "export").glob("*.json.gz")
    exported = b"".join(gzip.decompress(path.read_bytes()) for path in files).decode()
    assert sorted(exported.split("\n")) == sorted(
        run("show {out}/documents --rows 99").split("\n")
    )


def test_checksum_repairs_mismatched_days(run):
    run(f"expire {TARGET_ARGS} {TARGET_BASE_ARGS}")
    assert "repaired: " in run(
        f"checksum {SOURCE_ARGS} {TARGET_ARGS} --repair", status=1
    )
    assert "repaired: " not in run(f"checksum {SOURCE_ARGS} {TARGET_ARGS} --repair")


def test_new_state_dir_rewrites_all_documents(spark, run, tmp_path):
    run(f"migrate {LOG_ARGS} {TARGET_ARGS} --state {{out}}/lost")
    migrated_df = read_rows(spark, tmp_path / "documents")
    run("expire --target {out}/documents --as-of 2030-01-01")
    run(f"migrate {LOG_ARGS} {TARGET_ARGS} --state {{out}}/new")
    assert_same_rows(read_rows(spark, tmp_path / "documents"), migrated_df)


def test_polled_logs_feed_changelog_and_separate_sink(spark, run, tmp_path):
    feed_args = f"{SOURCE_ARGS} --logs {{out}} --prefix db-"
    run(f"poll {feed_args}")
    assert "db-delivery_scans: 0 resent, 0 mended" in run(f"recover {feed_args}")
    assert "|delivery_scans|3000003143|0|450|" in run(f"status {feed_args}").replace(
        " ", ""
    )
    log_args = "--piece-log {out}/db-mailpieces --scan-log {out}/db-delivery_scans"
    run(f"publish {log_args} --state {{out}}/a")
    run("sink --log {out}/a/changelog --target {out}/documents --state {out}/b")
    assert read_rows(spark, tmp_path / "documents").count() == 36


def test_unbounded_pagination_preserves_all_scans_and_changelog(spark, run, tmp_path):
    run(f"migrate {LOG_ARGS} {TARGET_ARGS} --state {{out}}/state --page-size 2")
    run("sink --log {out}/state/changelog --target {out}/whole --state {out}/sink")
    run("expire --target {out}/whole --as-of 2025-05-01")
    pages_df, unpaged_df = (
        read_rows(spark, tmp_path / name) for name in ("documents", "whole")
    )
    assert pages_df.selectExpr("max(size(scans))").first()[0] == 2
    scans_df = pages_df.selectExpr("imb", "page", "posexplode_outer(scans)")
    assert_same_rows(
        scans_df.selectExpr("imb", "2 * page + pos AS pos", "col"),
        unpaged_df.selectExpr("imb", "posexplode_outer(scans)"),
    )


def test_trimmed_logs_replay_to_same_documents(spark, run, awkward_dir, tmp_path):
    run(f"trim {FEED_ARGS} --as-of 2025-05-01")
    log_args = "--piece-log {out}/logs/source-mailpieces --scan-log {out}/logs/source-delivery_scans"
    run(f"migrate {log_args} {TARGET_ARGS} --state {{out}}/state")
    documents_df = scans_as_json(read_rows(spark, tmp_path / "documents"))
    assert_same_rows(
        documents_df, run_sql_definition(awkward_dir, "stream_migrate_bounded_state")
    )
    retained_counts = [
        read_rows(spark, path.format(out=tmp_path)).count()
        for path in log_args.split()[1::2]
    ]
    assert sum(retained_counts) == run_sql_definition(awkward_dir, "trim_logs").num_rows


def test_sink_consumes_relayed_topic(spark, run, tmp_path):
    run(f"relay {SOURCE_ARGS} --topics {{out}}/topics --topic mail --state {{out}}/a")
    run("sink --log {out}/topics/mail --target {out}/documents --state {out}/b")
    assert read_rows(spark, tmp_path / "documents").count() == 36


def test_compacted_changelog_produces_same_documents(spark, run, awkward_dir, tmp_path):
    run("compact-changelog --log {data}/document_log.parquet --output {out}/log")
    run(
        f"sink --log {{out}}/log --state {{out}}/state --target {{out}}/documents {TARGET_BASE_ARGS}"
    )
    documents_df = scans_as_json(read_rows(spark, tmp_path / "documents"))
    assert_same_rows(
        documents_df, run_sql_definition(awkward_dir, "sink_upsert_documents")
    )


def test_flatten_recovers_source_scans_of_stored_pieces(
    spark, run, awkward_dir, tmp_path
):
    run(f"backfill {SOURCE_ARGS} {TARGET_ARGS}")
    run("flatten {out}/documents --output {out}")
    pieces_df, scans_df = (read_rows(spark, tmp_path / name) for name in TABLES)
    source_df = read_scans(spark, awkward_dir)
    expected_df = source_df.join(pieces_df, "imb", "left_semi").select(
        *source_df.columns
    )
    assert_same_rows(scans_df.drop("position"), expected_df)


def test_second_pull_finds_no_new_rows(run):
    line = "pull --table mailpieces --source {data}/mailpieces.parquet --landing {out}/landing"
    line += " --time-column statement_gen_date"
    assert (run(line), run(line)) == ("pulled: 37\n", "pulled: 0\n")


def test_multiple_live_tables_share_one_run(spark, run, awkward_dir):
    stdout = run(f"track site-hours overdue-alerts {LOG_ARGS} --state {{out}}/a")
    stdout += run(
        "notify --log {data}/scan_log.parquet --pieces {data}/mailpieces.parquet --state {out}/b"
    )
    query_names = [
        "stream_site_hourly",
        "stream_overdue_alerts",
        "stream_return_notices",
    ]
    for path, name in zip(stdout.split(), query_names, strict=True):
        assert_same_rows(read_rows(spark, path), run_sql_definition(awkward_dir, name))


@pytest.mark.parametrize(
    "line",
    [
        f"validate {SOURCE_ARGS} {TARGET_ARGS}",
        f"expire {TARGET_ARGS}",
        "show {out}/documents",
        "sink --log {out}/mistyped --target {out}/documents --state {out}/state",
    ],
)
def test_missing_table_fails_instead_of_reading_as_empty(run, caplog, tmp_path, line):
    run(line, status=2)
    assert "there is no table at" in caplog.text
    assert not list(tmp_path.iterdir())


def test_sink_applies_field_assignments_in_order(spark, run, tmp_path):
    line = "mirror --table mailpieces --log {data}/mailpiece_log.parquet --state {out}/state"
    run(line + " --target {out}/mirror --set name='hidden' --set city=upper(name)")
    assert set(values(read_rows(spark, tmp_path / "mirror"), "city")) == {"HIDDEN"}


def test_all_queries_are_documented():
    guide = (ROOT / "docs" / "queries.md").read_text()
    assert [name for name in discover_queries() if f"| `{name}` |" not in guide] == []


def test_secret_is_read_from_environment(monkeypatch):
    argv = f"status {SOURCE_ARGS} --logs logs --source-option password=env:SOURCE_PASSWORD".split()
    # Dummy password used only in this test.
    monkeypatch.setenv("SOURCE_PASSWORD", "not=real")
    assert build_parser().parse_args(argv).source_option == [("password", "not=real")]
    monkeypatch.delenv("SOURCE_PASSWORD")
    with pytest.raises(SystemExit):
        build_parser().parse_args(argv)

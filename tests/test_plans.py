"""Test the physical plan properties that determine performance at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from pigeonhole.catalog import discover_queries
from pigeonhole.jobs.migrate import read_records_by_keys, replay
from pigeonhole.plans.mail import DEFAULT_AS_OF, MAIL_DOCUMENT
from pigeonhole.session import default_settings
from pigeonhole.sinks.tables import KeyedTable, read_rows
from pigeonhole.sources.datasets import copy_documents, open_source_logs, read_documents
from pigeonhole.streaming.sinks import filter_records_by_key
from tests.support import get_physical_plan


@pytest.fixture(autouse=True)
def nothing_is_small_enough_to_broadcast(spark):
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def plan(spark, awkward_dir):
    return lambda query_name: get_physical_plan(
        discover_queries()[query_name](spark, awkward_dir)
    )


def extract_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    {
        "denormalize": 2,
        "rollup_scans": 1,
        "detour_durations": 1,
        "unscanned_mailpieces": 2,
        "classify_scans": 0,
        "latest_summary": 0,
        "newest_mailpieces": 0,
        "log_head": 0,
    }.items(),
)
def test_no_table_is_shuffled_more_than_once(plan, name, shuffles):
    assert extract_operators(plan(name)).count("Exchange") == shuffles


@pytest.mark.parametrize(
    "name",
    [
        "denormalize",
        "expand_schedule",
        "daily_backlog",
        "mailed_after_return",
        "site_quiet_gaps",
    ],
)
def test_hot_key_plans_avoid_cross_joins_and_python_udfs(plan, tiny_slices, name):
    assert not re.search(
        "Cartesian|NestedLoop|Python|Pandas", " ".join(extract_operators(plan(name)))
    )


def test_window_group_limit_is_applied_before_shuffle(plan):
    assert re.search(r"row_number\(\), 20, Partial", plan("audit_sample"))


def test_payload_is_parsed_once(plan):
    assert plan("compact_mailpieces").count("from_json") == 1


def test_unused_nested_array_fields_are_pruned(plan):
    assert "scans:array<struct<delivery_status:string>>" in plan(
        "history_length_profile"
    )


def test_cursor_filter_is_pushed_down(plan):
    assert "GreaterThan(delivery_scan_id," in plan("pull_scans_by_id")


def test_replay_filters_out_later_records_before_parsing(spark, awkward_dir):
    documents_df = replay(
        *open_source_logs(spark, awkward_dir), MAIL_DOCUMENT, DEFAULT_AS_OF
    )
    assert get_physical_plan(documents_df).count("LessThanOrEqual(appended_at,") == 2


def test_key_filter_is_pushed_down_to_every_scan_after_upserts(spark, awkward_dir):
    target = copy_documents(spark, awkward_dir)
    for _ in range(2):
        target.upsert(read_documents(spark, awkward_dir))
    lookup_plan = get_physical_plan(
        read_rows(spark, target.path, within=F.col("imb") == "abc")
    )
    pushed_filters = re.findall("PushedFilters: .*", lookup_plan)
    assert pushed_filters and all("(imb,abc)" in filters for filters in pushed_filters)


def test_lookup_keys_are_pushed_down_as_one_range_per_prefix(
    spark, tmp_path, tiny_slices
):
    barcodes_df = spark.range(20_000).selectExpr(
        "format_string('%d%08d', id % 2, id) AS imb", "id"
    )
    table = KeyedTable(spark, tmp_path / "table", barcodes_df.schema, ["imb"])
    table.load(barcodes_df)
    matched_df = table.lookup(barcodes_df.where("id >= 19000").select("imb"))
    (pushed_filters,) = re.findall("PushedFilters: .*", get_physical_plan(matched_df))
    assert re.findall(r"\(imb,(\d+)\)", pushed_filters).count("000019000") == 1
    assert (
        min(int(bound[1:]) for bound in re.findall(r"\(imb,(\d+)\)", pushed_filters))
        == 19_000
    )
    assert matched_df.count() == 1_000


def test_records_are_filtered_by_key_before_parsing(spark, awkward_dir):
    _, log = open_source_logs(spark, awkward_dir)
    keys_df = spark.range(1).select(F.lit("abc").alias("imb"))
    for df in (
        read_records_by_keys(log, "imb", keys_df),
        filter_records_by_key(log.read(), log, "imb", "abc"),
    ):
        # The plan lists operators bottom-up, starting from the scan.
        assert get_physical_plan(df).rindex("substring_index") < get_physical_plan(
            df
        ).index("from_json")

"""Table writes are atomic and idempotent per batch, and keyed tables keep one row per key."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from pigeonhole.plans.types import LONG, TEXT, struct
from pigeonhole.scratch import discarding_intermediates, materialize, get_shared_folder
from pigeonhole.sinks import tables
from pigeonhole.sinks.external import CatalogTarget, ConnectorTarget
from pigeonhole.sinks.tables import AppendTable, KeyedTable, open_table, read_rows
from pigeonhole.sinks.writes import ConcurrentWriteError, BatchId
from tests.support import make_df, values

SCHEMA = struct(key=TEXT, value=LONG)


@pytest.fixture
def rows(spark):
    return lambda **pairs: make_df(spark, SCHEMA, list(pairs.items()))


@pytest.fixture
def growing(spark, tmp_path):
    return AppendTable(spark, tmp_path / "growing", SCHEMA)


@pytest.fixture
def keyed(spark, tmp_path):
    return KeyedTable(spark, tmp_path / "keyed", SCHEMA, ["key"])


def versioned(spark, *records):
    return make_df(spark, "key string, value bigint, version bigint", list(records))


def test_append_table_is_readable_as_partitioned_parquet(spark, growing, rows):
    growing.append(rows(a=1))
    growing.append(rows(a=2))
    assert values(spark.read.parquet(growing.path)) == [("a", 1, 1), ("a", 2, 2)]
    assert values(growing.read_since(1)) == [("a", 2)]


def test_failed_write_leaves_rows_and_properties_unchanged(growing, rows):
    growing.append(rows(a=1), properties={"cursor": 1})
    failing_df = rows(b=2, c=0).withColumn("value", F.expr("2 div value"))
    with pytest.raises(PySparkException):
        growing.append(failing_df, properties={"cursor": 3})
    assert (values(growing.read()), growing.properties()["cursor"]) == ([("a", 1)], 1)


def test_batch_is_applied_once_per_writer(growing, rows):
    for batch_id in (
        BatchId("x", 1),
        BatchId("x", 1),
        BatchId("x", 0),
        BatchId("y", 0),
    ):
        growing.append(rows(a=batch_id.number), batch_id)
    assert values(growing.read(), "value") == [0, 1]


def test_stale_writer_fails_and_leaves_table_unchanged(spark, growing, rows):
    AppendTable(spark, growing.path, SCHEMA).append(rows(fast=1))
    with pytest.raises(ConcurrentWriteError):
        growing.append(rows(slow=1))
    assert values(read_rows(spark, growing.path), "key") == ["fast"]


def test_tables_reject_wrong_schema_wrong_key_and_occupied_path(
    spark, keyed, rows, tmp_path
):
    keyed.upsert(rows(a=1))
    with pytest.raises(TypeError, match="value:bigint"):
        keyed.upsert(rows(a=1).withColumn("value", F.lit("one")))
    with pytest.raises(ValueError, match="keyed by"):
        KeyedTable(spark, keyed.path, SCHEMA, ["value"])
    with pytest.raises(ValueError, match="other data"):
        AppendTable(spark, tmp_path, SCHEMA)


def test_schema_evolution_allows_adding_but_not_dropping_columns(spark, keyed, rows):
    keyed.upsert(rows(a=1))
    evolved_table = KeyedTable(
        spark, keyed.path, struct(key=TEXT, value=LONG, note=TEXT), ["key"]
    )
    evolved_table.upsert(rows(b=2).withColumn("note", F.lit("new")))
    assert values(evolved_table.read()) == [("a", 1, None), ("b", 2, "new")]
    with pytest.raises(TypeError, match="cannot drop or retype note"):
        KeyedTable(spark, keyed.path, SCHEMA, ["key"]).rewrite()


def test_upsert_replaces_inserts_and_deletes_whole_rows(keyed, rows):
    keyed.upsert(rows(a=1, b=2, c=3))
    before_df = keyed.read()
    keyed.upsert(rows(a=None, b=-1, d=4), delete_when=F.col("value") < 0)
    assert values(keyed.read()) == [("a", None), ("c", 3), ("d", 4)]
    assert values(keyed.lookup(rows(a=0, b=0, x=0).select("key"))) == [("a", None)]
    assert values(before_df, "value") == [1, 2, 3]
    assert -1 not in values(keyed.spark.read.parquet(keyed.path), "value")


def test_highest_version_wins_until_unversioned_upsert_overrides(spark, keyed, rows):
    keyed.upsert(
        versioned(spark, ("a", 1, 9), ("a", 2, 3), ("b", 3, 1)),
        version=F.col("version"),
    )
    keyed.upsert(versioned(spark, ("a", 4, 5), ("b", 5, 2)), version=F.col("version"))
    assert values(keyed.read()) == [("a", 1), ("b", 5)]
    keyed.upsert(rows(a=6, b=7))
    keyed.upsert(versioned(spark, ("b", 8, 0)), version=F.col("version"))
    assert values(keyed.read()) == [("a", 6), ("b", 8)]


def test_working_copy_does_not_modify_base_table(spark, rows, tmp_path):
    base_path = str(tmp_path / "the base")
    rows(a=1, b=2, c=3).write.parquet(base_path)
    working_copy = KeyedTable(
        spark, tmp_path / "copy", SCHEMA, ["key"], os.path.relpath(base_path)
    )
    working_copy.upsert(rows(a=10))
    assert open_table(spark, working_copy.path).base == f"file:{base_path}"
    assert values(read_rows(spark, working_copy.path), "value") == [2, 3, 10]
    working_copy.rewrite(lambda df: df.where("key <> 'b'"))
    working_copy.discard_superseded()
    assert values(working_copy.read(), "value") == [3, 10]
    assert values(read_rows(spark, base_path), "value") == [1, 2, 3]


def test_compaction_preserves_rows_across_many_writes(keyed, rows, monkeypatch):
    monkeypatch.setattr(tables, "_MOST_CHANGE_SETS", 3)
    rng, expected = random.Random(0), {}
    for _ in range(14):
        changes = {key: rng.randrange(4) for key in rng.sample("abcdefghijkl", 3)}
        keyed.upsert(rows(**changes), delete_when=F.col("value") == 0)
        expected |= changes
        assert len(keyed.folders()) <= 4
    assert dict(values(keyed.read())) == {
        key: value for key, value in expected.items() if value
    }
    assert keyed.last_write() - len(keyed.superseded_paths()) == len(keyed.folders())


def test_small_changes_are_compacted_without_rewriting_large_snapshot(
    keyed, rows, monkeypatch
):
    monkeypatch.setattr(tables, "_MOST_CHANGE_SETS", 2)
    keyed.load(
        keyed.spark.range(20_000).selectExpr(
            "string(id) AS key", "xxhash64(id) AS value"
        )
    )
    (snapshot,) = keyed.folders()
    for value in range(3):
        keyed.upsert(rows(**{str(value): value}), delete_when=F.col("value") == 0)
    assert len(keyed.folders()) == 2 and keyed.folders()[0] == snapshot
    assert values(keyed.read().where("key IN ('0', '1', '2')"), "value") == [1, 2]


def test_table_instance_discards_only_its_own_superseded_writes(spark, keyed, rows):
    keyed.upsert(rows(a=1))
    reopened_table = open_table(spark, keyed.path)
    reopened_table.upsert(rows(a=2))
    reopened_table.rewrite()
    reopened_table.discard_superseded()
    assert [Path(path).name for path in reopened_table.superseded_paths()] == [
        "write=0000000001"
    ]
    assert values(read_rows(spark, keyed.path)) == [("a", 2)]


def test_intermediates_use_checkpoint_dir_and_are_deleted_on_context_exit(spark, rows):
    def get_data_dir(df):
        return Path(df.inputFiles()[0].removeprefix("file://")).parent

    retained_dir = get_data_dir(materialize(rows(a=1)))
    with discarding_intermediates(spark):
        discarded_dir = get_data_dir(materialize(rows(a=1)))
    assert get_shared_folder(spark) == spark.conf.get("spark.checkpoint.dir")
    assert retained_dir.is_relative_to(get_shared_folder(spark))
    assert (retained_dir.exists(), discarded_dir.exists()) == (True, False)


def test_connector_receives_latest_row_per_key(spark, tmp_path):
    target = ConnectorTarget("json", ["key"], {"path": str(tmp_path)})
    target.upsert(versioned(spark, ("a", 1, 9), ("a", 2, 3)), version=F.col("version"))
    assert values(spark.read.json(str(tmp_path))) == [("a", 1)]


def test_connector_receives_keys_to_delete(spark, rows, tmp_path):
    options = {"path": f"{tmp_path}/replaced", "delete.path": f"{tmp_path}/deleted"}
    target = ConnectorTarget("json", ["key"], options, SCHEMA)
    target.upsert(rows(a=1, b=0, c=None), delete_when=F.col("value") == 0)
    assert values(target.lookup(rows(a=0, b=0, c=0).select("key"))) == [
        ("a", 1),
        ("c", None),
    ]
    assert values(spark.read.json(options["delete.path"])) == [("b",)]


def test_merge_resolves_but_fails_on_unsupported_table_format(rows):
    rows(a=1).write.saveAsTable("plain_parquet")
    with pytest.raises(PySparkException, match="MERGE INTO"):
        CatalogTarget("plain_parquet", ["key"]).upsert(rows(a=2))

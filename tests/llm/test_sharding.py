"""Resharding preserves all rows, respects capacities, and minimizes data movement and rewrites."""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pigeonhole.llm.sharding import ShardedDataset
from pigeonhole.llm.transport import min_cost_flow
from tests.llm.samples import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import assert_same_rows, values


@pytest.fixture
def sharded(spark, tmp_path):
    """Return a function that writes a DataFrame partitioned by a shard expression, ten rows per file."""

    def write_shards(df, shard_expr: str) -> ShardedDataset:
        writer = (
            df.coalesce(1)
            .withColumn("shard", F.expr(shard_expr))
            .write.partitionBy("shard")
        )
        writer.option("maxRecordsPerFile", 10).parquet(f"{tmp_path}/old shards")
        return ShardedDataset.discover(spark, f"{tmp_path}/old shards", df.schema)

    return write_shards


@pytest.mark.parametrize("seed", range(40))
def test_min_cost_flow_matches_optimal_assignment_cost(seed):
    rng = np.random.default_rng(seed)
    sources = rng.integers(0, 3, 5)
    sinks = rng.integers(0, 4, 6)
    supply = np.bincount(sources, minlength=3)
    capacity = np.bincount(sinks, minlength=4)
    cost = rng.integers(0, 6, (3, 4))
    flow = min_cost_flow(supply, capacity, cost)
    assert (
        flow.min() >= 0
        and (flow.sum(1) == supply).all()
        and (flow.sum(0) <= capacity).all()
    )
    assert (flow * cost).sum() == min(
        cost[sources, assignment].sum() for assignment in permutations(sinks, 5)
    )


def test_reshard_moves_only_excess_rows_and_rewrites_only_affected_files(
    spark, tmp_path, sharded
):
    docs_df = documents(spark, [(n, "ninebytes") for n in range(160)])
    original = sharded(
        docs_df, "CASE WHEN doc_id < 85 THEN 0 WHEN doc_id < 115 THEN 1 ELSE 7 END"
    )
    resharded = original.reshard(f"{tmp_path}/new", [450, 400, 750])
    assert resharded.sizes() == {0: 450, 1: 400, 2: 750}
    before, after = (
        dict(values(dataset.rows(), "doc_id", "shard"))
        for dataset in (original, resharded)
    )
    assert sum(before[n] != after[n] for n in range(160)) == 40 + 45
    assert resharded.manifest.join(original.manifest, "file").count() == 4 + 3
    expected_slots = [
        (shard, slot)
        for shard, count in enumerate([45, 40, 75])
        for slot in range(count)
    ]
    reopened = ShardedDataset.open(spark, f"{tmp_path}/new", docs_df.schema)
    assert values(reopened.rows(), "shard", "slot") == expected_slots

    unchanged = resharded.reshard(f"{tmp_path}/same", [450, 999, 999])
    assert_same_rows(unchanged.manifest, resharded.manifest)
    with pytest.raises(ValueError, match="do not fit"):
        resharded.reshard(f"{tmp_path}/small", [1_599])


def test_reshard_preserves_edge_case_rows_and_extra_columns(spark, tmp_path, sharded):
    docs_df = documents(
        spark, [*enumerate(EDGE_CASE_TEXTS), *enumerate(EDGE_CASE_TEXTS), (None, None)]
    )
    original = sharded(with_conflicting_columns(docs_df), "0")
    resharded = original.reshard(f"{tmp_path}/new", original.equal_capacities(3))
    assert_same_rows(
        resharded.rows().drop("shard", "slot"), original.rows().drop("shard", "slot")
    )
    assert values(resharded.rows(), "doc_id", "text") == values(docs_df)
    assert all(
        abs(size - original.sizes()[0] / 3) <= 5_001
        for size in resharded.sizes().values()
    )

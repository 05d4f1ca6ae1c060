"""Exact nearest neighbours of binary codes by multi-index hashing (Norouzi, Punjani, Fleet, 2012).

Codes are split into 16-bit segments, with one hash table per segment. A search probes the tables
round-robin, increasing the Hamming radius by one after each round. Any code not found in the first
`n` probes differs from the query in at least `n` bits, so the search can stop early with an exact
result as soon as its k-th smallest verified distance is below `n`.
"""

from __future__ import annotations

import math
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from pigeonhole.llm.arrays import lengths_to_offsets, concat_ranges
from pigeonhole.operators.ordered import top_per_group
from pigeonhole.scratch import materialize

_SEGMENT_BITS = 16
_MATCH_SCHEMA = "query_id long, neighbor_id long, distance long"


def sign_code(vector: Column) -> Column:
    """Encode a vector as one bit per element: 1 if positive, otherwise 0 (including null and NaN)."""

    def encode_hex_byte(byte_index: Column) -> Column:
        elements = F.reverse(F.slice(vector, byte_index * 8 + 1, 8))
        bits = F.transform(
            elements, lambda x: F.when((x > 0) & ~F.isnan(x), 1).otherwise(0)
        )
        return F.lpad(
            F.hex(F.aggregate(bits, F.lit(0), lambda acc, bit: 2 * acc + bit)), 2, "0"
        )

    byte_indices = F.sequence(F.lit(0), ((F.array_size(vector) - 1) / 8).cast("int"))
    return F.unhex(F.array_join(F.transform(byte_indices, encode_hex_byte), ""))


class MultiIndex:
    """Multi-index hash tables over one shard's deduplicated codes, stored as rows of segments."""

    def __init__(self, ids: np.ndarray, codes: np.ndarray) -> None:
        self._codes, code_indices = np.unique(codes, axis=0, return_inverse=True)
        self._ids = ids[np.lexsort((ids, code_indices))]
        self._copies = np.bincount(code_indices)
        self._first_ids = lengths_to_offsets(self._copies)
        self._tables = [
            (
                np.argsort(segment),
                lengths_to_offsets(np.bincount(segment, minlength=1 << _SEGMENT_BITS)),
            )
            for segment in self._codes.T
        ]
        popcounts = np.bitwise_count(np.arange(1 << _SEGMENT_BITS))
        self._flips = [
            np.flatnonzero(popcounts == radius) for radius in range(_SEGMENT_BITS + 1)
        ]
        self._seen_by = np.zeros(len(self._codes), np.int64)
        self._searches = 0
        self.verified = 0

    def nearest(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and distances of the `k` nearest codes, breaking ties by smallest id."""
        self._searches += 1
        candidates = distances = np.empty(0, np.int64)
        probes = product(self._flips, zip(query, self._tables))
        for covered_radius, (
            flip_masks,
            (segment, (code_indices, offsets)),
        ) in enumerate(probes):
            buckets = flip_masks ^ segment
            new_candidates = code_indices[
                concat_ranges(offsets[buckets], offsets[buckets + 1] - offsets[buckets])
            ]
            new_candidates = new_candidates[
                self._seen_by[new_candidates] != self._searches
            ]
            self._seen_by[new_candidates] = self._searches
            self.verified += len(new_candidates)
            new_distances = np.bitwise_count(self._codes[new_candidates] ^ query).sum(
                axis=1, dtype=np.int64
            )
            candidates = np.append(candidates, new_candidates)
            distances = np.append(distances, new_distances)
            num_within_radius = self._copies[
                candidates[distances <= covered_radius]
            ].sum()
            if num_within_radius >= k:
                candidates = candidates[distances <= covered_radius]
                distances = distances[distances <= covered_radius]
            if num_within_radius >= k or len(candidates) == len(self._codes):
                break
        id_counts = np.minimum(self._copies[candidates], k)
        ids = self._ids[concat_ranges(self._first_ids[candidates], id_counts)]
        distances = distances.repeat(id_counts)
        top_k = np.lexsort((ids, distances))[:k]
        return ids[top_k], distances[top_k]


def find_nearest_codes(
    codes: DataFrame,
    queries: DataFrame,
    k: int,
    rows_per_shard: int = 1_000_000,
    queries_per_batch: int = 20_000,
) -> DataFrame:
    """Return each query's `k` nearest codes as `query_id`, `neighbor_id`, `distance` and `rank`.

    Both inputs have an integer `id` and a binary `code`. Codes are hash-partitioned by id into shards
    of about `rows_per_shard` rows, and queries into batches, so frequent codes do not cause skew.
    Each task searches one shard for one batch, and the per-shard results are merged.

    Ties are broken by smallest id, and self-matches are included. Rows with a null id or code are
    dropped from both inputs. Rows are deduplicated by id, keeping the smallest code. Shorter codes
    are right-padded with zeros, and other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be positive")
    (codes, code_count, max_code_bytes), (queries, query_count, max_query_bytes) = map(
        _prepare_codes, (codes, queries)
    )
    num_segments = math.ceil(max(max_code_bytes, max_query_bytes, 1) / 2)
    num_shards = max(1, math.ceil(code_count / rows_per_shard))
    parallelism = codes.sparkSession.sparkContext.defaultParallelism
    num_batches = max(
        math.ceil(query_count / queries_per_batch), math.ceil(parallelism / num_shards)
    )

    def group_by_task(
        df: DataFrame,
        num_buckets: int,
        bucket_stride: int,
        num_replicas: int,
        replica_stride: int,
    ) -> GroupedData:
        first_task_id = F.pmod(F.hash("id"), F.lit(num_buckets)) * bucket_stride
        task_ids = F.sequence(
            first_task_id,
            first_task_id + (num_replicas - 1) * replica_stride,
            F.lit(replica_stride),
        )
        df = df.select(F.explode(task_ids).alias("task"), "id", "code")
        return df.repartitionById(num_shards * num_batches, "task").groupBy("task")

    cogrouped = group_by_task(codes, num_shards, num_batches, num_batches, 1).cogroup(
        group_by_task(queries, num_batches, 1, num_shards, num_batches)
    )
    matches = cogrouped.applyInArrow(
        lambda shard, batch: _search_shard(shard, batch, num_segments, k), _MATCH_SCHEMA
    )
    return top_per_group(matches, ["query_id"], ["distance", "neighbor_id"], k, "rank")


def _prepare_codes(rows: DataFrame) -> tuple[DataFrame, int, int]:
    """Drop nulls and deduplicate by id; return the rows, row count and maximum code length in bytes."""
    non_null_rows = rows.select(F.col("id").cast("long"), "code").dropna()
    rows = materialize(non_null_rows.groupBy("id").agg(F.min("code").alias("code")))
    row_count, max_code_bytes = rows.agg(F.count("*"), F.max(F.length("code"))).first()
    return rows, row_count, max_code_bytes or 0


def _split_codes(rows: pa.Table, num_segments: int) -> np.ndarray:
    padded = b"".join(
        code.ljust(2 * num_segments, b"\0") for code in rows["code"].to_pylist()
    )
    return np.frombuffer(padded, "<u2").reshape(-1, num_segments)


def _search_shard(
    shard: pa.Table, batch: pa.Table, num_segments: int, k: int
) -> pa.Table:
    neighbors_per_query = min(k, len(shard))
    matches = np.empty((len(batch), 2, neighbors_per_query), np.int64)
    if matches.size:
        index = MultiIndex(shard["id"].to_numpy(), _split_codes(shard, num_segments))
        matches[:] = [
            index.nearest(query, k) for query in _split_codes(batch, num_segments)
        ]
    return pa.table(
        {
            "query_id": batch["id"].to_numpy().repeat(neighbors_per_query),
            "neighbor_id": matches[:, 0].ravel(),
            "distance": matches[:, 1].ravel(),
        }
    )

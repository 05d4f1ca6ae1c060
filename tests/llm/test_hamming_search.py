"""Multi-index hashing matches a brute-force search while verifying few candidates."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pigeonhole.llm.hamming_search import MultiIndex, find_nearest_codes, sign_code
from tests.llm.samples import with_conflicting_columns
from tests.support import make_df, values

CODES_SCHEMA = "id long, code binary"


@pytest.mark.parametrize(("length", "k"), [(1, 7), (5, 300), (8, 10)])
def test_nearest_neighbors_match_brute_force(spark, length, k):
    rng = random.Random(length)
    shared_code = rng.randbytes(length)
    rows = [
        (n, shared_code if n % 3 == 0 else rng.randbytes(length))
        for n in range(-100, 150)
    ]
    queries = rows[::17]
    result_df = find_nearest_codes(
        make_df(spark, CODES_SCHEMA, rows),
        make_df(spark, CODES_SCHEMA, queries),
        k,
        100,
        8,
    )
    expected = []
    for query_id, query in queries:
        query_bits = int.from_bytes(query)
        distances = [
            ((query_bits ^ int.from_bytes(code)).bit_count(), n) for n, code in rows
        ]
        expected += [
            (query_id, rank, *neighbor)
            for rank, neighbor in enumerate(sorted(distances)[:k], 1)
        ]
    assert values(result_df, "query_id", "rank", "distance", "neighbor_id") == expected


def test_finds_close_neighbors_after_verifying_few_candidates():
    codes = np.random.default_rng(0).integers(0, 1 << 16, (50_000, 4)).astype(np.uint16)
    codes[1:3] = codes[0] ^ np.array([[3, 1, 1, 1], [1, 1, 1, 0]], np.uint16)
    index = MultiIndex(np.arange(len(codes)), codes)
    assert [array.tolist() for array in index.nearest(codes[0], 3)] == [
        [0, 2, 1],
        [0, 3, 5],
    ]
    assert index.verified < 100


def test_handles_nulls_duplicate_ids_and_short_codes(spark):
    rows = [
        (None, b"\0"),
        (1, None),
        (2, b"\x03"),
        (2, b"\x01"),
        (3, b""),
        (4, b"\0\0\x07"),
    ]
    codes_df = with_conflicting_columns(make_df(spark, CODES_SCHEMA, rows))
    result_df = find_nearest_codes(codes_df, codes_df.where("id IN (1, 3)"), k=9)
    assert values(result_df) == [(3, 2, 1, 2), (3, 3, 0, 1), (3, 4, 3, 3)]


def test_sign_code_sets_bit_for_each_positive_element(spark):
    vectors = [None, [], [1.0, 0.0, None, float("nan"), -1.0, 2.0], [0.0] * 8 + [1.0]]
    vectors_df = make_df(
        spark, "vector array<float>", [(vector,) for vector in vectors]
    )
    codes = [row[0] for row in vectors_df.select(sign_code(F.col("vector"))).collect()]
    assert codes == [None, b"\0", b"\x21", b"\0\x01"]

"""Test graph algorithms on long chains, cycles and dangling nodes."""

from __future__ import annotations

import random

import numpy as np
import pytest

from pigeonhole.operators import graph
from tests.support import make_df, values


@pytest.mark.parametrize("iterations", [0, 1, 7])
def test_page_rank_matches_power_iteration(spark, iterations):
    edges = [(0, 1, 3), (0, 2, 1), (1, 2, 5), (2, 0, 1), (2, 3, 1), (4, 0, 2)]
    weights = np.zeros((6, 6))
    for src, dst, weight in edges:
        weights[src, dst] = weight
    weights[weights.sum(axis=1) == 0] = 1
    expected = np.full(6, 1 / 6)
    for _ in range(iterations):
        expected = 0.15 / 6 + 0.85 * expected @ (
            weights / weights.sum(axis=1, keepdims=True)
        )

    edges_df = make_df(spark, "src bigint, dst bigint, weight bigint", edges)
    scores = values(graph.page_rank(spark.range(6), edges_df, iterations))
    assert [score for _, score in scores] == pytest.approx(expected, rel=1e-12)


def test_shortest_paths_prefer_lower_cost_over_fewer_hops(spark):
    chain = [(n, n + 1, 1) for n in range(12)]
    shortcuts = [(0, 12, 13), (0, 3, 3), (5, 4, 0), (99, 0, 1)]
    edges_df = make_df(spark, "src bigint, dst bigint, cost bigint", chain + shortcuts)
    paths = values(graph.shortest_paths(spark.range(1), edges_df))
    assert paths == [(n, n, n if n < 3 else n - 2) for n in range(13)]


def test_resolve_chains_finds_terminal_nodes_and_detects_cycles(spark):
    chain = [(n, n + 1) for n in range(37)]
    cyclic_chain = [(100, 101), (101, 102), (102, 103), (103, 101)]
    resolved = values(
        graph.resolve_chains(make_df(spark, "src int, dst int", chain + cyclic_chain))
    )
    assert resolved[:37] == [(n, n + 1, 37, 37 - n) for n in range(37)]
    assert resolved[37:] == [(*edge, None, None) for edge in cyclic_chain]


def test_connected_components_on_long_shuffled_chain_and_star(spark):
    chain = random.Random(0).sample(range(60), 60)
    edges = [*zip(chain, chain[1:]), *((200, n) for n in range(100, 130)), (300, 300)]
    components = dict(
        values(graph.connected_components(make_df(spark, "src int, dst int", edges)))
    )
    assert components == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 130), 200], 100
    )

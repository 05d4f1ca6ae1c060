"""Minimum-cost flow from old shards to new ones. Problem size depends only on the shard count."""

from __future__ import annotations

import numpy as np


def min_cost_flow(
    supply: np.ndarray, capacity: np.ndarray, cost: np.ndarray
) -> np.ndarray:
    """Return the source-to-sink flow matrix that assigns all `supply` at minimum total `cost`.

    All values are non-negative integers. Zero-cost edges are saturated first. The remainder uses
    successive shortest paths, which may cancel earlier flow where that lowers the cost.
    """
    if supply.sum() > capacity.sum():
        raise ValueError(
            f"{supply.sum()} bytes do not fit in a capacity of {capacity.sum()}"
        )
    supply = supply.copy()
    capacity = capacity.copy()
    flow = np.zeros(cost.shape, np.int64)
    zero_cost_edges = iter(np.argwhere(cost == 0)[:, :, None].tolist())
    while supply.any():
        sources, sinks = next(zero_cost_edges, None) or _shortest_path(
            supply, capacity, cost, flow
        )
        reverse_edges = sources[1:], sinks[:-1]
        bottleneck = min(supply[sources[0]], capacity[sinks[-1]], *flow[reverse_edges])
        flow[sources, sinks] += bottleneck
        flow[reverse_edges] -= bottleneck
        supply[sources[0]] -= bottleneck
        capacity[sinks[-1]] -= bottleneck
    return flow


def _shortest_path(
    supply: np.ndarray, capacity: np.ndarray, cost: np.ndarray, flow: np.ndarray
) -> tuple[list[int], list[int]]:
    """Return the sources and sinks on the cheapest augmenting path, using Bellman-Ford."""
    source_dist = np.where(supply > 0, 0, np.inf)
    sink_dist = np.full(len(capacity), np.inf)
    prev_sink = np.full(len(supply), -1)
    prev_source = np.full(len(capacity), -1)
    while _relax(sink_dist, prev_source, source_dist + cost.T):
        _relax(source_dist, prev_sink, np.where(flow > 0, sink_dist - cost, np.inf))
    sources, sinks = [], []
    sink = np.where(capacity > 0, sink_dist, np.inf).argmin()
    while sink >= 0:
        sinks.insert(0, sink)
        sources.insert(0, prev_source[sink])
        sink = prev_sink[sources[0]]
    return sources, sinks


def _relax(
    distances: np.ndarray, predecessors: np.ndarray, candidates: np.ndarray
) -> bool:
    """Relax distances in place with the row minima of `candidates`; return whether any improved."""
    improved = candidates.min(axis=1) < distances
    distances[improved], predecessors[improved] = candidates[improved].min(
        axis=1
    ), candidates[improved].argmin(axis=1)
    return improved.any()

"""Gradient-boosted trees for binary classification, with per-feature monotonic constraints."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from pigeonhole.llm.training import logistic

_NODE_DTYPE = np.dtype(
    [("feature", "i4"), ("threshold", "f8"), ("left", "i4"), ("value", "f8")]
)


@dataclass(frozen=True)
class Forest:
    """A tree ensemble with all nodes stored in one array.

    A right child is stored directly after its left sibling. A leaf has an infinite threshold and is
    its own left child, so all rows traverse all trees in `depth` vectorized, branch-free steps.
    """

    nodes: np.ndarray
    roots: np.ndarray
    depth: int

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds of the positive class for each row of features."""
        node_ids = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            values = np.take_along_axis(
                features, self.nodes["feature"][node_ids], axis=1
            )
            node_ids = self.nodes["left"][node_ids] + (
                values > self.nodes["threshold"][node_ids]
            )
        return self.nodes["value"][node_ids].sum(axis=1)


@dataclass(frozen=True)
class Booster:
    """Newton boosting with exact splits (Chen and Guestrin, 2016)."""

    trees: int = 40
    depth: int = 3
    rate: float = 0.3
    penalty: float = 1.0
    least_gain: float = 0.1

    def fit(
        self, features: np.ndarray, labels: np.ndarray, constraints: Sequence[int]
    ) -> Forest:
        """Fit the ensemble to labels in [0, 1]. With no training rows, every margin is 0.

        `constraints` sets the margin's monotonicity in each feature: 1 for non-decreasing, -1 for
        non-increasing and 0 for unconstrained.
        """
        nodes = []
        roots = []
        margins = np.zeros(len(features))
        sorted_indices = np.argsort(features, axis=0, kind="stable").T
        for _ in range(self.trees):
            probabilities = logistic(margins)
            grad_stats = np.stack(
                [labels - probabilities, probabilities * (1 - probabilities)]
            )
            roots.append(len(nodes))
            nodes.append(None)
            tree = _Tree(
                self, features, grad_stats, np.asarray(constraints), nodes, margins
            )
            tree.grow(roots[-1], sorted_indices, self.depth, -np.inf, np.inf)
        return Forest(np.array(nodes, _NODE_DTYPE), np.array(roots), self.depth)


@dataclass(frozen=True)
class _Tree:
    """Builds a single tree in `nodes`. `slopes` holds each row's residual and Hessian."""

    booster: Booster
    rows: np.ndarray
    slopes: np.ndarray
    directions: np.ndarray
    nodes: list
    margins: np.ndarray

    def grow(
        self, node_id: int, row_indices: np.ndarray, depth: int, low: float, high: float
    ) -> None:
        """Build the subtree at `node_id` from `row_indices`, which is presorted by each feature.

        Leaf values are bounded by `low` and `high`. A split on a constrained feature divides that
        range between the children, so later splits cannot violate monotonicity.
        """
        split = (
            self._best_split(row_indices, low, high)
            if depth and row_indices.shape[1] > 1
            else None
        )
        if split is None:
            value, _ = self._leaf(self.slopes[:, row_indices[0]].sum(axis=1), low, high)
            self.nodes[node_id] = 0, np.inf, node_id, self.booster.rate * value
            self.margins[row_indices[0]] += self.booster.rate * value
            return
        feature, threshold, midpoint = split
        left_id = len(self.nodes)
        self.nodes[node_id] = feature, threshold, left_id, 0.0
        self.nodes.extend([None, None])
        lower_range = (low, midpoint)
        upper_range = (midpoint, high)
        full_range = (low, high)
        child_bounds = {
            1: (lower_range, upper_range),
            -1: (upper_range, lower_range),
            0: (full_range, full_range),
        }
        goes_right = self.rows[row_indices, feature] > threshold
        for side, bounds in enumerate(child_bounds[self.directions[feature]]):
            child_indices = row_indices[goes_right == side].reshape(
                len(row_indices), -1
            )
            self.grow(left_id + side, child_indices, depth - 1, *bounds)

    def _leaf(
        self, sums: np.ndarray, low: float, high: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the optimal leaf value within the bounds and its loss reduction."""
        residual = sums[0]
        hessian = sums[1] + self.booster.penalty
        value = np.clip(residual / hessian, low, high)
        return value, value * (residual - hessian * value / 2)

    def _best_split(
        self, row_indices: np.ndarray, low: float, high: float
    ) -> tuple | None:
        values = np.take_along_axis(self.rows.T, row_indices, axis=1)
        sums = self.slopes.take(row_indices, axis=1).cumsum(axis=2)
        left_value, left_gain = self._leaf(sums[..., :-1], low, high)
        right_value, right_gain = self._leaf(sums[..., -1:] - sums[..., :-1], low, high)
        is_valid = (np.diff(values) > 0) & (
            self.directions[:, None] * (right_value - left_value) >= 0
        )
        gains = np.where(is_valid, left_gain + right_gain, -np.inf)
        best = feature, index = np.unravel_index(gains.argmax(), gains.shape)
        if (
            gains[best]
            < self._leaf(sums[:, 0, -1], low, high)[1] + self.booster.least_gain
        ):
            return None
        return (
            feature,
            values[feature, index : index + 2].mean(),
            (left_value[best] + right_value[best]) / 2,
        )

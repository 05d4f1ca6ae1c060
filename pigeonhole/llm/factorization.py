"""A factorization machine (Rendle, 2010) for binary classification on sparse features.

Each feature has a linear weight and a latent vector, and each pair of features contributes the dot
product of their vectors. The sum over all pairs is half the difference between the square of the
sum and the sum of squares, so the cost per row is linear rather than quadratic in its features.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from pigeonhole.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    segment_sums,
)
from pigeonhole.llm.training import logistic


@dataclass(frozen=True)
class SparseRows:
    """Feature indices and values in CSR layout, with the row offsets in `bounds`."""

    features: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def take(self, row_indices: np.ndarray) -> SparseRows:
        """Return the rows at the given indices."""
        lengths = np.diff(self.bounds)[row_indices]
        indices = concat_ranges(self.bounds[row_indices], lengths)
        return SparseRows(
            self.features[indices], self.values[indices], lengths_to_offsets(lengths)
        )


@dataclass(frozen=True)
class FactorizationMachine:
    """Model configuration. Weights are a flat array of each feature's weight and latent vector."""

    features: int
    rank: int
    penalty: float = 1e-3

    def initial_weights(self, seed: int) -> np.ndarray:
        """Initialize with small random latent vectors, since zero vectors would have no gradient."""
        weights = np.random.default_rng(seed).normal(
            0, 0.01, (self.features, 1 + self.rank)
        )
        weights[:, 0] = 0
        return weights.astype(np.float32).ravel()

    def _forward(self, weights: np.ndarray, rows: SparseRows) -> tuple[np.ndarray, ...]:
        terms = weights.reshape(self.features, -1).take(rows.features, axis=0)
        terms *= rows.values[:, None]
        sums = segment_sums(terms, rows.bounds, terms.dtype)
        sum_squares = segment_sums(
            np.einsum("ij,ij->i", terms[:, 1:], terms[:, 1:]), rows.bounds, float
        )
        return (
            terms,
            sums,
            sums[:, 0] + ((sums[:, 1:] ** 2).sum(axis=1) - sum_squares) / 2,
        )

    def margins(self, weights: np.ndarray, rows: SparseRows) -> np.ndarray:
        """Return the log-odds of the positive class for each row."""
        return self._forward(weights, rows)[2]

    def gradient(
        self, weights: np.ndarray, rows: SparseRows, labels: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the mean L2-regularized log loss.

        Each row's regularization is `penalty` times half the sum of its squared terms.
        """
        terms, sums, margins = self._forward(weights, rows)
        row_ids = segment_ids(rows.bounds)
        grads = sums.take(row_ids, axis=0) - terms
        grads[:, 0] = 1
        grads *= (logistic(margins) - labels).astype(terms.dtype)[row_ids, None]
        grads += self.penalty * terms
        grads *= rows.values[:, None] / len(labels)
        weight_indices = rows.features[:, None] * (1 + self.rank) + np.arange(
            1 + self.rank
        )
        gradient = np.zeros_like(weights)
        np.add.at(gradient, weight_indices.ravel(), grads.ravel())
        return gradient

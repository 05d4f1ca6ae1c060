"""Map subword ids to embedding rows and token classes for a language model.

A full-vocabulary softmax would cost a thousand times as much as the rest of a small network.
Instead, the network predicts the next token's class (Goodman, "Classes for fast maximum entropy
training", 2001), and the token's probability within that class is estimated from bigram counts in
the training texts. The probabilities of all ids still sum to one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_CLUSTERING_STEPS = 30
# Pseudo-count of the within-class unigram prior, which dominates when bigram counts are sparse.
_PRIOR_PAIRS = 20
_UNUSED_ROW = 1e-12


def assign_embedding_rows(counts: np.ndarray, num_rows: int) -> np.ndarray:
    """Assign each id an embedding row by descending count. The rarest ids share the last row."""
    ranks = np.argsort(np.argsort(-counts, kind="stable"))
    return np.minimum(ranks, num_rows - 1).astype(np.int32)


def cluster_tokens(bigram_counts: np.ndarray, num_classes: int) -> np.ndarray:
    """Assign a class to each row of `bigram_counts`, grouping rows with similar distributions.

    Tokens with similar predecessors cluster together, which makes their class predictable. Uses
    k-means with KL divergence, initialized from the most frequent rows. An empty class is reseeded
    with the most frequent row whose class has other members.
    """
    counts = bigram_counts + 0.01
    centroids = counts[:num_classes]
    for _ in range(_CLUSTERING_STEPS):
        log_likelihoods = (
            counts @ np.log(centroids / centroids.sum(axis=1, keepdims=True)).T
        )
        assignments = log_likelihoods.argmax(axis=1)
        for empty_class in np.setdiff1d(np.arange(num_classes), assignments):
            in_shared_class = np.bincount(assignments)[assignments] > 1
            assignments[in_shared_class.argmax()] = empty_class
        centroids = _sum_by_class(counts, assignments, num_classes)
    return assignments


def _sum_by_class(
    counts: np.ndarray, row_classes: np.ndarray, num_classes: int
) -> np.ndarray:
    return np.eye(num_classes)[row_classes].T @ counts


def previous_token_rows(
    rows: np.ndarray, offsets: np.ndarray, start_row: int, num_contexts: int
) -> np.ndarray:
    """Return the row of each token's predecessor in its text. Rare rows share the last context."""
    previous_rows = np.roll(rows, 1)
    previous_rows[offsets[:-1]] = start_row
    return np.minimum(previous_rows, num_contexts - 1, out=previous_rows)


@dataclass(frozen=True)
class Vocabulary:
    """A class-based vocabulary. The last id is the end token and also the start-of-text context.

    Attributes:
        rows: Each id's embedding row.
        classes: Each id's class.
        log_shares: Log P(id | row), which is nonzero only for rare ids that share a row.
        log_row_shares: Log P(row | class, previous row), with one column per previous row.
    """

    rows: np.ndarray
    classes: np.ndarray
    log_shares: np.ndarray
    log_row_shares: np.ndarray

    @classmethod
    def of(
        cls,
        counts: np.ndarray,
        rows: np.ndarray,
        bigram_counts: np.ndarray,
        num_classes: int,
    ) -> Vocabulary:
        """Cluster tokens and estimate within-class probabilities, smoothed so that none is zero."""
        row_classes = cluster_tokens(bigram_counts, num_classes)
        smoothed_counts = counts + 0.5
        row_counts = np.maximum(
            np.bincount(rows, smoothed_counts, len(bigram_counts)), _UNUSED_ROW
        )
        prior = row_counts / np.bincount(row_classes, row_counts)[row_classes]
        smoothed_bigrams = bigram_counts + _PRIOR_PAIRS * prior[:, None]
        row_probs = (
            smoothed_bigrams
            / _sum_by_class(smoothed_bigrams, row_classes, num_classes)[row_classes]
        )
        return cls(
            rows,
            row_classes[rows].astype(np.int32),
            np.log(smoothed_counts / row_counts[rows]),
            np.log(row_probs).astype(np.float32),
        )

    def log_shares_of_class(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each token's log probability given its class and the previous token."""
        token_rows = self.rows.take(ids)
        num_contexts = self.log_row_shares.shape[1]
        flat_indices = token_rows * num_contexts + previous_token_rows(
            token_rows, offsets, self.rows[-1], num_contexts
        )
        return self.log_row_shares.take(flat_indices) + self.log_shares.take(ids)

"""Quality classifier using a factorisation machine on hashed words, text statistics and metadata."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pigeonhole.llm.arrays import segment_ids
from pigeonhole.llm.factorization import FactorizationMachine, SparseRows
from pigeonhole.llm.frames import make_text_udf, expand_struct
from pigeonhole.llm.text_statistics import FEATURES, features, compute_text_statistics
from pigeonhole.llm.training import (
    Batches,
    run_parallel_adam,
    sample_labelled_documents,
    logistic,
)
from pigeonhole.llm.words import WordSpans
from pigeonhole.scratch import discarding_intermediates, materialize

# Feature vector layout: bias term, text statistics, metadata buckets, word buckets.
_METADATA_OFFSET = 1 + len(FEATURES)
_METADATA_BUCKETS = 1024
_WORD_OFFSET = _METADATA_OFFSET + _METADATA_BUCKETS

# With a larger norm, word features overfit small datasets before the text statistics are learned.
_WORD_VECTOR_LENGTH = 0.25

_EXAMPLES_PER_STEP = 64
_EXAMPLES_PER_TASK = 2500
# Tasks with few examples make multiple passes to reach roughly this many gradient steps.
_MIN_STEPS = 40


@dataclass(frozen=True)
class QualityClassifier:
    """A trained quality model. `metadata` holds SQL expressions used as categorical features."""

    machine: FactorizationMachine
    weights: np.ndarray
    metadata: Sequence[str]

    @classmethod
    def learn(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        metadata: Sequence[str] = (),
        max_examples: int = 20_000,
        word_buckets: int = 1 << 15,
        rank: int = 7,
        epochs: int = 4,
        learning_rate: float = 0.03,
        seed: int = 0,
    ) -> QualityClassifier:
        """Train on up to `max_examples` documents with a binary `label`.

        Training runs on the executors. With no labelled examples, every document scores 0.5.
        """
        machine = FactorizationMachine(_WORD_OFFSET + word_buckets, rank)
        features_udf = make_text_udf(
            partial(_extract_feature_lists, machine),
            "features array<int>, values array<float>",
        )
        sample = F.broadcast(sample_labelled_documents(documents, labels, max_examples))
        with discarding_intermediates(documents.sparkSession):
            examples = materialize(
                documents.select(
                    "doc_id", "text", _hash_metadata(metadata).alias("categories")
                )
                .join(sample, "doc_id")
                .select(
                    "doc_id", "label", features_udf("text", "categories").alias("row")
                )
                .groupBy("doc_id", "label")
                .agg(F.min("row").alias("row"))
            )
            num_tasks = math.ceil(examples.count() / _EXAMPLES_PER_TASK)
            weights = machine.initial_weights(seed)
            if not num_tasks:
                return cls(machine, np.zeros_like(weights), metadata)
            examples = examples.repartitionById(
                num_tasks, F.pmod(F.hash("doc_id"), F.lit(num_tasks))
            )
            examples = examples.sortWithinPartitions("doc_id").select("label", "row.*")
            for epoch in range(epochs):
                gradient_fn = partial(_iter_gradients, machine, seed + epoch)
                weights = run_parallel_adam(
                    examples, weights, gradient_fn, learning_rate * (1 - epoch / epochs)
                )
        return cls(machine, weights, metadata)

    def score(self, documents: DataFrame) -> DataFrame:
        """Add a `score` column with the predicted probability of label 1.

        Rows are scored independently on their full text and metadata, without a shuffle, so ids and
        duplicates have no effect. Null text is treated as empty; null metadata is its own category.
        """
        machine = self.machine
        weights = documents.sparkSession.sparkContext.broadcast(self.weights)

        def score_batch(texts: list[bytes], categories: pa.Array) -> dict:
            rows = _extract_features(machine, texts, categories)
            return {"score": logistic(machine.margins(weights.value, rows))}

        score_col = make_text_udf(score_batch, "score double")(
            "text", _hash_metadata(self.metadata)
        )
        return expand_struct(documents, score_col)


def _hash_metadata(metadata: Sequence[str]) -> Column:
    hashes = (
        F.xxhash64(F.lit(expression), F.expr(expression)) for expression in metadata
    )
    return F.array(*(F.pmod(h, F.lit(_METADATA_BUCKETS)) for h in hashes)).cast(
        "array<long>"
    )


def _extract_features(
    machine: FactorizationMachine, texts: list[bytes], categories: pa.Array
) -> SparseRows:
    """Build sparse features, weighting words by sqrt(term frequency) to normalise for length."""
    row_starts = np.arange(len(texts) + 1) * machine.features
    words = WordSpans.of([text.lower() for text in texts])
    buckets = (words.hashes() % (machine.features - _WORD_OFFSET)).view(np.int64)
    word_indices, counts = np.unique(
        row_starts[segment_ids(words.bounds)] + buckets, return_counts=True
    )
    dense_values = np.column_stack(
        [np.ones(len(texts)), _scale_features(features(compute_text_statistics(texts)))]
    )
    category_indices = (
        categories.flatten().to_numpy().reshape(len(texts), -1) + _METADATA_OFFSET
    )
    flat_indices = np.concatenate(
        [
            (row_starts[:-1, None] + np.arange(_METADATA_OFFSET)).ravel(),
            (row_starts[:-1, None] + category_indices).ravel(),
            word_indices + _WORD_OFFSET,
        ]
    )
    term_frequencies = counts / words.counts[word_indices // machine.features]
    word_values = _WORD_VECTOR_LENGTH * np.sqrt(term_frequencies)
    values = np.concatenate(
        [dense_values.ravel(), np.ones(category_indices.size), word_values]
    )
    order = np.argsort(flat_indices, kind="stable")
    flat_indices = flat_indices[order]
    values = values[order].astype(np.float32)
    return SparseRows(
        flat_indices % machine.features,
        values,
        np.searchsorted(flat_indices, row_starts),
    )


def _scale_features(values: np.ndarray) -> np.ndarray:
    """Scale counts and ratios to [0, 2), with the highest resolution for small values."""
    roots = np.sqrt(values)
    return 2 * roots / (1 + roots)


def _extract_feature_lists(
    machine: FactorizationMachine, texts: list[bytes], categories: pa.Array
) -> dict:
    rows = _extract_features(machine, texts, categories)
    return {
        "features": pa.ListArray.from_arrays(
            rows.bounds, rows.features.astype(np.int32)
        ),
        "values": pa.ListArray.from_arrays(rows.bounds, rows.values),
    }


def _iter_gradients(
    machine: FactorizationMachine, seed: int, weights: np.ndarray, batches: Batches
) -> Iterator[np.ndarray]:
    shuffle = np.random.default_rng(seed).permutation
    for batch in batches:
        feature_ids, values = (
            batch[name].flatten().to_numpy() for name in ("features", "values")
        )
        rows = SparseRows(feature_ids, values, batch["features"].offsets.to_numpy())
        labels = batch["label"].to_numpy()
        steps_per_pass = math.ceil(len(labels) / _EXAMPLES_PER_STEP)
        for _ in range(max(1, _MIN_STEPS // steps_per_pass)):
            for minibatch in np.array_split(shuffle(len(labels)), steps_per_pass):
                yield machine.gradient(weights, rows.take(minibatch), labels[minibatch])

"""Distributed gradient descent and sampling of labelled training documents."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Batches = Iterable[pa.RecordBatch]

_SLICE_SIZE = 1 << 14
_SLICE_SCHEMA = "start long, values binary"


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    """Sample up to `max_documents` document ids by hash, each with its `label` in [0, 1].

    `labels` has `doc_id` and `label` columns. Null labels are ignored and duplicates are averaged.
    """
    return (
        labels.groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .where("label IS NOT NULL")
        .join(documents.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
    )


def logistic(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def sum_over_partitions(
    df: DataFrame, partition_fn: Callable[[Batches], np.ndarray], size: int
):
    """Apply `partition_fn` to each partition and sum the resulting vectors of length `size`.

    The vectors are split into slices that are summed in parallel, so only the total is collected.
    """

    def emit_slices(batches: Batches) -> Iterator[pa.RecordBatch]:
        vector = partition_fn(batches).astype(np.float64)
        starts = range(0, size, _SLICE_SIZE)
        values = [vector[start : start + _SLICE_SIZE].tobytes() for start in starts]
        yield pa.record_batch({"start": starts, "values": values})

    def sum_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            total += sum(np.frombuffer(value.as_buffer()) for value in batch["values"])
        yield pa.record_batch(
            {"start": batch["start"][:1], "values": [total.tobytes()]}
        )

    vector = np.zeros(size)
    slices = (
        df.mapInArrow(emit_slices, _SLICE_SCHEMA)
        .groupBy("start")
        .applyInArrow(sum_slices, _SLICE_SCHEMA)
    )
    for start, values in slices.collect():
        vector[start : start + _SLICE_SIZE] = np.frombuffer(values)
    return vector


def run_parallel_adam(
    df: DataFrame,
    weights: np.ndarray,
    gradient_fn: Callable[[np.ndarray, Batches], Iterable[np.ndarray]],
    learning_rate: float,
) -> np.ndarray:
    """Run Adam on each partition, starting from `weights`, and average the resulting weights.

    `gradient_fn` yields one gradient per minibatch; the weights it receives are updated in place
    between minibatches. The average is weighted by each task's step count. Tasks are stateless, so
    they are safe to retry.
    """
    broadcast_weights = df.sparkSession.sparkContext.broadcast(weights)

    def train_partition(batches: Batches) -> np.ndarray:
        local_weights = broadcast_weights.value.copy()
        first_moment = np.zeros_like(local_weights)
        second_moment = np.zeros_like(local_weights)
        steps = 0
        for steps, gradient in enumerate(gradient_fn(local_weights, batches), 1):
            # Keep the moments of unused weights from decaying to subnormal floats, which are slow.
            gradient += 1e-15
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.005 * (gradient * gradient - second_moment)
            bias_corrected_rate = (
                learning_rate * math.sqrt(1 - 0.995**steps) / (1 - 0.9**steps)
            )
            local_weights -= (
                bias_corrected_rate * first_moment / (np.sqrt(second_moment) + 1e-7)
            )
        return np.append(steps * (local_weights - broadcast_weights.value), steps)

    total = sum_over_partitions(df, train_partition, len(weights) + 1)
    broadcast_weights.destroy()
    return (weights + total[:-1] / max(total[-1], 1)).astype(weights.dtype)

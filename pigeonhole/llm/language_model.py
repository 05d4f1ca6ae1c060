"""Train a causal self-attention model on a corpus, and score every document with it.

Texts are tokenised once and materialized. Both the vocabulary counts and gradient descent cover
every token of every training document. Texts are processed in overlapping sliding windows. Each
window predicts only the tokens that the previous one did not, so each token is scored exactly once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pigeonhole.llm.arrays import lengths_to_offsets, concat_ranges, segment_sums
from pigeonhole.llm.attention import AttentionNetwork
from pigeonhole.llm.frames import carried, share, make_text_udf, unpack_passthrough
from pigeonhole.llm.subwords import SubwordTokenizer, broadcast_tokenizer
from pigeonhole.llm.training import Batches, run_parallel_adam, sum_over_partitions
from pigeonhole.llm.vocabulary import (
    Vocabulary,
    assign_embedding_rows,
    previous_token_rows,
)
from pigeonhole.llm.words import iter_text_chunks
from pigeonhole.scratch import materialize

_TOKEN_ID_DTYPE = np.dtype("<u2")
_WINDOWS_PER_BATCH = 128
_CONTEXT_ROWS = 512
_TOKENS_PER_TASK = 4_000_000


@dataclass(frozen=True)
class LanguageModel:
    """An attention network with its trained weights and vocabulary."""

    network: AttentionNetwork
    weights: np.ndarray
    vocabulary: Vocabulary

    def log10_probabilities(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each text, given as an EOS-terminated slice of `ids`."""
        windows, targets, window_offsets = _build_windows(
            self.network, self.vocabulary, ids, offsets
        )
        window_log_probs = np.empty(len(windows))
        for start in range(0, len(windows), _WINDOWS_PER_BATCH):
            batch = slice(start, start + _WINDOWS_PER_BATCH)
            log_probs = self.network.log_probabilities(
                self.weights, windows[batch], targets[batch]
            )
            window_log_probs[batch] = log_probs.sum(axis=1)
        in_class_log_probs = segment_sums(
            self.vocabulary.log_shares_of_class(ids, offsets), offsets, float
        )
        return (
            segment_sums(window_log_probs, window_offsets, float) + in_class_log_probs
        ) / math.log(10)


def attention_scores(
    documents: DataFrame,
    is_training: Column,
    network: AttentionNetwork = AttentionNetwork(),
    tokenizer_path: str | None = None,
    **train_options,
) -> DataFrame:
    """Train on the documents where `is_training` is true, then score all documents. See `train`.

    Returns every row with `text` dropped and with `n_subwords` and `score` added. The score is the
    log10 probability of all subwords plus the EOS token. A null or empty text is encoded as EOS
    only, and long texts are not truncated. Duplicate rows count once per occurrence, and ids may be
    null. With no training documents, all classes are equally likely.
    """
    tokenizer = broadcast_tokenizer(documents.sparkSession, tokenizer_path)
    encoded = materialize(
        documents.select(
            carried(documents, "text"),
            is_training.alias("learns"),
            F.xxhash64("doc_id", "text").alias("draw"),
            encode(F.col("text"), tokenizer).alias("ids"),
        ).withColumn(
            "n_subwords", F.expr(f"length(ids) div {_TOKEN_ID_DTYPE.itemsize}")
        )
    )
    model = train(
        encoded.where("learns"), tokenizer.value.size + 1, network, **train_options
    )
    broadcast_model = share(documents.sparkSession, model)
    return unpack_passthrough(
        encoded.withColumn("score", score(F.col("ids"), broadcast_model)),
        "n_subwords",
        "score",
    )


def encode(text: Column, tokenizer: Broadcast[SubwordTokenizer]) -> Column:
    """Encode a text as its subword ids followed by the EOS id, using two bytes per id."""
    eos_id = tokenizer.value.size
    if eos_id > np.iinfo(_TOKEN_ID_DTYPE).max:
        raise ValueError(f"the tokenizer has {eos_id} ids, which do not fit in 16 bits")

    def encode_batch(texts: list[bytes]) -> dict:
        token_ids = tokenizer.value.encode(texts)
        return {
            "ids": [
                np.append(ids, eos_id).astype(_TOKEN_ID_DTYPE).tobytes()
                for ids in token_ids
            ]
        }

    return make_text_udf(encode_batch, "ids binary")(text)["ids"]


def score(ids: Column, model: Broadcast[LanguageModel]) -> Column:
    """Return the log10 probability of an encoded text."""

    def score_batch(texts: list[bytes]) -> dict:
        return {"score": model.value.log10_probabilities(*_concat_token_ids(texts))}

    return make_text_udf(score_batch, "score double")(ids)["score"]


def train(
    encoded: DataFrame,
    size: int,
    network: AttentionNetwork,
    parts: int = 6,
    epochs: int = 1,
    learning_rate: float = 0.02,
    seed: int = 0,
) -> LanguageModel:
    """Fit a model on rows with token `ids` below `size`, `n_subwords` and a random `draw`.

    Each epoch processes all rows in `parts` random splits. Weights are averaged across tasks after
    each split, and the learning rate decays linearly from `learning_rate` towards 0.
    """
    vocabulary = _fit_vocabulary(encoded.select("ids"), size, network)
    # Each task needs enough local steps to make progress before the weights are averaged.
    num_tasks = max(
        1, (encoded.agg(F.sum("n_subwords")).first()[0] or 0) // _TOKENS_PER_TASK
    )

    def iter_gradients(weights: np.ndarray, batches: Batches) -> Iterator[np.ndarray]:
        shuffle = np.random.default_rng(seed).permutation
        for ids, offsets in _iter_token_chunks(batches):
            windows, targets, _ = _build_windows(network, vocabulary, ids, offsets)
            num_steps = math.ceil(len(windows) / _WINDOWS_PER_BATCH)
            for batch in np.array_split(shuffle(len(windows)), num_steps):
                yield network.gradient(weights, windows[batch], targets[batch])

    weights = network.initial_weights(seed)
    for round_index in range(parts * epochs):
        split = encoded.where(
            F.pmod("draw", F.lit(parts)) == round_index % parts
        ).select("ids")
        decayed_rate = learning_rate * (1 - round_index / (parts * epochs))
        weights = run_parallel_adam(
            split.coalesce(num_tasks), weights, iter_gradients, decayed_rate
        )
    return LanguageModel(network, weights, vocabulary)


def _fit_vocabulary(
    encoded: DataFrame, size: int, network: AttentionNetwork
) -> Vocabulary:
    def count_tokens(batches: Batches) -> np.ndarray:
        chunk_counts = (
            np.bincount(ids, minlength=size) for ids, _ in _iter_token_chunks(batches)
        )
        return sum(chunk_counts, np.zeros(size))

    token_counts = sum_over_partitions(encoded, count_tokens, size)
    embedding_rows = assign_embedding_rows(token_counts, network.inputs)
    num_cells = network.inputs * _CONTEXT_ROWS

    def count_bigrams(batches: Batches) -> np.ndarray:
        counts = np.zeros(num_cells, np.int64)
        for ids, offsets in _iter_token_chunks(batches):
            current_rows = embedding_rows.take(ids)
            previous_rows = previous_token_rows(
                current_rows, offsets, embedding_rows[-1], _CONTEXT_ROWS
            )
            np.add.at(counts, current_rows * _CONTEXT_ROWS + previous_rows, 1)
        return counts

    bigram_counts = sum_over_partitions(encoded, count_bigrams, num_cells).reshape(
        -1, _CONTEXT_ROWS
    )
    return Vocabulary.of(token_counts, embedding_rows, bigram_counts, network.classes)


def _concat_token_ids(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    offsets = (
        lengths_to_offsets([len(text) for text in texts]) // _TOKEN_ID_DTYPE.itemsize
    )
    return np.frombuffer(b"".join(texts), _TOKEN_ID_DTYPE).astype(np.intp), offsets


def _iter_token_chunks(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    return (
        _concat_token_ids(texts)
        for batch in batches
        for texts in iter_text_chunks(batch["ids"])
    )


def _build_windows(
    network: AttentionNetwork,
    vocabulary: Vocabulary,
    ids: np.ndarray,
    offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the input windows, their target classes, and the offsets of each text's windows.

    Each text is padded to a multiple of the stride, and left-padded to fill its first window.
    """
    stride, lengths = network.stride, np.diff(offsets)
    window_counts = -(-lengths // stride)
    pad_strides = network.context // stride
    first_strides = lengths_to_offsets(window_counts + pad_strides) + pad_strides
    positions = concat_ranges(first_strides[:-1] * stride, lengths)
    inputs = np.full(first_strides[-1] * stride, vocabulary.rows[-1])
    targets = np.full_like(inputs, -1)
    inputs[positions], targets[positions] = vocabulary.rows.take(
        ids
    ), vocabulary.classes.take(ids)
    stride_indices = concat_ranges(first_strides[:-1], window_counts)
    starts = (stride_indices + 1) * stride - 1 - network.context
    windows = sliding_window_view(inputs, network.context)[starts]
    return (
        windows,
        targets.reshape(-1, stride)[stride_indices],
        lengths_to_offsets(window_counts),
    )

"""Baseline unigram language model based on word frequencies in the training texts."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pigeonhole.llm.arrays import lengths_to_offsets, is_group_start, segment_sums
from pigeonhole.llm.blocks import DocumentBlocks
from pigeonhole.llm.counting import aggregate_counts, totals
from pigeonhole.llm.frames import (
    PASSTHROUGH_COLUMN,
    carried,
    settled,
    unpack_passthrough,
)
from pigeonhole.llm.words import WordSpans, iter_text_chunks

_END_TOKEN = 0


def unigram_scores(
    documents: DataFrame, is_training: Column, smoothing: float = 0.5
) -> DataFrame:
    """Score all documents with a unigram model fitted on the rows where `is_training` is true.

    Tokens are the ASCII-lowercased words plus one end token. Each adds
    `log10((c + smoothing) / (N + smoothing * (V + 1)))` to `base_score`, where `c` is its training
    count, `N` is the total number of training tokens and `V` is the vocabulary size.

    Every row is returned without its `text`, and with `n_tokens`, `n_known` (tokens with `c > 0`),
    `train_tokens` (`N`) and `base_score`. A null or empty text has only the end token, and long
    texts are not truncated. Rows are not deduplicated, and ids do not affect the scores.
    """
    training_flag = F.coalesce(is_training, F.lit(False)).alias("learns")
    blocks = DocumentBlocks.of(
        documents.select("doc_id", "text", training_flag, carried(documents, "text"))
    )
    schema = blocks.carried_and(
        "n_tokens long, n_known long, log_counts double, types double"
    )

    def score_block(block: pa.Table, global_counts: pa.Table) -> dict:
        keys, lengths = _hash_tokens(block)
        encoded = pa.array(keys).dictionary_encode()
        offsets = lengths_to_offsets(lengths)
        counts = totals(encoded.dictionary.to_numpy(), global_counts)
        token_indices = encoded.indices.to_numpy()
        return {
            PASSTHROUGH_COLUMN: block[PASSTHROUGH_COLUMN],
            "n_tokens": lengths,
            "n_known": segment_sums((counts > 0)[token_indices], offsets),
            "log_counts": segment_sums(
                np.log10(counts + smoothing)[token_indices], offsets, float
            ),
            # Summing 1 / count over all training tokens gives the vocabulary size.
            "types": segment_sums(
                (1 / np.maximum(counts, 1))[token_indices], offsets, float
            ),
        }

    global_counts = aggregate_counts(blocks, _count_training_tokens, key_space=1 << 63)
    doc_stats = settled(
        documents.sparkSession,
        lambda: blocks.resume(global_counts, score_block, schema),
    )
    doc_stats = unpack_passthrough(
        doc_stats, "n_tokens", "n_known", "log_counts", "types"
    )
    training_totals = (
        doc_stats.where("learns").agg(F.sum("n_tokens"), F.sum("types")).first()
    )
    total_tokens, vocab_size = (round(value or 0) for value in training_totals)
    log_total = math.log10(total_tokens + smoothing * (vocab_size + 1))
    scores = {
        "train_tokens": F.lit(total_tokens).cast("long"),
        "base_score": F.col("log_counts") - F.col("n_tokens") * log_total,
    }
    return unpack_passthrough(
        doc_stats.withColumns(scores), "n_tokens", "n_known", *scores
    )


def _hash_tokens(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return a 63-bit hash of each token in a block, and the token count of each text."""
    keys, lengths = [], []
    for texts in iter_text_chunks(block["text"]):
        words = WordSpans.of([text.lower() for text in texts])
        keys.append(np.insert(words.hashes() >> 1, words.bounds[1:], _END_TOKEN))
        lengths.append(words.counts + 1)
    return np.concatenate(keys), np.concatenate(lengths)


def _count_training_tokens(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    keys, lengths = _hash_tokens(block)
    is_training = (
        block[PASSTHROUGH_COLUMN]
        .combine_chunks()
        .field("learns")
        .to_numpy(zero_copy_only=False)
    )
    # Pack the training flag into the lowest bit so a single sort handles both keys and flags.
    packed_keys = np.sort(keys << 1 | np.repeat(is_training, lengths))
    starts = np.flatnonzero(is_group_start(packed_keys >> 1))
    return packed_keys[starts] >> 1, np.add.reduceat(packed_keys & 1, starts)

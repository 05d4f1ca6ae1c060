"""The language model is normalized, causal and learns from context; the unigram baseline is exact."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pigeonhole.llm.arrays import lengths_to_offsets
from pigeonhole.llm.attention import AttentionNetwork
from pigeonhole.llm.language_model import LanguageModel, attention_scores
from pigeonhole.llm.unigram import unigram_scores
from pigeonhole.llm.vocabulary import Vocabulary, assign_embedding_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    ascii_lower,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import values

VOCAB_SIZE = 12
END_TOKEN_ID = VOCAB_SIZE - 1


def random_model(context: int = 5, stride: int = 3) -> LanguageModel:
    rng = np.random.default_rng(0)
    network = AttentionNetwork(
        inputs=8, classes=4, width=3, context=context, stride=stride
    )
    counts = rng.integers(0, 9, VOCAB_SIZE)
    vocabulary = Vocabulary.of(
        counts, assign_embedding_rows(counts, 8), rng.integers(0, 9, (8, 5)), 4
    )
    return LanguageModel(
        network, rng.normal(size=len(network.initial_weights(0))), vocabulary
    )


def score_texts(model: LanguageModel, texts: list[list[int]]) -> np.ndarray:
    return model.log10_probabilities(
        np.concatenate(texts), lengths_to_offsets(list(map(len, texts)))
    )


def compute_reference_score(model: LanguageModel, token_ids: list[int]) -> float:
    """Compute the log10 probability one token at a time, conditioning only on preceding tokens."""
    network = model.network
    vocabulary = model.vocabulary
    log_prob = 0.0
    layers = network._layers(model.weights)
    for position, token in enumerate(token_ids):
        context_length = (
            network.context - network.stride + position % network.stride + 1
        )
        context_ids = ([END_TOKEN_ID] * network.context + token_ids[:position])[
            -context_length:
        ]
        embeddings = (
            layers.tokens[vocabulary.rows[context_ids]] + layers.places[:context_length]
        )
        attention = np.exp(
            embeddings @ (embeddings[-1] @ layers.match) / math.sqrt(network.width)
        )
        hidden = np.tanh(
            embeddings[-1] @ layers.own
            + (attention / attention.sum()) @ embeddings @ layers.attended
        )
        exp_logits = np.exp(hidden @ layers.output)
        log_prob += math.log(exp_logits[vocabulary.classes[token]] / exp_logits.sum())
        bigram_log_probs = vocabulary.log_row_shares[vocabulary.rows[token]].tolist()
        log_prob += bigram_log_probs[
            min(vocabulary.rows[context_ids[-1]], len(bigram_log_probs) - 1)
        ]
        log_prob += vocabulary.log_shares[token]
    return log_prob / math.log(10)


@pytest.mark.parametrize(("context", "stride"), [(5, 3), (6, 2), (4, 4)])
def test_overlapping_windows_score_each_token_once(context, stride):
    model = random_model(context, stride)
    rng = random.Random(0)
    texts = [
        [*rng.choices(range(END_TOKEN_ID), k=length), END_TOKEN_ID]
        for length in (0, 1, 2, 3, 7, 900, 0)
    ]
    assert score_texts(model, texts) == pytest.approx(
        [compute_reference_score(model, ids) for ids in texts]
    )


def test_next_token_probabilities_sum_to_one():
    model = random_model()
    prefix = [3, 1, 4, 1, 5, 9, 2]
    prefix_score, *extended_scores = score_texts(
        model, [prefix, *([*prefix, token] for token in range(VOCAB_SIZE))]
    )
    assert sum(
        10 ** (score - prefix_score) for score in extended_scores
    ) == pytest.approx(1)


def test_gradient_matches_finite_differences():
    model = random_model()
    rng = np.random.default_rng(1)
    batch = rng.integers(0, 8, (4, 5)), rng.integers(-1, 4, (4, 3))

    def loss(step: np.ndarray) -> float:
        return -model.network.log_probabilities(model.weights + step, *batch).mean()

    numerical_gradient = [
        (loss(step) - loss(-step)) / 2e-6 for step in np.eye(len(model.weights)) * 1e-6
    ]
    assert model.network.gradient(model.weights, *batch) == pytest.approx(
        numerical_gradient, abs=1e-6
    )


def test_attention_learns_context_beyond_previous_token(spark):
    rng = random.Random(0)

    def make_text(topics: list[str]) -> str:
        return " ".join(f"the {rng.choice(topics)}" for _ in range(300))

    train_texts = [
        make_text([("cat", "dog", "fish", "bird")[n % 4]]) for n in range(400)
    ]
    held_out = [
        make_text(["cat"]),
        make_text(["cat", "dog", "fish", "bird"]),
        *EDGE_CASE_TEXTS,
    ]
    docs_df = with_conflicting_columns(
        documents(spark, enumerate(held_out + train_texts))
    )
    scored_df = attention_scores(
        docs_df, F.col("doc_id") >= len(held_out), parts=1, epochs=5
    )
    scores = [score for _, score in values(scored_df, "doc_id", "score")]
    # Conditioned only on the previous word, each animal would have probability 1/4.
    assert scores[1] < 300 * math.log10(1 / 4) < 5 * scores[0]
    assert len(scores) == docs_df.count() and all(
        -math.inf < score < 0 for score in scores
    )


def test_previous_token_distinguishes_tokens_within_class(spark):
    letters = "abcdefghijklmnopqrstuvwxyz"
    texts = [" ".join(letters[::-1]), *[" ".join(letters)] * 400]
    docs_df = documents(spark, enumerate(texts))
    scored_df = attention_scores(
        docs_df, F.col("doc_id") > 1, AttentionNetwork(classes=1), parts=1
    )
    reversed_score, forward_score, *_ = (
        score for _, score in values(scored_df, "doc_id", "score")
    )
    assert reversed_score < 27 * math.log10(1 / 27) and forward_score > -27 * 0.05


@pytest.mark.parametrize("training", ["doc_id % 3 > 0", "false"])
def test_unigram_baseline_matches_reference_counts(spark, small_blocks, training):
    texts = [
        *EDGE_CASE_TEXTS * 2,
        prose(0, 30_000),
        *(prose(n, 40).title() for n in range(20)),
    ]
    docs_df = documents(
        spark, [*enumerate(texts), (None, "one"), (4, "one"), (4, "one")]
    )
    docs_df = docs_df.withColumns({"own": F.col("text"), "learns": F.expr(training)})
    scored_rows = unigram_scores(
        with_conflicting_columns(docs_df), F.col("learns")
    ).collect()
    doc_tokens = [[*split_words(ascii_lower(row.own)), None] for row in scored_rows]
    counts = Counter(
        token
        for row, tokens in zip(scored_rows, doc_tokens)
        if row.learns
        for token in tokens
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    assert len(scored_rows) == len(texts) + 3
    for row, tokens in zip(scored_rows, doc_tokens):
        n_known = sum(token in counts for token in tokens)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(tokens),
            n_known,
            counts.total(),
        )
        expected = sum(
            math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens
        )
        assert row.base_score == pytest.approx(expected, rel=1e-10, abs=1e-7)

"""Text statistics match their definitions, and both quality models detect junk in held-out data."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pigeonhole.llm.boosting import Booster
from pigeonhole.llm.factorization import FactorizationMachine, SparseRows
from pigeonhole.llm.quality_classifier import QualityClassifier
from pigeonhole.llm.quality_rules import QualityRules
from pigeonhole.llm.text_statistics import compute_text_statistics
from pigeonhole.llm.training import sample_labelled_documents
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    junk,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import make_df, values

LABELS_SCHEMA = "doc_id long, label int"
LABELED_DOCS = [(n, (prose if n % 4 else junk)(n, 60 + n % 90)) for n in range(400)]
UNLABELED_DOCS = [
    *((None, text) for text in EDGE_CASE_TEXTS),
    *[(-1, prose(0, 120_000))] * 2,
]


@pytest.fixture
def corpus(spark):
    return with_conflicting_columns(documents(spark, LABELED_DOCS + UNLABELED_DOCS))


@pytest.fixture
def labels(spark):
    """Return labels for the first half of LABELED_DOCS; the rest is held out."""
    return make_df(spark, LABELS_SCHEMA, [(n, int(n % 4 > 0)) for n in range(200)])


def test_text_statistics_match_definitions():
    texts = [
        *EDGE_CASE_TEXTS[1:],
        "a b c",
        "a b c",
        "#|<>*$%& a a a a",
        f"{prose(1, 50)}\n" * 2,
    ]
    stats = compute_text_statistics([text.encode() for text in texts])
    for index, text in enumerate(texts):
        words, lines = split_words(text), [
            line for line in text.split("\n") if split_words(line)
        ]
        trigrams = list(zip(words, words[1:], words[2:]))
        counts = Counter(trigrams)
        repeated_positions = {
            n + k
            for n, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for k in range(3)
        }
        expected = {
            "n_words": len(words),
            "word_chars": sum(map(len, words)),
            "n_symbols": sum(map(text.count, "#*$%&|<>")),
            "n_dup_lines": sum(line in lines[:n] for n, line in enumerate(lines)),
            "n_repeat_words": len(repeated_positions),
        }
        assert {name: stats[name][index] for name in expected} == expected


def test_booster_respects_monotonic_constraints():
    rng = np.random.default_rng(0)
    features = rng.random((600, 3))
    labels = (
        np.sin(12 * features[:, 0]) + 2 * features[:, 0] - 2 * features[:, 1]
        > features[:, 2] - 0.5
    ) * 1.0

    def compute_margin_deltas(constraints: list[int], feature_index: int) -> np.ndarray:
        model = Booster().fit(features, labels, constraints)
        grid = np.repeat(features[:40], 50, axis=0)
        grid[:, feature_index] = np.tile(np.linspace(0, 1, 50), 40)
        return np.diff(model.margins(grid).reshape(40, 50))

    assert compute_margin_deltas([0, 0, 0], 0).min() < -0.5
    assert (
        compute_margin_deltas([1, -1, 0], 0).min()
        >= 0
        >= compute_margin_deltas([1, -1, 0], 1).max()
    )
    assert compute_margin_deltas([1, -1, 0], 0).max() > 0.5


def test_rules_keep_unseen_prose_and_reject_unseen_junk(corpus, labels):
    result_df = QualityRules.learn(corpus, labels).judge(corpus)
    kept_ids = values(result_df.where("kept"), "doc_id")
    assert kept_ids == [-1, -1, *(n for n in range(400) if n % 4)]
    assert set(values(result_df.where("base_failed"), "doc_id")) == {None}


def test_only_fixed_rules_apply_without_labels(spark, labels):
    unique_words = [f"w{n}" for n in range(50)]
    texts = [
        unique_words,
        unique_words[1:],
        unique_words + ["x"] * 50,
        unique_words + ["x"] * 51,
    ]
    docs_df = documents(spark, enumerate(map(" ".join, texts)))
    result_df = QualityRules.learn(docs_df, labels.limit(0)).judge(docs_df)
    assert values(result_df, "doc_id", "kept") == [
        (0, True),
        (1, False),
        (2, True),
        (3, False),
    ]
    assert set(
        values(
            QualityClassifier.learn(docs_df, labels.limit(0)).score(docs_df), "score"
        )
    ) == {0.5}


def test_sample_is_bounded_with_one_label_per_document(spark, corpus, labels):
    assert sample_labelled_documents(corpus, labels, 7).count() == 7
    dirty_labels_df = make_df(
        spark,
        LABELS_SCHEMA,
        [(-1, 1), (-1, 0), (-1, None), (2, None), (None, 1), (999, 1)],
    )
    assert values(sample_labelled_documents(corpus, dirty_labels_df, 7)) == [(-1, 0.5)]


def test_factorization_machine_matches_pairwise_sum_and_numerical_gradient():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(features=6, rank=3, penalty=0)
    weights = rng.normal(size=24)
    labels = np.array([1.0, 0.0, 0.0])
    rows = SparseRows(
        np.array([0, 2, 3, 5, 2, 4]), rng.normal(size=6), np.array([0, 4, 4, 6])
    )
    terms = weights.reshape(6, 4)[rows.features[:4]] * rows.values[:4, None]
    expected_margin = terms[:, 0].sum() + sum(
        a[1:] @ b[1:] for a, b in combinations(terms, 2)
    )
    assert model.margins(weights, rows)[:2] == pytest.approx([expected_margin, 0])

    def loss(params: np.ndarray) -> float:
        margins = model.margins(params, rows)
        return np.mean(np.logaddexp(0, margins) - labels * margins)

    numerical_gradient = [
        (loss(weights + step) - loss(weights - step)) / 2e-6
        for step in np.eye(24) * 1e-6
    ]
    assert model.gradient(weights, rows, labels) == pytest.approx(
        numerical_gradient, abs=1e-6
    )


def test_classifier_is_accurate_on_held_out_texts(corpus, labels):
    scores = values(
        QualityClassifier.learn(corpus, labels).score(corpus), "doc_id", "score"
    )
    assert len(scores) == len(LABELED_DOCS + UNLABELED_DOCS) and all(
        0 <= score <= 1 for _, score in scores
    )
    is_correct = [
        (score >= 0.5) == (n % 4 > 0) for n, score in scores if n and n >= 200
    ]
    assert np.mean(is_correct) >= 0.98


def test_classifier_learns_word_metadata_interactions(spark):
    docs_df = documents(spark, [(n, ("up", "down")[n % 2]) for n in range(400)])
    docs_df = docs_df.withColumn("site", F.when(F.col("doc_id") % 4 < 2, "forum"))
    labels_df = make_df(
        spark, LABELS_SCHEMA, [(n, int(n % 4 in (0, 3))) for n in range(200)]
    )
    scored_df = QualityClassifier.learn(docs_df, labels_df, metadata=["site"]).score(
        docs_df
    )
    assert {n % 4 for n in values(scored_df.where("score > 0.5"), "doc_id")} == {0, 3}

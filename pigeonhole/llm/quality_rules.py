"""Flag low-quality text using two fixed rules and boosted trees trained on text statistics."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pigeonhole.llm.boosting import Booster, Forest
from pigeonhole.llm.frames import make_text_udf, expand_struct
from pigeonhole.llm.text_statistics import FEATURES, features, compute_text_statistics
from pigeonhole.llm.training import sample_labelled_documents, logistic

# Increasing these features must never raise the quality score, even if the labels are noisy.
MONOTONE_CONSTRAINTS = {
    "symbols": -1,
    "capitals": -1,
    "duplicate_lines": -1,
    "repeated_words": -1,
    "doubled_words": -1,
}

_REPORTED_STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


@dataclass(frozen=True)
class QualityRules:
    """Rejects short or repetitive texts and classifies the rest with boosted trees."""

    forest: Forest
    least_words: int = 50
    most_repeated_percent: int = 50

    @classmethod
    def learn(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_examples: int = 20_000,
        constraints: Mapping[str, int] = MONOTONE_CONSTRAINTS,
        booster: Booster = Booster(),
    ) -> QualityRules:
        """Fit the trees on up to `max_examples` documents whose `label` is 1 (good) or 0.

        Only their features are collected to the driver, not their text. With no labelled examples,
        the trees accept every text.
        """
        if unknown := constraints.keys() - FEATURES:
            raise ValueError(f"unknown features: {', '.join(sorted(unknown))}")
        features_udf = make_text_udf(
            lambda texts: {"row": features(compute_text_statistics(texts)).tolist()},
            "row array<double>",
        )
        sample = F.broadcast(sample_labelled_documents(documents, labels, max_examples))
        examples = sorted(
            documents.select("doc_id", "text")
            .join(sample, "doc_id")
            .select("doc_id", "label", features_udf("text")["row"].alias("row"))
            .groupBy("doc_id", "label")
            .agg(F.min("row").alias("row"))
            .collect()
        )
        rows = np.array([example.row for example in examples]).reshape(
            -1, len(FEATURES)
        )
        targets = np.array([example.label for example in examples])
        return cls(
            booster.fit(rows, targets, [constraints.get(name, 0) for name in FEATURES])
        )

    def judge(self, documents: DataFrame) -> DataFrame:
        """Add the main text statistics, `base_failed`, the predicted `quality`, and `kept`.

        Rows are evaluated independently on their full text, without a shuffle, so ids and
        duplicates have no effect. Null or empty text fails the minimum word count. The `quality`
        threshold of 0.5 is inclusive.
        """
        stats_ddl = ", ".join(f"{name} long" for name in _REPORTED_STATISTICS)
        schema = f"{stats_ddl}, base_failed boolean, kept boolean, quality double"
        return expand_struct(documents, make_text_udf(self._verdicts, schema)("text"))

    def _verdicts(self, texts: list[bytes]) -> dict[str, np.ndarray]:
        stats = compute_text_statistics(texts)
        too_short = stats["n_words"] < self.least_words
        too_repetitive = (
            100 * stats["n_repeat_words"]
            > self.most_repeated_percent * stats["n_words"]
        )
        quality = logistic(self.forest.margins(features(stats)))
        return {
            **{name: stats[name] for name in _REPORTED_STATISTICS},
            "base_failed": too_short | too_repetitive,
            "kept": ~too_short & ~too_repetitive & (quality >= 0.5),
            "quality": quality,
        }

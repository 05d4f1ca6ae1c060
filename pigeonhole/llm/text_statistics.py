"""Compute structural text statistics and the model features derived from them."""

from __future__ import annotations

import string

import numpy as np

from pigeonhole.llm.arrays import (
    window_coverage_mask,
    is_group_start,
    segment_ids,
    segment_sums,
)
from pigeonhole.llm.words import WordSpans

_BYTE_CLASSES = {
    # Count code points by skipping UTF-8 continuation bytes (0x80 to 0xBF).
    "word_chars": [
        b for b in range(256) if not bytes([b]).isspace() and not 0x80 <= b <= 0xBF
    ],
    "n_symbols": list(b"#*$%&|<>"),
    "n_capitals": list(string.ascii_uppercase.encode()),
    "n_digits": list(string.digits.encode()),
    "n_marks": list(b".,;:!?"),
}
_REPEAT_WIDTH = 3

# Maps each ratio feature to its (numerator, denominator) statistics.
_RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "symbols": ("n_symbols", "n_words"),
    "marks": ("n_marks", "n_words"),
    "capitals": ("n_capitals", "word_chars"),
    "digits": ("n_digits", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "doubled_words": ("n_doubled_words", "n_words"),
}
FEATURES = ("n_words", *_RATIOS)


def compute_text_statistics(texts: list[bytes]) -> dict[str, np.ndarray]:
    """Compute character, word and line counts over each full text.

    `word_chars` counts code points in words. `n_lines` counts non-blank lines, and `n_dup_lines`
    those that duplicate an earlier line. `n_repeat_words` counts words covered by a trigram that
    occurs more than once in the text. `n_doubled_words` counts words equal to the preceding word.
    """
    words = WordSpans.of(texts)
    byte_counts = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), None, 256) for text in texts]
    )
    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    ]
    return {
        "n_words": words.counts,
        **{
            name: byte_counts[:, values].sum(axis=1)
            for name, values in _BYTE_CLASSES.items()
        },
        "n_lines": np.array([len(lines) for lines in lines_per_text]),
        "n_dup_lines": np.array(
            [len(lines) - len(set(lines)) for lines in lines_per_text]
        ),
        "n_repeat_words": _count_repeated_words(words),
        "n_doubled_words": segment_sums(
            ~is_group_start(words.hashes(), segment_ids(words.bounds)), words.bounds
        ),
    }


def _count_repeated_words(words: WordSpans) -> np.ndarray:
    starts, hashes = words.windows(_REPEAT_WIDTH)
    hashes += segment_ids(words.bounds)[starts].view(np.uint64)
    order = np.argsort(hashes)
    is_first = is_group_start(hashes[order])
    repeated_windows = order[~(is_first & np.roll(is_first, -1))]
    return segment_sums(
        window_coverage_mask(
            starts[repeated_windows], _REPEAT_WIDTH, len(words.starts)
        ),
        words.bounds,
    )


def features(stats: dict[str, np.ndarray]) -> np.ndarray:
    """Build a matrix with one row of `FEATURES` per text. Ratios with a zero denominator are 0."""
    ratios = [
        stats[numer] / np.maximum(stats[denom], 1) for numer, denom in _RATIOS.values()
    ]
    return np.column_stack([stats["n_words"], *ratios])

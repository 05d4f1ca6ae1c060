"""Word splitting, n-gram hashing and count-min sketch estimates agree with plain Python."""

from __future__ import annotations

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from pigeonhole.llm.blocks import DocumentBlocks
from pigeonhole.llm.counting import CountMin
from pigeonhole.llm.words import WordSpans, normalize_whitespace, text_bytes, word_count
from tests.llm.samples import EDGE_CASE_TEXTS, documents, prose, split_words

PARTS = [b"a", b"b", b"\0", b"abcdefgh", b"x" * 33, b"\xff", b" ", b" ", b"\n", b"\x0e"]
TEXTS = st.lists(
    st.lists(st.sampled_from(PARTS), max_size=30).map(b"".join), max_size=5
)


@settings(database=None, deadline=None)
@given(TEXTS, st.integers(1, 7))
def test_window_hashes_match_iff_words_match(texts, width):
    doc_words = [text.split() for text in texts]
    windows = [
        tuple(words[n : n + width])
        for words in doc_words
        for n in range(len(words) - width + 1)
    ]
    hashes = WordSpans.of(texts).windows(width)[1].tolist()
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


def test_column_functions_match_python_word_splitting(spark):
    text_col = F.col("text")
    docs_df = documents(spark, enumerate(EDGE_CASE_TEXTS))
    for text, count, normalized in docs_df.select(
        text_col, word_count(text_col), normalize_whitespace(text_col)
    ).collect():
        assert (count, normalized) == (
            len(split_words(text)),
            " ".join(split_words(text)),
        )


def test_merged_sketch_never_underestimates_and_rarely_overestimates(spark):
    blocks = DocumentBlocks.of(
        documents(spark, [(n, prose(n % 25, 200)) for n in range(30)])
    )
    sketch = CountMin(blocks.text_bytes, depth=2)

    def hash_windows(block):
        return WordSpans.of(text_bytes(block["text"])).windows(5)[1]

    def estimate_counts(block, cells):
        hashes = hash_windows(block)
        return {"hash": hashes.view("i8"), "estimate": sketch.estimates(hashes, cells)}

    schema = DataType.fromDDL("hash long, estimate long")
    estimate_rows = blocks.resume(
        sketch.merge(blocks, hash_windows), estimate_counts, schema
    ).collect()
    exact_counts = Counter(row.hash for row in estimate_rows)
    assert all(row.estimate >= exact_counts[row.hash] for row in estimate_rows)
    assert sum(
        row.estimate > exact_counts[row.hash] for row in estimate_rows
    ) < 0.03 * len(estimate_rows)

"""Substring deduplication matches a brute-force single pass over all word windows."""

from __future__ import annotations

import pytest

from pigeonhole.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import values

PASSAGE = prose(0, 60)


def brute_force_dedup(rows: list[tuple], width: int) -> dict[int, list[str]]:
    seen, retained_words = set(), {}
    for doc_id, text in sorted(rows):
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - width + 1):
            window = tuple(words[start : start + width])
            if window in seen:
                removed_positions.update(range(start, start + width))
            seen.add(window)
        retained_words[doc_id] = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
    return retained_words


@pytest.mark.parametrize(
    ("width", "cells_per_byte"), [(20, 1.0), (20, 0.001), (3, 1.0)]
)
def test_matches_brute_force_regardless_of_sketch_size(
    spark, small_blocks, width, cells_per_byte
):
    excerpts = [" ".join(split_words(PASSAGE)[n : 2 * n]) for n in (19, 20, 21)]
    texts = [
        *EDGE_CASE_TEXTS,
        *[PASSAGE] * 30,
        *(
            f"{prose(n, 30)}\n{excerpt}\t{prose(-n, 9)}"
            for n, excerpt in enumerate(excerpts * 5, 1)
        ),
        PASSAGE.upper(),
        f"{prose(99, 40_000)} {prose(98, 25)} between {prose(98, 25)}",
    ]
    rows = [((n * 37) % 101 - 50, text) for n, text in enumerate(texts)]
    deduped_rows = remove_duplicate_substrings(
        documents(spark, rows), width, cells_per_byte=cells_per_byte
    ).collect()
    assert {
        row.doc_id: split_words(row.text) for row in deduped_rows
    } == brute_force_dedup(rows, width)
    for row in deduped_rows:
        assert row.n_words == len(split_words(dict(rows)[row.doc_id]))
        assert row.n_removed == sum(end - start for start, end in row.removed)
        assert row.n_removed or row.text == dict(rows)[row.doc_id]


def test_preserves_whitespace_around_removed_spans(spark):
    docs_df = documents(spark, [(1, "a b c"), (2, " x\n\na  b c\ty \nz a b c\n")])
    deduped_row = (
        remove_duplicate_substrings(docs_df, width=3).where("doc_id = 2").first()
    )
    assert (deduped_row.text, deduped_row.removed) == (" x\n\ny \nz", [(1, 4), (6, 9)])


def test_handles_duplicate_rows_null_ids_and_extra_columns(spark):
    docs_df = with_conflicting_columns(
        documents(spark, [(None, PASSAGE), (7, PASSAGE), (7, PASSAGE)])
    )
    deduped_df = remove_duplicate_substrings(docs_df)
    assert values(deduped_df, "doc_id", "n_removed") == [(None, 60), (7, 0), (7, 60)]
    assert values(deduped_df, "n_words") == [60] * 3
    passthrough_values = docs_df.drop("doc_id", "text", "n_words").first()
    assert (
        deduped_df.drop("doc_id", "text", "n_words", "n_removed", "removed").first()
        == passthrough_values
    )

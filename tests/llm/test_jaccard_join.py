"""The Jaccard join finds the same pairs and groups as a brute-force all-pairs comparison."""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations

import pytest

from pigeonhole.llm import overlap_join
from pigeonhole.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from pigeonhole.llm.shingles import SimilarityConfig
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    make_near_duplicate,
    ascii_lower,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import make_df, values

CHAIN_WORDS = [f"w{n}" for n in range(200)]
TEXTS = [
    *EDGE_CASE_TEXTS * 2,
    *(make_near_duplicate(prose(n % 3, 90), n, n % 5) for n in range(90)),
    *(f"{prose(7, 30)} {prose(n, n % 9)}" for n in range(20)),
    # Sliding windows: each text is similar only to the adjacent ones.
    *(" ".join(CHAIN_WORDS[start : start + 50]) for start in range(0, 100, 4)),
    # Several pairs of these texts are exactly at the similarity threshold.
    *(" ".join(CHAIN_WORDS[160 : 160 + length]) for length in range(1, 30)),
    prose(5, 20_000),
    make_near_duplicate(prose(5, 20_000), 1, 300),
]
ROWS = [((n * 89) % 211 - 100, text) for n, text in enumerate(TEXTS)]


def shingle_sets(width: int) -> dict[int, frozenset]:
    doc_words = {doc_id: split_words(ascii_lower(text)) for doc_id, text in ROWS}
    starts = {
        doc_id: range(max(len(words) - width + 1, bool(words)))
        for doc_id, words in doc_words.items()
    }
    return {
        n: frozenset(tuple(words[s : s + width]) for s in starts[n])
        for n, words in doc_words.items()
    }


def links(sets: dict[int, frozenset], threshold: Fraction) -> list[tuple[int, int]]:
    def is_similar(left: frozenset, right: frozenset) -> bool:
        overlap = len(left & right)
        return overlap and overlap >= threshold * (len(left) + len(right) - overlap)

    return [
        (b, a) for a, b in combinations(sorted(sets), 2) if is_similar(sets[a], sets[b])
    ]


@pytest.mark.parametrize(
    ("similarity", "boundary"),
    [
        (SimilarityConfig(), 0),
        (SimilarityConfig(), 30),
        (SimilarityConfig(2, Fraction(1, 2), overlap=3), 12),
    ],
)
def test_finds_all_pairs_regardless_of_size_boundary(spark, similarity, boundary):
    sets = shingle_sets(similarity.width)
    set_ids = {
        n: min(m for m in sets if sets[m] == sets[n]) if sets[n] else n for n in sets
    }
    pairs_df, members_df = find_similar_pairs(
        documents(spark, ROWS), similarity, boundary
    )
    assert dict(values(members_df, "doc_id", "set_id")) == set_ids
    expected = links({n: sets[n] for n in set_ids.values()}, similarity.threshold)
    assert values(pairs_df, "set_id", "other_set_id") == sorted(expected)


@pytest.mark.parametrize("boundary", [None, 8])
def test_groups_match_connected_components(spark, small_blocks, monkeypatch, boundary):
    monkeypatch.setattr(overlap_join, "_TILE_SIDE", 4)
    sets = shingle_sets(5)
    group_ids = {doc_id: doc_id for doc_id in sets}
    for pair in links(sets, Fraction(4, 5)):
        low, high = sorted(group_ids[doc_id] for doc_id in pair)
        group_ids = {
            doc_id: low if group_id == high else group_id
            for doc_id, group_id in group_ids.items()
        }
    groups_df = find_near_duplicate_groups(documents(spark, ROWS), boundary=boundary)
    assert values(groups_df) == sorted((n, len(sets[n]), group_ids[n]) for n in sets)


def test_short_prefixes_with_long_posting_lists_are_classified_as_light(spark):
    long_list_rows = [([0] * 3, 3 * 900.0)] * 9_000
    short_list_rows = [([0] * 6, 6 * 2.0)] * 1_000
    sets_df = make_df(
        spark,
        "prefix array<long>, list_lengths double",
        long_list_rows + short_list_rows,
    )
    assert overlap_join.choose_size_boundary(sets_df, SimilarityConfig()) == 3
    assert (
        overlap_join.choose_size_boundary(
            sets_df.where("size(prefix) = 6"), SimilarityConfig()
        )
        == 0
    )


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    text, other_text = prose(1, 200), prose(2, 200)
    expected = [(None, text), (1, text), (3, None), (4, None), (5, ""), (6, other_text)]
    duplicates = [
        (1, text),
        (2, make_near_duplicate(text, 1, 1)),
        (6, text.replace("a", "A")),
    ]
    docs_df = with_conflicting_columns(documents(spark, duplicates + expected))
    deduped_df = drop_near_duplicates(docs_df)
    assert (deduped_df.columns, values(deduped_df, "doc_id", "text")) == (
        docs_df.columns,
        expected,
    )

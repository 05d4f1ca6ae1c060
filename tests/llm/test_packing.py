"""Sequence packing preserves the tokenizer's token IDs and adds little padding."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from pigeonhole.llm import subwords
from pigeonhole.llm.packing import TournamentTree, pack_documents, assemble_sequences
from pigeonhole.llm.subwords import SubwordTokenizer, get_tokenizer_path
from pigeonhole.scratch import materialize
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    junk,
    prose,
    with_conflicting_columns,
)
from tests.support import values


def unpack_token_ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


def test_tournament_tree_matches_linear_first_fit():
    lengths = sorted(random.Random(0).choices(range(1, 101), k=300), reverse=True)
    tree = TournamentTree(len(lengths), 100)
    bin_loads = [0] * len(lengths)
    for length in lengths:
        first_fit = next(
            index for index, load in enumerate(bin_loads) if load + length <= 100
        )
        assert tree.place(length) == (first_fit, bin_loads[first_fit])
        bin_loads[first_fit] += length


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cache_preserves_token_ids_even_on_overflow(monkeypatch, name):
    monkeypatch.setattr(subwords, "_SLOT_BITS", 8)
    monkeypatch.setattr(subwords, "_MOST_CACHED_IDS", 6_000)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    rng = random.Random(0)
    cached_tokenizer = SubwordTokenizer(tokenizer.to_str())
    for seed in range(8):
        noise = "".join(rng.choices("aZs'. ,!?:;1é́\n\x85Σ", k=400))
        texts = [*EDGE_CASE_TEXTS[1:], prose(seed, 300), junk(seed, 50), noise]
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            ids.tolist() for ids in cached_tokenizer.encode([t.encode() for t in texts])
        ] == expected


def test_sequences_preserve_all_tokens_with_little_padding(spark, small_blocks):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(0, 9_000),
        *(prose(n, n % 120) for n in range(300)),
    ]
    docs_df = with_conflicting_columns(documents(spark, enumerate(texts)))
    chunks_df = materialize(pack_documents(docs_df, end_id=2, length=512))
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(chunks_df, pad_id=7, length=512).collect()
    }

    unpacked = defaultdict(list)
    for chunk in chunks_df.orderBy("doc_id", "start").collect():
        assert chunk.start == len(unpacked[chunk.doc_id])
        ids = unpack_token_ids(sequences[chunk.sequence_id].ids)
        unpacked[chunk.doc_id] += ids[chunk.offset : chunk.offset + chunk.length]
    encodings = Tokenizer.from_file(get_tokenizer_path()).encode_batch(
        [text or "" for text in texts]
    )
    assert unpacked == {
        doc_id: [*encoding.ids, 2] for doc_id, encoding in enumerate(encodings)
    }

    padding = [
        token_id
        for row in sequences.values()
        for token_id in unpack_token_ids(row.ids)[row.n_tokens :]
    ]
    assert set(padding) == {7} and len(padding) < 0.03 * 512 * len(sequences)
    assert len(padding) + sum(map(len, unpacked.values())) == 512 * len(sequences)


def test_packs_null_id_and_duplicate_rows(spark):
    docs_df = documents(spark, [(None, "a"), (-1, "a"), (-1, "a")])
    assert values(pack_documents(docs_df, end_id=2), "doc_id", "length") == [
        (None, 2),
        (-1, 2),
        (-1, 2),
    ]

"""Each pipeline stage handles its injected test cases and leaves clean documents unchanged."""

from __future__ import annotations

from collections import Counter

import pytest

from corpus_pipeline import STAGES
from pigeonhole.llm.corpus import DOCUMENT_COLUMNS, SCHEMAS
from pigeonhole.scratch import materialize
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_near_duplicate,
    junk,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import make_df, values

CLEAN_DOCS = {n: prose(n, 150 + n) for n in range(40)}
JUNK_DOCS = {n: junk(n, 100) for n in range(100, 130)}
DUPLICATE_DOCS = {200: CLEAN_DOCS[1], 201: make_near_duplicate(CLEAN_DOCS[2], 1, 1)}
UNIQUE_PASSAGE = prose(300, 100)
QUOTING_DOCS = {300: f"{UNIQUE_PASSAGE} {' '.join(split_words(CLEAN_DOCS[3])[:60])}"}


def test_each_stage_handles_its_injected_cases(spark, tmp_path):
    labels = [(n, int(n in CLEAN_DOCS), 0) for n in (*CLEAN_DOCS, *JUNK_DOCS) if n % 5]
    make_df(spark, SCHEMAS["labels"], labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    texts = CLEAN_DOCS | JUNK_DOCS | DUPLICATE_DOCS | QUOTING_DOCS
    rows = [
        (n, text, "en", "a" if n < 4 else "b", len(text)) for n, text in texts.items()
    ]
    outputs = [make_df(spark, SCHEMAS["documents"], rows)]
    for _, stage in STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], str(tmp_path))))
    _, filtered_df, deduped_df, substring_deduped_df, mixed_df, packed_df = outputs

    assert (
        dict(values(filtered_df, "doc_id", "text"))
        == CLEAN_DOCS | DUPLICATE_DOCS | QUOTING_DOCS
    )
    assert dict(values(deduped_df, "doc_id", "text")) == CLEAN_DOCS | QUOTING_DOCS
    assert dict(values(substring_deduped_df, "doc_id", "text")) == CLEAN_DOCS | {
        300: UNIQUE_PASSAGE
    }
    assert substring_deduped_df.where("n_chars != length(text)").isEmpty()
    copies = Counter(values(mixed_df, "doc_id"))
    assert {n: count for n, count in copies.items() if count > 1} == dict.fromkeys(
        range(4), 3
    )
    assert len(copies) < len(CLEAN_DOCS)
    assert Counter(values(packed_df.where("start = 0"), "doc_id")) == copies


@pytest.mark.parametrize(("name", "stage"), STAGES, ids=dict(STAGES))
def test_stage_handles_edge_case_rows_and_extra_columns(
    spark, empty_corpus, name, stage
):
    rows = [
        (n, text, None, None, None)
        for n, text in enumerate([*EDGE_CASE_TEXTS, prose(0, 30_000)])
    ]
    docs_df = make_df(spark, SCHEMAS["documents"], [*rows, *rows, (None,) * 5])
    result_df = stage(spark, with_conflicting_columns(docs_df), empty_corpus)
    assert len(EDGE_CASE_TEXTS) in values(result_df, "doc_id")
    assert name == "packing" or tuple(result_df.columns) == DOCUMENT_COLUMNS

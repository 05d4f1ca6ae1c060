"""Tests for the built-in corpus queries on the shared test tables and on empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

import corpus_pipeline
from pigeonhole.llm import queries
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    connect_duckdb,
    get_shared_data_dir,
)

SQL_DEFINED_QUERIES = [
    "nearest_embeddings",
    "near_duplicates",
    "repeated_passages",
    "archived_pages",
]

# Queries whose exact results cannot be expressed in SQL are checked against invariants instead.
INVARIANTS = {
    "source_mix": """
        SELECT abs(sum(taken) - any_value(target)) <= max(size) / 2 AND bool_and(taken <= 3 * size)
        FROM result JOIN documents USING (doc_id) GROUP BY source""",
    "packed_pieces": "SELECT sum(length) > 0.99 * 4096 * count(DISTINCT sequence_id) FROM result",
    "quality_scores": """
        SELECT avg((predicted = quality)::INT) > 0.95
        FROM result JOIN labels USING (doc_id) WHERE held_out GROUP BY quality""",
    "quality_verdicts": """
        SELECT kept = (labels.quality = 1 AND NOT base_failed)
        FROM result JOIN labels USING (doc_id)""",
    "language_scores": "SELECT sum(score) / sum(base_score) < 1.35 FROM result WHERE held_out",
}
QUERIES = {name: getattr(queries, name) for name in (*SQL_DEFINED_QUERIES, *INVARIANTS)}


@pytest.fixture(scope="module")
def results(request, spark, empty_corpus):
    """Run the selected cases concurrently, since small queries spend most of their time waiting."""

    def run_query(name: str, tables: str):
        data_dir = empty_corpus if tables == "empty" else get_shared_data_dir(tables)
        return QUERIES.get(name, corpus_pipeline.run)(
            spark.newSession(), data_dir
        ).toArrow()

    selected_cases = [
        test.callspec.params
        for test in request.session.items
        if test.path == request.path
    ]
    with ThreadPoolExecutor(5) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(run_query, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("name", "tables"), [(name, "empty") for name in ("pipeline", *QUERIES)]
)
def test_query_returns_no_rows_for_empty_tables(results, name, tables):
    assert results[name, tables].result().num_rows == 0


@pytest.mark.parametrize(
    ("name", "tables"), [(name, "sf0.01") for name in SQL_DEFINED_QUERIES]
)
def test_query_matches_sql_definition(results, name, tables):
    assert_same_rows(
        results[name, tables].result(),
        run_sql_definition(get_shared_data_dir(tables), name),
    )


@pytest.mark.parametrize(("name", "tables"), [(name, "sf0.01") for name in INVARIANTS])
def test_query_satisfies_invariant(results, name, tables):
    connection = connect_duckdb(get_shared_data_dir(tables))
    connection.register("result", results[name, tables].result())
    assert set(connection.sql(INVARIANTS[name]).fetchall()) == {(True,)}

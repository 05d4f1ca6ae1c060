"""Source mixing meets its targets and matches a reference implementation of Pareto sampling."""

from __future__ import annotations

import re
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from pigeonhole.llm.mixing import cyclic_weights, mix, repeat
from pigeonhole.scratch import materialize
from tests.llm.samples import with_conflicting_columns
from tests.support import make_df, get_physical_plan, values

SCHEMA = "doc_id long, source string, words long"


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    sources_df = make_df(
        spark, "source string", [(name,) for name in (None, "a", "é", "Z", "", "a")]
    )
    weights = dict(values(cyclic_weights(sources_df, (5, 2, 1))))
    assert weights == {"": 5, "Z": 2, "a": 1, "é": 5, None: 2}


def test_redistributes_excess_budget_from_capped_sources(spark):
    sizes_by_source = {
        "tiny": [10],
        "small": [45, 45],
        "big": [10] * 60,
        None: [10] * 30,
        "void": [0, None],
    }
    rows = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    rows = [(None if row[0] == "small" else n, *row) for n, row in enumerate(rows)]
    weights = [("tiny", 5), ("small", 2), ("big", 1), (None, 2), ("void", 5)]
    docs_df = with_conflicting_columns(make_df(spark, SCHEMA, rows))
    weights = make_df(spark, "source string, weight int", weights)
    mixed_df = materialize(mix(docs_df, weights, F.col("words")))

    # With a 1000-word budget, "tiny" hits its cap immediately and "small" after redistribution.
    targets = {"tiny": 30, "small": 270, "big": 700 / 3, None: 1400 / 3, "void": 0}
    assert dict(values(mixed_df, "source", "target")) == pytest.approx(targets)
    sampled_words = dict(values(repeat(mixed_df).groupBy("source").sum("words")))
    assert sampled_words == {"tiny": 30, "small": 270, "big": 230, None: 470}


@pytest.mark.parametrize("route", ["spark", "tiny_slices"])
def test_sample_is_prefix_of_pareto_ranking(spark, request, route):
    request.getfixturevalue(route)
    rows = [
        (n, "only", 400 if n % 100 == 0 else (1, 9, 25)[n % 3]) for n in range(3_000)
    ]
    docs_df = materialize(make_df(spark, SCHEMA, rows))
    weights_df = make_df(spark, "source string, weight int", [("only", 1)])
    mixed_df = mix(docs_df, weights_df, F.col("words"), share=1.6)
    assert not re.search("Python|Pandas|Arrow|Cartesian", get_physical_plan(mixed_df))
    mixed_rows = mixed_df.withColumn(
        "bits", F.xxhash64(F.lit(0), "doc_id", "size")
    ).collect()

    def odds_ratio(row) -> float:
        draw = (row.bits % 2**64 + 0.5) / 2**64
        return draw / (1 - draw) * (1 - row.inclusion) / row.inclusion

    ranked_copies = [row.copies for row in sorted(mixed_rows, key=odds_ratio)]
    assert [copies for copies, _ in groupby(ranked_copies)] == [2, 1]
    assert (
        abs(sum(row.copies * row.size for row in mixed_rows) - mixed_rows[0].target)
        <= 25 / 2
    )
    inclusion_probs = {row.size: row.inclusion for row in mixed_rows}
    assert inclusion_probs[400] == 1 and inclusion_probs[25] == pytest.approx(
        5 * inclusion_probs[1]
    )
    for size, probability in inclusion_probs.items():
        extra_copies = [row.copies - 1 for row in mixed_rows if row.size == size]
        assert sum(extra_copies) / len(extra_copies) == pytest.approx(
            probability, abs=0.04
        )

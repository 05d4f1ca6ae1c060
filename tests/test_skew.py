"""Skew-aware operators match their native Spark equivalents and distribute hot keys."""

from __future__ import annotations

import random
from datetime import timedelta
from itertools import groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pigeonhole.functions.nesting import latest
from pigeonhole.functions.rules import first_match
from pigeonhole.operators import matching, ordered
from pigeonhole.operators.frequent import find_heavy_hitters
from pigeonhole.operators.nest import roll_up
from pigeonhole.operators.quantiles import lower_median, percentile, rank_values
from pigeonhole.operators.sessions import merge_spans, aggregate_spans
from pigeonhole.operators.skew import SLICE, salted_join, slice_hot_groups
from pigeonhole.scratch import materialize
from pigeonhole.session import default_settings
from tests.sample_data import hours
from tests.support import assert_same_rows, make_df, get_physical_plan, values

NUM_ROWS = 3_000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame with a third of its rows on one key and a skewed sort column."""
    rng = random.Random(0)
    rows = [
        (
            "hot" if i % 3 == 0 else rng.choice([None, *map(str, range(300))]),
            i**4 - 10**6,
            rng.choice([None, None, None, rng.randrange(50)]),
        )
        for i in range(NUM_ROWS)
    ]
    rng.shuffle(rows)
    return materialize(make_df(spark, "key string, place bigint, value bigint", rows))


def test_small_table_is_not_sliced(skewed):
    assert slice_hot_groups(skewed, ["key"], ["place"]) is None


def test_hot_key_is_sliced_into_balanced_ranges(skewed, tiny_slices):
    sliced_df = slice_hot_groups(skewed, ["key"], ["place"]).where(
        F.col(SLICE).isNotNull()
    )
    assert values(sliced_df.select("key").distinct(), "key") == ["hot"]
    slice_ids = [slice_id for _, slice_id in values(sliced_df, "place", SLICE)]
    assert slice_ids == sorted(slice_ids) and len(slice_ids) == NUM_ROWS / 3
    assert max(map(slice_ids.count, slice_ids)) < NUM_ROWS / 15


def test_folds_match_native_window_functions(skewed, tiny_slices):
    value = F.col("value")
    window = Window.partitionBy("key").orderBy("place")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    cases = {
        "before": (ordered.lag_row(value), F.lag(F.struct(value)).over(window)),
        "after": (ordered.lead_row(value), F.lead(F.struct(value)).over(window)),
        "known": (
            ordered.last_non_null_before(value),
            F.last(value, True).over(preceding),
        ),
        "peak": (ordered.max_before(value), F.max(value).over(preceding)),
        "so_far": (
            ordered.sum_before(value),
            F.coalesce(F.sum(value).over(preceding), F.lit(0)),
        ),
        "total": (
            ordered.group_sum(value),
            F.sum(value).over(Window.partitionBy("key")),
        ),
    }
    groups = ordered.in_order(skewed, ["key"], ["place"])
    assert_same_rows(
        groups.with_columns(**{name: fold for name, (fold, _) in cases.items()}).rows(),
        skewed.withColumns({name: native for name, (_, native) in cases.items()}),
    )


def test_roll_up_of_hot_key_is_complete_and_ordered(skewed, tiny_slices):
    actual_df = roll_up(
        skewed, "key", ["place"], F.col("place"), "places", {"value": latest}
    )
    expected_df = skewed.groupBy("key").agg(
        latest("value", F.col("place")).alias("value"),
        F.sort_array(F.collect_list("place")).alias("places"),
    )
    assert_same_rows(actual_df, expected_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("known", ["hot", "absent"])
def test_salted_join_matches_native_join(spark, skewed, tiny_slices, how, known):
    lookup = make_df(
        spark, "key string, label int", [(known, 1), (known, 2), ("7", 3), (None, 4)]
    )
    joined_df = salted_join(skewed, lookup, ["key"], "place", how)
    assert_same_rows(joined_df, skewed.join(lookup, "key", how))


def test_salted_join_spreads_hot_key_across_all_partitions(spark, skewed, tiny_slices):
    lookup = make_df(spark, "key string", [("hot",)])
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with default_settings(spark, shuffle_join_conf):
        joined_df = salted_join(skewed, lookup, ["key"], "place")
        assert joined_df.select(F.spark_partition_id()).distinct().count() == 3


def test_salted_join_respects_broadcast_threshold(spark, skewed):
    lookup = skewed.select("key").distinct()
    assert "BroadcastHashJoin" in get_physical_plan(
        salted_join(skewed, lookup, ["key"], "place")
    )
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert "Broadcast" not in get_physical_plan(
            salted_join(skewed, lookup, ["key"], "place")
        )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    key_rules = {
        "spread": "id % 100 = 0",
        "bunched": "id < 2021",
        "nearly": "id > 197980",
    }
    key = first_match({name: F.expr(rule) for name, rule in key_rules.items()})
    df = spark.range(200_000, numPartitions=5)
    df = df.select(F.coalesce(key, F.col("id").cast("string")).alias("key"))
    expected = [("bunched", 2_000, 200_000), ("spread", 2_000, 200_000)]
    assert values(find_heavy_hitters(df, "key", 0.01)) == expected


@pytest.mark.parametrize(
    ("words", "most_rows"), [(1, NUM_ROWS), (2**21, NUM_ROWS / 10)]
)
def test_key_bitmap_has_no_false_negatives(
    skewed, tiny_slices, monkeypatch, words, most_rows
):
    monkeypatch.setattr(matching, "_BITMAP_WORDS", words)
    predicate = "key IS NULL OR value < 10"
    keys = skewed.where(predicate).select("key", "place")
    assert matching.split_by_key_bitmap(skewed, keys)[0].count() <= most_rows
    assert_same_rows(matching.filter_by_keys(skewed, keys), skewed.where(predicate))
    assert_same_rows(
        matching.without_keys(skewed, keys), skewed.exceptAll(skewed.where(predicate))
    )


def test_salted_join_rejects_unsupported_join_type(skewed):
    with pytest.raises(ValueError, match="full join"):
        salted_join(skewed, skewed, ["key"], "place", "full")


def test_row_numbers_are_contiguous_across_partitions(spark, skewed):
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = ordered.number_rows(skewed, ["place"], "number", start=2**40)
    assert len(numbered_df.inputFiles()) == 3
    row_numbers = [
        row_number for _, row_number in values(numbered_df, "place", "number")
    ]
    assert row_numbers == list(range(2**40, 2**40 + NUM_ROWS))


def test_quantiles_match_native_percentiles(skewed, tiny_slices):
    ranked_groups = rank_values(skewed, ["key"], F.col("value")).groupBy("key")
    native_groups = skewed.where("value IS NOT NULL").groupBy("key")
    native_median = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY value)").cast(
        "long"
    )
    assert_same_rows(
        ranked_groups.agg(percentile(0.9).alias("p90"), lower_median().alias("median")),
        native_groups.agg(
            F.percentile("value", 0.9).alias("p90"), native_median.alias("median")
        ),
    )


def test_sessionization_matches_reference_implementation(spark, tiny_slices):
    rng, gap = random.Random(0), timedelta(minutes=30)
    events = [(rng.choice("aaab"), hours(rng.randrange(900) / 4)) for _ in range(600)]
    expected = []
    for key, key_events in groupby(sorted(events), lambda event: event[0]):
        sessions = []
        for _, event_time in key_events:
            if not sessions or event_time - sessions[-1][-1] > gap:
                sessions.append([])
            sessions[-1].append(event_time)
        expected += [
            (key, session[0], session[-1], len(session)) for session in sessions
        ]
    spans = aggregate_spans(
        make_df(spark, "key string, time timestamp_ntz", events), ["key"], "time", gap
    )
    assert values(merge_spans(spans, ["key"], gap)) == expected

"""Mix sources to target weights by Pareto order sampling (Rosén, 1997), using only DataFrames.

Each document first gets one copy for every time its source fits fully into the source's target.
The remainder is a fixed-size sample with unequal inclusion probabilities: documents are ranked by
the odds of a random draw divided by their inclusion odds, and selected in that order until the size
is reached. To avoid sorting a whole source, a histogram of the rank keys locates the band that
contains the sample cutoff, and only that band, about 0.1% of the source, is ranked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pigeonhole.llm.frames import (
    PASSTHROUGH_COLUMN,
    carried,
    settled,
    unpack_passthrough,
)
from pigeonhole.operators.ordered import group_sum, in_order, number_rows, sum_before
from pigeonhole.operators.skew import salted_join
from pigeonhole.scratch import materialize

_BANDS_PER_LOG_ODDS = 256


def cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` by repeating `cycle`, in code point order with null last."""
    sources = documents.select(
        F.col("source").isNull().alias("missing"), "source"
    ).distinct()
    numbered = number_rows(
        materialize(sources), ["missing", "source"], "number", start=0
    )
    weight = F.array(*map(F.lit, cycle))[F.col("number") % len(cycle)]
    return numbered.select("source", weight.alias("weight"))


def mix(
    documents: DataFrame,
    weights: DataFrame,
    size: Column,
    priority: Column | None = None,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add `size`, `source_size`, `target`, `inclusion` and each document's number of `copies`.

    The budget, `share` times the total size, is split across sources by `weight`. Each target is
    capped at `max_copies` times the source's size, and the excess is redistributed by weight. A
    source's sampled size is within half a document of its target. `inclusion`, the probability of
    one extra copy, is proportional to `priority` (a positive integer) and capped at 1. The default
    priority is the square root of the size, which favours long documents without letting them
    dominate the sample.

    A null source is treated as its own source, and sources missing from `weights` get no copies. A
    null size counts as 0, and such documents never get the extra copy. The random draw depends only
    on `seed`, `doc_id` and size, so reruns are deterministic, and rows that are equal in these
    values tie and get the same number of copies.
    """
    size = F.coalesce(size.cast("long"), F.lit(0))
    priority = F.ceil(F.sqrt(size)) if priority is None else priority.cast("long")
    hash_bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", size), 12)
    df = documents.select(
        _source_key(),
        size.alias("size"),
        F.greatest(priority, F.lit(1)).alias("priority"),
        ((hash_bits + 0.5) / 2.0**52).alias("draw"),
        carried(documents),
    )

    def build_sampling_plan() -> DataFrame:
        draws = materialize(df.drop(PASSTHROUGH_COLUMN))
        sizes = materialize(
            draws.groupBy("origin", "priority").agg(F.sum("size").alias("size"))
        )
        targets = materialize(
            _compute_source_targets(sizes, weights, share, max_copies)
        )
        fill_inputs = salted_join(sizes, targets, ["origin"], "priority").selectExpr(
            "origin", "size * priority AS weight", "size AS cap", "wanted AS amount"
        )
        sources = materialize(
            targets.join(_compute_fill_level(fill_inputs, "origin"), "origin", "left")
        )
        return _with_sample_cutoffs(draws, sources)

    ranked = _with_rank_keys(df, settled(documents.sparkSession, build_sampling_plan))
    is_sampled = F.expr("band < last_band OR band = last_band AND rank_key <= last_key")
    copies = F.col("whole") + F.when(is_sampled, 1).otherwise(0)
    mixed = ranked.withColumn("copies", copies.cast("int"))
    return unpack_passthrough(
        mixed, "size", "source_size", "target", "inclusion", "copies"
    )


def repeat(mixed: DataFrame) -> DataFrame:
    """Repeat each row `copies` times."""
    exploded_copies = F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    return unpack_passthrough(mixed.select(carried(mixed), exploded_copies))


def _source_key() -> Column:
    """Wrap `source` in a struct to make a null-safe join key."""
    return F.struct(F.col("source").alias("source")).alias("origin")


def _compute_fill_level(df: DataFrame, key: str) -> DataFrame:
    """For each key, find the `level` at which `least(cap, level * weight)` sums to its `amount`.

    This is water-filling: assuming that the first n rows to saturate are at their cap gives one
    candidate level for each n. No candidate overestimates the level and one is exact, so the
    maximum is the solution.
    """
    breakpoints = (
        df.where("weight > 0")
        .groupBy(key, F.expr("cap / weight AS full_at"))
        .agg(*map(F.expr, ["sum(weight) weight", "sum(cap) cap", "max(amount) amount"]))
    )
    running_totals = in_order(breakpoints, [key], ["full_at"]).with_columns(
        filled=sum_before(F.col("cap")),
        spent=sum_before(F.col("weight")),
        all_weight=group_sum(F.col("weight")),
    )
    level = F.expr("max(try_divide(amount - filled, all_weight - spent)) AS level")
    return running_totals.rows().groupBy(key).agg(level)


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Compute each source's size, target, full copies (`whole`) and remaining size (`wanted`)."""
    sources = materialize(
        sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .join(
            weights.groupBy(_source_key()).agg(F.max("weight").alias("weight")),
            "origin",
            "left",
        )
        .withColumn("weight", F.greatest("weight", F.lit(0)))
        .withColumn("cap", F.col("source_size") * max_copies)
    )
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level_row = _compute_fill_level(
        sources.withColumns({"amount": F.lit(budget), "mix": F.lit(0)}), "mix"
    ).first()
    target = F.least(
        F.col("cap").cast("double"),
        F.col("weight") * (level_row.level if level_row else 0.0),
    )
    return sources.withColumn("target", target).selectExpr(
        "origin",
        "source_size",
        "target",
        "floor(target / greatest(source_size, 1)) AS whole",
        "target - whole * source_size AS wanted",
    )


def _with_rank_keys(df: DataFrame, sources: DataFrame) -> DataFrame:
    """Join each source's sampling plan and add `inclusion`, `rank_key` and its histogram `band`.

    The key is the log odds ratio. Documents with inclusion probability 1 rank first, and those with
    probability 0 get a null key and band.
    """
    rank_key_sql = """CASE WHEN inclusion = 1 THEN -1000D
        WHEN inclusion > 0 THEN ln(draw / (1 - draw)) - ln(inclusion / (1 - inclusion)) END"""
    return (
        salted_join(df, sources, ["origin"], "draw")
        .withColumn(
            "inclusion", F.expr("if(size > 0, least(level * priority, 1D), 0D)")
        )
        .withColumn("rank_key", F.expr(rank_key_sql))
        .withColumn("band", F.floor(F.col("rank_key") * _BANDS_PER_LOG_ODDS))
    )


def _room(ranked: DataFrame, order_col: str) -> DataFrame:
    """Sum `size` by source and `order_col`, and add the budget left before each group as `room`."""
    sizes = ranked.groupBy("origin", "wanted", order_col).agg(
        F.sum("size").alias("size")
    )
    running_totals = in_order(sizes, ["origin"], [order_col]).with_columns(
        before=sum_before(F.col("size"))
    )
    return running_totals.rows().withColumn("room", F.col("wanted") - F.col("before"))


def _with_sample_cutoffs(draws: DataFrame, sources: DataFrame) -> DataFrame:
    """Add each source's sample cutoff: the `last_band` reached and the `last_key` sampled in it."""
    bands = _room(_with_rank_keys(draws, sources).where("inclusion > 0"), "band").where(
        "room >= 0"
    )
    cutoffs = bands.groupBy("origin").agg(
        F.expr("max(band) last_band"), F.expr("min(room) wanted")
    )
    sources = materialize(sources.drop("wanted").join(cutoffs, "origin", "left"))
    rank_keys = _room(
        _with_rank_keys(draws, sources).where("band = last_band"), "rank_key"
    )
    cutoffs = (
        rank_keys.where("2 * room >= size")
        .groupBy("origin")
        .agg(F.expr("max(rank_key) last_key"))
    )
    return sources.join(cutoffs, "origin", "left")

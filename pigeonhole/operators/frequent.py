"""Find a table's most frequent keys (heavy hitters) without shuffling every key."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pigeonhole.operators.skew import MERGE_GROUP, add_merge_group

MIN_SHARE = 0.000_1

# With _COUNTERS / min_share counters, a sketch overestimates a share by less than min_share / 4.
_COUNTERS = 12


def find_heavy_hitters(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Return keys that make up at least `min_share` of `df`, with exact `rows` and `total` counts.

    Merge groups where a heavy hitter's share is below `min_share / 2` hold less than half its rows.
    The sketches of all other groups report it, so the candidate set has no false negatives.
    """
    if not MIN_SHARE <= min_share <= 1:
        raise ValueError(f"the share must lie between {MIN_SHARE} and 1")
    keys_df = df.select(key)
    num_counters = F.lit(math.ceil(_COUNTERS / min_share))
    total_rows = keys_df.count()
    # Each candidate's true share is at least min_share / 4, so there are at most 4 / min_share.
    candidates = (
        add_merge_group(keys_df)
        .groupBy(MERGE_GROUP)
        .agg(
            F.call_function("approx_top_k", key, num_counters, num_counters).alias(
                "top"
            )
        )
        .select(F.inline("top"))
        .groupBy(F.col("item").alias(key))
        .agg(F.sum("count").alias("estimate"))
        .where(F.col("estimate") >= total_rows * min_share / 2)
    )
    return (
        keys_df.join(F.broadcast(candidates), key, "left_semi")
        .groupBy(key)
        .agg(F.count("*").alias("rows"), F.lit(total_rows).cast("long").alias("total"))
        .where(F.col("rows") / F.col("total") >= min_share)
    )

"""Mitigate data skew by detecting hot keys and distributing their rows across tasks.

A single barcode, customer or site may account for a third of a table. Simple aggregates tolerate
this thanks to partial aggregation before the shuffle, but windows, ordered lists and joins need
these helpers. Hot keys and their range boundaries are estimated from a sample. Sampling affects
only the query plan: every row is processed, and results do not depend on the sample.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pigeonhole.functions.nesting import pushdown_barrier
from pigeonhole.scratch import materialize

logger = logging.getLogger(__name__)

SLICE = "_slice"
MERGE_GROUP = "_merge_group"
SLICE_ROWS_SETTING = "spark.pigeonhole.minSliceRows"
DEFAULT_SLICE_ROWS = 50_000

_CUTS = "_cuts"
# Cap the sample size (32 rows per slice) and broadcast boundaries (one per slice) at any scale.
_MAX_SLICES = 32_768
_SAMPLES_PER_SLICE = 32
_SLICES_PER_PARTITION = 8
_BYTES_PER_ROW = 160
_MERGE_GROUPS = 256


def min_slice_rows(spark: SparkSession) -> int:
    """Return the configured minimum rows per slice. A key with fewer rows is not considered hot."""
    return int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))


def _input_bytes(df: DataFrame) -> int:
    """Estimate the total input size of `df`. Sources of unknown size are treated as very large."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(i).computeStats().sizeInBytes()) for i in range(leaves.size())
    )


def is_small(df: DataFrame) -> bool:
    """Return whether the estimated input size of `df` fits in one slice."""
    return _input_bytes(df) <= min_slice_rows(df.sparkSession) * _BYTES_PER_ROW


def can_broadcast(df: DataFrame) -> bool:
    """Return whether `df` is small and its input is within the session's broadcast threshold."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return is_small(df) and _input_bytes(df) <= threshold


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize `df` for reuse, unless its input is small enough to recompute."""
    return df if is_small(df) else materialize(df)


def add_merge_group(df: DataFrame) -> DataFrame:
    """Add `MERGE_GROUP`, the grouping key for the parallel first stage of a sketch merge.

    Sketches are far larger than counts, so one task cannot merge those of a million input tasks.
    """
    return df.withColumn(MERGE_GROUP, F.spark_partition_id() % _MERGE_GROUPS)


@dataclass(frozen=True)
class _HotKeys:
    """Hot keys and their sorted slice boundaries."""

    keys: list[str]
    cuts: DataFrame
    most_cuts: int

    def attach(self, df: DataFrame) -> DataFrame:
        return df.join(F.broadcast(self.cuts), self.keys, "left").select(
            *df.columns, _CUTS
        )


def _find_hot_keys(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> _HotKeys | None:
    if is_small(df):
        return None
    spark = df.sparkSession
    num_slices = min(
        spark._jconf.numShufflePartitions() * _SLICES_PER_PARTITION, _MAX_SLICES
    )
    rows_per_slice = max(df.count() // num_slices, min_slice_rows(spark))
    samples_per_slice = min(_SAMPLES_PER_SLICE, rows_per_slice)
    boundaries = materialize(
        df.select(*keys, F.struct(*order_by).alias(_CUTS))
        .sample(fraction=samples_per_slice / rows_per_slice, seed=0)
        .withColumn(
            "_rank", F.row_number().over(Window.partitionBy(*keys).orderBy(_CUTS))
        )
        .where(F.col("_rank") % samples_per_slice == 0)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(_CUTS)).alias(_CUTS))
    )
    max_boundaries = boundaries.agg(F.max(F.size(_CUTS))).first()[0]
    if not max_boundaries:
        return None
    logger.info(
        "the hottest %s holds about %d rows",
        ", ".join(keys),
        max_boundaries * rows_per_slice,
    )
    return _HotKeys(list(keys), boundaries, max_boundaries)


def slice_hot_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame | None:
    """Split each hot group into similarly sized ranges of `order_by`, indexed by a `SLICE` column.

    `SLICE` is null for other groups. Returns None if no group is hot. `df` is read several times,
    so pass a table or the result of `materialize_if_large`.
    """
    hot_keys = _find_hot_keys(df, keys, order_by)
    if hot_keys is None:
        return None
    slice_index = F.col(SLICE)
    sort_key = F.struct(*order_by)
    sliced = hot_keys.attach(df).withColumn(SLICE, F.when(F.col(_CUTS).isNotNull(), 0))
    # Unroll the binary search into one projection per bit to keep it in whole-stage codegen.
    for bit in reversed(range(hot_keys.most_cuts.bit_length())):
        candidate_index = slice_index + 2**bit
        exceeds_boundary = F.get(_CUTS, candidate_index - 1) < sort_key
        sliced = sliced.withColumn(
            SLICE, F.when(exceeds_boundary, candidate_index).otherwise(slice_index)
        )
    # Block predicate pushdown: a filter expression would triple in size at each projection.
    return sliced.drop(_CUTS).withColumn(SLICE, pushdown_barrier(slice_index))


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join a skewed `df` to a `lookup` with few rows per key, salting hot keys across tasks.

    `lookup` is broadcast if it is known to be small. Otherwise, rows with hot keys are salted by
    hashing the id column `salt_by`, which keeps salts deterministic across task retries. Only
    `lookup` rows with hot keys are replicated, once per salt.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the repeated lookup rows")
    if can_broadcast(lookup):
        return df.join(F.broadcast(lookup), list(keys), how)
    hot_keys = _find_hot_keys(df, keys, [salt_by])
    if hot_keys is None:
        return df.join(lookup, list(keys), how)
    num_salts = F.coalesce(F.array_size(_CUTS), F.lit(0)) + 1
    salted = hot_keys.attach(df).withColumn(
        SLICE, F.pmod(F.xxhash64(salt_by), num_salts).cast("int")
    )
    replicated = hot_keys.attach(lookup).withColumn(
        SLICE, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted.drop(_CUTS).join(replicated.drop(_CUTS), [*keys, SLICE], how).drop(SLICE)
    )

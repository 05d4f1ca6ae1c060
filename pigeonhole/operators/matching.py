"""Filter a large table by a set of keys without shuffling the whole table.

The columns of `keys_df` must have the same names and types as the table's key columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pigeonhole.functions.rules import all_of, any_of
from pigeonhole.operators.skew import (
    can_broadcast,
    is_small,
    materialize_if_large,
    salted_join,
)

# A 16 MB bitmap, which has a false positive rate of about 1 in 14 for ten million keys.
# Spark broadcasts it as a hash table of at most about 100 MB.
_BITMAP_WORDS = 2**21

_MAX_RANGES = 64
_PREFIX_LENGTHS = (0, 2, 4, 8, 12, 14, 16, 20, 32)


def filter_by_key_ranges(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter on the first key column using a few ranges that cover the values in `keys_df`.

    The range predicates are pushed down, so a scan of a sorted table can skip files, row groups
    and pages. String keys get one range per prefix, using the longest prefix length that yields
    roughly `_MAX_RANGES` or fewer. Barcodes thus get one range for each mailer's recent serial
    numbers, while numeric IDs get a single range.
    """
    (name, dtype), *_ = keys_df.dtypes
    if dtype not in ("string", "int", "bigint") or is_small(rows):
        return rows
    key, prefix = F.col(name), F.lit("")
    if dtype == "string":
        prefixes = [F.substring(key, 1, length) for length in _PREFIX_LENGTHS]
        counts = keys_df.agg(*map(F.approx_count_distinct, prefixes)).first()
        *_, prefix = (
            expr for expr, count in zip(prefixes, counts) if count <= _MAX_RANGES
        )
    ranges = keys_df.groupBy(key.isNull(), prefix).agg(F.min(key), F.max(key)).collect()
    return rows.where(
        any_of(
            key.isNull() if is_null else key.between(low, high)
            for is_null, _, low, high in ranges
        )
    )


def split_by_key_bitmap(
    rows: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into probable matches and definite non-matches, without shuffling them.

    Broadcasts a bitmap of the key hashes, which acts as a single-hash Bloom filter. Its size is
    bounded, so more keys only increase the false positive rate.
    """
    key_hash = F.xxhash64(*keys_df.columns)
    word_index = F.shiftright(key_hash, 6).bitwiseAND(_BITMAP_WORDS - 1)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    is_set = (word_index == F.col("_word")) & (bit_mask.bitwiseAND(F.col("_bits")) != 0)
    return tuple(
        rows.join(F.broadcast(bitmap), is_set, how)
        for how in ("left_semi", "left_anti")
    )


def _join_on_keys(rows: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    renamed_keys = keys_df.toDF(*(f"_key_{name}" for name in keys_df.columns))
    join_condition = all_of(
        F.col(name).eqNullSafe(F.col(f"_key_{name}")) for name in keys_df.columns
    )
    return rows.join(renamed_keys, join_condition, how)


def filter_by_keys(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Keep rows whose key is in `keys_df` (null-safe semi join). Assumes few rows per key."""
    if can_broadcast(keys_df):
        return _join_on_keys(rows, F.broadcast(keys_df), "left_semi")
    candidates, _ = split_by_key_bitmap(rows, keys_df)
    return _join_on_keys(candidates, keys_df, "left_semi")


def without_keys(rows: DataFrame, unwanted: DataFrame) -> DataFrame:
    """Drop rows whose key is in `unwanted`; the anti join counterpart of `filter_by_keys`."""
    if can_broadcast(unwanted):
        return _join_on_keys(rows, F.broadcast(unwanted), "left_anti")
    candidates, unmatched_df = split_by_key_bitmap(rows, unwanted)
    return unmatched_df.unionByName(_join_on_keys(candidates, unwanted, "left_anti"))


def filter_by_skewed_keys(
    rows: DataFrame, keys_df: DataFrame, salt_by: str
) -> DataFrame:
    """Keep rows whose key is in `keys_df`, salting the join for hot keys. Null keys never match."""
    if not can_broadcast(keys_df):
        candidates, _ = split_by_key_bitmap(rows, keys_df)
        rows = materialize_if_large(candidates)
    return salted_join(rows, keys_df, keys_df.columns, salt_by, "left_semi")

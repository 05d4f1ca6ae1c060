"""Compute the row-level diff between two keyed tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pigeonhole.functions.rules import first_match


def diff_rows(
    source_df: DataFrame, target_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the changes needed to make `target_df` match `source_df`.

    Each result row has the key, an `action` (insert, replace or delete) and the source values.
    All columns are compared, including nested fields. The comparison is null-safe, and an empty
    array is distinct from null.
    """
    values = F.struct(*(name for name in source_df.columns if name not in keys))
    new, old = F.col("_wanted"), F.col("_stored")
    action = first_match(
        {"insert": old.isNull(), "delete": new.isNull(), "replace": new != old}
    )
    return (
        source_df.select(*keys, values.alias("_wanted"))
        .join(target_df.select(*keys, values.alias("_stored")), list(keys), "full")
        .select(*keys, action.alias("action"), "_wanted.*")
        .where(F.col("action").isNotNull())
    )

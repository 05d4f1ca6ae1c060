"""Column expressions for building nested documents.

The aggregates take an explicit arrival-order column. Shuffles do not preserve row order, so `last`
or a plain `collect_list` would be nondeterministic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def flag(name: str) -> Column:
    """Convert a log flag to a boolean: true for 1, otherwise false (including null and 2)."""
    return F.col(name).eqNullSafe(1)


def latest(name: str, order: Column) -> Column:
    """Aggregate to the latest non-null value by `order`. Nulls never overwrite earlier values."""
    return F.max_by(name, F.when(F.col(name).isNotNull(), order))


def collect_ordered(element: Column, order: Column) -> Column:
    """Collect non-null elements into an array in ascending `order`, keeping duplicates."""
    entry = F.when(
        element.isNotNull(), F.struct(order.alias("order"), element.alias("element"))
    )
    return F.sort_array(F.collect_list(entry))["element"]


def last_element(array: Column | str) -> Column:
    """Return the last element of an array, or null if the array is null or empty."""
    return F.try_element_at(array, F.lit(-1))


def array_length(array: Column | str) -> Column:
    """Return the length of an array, or 0 if it is null."""
    return F.coalesce(F.array_size(array), F.lit(0))


def compact_json(value: Column | str) -> Column:
    """Serialize a struct or array to compact JSON, including null fields."""
    return F.to_json(value, {"ignoreNullFields": "false"})


def pushdown_barrier(expr: Column) -> Column:
    """Block predicate pushdown so downstream filters reuse `expr` instead of recomputing it.

    Spark pushes filters below projections by inlining their expressions, but not below generators.
    """
    return F.explode(F.array(expr))

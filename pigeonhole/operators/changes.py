"""Build per-key state histories and change feeds from decoded logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pigeonhole.functions.nesting import array_length
from pigeonhole.functions.rules import all_matches, first_match
from pigeonhole.operators.ordered import (
    lead_row,
    in_order,
    last_non_null_before,
    lag_row,
    sum_before,
)
from pigeonhole.operators.skew import materialize_if_large
from pigeonhole.plans.spec import DocumentSpec


def build_state_history(
    records: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history per key, with the offset range in which each state was valid.

    Each column is forward-filled with its last non-null value. No-op updates are skipped.
    """
    prev_values = {
        f"_before_{name}": last_non_null_before(F.col(name)) for name in columns
    }
    state_cols = [
        F.coalesce(name, prev_col).alias(name)
        for name, prev_col in zip(columns, prev_values)
    ]
    has_changed = F.col("_earlier").isNull() | (
        F.struct(*state_cols) != F.struct(*prev_values)
    )
    return (
        in_order(materialize_if_large(records), [key], ["log_offset"])
        .with_columns(_earlier=lag_row("log_offset"), **prev_values)
        .where(has_changed)
        .with_columns(_older=sum_before(F.lit(1)), _next=lead_row("log_offset"))
        .rows()
        .select(
            key,
            (F.col("_older") + 1).cast("int").alias("version"),
            F.col("log_offset").alias("from_offset"),
            F.col("_next.log_offset").alias("to_offset"),
            *state_cols,
        )
    )


def build_change_feed(versions: DataFrame, spec: DocumentSpec) -> DataFrame:
    """Compare each full document version with the previous one and classify the change."""
    fields = [*spec.fields, spec.children]
    old = F.col("_old")
    changed_fields = all_matches(
        {name: ~F.col(name).eqNullSafe(old[name]) for name in fields}
    )
    old_length = array_length(old[spec.children])
    new_length = array_length(spec.children)
    prefix_unchanged = (old_length == 0) | (
        F.slice(spec.children, 1, old_length) == old[spec.children]
    )
    only_children_changed = F.col("changed_fields") == F.array(F.lit(spec.children))
    change_type = first_match(
        {
            "first": old.isNull(),
            "repeat": F.size("changed_fields") == 0,
            f"{spec.children}_appended": only_children_changed
            & (new_length > old_length)
            & prefix_unchanged,
        },
        default="revised",
    )
    return (
        in_order(materialize_if_large(versions), [spec.key], ["log_offset"])
        .with_columns(_old=lag_row(*fields))
        .rows()
        .withColumn(
            "changed_fields", F.when(old.isNull(), F.array()).otherwise(changed_fields)
        )
        .select(
            "log_offset",
            spec.key,
            change_type.alias("change"),
            "changed_fields",
            (new_length - old_length).alias(f"{spec.children}_added"),
        )
    )

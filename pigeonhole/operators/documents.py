"""Build documents in their storage format from relational tables or decoded logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pigeonhole.operators.compact import get_latest_rows, get_latest_values
from pigeonhole.operators.convert import millis_to_dates, to_wire
from pigeonhole.operators.matching import filter_by_key_ranges, split_by_key_bitmap
from pigeonhole.operators.nest import nest, nest_in_pages, parent_fields
from pigeonhole.operators.skew import is_small, materialize_if_large
from pigeonhole.plans.spec import DocumentSpec
from pigeonhole.scratch import materialize


def deduplicate_parents(parents: DataFrame, spec: DocumentSpec) -> DataFrame:
    """Keep the latest parent row per key if the spec defines a `parent_order`."""
    return (
        get_latest_rows(parents, [spec.key], spec.parent_order)
        if spec.parent_order
        else parents
    )


def build_parent_documents(parents: DataFrame, spec: DocumentSpec) -> DataFrame:
    """Build documents from a parent table, without their child arrays."""
    converted_df = to_wire(deduplicate_parents(parents, spec)).transform(
        millis_to_dates(*spec.dates)
    )
    return converted_df.select(spec.key, *parent_fields(spec))


def prefilter_children(
    parents: DataFrame, children: DataFrame, spec: DocumentSpec, predicate: Column
) -> DataFrame:
    """Prefilter children to those whose document matches `predicate`, without shuffling them.

    The result contains every matching child but may include false positives.

    The source holds years of data, while the target retains only months. Ranges of the retained
    keys are pushed down to the scan and a key bitmap filters the remaining rows, so most unneeded
    child arrays are never built.
    """
    key_types_match = (
        parents.schema[spec.key].dataType == children.schema[spec.child_key].dataType
    )
    if is_small(children) or not key_types_match:
        return children
    retained_parents = build_parent_documents(parents, spec).where(predicate)
    keys_df = materialize(
        retained_parents.select(F.col(spec.key).alias(spec.child_key))
    )
    candidates, _ = split_by_key_bitmap(
        filter_by_key_ranges(children, keys_df), keys_df
    )
    return candidates


def _build_stored_documents(
    parents: DataFrame,
    children: DataFrame,
    spec: DocumentSpec,
    order_by: Sequence[str],
    page_size: int | None,
) -> DataFrame:
    converted_df = parents.transform(millis_to_dates(*spec.dates))
    if page_size is None:
        return nest(converted_df, children, spec, order_by)
    return nest_in_pages(converted_df, children, spec, order_by, page_size)


def build_documents_from_tables(
    parents: DataFrame,
    children: DataFrame,
    spec: DocumentSpec,
    page_size: int | None = None,
) -> DataFrame:
    """Build documents from two relational tables, paginating children if `page_size` is set."""
    parents = to_wire(deduplicate_parents(parents, spec))
    children = to_wire(children)
    return _build_stored_documents(parents, children, spec, spec.child_order, page_size)


def build_documents_from_records(
    parents: DataFrame,
    children: DataFrame,
    spec: DocumentSpec,
    page_size: int | None = None,
) -> DataFrame:
    """Build documents from decoded logs, with latest parent values and children in offset order."""
    latest_parents = get_latest_values(
        parents, [spec.key], spec.parent_columns, F.col("log_offset")
    )
    return _build_stored_documents(
        latest_parents, materialize_if_large(children), spec, ["log_offset"], page_size
    )

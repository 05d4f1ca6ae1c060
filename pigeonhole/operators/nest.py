"""Nest child rows under their parents, and flatten documents back into rows.

Inputs use wire types (see `convert.to_wire`), whether they come from tables or from logs.
Children are aggregated to one row per key before joining their parent, so the join is one-to-one.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pigeonhole.functions.nesting import flag, collect_ordered, array_length
from pigeonhole.functions.numbers import floor_div, coalesce_zero
from pigeonhole.operators.ordered import in_order, sum_before
from pigeonhole.operators.skew import (
    SLICE,
    materialize_if_large,
    salted_join,
    slice_hot_groups,
)
from pigeonhole.plans.spec import DocumentSpec

# Builds an aggregate from a column name and a sort key. Must also work on its own partial results.
Summary = Callable[[str, Column], Column]


def greatest(name: str, _order: Column) -> Column:
    """Summarize a column by its maximum value, ignoring row order."""
    return F.max(name)


def child_element(spec: DocumentSpec) -> Column:
    """Build the struct for one element of a document's child array."""
    flags = {name: flag(name).alias(name) for name in spec.child_flags}
    return F.struct(*(flags.get(name, name) for name in spec.child_fields))


def parent_fields(spec: DocumentSpec) -> list[Column | str]:
    """Return a document's parent fields, with grouped columns nested into structs."""
    return [
        F.struct(*spec.groups[name]).alias(name) if name in spec.groups else name
        for name in spec.fields
    ]


def document_columns(spec: DocumentSpec) -> list[Column | str]:
    """Return the projection that builds a document from flat parent columns and the child array."""
    return [spec.key, *parent_fields(spec), spec.children]


def roll_up(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    element: Column,
    name: str,
    summaries: Mapping[str, Summary] | None = None,
) -> DataFrame:
    """Aggregate to one row per key, with `summaries` and a sorted array of elements in `name`.

    A hot key's elements are collected and sorted in parallel slices, which the final step only
    concatenates. The array must still fit in a single row; for keys that exceed that limit, see
    `nest_in_pages`.
    """

    def summarize(sort_key: Column) -> list[Column]:
        return [
            agg_func(column, sort_key).alias(column)
            for column, agg_func in (summaries or {}).items()
        ]

    sort_key = F.col(order_by[0]) if len(order_by) == 1 else F.struct(*order_by)
    aggregates = [*summarize(sort_key), collect_ordered(element, sort_key).alias(name)]
    sliced_df = slice_hot_groups(df, [key], order_by)
    if sliced_df is None:
        return df.groupBy(key).agg(*aggregates)

    slice_id = F.col(SLICE)
    non_hot_df = sliced_df.where(slice_id.isNull()).groupBy(key).agg(*aggregates)
    hot_df = (
        sliced_df.where(slice_id.isNotNull())
        .groupBy(key, SLICE)
        .agg(*aggregates)
        .groupBy(key)
        .agg(
            *summarize(slice_id),
            F.flatten(collect_ordered(F.col(name), slice_id)).alias(name),
        )
    )
    return non_hot_df.unionByName(hot_df)


def nest(
    parents: DataFrame, children: DataFrame, spec: DocumentSpec, order_by: Sequence[str]
) -> DataFrame:
    """Build one document per parent row. Childless parents get a null array; orphans are dropped."""
    child_arrays = roll_up(
        children, spec.child_key, order_by, child_element(spec), spec.children
    )
    child_arrays = child_arrays.withColumnRenamed(spec.child_key, spec.key)
    return parents.join(child_arrays, spec.key, "left").select(*document_columns(spec))


def nest_in_pages(
    parents: DataFrame,
    children: DataFrame,
    spec: DocumentSpec,
    order_by: Sequence[str],
    page_size: int,
) -> DataFrame:
    """Like `nest`, but split child arrays longer than `page_size` across multiple documents.

    Documents are keyed by the spec's key and a zero-based `page`. Arrays are never truncated, and
    no row or task has to hold a key's full history, so this scales to arbitrarily large keys.
    """
    if page_size < 1:
        raise ValueError("a page must hold at least one child")
    child_index = F.col("_place")
    pages = (
        in_order(children, [spec.child_key], order_by)
        .with_columns(_place=sum_before(F.lit(1)))
        .rows()
        .groupBy(
            F.col(spec.child_key).alias(spec.key),
            floor_div(child_index, page_size).alias("page"),
        )
        .agg(collect_ordered(child_element(spec), child_index).alias(spec.children))
    )
    pages = materialize_if_large(pages)
    first_pages = parents.join(pages.where(F.col("page") == 0), spec.key, "left")
    overflow_pages = salted_join(
        pages.where(F.col("page") > 0), parents, [spec.key], "page"
    )
    key, *fields = document_columns(spec)
    return first_pages.unionByName(overflow_pages).select(
        key, coalesce_zero("page").alias("page"), *fields
    )


def paginate_documents(
    documents: DataFrame, spec: DocumentSpec, page_size: int
) -> DataFrame:
    """Split complete documents into the same pages that `nest_in_pages` would produce."""
    if page_size < 1:
        raise ValueError("a page must hold at least one child")
    last_page = floor_div(
        F.greatest(array_length(spec.children) - 1, F.lit(0)), page_size
    )
    page_arrays = F.transform(
        F.sequence(F.lit(0), last_page.cast("int")),
        lambda page: F.slice(spec.children, page * page_size + 1, page_size),
    )
    exploded_pages = F.posexplode(page_arrays).alias("page", spec.children)
    pages = documents.select(spec.key, *spec.fields, exploded_pages)
    return pages.select(
        spec.key, F.col("page").cast("long"), *spec.fields, spec.children
    )


def flat_parent_columns(spec: DocumentSpec) -> list[str]:
    """Return a document's key and parent columns, with nested structs flattened."""
    return [
        spec.key,
        *(f"{name}.*" if name in spec.groups else name for name in spec.fields),
    ]


def unnest(documents: DataFrame, spec: DocumentSpec) -> DataFrame:
    """Explode documents into one row per child, with a one-based `position`.

    A document without children yields a single row at position 0.
    """
    key, *fields = flat_parent_columns(spec)
    position = F.coalesce(F.col("_index") + 1, F.lit(0))
    return documents.select(
        key, *spec.fields, F.posexplode_outer(spec.children).alias("_index", "_child")
    ).select(key, position.alias("position"), *fields, "_child.*")

"""Expressions and checks for relational constraints, which Parquet does not enforce."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pigeonhole.functions.rules import any_of, first_match
from pigeonhole.plans.spec import TableSpec


def _exceeds_max_length(name: str, table: TableSpec) -> Column:
    return F.length(name) > table.max_lengths[name]


def _is_invalid_flag(name: str) -> Column:
    return ~F.col(name).isin(0, 1)


def first_violation(table: TableSpec) -> Column:
    """Return the type of the first row-level constraint violation, or null if there is none."""
    return first_match(
        {
            "missing_value": any_of(F.col(name).isNull() for name in table.required),
            "too_long": any_of(
                _exceeds_max_length(name, table) for name in table.max_lengths
            ),
            "bad_flag": any_of(_is_invalid_flag(name) for name in table.flags),
        }
    )


def count_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the nulls and total rows for each column in a single pass."""
    null_counts = [F.count_if(F.col(name).isNull()).alias(name) for name in columns]
    return (
        df.agg(F.count("*").alias("total_rows"), *null_counts)
        .unpivot("total_rows", list(columns), "column_name", "null_rows")
        .select("column_name", "null_rows", "total_rows")
    )


def find_domain_violations(
    df: DataFrame, table: TableSpec, id_column: str
) -> DataFrame:
    """Return one row per length or flag violation, with the actual length or value in `found`."""

    def build_violation(
        name: str, problem: str, is_invalid: Column, actual: Column
    ) -> Column:
        labels = F.lit(name).alias("column_name"), F.lit(problem).alias("problem")
        return F.when(is_invalid, F.struct(*labels, actual.alias("found")))

    violations = [
        *(
            build_violation(n, "too_long", _exceeds_max_length(n, table), F.length(n))
            for n in table.max_lengths
        ),
        *(
            build_violation(n, "bad_flag", _is_invalid_flag(n), F.col(n))
            for n in table.flags
        ),
    ]
    return df.select(id_column, F.inline(F.array(*violations))).where(
        F.col("problem").isNotNull()
    )


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], content_cols: Sequence[str], offset_col: str
) -> DataFrame:
    """Find duplicate values in each of `keys`, with their record and distinct version counts.

    Exact duplicates are aggregated first, so a heavily repeated row is shuffled only once per task.
    """
    versions = df.groupBy(*content_cols).agg(
        F.count("*").alias("_rows"),
        F.min(offset_col).alias("_first"),
        F.max(offset_col).alias("_last"),
    )
    string_keys = [F.col(key).cast("string").alias(key) for key in keys]
    return (
        versions.unpivot(
            ["_rows", "_first", "_last"], string_keys, "key_name", "key_value"
        )
        .where(F.col("key_value").isNotNull())
        .groupBy("key_name", "key_value")
        .agg(
            F.sum("_rows").alias("records"),
            F.count("*").alias("versions"),
            F.min("_first").alias("first_offset"),
            F.max("_last").alias("last_offset"),
        )
        .where(F.col("records") > 1)
    )

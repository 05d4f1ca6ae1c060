"""Type conversions between source tables, logs and documents."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from pigeonhole.functions.numbers import floor_div
from pigeonhole.functions.times import millis_to_date, epoch_millis

Transform = Callable[[DataFrame], DataFrame]

_WIRE_TYPES = {
    TimestampNTZType(): (LongType(), epoch_millis),
    TimestampType(): (LongType(), lambda name: floor_div(F.unix_micros(name), 1_000)),
    DateType(): (
        LongType(),
        lambda name: epoch_millis(F.col(name).cast("timestamp_ntz")),
    ),
    BooleanType(): (IntegerType(), lambda name: F.col(name).cast("int")),
}


def wire_schema(schema: StructType) -> StructType:
    """Return the output schema of `to_wire` for the given input schema."""
    type_map = {
        source_type: wire_type for source_type, (wire_type, _) in _WIRE_TYPES.items()
    }
    return StructType(
        [StructField(f.name, type_map.get(f.dataType, f.dataType)) for f in schema]
    )


def to_wire(df: DataFrame) -> DataFrame:
    """Convert top-level columns to the log's wire format.

    Dates and timestamps become epoch milliseconds, and booleans become 0 or 1.
    """
    converters = {
        source_type: converter for source_type, (_, converter) in _WIRE_TYPES.items()
    }
    return df.withColumns(
        {
            f.name: converters[f.dataType](f.name)
            for f in df.schema
            if f.dataType in converters
        }
    )


def millis_to_dates(*names: str) -> Transform:
    """Return a transform that converts the given epoch-millisecond columns to UTC dates."""
    return lambda df: df.withColumns({name: millis_to_date(name) for name in names})


def set_field(name: str, expression: str) -> Transform:
    """Return a transform that sets a column to the result of a SQL expression."""
    return lambda df: df.withColumn(name, F.expr(expression))


def apply_transforms(df: DataFrame, transforms: Iterable[Transform]) -> DataFrame:
    """Apply a chain of record transforms in order."""
    return reduce(lambda acc, transform: transform(acc), transforms, df)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_labels(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames, prepending `label_col` with the name of each row's source DataFrame."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )

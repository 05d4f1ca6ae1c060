"""Type aliases and helpers for declaring schemas without an active Spark session."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DATE = DateType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIMESTAMP_NTZ = TimestampNTZType()


def struct(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def get_field_types(
    schema: StructType, without: Collection[str] = ()
) -> dict[str, DataType]:
    """Map field names to data types for use with `struct`, excluding the fields in `without`."""
    return {f.name: f.dataType for f in schema if f.name not in without}

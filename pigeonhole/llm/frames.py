"""DataFrame helpers for passing input columns through operators and cleaning up intermediate data.

Input columns may have any name. An output column replaces an input column of the same name.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_schema

from pigeonhole.llm.words import iter_text_chunks
from pigeonhole.scratch import (
    discarding_intermediates,
    new_scratch_folder,
    write_parquet,
)
from pigeonhole.session import default_settings

PASSTHROUGH_COLUMN = "carried"

# Each step writes its result to a table, so its shuffle files can be deleted afterwards.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def _names_except(names: Iterable[str], excluded: Iterable[str]) -> list[str]:
    excluded = {name.lower() for name in excluded}
    return [name for name in names if name.lower() not in excluded]


def _columns_except(df: DataFrame, excluded: Iterable[str]) -> list[Column]:
    names = _names_except(df.columns, excluded)
    return [F.col("`" + name.replace("`", "``") + "`") for name in names]


def carried(df: DataFrame, *excluded: str) -> Column:
    """Pack all columns except `excluded` into a struct to avoid clashes with internal columns."""
    return F.struct(*_columns_except(df, excluded)).alias(PASSTHROUGH_COLUMN)


def unpack_passthrough(df: DataFrame, *output_columns: str) -> DataFrame:
    """Select the passthrough columns followed by `output_columns`."""
    names = _names_except(df.schema[PASSTHROUGH_COLUMN].dataType.names, output_columns)
    return df.select(
        *(F.col(PASSTHROUGH_COLUMN)[name].alias(name) for name in names),
        *output_columns,
    )


def expand_struct(df: DataFrame, struct_column: Column) -> DataFrame:
    """Add each field of a struct as a top-level column, evaluating the struct only once."""
    names = df.select(struct_column).schema[0].dataType.names
    return df.select(*_columns_except(df, names), F.inline(F.array(struct_column)))


def make_text_udf(
    compute_fn: Callable[..., dict[str, np.ndarray]], fields_ddl: str
) -> Callable:
    """Create an Arrow UDF that maps a text column and any extra columns to a `fields_ddl` struct.

    `compute_fn` receives a bounded chunk of texts as bytes and the matching rows of the extra columns.
    """
    return_type = DataType.fromDDL(fields_ddl)
    arrow_schema = to_arrow_schema(return_type)

    def process_batch(texts, *extra_columns):
        parts, offset = [], 0
        for chunk in iter_text_chunks(texts):
            result = compute_fn(
                chunk, *(column.slice(offset, len(chunk)) for column in extra_columns)
            )
            parts.append(pa.record_batch(result, arrow_schema).to_struct_array())
            offset += len(chunk)
        return pa.chunked_array(parts, pa.struct(arrow_schema)).combine_chunks()

    return F.arrow_udf(process_batch, return_type)


class _PortablePickle:
    """Wraps a value so it can be unpickled even where its classes cannot be imported."""

    def __init__(self, value: object) -> None:
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object from this package. Its size must not grow with the data."""
    return spark.sparkContext.broadcast(_PortablePickle(model))


def settled(spark: SparkSession, build_fn: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `build_fn` in shared scratch storage and delete intermediate data."""
    path = new_scratch_folder(spark, "result")
    with discarding_intermediates(spark), default_settings(
        spark, _SHUFFLE_CLEANUP_CONF
    ):
        df = build_fn()
        write_parquet(df, path)
    return spark.read.schema(df.schema).parquet(path)

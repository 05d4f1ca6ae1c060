"""Intermediate results, written to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from pigeonhole.folder import Folder
from pigeonhole.session import is_local

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_intermediates: ContextVar[list[str] | None] = ContextVar("intermediates", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder is None:
        if not is_local(spark):
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="pigeonhole-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared folder."""
    return f"{get_shared_folder(spark)}/pigeonhole/{prefix}-{uuid.uuid4().hex}"


def write_parquet(rows: DataFrame, path: str, *partition_by: str) -> None:
    """Write `rows` as Parquet to a new directory.

    No `_SUCCESS` marker is needed because the path is only published after the write completes.
    """
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer.parquet(path, partitionBy=partition_by or None)


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Materialize `rows` as Parquet, so Spark can use size statistics and column pruning.

    The result is read back with `spark`, which defaults to the session of `rows`.
    """
    spark = spark or rows.sparkSession
    path = new_scratch_folder(spark, "rows")
    if (tracked_paths := _intermediates.get()) is not None:
        tracked_paths.append(path)
    write_parquet(rows, path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def discarding_intermediates(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the tables that `materialize` wrote within this context.

    Long-running jobs wrap each cycle in this. DataFrames created inside must not be used afterward.
    """
    tracked_paths: list[str] = []
    token = _intermediates.set(tracked_paths)
    try:
        yield
    finally:
        _intermediates.reset(token)
        for path in tracked_paths:
            parent, _, name = path.rpartition("/")
            Folder(spark, parent).remove(name)

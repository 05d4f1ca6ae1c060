"""Atomic writes to a folder of plain Parquet.

A job writes its rows to a hidden staging folder, adds its state (a cursor, the last applied batch)
as a small JSON file, and commits both with a single rename to `write=N`. Interrupted writes are
invisible to readers, and committed files are immutable. A table supports one writer at a time and
requires a file system with atomic directory renames.
"""

from __future__ import annotations

import json
import logging
import re
import threading
import uuid
from collections.abc import Callable, Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pigeonhole.folder import Folder
from pigeonhole.plans.types import get_field_types
from pigeonhole.scratch import write_parquet
from pigeonhole.session import default_settings

logger = logging.getLogger(__name__)

BASE = "base"

_WRITE_NAME = re.compile(r"write=(\d{10})")
_PROPERTIES_FILE = "_properties.json"
# By default Spark launches a job to list over 32 paths, which is far slower for a year of daily
# partitions than listing on the driver.
_LISTING = {"spark.sql.sources.parallelPartitionDiscovery.threshold": "400"}


class ConcurrentWriteError(RuntimeError):
    """Raised when a commit fails because another job wrote to the table first."""


class BatchId(NamedTuple):
    """Identifies a batch by writer and number, so a table can skip batches it already applied."""

    writer: str
    number: int


def write_name(write: int) -> str:
    """Return the folder name of a write within its table."""
    return f"write={write:010d}" if write else BASE


def is_table_folder(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a table or could become one, i.e. it holds no other data."""
    return all(map(_WRITE_NAME.fullmatch, Folder(spark, path).visible_names()))


class Table:
    """A folder of writes, numbered consecutively from 1. The first write creates it.

    An instance sees the table as it was when opened, plus its own writes. If another job commits in
    the meantime, this instance's next write fails rather than building on a stale cursor.

    `base` is the path of existing Parquet data that seeds a new table and counts as write 0. It is
    never modified, so a working copy of a large table is zero-copy. The path is saved in the table
    properties.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        base: str | None = None,
    ) -> None:
        self.spark = spark
        self.schema = schema
        self._folder = Folder(spark, path)
        self.path = self._folder.path
        self._last_write = max(self._listed_writes(), default=0)
        self._own_writes: set[str] = set()
        self._publishing = threading.Lock()
        self._properties = self._read_properties() if self._last_write else {}
        self.base = self._properties.get(
            "base", base and Folder(spark, base).full_path()
        )

    def last_write(self) -> int:
        """Return the latest write number, or 0 if there are no writes."""
        return self._last_write

    def is_new(self) -> bool:
        """Return whether the table has no base and no writes."""
        return self.base is None and self._last_write == 0

    def properties(self) -> Mapping[str, Any]:
        """Return the properties that writers have committed with their rows."""
        return self._properties

    def save(self, properties: Mapping[str, Any], step: BatchId | None = None) -> None:
        """Commit properties or mark a batch as applied, without writing any rows."""
        self._publish(None, step, lambda _: properties)

    def has_applied(self, step: BatchId | None) -> bool:
        """Return whether this batch, or a later one from the same writer, is already committed."""
        return (
            step is not None
            and self._properties.get(f"step:{step.writer}", -1) >= step.number
        )

    def _read_properties(self) -> dict[str, Any]:
        latest_folder = write_name(self._last_write)
        return json.loads(self._folder.read_text(f"{latest_folder}/{_PROPERTIES_FILE}"))

    def _listed_writes(self) -> list[int]:
        matches = [_WRITE_NAME.fullmatch(name) for name in self._folder.visible_names()]
        if not all(matches):
            raise ValueError(
                f"{self.path} holds other data; give it as the base of a new table"
            )
        return sorted(int(match[1]) for match in matches)

    def _paths(self, folders: Sequence[str]) -> list[str]:
        return [
            self.base if name == BASE else f"{self.path}/{name}" for name in folders
        ]

    def _superseded(self, current: Sequence[str]) -> list[str]:
        """Return the writes and partitions that hold neither current rows nor properties."""
        names = list(map(write_name, self._listed_writes()))
        live_writes = {folder.partition("/")[0] for folder in current} | {*names[-1:]}
        partitions = (
            f"{name}/{part}"
            for name in live_writes - {*current}
            for part in Folder(self.spark, f"{self.path}/{name}").visible_names()
        )
        return sorted(({*names} - live_writes) | ({*partitions} - {*current}))

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        if not folders:
            nulls = [
                F.lit(None).cast(f.dataType).alias(f.name) for f in schema.toNullable()
            ]
            return self.spark.range(0).select(*nulls).limit(0)
        with default_settings(self.spark, _LISTING):
            return self.spark.read.schema(schema).parquet(*self._paths(folders))

    def _check_types(self, rows: DataFrame) -> None:
        actual_schema = rows.select(*self.schema.names).schema.simpleString()
        if actual_schema != self.schema.simpleString():
            raise TypeError(
                f"{self.path} holds {self.schema.simpleString()}, not {actual_schema}"
            )

    def _check_evolution(self) -> None:
        """Reject dropped or retyped columns. New columns are allowed and null in older files."""
        stored_schema = StructType.fromJson(
            self._properties.get("schema", {"fields": []})
        )
        declared_types = get_field_types(self.schema.toNullable())
        if changed := [
            f.name for f in stored_schema if declared_types.get(f.name) != f.dataType
        ]:
            raise TypeError(f"{self.path} cannot drop or retype {', '.join(changed)}")

    def _publish(
        self,
        rows: DataFrame | None,
        step: BatchId | None,
        build_properties: Callable[[list[str]], Mapping[str, Any]],
        *partition_by: str,
    ) -> None:
        """Commit a write with the properties that `build_properties` derives from its folders."""
        self._check_evolution()
        staging_dir = f"_writing-{uuid.uuid4().hex}"
        if rows is not None:
            write_parquet(rows, f"{self.path}/{staging_dir}", *partition_by)
        with self._publishing:
            name = write_name(self._last_write + 1)
            folders = [name]
            if partition_by:
                partitions = Folder(
                    self.spark, f"{self.path}/{staging_dir}"
                ).visible_names()
                folders = [f"{name}/{part}" for part in sorted(partitions)]
            metadata = {**self._properties, **build_properties(folders)}
            metadata |= {
                "base": self.base,
                "schema": self.schema.toNullable().jsonValue(),
            }
            if step is not None:
                metadata[f"step:{step.writer}"] = step.number
            self._folder.write_text(
                f"{staging_dir}/{_PROPERTIES_FILE}", json.dumps(metadata)
            )
            if not self._folder.rename(staging_dir, name):
                raise ConcurrentWriteError(
                    f"another job wrote to {self.path}; nothing was changed"
                )
            self._properties, self._last_write = metadata, self._last_write + 1
            self._own_writes.add(name)
        logger.info("published %s/%s", self.path, name)

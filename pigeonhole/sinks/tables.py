"""Parquet table sinks: append-only tables and keyed tables with one row per key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from itertools import groupby
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pigeonhole.folder import Folder
from pigeonhole.operators.compact import get_latest_rows
from pigeonhole.operators.convert import Transform, union_all
from pigeonhole.operators.matching import (
    filter_by_skewed_keys,
    filter_by_key_ranges,
    filter_by_keys,
    without_keys,
)
from pigeonhole.plans.spec import Retention
from pigeonhole.plans.types import BOOLEAN, LONG, struct, get_field_types
from pigeonhole.sinks.days import (
    DAY_PARTITION_COLUMN,
    day_partition_value,
    day_of_folder,
    range_partition_and_sort,
)
from pigeonhole.sinks.writes import BASE, BatchId, Table, is_table_folder, write_name

_MOST_CHANGE_SETS = 16
_MERGE_RATIO = 4

# Metadata stored with each row of a change set. Rows with the same key are ordered by epoch (the
# number of the last unversioned write), then by version.
_METADATA_COLUMNS = {"_epoch": LONG, "_version": LONG, "_deleted": BOOLEAN}


class Trim(NamedTuple):
    """The `number`th trim of a log. `write` holds the records retained from writes up to `covers`.

    All later records have offsets of at least `next_offset`. Number 0 means the log is untrimmed.
    """

    number: int = 0
    write: int = 0
    covers: int = 0
    next_offset: int = 0


class AppendTable(Table):
    """An append-only table that supports streaming reads. Only log trimming removes rows."""

    def append(
        self,
        rows: DataFrame,
        step: BatchId | None = None,
        properties: Mapping[str, Any] | None = None,
    ) -> None:
        """Atomically append `rows` and save `properties`."""
        if self.has_applied(step):
            return
        self._check_types(rows)
        self._publish(rows.select(*self.schema.names), step, lambda _: properties or {})

    def read(self) -> DataFrame:
        """Return all current rows. Later writes do not affect the returned DataFrame."""
        return self._rows(self._writes())

    def read_since(self, write: int) -> DataFrame:
        """Return rows appended after write number `write`, or all rows if a trim covered any."""
        trim = self.last_trim()
        if write < trim.covers:
            return self.read()
        return self._rows(
            [number for number in self._writes() if write < number != trim.write]
        )

    def read_stream(self, max_files_per_batch: int | None = None) -> DataFrame:
        """Stream all existing rows, followed by the rows of every later write."""
        return self._stream(self.schema, max_files_per_batch)

    def last_trim(self) -> Trim:
        """Return the most recent trim."""
        return Trim(*self.properties().get("trim", ()))

    def _writes(self) -> Sequence[int]:
        writes = range(0 if self.base else 1, self.last_write() + 1)
        trim = self.last_trim()
        if not trim.number:
            return writes
        return [
            trim.write,
            *(number for number in writes if trim.covers < number != trim.write),
        ]

    def _rows(self, writes: Sequence[int]) -> DataFrame:
        return self._scan(list(map(write_name, writes)), self.schema)

    def _stream(self, schema: StructType, max_files_per_batch: int | None) -> DataFrame:
        self._folder.create()
        reader = self.spark.readStream.schema(schema).option(
            "recursiveFileLookup", True
        )
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        return union_all(
            reader.parquet(path) for path in (self.base, self.path) if path
        )


class KeyedTable(Table):
    """A merge-on-read table with one row per key: a Parquet snapshot plus later change sets.

    The snapshot is partitioned by the date of `day_column`, if given, and each file holds a key
    range, so expiry can drop partitions and lookups can skip files. An upsert writes only its own
    rows, which `read` applies on top of the snapshot until `compact` merges them in.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        base: str | None = None,
        day_column: str | None = None,
    ) -> None:
        super().__init__(spark, path, schema, base)
        self.keys = list(keys)
        self._stored = struct(**get_field_types(schema), **_METADATA_COLUMNS)
        # `expired` maps each folder that is not partitioned by day to its last expired day.
        defaults = {
            "snapshot": [BASE] if base else [],
            "changes": [],
            "expired": {},
            "epoch": 0,
        }
        self._properties = self._properties or {
            **defaults,
            "keys": self.keys,
            "day": day_column,
        }
        if (stored_keys := self._properties.get("keys")) != self.keys:
            raise ValueError(f"{path} is keyed by {stored_keys}, not by {self.keys}")

    def upsert(
        self,
        rows: DataFrame,
        *,
        version: Column | None = None,
        delete_when: Column | None = None,
        step: BatchId | None = None,
        properties: Mapping[str, Any] | None = None,
    ) -> None:
        """Upsert `rows` by key. Rows matching `delete_when` delete their key instead.

        Without `version`, `rows` must have unique keys and override all earlier writes. With it,
        the highest version of each key wins, including across consecutive versioned writes, so
        applying a log's records gives the same table regardless of ordering or batching.
        """
        if not self.has_applied(step):
            self._check_types(rows)
            epoch = (
                self.last_write() + 1 if version is None else self._properties["epoch"]
            )
            changes = self._as_changes(rows, epoch, version, delete_when)
            metadata = {**(properties or {}), "epoch": epoch}
            if version is not None:
                metadata["versioned"] = True
            self._publish(
                changes.sortWithinPartitions(*self.keys),
                step,
                lambda folders: {
                    **metadata,
                    "changes": self._properties["changes"] + folders,
                },
            )
        self._compact_if_due()

    def load(self, rows: DataFrame) -> None:
        """Overwrite the table with `rows`, which must have unique keys."""
        self._check_types(rows)
        self._write_snapshot(
            rows.select(*self.schema.names), self._properties["day"], []
        )

    def rewrite(
        self, row_filter: Transform = lambda rows: rows, day_column: str | None = None
    ) -> None:
        """Rewrite every partition, keeping only the rows that pass `row_filter`."""
        rows = self._newest(self._properties["snapshot"], self._properties["changes"])
        day = day_column or self._properties["day"]
        self._write_snapshot(row_filter(rows.where(_is_not_deleted())), day, [])

    def compact(self) -> None:
        """Merge the change sets into the snapshot, rewriting only the affected day partitions."""
        snapshot, changes, day = (
            self._properties[name] for name in ("snapshot", "changes", "day")
        )
        unchanged = [folder for folder in snapshot if day_of_folder(folder)]
        if unchanged and changes:
            changes_df = self._stored_rows(changes)
            replaced_df = self._matching(
                self._stored_rows(unchanged), changes_df.select(*self.keys)
            )
            affected_df = replaced_df.unionByName(changes_df.where(_is_not_deleted()))
            days = {
                name
                for (name,) in affected_df.select(day_partition_value(day))
                .distinct()
                .collect()
            }
            unchanged = [
                folder for folder in unchanged if day_of_folder(folder) not in days
            ]
        if changes or unchanged != snapshot:
            rows = self._newest([f for f in snapshot if f not in unchanged], changes)
            self._write_snapshot(rows.where(_is_not_deleted()), day, unchanged)

    def expire(self, retention: Retention, as_of: datetime) -> None:
        """Delete rows that have expired at `as_of`, as a metadata-only operation.

        Safe to call while another thread writes through this instance.
        """
        if self._properties["day"] not in (None, retention.date_column):
            raise ValueError(f"{self.path} is not laid out by {retention.date_column}")
        cutoff = retention.last_expired_day(as_of).isoformat()

        def build_properties(_: object = None) -> dict[str, Any]:
            metadata = self._properties
            snapshot = _filter_folders_after(metadata["snapshot"], cutoff)
            unpartitioned = [
                f for f in snapshot + metadata["changes"] if not day_of_folder(f)
            ]
            expired = {
                f: max(metadata["expired"].get(f, ""), cutoff) for f in unpartitioned
            }
            return {
                "snapshot": snapshot,
                "expired": expired,
                "day": retention.date_column,
            }

        if self._properties | build_properties() != self._properties:
            self._publish(None, None, build_properties)

    def is_laid_out(self) -> bool:
        """Return whether the snapshot is partitioned by day."""
        return any(map(day_of_folder, self._properties["snapshot"]))

    def read(self) -> DataFrame:
        """Return the current rows. Later writes do not affect the returned DataFrame."""
        metadata = self._properties
        rows = self._newest(metadata["snapshot"], metadata["changes"])
        return rows.where(_is_not_deleted()).select(*self.schema.names)

    def lookup(
        self, keys_df: DataFrame | None = None, within: Column | None = None
    ) -> DataFrame:
        """Return the current rows matching `keys_df`, which has the first or all key columns.

        `within` is a predicate on key columns. Both filters are pushed down to the scan and applied
        before versions are compared, so only matching rows are shuffled.
        """
        metadata = self._properties
        rows = self._stored_rows(metadata["snapshot"] + metadata["changes"])
        if within is not None:
            rows = rows.where(within)
        if keys_df is not None and not self.is_new():
            rows = self._matching(rows, keys_df)
        if len(metadata["changes"]) + bool(metadata["snapshot"]) > 1:
            rows = self._winners(rows)
        return rows.where(_is_not_deleted()).select(*self.schema.names)

    def folders(self) -> list[str]:
        """Return the snapshot folder paths, followed by the change set paths."""
        return self._paths(self._current())

    def written_schema(self) -> StructType:
        """Return the merged schema of the table's data files, excluding metadata columns."""
        if not self.folders():
            return self.schema
        df = self.spark.read.option("mergeSchema", True).parquet(*self.folders())
        return df.drop(*_METADATA_COLUMNS).schema

    def superseded_paths(self) -> list[str]:
        """Return the paths of expired or compacted folders, for the storage owner to remove."""
        return self._paths(self._superseded(self._current()))

    def discard_superseded(self) -> None:
        """Delete superseded writes made by this instance. Only safe if the table has no readers."""
        for name in self._own_writes.intersection(self._superseded(self._current())):
            self._folder.remove(name)
            self._own_writes.remove(name)

    def _current(self) -> list[str]:
        metadata = self._properties
        return metadata["snapshot"] + metadata["changes"]

    def _as_changes(
        self,
        rows: DataFrame,
        epoch: int,
        version: Column | None,
        delete_when: Column | None,
    ) -> DataFrame:
        rows = rows.select(
            *self.schema.names,
            F.lit(epoch).cast("long").alias("_epoch"),
            F.lit(version).cast("long").alias("_version"),
            F.lit(delete_when).cast("boolean").alias("_deleted"),
        )
        if delete_when is not None:
            # Write deletes as key-only tombstones so the table stores no expired content.
            value_columns = [
                name for name in self.schema.names if name not in self.keys
            ]
            rows = rows.withColumns(
                {name: F.when(_is_not_deleted(), F.col(name)) for name in value_columns}
            )
        return rows if version is None else get_latest_rows(rows, self.keys, "_version")

    def _compact_if_due(self) -> None:
        """Compact if there are too many change sets.

        The oldest parts are skipped if they are much larger than all newer parts combined.
        """
        snapshot = self._properties["snapshot"]
        changes = self._properties["changes"]
        if len(changes) <= _MOST_CHANGE_SETS:
            return
        parts = map(self._paths, [snapshot, *([folder] for folder in changes)])
        sizes = [
            sum(Folder(self.spark, path).size() for path in part) for part in parts
        ]
        while len(sizes) > 2 and sizes[0] > _MERGE_RATIO * sum(sizes[1:]):
            del sizes[0]
        if (merge_start := len(changes) - len(sizes)) < 0:
            self.compact()
            return

        def build_properties(folders: list[str]) -> dict[str, Any]:
            expired = dict.fromkeys(folders, self._expired_meanwhile())
            expired |= self._properties["expired"]
            return {"changes": changes[:merge_start] + folders, "expired": expired}

        self._publish(
            range_partition_and_sort(
                self._newest([], changes[merge_start:]), self.keys
            ),
            None,
            build_properties,
        )

    def _write_snapshot(
        self, rows: DataFrame, day: str | None, unchanged: list[str]
    ) -> None:
        if not self._properties.get("versioned"):
            rows = rows.drop(*_METADATA_COLUMNS)
        partition_by = [DAY_PARTITION_COLUMN] if day else []
        rows = (
            rows.withColumn(DAY_PARTITION_COLUMN, day_partition_value(day))
            if day
            else rows
        )

        def build_properties(folders: list[str]) -> dict[str, Any]:
            retained = [
                folder for folder in unchanged if folder in self._properties["snapshot"]
            ]
            cutoff = self._expired_meanwhile()
            layout = {
                "snapshot": retained + _filter_folders_after(folders, cutoff),
                "changes": [],
                "expired": {},
            }
            return layout | (
                {"day": day} if day else {"expired": dict.fromkeys(folders, cutoff)}
            )

        self._publish(
            range_partition_and_sort(rows, partition_by + self.keys),
            None,
            build_properties,
            *partition_by,
        )

    def _expired_meanwhile(self) -> str:
        """Return the expiry cutoff set since the latest change, which compaction must preserve."""
        latest_change_set = "".join(self._properties["changes"][-1:])
        return self._properties["expired"].get(latest_change_set, "")

    def _stored_rows(self, folders: Sequence[str]) -> DataFrame:
        """Read the rows in `folders`, marking expired rows as deleted."""
        scans = []
        for cutoff, folder_group in groupby(folders, self._properties["expired"].get):
            scans.append(self._scan(list(folder_group), self._stored))
            if cutoff:
                is_expired = day_partition_value(self._properties["day"]) <= cutoff
                scans[-1] = scans[-1].withColumn(
                    "_deleted", F.col("_deleted") | is_expired
                )
        return union_all(scans or [self._scan([], self._stored)])

    def _matching(self, rows: DataFrame, keys_df: DataFrame) -> DataFrame:
        rows = filter_by_key_ranges(rows, keys_df)
        remaining_keys = [k for k in self.keys if k not in keys_df.columns]
        return (
            filter_by_skewed_keys(rows, keys_df, remaining_keys[-1])
            if remaining_keys
            else filter_by_keys(rows, keys_df)
        )

    def _winners(self, rows: DataFrame) -> DataFrame:
        return get_latest_rows(rows, self.keys, F.struct("_epoch", "_version"))

    def _newest(self, snapshot: Sequence[str], changes: Sequence[str]) -> DataFrame:
        """Return the latest stored row for each key, including tombstones."""
        if not snapshot:
            snapshot, changes = changes[:1], changes[1:]
        snapshot_df = self._stored_rows(snapshot)
        if not changes:
            return snapshot_df
        # The snapshot is usually most of the table, so its unchanged rows skip deduplication.
        changes_df = self._stored_rows(changes)
        changed_keys = changes_df.select(*self.keys)
        if snapshot != [BASE] and self._properties.get("versioned"):
            changes_df = self._winners(
                changes_df.unionByName(filter_by_keys(snapshot_df, changed_keys))
            )
        elif len(changes) > 1:
            changes_df = self._winners(changes_df)
        return without_keys(snapshot_df, changed_keys).unionByName(changes_df)


class PlainTable(KeyedTable):
    """A keyed table that compacts after every write, at the cost of rewriting affected partitions.

    Any Parquet reader sees exactly the current rows when given `folders()`, which
    `_properties.json` lists as the snapshot.
    """

    def _compact_if_due(self) -> None:
        self.compact()


def _filter_folders_after(folders: Sequence[str], cutoff: str) -> list[str]:
    return [f for f in folders if not day_of_folder(f) or day_of_folder(f) > cutoff]


def open_table(spark: SparkSession, path: str) -> AppendTable | KeyedTable:
    """Open an existing table using its stored schema and keys."""
    metadata = Table(spark, path, struct()).properties()
    if not metadata:
        raise FileNotFoundError(f"there is no table at {path}")
    schema = StructType.fromJson(metadata["schema"])
    if "keys" in metadata:
        return KeyedTable(spark, path, schema, metadata["keys"])
    return AppendTable(spark, path, schema)


def read_rows(
    spark: SparkSession, path: str, within: Column | None = None
) -> DataFrame:
    """Read the current rows of the table or plain Parquet dataset at `path`.

    `within` is a predicate on key columns, for selective lookups without a full table scan.
    """
    table = open_table(spark, path) if is_table_folder(spark, path) else None
    if within is not None and isinstance(table, KeyedTable):
        return table.lookup(within=within)
    rows = table.read() if table else spark.read.parquet(str(path))
    return rows if within is None else rows.where(within)


def _is_not_deleted() -> Column:
    return ~F.col("_deleted").eqNullSafe(True)

"""Write targets: table folders, catalog tables with MERGE support, and connector-backed stores.

Each batch is deduplicated by key, so parallel tasks never race on the same document. Catalog tables
and external stores do not track versions, so batches must arrive in log order. Retrying a batch is
idempotent.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pigeonhole.functions.rules import all_of
from pigeonhole.operators.compact import get_latest_rows
from pigeonhole.operators.matching import filter_by_key_ranges, filter_by_keys
from pigeonhole.plans.spec import Retention
from pigeonhole.sinks.tables import KeyedTable, PlainTable
from pigeonhole.sinks.writes import BatchId

# Prefix for connector options that apply only to deletes, e.g. `delete.operation=delete`.
DELETE_PREFIX = "delete."


class Target(Protocol):
    """Interface for the store that a migration writes its documents to."""

    keys: Sequence[str]

    def upsert(
        self,
        rows: DataFrame,
        *,
        version: Column | None = None,
        delete_when: Column | None = None,
        step: BatchId | None = None,
    ) -> None:
        """Upsert or delete `rows` by key, using the highest `version` of each key."""

    def expire(self, retention: Retention, as_of: datetime) -> None:
        """Delete rows that have expired at `as_of`, unless a concurrent write renews them."""

    def read(self) -> DataFrame:
        """Return the current rows."""

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows matching `keys_df`, which has the first or all key columns."""


def _prepare_changes(
    rows: DataFrame,
    keys: Sequence[str],
    version: Column | None,
    delete_when: Column | None,
) -> DataFrame:
    """Add `_deleted`, deduplicate versioned rows, and drop the version and delete flag columns."""
    rows = rows.withColumn("_deleted", F.lit(delete_when).eqNullSafe(True))
    if version is not None:
        rows = get_latest_rows(rows, keys, version)
    return rows.drop(
        *(column for column in (version, delete_when) if column is not None)
    )


@dataclass(frozen=True)
class ConnectorTarget:
    """A target written through a Spark connector, with `options` set to upsert by `keys`.

    The store expires documents itself using a TTL index. Unless delete options are configured,
    expired versions are written like any other row and left for that index to remove.
    """

    format: str
    keys: Sequence[str]
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    schema: StructType | None = None

    def upsert(
        self,
        rows: DataFrame,
        *,
        version: Column | None = None,
        delete_when: Column | None = None,
        step: BatchId | None = None,
    ) -> None:
        """Write the latest row for each key through the connector."""
        rows = _prepare_changes(rows, self.keys, version, delete_when)
        if (delete_opts := self.delete_options()) and delete_when is not None:
            deletes = rows.where("_deleted").select(*self.keys)
            rows = rows.where("NOT _deleted")
            deletes.write.save(
                format=self.format, mode="append", **self._options() | delete_opts
            )
        rows.drop("_deleted").write.save(
            format=self.format, mode="append", **self._options()
        )

    def expire(self, retention: Retention, as_of: datetime) -> None:
        """Do nothing: only the store can expire a document without racing a concurrent write."""

    def read(self) -> DataFrame:
        """Read the current rows through the connector."""
        reader = SparkSession.active().read
        return reader.load(format=self.format, schema=self.schema, **self._options())

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows whose keys are in `keys_df`."""
        return filter_by_keys(filter_by_key_ranges(self.read(), keys_df), keys_df)

    def delete_options(self) -> dict[str, str]:
        """Return the extra connector options for deletes, or an empty dict if unsupported."""
        names = self.options.keys() - self._options().keys()
        return {name.removeprefix(DELETE_PREFIX): self.options[name] for name in names}

    def _options(self) -> dict[str, str]:
        return {
            k: value
            for k, value in self.options.items()
            if not k.startswith(DELETE_PREFIX)
        }


@dataclass(frozen=True)
class CatalogTarget:
    """An existing catalog table in a format that supports MERGE INTO and DELETE FROM."""

    name: str
    keys: Sequence[str]

    def upsert(
        self,
        rows: DataFrame,
        *,
        version: Column | None = None,
        delete_when: Column | None = None,
        step: BatchId | None = None,
    ) -> None:
        """Merge the latest row for each key into the table."""
        condition = all_of(
            F.col(f"new.{key}") == F.col(f"{self.name}.{key}") for key in self.keys
        )
        changes = _prepare_changes(rows, self.keys, version, delete_when)
        is_deleted = F.col("new._deleted")
        merge = (
            changes.alias("new")
            .mergeInto(self.name, condition)
            .whenMatched(is_deleted)
            .delete()
        )
        merge.whenMatched().updateAll().whenNotMatched(~is_deleted).insertAll().merge()

    def expire(self, retention: Retention, as_of: datetime) -> None:
        """Delete expired rows by date. A table partitioned by that date only has to drop files."""
        cutoff = retention.last_expired_day(as_of)
        SparkSession.active().sql(
            f"DELETE FROM {self.name} WHERE `{retention.date_column}` <= DATE '{cutoff.isoformat()}'"
        )

    def read(self) -> DataFrame:
        """Return the table's rows."""
        return SparkSession.active().table(self.name)

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows whose keys are in `keys_df`."""
        return filter_by_keys(filter_by_key_ranges(self.read(), keys_df), keys_df)


def open_target(
    spark: SparkSession,
    kind: str,
    options: Mapping[str, str],
    schema: StructType,
    keys: Sequence[str],
    base: str | None = None,
    day_column: str | None = None,
) -> Target:
    """Open the target identified by the `path` option.

    `kind` is `folder` for a `KeyedTable`, `plain` for a `PlainTable`, `catalog`, or a connector
    format. `base` (the initial data) and `day_column` apply only to the first two.
    """
    if kind == "folder":
        return KeyedTable(spark, options["path"], schema, keys, base, day_column)
    if kind == "plain":
        table = PlainTable(spark, options["path"], schema, keys, base, day_column)
        table.compact()
        return table
    if kind == "catalog":
        return CatalogTarget(options["path"], keys)
    return ConnectorTarget(kind, keys, options, schema)

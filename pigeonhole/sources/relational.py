"""Source tables backed by a relational database or a file-based equivalent."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from pigeonhole.plans.spec import TableSpec
from pigeonhole.sinks.tables import open_table


class IdRange(NamedTuple):
    """An inclusive range of IDs from `low` to `high`."""

    low: int
    high: int


@dataclass(frozen=True)
class SourceTable:
    """The location and read options of a source table.

    Attributes:
        kind: `jdbc`, `folder` for a table populated by `jobs.load`, or a Spark file format
            such as `parquet`, `orc`, `json` or `csv`.
        location: The connection URL or path.
        options: Extra reader options, such as `user`, or `dbtable` to override the table name.
        connections: The number of ID ranges read in parallel over JDBC.
        ids_per_write: If set, a large extract is written in chunks spanning at most this many IDs,
            and an interrupted extract resumes after the last completed chunk.
    """

    spark: SparkSession
    spec: TableSpec
    location: str
    kind: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    ids_per_write: int | None = None

    def read(self) -> DataFrame:
        """Read all rows with the declared schema. Filters are pushed down to the source."""
        return self.read_above(None)

    def read_above(self, cursor: int | None) -> DataFrame:
        """Read rows with an ID greater than `cursor`, or all rows if it is None."""
        if self.kind == "jdbc":
            df = self.read_range(self._ids_above(cursor) or IdRange(0, 0))
        else:
            df = self._files()
        return df if cursor is None else df.where(F.col(self.spec.id_column) > cursor)

    def ranges_above(self, cursor: int | None) -> Iterator[IdRange]:
        """Yield successive ranges of the current IDs above `cursor`, skipping gaps between them."""
        pending = self._ids_above(cursor)
        while (
            pending
            and self.ids_per_write
            and pending.high - pending.low >= self.ids_per_write
        ):
            chunk = IdRange(pending.low, pending.low + self.ids_per_write - 1)
            yield chunk
            rest = self._ids_above(chunk.high)
            pending = (
                IdRange(rest.low, pending.high)
                if rest and rest.low <= pending.high
                else None
            )
        if pending:
            yield pending

    def read_range(self, id_range: IdRange) -> DataFrame:
        """Read a fixed ID range, so that a retried task does not pick up newer inserts."""
        if self.kind == "jdbc":
            df = self._database(self._table).load(
                partitionColumn=self.spec.id_column,
                lowerBound=id_range.low,
                upperBound=id_range.high,
                numPartitions=self.connections,
            )
            cast_columns = [
                F.col(f.name).cast(f.dataType).alias(f.name) for f in self.spec.schema
            ]
            df = df.select(*cast_columns)
        else:
            df = self._files()
        return df.where(F.col(self.spec.id_column).between(*id_range))

    def _ids_above(self, cursor: int | None) -> IdRange | None:
        """Return the range of IDs above `cursor` (all IDs if unset), or None if there are none."""
        id_column = self.spec.id_column
        if self.kind == "jdbc":
            where = "" if cursor is None else f" WHERE {id_column} > {cursor:d}"
            bounds = f"MIN({id_column}) AS low_id, MAX({id_column}) AS high_id"
            bounds_df = self._database(
                f"(SELECT {bounds} FROM {self._table}{where}) ids"
            ).load()
        else:
            bounds_df = self.read_above(cursor).agg(F.min(id_column), F.max(id_column))
        low, high = bounds_df.first()
        return None if low is None else IdRange(int(low), int(high))

    @property
    def _table(self) -> str:
        return self.options.get("dbtable", self.spec.name)

    def _files(self) -> DataFrame:
        if self.kind == "folder":
            return open_table(self.spark, self.location).read()
        return self.spark.read.load(
            self.location, self.kind, self.spec.schema, **self.options
        )

    def _database(self, relation: str) -> DataFrameReader:
        options = {"preferTimestampNTZ": "true", "fetchsize": "10000", **self.options}
        return self.spark.read.format("jdbc").options(
            **options | {"url": self.location, "dbtable": relation}
        )

"""Append-only logs of JSON records. Arrival order is defined solely by `log_offset`."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pigeonhole.functions.times import millis_to_timestamp
from pigeonhole.operators.convert import Transform
from pigeonhole.operators.skew import is_small
from pigeonhole.plans.types import (
    INT,
    LONG,
    TEXT,
    TIMESTAMP_NTZ,
    struct,
    get_field_types,
)
from pigeonhole.sinks.tables import AppendTable, Trim
from pigeonhole.sinks.writes import BatchId, write_name
from pigeonhole.sources import payloads

_NEWEST_OFFSETS = 1_000


class LogSource(Protocol):
    """Read interface of a log, used by streaming jobs."""

    name: str
    payload: StructType

    def read_stream(self, max_files_per_batch: int | None = None) -> DataFrame:
        """Stream `log_offset`, `appended_at` and `payload` from the earliest offset."""


class LogSink(Protocol):
    """Write interface of a log, used by pollers and publishers."""

    name: str
    key_column: str | None

    def append(
        self,
        df: DataFrame,
        batch_id: BatchId | None = None,
        properties: Mapping[str, Any] | None = None,
    ) -> None:
        """Append records in offset order, then save `properties`. Idempotent per batch ID."""

    def save(self, properties: Mapping[str, Any]) -> None:
        """Save properties without appending records."""

    def properties(self) -> Mapping[str, Any]:
        """Return the saved properties."""

    def next_offset(self) -> int:
        """Return the starting offset for new records."""

    def highest(self, id_field: str) -> int | None:
        """Return the maximum value of an integer field across parseable records."""


class Log(AppendTable):
    """A Parquet-backed log. `key_column` names the optional record key."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        name: str,
        payload: StructType,
        base: str | None = None,
        key_column: str | None = None,
    ) -> None:
        key_field = {key_column: TEXT} if key_column else {}
        schema = struct(
            log_offset=LONG, appended_at=TIMESTAMP_NTZ, **key_field, payload=TEXT
        )
        super().__init__(spark, path, schema, base)
        self.name = name
        self.payload = payload
        self.key_column = key_column

    def records(self) -> DataFrame:
        """Read all records, partitioned for parallel parsing."""
        return self.on_all_cores(self.read())

    def read_stream(
        self, max_files_per_batch: int | None = None, trim: Trim | None = None
    ) -> DataFrame:
        """Stream the records retained by `trim` (default: the latest), then all later appends.

        A stream that always passes the trim it started from skips records rewritten by later trims.
        """
        trim = trim or self.last_trim()
        records = self._stream(
            struct(**get_field_types(self.schema), _trim=INT), max_files_per_batch
        )
        predicate = "_trim IS NULL"
        if trim.number:
            predicate = f"_trim = {trim.number} OR {predicate} AND log_offset >= {trim.next_offset}"
        return records.where(predicate).drop("_trim")

    def usable(self, *keys: str) -> DataFrame:
        """Decode and return the parseable records whose `keys` are all non-null."""
        return payloads.usable(self.records(), self.payload, keys)

    def highest(self, id_field: str) -> int | None:
        """Return the maximum value of an integer field across parseable records.

        IDs mostly increase with the offset, so the latest records are parsed first to get a lower
        bound. Records known to be below that bound are then skipped without parsing.
        """

        def get_max_id(records: DataFrame) -> int | None:
            return (
                payloads.usable(records, self.payload).agg(F.max(id_field)).first()[0]
            )

        records = self.records()
        if not is_small(records):
            recent_df = records.where(
                F.col("log_offset") >= self.next_offset() - _NEWEST_OFFSETS
            )
            if (lower_bound := get_max_id(recent_df)) is not None:
                is_below_bound = payloads.peek_integer(id_field) < lower_bound
                records = records.where(~is_below_bound.eqNullSafe(True))
        return get_max_id(records)

    def next_offset(self) -> int:
        """Return an offset greater than any ever written to the log."""
        return self._offset_after(self._writes())

    def trim(self, filter_fn: Transform) -> None:
        """Rewrite the log in a single write, retaining only the records that pass `filter_fn`."""
        writes = self._writes()
        trim_number = self.last_trim().number + 1
        last_covered = max(writes, default=0)
        next_offset = self._offset_after(writes)
        retained_df = filter_fn(self._rows(writes)).withColumn(
            "_trim", F.lit(trim_number)
        )
        self._publish(
            retained_df.sortWithinPartitions("log_offset"),
            None,
            lambda _: {
                "trim": Trim(
                    trim_number, self.last_write() + 1, last_covered, next_offset
                )
            },
        )

    def superseded_paths(self) -> list[str]:
        """Return paths superseded by a trim, safe to delete once running streams have read them."""
        return self._paths(self._superseded(list(map(write_name, self._writes()))))

    def on_all_cores(self, records: DataFrame) -> DataFrame:
        """Repartition `records` across all cores if the log is small.

        Parsing costs ten times as much as reading, and Spark reads a small file in a single task.
        """
        if not is_small(self.read()):
            return records
        return records.repartition(
            self.spark.sparkContext.defaultParallelism, "log_offset"
        )

    def _offset_after(self, writes: Sequence[int]) -> int:
        """Return the next offset after `writes`, reading only the latest non-empty write."""
        trim = self.last_trim()
        for write in reversed(writes[1:] if trim.number else writes):
            max_offset = self._rows([write]).agg(F.max("log_offset")).first()[0]
            if max_offset is not None:
                return max_offset + 1
        return trim.next_offset


@dataclass(frozen=True)
class TopicLog:
    """A log backed by a message broker topic, read through the broker's Spark connector.

    Offsets are only ordered within a partition, so the topic must have a single partition or be
    partitioned by the job's grouping key.
    """

    spark: SparkSession
    name: str
    payload: StructType
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    format: str = "kafka"

    def read_stream(self, max_files_per_batch: int | None = None) -> DataFrame:
        """Stream the topic from its earliest offset. Connector `options` control the batch size."""
        return messages_to_records(self.spark.readStream.load(**self.reader_options()))

    def reader_options(self) -> dict[str, str]:
        """Return the Spark reader options for consuming the entire topic."""
        defaults = {"subscribe": self.name, "startingOffsets": "earliest"}
        return {"format": self.format, **defaults, **self.options}


def messages_to_records(messages: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Convert messages from the broker connector's schema to the log record schema."""
    return messages.select(
        F.col("offset").alias("log_offset"),
        millis_to_timestamp(F.unix_millis("timestamp")).alias("appended_at"),
        F.col("value").cast("string").alias("payload"),
        *extra_columns,
    )

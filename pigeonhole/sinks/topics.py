"""Topics: partitioned logs for downstream consumers. Records with the same key share a partition.

A topic is either hosted on a broker and accessed through its Spark connector, or emulated in files.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pigeonhole.plans.types import INT, struct, get_field_types
from pigeonhole.sinks.writes import BatchId, Table
from pigeonhole.sources import payloads
from pigeonhole.sources.logs import Log, TopicLog, messages_to_records

FILES = "files"


@dataclass(frozen=True)
class Transport:
    """Configuration for the backend that hosts topics.

    Attributes:
        folder: Directory for file-backed topics, or for the cursors of broker topics.
        kind: `files`, or the format of a broker's connector.
        options: Connector options.
        partitions: Partitions per topic. Broker topics must already exist with at least this many.
    """

    spark: SparkSession
    folder: str
    kind: str = FILES
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    partitions: int = 16

    def topic(
        self, name: str, payload: StructType, key: str, keyed: bool = False
    ) -> Topic:
        """Open a topic partitioned by payload field `key`. `keyed` adds a record key column."""
        partition = F.pmod(
            F.hash(F.get_json_object("payload", f"$.{key}")), F.lit(self.partitions)
        )
        topic_cls = FileTopic if self.kind == FILES else BrokerTopic
        return topic_cls(
            self, name, payload, partition, "record_key" if keyed else None
        )


class FileTopic(Log):
    """A Parquet-backed topic. Records and cursor are committed atomically to avoid duplicates."""

    def __init__(
        self,
        transport: Transport,
        name: str,
        payload: StructType,
        partition: Column,
        key_column: str | None,
    ) -> None:
        path = f"{transport.folder}/{name}"
        super().__init__(transport.spark, path, name, payload, key_column=key_column)
        self.schema = struct(**get_field_types(self.schema), partition=INT)
        self._partition = partition

    def append(
        self,
        rows: DataFrame,
        step: BatchId | None = None,
        properties: Mapping[str, Any] | None = None,
    ) -> None:
        """Atomically append records and save `properties`. Offsets are global across partitions."""
        super().append(rows.withColumn("partition", self._partition), step, properties)


class BrokerTopic(Table):
    """A broker-backed topic, with a folder for the writer's checkpoint state.

    State is saved after records are sent, so delivery is at-least-once: a failure in between causes
    them to be resent. Spark's connector may also resend records when it retries a task.
    """

    def __init__(
        self,
        transport: Transport,
        name: str,
        payload: StructType,
        partition: Column,
        key_column: str | None,
    ) -> None:
        super().__init__(transport.spark, f"{transport.folder}/{name}", struct())
        self.name = name
        self.payload = payload
        self.key_column = key_column
        self._partition = partition
        self._log = TopicLog(
            self.spark, name, payload, transport.options, transport.kind
        )

    def append(
        self,
        rows: DataFrame,
        step: BatchId | None = None,
        properties: Mapping[str, Any] | None = None,
    ) -> None:
        """Send each partition's records in order from a single task, then save `properties`."""
        if self.has_applied(step):
            return
        key = F.col(self.key_column) if self.key_column else F.lit(None).cast("string")
        messages = (
            rows.withColumns(
                {"topic": F.lit(self.name), "partition": self._partition, "key": key}
            )
            .repartition("partition")
            .sortWithinPartitions("partition", "log_offset")
            .selectExpr("topic", "partition", "key", "payload AS value")
        )
        messages.write.save(format=self._log.format, mode="append", **self._log.options)
        self.save(properties or {}, step)

    def next_offset(self) -> int:
        """Return 0. The broker assigns the real offsets; local ones only order new records."""
        return 0

    def read(self) -> DataFrame:
        """Read all records, with the same columns as a `FileTopic`."""
        messages = self.spark.read.load(**self._log.reader_options())
        key = (
            [F.col("key").cast("string").alias(self.key_column)]
            if self.key_column
            else []
        )
        return messages_to_records(messages, *key, "partition")

    def read_stream(self, max_files_per_batch: int | None = None) -> DataFrame:
        """Stream the topic from its earliest offset."""
        return self._log.read_stream(max_files_per_batch)

    def usable(self, *keys: str) -> DataFrame:
        """Return the successfully decoded records that have non-null values for all `keys`."""
        return payloads.usable(self.read(), self.payload, keys)

    def highest(self, id_field: str) -> int | None:
        """Return the maximum value of an integer field across successfully decoded records."""
        return self.usable().agg(F.max(id_field)).first()[0]


Topic = FileTopic | BrokerTopic

"""Shared runtime for streaming jobs: state directory, triggers, quarantine and query lifecycle."""

from __future__ import annotations

import logging
import threading
import time
from collections.abc import Callable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pigeonhole.folder import Folder
from pigeonhole.operators.convert import Transform, apply_transforms, union_all
from pigeonhole.scratch import discarding_intermediates, materialize, new_scratch_folder
from pigeonhole.session import default_settings, local_settings
from pigeonhole.sinks.tables import KeyedTable
from pigeonhole.sinks.writes import BatchId, Table
from pigeonhole.sources import payloads
from pigeonhole.sources.logs import Log, LogSource, Trim

logger = logging.getLogger(__name__)

BatchHandler = Callable[[DataFrame, BatchId], None]

# Store state on the executors' disks and checkpoint only the changelog for each batch.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# On a mounted directory, Spark's default checkpoint manager spawns several processes per commit.
MOUNTED_STATE_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}
# A query stopped while planning its first batch may have left a temporary file behind.
RESUME_SETTINGS = {"spark.sql.streaming.verifyCheckpointDirectoryEmptyOnStart": "false"}

_POLL_INTERVAL_SECONDS = 0.2
_MAX_THREADS = 32


class StreamRun:
    """Context manager for one job's streaming queries. Exiting the block awaits their termination.

    Args:
        state_dir: Holds checkpoints, tables and the quarantine. A run resumes from existing state.
        interval: The trigger interval. If unset, the run stops at the end of the logs.
        max_files_per_batch: Splits a large backlog across several batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str | None = None,
        interval: timedelta | None = None,
        max_files_per_batch: int | None = None,
    ) -> None:
        self.spark = spark
        self.state_dir = str(state_dir or new_scratch_folder(spark, "stream"))
        self.interval = interval
        self.max_files_per_batch = max_files_per_batch
        self._queries: list[StreamingQuery] = []
        self._chores: list[Callable[[], None]] = []
        self._threads = ThreadPoolExecutor(_MAX_THREADS)
        self._alongside: list[Future] = []
        self._settings = ExitStack()
        self._writing = threading.Lock()
        self._finished = threading.Event()

    def records(self, log: LogSource) -> DataFrame:
        """Stream a log's raw records from the beginning."""
        if not isinstance(log, Log):
            return log.read_stream(self.max_files_per_batch)
        start_marker = Table(
            self.spark, f"{self.state_dir}/starts/{log.name}", StructType()
        )
        if start_marker.is_new():
            start_marker.save({"trim": log.last_trim()})
        records = log.read_stream(
            self.max_files_per_batch, Trim(*start_marker.properties()["trim"])
        )
        # A continuous run cannot assume that its log stays small.
        return log.on_all_cores(records) if self.interval is None else records

    def usable(self, log: LogSource, *keys: str) -> DataFrame:
        """Stream a log's decoded records, dropping any that are malformed or have null `keys`."""
        return payloads.usable(self.records(log), log.payload, keys)

    def screened(
        self, log: LogSource, keys: Sequence[str], transforms: Sequence[Transform] = ()
    ) -> DataFrame:
        """Stream parsable records with non-null `keys` after `transforms`; quarantine the rest."""
        records = self.records(log)
        decoded = payloads.usable(records, log.payload, keep_payload=True)
        transformed = apply_transforms(decoded, transforms)
        if all(_is_same_column(key, decoded, transformed) for key in keys):
            # With unchanged keys, payloads can be validated by layout, so few are parsed twice.
            rejects = payloads.find_rejected_records(records, log.payload, keys)
        else:
            null_key_rows = transformed.where(payloads.has_null_key(keys)).withColumn(
                "reason", F.lit("null_key")
            )
            rejects = union_all(
                [payloads.find_rejected_records(records, log.payload), null_key_rows]
            )
        self.quarantine(log.name, rejects)
        return transformed.where(~payloads.has_null_key(keys)).drop("payload")

    def quarantine(self, name: str, rejects: DataFrame) -> None:
        """Write the `log_offset`, `reason` and `payload` of each rejected row exactly once."""
        writer = rejects.select("log_offset", "reason", "payload").writeStream.format(
            "parquet"
        )
        self._start(
            f"quarantine-{name}", writer.option("path", self._quarantine_path(name))
        )

    def quarantined(self, log: LogSource) -> DataFrame:
        """Read the `log_offset`, `reason` and `payload` of records quarantined by `screened`."""
        reader = self.spark.read.schema(
            "log_offset bigint, reason string, payload string"
        )
        return reader.parquet(self._quarantine_path(log.name))

    def table(
        self,
        name: str,
        schema: StructType,
        keys: Sequence[str],
        day_column: str | None = None,
    ) -> KeyedTable:
        """Return a table owned by the job, stored next to the corresponding checkpoints."""
        path = f"{self.state_dir}/tables/{name}"
        return KeyedTable(self.spark, path, schema, keys, day_column=day_column)

    def each_batch(
        self,
        name: str,
        changes: DataFrame,
        handler: BatchHandler,
        *,
        reused: bool = False,
    ) -> None:
        """Call `handler` with each batch of new or changed rows.

        A failed batch is retried with the same `BatchId`, so tables that applied it can skip it.
        With `reused`, the batch is materialized first, so the handler may read it repeatedly or
        not at all.
        """

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            # A new checkpoint resets the batch ids, but also gets a new query id.
            query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            start_time = time.monotonic()
            with self._writing, discarding_intermediates(self.spark):
                df = materialize(batch, self.spark) if reused else batch
                handler(df, BatchId(query_id or name, batch_id))
            logger.info(
                "%s: batch %d took %.1f s",
                name,
                batch_id,
                time.monotonic() - start_time,
            )

        self._start(
            name, changes.writeStream.outputMode("update").foreachBatch(process_batch)
        )

    def keep_table(
        self, name: str, changes: DataFrame, keys: Sequence[str]
    ) -> KeyedTable:
        """Upsert the result of a streaming aggregation into a table, writing only changed keys."""
        table = self.table(name, changes.schema, keys)
        self.each_batch(name, changes, lambda batch, _: table.upsert(batch))
        return table

    def between_batches(self, task: Callable[[], None]) -> None:
        """Run `task` now and, in a continuous run, periodically even while the logs are idle."""
        with self._writing:
            task()
        if self.interval is not None:
            self._chores.append(task)

    def alongside(self, task: Callable[[], None], *, wait: bool = False) -> None:
        """Like `between_batches`, but in a background thread, concurrent with batches and tasks.

        With `wait`, block until the task has run once.
        """

        def run_task_loop() -> None:
            if not wait:
                task()
            while self.interval is not None and not self._finished.wait(self._pause()):
                task()

        if wait:
            task()
        self._alongside.append(self._threads.submit(run_task_loop))

    def finish(self) -> None:
        """Signal the run to stop. Safe to call from a handler or from another thread."""
        self._finished.set()

    def __enter__(self) -> StreamRun:
        self._settings.enter_context(default_settings(self.spark, RESUME_SETTINGS))
        return self

    def __exit__(self, exc_type, *_) -> None:
        try:
            if exc_type is None:
                self._wait()
        finally:
            self.finish()
            for query in self._queries:
                query.stop()
            self._threads.shutdown()
            self._settings.close()
        if exc_type is None:
            self._raise_failed_chore()

    def _pause(self) -> float:
        return self.interval.total_seconds()

    def _raise_failed_chore(self) -> None:
        for future in self._alongside:
            if future.done():
                future.result()

    def _wait(self) -> None:
        """Block until all queries terminate, raising as soon as one of them fails."""
        active_queries = list(self._queries)
        while active_queries and not self._finished.is_set():
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_INTERVAL_SECONDS)
            ]
            for task in self._chores:
                with self._writing:
                    task()
            self._raise_failed_chore()
            if self.interval is not None:
                self._finished.wait(self._pause())

    def _start(self, name: str, writer: DataStreamWriter) -> None:
        if self.interval is None:
            writer = writer.trigger(availableNow=True)
        else:
            interval_millis = self.interval // timedelta(milliseconds=1)
            writer = writer.trigger(processingTime=f"{interval_millis} milliseconds")
        writer = writer.option(
            "checkpointLocation", f"{self.state_dir}/checkpoints/{name}"
        )
        mount_settings = (
            MOUNTED_STATE_SETTINGS
            if Folder(self.spark, self.state_dir).is_mounted()
            else {}
        )
        with default_settings(
            self.spark, STATE_SETTINGS | mount_settings | local_settings(self.spark)
        ):
            self._queries.append(writer.start())

    def _quarantine_path(self, name: str) -> str:
        return f"{self.state_dir}/quarantine/{name}"


def _is_same_column(name: str, before: DataFrame, after: DataFrame) -> bool:
    """Return whether a column of `before` is unchanged in `after`, by its Spark expression id."""
    return name in before.columns and before._jdf.resolve(name).equals(
        after._jdf.resolve(name)
    )

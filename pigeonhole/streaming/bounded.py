"""Continuous migration with bounded state.

Once a day, a key is evicted if its document has expired or its orphaned children have timed out
waiting for their parent. The day comes from a caller-supplied clock. Records cannot advance it and
nothing is evicted within a day, so results are independent of batch boundaries. The trade-off is
that an evicted key restarts with empty state; `streaming.migration` retains all state instead.

The state is a table with one row per record. Spark's aggregations can only evict by a time in the
grouping key, and a Python state function would hold each key's full history in one process.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pigeonhole.functions.nesting import latest
from pigeonhole.functions.times import millis_to_date, timestamp_literal, utc_now
from pigeonhole.jobs.migrate import replace_documents
from pigeonhole.operators.convert import union_all
from pigeonhole.operators.documents import build_documents_from_records
from pigeonhole.operators.skew import salted_join
from pigeonhole.plans.mail import (
    DEFAULT_AS_OF,
    DOCUMENT_SCHEMA,
    MAIL_DOCUMENT,
    RETENTION,
    scans_as_json,
)
from pigeonhole.plans.spec import DocumentSpec, Retention
from pigeonhole.scratch import discarding_intermediates, materialize
from pigeonhole.sinks.external import Target
from pigeonhole.sinks.tables import KeyedTable
from pigeonhole.sinks.writes import BatchId
from pigeonhole.sources.datasets import open_source_logs
from pigeonhole.sources.logs import LogSource
from pigeonhole.streaming.migration import start_expiry
from pigeonhole.streaming.run import StreamRun


@dataclass(frozen=True)
class BoundedMigration:
    """Updates `target` and applies retention, keeping state only for active keys.

    Attributes:
        patience: How long a key's orphaned children are retained after the latest was appended.
            Defaults to the retention period, after which the document of a parent that is older
            than its children would have expired anyway.
        page_size: If set, documents are stored in pages of this many children, and `target` is
            keyed by the spec's key and `page`. This also bounds row size as a key's history grows.
    """

    target: Target
    clock: Callable[[], datetime] = utc_now
    spec: DocumentSpec = MAIL_DOCUMENT
    retention: Retention = RETENTION
    patience: timedelta | None = None
    page_size: int | None = None

    def start(
        self, run: StreamRun, parent_log: LogSource, child_log: LogSource
    ) -> KeyedTable:
        """Start the migration and return its state table."""
        records = union_all(
            [
                _read_nested_records(run, parent_log, self.spec.key, "parent"),
                _read_nested_records(run, child_log, self.spec.child_key, "child"),
            ]
        )
        state = run.table("held_records", records.schema, ["key", "side", "log_offset"])

        def process_batch(df: DataFrame, batch_id: BatchId) -> None:
            # Write the target first: once the batch is in state, a retry would see duplicates.
            if state.has_applied(batch_id):
                return
            now = self.clock()
            self._rebuild(
                union_all([df, state.lookup(df.select("key").distinct())]),
                now,
                batch_id,
            )
            # Clamp future timestamps so that producer clock skew cannot extend the orphan timeout.
            clamped_time = F.least("appended_at", timestamp_literal(now))
            state.upsert(df.withColumn("appended_at", clamped_time), step=batch_id)

        start_expiry(run, self.target, self.retention, self.clock)
        run.between_batches(lambda: self._forget_if_due(state, self.clock()))
        run.each_batch("migrate_bounded", records, process_batch, reused=True)
        return state

    def _rebuild(self, records: DataFrame, now: datetime, batch_id: BatchId) -> None:
        parents, children = (
            records.where(F.col("side") == side).select("log_offset", f"{side}.*")
            for side in ("parent", "child")
        )
        documents = build_documents_from_records(
            parents, children, self.spec, self.page_size
        )
        replace_documents(documents, self.target, self.retention.keeps(now), batch_id)

    def _forget_if_due(self, state: KeyedTable, now: datetime) -> None:
        today = now.date().isoformat()
        if state.properties().get("forgotten_on", "") >= today:
            return
        if not state.is_new():
            with discarding_intermediates(state.spark):
                expired_keys = materialize(self._finished_keys(state.read(), now))
                state.load(
                    salted_join(
                        state.read(), expired_keys, ["key"], "log_offset", "left_anti"
                    )
                )
        state.save({"forgotten_on": today})
        state.discard_superseded()

    def _finished_keys(self, records: DataFrame, now: datetime) -> DataFrame:
        date_column = self.retention.date_column
        date = millis_to_date(latest(f"parent.{date_column}", F.col("log_offset")))
        timeout = self.retention.period if self.patience is None else self.patience
        timed_out = (F.col("side") == "child") & (
            F.col("appended_at") <= timestamp_literal(now - timeout)
        )
        return (
            records.groupBy("key")
            .agg(date.alias(date_column), F.bool_and(timed_out).alias("given_up"))
            .where(F.col("given_up") | ~self.retention.keeps(now))
            .select("key")
        )


def _read_nested_records(
    run: StreamRun, log: LogSource, key: str, side: str
) -> DataFrame:
    """Stream a log's usable records, nesting their fields in a struct column named by `side`."""
    return run.screened(log, [key]).select(
        F.col(key).alias("key"),
        F.lit(side).alias("side"),
        "log_offset",
        "appended_at",
        F.struct(*log.payload.names).alias(side),
    )


def stream_migrate_bounded_state(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    state_dir: str | None = None,
) -> DataFrame:
    """Migrate both logs with bounded state and return the documents unexpired at `as_of`.

    Rerunning with the same `state_dir` and a later date first evicts keys that have since expired.
    """
    with StreamRun(spark, state_dir) as run:
        target = run.table("documents", DOCUMENT_SCHEMA, ["imb"], RETENTION.date_column)
        BoundedMigration(target, lambda: as_of).start(
            run, *open_source_logs(spark, data_dir)
        )
    return scans_as_json(target.read())

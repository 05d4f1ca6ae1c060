"""A streaming aggregation that collects a list per key and keeps state rows small under skew.

A regular key has one head row in state, holding its summaries and list. Once the list exceeds the
slice size, the key is marked as hot. Later elements go to extra state rows, one per offset bucket
(`_stretch`), so a new element updates one bucket and the summaries rather than the full history.
Changed buckets are upserted into a table, from which a hot key's list is reassembled for output.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pigeonhole.folder import Folder
from pigeonhole.functions.nesting import collect_ordered
from pigeonhole.functions.numbers import floor_div
from pigeonhole.operators.nest import Summary
from pigeonhole.operators.skew import is_small, min_slice_rows
from pigeonhole.sinks.tables import AppendTable
from pigeonhole.sinks.writes import BatchId
from pigeonhole.sources import payloads
from pigeonhole.sources.logs import Log, LogSource
from pigeonhole.streaming.run import BatchHandler, StreamRun

_SAMPLES_PER_SLICE = 32


class HistoryAggregator:
    """Aggregates `events` by `key` into `summaries` and a list of `element_column` values.

    Lists are ordered by `log_offset`. Events with a null element contribute only to the summaries.
    """

    def __init__(
        self,
        run: StreamRun,
        name: str,
        events: DataFrame,
        key: str,
        element_column: str,
        summaries: Mapping[str, Summary],
    ) -> None:
        self._run = run
        self._name = name
        self._key = key
        self._element = element_column
        self._summaries = summaries
        self._slice_rows = min_slice_rows(run.spark)
        path = f"{run.state_dir}/tables/{name}_hot_keys"
        schema = events.select(key).schema
        self.hot_keys = AppendTable(run.spark, path, schema)
        Folder(run.spark, path).create()
        self._listed = run.spark.read.schema(schema).parquet(
            path, recursiveFileLookup=True
        )
        self._state = self._aggregate(events)
        bucket_schema = self._state.select(key, "_stretch", "_entries").schema
        self.stretches = run.table(
            f"{name}_stretches", bucket_schema, [key, "_stretch"]
        )

    def expect_hot_keys_of(self, log: LogSource, key: str) -> None:
        """On the first run, detect and register hot keys by sampling the log's backlog."""
        if self.hot_keys.is_new() and isinstance(log, Log) and not is_small(log.read()):
            threshold = min(_SAMPLES_PER_SLICE, self._slice_rows)
            sample_df = log.read().sample(fraction=threshold / self._slice_rows, seed=0)
            counts = payloads.usable(sample_df, log.payload, [key]).groupBy(key).count()
            self._note_hot(
                counts.where(F.col("count") > threshold).select(key).toDF(self._key)
            )

    def each_change(self, handler: BatchHandler) -> None:
        """Call `handler` with each batch's changed keys, their summaries and their full lists."""
        is_oversized = F.col("_is_hot").isNull() & (
            F.size("_entries") > self._slice_rows
        )

        def assemble_histories(batch_df: DataFrame, batch_id: BatchId) -> None:
            head_rows = batch_df.where("_stretch IS NULL")
            histories = head_rows.withColumn(
                self._element, F.col("_entries")[self._element]
            )
            if not head_rows.where(F.col("_is_hot") | is_oversized).isEmpty():
                # Omit the batch ID: a replayed batch may see additional hot keys.
                self.stretches.upsert(batch_df.where("_stretch IS NOT NULL"))
                hot_rows = head_rows.where("_is_hot")
                hot_histories = hot_rows.join(self._lists(hot_rows), self._key, "left")
                histories = histories.where("_is_hot IS NULL").unionByName(
                    hot_histories
                )
                if not head_rows.where(is_oversized).isEmpty():
                    self._note_hot(head_rows.where(is_oversized))
            handler(
                histories.select(self._key, *self._summaries, self._element), batch_id
            )

        self._run.each_batch(self._name, self._state, assemble_histories, reused=True)

    def _aggregate(self, events: DataFrame) -> DataFrame:
        offset = F.col("log_offset")
        has_element = F.col(self._element).isNotNull()
        head_bucket = F.lit(None).cast("long")
        offset_bucket = floor_div(offset, self._slice_rows)
        buckets = F.when(
            F.col("_is_hot") & has_element, F.array(head_bucket, offset_bucket)
        )
        should_collect = has_element & (
            F.col("_is_hot").isNull() | F.col("_stretch").isNotNull()
        )
        entries = F.collect_list(
            F.when(should_collect, F.struct(offset, self._element))
        )
        return (
            events.join(
                self._listed.withColumn("_is_hot", F.lit(True)), self._key, "left"
            )
            .withColumn("_stretch", F.explode_outer(buckets))
            .groupBy(self._key, "_stretch")
            .agg(
                F.max("_is_hot").alias("_is_hot"),
                *(
                    agg_fn(name, offset).alias(name)
                    for name, agg_fn in self._summaries.items()
                ),
                F.sort_array(entries).alias("_entries"),
            )
        )

    def _note_hot(self, keys: DataFrame) -> None:
        """Register hot keys and refresh the file listing so that the next micro-batch sees them."""
        self.hot_keys.append(keys)
        view = f"hot_keys_{uuid.uuid4().hex}"
        catalog = self._run.spark.catalog
        self._listed.createTempView(view)
        catalog.refreshTable(view)
        catalog.dropTempView(view)

    def _lists(self, head_rows: DataFrame) -> DataFrame:
        """Build each hot key's list by sorting its buckets in parallel and concatenating them."""
        buckets = self.stretches.lookup(head_rows.select(self._key)).select(
            self._key, "_entries"
        )
        offset = F.col("log_offset")
        element = F.col(self._element)
        return (
            buckets.unionByName(head_rows.select(*buckets.columns))
            .select(self._key, F.inline("_entries"))
            .groupBy(self._key, floor_div(offset, self._slice_rows).alias("_stretch"))
            .agg(collect_ordered(element, offset).alias(self._element))
            .groupBy(self._key)
            .agg(
                F.flatten(collect_ordered(element, F.col("_stretch"))).alias(
                    self._element
                )
            )
        )

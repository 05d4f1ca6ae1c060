"""Hourly throughput metrics per log, for detecting a stalled poller or a faulty producer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pigeonhole.functions.times import (
    MILLIS_PER_HOUR,
    epoch_millis,
    millis_to_clamped_timestamp,
)
from pigeonhole.operators.convert import union_with_labels
from pigeonhole.sinks.tables import KeyedTable
from pigeonhole.sources import payloads
from pigeonhole.sources.datasets import open_source_logs
from pigeonhole.sources.logs import LogSource
from pigeonhole.streaming.run import StreamRun


def start_throughput_metrics(
    run: StreamRun, logs: Sequence[LogSource], key: str
) -> KeyedTable:
    """Maintain a table of record, unusable record and byte counts per log and append hour.

    The state is one row per log and hour, so it needs no watermark and never drops late records.
    """

    def read_record_metrics(log: LogSource) -> DataFrame:
        append_millis = epoch_millis("appended_at")
        return payloads.decode(run.records(log), log.payload).select(
            millis_to_clamped_timestamp(
                append_millis - F.pmod(append_millis, F.lit(MILLIS_PER_HOUR))
            ).alias("hour_start"),
            F.col("record")[key].isNull().alias("unusable"),
            F.coalesce(F.octet_length("payload"), F.lit(0)).alias("bytes"),
        )

    hourly_metrics = (
        union_with_labels(
            {log.name: read_record_metrics(log) for log in logs}, "log_name"
        )
        .groupBy("log_name", "hour_start")
        .agg(
            F.count("*").alias("records"),
            F.count_if("unusable").alias("unusable_records"),
            F.sum("bytes").alias("payload_bytes"),
        )
    )
    return run.keep_table("throughput", hourly_metrics, ["log_name", "hour_start"])


def stream_log_throughput(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Stream both source logs, and return the hourly throughput of each."""
    with StreamRun(spark, state_dir) as run:
        hourly_metrics = start_throughput_metrics(
            run, open_source_logs(spark, data_dir), "imb"
        )
    return hourly_metrics.read()

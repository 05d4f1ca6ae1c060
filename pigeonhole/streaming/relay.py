"""Topic-based pipeline that publishes both source tables and their denormalized documents."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from pigeonhole.jobs.extract import LOG_PREFIX, poll_all
from pigeonhole.operators.compact import get_latest_rows
from pigeonhole.operators.convert import union_with_labels, wire_schema
from pigeonhole.plans.mail import MAIL_DOCUMENT, MAILPIECES, PAYLOAD_SCHEMAS, SCANS
from pigeonhole.sinks.topics import FILES, Topic, Transport
from pigeonhole.sources.datasets import open_source
from pigeonhole.sources.relational import SourceTable
from pigeonhole.streaming.migration import start_publishing
from pigeonhole.streaming.run import StreamRun

# Downstream consumers subscribe to these topic names.
SOURCE_TOPIC_PREFIX = "sqlserver-"
DOCUMENT_TOPIC = "denormalized_mailpieces"


def start_relay(
    run: StreamRun,
    pieces: SourceTable,
    scans: SourceTable,
    transport: Transport,
    prefix: str = LOG_PREFIX,
    document_topic: str = DOCUMENT_TOPIC,
) -> list[Topic]:
    """Poll each table into a topic, stream both into the document topic, and return all three."""
    key = MAIL_DOCUMENT.key
    source_topics = [
        transport.topic(prefix + source.spec.name, wire_schema(source.spec.schema), key)
        for source in (pieces, scans)
    ]
    documents = transport.topic(
        document_topic, PAYLOAD_SCHEMAS["document_log"], key, keyed=True
    )
    run.alongside(lambda: poll_all(zip((pieces, scans), source_topics)), wait=True)
    start_publishing(run, *source_topics, documents)
    return [*source_topics, documents]


def publish_to_topics(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    transport_kind: str = FILES,
    transport_options: Mapping[str, str] | None = None,
    prefix: str = SOURCE_TOPIC_PREFIX,
    interval: timedelta | None = None,
) -> DataFrame:
    """Publish to the three topics, and return the records a consumer reads from them.

    The result has one record per source row and the latest version of each document. If `interval`
    is set, the tables are polled continuously.
    """
    sources = [open_source(spark, data_dir, table) for table in (MAILPIECES, SCANS)]
    with StreamRun(spark, state_dir, interval) as run:
        topics_dir = f"{run.state_dir}/topics"
        transport = Transport(
            spark, topics_dir, transport_kind, transport_options or {}
        )
        pieces, scans, documents = start_relay(run, *sources, transport, prefix)
    latest_versions = get_latest_rows(documents.read(), ["record_key"], "log_offset")
    records_by_topic = {
        pieces.name: _project_consumed_records(
            pieces.read(), MAILPIECES.id_column, "NULL"
        ),
        scans.name: _project_consumed_records(scans.read(), SCANS.id_column, "NULL"),
        documents.name: _project_consumed_records(
            latest_versions, MAILPIECES.id_column, "record_key"
        ),
    }
    return union_with_labels(records_by_topic, "topic")


def _project_consumed_records(
    records: DataFrame, id_field: str, key_expr: str
) -> DataFrame:
    return records.selectExpr(
        f"bigint(get_json_object(payload, '$.{id_field}')) AS record_id",
        f"string({key_expr}) AS record_key",
        "partition AS topic_partition",
        "log_offset AS topic_offset",
        "payload",
    )

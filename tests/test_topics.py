"""Topics deliver each row and document version exactly once, in order, partitioned by barcode."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pigeonhole.functions.nesting import collect_ordered
from pigeonhole.jobs.extract import append_new_rows
from pigeonhole.plans.mail import PAYLOAD_SCHEMAS, SCANS
from pigeonhole.sinks.topics import Transport
from pigeonhole.sources.datasets import open_source
from pigeonhole.streaming.relay import DOCUMENT_TOPIC, publish_to_topics
from tests.sample_data import piece, scan, write_tables
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    make_df,
    get_shared_data_dir,
    values,
)


@pytest.mark.parametrize("tables", ["awkward", "shared"])
def test_consumed_payloads_match_sql_definition_and_are_ordered(
    spark, awkward_dir, tables
):
    data_dir = awkward_dir if tables == "awkward" else get_shared_data_dir("sf0.01")
    consumed_df = publish_to_topics(spark, data_dir)
    payloads_df = consumed_df.drop("topic_partition", "topic_offset")
    assert_same_rows(payloads_df, run_sql_definition(data_dir, "topic_payloads"))
    barcodes_df = consumed_df.groupBy(
        "topic", F.get_json_object("payload", "$.imb")
    ).agg(
        F.count_distinct("topic_partition").alias("partitions"),
        collect_ordered(F.col("record_id"), F.col("topic_offset")).alias("ids"),
    )
    assert barcodes_df.where("partitions > 1 OR ids != sort_array(ids)").isEmpty()
    assert consumed_df.select("topic_partition").distinct().count() > 1


def test_crashes_do_not_lose_or_duplicate_records(spark, tmp_path, despite_crashes):
    def write_and_publish(**tables):
        data_dir = write_tables(tmp_path / "data", **tables)
        return despite_crashes(
            lambda: publish_to_topics(spark, data_dir, tmp_path / "state")
        )

    write_and_publish(
        mailpieces=[piece(1, "a")], delivery_scans=[scan(5, "a"), scan(6, "b")]
    )
    consumed_df = write_and_publish(
        mailpieces=[piece(2, "b")], delivery_scans=[scan(7, "a")]
    )
    assert values(consumed_df.where("record_key IS NULL"), "record_id") == [
        1,
        2,
        5,
        6,
        7,
    ]
    versions_df = spark.read.parquet(f"{tmp_path}/state/topics/{DOCUMENT_TOPIC}")
    scan_histories = [
        json.loads(payload)["scans"] for payload in values(versions_df, "payload")
    ]
    scan_ids = [
        [entry["delivery_scan_id"] for entry in history] for history in scan_histories
    ]
    assert sorted(scan_ids) == [[5], [5, 7], [6]]


def test_connector_receives_only_new_rows_in_order_per_partition(spark, tmp_path):
    broker_dir = tmp_path / "broker"
    sent_df = make_df(
        spark, "offset bigint, value string", [(0, '{"delivery_scan_id":2}')]
    )
    sent_df.selectExpr("*", "0 AS partition", "now() AS timestamp").write.parquet(
        str(broker_dir)
    )
    existing_files = set(broker_dir.glob("*.parquet"))
    transport = Transport(
        spark, str(tmp_path), "parquet", {"path": str(broker_dir)}, partitions=2
    )
    scans = [scan(scan_id, "abc"[scan_id % 3]) for scan_id in range(12)]
    source = open_source(
        spark, write_tables(tmp_path / "data", delivery_scans=scans[::-1]), SCANS
    )
    for _ in range(2):
        append_new_rows(
            source, transport.topic("scans", PAYLOAD_SCHEMAS["scan_log"], "imb")
        )

    scan_ids_by_barcode = {}
    for path in set(broker_dir.glob("*.parquet")) - existing_files:
        for message in pq.read_table(path).to_pylist():
            row = json.loads(message["value"])
            group_key = row["imb"], message["topic"], message["partition"]
            scan_ids_by_barcode.setdefault(group_key, []).append(
                row["delivery_scan_id"]
            )
    assert sorted(scan_ids_by_barcode.values()) == [[3, 6, 9], [4, 7, 10], [5, 8, 11]]

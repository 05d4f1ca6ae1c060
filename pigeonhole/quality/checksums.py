"""Reconcile source and target using daily checksums instead of a row-level comparison.

Each side is aggregated to counts and a checksum per day. No scan arrays are built and no full
documents are shuffled, so this is cheap enough to run daily. Use `quality.migration` to
investigate a mismatched day.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pigeonhole.functions.nesting import compact_json
from pigeonhole.functions.numbers import coalesce_zero
from pigeonhole.operators.convert import to_wire
from pigeonhole.operators.documents import build_parent_documents
from pigeonhole.operators.nest import child_element
from pigeonhole.plans.mail import DEFAULT_AS_OF, MAIL_DOCUMENT, RETENTION
from pigeonhole.sources.datasets import read_documents, read_pieces, read_scans


def _digest(value: Column) -> Column:
    # Hash the JSON: hashing columns directly skips nulls and would miss a value that moved columns.
    return F.xxhash64(compact_json(value))


def _aggregate_daily_checksums(documents: DataFrame, side: str) -> DataFrame:
    """Compute an XOR checksum per day, plus counts to catch duplicates that cancel out in XOR."""
    content = F.struct(
        "imb", *MAIL_DOCUMENT.fields, "scan_count", "scan_digest", "in_order"
    )
    totals = F.struct(
        F.count("*").alias("documents"),
        F.sum("scan_count").alias("scans"),
        F.bit_xor(_digest(content)).alias("digest"),
    )
    return documents.groupBy(F.col("statement_gen_date").alias("day")).agg(
        totals.alias(side)
    )


def _compute_source_checksums(
    pieces: DataFrame, scans: DataFrame, retention_filter: Column
) -> DataFrame:
    scan_checksums = (
        to_wire(scans)
        .groupBy("imb")
        .agg(
            F.count("*").alias("scan_count"),
            F.bit_xor(_digest(child_element(MAIL_DOCUMENT))).alias("scan_digest"),
        )
    )
    documents = (
        build_parent_documents(pieces, MAIL_DOCUMENT)
        .where(retention_filter)
        .join(scan_checksums, "imb", "left")
    )
    return _aggregate_daily_checksums(
        documents.withColumn("in_order", F.lit(True)), "source"
    )


def _compute_target_checksums(
    documents: DataFrame, retention_filter: Column
) -> DataFrame:
    scan_ids = F.col("scans.delivery_scan_id")
    zero = F.lit(0).cast("long")
    summary_columns = {
        "scan_count": F.array_size("scans"),
        "scan_digest": F.reduce(
            "scans", zero, lambda acc, scan: acc.bitwiseXOR(_digest(scan))
        ),
        "in_order": scan_ids.eqNullSafe(F.sort_array(scan_ids)),
    }
    return _aggregate_daily_checksums(
        documents.where(retention_filter).withColumns(summary_columns), "target"
    )


def compute_daily_checksums(
    pieces: DataFrame, scans: DataFrame, documents: DataFrame, retention_filter: Column
) -> DataFrame:
    """Return source and target counts per statement date.

    `agree` is true when both the counts and the checksums match.
    """
    return (
        _compute_source_checksums(pieces, scans, retention_filter)
        .join(_compute_target_checksums(documents, retention_filter), "day", "full")
        .select(
            "day",
            *(
                coalesce_zero(f"{side}.{metric}").alias(f"{side}_{metric}")
                for metric in ("documents", "scans")
                for side in ("source", "target")
            ),
            F.col("source").eqNullSafe(F.col("target")).alias("agree"),
        )
    )


def compare_daily_checksums(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Check whether the stored documents match the source for each unexpired statement date."""
    pieces = read_pieces(spark, data_dir)
    scans = read_scans(spark, data_dir)
    return compute_daily_checksums(
        pieces, scans, read_documents(spark, data_dir), RETENTION.keeps(as_of)
    )

"""Reshape mail data: aggregate by barcode or customer, and flatten nested documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pigeonhole.functions.mail import ADDRESS_FIELDS
from pigeonhole.functions.nesting import last_element, latest
from pigeonhole.functions.numbers import coalesce_zero
from pigeonhole.functions.times import to_utc_date, millis_to_clamped_timestamp
from pigeonhole.operators.convert import to_wire
from pigeonhole.operators.nest import (
    child_element,
    flat_parent_columns,
    greatest,
    roll_up,
    unnest,
)
from pigeonhole.operators.skew import materialize_if_large
from pigeonhole.plans.mail import MAIL_DOCUMENT, MAILPIECES, SCANS, scans_as_json
from pigeonhole.scratch import new_scratch_folder
from pigeonhole.sources.datasets import read_documents, read_pieces, read_scans

SCAN_SUMMARIES = {
    "delivery_status": latest,
    "is_returned": greatest,
    "is_forwarded": greatest,
    "forwarded_address": latest,
    "return_start_date": greatest,
    "forward_start_date": greatest,
}


def summarize_scans(scans: DataFrame, order_column: str) -> DataFrame:
    """Aggregate wire-format scans by barcode into `SCAN_SUMMARIES` and the full scan history."""
    return roll_up(
        scans,
        "imb",
        [order_column],
        child_element(MAIL_DOCUMENT),
        "scans",
        SCAN_SUMMARIES,
    )


def with_latest_scan(documents: DataFrame) -> DataFrame:
    """Add the status and timestamp of the last scan by arrival order, not by event time."""
    last_scan = last_element("scans")
    return documents.withColumns(
        {
            "latest_status": last_scan["delivery_status"],
            "latest_scan_datetime": last_scan["scan_datetime"],
        }
    )


def write_flat_tables(documents: DataFrame, output_dir: str) -> DataFrame:
    """Write `mailpieces` and `delivery_scans` as new Parquet tables and return the combined rows.

    The result is unnested from the documents to avoid rejoining the two tables.
    """
    flat_df = unnest(documents, MAIL_DOCUMENT).withColumns(
        {n: millis_to_clamped_timestamp(n) for n in SCANS.times}
    )
    pieces = documents.select(*flat_parent_columns(MAIL_DOCUMENT))
    scans = flat_df.where(F.col("position") > 0).select(*SCANS.schema.names, "position")
    pieces.write.parquet(f"{output_dir}/{MAILPIECES.name}")
    scans.write.parquet(f"{output_dir}/{SCANS.name}")
    return flat_df


def rollup_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize scans per barcode: latest status, return and forwarding details, and full history.

    The status and forwarding address are the last non-null values by scan id. A flag is 1 if it is
    set on any scan. Barcodes without a mailpiece are included.
    """
    return scans_as_json(
        summarize_scans(to_wire(read_scans(spark, data_dir)), SCANS.id_column)
    )


def latest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the last scan's status and timestamp to each stored document as top-level fields.

    This lets consumers skip the scans array. Both fields are null for a document without scans.
    """
    return scans_as_json(with_latest_scan(read_documents(spark, data_dir)))


def flatten_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored documents back to two flat tables, for a rollback or for reporting.

    Returns one row per scan with its mailpiece's columns. A mailpiece without scans gets a single
    row at position 0.
    """
    return write_flat_tables(
        read_documents(spark, data_dir), new_scratch_folder(spark, "flat")
    )


def customer_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one document per customer with the current address and a summary of each mailpiece.

    The name and address come from the customer's latest mailpiece. All mailpieces are listed in id
    order regardless of age, each with its scan count and latest status.
    """
    scan_stats = (
        read_scans(spark, data_dir)
        .groupBy("imb")
        .agg(
            F.count("*").alias("scan_count"),
            F.max_by("delivery_status", "delivery_scan_id").alias("latest_status"),
        )
    )
    piece_summary = F.struct(
        "mailpiece_id",
        "imb",
        to_utc_date("statement_gen_date").alias("statement_gen_date"),
        coalesce_zero("scan_count").alias("scan_count"),
        "latest_status",
    )
    recipient = F.struct("name", F.struct(*ADDRESS_FIELDS).alias("address"))
    pieces = materialize_if_large(
        read_pieces(spark, data_dir)
        .join(scan_stats, "imb", "left")
        .select(
            "cust_id",
            "mailpiece_id",
            recipient.alias("recipient"),
            piece_summary.alias("piece"),
        )
    )
    customers = roll_up(
        pieces,
        "cust_id",
        ["mailpiece_id"],
        F.col("piece"),
        "pieces",
        {"recipient": latest},
    )
    return customers.select("cust_id", "recipient.*", "pieces")

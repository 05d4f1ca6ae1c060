"""Table and log inspection: lookups, previews, size profiles and expiry forecasts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pigeonhole.functions.mail import (
    FINAL_STATUSES,
    document_outcome,
    document_statuses,
)
from pigeonhole.functions.nesting import compact_json, array_length
from pigeonhole.functions.numbers import coalesce_zero, share_of_total
from pigeonhole.functions.text import normalize_text
from pigeonhole.functions.times import to_utc_date, timestamp_literal
from pigeonhole.operators.convert import to_wire
from pigeonhole.operators.documents import build_parent_documents
from pigeonhole.operators.frequent import find_heavy_hitters
from pigeonhole.operators.nest import child_element
from pigeonhole.plans.mail import (
    DEFAULT_AS_OF,
    DEFAULT_BARCODE,
    MAIL_DOCUMENT,
    RETENTION,
    scans_as_json,
)
from pigeonhole.sources.datasets import (
    open_log,
    read_documents,
    read_pieces,
    read_scans,
)


def lookup_document(
    spark: SparkSession, data_dir: str, imb: str = DEFAULT_BARCODE
) -> DataFrame:
    """Look up a stored document by barcode. The filter is pushed down to the Parquet scan."""
    return scans_as_json(read_documents(spark, data_dir).where(F.col("imb") == imb))


def newest_mailpieces(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the most recently inserted mailpieces, with the latest at position 1."""
    id_desc = F.desc("mailpiece_id")
    latest_pieces = read_pieces(spark, data_dir).orderBy(id_desc).limit(count)
    return latest_pieces.select(
        F.row_number().over(Window.orderBy(id_desc)).alias("position"), "*"
    )


def log_head(
    spark: SparkSession, data_dir: str, count: int = 5, log_name: str = "mailpiece_log"
) -> DataFrame:
    """Return the first raw records of a log, including malformed ones."""
    return open_log(spark, data_dir, log_name).read().orderBy("log_offset").limit(count)


def history_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report document counts and scan history length statistics per final outcome."""
    scan_count = array_length(document_statuses())
    documents = read_documents(spark, data_dir)
    profile = documents.groupBy(document_outcome().alias("outcome")).agg(
        F.count("*").alias("documents"),
        F.min(scan_count).alias("min_scans"),
        F.max(scan_count).alias("max_scans"),
        F.avg(scan_count).alias("mean_scans"),
    )
    share = share_of_total(profile, "documents").alias("share")
    return profile.select(
        "outcome", "documents", share, "min_scans", "max_scans", "mean_scans"
    )


def expiry_forecast(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Forecast daily retention deletes, counting already expired documents on the as-of date.

    `undelivered` counts documents whose piece is still in transit and would become untraceable.
    `remaining` is the table's row count after that day, assuming no inserts.
    """
    retention_date = F.col(RETENTION.date_column)
    expiry_date = F.greatest(
        F.date_add(retention_date, RETENTION.period.days),
        to_utc_date(timestamp_literal(as_of)),
    )
    has_final_status = F.exists(
        document_statuses(), lambda s: normalize_text(s).isin(*FINAL_STATUSES)
    )
    daily_counts = (
        read_documents(spark, data_dir)
        .groupBy(F.when(retention_date.isNotNull(), expiry_date).alias("expiry_date"))
        .agg(
            F.count("*").alias("documents"),
            F.sum(array_length(document_statuses())).alias("scans"),
            F.count_if(~has_final_status.eqNullSafe(True)).alias("undelivered"),
        )
    )
    # An unpartitioned window is safe here: the aggregation leaves only one row per calendar day.
    expiry_desc_window = Window.orderBy(F.desc_nulls_first("expiry_date"))
    remaining = F.sum("documents").over(expiry_desc_window) - F.col("documents")
    return daily_counts.withColumn("remaining", remaining).where(
        F.col("expiry_date").isNotNull()
    )


def approx_heavy_barcodes(
    spark: SparkSession, data_dir: str, share: float = 0.001
) -> DataFrame:
    """Find barcodes with at least `share` of all scans, which would produce oversized documents.

    Sketches identify candidate heavy hitters. Only those are then counted, so the counts are exact.
    """
    heavy_hitters = find_heavy_hitters(read_scans(spark, data_dir), "imb", share)
    return heavy_hitters.withColumnsRenamed(
        {"rows": "approx_scans", "total": "total_scans"}
    )


def document_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of source document JSON sizes, to plan storage and choose a page size.

    Sizes are summed from individual scans, so this also measures documents too large to build.
    """
    element_and_comma_bytes = (
        F.octet_length(compact_json(child_element(MAIL_DOCUMENT))) + 1
    )
    array_sizes = (
        to_wire(read_scans(spark, data_dir))
        .groupBy("imb")
        .agg(
            F.count("*").alias("scans"),
            (F.sum(element_and_comma_bytes) + 1).alias("list_bytes"),
        )
    )
    parent_bytes = F.octet_length(
        compact_json(F.struct("*", F.lit(None).alias("scans")))
    )
    document_bytes = F.col("without_scans") + F.coalesce(
        F.col("list_bytes") - len("null"), F.lit(0)
    )
    return (
        build_parent_documents(read_pieces(spark, data_dir), MAIL_DOCUMENT)
        .select("imb", parent_bytes.alias("without_scans"))
        .join(array_sizes, "imb", "left")
        .withColumn("bytes", document_bytes)
        .groupBy(F.expr("shiftleft(1L, length(bin(bytes - 1)))").alias("up_to_bytes"))
        .agg(
            F.count("*").alias("documents"),
            F.sum("bytes").alias("total_bytes"),
            F.max(coalesce_zero("scans")).alias("most_scans"),
            F.max_by("imb", F.struct("bytes", "imb")).alias("largest_imb"),
        )
    )

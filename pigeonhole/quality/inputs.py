"""Data quality checks for source tables and pending insert requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pigeonhole.functions.mail import BARCODE_FIELDS, BARCODE_LENGTHS, barcode_field
from pigeonhole.functions.rules import any_of, first_match
from pigeonhole.functions.text import extract_digits, normalize_text
from pigeonhole.operators.constraints import find_domain_violations, count_nulls
from pigeonhole.operators.convert import union_with_labels
from pigeonhole.operators.skew import materialize_if_large, salted_join
from pigeonhole.plans.mail import DETOURS, INTAKE_TABLES, MAILPIECES, SCANS
from pigeonhole.sources.datasets import read_pieces, read_scans, read_table


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each required column of the insert requests.

    Returns one row per required column, so a clean batch shows zeros. Empty strings are not null.
    """
    null_counts = {
        name: count_nulls(read_table(spark, data_dir, name), table.required)
        for name, table in INTAKE_TABLES.items()
    }
    return union_with_labels(null_counts, "table_name")


def check_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """List insert request values that exceed their column's maximum length or are invalid flags.

    A load reports only the first violation per request. This lists them all for the sender to fix.
    """
    violations = {
        name: find_domain_violations(
            read_table(spark, data_dir, name), table, "request_id"
        )
        for name, table in INTAKE_TABLES.items()
    }
    return union_with_labels(violations, "table_name").distinct()


def check_barcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each barcode into its fields and validate its format and routing code.

    `verdict` is `not_digits`, `bad_length`, `no_routing`, `routing_mismatch` (the routing code
    differs from the address's ZIP code) or `ok`. The parsed fields are null for the first two.
    """
    length = F.length("imb")
    format_error = first_match(
        {
            "not_digits": F.col("imb").rlike("[^0-9]"),
            "bad_length": ~length.isin(*BARCODE_LENGTHS),
        }
    )
    routing = barcode_field("routing")
    routing_status = first_match(
        {
            "no_routing": routing == "",
            "routing_mismatch": routing != extract_digits("zip_code"),
        },
        "ok",
    )
    is_well_formed = F.col("malformed").isNull()
    return (
        read_pieces(spark, data_dir)
        .withColumn("malformed", format_error)
        .select(
            "mailpiece_id",
            "imb",
            F.coalesce("malformed", routing_status).alias("verdict"),
            *(
                F.when(is_well_formed, barcode_field(name)).alias(name)
                for name in BARCODE_FIELDS
            ),
        )
    )


def classify_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each scan's status from its flags and report the first failed consistency check.

    Returns and forwards are recorded redundantly in the status, flags, start dates and forwarding
    address. Reports use different columns, so inconsistencies explain discrepancies between them.
    """
    status = F.col("delivery_status")
    prefixes = {f"{detour.kind}_": F.col(detour.flag) for detour in DETOURS}
    valid_statuses = [
        prefix + stage
        for prefix in ("", *prefixes)
        for stage in ("DELIVERED", "IN_TRANSIT")
    ]
    derived_status = F.concat(
        first_match(prefixes, default=""),
        first_match({"DELIVERED": status.endswith("DELIVERED")}, default="IN_TRANSIT"),
    )
    flags_and_dates = [
        (F.col(d.flag), F.col(d.start_date).isNotNull()) for d in DETOURS
    ]
    finding = first_match(
        {
            "unknown_status": ~status.isin(valid_statuses),
            "flag_mismatch": status != F.col("derived_status"),
            "missing_start_date": any_of(
                has_flag & ~has_date for has_flag, has_date in flags_and_dates
            ),
            "stray_start_date": any_of(
                ~has_flag & has_date for has_flag, has_date in flags_and_dates
            ),
            "missing_address": F.col("is_forwarded")
            & F.col("forwarded_address").isNull(),
        },
        default="ok",
    )
    return (
        read_scans(spark, data_dir)
        .withColumn("delivery_status", normalize_text(status))
        .withColumn("derived_status", derived_status)
        .select("delivery_scan_id", "derived_status", finding.alias("finding"))
    )


def unscanned_mailpieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the mailpieces that have no scans."""
    scanned_barcodes = read_scans(spark, data_dir).select("imb").distinct()
    return (
        read_pieces(spark, data_dir)
        .join(scanned_barcodes, "imb", "left_anti")
        .select(
            "mailpiece_id", "imb", "cust_id", "statement_gen_date", "print_sla_date"
        )
    )


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """List source scans with no exact mailpiece match, which are excluded from all documents.

    A database's foreign key check may ignore trailing spaces; `matches_if_trimmed` flags these rows.
    """
    barcodes = read_pieces(spark, data_dir).select("imb").distinct()
    scans = read_scans(spark, data_dir).select("delivery_scan_id", "imb")
    orphans = salted_join(scans, barcodes, ["imb"], "delivery_scan_id", "left_anti")
    orphans = materialize_if_large(orphans.withColumn("trimmed", F.rtrim("imb")))
    trimmed_barcodes = barcodes.selectExpr(
        "rtrim(imb) AS trimmed", "true AS found"
    ).distinct()
    return salted_join(
        orphans, trimmed_barcodes, ["trimmed"], "delivery_scan_id", "left"
    ).select(*scans.columns, F.col("found").isNotNull().alias("matches_if_trimmed"))


def profile_source_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each string column for values that may compare or display differently once migrated.

    A relational database's collation may ignore padding and accents; document comparisons do not.
    """
    text, length = F.col("text"), F.length("text")
    unpivoted_tables = {
        table.name: read_table(spark, data_dir, table.name).unpivot(
            [], list(table.max_lengths), "column_name", "text"
        )
        for table in (MAILPIECES, SCANS)
    }
    return (
        union_with_labels(unpivoted_tables, "table_name")
        .groupBy("table_name", "column_name")
        .agg(
            F.count(text).alias("filled"),
            F.count_if(F.trim(text) == "").alias("blank"),
            F.count_if(F.trim(text) != text).alias("padded"),
            F.count_if(text.rlike(r"[\x00-\x1F]")).alias("with_controls"),
            F.count_if(F.octet_length(text) > length).alias("beyond_ascii"),
            F.max(length).alias("longest"),
        )
    )

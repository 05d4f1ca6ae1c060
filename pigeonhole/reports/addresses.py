"""Address and customer reports based on returned and forwarded mail."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pigeonhole.functions.mail import ADDRESS_KEY, address_key, address_text
from pigeonhole.functions.text import normalize_text
from pigeonhole.operators.compact import get_latest_rows
from pigeonhole.operators.convert import union_all
from pigeonhole.operators.graph import connected_components, resolve_chains
from pigeonhole.operators.ordered import in_order, last_non_null_before
from pigeonhole.operators.skew import materialize_if_large, salted_join
from pigeonhole.sources.datasets import read_pieces, read_scans
from pigeonhole.tracking import with_returned


def undeliverable_addresses(
    spark: SparkSession, data_dir: str, min_returns: int = 2
) -> DataFrame:
    """Build a suppression list of addresses with at least `min_returns` returned pieces.

    Addresses are matched on both lines and the five-digit ZIP code, ignoring case and leading or
    trailing spaces. Each piece counts once, even if it has multiple return scans.
    """
    returned_statement_date = F.when(F.col("returned"), F.col("statement_gen_date"))
    return (
        with_returned(read_pieces(spark, data_dir), read_scans(spark, data_dir))
        .groupBy(*address_key())
        .agg(
            F.count("*").alias("pieces"),
            F.count_if("returned").alias("returned_pieces"),
            F.count_distinct("cust_id").alias("customers"),
            (F.count_if("returned") / F.count("*")).alias("return_rate"),
            F.max(returned_statement_date).alias("last_returned_statement"),
        )
        .where(F.col("returned_pieces") >= min_returns)
    )


def address_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest forwarding address per customer, parsed into address fields.

    The text is split on commas and indexed from both ends, since only the second line is optional.
    With fewer than four parts, the fields are left null for manual review.
    """
    forwarding_scans = (
        read_scans(spark, data_dir)
        .where(F.col("forwarded_address").isNotNull())
        .select("imb", "delivery_scan_id", "forwarded_address")
    )
    latest_per_piece = (
        get_latest_rows(forwarding_scans, ["imb"], "delivery_scan_id")
        .join(read_pieces(spark, data_dir), "imb")
        .select("cust_id", "delivery_scan_id", "forwarded_address")
    )
    trimmed_parts = F.transform(
        F.split("forwarded_address", ","), lambda part: F.trim(part)
    )
    parts = F.col("parts")
    part_count = F.size("parts")
    second_line = F.array_join(F.slice(parts, 2, part_count - 4), ", ")
    return (
        get_latest_rows(latest_per_piece, ["cust_id"], "delivery_scan_id")
        .withColumn("parts", trimmed_parts)
        .withColumn("parts", F.when(part_count >= 4, parts))
        .withColumns(
            {
                "address_line_1": F.element_at(parts, 1),
                "address_line_2": F.when(part_count > 4, second_line),
                "city": F.element_at(parts, -3),
                "state": F.element_at(parts, -2),
                "zip_code": F.element_at(parts, -1),
            }
        )
        .drop("parts")
    )


def mailed_after_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pieces created after a return scan for the same customer and address.

    Pieces and return scans are unioned into one timeline per customer and address to avoid a
    many-to-many join. A piece's own return scans must be ignored, so the timeline forward-fills
    both the latest return scan and the latest one belonging to a different piece than that scan.
    """
    recipient_key = ["cust_id", *ADDRESS_KEY]
    pieces = read_pieces(spark, data_dir).select(
        "mailpiece_id",
        "imb",
        "cust_id",
        *address_key(),
        F.col("statement_gen_date").alias("time"),
    )
    return_scans = read_scans(spark, data_dir).where("is_returned")
    return_events = salted_join(
        return_scans, pieces, ["imb"], "delivery_scan_id"
    ).select(
        *recipient_key,
        F.col("scan_datetime").alias("time"),
        "delivery_scan_id",
        "mailpiece_id",
        F.struct("mailpiece_id", "delivery_scan_id", "imb", "scan_datetime").alias(
            "warning"
        ),
    )
    # Piece rows have a null scan ID, so they sort before return events with the same timestamp.
    timeline = in_order(
        materialize_if_large(union_all([return_events, pieces.drop("imb")])),
        recipient_key,
        ["time", "delivery_scan_id", "mailpiece_id"],
    )
    latest_return = F.col("latest")
    other_piece_return = F.when(
        latest_return["mailpiece_id"] != F.col("mailpiece_id"), latest_return
    )
    superseded_return = F.when(F.col("warning").isNotNull(), other_piece_return)
    return (
        timeline.with_columns(latest=last_non_null_before(F.col("warning")))
        .with_columns(runner_up=last_non_null_before(superseded_return))
        .rows()
        .where(F.col("warning").isNull())
        .withColumn("warning", F.coalesce(other_piece_return, "runner_up"))
        .where(F.col("warning").isNotNull())
        .select(
            "mailpiece_id",
            "cust_id",
            F.col("warning.delivery_scan_id").alias("warning_scan_id"),
            F.col("warning.imb").alias("warning_imb"),
            F.col("warning.scan_datetime").alias("warned_at"),
        )
    )


def resolve_forwarding_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each forwarding chain to its final address.

    Only each address's latest forwarding to a different address is used. A chain that leads into a
    cycle is marked `endless` and has no final address.
    """
    destinations = (
        read_scans(spark, data_dir)
        .withColumn("dst", normalize_text("forwarded_address"))
        .where(F.col("dst") != "")
        .groupBy("imb", "dst")
        .agg(F.max("delivery_scan_id").alias("delivery_scan_id"))
    )
    origins = read_pieces(spark, data_dir).select(
        "imb", normalize_text(address_text()).alias("src")
    )
    edges = (
        salted_join(
            materialize_if_large(destinations), origins, ["imb"], "delivery_scan_id"
        )
        .where(F.col("src") != F.col("dst"))
        .groupBy("src")
        .agg(F.max_by("dst", "delivery_scan_id").alias("dst"))
    )
    return resolve_chains(edges).select(
        F.col("src").alias("address"),
        F.col("dst").alias("next_address"),
        F.col("end").alias("final_address"),
        F.col("hops").cast("int"),
        F.col("end").isNull().alias("endless"),
    )


def link_customers_by_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into connected components, such as households, by shared addresses.

    Each customer is linked only to the smallest customer ID at the address to avoid pairwise edges.
    """
    customer_addresses = materialize_if_large(
        read_pieces(spark, data_dir).select("cust_id", *address_key()).distinct()
    )
    nonempty_addresses = customer_addresses.where(F.col("address_line_1") != "")
    min_customer_ids = nonempty_addresses.groupBy(*ADDRESS_KEY).agg(
        F.min("cust_id").alias("dst")
    )
    edges = salted_join(
        nonempty_addresses, min_customer_ids, ADDRESS_KEY, "cust_id"
    ).withColumnRenamed("cust_id", "src")
    members = materialize_if_large(
        customer_addresses.select("cust_id")
        .distinct()
        .join(
            connected_components(edges).withColumnRenamed("id", "cust_id"),
            "cust_id",
            "left",
        )
        .select("cust_id", F.coalesce("component", "cust_id").alias("group_id"))
    )
    group_sizes = members.groupBy("group_id").agg(F.count("*").alias("group_size"))
    members_with_size = salted_join(members, group_sizes, ["group_id"], "cust_id")
    return members_with_size.select("cust_id", "group_id", "group_size")

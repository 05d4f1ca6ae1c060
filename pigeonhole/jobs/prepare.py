"""Derive the values that a mailing needs: deadlines, barcodes, address lines and schedules."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pigeonhole.functions.mail import BARCODE_FIELDS, address_text, barcode
from pigeonhole.functions.rules import cohort, cohort_slot
from pigeonhole.functions.text import extract_digits
from pigeonhole.functions.times import (
    interval_literal,
    timestamp_literal,
    round_to_second,
)
from pigeonhole.operators.ordered import number_rows
from pigeonhole.plans.mail import SLA_PERIODS, DEFAULT_AS_OF, MAILPIECES
from pigeonhole.sources.datasets import read_pieces, read_scans, read_table
from pigeonhole.tracking import with_scan_aggregates

# Relative cohort sizes, as the number of slots assigned to each.
COHORT_WEIGHTS = (50, 10, 15, 10, 10, 5)


def fill_sla_dates(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Fill in missing statement timestamps and SLA deadlines for requested mailpieces.

    The statement timestamp defaults to `as_of`, and the deadlines to 2 and 7 days after the
    statement. Existing values are only rounded to whole seconds. `filled_values` counts the
    values that were missing.
    """
    requests = read_table(spark, data_dir, "mailpiece_intake")
    statement_time = F.coalesce("statement_gen_date", timestamp_literal(as_of))
    timestamps = {"statement_gen_date": statement_time}
    for name, period in SLA_PERIODS.items():
        timestamps[name] = F.coalesce(name, statement_time + interval_literal(period))
    filled_count = sum(F.col(name).isNull().cast("int") for name in timestamps)
    return (
        requests.select("request_id", *MAILPIECES.times)
        .distinct()
        .select(
            "request_id",
            *(
                round_to_second(timestamp).alias(name)
                for name, timestamp in timestamps.items()
            ),
            filled_count.alias("filled_values"),
        )
    )


def format_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each requested mailpiece's address as a single line, omitting empty parts."""
    requests = read_table(spark, data_dir, "mailpiece_intake")
    return requests.select(
        "request_id", address_text().alias("address_text")
    ).distinct()


def compose_barcode(
    spark: SparkSession,
    data_dir: str,
    barcode_id: str = "00",
    service_type: str = "700",
    mailer_id: str = "123456",
) -> DataFrame:
    """Build a 31-digit barcode per mailpiece, with its id as serial and its ZIP code as routing."""
    barcode_expr = barcode(
        barcode_id=F.lit(barcode_id),
        service_type=F.lit(service_type),
        mailer_id=F.lit(mailer_id),
        serial=extract_digits(F.col("mailpiece_id").cast("string")),
        routing=extract_digits("zip_code"),
    )
    piece_fields = [
        F.substring("barcode", *BARCODE_FIELDS[name]).alias(name)
        for name in ("serial", "routing")
    ]
    pieces = read_pieces(spark, data_dir).withColumn("barcode", barcode_expr)
    return pieces.select("mailpiece_id", *piece_fields, "barcode")


def assign_cohort(
    spark: SparkSession, data_dir: str, weights: Sequence[int] = COHORT_WEIGHTS
) -> DataFrame:
    """Split all mailpieces into stable weighted cohorts, for example for a phased migration.

    Assignment uses the id modulo the sum of the weights, so it is unaffected by new mailpieces.
    """
    return (
        read_pieces(spark, data_dir)
        .select(
            "mailpiece_id", "imb", cohort_slot("mailpiece_id", weights).alias("slot")
        )
        .withColumn("cohort", cohort(F.col("slot"), weights))
    )


def expand_schedule(
    spark: SparkSession,
    data_dir: str,
    steps: int = 6,
    every: timedelta = timedelta(hours=4),
) -> DataFrame:
    """List each mailpiece's checkpoints after its statement time, with cumulative scan counts.

    All counts are computed in one aggregation per mailpiece, and rows are exploded only after the
    last shuffle.
    """

    def get_checkpoint_time(step: Column | int) -> Column:
        return F.col("statement_gen_date") + interval_literal(every) * step

    counts = [
        F.count_if(F.col("scan_datetime") <= get_checkpoint_time(n))
        for n in range(1, steps + 1)
    ]
    pieces = read_pieces(spark, data_dir)
    scans = read_scans(spark, data_dir)
    step = F.col("step")
    return (
        with_scan_aggregates(pieces, scans, counts=F.array(*counts))
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(steps))))
        .select(
            "mailpiece_id",
            "step",
            "imb",
            get_checkpoint_time(step).alias("checkpoint_at"),
            F.coalesce(F.get("counts", step - 1), F.lit(0)).alias("scans_so_far"),
        )
    )


def number_mailpieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number all mailpieces consecutively from 1 by statement time, e.g. for a print manifest."""
    sort_columns = ["statement_gen_date", "mailpiece_id"]
    pieces = read_pieces(spark, data_dir).select("imb", *sort_columns)
    return number_rows(pieces, sort_columns, "sequence").select(
        "sequence", "mailpiece_id", "imb"
    )

"""Print and delivery SLA reports.

Scans timestamped before their piece's statement or after the as-of time are excluded from SLA
evaluation. They either result from clock skew or occurred after a historical report's cutoff.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pigeonhole.functions.mail import (
    DELIVERED_STATUSES,
    FINAL_STATUSES,
    barcode_field,
    status_in,
)
from pigeonhole.functions.numbers import floor_div
from pigeonhole.functions.rules import first_match
from pigeonhole.functions.text import normalize_text
from pigeonhole.functions.times import (
    MICROS_PER_HOUR,
    to_utc_date,
    hours_between,
    timestamp_literal,
    micros_between,
)
from pigeonhole.operators.quantiles import percentile, rank_values
from pigeonhole.plans.mail import DEFAULT_AS_OF, DETOURS
from pigeonhole.sources.datasets import read_pieces, read_scans
from pigeonhole.tracking import (
    TRAVEL_ORDER,
    earliest_scan_time,
    filter_scans_as_of,
    with_scan_aggregates,
)


def _read_pieces_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime, **aggregates: Column
) -> DataFrame:
    scans = filter_scans_as_of(read_scans(spark, data_dir), as_of)
    pieces = read_pieces(spark, data_dir).withColumn("state", normalize_text("state"))
    return with_scan_aggregates(pieces, scans, **aggregates)


def _count_by_status(*statuses: str) -> list[Column]:
    counts = [F.count_if(F.col("standing") == name).alias(name) for name in statuses]
    return [F.count("*").alias("pieces"), *counts]


def print_sla_report(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Report print SLA compliance by statement day and mailer.

    A piece enters the mail stream at its first scan. An unscanned piece is `pending` until the
    deadline and `overdue` after it. Pending pieces are excluded from the on-time rate.
    """
    entered_at = F.col("entered_at")
    deadline = F.col("print_sla_date")
    status_rules = {
        "on_time": entered_at <= deadline,
        "late": entered_at > deadline,
        "overdue": deadline < timestamp_literal(as_of),
    }
    return (
        _read_pieces_as_of(spark, data_dir, as_of, entered_at=F.min("scan_datetime"))
        .withColumn("standing", first_match(status_rules, "pending"))
        .groupBy(
            to_utc_date("statement_gen_date").alias("statement_day"),
            barcode_field("mailer_id").alias("mailer_id"),
        )
        .agg(*_count_by_status(*status_rules, "pending"))
        .withColumn(
            "on_time_rate", F.try_divide("on_time", F.col("pieces") - F.col("pending"))
        )
    )


def delivery_sla_report(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Report delivery SLA compliance by state and week, with subtotals and a grand total.

    Delivered pieces, including forwarded ones, are `on_time` or `late`. All others are `returned`,
    `overdue` or `pending`. Each week is labeled with the date of its Monday.
    """
    pieces = _read_pieces_as_of(
        spark,
        data_dir,
        as_of,
        delivered_at=earliest_scan_time(*DELIVERED_STATUSES),
        came_back=F.bool_or("is_returned"),
    )
    delivered_at = F.col("delivered_at")
    deadline = F.col("delivery_sla_date")
    status_rules = {
        "on_time": delivered_at <= deadline,
        "late": delivered_at > deadline,
        "returned": F.col("came_back"),
        "overdue": deadline < timestamp_literal(as_of),
    }
    rollup_level = first_match(
        {"total": F.grouping("state") == 1, "state": F.grouping("week") == 1},
        "state_week",
    )
    report = (
        pieces.select(
            "state",
            F.trunc(to_utc_date("statement_gen_date"), "week")
            .cast("string")
            .alias("week"),
            first_match(status_rules, "pending").alias("standing"),
            F.when(status_rules["late"], hours_between(deadline, delivered_at)).alias(
                "hours_late"
            ),
        )
        .rollup("state", "week")
        .agg(
            rollup_level.alias("level"),
            *_count_by_status(*status_rules, "pending"),
            F.avg("hours_late").alias("mean_hours_late"),
        )
        .fillna("ALL", ["state", "week"])
    )
    return report.select("level", *report.drop("level").columns)


def overdue_pieces(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """List pieces past their delivery deadline with no final status, along with their last scan.

    The list is used to trace lost mail, so pieces already back at the sender are excluded.
    """
    last_scan = F.struct(
        F.col("scan_datetime").alias("last_scan_at"),
        F.col("scan_zipcode").alias("last_zipcode"),
        normalize_text("delivery_status").alias("last_status"),
    )
    pieces = _read_pieces_as_of(
        spark,
        data_dir,
        as_of,
        arrived_at=earliest_scan_time(*FINAL_STATUSES),
        last_scan=F.max_by(last_scan, F.struct(*TRAVEL_ORDER)),
    )
    hours_overdue = floor_div(
        micros_between("delivery_sla_date", timestamp_literal(as_of)), MICROS_PER_HOUR
    )
    is_overdue = (F.col("delivery_sla_date") < timestamp_literal(as_of)) & F.col(
        "arrived_at"
    ).isNull()
    return pieces.where(is_overdue).select(
        "mailpiece_id",
        "imb",
        "cust_id",
        hours_overdue.alias("hours_overdue"),
        "last_scan.*",
    )


def transit_time_percentiles(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute exact percentiles of hours from first scan to delivery, by service type and state.

    Starting at the first scan excludes printing time, so this measures only the carrier.
    """
    transit_hours = hours_between(
        F.min("scan_datetime"), earliest_scan_time(*DELIVERED_STATUSES)
    )
    pieces = _read_pieces_as_of(spark, data_dir, as_of, hours=transit_hours)
    pieces = pieces.withColumn("service_type", barcode_field("service_type"))
    return (
        rank_values(pieces, ["service_type", "state"], F.col("hours"))
        .groupBy("service_type", "state")
        .agg(
            F.max("total").alias("pieces"),
            *(percentile(p / 100).alias(f"p{p}_hours") for p in (50, 90, 99)),
        )
    )


def daily_backlog(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2025, 1, 1),
    last_day: date = date(2025, 4, 30),
) -> DataFrame:
    """Count opened, closed and outstanding pieces by state and day.

    A piece is closed when it reaches any final status. Days without activity also get a row, and
    the backlog includes pieces carried over from before `first_day`.
    """
    pieces = read_pieces(spark, data_dir).withColumn("state", normalize_text("state"))
    final_scans = read_scans(spark, data_dir).where(status_in(*FINAL_STATUSES))
    events = (
        with_scan_aggregates(
            pieces, final_scans, closed=to_utc_date(F.min("scan_datetime"))
        )
        .withColumn("opened", to_utc_date("statement_gen_date"))
        .unpivot("state", ["opened", "closed"], "event", "day")
        .where(F.col("day") <= last_day)
    )
    report_days = F.explode(F.sequence(F.lit(first_day), F.lit(last_day)))
    date_spine = pieces.select("state").distinct().withColumn("day", report_days)
    cumulative_window = Window.partitionBy("state").orderBy("day")
    return (
        events.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("state", "day")
        .agg(
            *(
                F.count_if(F.col("event") == name).alias(name)
                for name in ("opened", "closed")
            )
        )
        .withColumn(
            "backlog", F.sum(F.col("opened") - F.col("closed")).over(cumulative_window)
        )
        .where(F.col("day") >= first_day)
    )


def detour_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the duration of each return or forwarding, from its start to its delivery.

    A barcode can have one of each kind. `hours` is null if the detour is still in progress, or if
    clock skew puts its end before its start.
    """
    detours = [
        F.struct(
            F.lit(detour.kind).alias("kind"),
            F.max(detour.start_date).alias("started_at"),
            earliest_scan_time(f"{detour.kind}_DELIVERED").alias("ended_at"),
            F.count_if(detour.flag).alias("scans"),
        )
        for detour in DETOURS
    ]
    start = F.col("started_at")
    end = F.col("ended_at")
    hours = F.when(start <= end, hours_between(start, end))
    return (
        read_scans(spark, data_dir)
        .groupBy("imb")
        .agg(F.array(*detours).alias("detours"))
        .select("imb", F.inline("detours"))
        .where(F.col("scans") > 0)
        .select("imb", "kind", "started_at", "ended_at", hours.alias("hours"), "scans")
    )

"""Throughput, inactivity and delay reports for each scanning site."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pigeonhole.functions.mail import site
from pigeonhole.functions.times import to_utc_date, timestamp_literal, seconds_between
from pigeonhole.operators.convert import union_all
from pigeonhole.operators.ordered import in_order, lag_row, top_per_group
from pigeonhole.operators.quantiles import rank_values
from pigeonhole.operators.skew import (
    MERGE_GROUP,
    add_merge_group,
    materialize_if_large,
    salted_join,
)
from pigeonhole.plans.mail import DEFAULT_AS_OF, DEFAULT_PERIOD_START
from pigeonhole.sources.datasets import read_scans
from pigeonhole.tracking import TRAVEL_ORDER, build_journey_legs

DAYS_PER_WEEK = 7


def site_daily_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each site's daily and rolling 7-day scan and distinct piece counts, and daily rank.

    A piece enters a site's rolling window on a day it is scanned, and exits on its next scan day
    or after seven days, whichever is first. A running sum of entries and exits gives an exact
    distinct count without replicating every row into seven windows.
    """
    scans = read_scans(spark, data_dir).select(
        site().alias("site"),
        "imb",
        F.unix_date(to_utc_date("scan_datetime")).alias("day"),
    )
    # Each set is bounded by the number of days, and the windows below get one row per site and day.
    window_events = (
        scans.groupBy("site", "imb")
        .agg(F.sort_array(F.collect_set("day")).alias("days"))
        .select("site", "days", F.posexplode("days").alias("index", "enters"))
        .withColumn(
            "leaves",
            F.least(F.get("days", F.col("index") + 1), F.col("enters") + DAYS_PER_WEEK),
        )
        .unpivot("site", ["enters", "leaves"], "event", "day")
    )
    event = F.col("event")
    daily_counts = (
        union_all(
            [window_events, scans.select("site", "day", F.lit("scan").alias("event"))]
        )
        .groupBy("site", "day")
        .agg(
            F.count_if(event == "scan").alias("scans"),
            F.count_if(event == "enters").alias("pieces"),
            F.count_if(event == "leaves").alias("exits"),
        )
    )
    cumulative_window = Window.partitionBy("site").orderBy("day")
    rank_window = Window.partitionBy("day").orderBy(F.desc("scans"))
    return (
        daily_counts.select(
            "site",
            F.date_from_unix_date("day").alias("day"),
            "scans",
            "pieces",
            F.sum("scans")
            .over(cumulative_window.rangeBetween(1 - DAYS_PER_WEEK, 0))
            .alias("scans_7d"),
            F.sum(F.col("pieces") - F.col("exits"))
            .over(cumulative_window)
            .alias("pieces_7d"),
        )
        .where(F.col("scans") > 0)
        .withColumn("day_rank", F.rank().over(rank_window))
    )


def site_quiet_gaps(
    spark: SparkSession,
    data_dir: str,
    start: datetime = DEFAULT_PERIOD_START,
    end: datetime = DEFAULT_AS_OF,
    count: int = 3,
) -> DataFrame:
    """Find each site's longest gaps between consecutive scans, to detect scanner outages.

    Only scans in [`start`, `end`) are used, so that clock skew does not create spurious long gaps.
    """
    scan_time = F.col("scan_datetime")
    scans = read_scans(spark, data_dir).where(
        (scan_time >= timestamp_literal(start)) & (scan_time < timestamp_literal(end))
    )
    gaps = (
        in_order(
            scans.select(site().alias("site"), *TRAVEL_ORDER), ["site"], TRAVEL_ORDER
        )
        .with_columns(before=lag_row(scan_time))
        .rows()
        .select(
            "site",
            F.col("before.scan_datetime").alias("gap_start"),
            scan_time.alias("gap_end"),
        )
        .where(F.col("gap_start") < F.col("gap_end"))
        .withColumn("gap_seconds", seconds_between("gap_start", "gap_end"))
    )
    duration = F.col("gap_end") - F.col("gap_start")
    longest_gaps = top_per_group(
        gaps, ["site"], [duration.desc(), "gap_start"], count, "gap_rank"
    )
    return longest_gaps.select(
        "site", "gap_rank", "gap_start", "gap_end", "gap_seconds"
    )


def site_slow_handovers(
    spark: SparkSession, data_dir: str, percent: int = 99
) -> DataFrame:
    """Flag scans whose wait time exceeds the site's percentile threshold, given by `percent`.

    Wait time is the time until the piece's next scan. Thresholds are computed per site, so nothing
    is flagged at a site with too few observations.
    """
    waits = materialize_if_large(
        build_journey_legs(
            read_scans(spark, data_dir), "delivery_scan_id", "site"
        ).select(
            "before.delivery_scan_id",
            "imb",
            "before.site",
            seconds_between("before.scan_datetime", "scan_datetime").alias(
                "wait_seconds"
            ),
        )
    )
    outlier_waits = (
        rank_values(waits, ["site"], F.col("wait_seconds"))
        .where(F.col("below") * 100 >= F.col("total") * percent)
        .select("site", "value", "below", "total")
        .toDF("site", "wait_seconds", "shorter_waits", "site_waits")
    )
    flagged_scans = salted_join(
        waits, outlier_waits, ["site", "wait_seconds"], "delivery_scan_id"
    )
    return flagged_scans.select(*waits.columns, "shorter_waits", "site_waits")


def approx_pieces_per_site(
    spark: SparkSession, data_dir: str, precision: int = 13
) -> DataFrame:
    """Estimate each site's distinct piece count, per month and overall.

    A theta sketch keeps the 2**`precision` smallest hashes, so it is exact for small sites, has
    about 1% error for large ones, and is unaffected by duplicates and row order. Monthly sketches
    are merged to get the total.
    """
    month = F.trunc(to_utc_date("scan_datetime"), "month")
    period = F.regexp_replace(F.col("month").cast("string"), "-01$", "")
    return (
        add_merge_group(
            read_scans(spark, data_dir).select("imb", "scan_zipcode", "scan_datetime")
        )
        .groupBy(site().alias("site"), month.alias("month"), MERGE_GROUP)
        .agg(
            F.count("*").alias("scans"),
            F.theta_sketch_agg(F.xxhash64("imb"), precision).alias("sketch"),
        )
        .withColumn("period", F.explode(F.array(period, F.lit("ALL"))))
        .groupBy("site", "period")
        .agg(
            F.sum("scans").alias("scans"),
            F.theta_sketch_estimate(F.theta_union_agg("sketch", precision)).alias(
                "approx_pieces"
            ),
        )
    )

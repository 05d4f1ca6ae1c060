"""Transport network and routing reports derived from scan histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pigeonhole.functions.mail import site
from pigeonhole.functions.text import normalize_text
from pigeonhole.functions.times import hours_between, seconds_between
from pigeonhole.operators.graph import page_rank, shortest_paths
from pigeonhole.operators.ordered import lag_row, top_per_group
from pigeonhole.operators.quantiles import lower_median, percentile, rank_values
from pigeonhole.operators.skew import materialize_if_large
from pigeonhole.sources.datasets import read_scans
from pigeonhole.tracking import TRAVEL_ORDER, group_journeys, build_journey_legs, moves

LANE = ["from_site", "to_site"]


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and mean duration of each delivery status transition.

    A transition is two consecutive scans of a barcode, ordered by scan time. `share` is relative to
    all transitions with the same `from_status`.
    """
    from_status_window = Window.partitionBy("from_status")
    return (
        build_journey_legs(read_scans(spark, data_dir), "delivery_status")
        .groupBy(
            normalize_text("before.delivery_status").alias("from_status"),
            normalize_text("delivery_status").alias("to_status"),
        )
        .agg(
            F.count("*").alias("transitions"),
            F.avg(hours_between("before.scan_datetime", "scan_datetime")).alias(
                "mean_hours"
            ),
        )
        .withColumn(
            "share",
            F.col("transitions") / F.sum("transitions").over(from_status_window),
        )
        .select("from_status", "to_status", "transitions", "share", "mean_hours")
    )


def site_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume and exact transit time percentiles per lane (pair of consecutive sites).

    Lanes are directed. A looping piece counts toward `moves` each time, but toward `pieces` once.
    """
    site_moves = materialize_if_large(moves(read_scans(spark, data_dir)))
    volumes = site_moves.groupBy(*LANE).agg(
        F.count("*").alias("moves"), F.count_distinct("imb").alias("pieces")
    )
    transit_times = (
        rank_values(site_moves, LANE, hours_between("departed_at", "arrived_at"))
        .groupBy(*LANE)
        .agg(percentile(0.5).alias("median_hours"), percentile(0.9).alias("p90_hours"))
    )
    return volumes.join(transit_times, LANE)


def looping_pieces(
    spark: SparkSession, data_dir: str, min_visits: int = 3
) -> DataFrame:
    """Detect routing loops, excluding return and forwarding scans, where revisits are expected.

    Consecutive scans at the same site count as one visit. Each piece is reported with its most
    visited site and the time its visit count there reached `min_visits`.
    """
    direct_scans = read_scans(spark, data_dir).where(
        "NOT is_returned AND NOT is_forwarded"
    )
    visits = materialize_if_large(
        group_journeys(direct_scans)
        .with_columns(before=lag_row("site"))
        .rows()
        .where("before.site IS DISTINCT FROM site")
        .select("imb", "site", *TRAVEL_ORDER)
    )
    site_sort_key = F.struct(-F.col("visits"), "first_visit")
    loops = (
        visits.groupBy("imb", "site")
        .agg(
            F.count("*").alias("visits"),
            F.min(F.struct(*TRAVEL_ORDER)).alias("first_visit"),
        )
        .groupBy("imb")
        .agg(
            F.min_by("site", site_sort_key).alias("loop_site"),
            F.max("visits").alias("loop_visits"),
            F.sum("visits").alias("total_visits"),
        )
        .where(F.col("loop_visits") >= min_visits)
    )
    loop_starts = (
        top_per_group(visits, ["imb", "site"], TRAVEL_ORDER, min_visits, "visit")
        .where(F.col("visit") == min_visits)
        .selectExpr("imb", "site AS loop_site", "scan_datetime AS looping_since")
    )
    return loops.join(loop_starts, ["imb", "loop_site"])


def rank_sites(
    spark: SparkSession, data_dir: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Rank the sites by PageRank, with each lane weighted by its number of moves.

    A site scores high if it receives a large volume from other important sites, so the ranking
    shows where an outage would have the most impact. Scores sum to 1.
    """
    scans = read_scans(spark, data_dir)
    sites = scans.select(site().alias("id")).distinct()
    lanes = moves(scans).groupBy(*LANE).count().toDF("src", "dst", "weight")
    return page_rank(sites, lanes, iterations, damping).withColumnRenamed("id", "site")


def fastest_paths_from_hub(
    spark: SparkSession, data_dir: str, hub: str = "47310"
) -> DataFrame:
    """Find the shortest transit time from the hub to each site, using median lane times as costs.

    The result is an optimal-routing baseline for actual transit times. Unreachable sites are
    excluded.
    """
    scans = read_scans(spark, data_dir)
    lanes = (
        rank_values(moves(scans), LANE, seconds_between("departed_at", "arrived_at"))
        .groupBy(*LANE)
        .agg(lower_median())
        .toDF("src", "dst", "cost")
    )
    origin = scans.select(site().alias("id")).where(F.col("id") == hub)
    return shortest_paths(origin, lanes).withColumnsRenamed(
        {"id": "site", "cost": "seconds"}
    )

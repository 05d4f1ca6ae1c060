"""Anomaly scores for detecting missorted or lost mail.

Baseline behaviour is learned from all scan histories: transitions between sites, the sites that
serve each destination, and dwell time per site. Each anomaly signal is measured as surprisal
(negative log probability), so that signals can be compared and summed.
"""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pigeonhole.functions.mail import FINAL_STATUSES, status_in, zip5
from pigeonhole.functions.numbers import coalesce_zero
from pigeonhole.functions.rules import first_match
from pigeonhole.functions.times import hours_between, timestamp_literal
from pigeonhole.operators.documents import deduplicate_parents
from pigeonhole.operators.ordered import lead_row
from pigeonhole.operators.skew import materialize_if_large, salted_join
from pigeonhole.plans.mail import DEFAULT_AS_OF, MAIL_DOCUMENT
from pigeonhole.scratch import materialize
from pigeonhole.sources.datasets import read_pieces, read_scans
from pigeonhole.tracking import group_journeys, filter_scans_as_of

ANOMALY_SIGNALS = ("route", "loop", "delay", "silence")
# Report a signal as the reason only if its probability in a normal step is below 1 in 1,000.
SURPRISAL_THRESHOLD = math.log(1_000)

# Every journey starts at the mailer, at its statement time, before any scan.
_START_SITE = "START"
_TRANSITION_KEY = ("destination", "site", "next_site")
# Pseudo-count for a transition that no other piece has made.
_UNSEEN_TRANSITION_PRIOR = 0.02
# Number of observed dwell times at which a site's statistics weigh as much as the network prior.
_PRIOR_WAITS = 20
_MIN_SPREAD = 0.1


def _build_stops(pieces: DataFrame, scans: DataFrame, as_of: datetime) -> DataFrame:
    """Build one row per journey stop, with the next site and the log dwell time."""
    pieces = pieces.select("imb", "mailpiece_id", "statement_gen_date", "zip_code")
    pieces = deduplicate_parents(pieces, MAIL_DOCUMENT).drop("mailpiece_id")
    start_events = pieces.withColumns(
        {
            "scan_datetime": F.col("statement_gen_date"),
            "scan_zipcode": F.lit(_START_SITE),
        }
    )
    scan_events = scans.select(
        "imb",
        "delivery_scan_id",
        "scan_datetime",
        "scan_zipcode",
        F.expr("is_returned OR is_forwarded AS detour"),
        status_in(*FINAL_STATUSES).alias("arrived"),
    )
    events = (
        salted_join(scan_events, pieces, ["imb"], "delivery_scan_id")
        .where("scan_datetime >= statement_gen_date")
        .unionByName(start_events, allowMissingColumns=True)
    )
    dwell_hours = hours_between(
        "scan_datetime", F.coalesce("next.scan_datetime", timestamp_literal(as_of))
    )
    return (
        group_journeys(materialize_if_large(filter_scans_as_of(events, as_of)))
        .with_columns(next=lead_row("site", "scan_datetime", "detour"))
        .rows()
        .select(
            "imb",
            F.xxhash64("imb", "delivery_scan_id").alias("stop"),
            zip5("zip_code").alias("destination"),
            "site",
            F.col("next.site").alias("next_site"),
            F.expr("next.site <> site AND NOT next.detour AS moved_on"),
            "arrived",
            F.log1p(dwell_hours).alias("log_wait"),
        )
    )


def _score_transitions(transitions: DataFrame) -> DataFrame:
    """Compute the surprisal of each (destination, site, next site) transition, as `route`.

    Counts are leave-one-out, so a missorted piece cannot make its own route look normal. Sparse
    counts back off to how often the site uses that next site, or how often the next site serves
    the destination.
    """

    def leave_one_out_rate(
        count: Column, total: Column, prior: Column | float, weight: float
    ) -> Column:
        return (count - 1 + prior * weight) / (F.greatest(total, count) - 1 + weight)

    def sum_pieces_by(*keys: str) -> Column:
        return F.sum("pieces").over(Window.partitionBy(*keys))

    # These tables and their window partitions are bounded by network size, not mail volume.
    transition_counts = materialize(
        transitions.groupBy(*_TRANSITION_KEY).agg(F.count("*").alias("pieces"))
    )
    piece_count = F.col("pieces")
    site_rate = leave_one_out_rate(
        piece_count, sum_pieces_by("site"), 1.0, _UNSEEN_TRANSITION_PRIOR
    ).alias("of_site")
    lane_counts = transition_counts.groupBy("site", "next_site").agg(
        F.sum(piece_count).alias("pieces")
    )
    mailed_count = F.sum(F.when(F.col("site") == _START_SITE, piece_count)).over(
        Window.partitionBy("destination")
    )
    destination_rate = leave_one_out_rate(
        sum_pieces_by("destination", "next_site"),
        mailed_count,
        1.0,
        _UNSEEN_TRANSITION_PRIOR,
    )
    backoff_prior = F.greatest(
        "of_site", destination_rate, F.expr("double(next_site = destination)")
    )
    probability = leave_one_out_rate(
        piece_count, sum_pieces_by("destination", "site"), backoff_prior, 1.0
    )
    return transition_counts.join(
        lane_counts.select("site", "next_site", site_rate), ["site", "next_site"]
    ).select(*_TRANSITION_KEY, F.log(1 / probability).alias("route"))


def _compute_route_signals(stops: DataFrame) -> DataFrame:
    """Compute each barcode's site `revisits` and its maximum transition surprisal, as `route`."""
    transitions = materialize(
        stops.where("moved_on").groupBy("imb", *_TRANSITION_KEY).count()
    )
    revisits = F.sum("count") - F.count_distinct("next_site")
    return (
        salted_join(
            transitions, _score_transitions(transitions), _TRANSITION_KEY, "imb"
        )
        .groupBy("imb")
        .agg(F.max("route").alias("route"), revisits.alias("revisits"))
    )


def _compute_dwell_time_stats(stops: DataFrame) -> DataFrame:
    """Compute each site's mean and stddev of log dwell time, shrunk towards the network's."""
    log_dwell = F.when(
        F.col("next_site").isNotNull() & (F.col("log_wait") > 0), F.col("log_wait")
    )
    global_mean, global_mean_square = (
        value or 0.0
        for value in stops.agg(F.avg(log_dwell), F.avg(log_dwell * log_dwell)).first()
    )

    def smoothed_mean(value: Column, prior: float) -> Column:
        total = F.coalesce(F.sum(value), F.lit(0.0))
        return (total + _PRIOR_WAITS * prior) / (F.count(value) + _PRIOR_WAITS)

    site_mean = smoothed_mean(log_dwell, global_mean)
    variance = F.greatest(
        smoothed_mean(log_dwell * log_dwell, global_mean_square)
        - site_mean * site_mean,
        F.lit(_MIN_SPREAD**2),
    )
    return stops.groupBy("site").agg(
        site_mean.alias("typical"), F.sqrt(variance).alias("spread")
    )


def _compute_timing_signals(stops: DataFrame) -> DataFrame:
    """Score each barcode's worst `delay` and, unless it has arrived, `silence` since its last scan."""
    z_score = F.greatest(
        (F.col("log_wait") - F.col("typical")) / F.col("spread"), F.lit(0.0)
    )
    surprisal = z_score * z_score / 2
    is_last_stop = F.col("next_site").isNull()
    return (
        salted_join(stops, _compute_dwell_time_stats(stops), ["site"], "stop")
        .groupBy("imb")
        .agg(
            (F.count("*") - 1).alias("scans"),
            F.max(F.when(~is_last_stop, surprisal)).alias("delay"),
            F.when(
                F.count_if("arrived") == 0, F.max(F.when(is_last_stop, surprisal))
            ).alias("silence"),
        )
    )


def score_journeys(pieces: DataFrame, scans: DataFrame, as_of: datetime) -> DataFrame:
    """Return each piece's surprisals, their sum as `score`, and the top significant one as `reason`."""
    stops = materialize(_build_stops(pieces, scans, as_of))
    signals = materialize(
        _compute_timing_signals(stops).join(
            _compute_route_signals(stops), "imb", "left"
        )
    )
    # Each revisit adds the negative log of the smoothed fraction of journeys that have a revisit.
    revisit_surprisal = signals.agg(
        F.log((F.count("*") + 2) / (F.count_if(F.col("revisits") > 0) + 1))
    )
    signals = signals.withColumn(
        "loop", F.col("revisits") * revisit_surprisal.first()[0]
    )

    surprisals = {
        signal: F.round(coalesce_zero(signal), 4) for signal in ANOMALY_SIGNALS
    }
    max_surprisal = F.greatest(*surprisals.values(), F.lit(SURPRISAL_THRESHOLD))
    reason = first_match(
        {signal: value == max_surprisal for signal, value in surprisals.items()},
        "normal",
    )
    return pieces.join(signals, "imb", "left").select(
        "mailpiece_id",
        "imb",
        coalesce_zero("scans").alias("scans"),
        *(value.alias(f"{signal}_surprise") for signal, value in surprisals.items()),
        F.round(sum(surprisals.values()), 4).alias("score"),
        reason.alias("reason"),
    )


def score_journey_anomalies(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Score every mailpiece for route and timing anomalies and report the main reason.

    `reason` is an unlikely `route`, a `loop`, a `delay` in transit, or `silence` since the last
    scan, which indicates lost mail. It is `normal` if no signal reaches `SURPRISAL_THRESHOLD`.
    """
    return score_journeys(
        read_pieces(spark, data_dir), read_scans(spark, data_dir), as_of
    )

"""Per-piece tracking data derived from scans, used as the first step of the reports and models."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pigeonhole.functions.mail import site, status_in
from pigeonhole.functions.times import timestamp_literal
from pigeonhole.operators.ordered import OrderedGroups, in_order, lag_row
from pigeonhole.operators.skew import salted_join

TRAVEL_ORDER = ("scan_datetime", "delivery_scan_id")


def filter_scans_as_of(scans: DataFrame, as_of: datetime) -> DataFrame:
    """Return the scans at or before `as_of`; later timestamps are caused by clock skew."""
    return scans.where(F.col("scan_datetime") <= timestamp_literal(as_of))


def earliest_scan_time(*statuses: str) -> Column:
    """Return an aggregate expression for the time of the earliest scan with one of `statuses`."""
    return F.min(F.when(status_in(*statuses), F.col("scan_datetime")))


def with_scan_aggregates(
    pieces: DataFrame, scans: DataFrame, **aggregates: Column
) -> DataFrame:
    """Add aggregates of each piece's scans since its statement; null for a piece that has none.

    Only the statement time is joined to the scans. Other piece columns are joined after aggregation.
    """
    statements = pieces.select("imb", "statement_gen_date").distinct()
    summary = (
        salted_join(scans, statements, ["imb"], "delivery_scan_id")
        .where(F.col("scan_datetime") >= F.col("statement_gen_date"))
        .groupBy(*statements.columns)
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
    )
    return pieces.join(summary, statements.columns, "left")


def with_returned(pieces: DataFrame, scans: DataFrame) -> DataFrame:
    """Add `returned`: whether any scan of the piece, at any time, is flagged as returned."""
    returns = (
        scans.where("is_returned")
        .select("imb", F.lit(True).alias("returned"))
        .distinct()
    )
    return pieces.join(returns, "imb", "left").fillna({"returned": False})


def group_journeys(scans: DataFrame) -> OrderedGroups:
    """Add `site` and group the scans by barcode in chronological order."""
    return in_order(scans.withColumn("site", site()), ["imb"], TRAVEL_ORDER)


def build_journey_legs(scans: DataFrame, *lag_columns: str) -> DataFrame:
    """Add the previous scan's time and `lag_columns` as `before`; drop each barcode's first scan."""
    lagged_scans = group_journeys(scans).with_columns(
        before=lag_row("scan_datetime", *lag_columns)
    )
    return lagged_scans.rows().where(F.col("before").isNotNull())


def moves(scans: DataFrame) -> DataFrame:
    """Return the journey legs between two different sites."""
    return (
        build_journey_legs(scans, "site")
        .where(F.col("before.site") != F.col("site"))
        .select(
            "imb",
            F.col("before.site").alias("from_site"),
            F.col("site").alias("to_site"),
            F.col("before.scan_datetime").alias("departed_at"),
            F.col("scan_datetime").alias("arrived_at"),
        )
    )

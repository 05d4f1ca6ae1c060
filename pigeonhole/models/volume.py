"""Forecast daily scan volume per site, fitting all sites at once with aggregations."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pigeonhole.functions.mail import site
from pigeonhole.functions.numbers import coalesce_zero
from pigeonhole.functions.times import to_utc_date
from pigeonhole.scratch import materialize
from pigeonhole.sources.datasets import read_scans

WEEKDAYS = range(7)


@dataclass(frozen=True)
class WeekdayModel:
    """Model a site's scan volume as its recent level times a day-of-week seasonal factor.

    Attributes:
        first_day, last_day: Inclusive training period. Days without scans count as 0.
        half_life_days: Half-life of the exponential decay weights, measured back from `last_day`.
        prior_scans: Smoothing strength: the number of scans a site needs on a weekday for its own
            seasonality to carry the same weight as the network-wide seasonality.
    """

    first_day: date = date(2025, 1, 1)
    last_day: date = date(2025, 4, 8)
    half_life_days: float = 28
    prior_scans: float = 20

    def fit(self, daily_scans: DataFrame) -> DataFrame:
        """Estimate `forecast_scans` per `site` and `weekday` from `scans` per `site` and `day`."""
        weight = F.pow(
            0.5, F.datediff(F.lit(self.last_day), "day") / self.half_life_days
        )
        weighted_scans = [
            F.when(F.weekday("day") == n, F.col("scans") * weight) for n in WEEKDAYS
        ]
        weekday_totals = F.array(
            *(F.nvl(F.sum(scans), F.lit(0.0)) for scans in weighted_scans)
        ).alias("week")
        train_df = daily_scans.where(
            F.col("day").between(self.first_day, self.last_day)
        )

        exposures = self._exposures()
        network_rates = [
            scans / days
            for scans, days in zip(train_df.agg(weekday_totals).first()[0], exposures)
        ]
        network_seasonality = [
            len(network_rates) * rate / (sum(network_rates) or 1)
            for rate in network_rates
        ]

        exposure = F.get(F.lit(exposures), "weekday")
        level = F.avg(F.col("weighted") / exposure).over(Window.partitionBy("site"))
        prior = self.prior_scans * F.get(F.lit(network_seasonality), "weekday")
        seasonality = (F.col("weighted") + prior) / (
            level * exposure + self.prior_scans
        )
        return (
            train_df.groupBy("site")
            .agg(weekday_totals)
            .select("site", F.posexplode("week").alias("weekday", "weighted"))
            .select("site", "weekday", (level * seasonality).alias("forecast_scans"))
        )

    def _exposures(self) -> list[float]:
        """Return the total decay weight of the training days for each weekday."""
        days = (self.last_day - self.first_day).days + 1
        if days < len(WEEKDAYS):
            raise ValueError("training needs at least a week")
        exposures = [0.0 for _ in WEEKDAYS]
        for age in range(days):
            day = self.last_day - timedelta(age)
            exposures[day.weekday()] += 0.5 ** (age / self.half_life_days)
        return exposures


def forecast_site_volume(
    spark: SparkSession,
    data_dir: str,
    model: WeekdayModel = WeekdayModel(),
    days: int = 14,
) -> DataFrame:
    """Return forecast and actual daily scans per site for the days after the training period."""
    start_date = model.last_day + timedelta(1)
    end_date = model.last_day + timedelta(days)
    daily_scans = materialize(
        read_scans(spark, data_dir)
        .groupBy(site().alias("site"), to_utc_date("scan_datetime").alias("day"))
        .agg(F.count("*").alias("scans"))
        .where(F.col("day").between(model.first_day, end_date))
    )
    return (
        model.fit(daily_scans)
        .withColumn("day", F.explode(F.sequence(F.lit(start_date), F.lit(end_date))))
        .where(F.weekday("day") == F.col("weekday"))
        .join(daily_scans.where(F.col("day") >= start_date), ["site", "day"], "left")
        .select(
            "site",
            "day",
            coalesce_zero("scans").alias("actual_scans"),
            F.round("forecast_scans", 6).alias("forecast_scans"),
        )
    )

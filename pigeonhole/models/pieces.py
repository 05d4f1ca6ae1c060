"""Predict delivery time and return risk for new mailpieces.

Pieces dated before the split train the model and later ones are scored. Features use only what is
known when a piece is created, so the scans of a scored piece never leak into its prediction.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pigeonhole.functions.mail import ADDRESS_KEY, address_key, barcode_field, status_in
from pigeonhole.functions.numbers import coalesce_zero
from pigeonhole.functions.text import extract_digits, normalize_text
from pigeonhole.functions.times import to_utc_date, hours_between, timestamp_literal
from pigeonhole.operators.skew import salted_join
from pigeonhole.plans.mail import DEFAULT_AS_OF
from pigeonhole.scratch import materialize
from pigeonhole.sources.datasets import read_pieces, read_scans
from pigeonhole.tracking import filter_scans_as_of, with_returned, with_scan_aggregates

DEFAULT_SPLIT_TIME = datetime(2025, 3, 15)

# Feature hashing bounds the model size regardless of the number of mailers and states.
_HASHED_FEATURES = 2**13
# Number of pieces at which a customer's or address's return rate weighs as much as the global rate.
_PRIOR_PIECES = 5


def predict_hours(pieces: DataFrame) -> DataFrame:
    """Add `predicted_hours` to the pieces that are not marked for `training`.

    Fits a ridge regression on log `actual_hours`, so service, mailer, destination and weekday have
    multiplicative effects and the model estimates the median, which is robust to outliers.
    """
    features = {
        "service": barcode_field("service_type"),
        "mailer": barcode_field("mailer_id"),
        "destination": normalize_text("state"),
        "weekday": F.weekday(to_utc_date("statement_gen_date")).cast("string"),
    }
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=_HASHED_FEATURES
    )
    raw_features_df = pieces.withColumns(features).select(
        "mailpiece_id", "training", "actual_hours", *features
    )
    features_df = hasher.transform(materialize(raw_features_df))
    train_df = features_df.where("training AND actual_hours IS NOT NULL")
    scoring_df = features_df.where("NOT training")
    if train_df.isEmpty():
        return scoring_df.withColumn("predicted_hours", F.lit(None).cast("double"))
    train_df = train_df.withColumn("label", F.log1p("actual_hours"))
    model = LinearRegression(regParam=0.001, maxIter=25, tol=1e-5).fit(train_df)
    hours = F.greatest(F.expm1("prediction"), F.lit(0.0))
    return model.transform(scoring_df).withColumn("predicted_hours", F.round(hours, 4))


def _logit(probability: Column) -> Column:
    return F.log(probability / (1 - probability))


def _with_return_history(
    pieces: DataFrame, keys: Sequence[str], global_rate: float, output_col: str
) -> DataFrame:
    """Add the leave-one-out training return rate by `keys`, as log-odds relative to `global_rate`."""
    history = (
        pieces.where("training")
        .groupBy(*keys)
        .agg(F.count("*").alias("_sent"), F.count_if("returned").alias("_back"))
    )
    training_flag = F.col("training").cast("int")
    sent_count = coalesce_zero("_sent") - training_flag
    returned_count = coalesce_zero("_back") - training_flag * F.col("returned").cast(
        "int"
    )
    smoothed_rate = (returned_count + _PRIOR_PIECES * global_rate) / (
        sent_count + _PRIOR_PIECES
    )
    return (
        salted_join(pieces, history, keys, "mailpiece_id", "left")
        .withColumn(
            output_col,
            _logit(smoothed_rate) - math.log(global_rate / (1 - global_rate)),
        )
        .drop("_sent", "_back")
    )


def predict_risk(pieces: DataFrame) -> DataFrame:
    """Add `risk` to the pieces that are not marked for `training`.

    Fits a logistic regression that predicts `returned` from address completeness and the
    historical return rates of the same customer, address and area.
    """
    routing = barcode_field("routing")
    zip_digits = extract_digits("zip_code")
    address_features = {
        "short_zip": F.length(zip_digits) <= 5,
        "has_unit": F.coalesce(F.trim("address_line_2") != "", F.lit(False)),
        "misrouted": routing != zip_digits,
    }
    features_df = materialize(
        pieces.withColumns(address_features).select(
            "mailpiece_id",
            "training",
            "returned",
            "cust_id",
            *address_key(),
            *address_features,
        )
    )
    global_rate = (
        features_df.where("training")
        .agg(F.avg(F.col("returned").cast("int")))
        .first()[0]
    )
    if global_rate in (None, 0, 1):
        return features_df.where("NOT training").withColumn(
            "risk", F.lit(global_rate).cast("double")
        )

    history_features = {
        "customer_odds": ["cust_id"],
        "address_odds": ADDRESS_KEY,
        "area_odds": ["zip5"],
    }
    for name, keys in history_features.items():
        features_df = materialize(
            _with_return_history(features_df, keys, global_rate, name)
        )
    features_df = VectorAssembler(
        inputCols=[*address_features, *history_features], outputCol="features"
    ).transform(features_df)
    train_df = features_df.where("training").withColumn(
        "label", F.col("returned").cast("double")
    )
    model = LogisticRegression(regParam=0.001, maxIter=25, tol=1e-5).fit(train_df)
    risk = F.get(vector_to_array("probability"), 1)
    return model.transform(features_df.where("NOT training")).withColumn(
        "risk", F.round(risk, 6)
    )


def _split_pieces(spark: SparkSession, data_dir: str, split: datetime) -> DataFrame:
    is_training = F.col("statement_gen_date") < timestamp_literal(split)
    return read_pieces(spark, data_dir).withColumn("training", is_training)


def predict_delivery_time(
    spark: SparkSession,
    data_dir: str,
    split: datetime = DEFAULT_SPLIT_TIME,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Predict the hours from statement to delivery for each piece dated on or after `split`.

    `actual_hours` is included for evaluation, and is null until the piece is delivered.
    """
    deliveries = filter_scans_as_of(read_scans(spark, data_dir), as_of).where(
        status_in("DELIVERED")
    )
    hours = F.min(hours_between("statement_gen_date", "scan_datetime"))
    pieces = with_scan_aggregates(
        _split_pieces(spark, data_dir, split), deliveries, actual_hours=hours
    )
    return predict_hours(pieces).select(
        "mailpiece_id", "actual_hours", "predicted_hours"
    )


def predict_return_risk(
    spark: SparkSession, data_dir: str, split: datetime = DEFAULT_SPLIT_TIME
) -> DataFrame:
    """Predict the return probability for each piece dated on or after `split`.

    High-risk addresses can then be checked before printing. `returned` holds the actual outcome.
    """
    pieces = with_returned(
        _split_pieces(spark, data_dir, split), read_scans(spark, data_dir)
    )
    return predict_risk(pieces).select("mailpiece_id", "returned", "risk")

"""Cluster destination ZIP codes by delivery outcome."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pigeonhole.functions.mail import DELIVERED_STATUSES, zip5
from pigeonhole.scratch import materialize
from pigeonhole.sources.datasets import read_pieces, read_scans
from pigeonhole.tracking import earliest_scan_time


def assign_segments(
    df: DataFrame, feature_cols: Sequence[str], segments: int, seed: int = 0
) -> DataFrame:
    """Add a k-means `segment` column. Identical feature vectors are fit as one weighted point."""
    df = materialize(df)
    points = materialize(
        df.groupBy(*feature_cols).count().sortWithinPartitions(*feature_cols)
    )
    if points.count() < 2:
        return df.withColumn("segment", F.lit(0))
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    kmeans = KMeans(
        k=segments, weightCol="count", predictionCol="segment", maxIter=50, seed=seed
    )
    model = kmeans.fit(assembler.transform(points))
    return model.transform(assembler.transform(df)).drop("features")


def segment_destinations(
    spark: SparkSession, data_dir: str, segments: int = 5
) -> DataFrame:
    """Cluster destination ZIP codes by their return, forwarding and on-time delivery rates.

    ZIP codes in a segment have similar delivery issues and can be handled together. Segment IDs
    are arbitrary labels.
    """
    outcomes = (
        read_scans(spark, data_dir)
        .groupBy("imb")
        .agg(
            F.bool_or("is_returned").alias("returned"),
            F.bool_or("is_forwarded").alias("forwarded"),
            earliest_scan_time(*DELIVERED_STATUSES).alias("delivered_at"),
        )
    )
    share_conditions = {
        "returned_share": F.col("returned"),
        "forwarded_share": F.col("forwarded"),
        "on_time_share": F.col("delivered_at") <= F.col("delivery_sla_date"),
    }
    zip_features = (
        read_pieces(spark, data_dir)
        .join(outcomes, "imb", "left")
        .groupBy(zip5("zip_code").alias("zip5"))
        .agg(
            F.count("*").alias("pieces"),
            *(
                (F.count_if(cond) / F.count("*")).alias(name)
                for name, cond in share_conditions.items()
            ),
        )
    )
    return assign_segments(zip_features, list(share_conditions), segments)

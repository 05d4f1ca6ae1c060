"""SparkSession setup for the CLI. The library itself works with any session."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if the next operator then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Reuse generated code across batches and streams to avoid recompiling it.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every expression slows the planning of each micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("pigeonhole").config(
        map=SETTINGS | dict(settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for name, value in local_settings(spark).items():
        spark.conf.set(name, spark.conf.get(name, value))
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def local_settings(spark: SparkSession) -> dict[str, str]:
    """Return defaults for local mode, where 200 shuffle partitions would be mostly overhead."""
    cores = str(spark.sparkContext.defaultParallelism)
    return {"spark.sql.shuffle.partitions": cores} if is_local(spark) else {}


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply `defaults` for config keys that are not set in the session."""
    unset_keys = [name for name in defaults if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, defaults[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)

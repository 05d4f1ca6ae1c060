"""Data quality checks for the JSON logs: invalid records, schema drift, duplicates and late data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pigeonhole.functions.rules import all_matches
from pigeonhole.functions.times import to_utc_date, epoch_millis
from pigeonhole.operators.constraints import find_duplicate_keys
from pigeonhole.operators.convert import union_all, union_with_labels
from pigeonhole.operators.ordered import in_order, max_before
from pigeonhole.operators.skew import materialize_if_large, salted_join
from pigeonhole.plans.mail import LOG_NAMES, PAYLOAD_SCHEMAS
from pigeonhole.plans.types import TEXT, struct
from pigeonhole.scratch import materialize
from pigeonhole.sources import payloads
from pigeonhole.sources.datasets import open_log, save_as_table
from pigeonhole.sources.logs import Log

# The primary and business keys that should be unique within each log.
UNIQUE_KEYS = {
    "mailpiece_log": ("mailpiece_id", "imb"),
    "scan_log": ("delivery_scan_id",),
}


def _finding_aggregates() -> list[Column]:
    """Return aggregate expressions for a finding's record count and log offset range."""
    return [
        F.count("*").alias("records"),
        F.min("log_offset").alias("first_offset"),
        F.max("log_offset").alias("last_offset"),
    ]


def detect_schema_drift(log: Log) -> DataFrame:
    """Return the missing and unexpected top-level fields in a log's JSON payloads, with counts."""
    expected_fields = F.lit(log.payload.names)
    actual_fields = F.col("found")
    field_diffs = F.create_map(
        F.lit("missing"),
        F.array_except(expected_fields, actual_fields),
        F.lit("unexpected"),
        F.array_except(actual_fields, expected_fields),
    )
    return (
        payloads.decode(
            payloads.find_noncanonical_records(log.read(), log.payload), struct()
        )
        .where(F.col("record").isNotNull())
        .withColumn("found", F.json_object_keys("payload"))
        .select("log_offset", F.explode(field_diffs).alias("problem", "fields"))
        .withColumn("field", F.explode("fields"))
        .groupBy("field", "problem")
        .agg(*_finding_aggregates())
    )


def detect_type_drift(log: Log) -> DataFrame:
    """Return the top-level fields whose type breaks decoding, each with its latest invalid value."""
    records = payloads.find_rejected_records(log.read(), log.payload).where(
        F.col("reason") == "wrong_type"
    )
    type_mismatches = {}
    for field in (f for f in log.payload if f.dataType != TEXT):
        decoded_column = f"_only_{field.name}"
        records = payloads.decode(
            records, struct(**{field.name: field.dataType}), decoded_column
        )
        type_mismatches[field.name] = F.col(decoded_column).isNull()
    raw_value = F.expr("get_json_object(payload, concat('$.', field))")
    return (
        records.withColumn("field", F.explode(all_matches(type_mismatches)))
        .groupBy("field")
        .agg(
            *_finding_aggregates(),
            F.max_by(raw_value, "log_offset").alias("last_value"),
        )
    )


def quarantine_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rejected records from all logs to the quarantine table and return it.

    Each record has a rejection reason: `no_payload`, `not_an_object`, `wrong_type` or `null_key`.
    Raw payloads are preserved so they can be repaired.
    """
    logs = [open_log(spark, data_dir, name) for name in PAYLOAD_SCHEMAS]
    rejects = {
        log.name: payloads.find_rejected_records(log.read(), log.payload, ["imb"])
        for log in logs
    }
    return save_as_table(union_with_labels(rejects, "log_name"), "quarantine")


def check_schema_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the field names in each log with its declared schema.

    Decoding sets missing fields to null and ignores unexpected ones, so a renamed field would
    otherwise go unnoticed.
    """
    drift = {
        name: detect_schema_drift(open_log(spark, data_dir, name))
        for name in PAYLOAD_SCHEMAS
    }
    return union_with_labels(drift, "log_name")


def check_field_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report source log fields with type mismatches so the producer can be fixed."""
    drift = {
        name: detect_type_drift(open_log(spark, data_dir, name))
        for name in LOG_NAMES.values()
    }
    return union_with_labels(drift, "log_name")


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the logs. Multiple distinct versions of a key indicate a conflict.

    Records are compared after decoding, so a redelivery with different JSON formatting counts as
    the same version.
    """
    keys_by_log = {
        open_log(spark, data_dir, name): keys for name, keys in UNIQUE_KEYS.items()
    }
    return union_all(
        find_duplicate_keys(log.usable(), keys, log.payload.names, "log_offset")
        for log, keys in keys_by_log.items()
    )


def orphan_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List logged scans with no match in the mailpiece log. These appear in no document."""
    columns = [
        "log_offset",
        "delivery_scan_id",
        "imb",
        "scan_datetime",
        "delivery_status",
    ]
    scans = materialize_if_large(
        open_log(spark, data_dir, "scan_log").usable("imb").select(*columns)
    )
    pieces = (
        open_log(spark, data_dir, "mailpiece_log")
        .usable("imb")
        .select("imb")
        .distinct()
    )
    return salted_join(scans, pieces, ["imb"], "log_offset", "left_anti").select(
        *columns
    )


def log_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid, duplicate, out-of-order and early-arriving scan log records per day.

    A record is `redelivered` if its id was already logged, `out_of_order` if a later scan of the
    same barcode was already logged, and `before_piece` if it was appended before its mailpiece.
    These three categories can overlap.
    """
    log = open_log(spark, data_dir, "scan_log")
    records = materialize(
        payloads.decode(log.records(), log.payload).select(
            "log_offset",
            "appended_at",
            to_utc_date("appended_at").alias("day"),
            "record.imb",
            "record.delivery_scan_id",
            "record.scan_datetime",
        )
    )
    scans = records.where(F.col("imb").isNotNull())
    has_keys = F.col("imb").isNotNull() & F.col("delivery_scan_id").isNotNull()
    pieces = (
        open_log(spark, data_dir, "mailpiece_log")
        .usable("imb")
        .groupBy("imb")
        .agg(F.min("appended_at").alias("piece_appended_at"))
    )
    # Each DataFrame contributes its own flag columns; one aggregation over the union counts them.
    flag_dfs = [
        records.select(
            "day",
            F.lit(True).alias("record"),
            F.col("imb").isNull().alias("skipped"),
            has_keys.alias("identified"),
        ),
        records.where(has_keys)
        .groupBy("delivery_scan_id")
        .agg(F.min_by("day", "log_offset").alias("day"))
        .select("day", F.lit(True).alias("first_of_id")),
        in_order(scans, ["imb"], ["log_offset"])
        .with_columns(latest_time=max_before(F.col("scan_datetime")))
        .rows()
        .selectExpr("day", "scan_datetime < latest_time AS out_of_order"),
        salted_join(scans, pieces, ["imb"], "log_offset").selectExpr(
            "day", "appended_at < piece_appended_at AS before_piece"
        ),
    ]
    return (
        union_all(flag_dfs)
        .groupBy("day")
        .agg(
            F.count_if("record").alias("records"),
            F.count_if("skipped").alias("skipped"),
            (F.count_if("identified") - F.count_if("first_of_id")).alias("redelivered"),
            F.count_if("out_of_order").alias("out_of_order"),
            F.count_if("before_piece").alias("before_piece"),
        )
    )


def approx_lag_quantiles(
    spark: SparkSession, data_dir: str, accuracy: int = 10_000
) -> DataFrame:
    """Estimate daily quantiles of scan ingestion lag, with a relative rank error of 1/`accuracy`."""
    percentiles = {"p50_lag_ms": 0.5, "p90_lag_ms": 0.9, "p99_lag_ms": 0.99}
    lag_ms = F.try_subtract(epoch_millis("appended_at"), "scan_datetime")
    return (
        open_log(spark, data_dir, "scan_log")
        .usable("imb", "scan_datetime")
        .select(to_utc_date("appended_at").alias("day"), lag_ms.alias("lag"))
        .groupBy("day")
        .agg(
            F.count("*").alias("records"),
            F.percentile_approx("lag", list(percentiles.values()), accuracy).alias(
                "quantiles"
            ),
            F.max("lag").alias("max_lag_ms"),
        )
        .select(
            "day",
            "records",
            *(
                F.get("quantiles", index).alias(name)
                for index, name in enumerate(percentiles)
            ),
            "max_lag_ms",
        )
    )

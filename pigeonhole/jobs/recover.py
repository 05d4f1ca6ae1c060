"""Recover missing log rows by backfilling skipped rows and redriving malformed records.

Only ids at or below the cursor that have no valid record are appended, so both jobs are idempotent
and neither affects the next poll. Recovered rows go at the end of the log, like any late-arriving
row. The jobs write to the log, so they must not run concurrently with a poll.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, MapType

from pigeonhole.functions.nesting import pushdown_barrier, last_element
from pigeonhole.functions.rules import all_of
from pigeonhole.functions.times import epoch_millis
from pigeonhole.jobs.extract import to_log_records, get_current_cursor, open_feed
from pigeonhole.operators.compact import get_latest_rows
from pigeonhole.operators.constraints import first_violation
from pigeonhole.plans.mail import SCANS
from pigeonhole.plans.spec import TableSpec
from pigeonhole.plans.types import BOOLEAN, TEXT, TIMESTAMP_NTZ
from pigeonhole.scratch import materialize
from pigeonhole.sources import payloads
from pigeonhole.sources.logs import Log
from pigeonhole.sources.relational import IdRange, SourceTable

_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_UTC_TIMESTAMP_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z?\z"
)


def _parse_wire_value(text: Column, data_type: DataType) -> Column:
    """Parse `text` into the wire type for `data_type`, or null if it is invalid or ambiguous."""
    if data_type == TEXT:
        return text
    integer_text = F.when(text.rlike(_INTEGER_PATTERN), text)
    if data_type == TIMESTAMP_NTZ:
        timestamp = F.when(text.rlike(_UTC_TIMESTAMP_PATTERN), text).try_cast(
            TIMESTAMP_NTZ
        )
        return F.coalesce(integer_text.try_cast("long"), epoch_millis(timestamp))
    if data_type == BOOLEAN:
        return (
            F.when(text == "true", 1)
            .when(text == "false", 0)
            .otherwise(integer_text.try_cast("int"))
        )
    return integer_text.try_cast(data_type)


def repair_records(rejects: DataFrame, spec: TableSpec) -> DataFrame:
    """Leniently reparse rejected records into rows in wire types, keeping their offsets.

    Accepts case-insensitive field names, quoted integers, boolean flags and ISO timestamps. A
    record is dropped if any value cannot be parsed or the row violates a source constraint.
    """
    entries = F.map_entries(F.from_json("payload", MapType(TEXT, TEXT)))

    def get_raw_field(name: str) -> Column:
        matches = F.filter(
            "entries", lambda entry: F.lower(entry["key"]) == name.lower()
        )
        return last_element(matches)["value"].alias(name)

    parsed_columns = {
        f.name: _parse_wire_value(F.col(f.name), f.dataType) for f in spec.schema
    }
    return (
        rejects.where(F.col("reason").isin("wrong_type", "null_key"))
        .withColumn("entries", entries)
        .select(
            "log_offset",
            pushdown_barrier(F.struct(*map(get_raw_field, parsed_columns))).alias(
                "sent"
            ),
        )
        .select("log_offset", "sent.*")
        .where(
            all_of(
                F.col(name).isNull() | value.isNotNull()
                for name, value in parsed_columns.items()
            )
        )
        .withColumns(parsed_columns)
        .where(F.col(spec.id_column).isNotNull() & first_violation(spec).isNull())
    )


def _append_recovered_rows(df: DataFrame, log: Log, spec: TableSpec) -> DataFrame:
    id_column = spec.id_column
    cursor = get_current_cursor(log, spec.id_column)
    logged_ids = log.usable(spec.business_key or id_column).select(id_column).distinct()
    missing_rows = materialize(
        df.where(F.col(id_column) <= cursor).join(logged_ids, id_column, "left_anti")
    )
    id_range = IdRange(*missing_rows.agg(F.min(id_column), F.max(id_column)).first())
    previous_write = log.last_write()
    if id_range.low is not None:
        records = to_log_records(
            missing_rows.select(*spec.schema.names),
            id_column,
            id_range,
            log.next_offset(),
        )
        log.append(records, properties={"cursor": cursor})
    return payloads.usable(log.read_since(previous_write), log.payload).select(
        *spec.schema.names
    )


def backfill_missed_rows(source: SourceTable, log: Log) -> DataFrame:
    """Append and return the source rows at or below the cursor that are missing from the log."""
    return _append_recovered_rows(source.read(), log, source.spec)


def redrive(log: Log, spec: TableSpec) -> DataFrame:
    """Append a corrected record for each repairable reject, and return the recovered rows."""
    rejects = payloads.find_rejected_records(
        log.read(), log.payload, [spec.business_key or spec.id_column]
    )
    repaired = get_latest_rows(
        repair_records(rejects, spec), [spec.id_column], "log_offset"
    )
    return _append_recovered_rows(repaired, log, spec)


def resend_missed_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the scan log with the source scans that have no valid log record."""
    return backfill_missed_rows(*open_feed(spark, data_dir, SCANS))


def redrive_scan_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair and re-append the scan log's malformed records, without querying the source."""
    _, log = open_feed(spark, data_dir, SCANS)
    return redrive(log, SCANS)

"""Helpers for the data directory, which stores each built-in query input as `<name>.parquet`.

The directory is read-only. Jobs that write use working copies in the cluster's shared folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pigeonhole.plans import mail, orders
from pigeonhole.plans.spec import TableSpec
from pigeonhole.scratch import new_scratch_folder
from pigeonhole.sinks.tables import AppendTable, KeyedTable
from pigeonhole.sources.logs import Log
from pigeonhole.sources.relational import SourceTable

SCHEMAS = {
    mail.MAILPIECES.name: mail.MAILPIECES.schema,
    mail.SCANS.name: mail.SCANS.schema,
    "stored_documents": mail.DOCUMENT_SCHEMA,
    **{name: mail.request_schema(table) for name, table in mail.INTAKE_TABLES.items()},
    "orders": orders.ORDERS_SCHEMA,
    "lineitem": orders.LINES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, without schema inference."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the mailpiece source table."""
    return read_table(spark, data_dir, mail.MAILPIECES.name)


def read_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivery scan source table."""
    return read_table(spark, data_dir, mail.SCANS.name)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored documents."""
    return read_table(spark, data_dir, "stored_documents")


def open_source(spark: SparkSession, data_dir: str, spec: TableSpec) -> SourceTable:
    """Open a source table for the extraction jobs."""
    return SourceTable(spark, spec, table_path(data_dir, spec.name))


def open_log(spark: SparkSession, data_dir: str, name: str) -> Log:
    """Open a working copy of a log."""
    path = new_scratch_folder(spark, name)
    base = table_path(data_dir, name)
    return Log(spark, path, name, mail.PAYLOAD_SCHEMAS[name], base)


def open_source_logs(spark: SparkSession, data_dir: str) -> tuple[Log, Log]:
    """Open working copies of the mailpiece log and the scan log."""
    return open_log(spark, data_dir, "mailpiece_log"), open_log(
        spark, data_dir, "scan_log"
    )


def open_changelog(spark: SparkSession, path: str) -> Log:
    """Open the changelog of mail document versions at `path`, keyed by barcode."""
    return Log(
        spark,
        path,
        "document_log",
        mail.PAYLOAD_SCHEMAS["document_log"],
        key_column="imb_key",
    )


def copy_documents(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> KeyedTable:
    """Open a working copy of the stored documents in `work_dir`, or in a new scratch folder."""
    path = (
        f"{work_dir}/documents" if work_dir else new_scratch_folder(spark, "documents")
    )
    base = table_path(data_dir, "stored_documents")
    return KeyedTable(
        spark, path, mail.DOCUMENT_SCHEMA, ["imb"], base, mail.RETENTION.date_column
    )


def new_keyed_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    keys: Sequence[str],
    day_column: str | None = None,
) -> KeyedTable:
    """Create an empty keyed table in a new scratch folder."""
    return KeyedTable(
        spark, new_scratch_folder(spark, name), schema, keys, day_column=day_column
    )


def new_append_table(spark: SparkSession, name: str, schema: StructType) -> AppendTable:
    """Create an empty append-only table in a new scratch folder."""
    return AppendTable(spark, new_scratch_folder(spark, name), schema)


def save_as_table(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a new table in the shared folder and read it back."""
    table = new_append_table(df.sparkSession, name, df.schema)
    table.append(df)
    return table.read()

"""Export documents as files ready for archiving or bulk loading into a document store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pigeonhole.plans.mail import scans_as_json
from pigeonhole.scratch import new_scratch_folder
from pigeonhole.sources.datasets import read_documents

DOCUMENTS_PER_FILE = 250_000


def export_json(
    documents: DataFrame, path: str, max_records_per_file: int = DOCUMENTS_PER_FILE
) -> DataFrame:
    """Write gzipped JSON Lines with explicit nulls to a new directory, and read the result back.

    Gzip files are not splittable, so they are kept small enough to load in parallel.
    """
    writer = documents.write.option("maxRecordsPerFile", max_records_per_file)
    writer.json(path, compression="gzip", ignoreNullFields=False)
    return documents.sparkSession.read.json(path, documents.schema, mode="FAILFAST")


def export_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all stored documents as JSON Lines, and return them as read back from the export."""
    exported = export_json(
        read_documents(spark, data_dir), new_scratch_folder(spark, "export")
    )
    return scans_as_json(exported)

"""Schemas, readers and preprocessing settings for the corpus tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pigeonhole.sources.datasets import table_path

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "pages": "page_id long, url string, html string",
}
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

SOURCE_WEIGHTS = (5, 2, 1)
END_OF_DOCUMENT = 2


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `label` of each labeled document: 1 for high quality, 0 for low quality."""
    return read_corpus(spark, data_dir, "labels").select(
        "doc_id", F.col("quality").alias("label")
    )


def is_held_out(num_folds: int) -> Column:
    """Flag one in `num_folds` documents as held out, by CRC32 of the id. False for null ids."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(1)

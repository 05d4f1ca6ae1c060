"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, data_dir)`. All but the last return only the columns of the
`documents` table. See each stage's operator for how it handles nulls, empty text and duplicate
rows. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pigeonhole.llm.corpus import (
    DOCUMENT_COLUMNS,
    END_OF_DOCUMENT,
    SOURCE_WEIGHTS,
    quality_labels,
    read_corpus,
)
from pigeonhole.llm.jaccard_join import drop_near_duplicates
from pigeonhole.llm.mixing import cyclic_weights, mix, repeat
from pigeonhole.llm.packing import pack_documents
from pigeonhole.llm.quality_rules import QualityRules
from pigeonhole.llm.substring_dedup import remove_duplicate_substrings
from pigeonhole.llm.words import word_count
from pigeonhole.scratch import materialize


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Filter documents using quality rules learned from the labels in `data_dir`."""
    rules = QualityRules.learn(docs, quality_labels(spark, data_dir))
    return (
        rules.judge(docs.select(*DOCUMENT_COLUMNS))
        .where("kept")
        .select(*DOCUMENT_COLUMNS)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the lowest id in each cluster."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate substrings, keeping first occurrences, and drop documents that lose all words."""
    deduped_df = remove_duplicate_substrings(docs.select(*DOCUMENT_COLUMNS))
    retained_df = deduped_df.where("n_removed = 0 OR n_removed < n_words")
    n_chars = F.expr("if(n_removed = 0, n_chars, length(text))")
    return retained_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample documents by source weight, emitting zero to three copies of each."""
    mixed_df = mix(
        docs, cyclic_weights(docs, SOURCE_WEIGHTS), word_count(F.col("text"))
    )
    return repeat(mixed_df).select(*DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack each row's token ids into 4096-token sequences, returning chunks and their positions."""
    return pack_documents(docs, END_OF_DOCUMENT)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("jaccard_join", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the corpus in `data_dir`, materializing each result to shared storage."""
    docs = read_corpus(spark, data_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs

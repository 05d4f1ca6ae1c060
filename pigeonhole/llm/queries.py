"""Predefined queries, each applying one operator to a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pigeonhole.llm.corpus import (
    END_OF_DOCUMENT,
    SOURCE_WEIGHTS,
    is_held_out,
    quality_labels,
    read_corpus,
)
from pigeonhole.llm.hamming_search import find_nearest_codes, sign_code
from pigeonhole.llm.jaccard_join import find_near_duplicate_groups
from pigeonhole.llm.language_model import attention_scores
from pigeonhole.llm.mixing import cyclic_weights, mix
from pigeonhole.llm.packing import pack_documents
from pigeonhole.llm.quality_classifier import QualityClassifier
from pigeonhole.llm.quality_rules import QualityRules
from pigeonhole.llm.substring_dedup import remove_duplicate_substrings
from pigeonhole.llm.unigram import unigram_scores
from pigeonhole.llm.web_archives import read_archives, write_archives
from pigeonhole.llm.words import normalize_whitespace, word_count
from pigeonhole.scratch import materialize, new_scratch_folder


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a corpus-sized mix, including repeats."""
    size_col = word_count(F.col("text")).alias("size")
    doc_sizes = materialize(
        read_corpus(spark, data_dir).select("doc_id", "source", size_col)
    )
    return mix(
        doc_sizes, cyclic_weights(doc_sizes, SOURCE_WEIGHTS), F.col("size")
    ).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "inclusion",
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 10, every: int = 100
) -> DataFrame:
    """Find the `k` nearest embeddings by sign-bit Hamming distance for ids divisible by `every`."""
    codes = read_corpus(spark, data_dir, "embeddings").select(
        F.col("vec_id").alias("id"), sign_code(F.col("embedding")).alias("code")
    )
    return find_nearest_codes(codes, codes.where(F.col("id") % every == 0), k)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least 0.8 on five-word shingles."""
    return find_near_duplicate_groups(read_corpus(spark, data_dir))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences and return each chunk's position and checksum."""
    return pack_documents(read_corpus(spark, data_dir), END_OF_DOCUMENT).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word passages and return word counts and a digest of each remaining text."""
    deduplicated = remove_duplicate_substrings(
        read_corpus(spark, data_dir).select("doc_id", "text")
    )
    digest = F.sha2(normalize_whitespace(F.col("text")), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out a third of the labels.

    The only metadata feature is the log-bucketed document length, so the model cannot score
    documents by their language or source name.
    """
    documents = read_corpus(spark, data_dir)
    held_out = is_held_out(3)
    labels = quality_labels(spark, data_dir).where(~held_out)
    classifier = QualityClassifier.learn(
        documents, labels, metadata=["floor(log2(n_chars))"]
    )
    predicted = (F.col("score") >= 0.5).cast("int")
    return classifier.score(documents).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and read the records back, failing on any corrupt record."""
    archive_dir = new_scratch_folder(spark, "archives")
    write_archives(read_corpus(spark, data_dir, "pages"), archive_dir)
    return read_archives(spark, archive_dir).selectExpr(
        "bigint(headers['warc-page-id']) AS page_id",
        """if(record_type = 'revisit', bigint(http_headers['content-length']), length(payload))
           AS payload_bytes""",
        "payload_digest",
        """if(problem IS NULL, record_type, raise_error(concat_ws(' ', problem, file, offset)))
           AS record_type""",
        "bigint(headers['warc-refers-to-page-id']) AS refers_to",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed and learned rules."""
    documents = read_corpus(spark, data_dir).select("doc_id", "text")
    rules = QualityRules.learn(documents, quality_labels(spark, data_dir))
    return rules.judge(documents).drop("text")


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return document log10 probabilities from unigram and attention models, with a 20% holdout."""
    documents = read_corpus(spark, data_dir).select(
        "doc_id",
        "text",
        is_held_out(5).alias("held_out"),
        F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("document"),
    )
    is_training = ~F.col("held_out")
    baseline_scores = unigram_scores(documents, is_training)
    model_scores = attention_scores(documents, is_training).select(
        "document", "score", "n_subwords"
    )
    return baseline_scores.join(
        model_scores.dropDuplicates(["document"]), "document"
    ).drop("document")

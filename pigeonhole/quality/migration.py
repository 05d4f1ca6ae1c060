"""Migration validation: row counts, outcome counts, barcode reconciliation and field checks."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from pigeonhole.functions.mail import document_outcome, outcome
from pigeonhole.functions.nesting import array_length
from pigeonhole.functions.numbers import coalesce_zero, share_of_total
from pigeonhole.functions.rules import all_matches
from pigeonhole.functions.text import normalize_text
from pigeonhole.functions.times import to_utc_date
from pigeonhole.operators.convert import union_with_labels, to_wire
from pigeonhole.operators.documents import deduplicate_parents
from pigeonhole.operators.nest import child_element, flat_parent_columns
from pigeonhole.operators.ordered import top_per_group
from pigeonhole.plans.mail import (
    DEFAULT_AS_OF,
    DOCUMENT_SCHEMA,
    MAIL_DOCUMENT,
    PAYLOAD_SCHEMAS,
    RETENTION,
)
from pigeonhole.plans.spec import Retention
from pigeonhole.scratch import materialize
from pigeonhole.sinks.tables import KeyedTable
from pigeonhole.sources.datasets import (
    copy_documents,
    open_log,
    read_documents,
    read_pieces,
    read_scans,
    read_table,
)

logger = logging.getLogger(__name__)


def _leaf_types(data_type: DataType, path: str = "") -> dict[str, str]:
    if isinstance(data_type, ArrayType):
        return _leaf_types(data_type.elementType, f"{path}[]")
    if isinstance(data_type, StructType):
        nested = (
            _leaf_types(f.dataType, f"{path}.{f.name}".lstrip(".")) for f in data_type
        )
        return {name: leaf for leaves in nested for name, leaf in leaves.items()}
    return {path: data_type.simpleString()}


def find_schema_mismatches(actual: StructType, expected: StructType) -> list[str]:
    """Describe each missing, unexpected or incorrectly typed field, including nested fields."""
    actual_types = _leaf_types(actual)
    expected_types = _leaf_types(expected)
    return [
        f"{name}: expected {expected_types.get(name, 'nothing')}, found {actual_types.get(name, 'nothing')}"
        for name in expected_types | actual_types
        if actual_types.get(name) != expected_types.get(name)
    ]


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each table in a `rows` column."""
    counts = {name: df.agg(F.count("*").alias("rows")) for name, df in tables.items()}
    return union_with_labels(counts, "table_name")


def piece_outcomes(pieces: DataFrame, scans: DataFrame) -> DataFrame:
    """Derive the `outcome` of each source piece from its scan with the highest ID."""
    last_scans = scans.groupBy("imb").agg(
        F.max_by(F.struct("delivery_status"), "delivery_scan_id").alias("last")
    )
    piece_outcome = outcome(F.col("last").isNotNull(), F.col("last.delivery_status"))
    return pieces.join(last_scans, "imb", "left").select(piece_outcome.alias("outcome"))


def compare_outcomes(
    pieces: DataFrame, scans: DataFrame, documents: DataFrame, is_retained: Column
) -> DataFrame:
    """Compare source and target counts and shares per outcome for rows matching `is_retained`."""
    outcomes_by_side = {
        "source": piece_outcomes(pieces.where(is_retained), scans),
        "target": documents.where(is_retained).select(
            document_outcome().alias("outcome")
        ),
    }
    counts = materialize(
        union_with_labels(outcomes_by_side, "side")
        .groupBy("outcome")
        .agg(
            F.count_if(F.col("side") == "source").alias("source_pieces"),
            F.count_if(F.col("side") == "target").alias("target_documents"),
        )
    )
    return counts.withColumns(
        {
            "difference": F.col("target_documents") - F.col("source_pieces"),
            "source_share": share_of_total(counts, "source_pieces"),
            "target_share": share_of_total(counts, "target_documents"),
        }
    )


@dataclass(frozen=True)
class ValidationResult:
    """The result of `validate`: total rows per table, and the comparison per outcome."""

    totals: Mapping[str, int]
    outcomes: DataFrame

    def counts_agree(self) -> bool:
        """Return whether source and target counts of unexpired pieces match for every outcome."""
        return self.outcomes.where(F.col("difference") != 0).isEmpty()


def validate(
    pieces: DataFrame,
    scans: DataFrame,
    target: KeyedTable,
    as_of: datetime,
    retention: Retention = RETENTION,
) -> ValidationResult:
    """Compare a document table with its source. Raise `TypeError` on a target schema mismatch."""
    if mismatches := find_schema_mismatches(target.written_schema(), DOCUMENT_SCHEMA):
        raise TypeError(
            "the target does not hold mail documents: " + "; ".join(mismatches)
        )
    documents = target.read()
    tables = {"mailpieces": pieces, "delivery_scans": scans, "documents": documents}
    totals = dict(row_counts(tables).collect())
    logger.info("total rows: %s", totals)
    return ValidationResult(
        totals, compare_outcomes(pieces, scans, documents, retention.keeps(as_of))
    )


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows at each pipeline stage: the source tables, the logs and the target."""
    names = ("mailpieces", "delivery_scans", "stored_documents")
    tables = {name: read_table(spark, data_dir, name) for name in names}
    return row_counts(
        tables
        | {name: open_log(spark, data_dir, name).read() for name in PAYLOAD_SCHEMAS}
    )


def outcome_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of source pieces per final outcome, including expired pieces."""
    outcomes = piece_outcomes(read_pieces(spark, data_dir), read_scans(spark, data_dir))
    counts = materialize(outcomes.groupBy("outcome").agg(F.count("*").alias("pieces")))
    return counts.withColumn("share", share_of_total(counts, "pieces"))


def validate_migration(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Validate the target schema, then compare source and target counts per final outcome.

    A piece's outcome is the status of its last scan. Expired pieces are excluded on both sides, so
    every `difference` is 0 after a complete migration.
    """
    pieces = read_pieces(spark, data_dir)
    scans = read_scans(spark, data_dir)
    return validate(pieces, scans, copy_documents(spark, data_dir), as_of).outcomes


def reconcile_counts(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Reconcile source and target barcode counts, accounting for retention.

    A barcode is `matched`, `missing` from the target, absent as expected because it has `expired`,
    `extra` in the target, or `unswept` if it is still in the target past its retention period.
    """
    is_retained = RETENTION.keeps(as_of)
    source_df = read_pieces(spark, data_dir).select(
        "imb", "mailpiece_id", is_retained.alias("piece_live")
    )
    target_df = read_documents(spark, data_dir).select(
        "imb", is_retained.alias("document_live")
    )
    piece_live = F.col("piece_live")
    document_live = F.col("document_live")
    categories = {
        "matched": document_live & piece_live.isNotNull(),
        "missing": document_live.isNull() & piece_live,
        "expired": document_live.isNull() & ~piece_live,
        "extra": document_live & piece_live.isNull(),
        "unswept": ~document_live,
    }
    return (
        deduplicate_parents(source_df, MAIL_DOCUMENT)
        .join(target_df, "imb", "full")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in categories.items()
            )
        )
        .unpivot([], list(categories), "category", "barcodes")
    )


def find_document_mismatches(
    documents: DataFrame, pieces: DataFrame, scans: DataFrame
) -> DataFrame:
    """Return mismatch details for each document that differs from its source rows.

    Stored scans are exploded and joined to source scans, and only counts are aggregated. This
    avoids building the expected scan array for each barcode.
    """
    spec = MAIL_DOCUMENT
    parent_struct = F.struct(*spec.parent_columns)
    expected = (
        deduplicate_parents(pieces, spec)
        .withColumns({name: to_utc_date(name) for name in spec.dates})
        .select("imb", parent_struct.alias("expected"))
    )
    scan_ids = F.col("scans.delivery_scan_id")
    stored = documents.select(*flat_parent_columns(spec), "scans").select(
        "imb",
        parent_struct.alias("stored"),
        array_length("scans").alias("stored_scans"),
        scan_ids.eqNullSafe(F.sort_array(scan_ids)).alias("in_id_order"),
    )
    exploded_scans = documents.select("imb", F.explode("scans").alias("scan"))
    matched_counts = (
        to_wire(scans)
        .select("imb", child_element(spec).alias("scan"))
        .join(exploded_scans, ["imb", "scan"], "left_semi")
        .groupBy("imb")
        .agg(F.count("*").alias("matched_scans"))
    )
    source_counts = scans.groupBy("imb").agg(F.count("*").alias("source_scans"))

    field_differs = {
        n: ~F.col("stored")[n].eqNullSafe(F.col("expected")[n])
        for n in spec.parent_columns
    }
    missing_count = coalesce_zero("source_scans") - coalesce_zero("matched_scans")
    extra_count = F.col("stored_scans") - coalesce_zero("matched_scans")
    return (
        stored.join(expected, "imb")
        .join(source_counts, "imb", "left")
        .join(matched_counts, "imb", "left")
        .select(
            "imb",
            all_matches(field_differs).alias("wrong_fields"),
            missing_count.alias("missing_scans"),
            extra_count.alias("extra_scans"),
            ((missing_count + extra_count == 0) & ~F.col("in_id_order")).alias(
                "misordered"
            ),
        )
        .where(
            "size(wrong_fields) > 0 OR missing_scans + extra_scans > 0 OR misordered"
        )
    )


def verify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every stored document's fields and nested scans against the source tables.

    Returns documents with mismatched fields, missing or extra scans, or matching scans in the
    wrong order. A modified scan counts as both missing and extra.
    """
    pieces = read_pieces(spark, data_dir)
    scans = read_scans(spark, data_dir)
    return find_document_mismatches(read_documents(spark, data_dir), pieces, scans)


def audit_sample(
    spark: SparkSession, data_dir: str, per_outcome: int = 20
) -> DataFrame:
    """Return a deterministic sample of documents, stratified by outcome, with sampling weights.

    Selecting the smallest barcode hashes gives the same documents for manual review on every run.
    Stratifying ensures that rare outcomes are represented.
    """
    documents = read_documents(spark, data_dir).select(
        "imb",
        normalize_text(document_outcome()).alias("outcome"),
        F.sha2("imb", 256).alias("ticket"),
    )
    populations = documents.groupBy("outcome").agg(F.count("*").alias("population"))
    weight = F.col("population") / F.least("population", F.lit(per_outcome))
    return (
        top_per_group(documents, ["outcome"], ["ticket"], per_outcome, "draw")
        .join(populations, "outcome")
        .select("imb", "outcome", "ticket", "population", weight.alias("weight"))
    )

"""Exact Jaccard similarity join on word shingles, and near-duplicate grouping based on it.

Documents with identical shingle sets are first deduplicated into one set, identified by their
smallest id. Candidate pairs come from `overlap_join` and are verified against the full sets.

A text that is null or has no words yields an empty set and matches nothing. Long texts are not
truncated. Rows with a null id are excluded from matching, since pairs refer to ids. Rows with the
same id each get an output row, and the matches of all their texts are attributed to that id. Other
columns do not affect matching.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pigeonhole.llm.frames import carried, settled, unpack_passthrough
from pigeonhole.llm.overlap_join import (
    build_bucket_entries,
    find_cross_group_candidates,
    find_leader_candidates,
    choose_size_boundary,
)
from pigeonhole.llm.shingles import SimilarityConfig, profile_documents
from pigeonhole.operators.graph import connected_components
from pigeonhole.operators.skew import salted_join
from pigeonhole.scratch import materialize


@dataclass(frozen=True)
class _PreparedSets:
    """Join inputs: documents, distinct shingle sets that may match, and their bucket entries."""

    similarity: SimilarityConfig
    documents: DataFrame
    sets: DataFrame
    entries: DataFrame

    @classmethod
    def of(
        cls, documents: DataFrame, similarity: SimilarityConfig, boundary: int | None
    ) -> _PreparedSets:
        profiled = materialize(profile_documents(documents, similarity))
        sets = materialize(
            profiled.where("doc_id IS NOT NULL AND profile IS NOT NULL")
            .groupBy("digest", F.col("n_shingles").alias("size"))
            .agg(F.min("doc_id").alias("id"), F.any_value("profile").alias("profile"))
            .select("id", "digest", "size", "profile.*")
        )
        if boundary is None:
            boundary = choose_size_boundary(sets, similarity)
        entries = build_bucket_entries(sets, similarity, boundary)
        return cls(similarity, profiled.drop("profile"), sets, entries)

    def verified(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs that meet the threshold. The join is salted as `other` may be skewed."""
        set_struct = F.struct("size", "shared", "rarity")
        other_sets = self.sets.select(
            F.col("id").alias("other"), set_struct.alias("theirs")
        )
        joined = salted_join(materialize(pairs), other_sets, ["other"], "id").join(
            self.sets, "id"
        )
        overlaps = materialize(
            joined.selectExpr(
                "id",
                "other",
                "size",
                "theirs.size AS other_size",
                "theirs.rarity AS other_rarity",
                "size(array_intersect(shared, theirs.shared)) AS common",
            )
        )
        return overlaps.where(
            self.similarity.reached(*map(F.col, ("common", "size", "other_size")))
        )

    def with_set_columns(self, by_digest: DataFrame) -> DataFrame:
        """Left-join the per-set columns in `by_digest` onto the documents."""
        return salted_join(self.documents, by_digest, ["digest"], "doc_id", "left")


def find_similar_pairs(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    boundary: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the document-to-set mapping.

    Pairs have `set_id`, a smaller `other_set_id`, and their `jaccard` index. The mapping has
    `doc_id`, `n_shingles` and `set_id`. The pair count is quadratic in the size of a near-duplicate
    group; `find_near_duplicate_groups` avoids enumerating them. `boundary` overrides the cost-based
    size boundary between light and heavy sets.
    """
    prepared = _PreparedSets.of(documents, similarity, boundary)
    singleton_groups = prepared.entries.withColumn("group", F.col("id"))
    pairs = prepared.verified(
        find_cross_group_candidates(singleton_groups, prepared.sets, similarity)
    ).selectExpr(
        "id AS set_id",
        "other AS other_set_id",
        "common / (size + other_size - common) AS jaccard",
    )
    members = prepared.with_set_columns(
        prepared.sets.select("digest", "id")
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "if(doc_id IS NULL, NULL, coalesce(id, doc_id)) AS set_id",
    )
    return pairs, members


def _find_spanning_edges(prepared: _PreparedSets) -> DataFrame:
    """Return a subset of the similar pairs that yields the same connected components.

    Each set is first compared with the leaders of its buckets. Sets that match the same leader are
    already connected, so only the remaining pairs in each bucket need to be checked.
    """
    leader_pairs = prepared.verified(
        find_leader_candidates(prepared.entries, prepared.similarity)
    )
    best_leader = F.min(F.struct("other_rarity", "other"))["other"]
    groups = leader_pairs.groupBy("id").agg(best_leader.alias("group"))
    grouped = prepared.entries.join(groups, "id", "left")
    grouped = materialize(grouped.withColumn("group", F.coalesce("group", "id")))
    cross_group_pairs = prepared.verified(
        find_cross_group_candidates(grouped, prepared.sets, prepared.similarity)
    )
    return leader_pairs.unionByName(cross_group_pairs).selectExpr(
        "id AS src", "other AS dst"
    )


def _find_components(
    documents: DataFrame, similarity: SimilarityConfig, boundary: int | None
) -> DataFrame:
    def build_components() -> DataFrame:
        prepared = _PreparedSets.of(documents, similarity, boundary)
        labeled_sets = prepared.sets.join(
            connected_components(_find_spanning_edges(prepared)), "id", "left"
        )
        by_digest = materialize(
            labeled_sets.selectExpr("digest", "coalesce(component, id) AS component")
        )
        return prepared.with_set_columns(by_digest).selectExpr(
            "doc_id",
            "text_hash",
            "n_shingles",
            "if(doc_id IS NULL, NULL, coalesce(component, doc_id)) AS component_id",
        )

    return settled(documents.sparkSession, build_components)


def find_near_duplicate_groups(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    boundary: int | None = None,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id` (its component's smallest id)."""
    return _find_components(documents, similarity, boundary).drop("text_hash")


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns.

    Rows with the same id and text are deduplicated.
    """
    duplicates = _find_components(documents, similarity, None).where(
        "component_id < doc_id"
    )
    join_keys = ["doc_id", "text_hash"]
    keyed = documents.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), carried(documents)
    )
    return unpack_passthrough(
        keyed.join(duplicates, join_keys, "left_anti").dropDuplicates(join_keys)
    )

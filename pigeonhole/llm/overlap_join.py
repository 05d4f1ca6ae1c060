"""Find sets whose prefixes share `c` shingles, using the cheaper strategy for each prefix length.

This is the size-aware join of Deng, Tao and Li, "Overlap Set Similarity Joins with Theoretical
Guarantees" (2018). A light set (one with a short prefix) enumerates all its subsets of `c` shingles
and is joined to the light sets that share a subset. A heavy set scans the inverted list of each of
its shingles and counts its co-occurrences with every other set. Subsets and inverted lists are both
called buckets here. Each collision gives a pair votes: one in an inverted list, and all `c` in a
subset bucket.

Sets have an `id`, a `size` and the profile fields (see `shingles.profile_documents`).
"""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pigeonhole.llm.shingles import PARITY_WORDS, SimilarityConfig
from pigeonhole.operators.skew import salted_join
from pigeonhole.scratch import materialize

# Shuffling one subset costs about as much as scanning this many inverted list entries.
_SUBSET_COST = 100
# Prefixes with more subsets than this are heavy regardless of cost, which bounds the shuffle size.
_MAX_SUBSETS = 500
_TILE_SIDE = 2048


def choose_size_boundary(sets: DataFrame, similarity: SimilarityConfig) -> int:
    """Choose the maximum prefix length for light sets that minimises the estimated cost.

    A heavy set costs the total length of its inverted lists. A light set costs a shuffle and a
    bucket scan per subset. Bucket sizes are estimated assuming that shingles are independent.
    """
    c = similarity.overlap
    length = F.least(F.size("prefix"), F.lit(_MAX_SUBSETS + c + 1)).alias("length")
    length_stats = sorted(
        sets.groupBy(length).agg(F.count("*"), F.sum("list_lengths")).collect()
    )
    num_sets = sum(count for _, count, _ in length_stats)
    savings = {0: 0.0}
    for length, count, scan_cost in length_stats:
        if (num_subsets := math.comb(length, c)) <= _MAX_SUBSETS:
            bucket_size = (
                num_sets * min(1, scan_cost / (count * length * num_sets)) ** c
            )
            savings[length] = scan_cost - count * num_subsets * (
                _SUBSET_COST + bucket_size
            )
    cumulative_savings = dict(zip(savings, accumulate(savings.values())))
    return max(cumulative_savings, key=cumulative_savings.get)


def build_bucket_entries(
    sets: DataFrame, similarity: SimilarityConfig, boundary: int
) -> DataFrame:
    """Return one entry per set and bucket. Only entries with nonzero `votes` probe for matches.

    Light sets are also added to the inverted lists so that heavy sets can find them. `reach` is an
    upper bound on the overlap with another set, given that this bucket holds one of their first `c`
    common shingles.
    """
    c = similarity.overlap
    # A very small set can meet the similarity threshold with fewer than `c` common shingles.
    is_light = (F.size("prefix") <= boundary) & (
        F.col("size") > (c - 1) // similarity.threshold
    )
    set_cols = ["id", "size", "lone", "rarity"]
    postings = sets.select(
        *set_cols,
        F.when(is_light, 0).otherwise(1).alias("votes"),
        F.posexplode("prefix"),
    ).withColumnsRenamed({"pos": "place", "col": "bucket"})

    subsets = sets.where(is_light).selectExpr(
        *set_cols, "prefix", "-1 AS place", "0L AS bucket"
    )
    for _ in range(c):
        subsets = (
            subsets.select("*", F.posexplode("prefix"))
            .where("pos > place")
            .selectExpr(
                *set_cols, "prefix", "pos AS place", "xxhash64(bucket, col) AS bucket"
            )
        )
    entries = postings.unionByName(subsets.drop("prefix").withColumn("votes", F.lit(c)))
    max_overlap = F.expr(f"size - lone - greatest(place - {c - 1}, 0)")
    return entries.select(
        "bucket", "id", "size", "rarity", "votes", max_overlap.alias("reach")
    )


def find_leader_candidates(
    entries: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return candidate pairs between each bucket's leader (as `other`) and its remaining sets.

    The leader is the probing set with the lowest `rarity`. This yields at most one pair per entry,
    yet connects most of each near-duplicate group.
    """
    leader = F.min(F.struct("rarity", "id", "size", "reach", "votes")).alias("seeker")
    leaders = materialize(entries.where("votes > 0").groupBy("bucket").agg(leader))
    with_leader = salted_join(entries, leaders, ["bucket"], "id").where(
        "id != seeker.id"
    )
    collisions = with_leader.select(
        "seeker", F.struct("id", "size", "reach").alias("found")
    )
    return _filter_candidates(collisions, similarity)


def find_cross_group_candidates(
    entries: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return all candidate pairs of sets whose entries have different `group` values.

    A bucket's largest group is never joined with itself, so the cost of a bucket is its size times
    the size of the remaining groups. That work is split into tiles of bounded size.
    """
    multi_group_entries = salted_join(
        entries, materialize(_find_multi_group_buckets(entries)), ["bucket"], "id"
    )
    multi_group_entries = materialize(
        multi_group_entries.join(sets.select("id", "lone", "parity"), "id")
    )
    in_largest = F.col("group") == F.col("largest")
    probes = multi_group_entries.where("votes > 0").withColumn(
        "search", in_largest.cast("int")
    )
    last_search = ((F.col("votes") == 0) & ~in_largest).cast("int")
    targets = multi_group_entries.withColumn(
        "search", F.explode(F.sequence(F.lit(0), last_search))
    )

    entry = F.struct(
        "id", "size", "reach", "votes", "group", "largest", "lone", "parity"
    )
    tile_keys = ["bucket", "search", "row", "column"]
    collisions = (
        _replicate_across_tiles(probes, "row", "column")
        .select(*tile_keys, entry.alias("seeker"))
        .join(
            _replicate_across_tiles(targets, "column", "row").select(
                *tile_keys, entry.alias("found")
            ),
            tile_keys,
        )
        .where("seeker.group != found.group")
        # Deduplicate symmetric pairs, where both sets probe for each other.
        .where("seeker.id < found.id OR found.votes = 0 OR found.group = found.largest")
    )
    return _filter_candidates(
        collisions, similarity, _parity_overlap_bound(), ordered=True
    )


def _find_multi_group_buckets(entries: DataFrame) -> DataFrame:
    """Return multi-group buckets with their `largest` group and the `shapes` of two searches.

    In the first search, probing entries outside the largest group scan the whole bucket. In the
    second, probing entries inside it scan the non-probing entries outside it.
    """
    group_counts = entries.groupBy("bucket", "group").agg(
        F.count_if(F.col("votes") > 0).alias("seeking"),
        F.count_if(F.col("votes") == 0).alias("waiting"),
    )
    bucket_stats = group_counts.groupBy("bucket").agg(
        F.count("*").alias("groups"),
        F.sum("seeking").alias("seeking"),
        F.sum("waiting").alias("waiting"),
        F.max(F.struct("seeking", "waiting", "group")).alias("top"),
    )
    return bucket_stats.where("groups > 1 AND seeking > 0").selectExpr(
        "bucket",
        "top.group AS largest",
        """array(
            named_struct('row', seeking - top.seeking, 'column', seeking + waiting),
            named_struct('row', top.seeking, 'column', waiting - top.waiting)
        ) AS shapes""",
    )


def _replicate_across_tiles(entries: DataFrame, own: str, across: str) -> DataFrame:
    """Hash-partition entries on the tile grid's `own` axis and replicate them along `across`."""
    shape = F.col("shapes")[F.col("search")]
    num_bands, num_tiles = (F.ceil(shape[axis] / _TILE_SIDE) for axis in (own, across))
    return (
        entries.where((num_bands > 0) & (num_tiles > 0))
        .withColumn(own, F.pmod(F.xxhash64("id"), num_bands) + 1)
        .withColumn(across, F.explode(F.sequence(F.lit(1), num_tiles)))
    )


def _parity_overlap_bound() -> Column:
    """Return an upper bound on a pair's overlap.

    Each `lone` shingle and each differing parity bit implies a shingle in the symmetric difference.
    """
    parity_diffs = (
        f"bit_count(seeker.parity[{n}] ^ found.parity[{n}])"
        for n in range(PARITY_WORDS)
    )
    min_difference_sql = " + ".join(["seeker.lone", "found.lone", *parity_diffs])
    return F.expr(f"(seeker.size + found.size - ({min_difference_sql})) div 2")


def _filter_candidates(
    collisions: DataFrame,
    similarity: SimilarityConfig,
    *bounds: Column,
    ordered: bool = False,
) -> DataFrame:
    """Prune collisions by overlap upper bounds and return `id`, `other` pairs with enough votes."""
    sizes = F.col("seeker.size"), F.col("found.size")
    for bound in (F.least("seeker.reach", "found.reach"), *bounds):
        collisions = collisions.where(similarity.reached(bound, *sizes))
    pair_ids = F.col("found.id"), F.col("seeker.id")
    set_id, other_id = (
        (F.greatest(*pair_ids), F.least(*pair_ids)) if ordered else pair_ids
    )
    is_small_pair = similarity.reached(F.lit(similarity.overlap - 1), *sizes)
    has_enough_votes = (F.sum("seeker.votes") >= similarity.overlap) | F.bool_or(
        is_small_pair
    )
    pairs = collisions.groupBy(set_id.alias("id"), other_id.alias("other")).agg(
        has_enough_votes.alias("enough")
    )
    return pairs.where("enough").drop("enough")

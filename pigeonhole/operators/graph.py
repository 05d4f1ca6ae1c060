"""Iterative graph algorithms built on joins and aggregations. Edges have `src` and `dst` columns.

State is checkpointed to shared storage every few steps to truncate lineage and limit recomputation
after executor loss. Adjacency lists are never collected: messages are combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pigeonhole.operators.skew import salted_join
from pigeonhole.scratch import materialize

_STEPS_PER_SAVE = 5


def _materialize_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, float]:
    """Materialize `df` and compute the scalar metric used to check for convergence."""
    materialized_df = materialize(df)
    return materialized_df, materialized_df.agg(metric).first()[0] or 0


def page_rank(
    vertices: DataFrame, edges: DataFrame, iterations: int, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank `score` of each vertex `id`, weighted by edge `weight`.

    Teleport mass and the scores of dangling vertices are distributed evenly over all vertices.
    Both accumulate in a virtual vertex with a null id, whose transition weights are the average of
    all vertices' weights. Each iteration thus needs one join, one aggregation and no global sum.
    """
    vertices = materialize(vertices)
    edges = materialize(edges)
    num_vertices = max(vertices.count(), 1)
    transitions = materialize(_build_transition_weights(vertices, edges, num_vertices))
    null_id = F.lit(None).cast(vertices.schema["id"].dataType)
    virtual_vertex = vertices.sparkSession.range(1, numPartitions=1).select(
        null_id.alias("id")
    )

    scores = virtual_vertex.withColumn("score", F.lit(1.0))
    for iteration in range(1, iterations + 1):
        contributions = scores.join(
            transitions, F.col("id").eqNullSafe(F.col("src"))
        ).select(
            F.col("dst").alias("id"),
            (damping * F.col("score") * F.col("share")).alias("score"),
        )
        contributions = contributions.unionByName(
            virtual_vertex.withColumn("score", F.lit(1 - damping))
        )
        scores = contributions.groupBy("id").agg(F.sum("score").alias("score"))
        if iteration % _STEPS_PER_SAVE == 0 or iteration == iterations:
            scores = materialize(scores)
    virtual_score = scores.where(F.col("id").isNull()).select("score").scalar()
    score = F.coalesce("score", F.lit(0.0)) + virtual_score / num_vertices
    return vertices.join(scores, "id", "left").select("id", score.alias("score"))


def _build_transition_weights(
    vertices: DataFrame, edges: DataFrame, num_vertices: int
) -> DataFrame:
    """Compute each edge's transition probability (`share`), including virtual vertex edges."""
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("outflow"))
    normalized_edges = salted_join(edges, out_weights, ["src"], "dst").selectExpr(
        "src", "dst", "weight / outflow AS share"
    )
    dangling = vertices.selectExpr("id AS src", "1D AS share").join(
        out_weights, "src", "left_anti"
    )
    transitions = normalized_edges.unionByName(dangling, allowMissingColumns=True)
    virtual_edges = transitions.groupBy("dst").agg(
        (F.sum("share") / num_vertices).alias("share")
    )
    return transitions.unionByName(virtual_edges, allowMissingColumns=True)


def shortest_paths(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the minimum total `cost` to each reachable vertex `id`, with ties broken by `hops`.

    Edge costs must be non-negative integers.
    """
    edges = materialize(edges.select("src", "dst", F.col("cost").alias("toll")))
    best_paths = sources.selectExpr(
        "id", "0L AS cost", "0 AS hops", "true AS improved"
    ).distinct()
    improved = True
    while improved:
        for _ in range(_STEPS_PER_SAVE):
            best_paths = _extend_paths(best_paths, edges)
        best_paths, improved = _materialize_with_metric(
            best_paths, F.count_if("improved")
        )
    return best_paths.drop("improved")


def _extend_paths(best_paths: DataFrame, edges: DataFrame) -> DataFrame:
    """Relax the outgoing edges of newly improved vertices and keep the best path per vertex."""
    current_path = "struct(id, cost, hops, false AS improved)"
    candidate_path = (
        "struct(dst AS id, cost + toll AS cost, hops + 1 AS hops, true AS improved)"
    )
    # False sorts first, so a candidate that ties with the current path is not marked as improved.
    return (
        best_paths.join(edges, F.expr("improved AND id = src"), "left")
        .selectExpr(f"inline(array({current_path}, {candidate_path}))")
        .where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.min(F.struct("cost", "hops", "improved")).alias("path"))
        .select("id", "path.*")
    )


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Add each edge's terminal vertex (`end`) and the `hops` to it; both null if its chain cycles.

    Each `src` must have one edge. Pointer jumping doubles the distance covered per iteration.
    Distances to a terminal vertex are contiguous, so once an iteration resolves no new path, all
    remaining paths lead into a cycle.
    """
    initial_paths = edges.selectExpr(
        "src", "dst", "dst AS end", "1L AS hops", "false AS ended"
    )
    paths, num_unresolved = _materialize_with_metric(
        initial_paths, F.count_if(~F.col("ended"))
    )
    prev_num_unresolved = None
    while num_unresolved not in (0, prev_num_unresolved):
        successors = paths.selectExpr(
            "src AS end", "struct(end, hops, ended) AS onward"
        )
        extended_paths = salted_join(
            paths.where("NOT ended"), successors, ["end"], "src", "left"
        ).selectExpr(
            "src",
            "dst",
            "coalesce(onward.end, end) AS end",
            "hops + coalesce(onward.hops, 0) AS hops",
            "coalesce(onward.ended, true) AS ended",
        )
        prev_num_unresolved = num_unresolved
        paths, num_unresolved = _materialize_with_metric(
            paths.where("ended").unionByName(extended_paths),
            F.count_if(~F.col("ended")),
        )
    resolved_cols = [
        F.when(F.col("ended"), F.col(name)).alias(name) for name in ("end", "hops")
    ]
    return paths.select("src", "dst", *resolved_cols)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each vertex `id` with the smallest id in its `component`, omitting that root vertex.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014), which shorten long chains geometrically and never add edges.
    """
    oriented_edges = edges.selectExpr(
        "greatest(src, dst) AS src", "least(src, dst) AS dst"
    )
    edges = materialize(oriented_edges.where("src > dst").distinct())
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges))
    return edges.selectExpr("src AS id", "dst AS component")


def _find_min_neighbours(edges: DataFrame, vertex_col: str) -> DataFrame:
    return edges.groupBy(F.col("src").alias(vertex_col)).agg(
        F.min("dst").alias("least")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each vertex's larger neighbours to its smallest one. Requires `src` > `dst`."""
    joined_edges = salted_join(
        edges, _find_min_neighbours(edges, "dst"), ["dst"], "src", "left"
    )
    return materialize(
        joined_edges.selectExpr("src", "coalesce(least, dst) AS dst").distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each vertex and its smaller neighbours to the smallest of them."""
    new_edges = salted_join(edges, _find_min_neighbours(edges, "src"), ["src"], "dst")
    new_edges = new_edges.selectExpr("if(dst = least, src, dst) AS src", "least AS dst")
    return materialize(new_edges.distinct())


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every vertex with an outgoing edge has degree 1."""
    endpoints = edges.selectExpr("stack(2, src, true, dst, false) AS (id, points)")
    is_non_leaf_src = F.bool_or("points") & (F.count("*") > 1)
    return (
        endpoints.groupBy("id")
        .agg(is_non_leaf_src.alias("unsettled"))
        .where("unsettled")
        .isEmpty()
    )

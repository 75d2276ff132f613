"""Parallel agglomerative community detection by modularity (after Clauset, Newman and Moore, 2004).

Modularity is the fraction of links within communities minus the fraction expected at random.
Optimizing it prevents popular repositories from merging all users into one community.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.graph.contraction import (
    symmetrize_edges,
    contract_edges,
    links_to_edges,
    assign_node_groups,
    canonicalize_edges,
)
from forgepulse.operators.skew import skew_aware_join
from forgepulse.scratch import Snapshot, materialize


def detect_communities(links: DataFrame, min_gain: float = 1e-3) -> DataFrame:
    """Label each node with its community's smallest user id, user count and repository count.

    Each repository is initially assigned to its lowest-degree user. Adjacent communities then
    merge until a level improves modularity by no more than ``min_gain``. Every community is
    connected, and the result does not depend on the order or partitioning of the links.
    """
    user_degrees = links.groupBy("user_id").count()
    repo_vertices = materialize(
        skew_aware_join(links, user_degrees, "user_id")
        .groupBy("repo_id")
        .agg(F.min(F.struct("count", "user_id"))["user_id"].alias("vertex"))
    )
    unit_edges = links_to_edges(links, repo_vertices).withColumn("links", F.lit(1))
    edges = Snapshot(_sum_edge_weights(unit_edges), links=F.sum("links"))
    total_links = edges.measures["links"]

    levels: list[Snapshot] = []
    while edges.measures["links"]:
        levels.append(
            Snapshot(_select_merges(edges.rows, total_links), gain=F.sum("gain"))
        )
        if (levels[-1].measures["gain"] or 0) <= min_gain:
            break
        edges = edges.followed_by(
            _sum_edge_weights(contract_edges(edges.rows, levels[-1].rows))
        )
    edges.discard()
    return assign_node_groups(links, repo_vertices, levels, "community")


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    """Sum ``links`` per vertex pair. Self-loops hold a vertex's internal links."""
    return (
        canonicalize_edges(edges)
        .groupBy("vertex", "neighbour")
        .agg(F.sum("links").alias("links"))
    )


def _select_merges(edges: DataFrame, total_links: int) -> DataFrame:
    """Return each non-isolated vertex's ``parent`` and, if it merges, the modularity ``gain``.

    A vertex merges into its best neighbour if that neighbour is larger and not a merge candidate.
    """
    directed_edges = symmetrize_edges(edges)
    volumes = directed_edges.groupBy("vertex").agg(
        (F.sum("links") / (2 * total_links)).alias("volume")
    )
    cut_edges = skew_aware_join(
        directed_edges.filter(F.col("vertex") != F.col("neighbour")), volumes, "vertex"
    )
    cut_edges = skew_aware_join(
        cut_edges, volumes.toDF("neighbour", "their_volume"), "neighbour"
    )

    gain = F.col("links") / total_links - 2 * F.col("volume") * F.col("their_volume")
    # A symmetric hash breaks ties the same way at both endpoints and avoids long merge chains.
    tie_break = F.xxhash64(
        F.least("vertex", "neighbour"), F.greatest("vertex", "neighbour")
    )
    is_larger = F.struct("their_volume", "neighbour") > F.struct("volume", "vertex")
    candidate = F.struct(
        gain.alias("gain"), tie_break, "neighbour", is_larger.alias("is_larger")
    )
    best_candidates = (
        cut_edges.groupBy("vertex")
        .agg(F.max(candidate).alias("best"))
        .select("vertex", "best.*")
        .withColumn("keen", (F.col("gain") > 0) & F.col("is_larger"))
    )
    should_merge = F.col("keen") & ~F.col("neighbour_keen")
    neighbours = best_candidates.selectExpr(
        "vertex AS neighbour", "keen AS neighbour_keen"
    )
    return skew_aware_join(best_candidates, neighbours, "neighbour").select(
        "vertex",
        F.when(should_merge, F.col("neighbour"))
        .otherwise(F.col("vertex"))
        .alias("parent"),
        F.when(should_merge, F.col("gain")).alias("gain"),
    )

"""Helpers for grouping nodes by multilevel graph contraction.

A *vertex* represents a group of nodes and is identified by a user id. Each repository is initially
assigned to the vertex of one of its users. Each level assigns every vertex a ``parent`` and merges
vertices that share one, so the graph shrinks with each iteration.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.graph.network import NODE_KEY, union_as_nodes
from forgepulse.operators.skew import skew_aware_join
from forgepulse.scratch import Snapshot, materialize


def links_to_edges(links: DataFrame, repo_vertices: DataFrame) -> DataFrame:
    """Convert links to edges from the user's ``vertex`` to the repository's (``neighbour``)."""
    return skew_aware_join(links, repo_vertices, "repo_id").selectExpr(
        "user_id AS vertex", "vertex AS neighbour"
    )


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Emit each edge in both directions."""
    endpoints = ["vertex", "neighbour"]
    other_cols = [name for name in edges.columns if name not in endpoints]
    return edges.select(
        F.stack(F.lit(2), *endpoints, *reversed(endpoints)).alias(*endpoints),
        *other_cols,
    )


def canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Put each edge's smaller endpoint first, so parallel edges share the same key."""
    return edges.withColumns(
        {
            "vertex": F.least("vertex", "neighbour"),
            "neighbour": F.greatest("vertex", "neighbour"),
        }
    )


def contract_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Replace endpoints with their parents. Vertices with no parent are final and are dropped."""
    for endpoint in ("vertex", "neighbour"):
        joined = skew_aware_join(
            edges, parents.select(F.col("vertex").alias(endpoint), "parent"), endpoint
        )
        edges = joined.withColumn(endpoint, F.col("parent")).drop("parent")
    return edges


def resolve_roots(nodes: DataFrame, levels: Sequence[Snapshot]) -> DataFrame:
    """Replace each node's ``parent`` with its root vertex after all contraction levels."""
    # Resolve top-down so each join is only as large as its own level.
    resolved, *lower_levels = [*(level.rows for level in reversed(levels)), nodes]
    for level in lower_levels:
        parent_roots = resolved.selectExpr("vertex AS parent", "parent AS top")
        joined = skew_aware_join(level, parent_roots, "parent", "left")
        resolved = joined.withColumn("parent", F.coalesce("top", "parent")).drop("top")
    return resolved


def assign_node_groups(
    links: DataFrame, repo_vertices: DataFrame, levels: Sequence[Snapshot], prefix: str
) -> DataFrame:
    """Label each node with its final group and discard the level snapshots.

    Adds ``<prefix>_id`` (the group's smallest user id), ``<prefix>_users`` and ``<prefix>_repos``.
    """
    users = links.select("user_id", F.col("user_id").alias("parent")).distinct()
    nodes = union_as_nodes(users, repo_vertices.withColumnRenamed("vertex", "parent"))
    members = materialize(resolve_roots(nodes, levels))
    for level in levels:
        level.discard()

    is_user = F.col("node_kind") == "user"
    groups = members.groupBy("parent").agg(
        F.min(F.when(is_user, F.col("node_id"))).alias(f"{prefix}_id"),
        F.count_if(is_user).alias(f"{prefix}_users"),
        F.count_if(~is_user).alias(f"{prefix}_repos"),
    )
    return skew_aware_join(members, groups, "parent").select(
        *NODE_KEY, *groups.columns[1:]
    )

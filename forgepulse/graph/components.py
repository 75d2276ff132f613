"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.graph.contraction import (
    symmetrize_edges,
    contract_edges,
    links_to_edges,
    resolve_roots,
    assign_node_groups,
    canonicalize_edges,
)
from forgepulse.scratch import Snapshot, Workspace

# At Spark's default Arrow batch size this is a million edges, or under 200 MB per task.
BATCHES_PER_BLOCK = 100


def connected_components(
    links: DataFrame, batches_per_block: int = BATCHES_PER_BLOCK
) -> DataFrame:
    """Label each node with its component's smallest user id, user count and repository count."""
    repo_vertices = links.groupBy("repo_id").agg(F.min("user_id").alias("vertex"))
    levels = _contract_fully(links_to_edges(links, repo_vertices), batches_per_block)
    return assign_node_groups(links, repo_vertices, levels, "component")


def find_component_roots(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each ``vertex`` of an arbitrary graph to the ``root`` of its connected component.

    Edges have 64-bit ``vertex`` and ``neighbour`` ids. The result is stored in ``workspace``.
    """
    levels = _contract_fully(edges, BATCHES_PER_BLOCK)
    vertices = (
        symmetrize_edges(edges)
        .select("vertex", F.col("vertex").alias("parent"))
        .distinct()
    )
    roots = workspace.store(
        resolve_roots(vertices, levels).withColumnRenamed("parent", "root")
    )
    for level in levels:
        level.discard()
    return roots


def _contract_fully(initial_edges: DataFrame, batches_per_block: int) -> list[Snapshot]:
    """Contract the graph until no edges remain and return each level's parent mapping.

    Each level assigns new pseudo-random ranks and merges every vertex into the lowest-ranked one
    it is known to be connected to. This removes a constant fraction of vertices regardless of
    topology, so even a very long chain needs only a logarithmic number of levels.
    """
    edges = Snapshot(_simplify_edges(initial_edges), edges=F.count("*"))
    levels: list[Snapshot] = []
    while edges.measures["edges"]:
        levels.append(
            Snapshot(_find_local_roots(edges.rows, len(levels), batches_per_block))
        )
        edges = edges.followed_by(
            _simplify_edges(contract_edges(edges.rows, levels[-1].rows))
        )
    edges.discard()
    return levels


def _simplify_edges(edges: DataFrame) -> DataFrame:
    return canonicalize_edges(
        edges.filter(F.col("vertex") != F.col("neighbour"))
    ).distinct()


def _find_local_roots(edges: DataFrame, seed: int, batches_per_block: int) -> DataFrame:
    """Set each vertex's ``parent`` to the lowest-ranked vertex reachable within any edge block.

    The search always covers direct neighbours. Following longer paths within a block needs no
    shuffle and eliminates most of the final levels, where blocks hold much of the remaining graph.
    """

    def union_find(src, dst, num_vertices):
        parents = np.arange(num_vertices)
        while (parents[src] != parents[dst]).any():
            endpoint_roots = parents[src], parents[dst]
            np.minimum.at(
                parents, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots)
            )
            while (parents[parents] != parents).any():
                parents = parents[parents]
        return parents

    def find_block_roots(batches):
        while block := list(islice(batches, batches_per_block)):
            columns = [column.to_numpy() for column in pa.Table.from_batches(block)]
            ranks, unique_indices, endpoint_indices = np.unique(
                np.concatenate(columns[2:]), return_index=True, return_inverse=True
            )
            vertices = np.concatenate(columns[:2])[unique_indices]
            roots = union_find(*np.split(endpoint_indices, 2), len(vertices))
            yield pa.record_batch(
                {"vertex": vertices, "parent": vertices[roots], "turn": ranks[roots]}
            )

    # For a given seed, this hash is collision-free over 64-bit ids.
    rank_cols = [
        F.xxhash64(F.lit(seed), endpoint) for endpoint in ("vertex", "neighbour")
    ]
    return (
        edges.select("vertex", "neighbour", *rank_cols)
        .mapInArrow(find_block_roots, "vertex long, parent long, turn long")
        .groupBy("vertex")
        .agg(F.min_by("parent", "turn").alias("parent"))
    )

"""K-core computation by iteratively peeling nodes whose degree is below k.

The edge table is never rewritten. A degree table is updated instead, and each pass works on the
*fringe*: the edges of low-degree nodes that are candidates for removal. Each task peels its block of
the fringe to convergence, so a long chain is removed in a few passes rather than one per layer.
"""

import math
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.graph.components import BATCHES_PER_BLOCK, find_component_roots
from forgepulse.graph.network import NODE_KEY, compute_degrees
from forgepulse.operators.skew import skew_aware_join
from forgepulse.scratch import Snapshot, Workspace

# Nodes with a degree below this multiple of min_links are in the fringe.
_FRINGE_DEGREE_FACTOR = 4

# Interval at which a fringe spanning several blocks is repartitioned by connected component.
_PASSES_PER_REPARTITION = 4

_NEIGHBOUR_KEY = ["other_kind", "other_id"]


def find_k_core(
    links: DataFrame, min_links: int = 3, batches_per_block: int = BATCHES_PER_BLOCK
) -> DataFrame:
    """Find the maximal subgraph in which every node has a degree of at least ``min_links``.

    Returns its nodes with their degree in the core (``core_links``) and overall (``links``).
    """
    rows_per_batch = int(
        links.sparkSession.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    )
    user = (F.lit("user"), "user_id")
    repo = (F.lit("repo"), "repo_id")
    edges = links.select(
        F.stack(F.lit(2), *user, *repo, *repo, *user).alias(*NODE_KEY, *_NEIGHBOUR_KEY)
    )
    in_fringe = F.col("core_links") < _FRINGE_DEGREE_FACTOR * min_links
    nodes = Snapshot(
        compute_degrees(links).select(
            *NODE_KEY, F.col("links").alias("core_links"), "links"
        ),
        weak=F.count_if(F.col("core_links") < min_links),
        fringe=F.sum(F.when(in_fringe, F.col("links"))),
    )
    for iteration in count(1):
        if not nodes.measures["weak"]:
            return nodes.rows
        with Workspace() as scratch:
            fringe = skew_aware_join(
                edges, nodes.rows.filter(in_fringe).drop("links"), NODE_KEY
            )
            num_blocks = math.ceil(
                nodes.measures["fringe"] / (batches_per_block * max(rows_per_batch, 1))
            )
            if num_blocks == 1:
                fringe = fringe.repartition(1)
            elif iteration % _PASSES_PER_REPARTITION == 0:
                fringe = _colocate_fringe(scratch.store(fringe), num_blocks, scratch)
            removed = scratch.store(
                _peel_blocks(fringe, min_links, batches_per_block).distinct()
            )
            nodes = nodes.followed_by(_remove_nodes(nodes.rows, removed, edges))


def _colocate_fringe(
    fringe: DataFrame, num_blocks: int, scratch: Workspace
) -> DataFrame:
    """Range-partition the fringe by connected component. Node hashes only affect placement."""
    hashed = fringe.withColumns(
        {"vertex": F.xxhash64(*NODE_KEY), "neighbour": F.xxhash64(*_NEIGHBOUR_KEY)}
    )
    fringe_vertices = hashed.select(F.col("vertex").alias("neighbour")).distinct()
    internal_edges = skew_aware_join(hashed, fringe_vertices, "neighbour").select(
        "vertex", "neighbour"
    )
    with_roots = skew_aware_join(
        hashed, find_component_roots(internal_edges, scratch), "vertex", "left"
    )
    sort_keys = ["root", "node_id"]
    return with_roots.repartitionByRange(num_blocks, *sort_keys).sortWithinPartitions(
        *sort_keys
    )


def _peel_blocks(
    fringe: DataFrame, min_links: int, batches_per_block: int
) -> DataFrame:
    """Peel each block independently and return the removed nodes.

    This is safe because edges outside a block could only cause further removals.
    """

    def peel_vertices(vertex, neighbour, degree):
        order = np.argsort(vertex)
        vertex = vertex[order]
        neighbour = neighbour[order]
        is_removed = degree < min_links
        frontier = np.flatnonzero(is_removed)
        while len(frontier):
            stops = np.searchsorted(vertex, frontier, "right")
            counts = stops - np.searchsorted(vertex, frontier)
            edge_indices = np.repeat(stops - counts.cumsum(), counts) + np.arange(
                counts.sum()
            )
            affected, decrements = np.unique(
                neighbour[edge_indices], return_counts=True
            )
            degree[affected] -= decrements
            frontier = affected[(degree[affected] < min_links) & ~is_removed[affected]]
            is_removed[frontier] = True
        return np.flatnonzero(is_removed)

    def peel_partition(batches):
        while block := list(islice(batches, batches_per_block)):
            is_user, node_id, other_id, core_links = map(
                np.asarray, pa.Table.from_batches(block)
            )
            ids, endpoint_indices = np.unique([node_id, other_id], return_inverse=True)
            vertex, neighbour = 2 * endpoint_indices.reshape(2, -1) + [
                is_user,
                ~is_user,
            ]
            degree = np.full(2 * len(ids), np.inf)
            degree[vertex] = core_links
            id_indices, kind_indices = np.divmod(
                peel_vertices(vertex, neighbour, degree), 2
            )
            kinds = pa.array(["repo", "user"]).take(kind_indices)
            yield pa.record_batch({"node_kind": kinds, "node_id": ids[id_indices]})

    projected = fringe.select(
        F.col("node_kind") == "user", "node_id", "other_id", "core_links"
    )
    return projected.mapInArrow(peel_partition, "node_kind string, node_id long")


def _remove_nodes(nodes: DataFrame, removed: DataFrame, edges: DataFrame) -> DataFrame:
    """Drop the ``removed`` nodes and decrement the degrees of their remaining neighbours."""
    decrements = (
        skew_aware_join(edges, removed, NODE_KEY)
        .groupBy(*_NEIGHBOUR_KEY)
        .count()
        .toDF(*NODE_KEY, "lost")
    )
    return (
        nodes.join(removed, NODE_KEY, "left_anti")
        .join(decrements, NODE_KEY, "left")
        .selectExpr(*NODE_KEY, "core_links - coalesce(lost, 0) AS core_links", "links")
    )

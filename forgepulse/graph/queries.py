"""Predefined graph queries over the event history in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from forgepulse.graph.communities import detect_communities
from forgepulse.graph.components import connected_components
from forgepulse.graph.core import find_k_core
from forgepulse.graph.forks import get_fork_parents, resolve_fork_lineage
from forgepulse.graph.influence import compute_influence
from forgepulse.graph.network import build_contribution_links
from forgepulse.sources.datasets import TIMELINE_EVENTS


def collaboration_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the developer-repository contribution graph."""
    return connected_components(
        build_contribution_links(TIMELINE_EVENTS.read(spark, data_dir))
    )


def developer_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of densely connected developers and repositories."""
    return detect_communities(
        build_contribution_links(TIMELINE_EVENTS.read(spark, data_dir))
    )


def collaboration_core(
    spark: SparkSession, data_dir: str, min_links: int = 3
) -> DataFrame:
    """Find the graph's k-core, which excludes one-off contributors and solo projects."""
    return find_k_core(
        build_contribution_links(TIMELINE_EVENTS.read(spark, data_dir)), min_links
    )


def collaboration_influence(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Score developers and repositories by PageRank centrality rather than event counts."""
    return compute_influence(
        build_contribution_links(TIMELINE_EVENTS.read(spark, data_dir)), iterations
    )


def fork_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every fork to its root repository."""
    return resolve_fork_lineage(get_fork_parents(TIMELINE_EVENTS.read(spark, data_dir)))

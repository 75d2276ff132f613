"""The bipartite contribution graph. A user and a repository with the same id are distinct nodes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.operators.accounts import contribution_counts
from forgepulse.scratch import materialize

LINK_KEY = ("user_id", "repo_id")
NODE_KEY = ["node_kind", "node_id"]


def build_contribution_links(events: DataFrame) -> DataFrame:
    """Materialize distinct (``user_id``, ``repo_id``) edges from human pushes and pull requests."""
    return materialize(contribution_counts(events).drop("contributions"))


def explode_link_endpoints() -> Column:
    """Return a generator column that emits one row for each of an edge's two endpoints."""
    return F.stack(F.lit(2), F.lit("user"), "user_id", F.lit("repo"), "repo_id").alias(
        *NODE_KEY
    )


def compute_degrees(links: DataFrame, output_col: str = "links") -> DataFrame:
    """Return each node with its degree in ``output_col``."""
    return (
        links.select(explode_link_endpoints())
        .groupBy(*NODE_KEY)
        .agg(F.count("*").alias(output_col))
    )


def union_as_nodes(users: DataFrame, repos: DataFrame) -> DataFrame:
    """Union user and repository rows into one table keyed by ``node_kind`` and ``node_id``."""

    def to_nodes(kind: str, df: DataFrame) -> DataFrame:
        renamed = df.withColumnRenamed(f"{kind}_id", "node_id")
        return renamed.select(F.lit(kind).alias("node_kind"), "*")

    return to_nodes("user", users).unionByName(to_nodes("repo", repos))

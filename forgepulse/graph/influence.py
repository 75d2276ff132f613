"""Influence: PageRank on the undirected contribution network."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.graph.network import LINK_KEY, union_as_nodes
from forgepulse.operators.skew import detect_hot_keys, skew_aware_join
from forgepulse.scratch import Snapshot

_PASSES_PER_SNAPSHOT = 5


def compute_influence(
    links: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each node's degree (``links``) and PageRank ``score``.

    Scores start at 1 and are updated synchronously ``iterations`` times. The graph is bipartite,
    so one pass over the edges in one direction can carry two consecutive iterations, with users and
    repositories alternating as the source. This gives the same scores as updating both sides in
    every iteration while joining half as many rows.
    """
    hot_keys = {join_key: detect_hot_keys(links, join_key) for join_key in LINK_KEY}

    def aggregate_score(column: str) -> Column:
        score = 1 - damping + damping * F.sum(F.col(column) / F.col("links"))
        return F.coalesce(score, F.lit(1.0)).alias(column)

    def propagate_scores(scores: DataFrame, source: str, target: str) -> DataFrame:
        return (
            skew_aware_join(links, scores, source, hot=hot_keys[source])
            .groupBy(target)
            .agg(
                F.count("*").alias("links"),
                aggregate_score("newer"),
                aggregate_score("older"),
            )
        )

    # After n passes, ``newer`` holds iteration n of one side and ``older`` iteration n - 1.
    # Iteration 0 has no predecessor, so ``older`` starts as null, which propagates as the initial score.
    source, target = LINK_KEY
    scores = links.groupBy(source).agg(
        F.count("*").alias("links"),
        F.lit(1.0).alias("newer"),
        F.lit(None).cast("double").alias("older"),
    )
    snapshot = None
    for iteration in range(1, iterations + 1):
        scores = propagate_scores(scores, source, target)
        source, target = target, source
        if iteration % _PASSES_PER_SNAPSHOT == 0 or iteration == iterations:
            snapshot = snapshot.followed_by(scores) if snapshot else Snapshot(scores)
            scores = snapshot.rows

    final_scores = {
        source: scores.selectExpr(source, "links", "newer AS score"),
        target: propagate_scores(scores, source, target).selectExpr(
            target, "links", "older AS score"
        ),
    }
    return union_as_nodes(final_scores["user_id"], final_scores["repo_id"])

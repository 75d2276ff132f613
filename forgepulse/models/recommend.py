"""Repository recommendations using item-to-item collaborative filtering."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.operators.accounts import with_event_keys, exclude_bots
from forgepulse.operators.overlap import find_similar_repos_with_scratch
from forgepulse.operators.ranking import top_n_per_group, with_global_position
from forgepulse.operators.skew import (
    HOT_KEY_ROWS,
    detect_hot_keys,
    skew_aware_join,
    estimate_task_count,
)
from forgepulse.periods import Period
from forgepulse.scratch import Workspace, materialize

NUM_NEIGHBOURS = 20

# Weight of a repository's popularity (its fraction of all users) relative to similarity.
POPULARITY_WEIGHT = 3.0

_POSITIONS_PER_ROW = 1_000


def recommend(events: DataFrame, history: Period, top_n: int = 10) -> DataFrame:
    """Recommend the ``top_n`` unseen repositories for each non-bot user active in ``history``.

    A repository's score is its popularity plus its similarity to each of the user's repositories
    that has it as a nearest neighbour. Non-neighbours can only rank on popularity, so scoring just
    the neighbours and the most popular repositories gives the exact top N without a cross join.
    """
    history_events = with_event_keys(
        events.filter(history.covers()), "user_id", "repo_id"
    )
    with Workspace() as scratch:
        interactions = scratch.store(
            exclude_bots(history_events.select("user_id", "repo_id").distinct(), events)
        )
        return materialize(_get_top_recommendations(interactions, top_n, scratch))


def _get_top_recommendations(
    interactions: DataFrame, top_n: int, scratch: Workspace
) -> DataFrame:
    users = scratch.store(
        interactions.groupBy("user_id").agg(F.count("*").alias("own"))
    )
    user_count = users.count()
    interaction_count = interactions.count()
    popularity = F.count("*") * POPULARITY_WEIGHT / max(user_count, 1)
    ranked_repos = with_global_position(
        interactions.groupBy("repo_id").agg(popularity.alias("popularity")),
        [F.desc("popularity"), "repo_id"],
        scratch.store,
    ).withColumnRenamed("repo_id", "offer")

    neighbours = find_similar_repos_with_scratch(
        scratch, interactions, NUM_NEIGHBOURS
    ).selectExpr("repo_id", "related_repo_id AS offer", "similarity")
    # Each interaction fans out to its neighbours, one extra popular candidate and itself. Spark's
    # size estimates miss this, so they must not determine the partition count or the broadcast side.
    num_tasks = estimate_task_count(
        interactions.sparkSession,
        interaction_count * (NUM_NEIGHBOURS + 2) + user_count * top_n,
    )
    hot_repos = detect_hot_keys(interactions, "repo_id", HOT_KEY_ROWS // NUM_NEIGHBOURS)
    scored_neighbours = skew_aware_join(neighbours.hint("merge"), ranked_repos, "offer")
    similar_candidates = skew_aware_join(
        interactions, scored_neighbours, "repo_id", hot=hot_repos, tasks=num_tasks
    )
    is_hot_position = F.col("position") <= 10 * top_n
    positions = _get_candidate_positions(users, top_n, num_tasks)
    popular_candidates = skew_aware_join(
        positions, ranked_repos, "position", hot=is_hot_position, tasks=num_tasks
    )
    seen_repos = interactions.selectExpr(
        "user_id", "repo_id AS offer", "true AS is_own"
    )

    # Sum as decimals so that near ties are ordered deterministically across runs.
    total_similarity = F.coalesce(
        F.sum(F.col("similarity").cast("decimal(8, 7)")), F.lit(0)
    )
    scores = (
        similar_candidates.unionByName(popular_candidates, allowMissingColumns=True)
        .unionByName(seen_repos, allowMissingColumns=True)
        .repartition(num_tasks, "user_id", "offer")
        .groupBy("user_id", "offer")
        .agg(
            (total_similarity + F.max("popularity")).alias("score"),
            F.max("is_own").alias("is_own"),
        )
        .filter(F.col("is_own").isNull())
    )
    recommendations = top_n_per_group(
        scores, ["user_id"], [F.desc("score"), "offer"], top_n
    )
    return recommendations.select(
        "user_id", "position", F.col("offer").alias("repo_id")
    )


def _get_candidate_positions(users: DataFrame, top_n: int, num_tasks: int) -> DataFrame:
    """Generate enough popularity ranks per user to leave ``top_n`` after dropping seen repositories."""
    # Explode in two stages to spread a very active user's positions across many tasks.
    max_position = F.col("own") + top_n
    starts = F.sequence(F.lit(1), max_position, F.lit(_POSITIONS_PER_ROW))
    positions = F.sequence(
        "start", F.least(max_position, F.col("start") + _POSITIONS_PER_ROW - 1)
    )
    return (
        users.withColumn("start", F.explode(starts))
        .repartition(num_tasks, "user_id", "start")
        .select("user_id", F.explode(positions).alias("position"))
    )

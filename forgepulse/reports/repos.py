"""Repository reports. Repositories are keyed by repo id, which is stable across renames."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.functions.payload import payload_text
from forgepulse.functions.utc import DAYS_PER_WEEK
from forgepulse.operators.accounts import (
    contribution_counts,
    with_event_keys,
    exclude_bots,
)
from forgepulse.operators.overlap import find_similar_repos
from forgepulse.operators.ranking import top_n_per_group, sum_preceding
from forgepulse.operators.skew import skew_aware_join
from forgepulse.scratch import Workspace


def activity_summary(events: DataFrame) -> DataFrame:
    """Return each repository's latest name, activity counts and last event time."""
    repo_events = with_event_keys(events, "repo_id")
    # Selecting the latest name needs a sort aggregate, so hash-aggregate by name first.
    counts_by_name = repo_events.groupBy(
        "repo_id", F.col("repo.name").alias("name")
    ).agg(
        F.count("*").alias("events"),
        F.count_if(_is_event_type("PushEvent")).alias("pushes"),
        F.count_if(_is_event_type("WatchEvent")).alias("stars"),
        F.count_if(_is_event_type("ForkEvent")).alias("forks"),
        F.max("created_at").alias("last_at"),
    )
    count_cols = ["events", "pushes", "stars", "forks"]
    timestamped_name = F.when(F.col("name").isNotNull(), F.struct("last_at", "name"))
    totals = counts_by_name.groupBy("repo_id").agg(
        F.max(timestamped_name)["name"].alias("repo_name"),
        *[F.sum(name).alias(name) for name in count_cols],
        F.max("last_at").alias("last_at"),
    )
    distinct_counts = repo_events.groupBy("repo_id").agg(
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("day").alias("active_days"),
    )
    return totals.join(distinct_counts, "repo_id").select(
        "repo_id", "repo_name", *count_cols, "users", "active_days", "last_at"
    )


def trending(events: DataFrame, top: int = 10) -> DataFrame:
    """Return each day's top repositories by increase in stars over their prior 7-day mean."""
    daily_stars = (
        with_event_keys(events, "user_id", "repo_id", "created_at")
        .filter(_is_event_type("WatchEvent"))
        .groupBy("repo_id", "day")
        .agg(F.count_distinct("user_id").alias("stars"))
    )
    prior_week = (
        Window.partitionBy("repo_id")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-DAYS_PER_WEEK, -1)
    )
    candidates = (
        daily_stars.withColumn(
            "prior_stars", F.coalesce(F.sum("stars").over(prior_week), F.lit(0))
        )
        .withColumn("rise", DAYS_PER_WEEK * F.col("stars") - F.col("prior_stars"))
        .filter(F.col("rise") > 0)
    )
    top_repos = top_n_per_group(candidates, ["day"], [F.desc("rise"), "repo_id"], top)
    return top_repos.select("day", "position", "repo_id", "stars", "prior_stars")


def contributor_concentration(events: DataFrame) -> DataFrame:
    """Measure how concentrated each repository's contributions are among its top contributors.

    ``core_size`` is the fewest contributors who account for at least half of the contributions.
    Contributors with equal counts are grouped into a tier. A repository with n contributions has
    at most about sqrt(2n) tiers, so its window partition is small regardless of contributor count.
    """
    tiers = (
        contribution_counts(events)
        .groupBy("repo_id", F.col("contributions").alias("each"))
        .agg(F.count("*").alias("people"), F.min("user_id").alias("first_user_id"))
        .withColumn("together", F.col("each") * F.col("people"))
    )
    repo_window = Window.partitionBy("repo_id")
    higher_tiers_total = sum_preceding("together", repo_window.orderBy(F.desc("each")))
    gap_to_half = F.greatest(
        F.sum("together").over(repo_window) / 2 - higher_tiers_total, F.lit(0)
    )
    return (
        tiers.withColumn(
            "in_core", F.least("people", F.ceil(gap_to_half / F.col("each")))
        )
        .groupBy("repo_id")
        .agg(
            F.sum("together").alias("contributions"),
            F.sum("people").alias("contributors"),
            F.max_by("first_user_id", "each").alias("top_user_id"),
            (F.max("each") / F.sum("together")).alias("top_share"),
            F.sum("in_core").alias("core_size"),
        )
    )


def star_fork_pull_funnel(events: DataFrame) -> DataFrame:
    """Count users at each stage of the star -> fork -> pull request funnel, per repository.

    A user completes the funnel if any of their forks falls between their first star and the last
    pull request they opened.
    """
    key_cols = ["repo_id", "user_id"]
    created_at = F.col("created_at")
    fork_at = F.col("fork_at")
    keyed_events = with_event_keys(events, "user_id", "repo_id", "created_at")
    is_star = _is_event_type("WatchEvent")
    is_fork = _is_event_type("ForkEvent")
    is_pr_opened = _is_event_type("PullRequestEvent") & (
        payload_text("action") == "opened"
    )
    funnel_bounds = (
        keyed_events.filter(is_star | is_pr_opened)
        .groupBy(*key_cols)
        .agg(
            F.min(F.when(is_star, created_at)).alias("star_at"),
            F.max(F.when(~is_star, created_at)).alias("pull_at"),
        )
        .filter(F.col("star_at").isNotNull())
    )
    # Include star events with a null fork_at so that users who never fork are still counted.
    steps = keyed_events.filter(is_star | is_fork).select(
        *key_cols, F.when(is_fork, created_at).alias("fork_at")
    )
    return (
        skew_aware_join(steps, funnel_bounds, key_cols)
        .groupBy(*key_cols)
        .agg(
            F.bool_or(fork_at >= F.col("star_at")).alias("forked"),
            F.bool_or(fork_at.between(F.col("star_at"), F.col("pull_at"))).alias(
                "pulled"
            ),
        )
        .groupBy("repo_id")
        .agg(
            F.count("*").alias("starred"),
            F.count_if("forked").alias("forked"),
            F.count_if("pulled").alias("pulled"),
        )
    )


def find_related_repos(events: DataFrame, top: int = 5) -> DataFrame:
    """Return the repositories most similar to each repository by user overlap, excluding bots."""
    edges = (
        with_event_keys(events, "user_id", "repo_id")
        .select("user_id", "repo_id")
        .distinct()
    )
    with Workspace() as workspace:
        return find_similar_repos(workspace.store(exclude_bots(edges, events)), top)


def _is_event_type(event_type: str) -> Column:
    return F.col("event_type") == event_type

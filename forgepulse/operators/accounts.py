"""Event key extraction, bot filtering and per-account activity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.functions.utc import event_date
from forgepulse.operators.skew import skew_aware_join
from forgepulse.scratch import materialize

BOT_SUFFIX = "[bot]"
CONTRIBUTION_TYPES = ("PushEvent", "PullRequestEvent")


def with_event_keys(events: DataFrame, *required_cols: str) -> DataFrame:
    """Add ``user_id``, ``repo_id``, ``event_type`` and the UTC date ``day`` to events.

    Rows with a null in any of ``required_cols`` are dropped. Columns that are unused downstream
    are pruned from the scan.
    """
    keyed_events = events.withColumns(
        {
            "user_id": F.col("actor.id"),
            "repo_id": F.col("repo.id"),
            "event_type": F.col("type"),
            "day": event_date("created_at"),
        }
    )
    not_null_predicate = " AND ".join(f"{name} IS NOT NULL" for name in required_cols)
    return keyed_events.filter(not_null_predicate) if required_cols else keyed_events


def has_bot_login() -> Column:
    """Return whether the actor's login ends with the bot suffix."""
    return F.col("actor.login").endswith(BOT_SUFFIX)


def declared_bots(events: DataFrame) -> DataFrame:
    """Return the distinct ``user_id`` of accounts that have a bot login in any event."""
    return (
        with_event_keys(events.filter(has_bot_login()), "user_id")
        .select("user_id")
        .distinct()
    )


def exclude_bots(df: DataFrame, events: DataFrame) -> DataFrame:
    """Drop the rows whose ``user_id`` is a declared bot according to ``events``.

    The bot ids are materialized first so that Spark has size statistics. A small set is broadcast,
    which avoids shuffling ``df``; a large one falls back to a join that splits hot keys.
    """
    return skew_aware_join(
        df, materialize(declared_bots(events)), "user_id", "left_anti"
    )


def contribution_counts(events: DataFrame) -> DataFrame:
    """Count push and pull request events as ``contributions`` per non-bot user and repository."""
    contributions = with_event_keys(events, "user_id", "repo_id").filter(
        F.col("type").isin(*CONTRIBUTION_TYPES)
    )
    counts = contributions.groupBy("user_id", "repo_id").agg(
        F.count("*").alias("contributions")
    )
    return exclude_bots(counts, events)


def get_active_dates(events: DataFrame) -> DataFrame:
    """Return distinct (``user_id``, ``day``) pairs. Rows per user are bounded by the number of days."""
    return (
        with_event_keys(events, "user_id", "created_at")
        .select("user_id", "day")
        .distinct()
    )

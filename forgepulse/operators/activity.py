"""Transformations that build the two warehouse tables from events, and helpers to query them."""

from collections.abc import Iterable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.functions.utc import (
    day_to_date,
    event_day,
    event_hour,
    event_weekday,
    midnight,
)
from forgepulse.operators.ranking import with_global_position

# The source event fields for activity, and the grouping key of the per-user daily counts.
ACTIVITY_FIELDS = ("type", "actor", "repo", "created_at")
USER_COUNT_KEY = ("day", "user_id", "username", "avatar_url", "event_type")

ACTIVITY_VIEW = "gen_activity"

_NESTED_COLUMN_PATHS = {
    "user_id": "user.id",
    "username": "user.login",
    "display_login": "user.display_login",
    "avatar_url": "user.avatar_url",
    "gravatar_id": "user.gravatar_id",
    "user_url": "user.url",
    "repo_id": "repo.id",
    "repo_name": "repo.name",
    "repo_url": "repo.url",
}


def project_event_columns(events: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the event timestamp, type, user and repo, plus the ``keep`` columns. Structs stay nested."""
    return events.select(
        "created_at",
        F.col("type").alias("event_type"),
        F.col("actor").alias("user"),
        "repo",
        *keep
    )


def general_activity(events: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one row per event with its UTC day, hour and weekday (null if ``created_at`` is null)."""
    return project_event_columns(events, keep).withColumns(
        {
            "day": event_day("created_at"),
            "hour": event_hour("created_at"),
            "weekday": event_weekday("created_at"),
        }
    )


def with_recomputed_day(activity: DataFrame) -> DataFrame:
    """Recompute ``day`` from ``created_at`` so that partition pruning is safe on external data."""
    return activity.withColumn("day", event_day("created_at"))


def select_flattened(activity: DataFrame, *columns: str) -> DataFrame:
    """Select activity columns, resolving names such as ``username`` to nested struct fields."""
    return activity.select(
        *[F.col(_NESTED_COLUMN_PATHS.get(name, name)).alias(name) for name in columns]
    )


def flatten_user(activity: DataFrame) -> DataFrame:
    """Replace ``user`` with ``user_id``, ``username`` and ``avatar_url``."""
    other_cols = [name for name in activity.columns if name != "user"]
    return select_flattened(activity, *other_cols, "user_id", "username", "avatar_url")


def active_users(activity: DataFrame, also_by: Sequence[str] = ()) -> DataFrame:
    """Return the ``count`` of events per day, user and event type.

    Null keys form their own groups, and a login or avatar change within a day produces a separate
    row. Map-side partial aggregation keeps the shuffle small even for very active accounts.
    """
    return count_by_user(flatten_user(activity), also_by)


def count_by_user(flat_activity: DataFrame, also_by: Sequence[str] = ()) -> DataFrame:
    """Like ``active_users``, for activity whose ``user`` struct is already flattened."""
    counts = flat_activity.groupBy(*USER_COUNT_KEY, *also_by).count()
    return counts.withColumn("day", day_to_date(F.col("day")))


def sum_user_counts(counts: DataFrame) -> DataFrame:
    """Sum per-user counts into one row per key."""
    return counts.groupBy(*USER_COUNT_KEY).agg(F.sum("count").alias("count"))


def order_active_users(counts: DataFrame) -> DataFrame:
    """Add a global ``position`` by descending count, breaking ties by key with nulls last."""
    return with_global_position(
        counts, [F.desc("count"), *map(F.asc_nulls_last, USER_COUNT_KEY)]
    )


def filter_activity(
    activity: DataFrame,
    start: date | None = None,
    end: date | None = None,
    event_types: Iterable[str] | None = None,
) -> DataFrame:
    """Filter by date (``start`` to ``end``, inclusive) and event type. Each filter is optional.

    Date bounds are applied to two columns. The ``day`` predicate prunes partitions of a stored table,
    and the ``created_at`` predicate is pushed down to the scan when activity is computed from events.
    """
    if start is not None:
        activity = activity.filter(
            (F.col("day") >= start.isoformat())
            & (F.col("created_at") >= midnight(start))
        )
    if end is not None:
        end_exclusive = midnight(end + timedelta(1))
        activity = activity.filter(
            (F.col("day") <= end.isoformat()) & (F.col("created_at") < end_exclusive)
        )
    if event_types is not None:
        activity = activity.filter(F.col("event_type").isin(list(event_types)))
    return activity


def sql_over_activity(activity: DataFrame, query: str) -> DataFrame:
    """Register ``activity`` as the temporary view ``gen_activity`` and run the SQL ``query``."""
    activity.createOrReplaceTempView(ACTIVITY_VIEW)
    return activity.sparkSession.sql(query)

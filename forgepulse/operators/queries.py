"""Predefined queries that transform events into activity rows and per-user counts."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.functions.utc import day_to_date, event_day, event_hour, event_weekday
from forgepulse.operators import activity
from forgepulse.operators.accounts import CONTRIBUTION_TYPES
from forgepulse.periods import REPORTING_MONTH
from forgepulse.sources.datasets import STORED_ACTIVITY, TIMELINE_EVENTS

WEEKDAY_HOUR_HEATMAP_SQL = """
    SELECT weekday,
           hour,
           count(*) AS events,
           count(DISTINCT a.user.id) AS users,
           count(DISTINCT a.repo.id) AS repos,
           count(*) FILTER (WHERE event_type = 'PushEvent') AS pushes
    FROM gen_activity AS a
    GROUP BY weekday, hour
"""

_EVENT_COLUMNS = (
    "created_at",
    "event_type",
    "user_id",
    "username",
    "repo_id",
    "repo_name",
)
_CALENDAR_COLUMNS = ("day", "hour", "weekday")


def project_event_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp, type, user and repository of every event."""
    projected_df = activity.project_event_columns(TIMELINE_EVENTS.read(spark, data_dir))
    return activity.select_flattened(projected_df, *_EVENT_COLUMNS)


def event_calendar_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the UTC day (as a string and a date), hour and weekday of every event."""
    return TIMELINE_EVENTS.read(spark, data_dir).select(
        F.col("id").alias("event_id"),
        event_day("created_at").alias("day"),
        day_to_date(event_day("created_at")).alias("date"),
        event_hour("created_at").alias("hour"),
        event_weekday("created_at").alias("weekday"),
    )


def general_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one flattened row per event, with its UTC day, hour and weekday."""
    return activity.select_flattened(
        _read_activity(spark, data_dir), *_EVENT_COLUMNS, *_CALENDAR_COLUMNS
    )


def flatten_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored event with its user's id, login and avatar as top-level columns."""
    flattened_df = activity.flatten_user(STORED_ACTIVITY.read(spark, data_dir))
    return flattened_df.select(
        "created_at", "event_type", "user_id", "username", "avatar_url"
    )


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per user, event type and day over the full history."""
    return activity.active_users(_read_activity(spark, data_dir))


def order_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all per-user daily counts sorted globally, most active first."""
    return activity.order_active_users(active_users(spark, data_dir))


def filter_activity(
    spark: SparkSession,
    data_dir: str,
    start: date | None = REPORTING_MONTH.first,
    end: date | None = REPORTING_MONTH.last,
    event_types: Iterable[str] | None = CONTRIBUTION_TYPES,
) -> DataFrame:
    """Filter events by date range and event type; ``None`` disables the corresponding filter."""
    filtered_df = activity.filter_activity(
        _read_activity(spark, data_dir), start, end, event_types
    )
    return activity.select_flattened(filtered_df, *_EVENT_COLUMNS, *_CALENDAR_COLUMNS)


def sql_over_activity(
    spark: SparkSession, data_dir: str, query: str = WEEKDAY_HOUR_HEATMAP_SQL
) -> DataFrame:
    """Run ad hoc SQL over the stored activity; defaults to a weekday-by-hour heatmap."""
    return activity.sql_over_activity(STORED_ACTIVITY.read(spark, data_dir), query)


def _read_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.general_activity(TIMELINE_EVENTS.read(spark, data_dir))

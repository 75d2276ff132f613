"""User reports. Users are keyed by actor id, which is stable across login changes.

A single account can produce a third of all events. To limit skew, such an account's events are
always pre-aggregated by day or time slot before a window function is applied.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.functions.utc import DAYS_PER_WEEK, week_start
from forgepulse.operators.accounts import get_active_dates, with_event_keys
from forgepulse.operators.sessions import (
    SESSION_GAP_SECONDS,
    events_to_spans,
    aggregate_spans_by_slot,
    assign_session_numbers,
    span_aggregates,
)
from forgepulse.operators.skew import HOT_KEY_ROWS, skew_aware_join, split_hot_keys
from forgepulse.periods import Period

ROLLING_WINDOW_DAYS = (1, 7, 28)


def top_users_by_event(
    user_counts: DataFrame, period: Period, top: int = 10
) -> DataFrame:
    """Return the most active users per event type from stored counts, with their latest login.

    Tied users share a ``rank``, so an event type can have more than ``top`` rows.
    """
    dated_username = F.when(F.col("username").isNotNull(), F.struct("day", "username"))
    totals = (
        user_counts.filter(F.col("day").between(period.first, period.last))
        .filter(F.col("user_id").isNotNull())
        .groupBy("event_type", "user_id")
        .agg(
            F.max(dated_username)["username"].alias("username"),
            F.sum("count").alias("events"),
        )
    )
    rank = F.rank().over(Window.partitionBy("event_type").orderBy(F.desc("events")))
    top_users = totals.withColumn("rank", rank).filter(F.col("rank") <= top)
    return top_users.withColumn("rank", F.col("rank").cast("long"))


def rolling_active_users(events: DataFrame, period: Period) -> DataFrame:
    """Count exact rolling 1-, 7- and 28-day active users and new users for each day of a period.

    On any day, a user is counted only via their latest active date, so no distinct count is
    needed. Active dates are pre-aggregated by how long they remain the latest, then exploded into
    the days they cover.
    """
    max_window_days = max(ROLLING_WINDOW_DAYS)
    user_window = Window.partitionBy("user_id").orderBy("day")
    days_until_next = F.datediff(F.lead("day").over(user_window), "day")
    interval_counts = (
        get_active_dates(events)
        .select(
            "day",
            F.least(days_until_next, F.lit(max_window_days)).alias("days_latest"),
            F.lag("day").over(user_window).isNull().alias("is_first"),
        )
        .groupBy("day", "days_latest", "is_first")
        .count()
    )
    age = F.col("age")

    def count_users_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")))

    daily_counts = (
        interval_counts.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.col("days_latest") - 1))
        )
        .groupBy(F.date_add("day", age).alias("day"))
        .agg(
            *[
                count_users_if(age < days).alias(f"users_{days}d")
                for days in ROLLING_WINDOW_DAYS
            ],
            count_users_if((age == 0) & F.col("is_first")).alias("new_users"),
        )
    )
    return period.days(events.sparkSession).join(daily_counts, "day", "left").fillna(0)


def weekly_retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts defined by each user's first active week."""
    user_weeks = (
        with_event_keys(events, "user_id", "created_at")
        .select("user_id", week_start("day").alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    )
    weeks_later = (F.datediff("week", "cohort_week") / DAYS_PER_WEEK).cast("long")
    return (
        user_weeks.groupBy("cohort_week", weeks_later.alias("weeks_later"))
        .agg(F.count("*").alias("users"))
        .withColumn(
            "cohort_size", F.max("users").over(Window.partitionBy("cohort_week"))
        )
        .withColumn("retention", F.col("users") / F.col("cohort_size"))
    )


def activity_streaks(events: DataFrame) -> DataFrame:
    """Count each user's streaks of consecutive active days and find the longest.

    If several streaks tie for longest, the earliest is reported.
    """
    # Gaps and islands: the date minus its row number is constant within a streak.
    streak_id = F.unix_date("day") - F.row_number().over(
        Window.partitionBy("user_id").orderBy("day")
    )
    streaks = (
        get_active_dates(events)
        .withColumn("run", streak_id)
        .groupBy("user_id", "run")
        .agg(F.min("day").alias("start"), F.count("*").alias("days"))
    )
    return streaks.groupBy("user_id").agg(
        F.sum("days").alias("active_days"),
        F.count("*").alias("streaks"),
        F.max("days").alias("longest_days"),
        F.min_by("start", F.struct(-F.col("days"), "start")).alias("longest_start"),
    )


def work_sessions(
    events: DataFrame, pause: int = SESSION_GAP_SECONDS, hot_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Sessionize each user's events on gaps over ``pause`` seconds and aggregate each session.

    Most users need one shuffle. For hot users (more than about ``hot_rows`` events), the window
    runs only over pre-aggregated time slots, and session numbers are joined back to the events.
    """

    def build_aggregates() -> list[Column]:
        return [*span_aggregates(), F.sum("pushes").alias("pushes")]

    def aggregate_sessions(sessionized: DataFrame) -> DataFrame:
        repo_count = F.count_distinct("repo_id").alias("repos")
        return sessionized.groupBy("user_id", "session_no").agg(
            *build_aggregates(), repo_count
        )

    def sessionize_by_event(spans: DataFrame) -> DataFrame:
        return aggregate_sessions(assign_session_numbers(spans, pause))

    def sessionize_by_slot(spans: DataFrame) -> DataFrame:
        slots = assign_session_numbers(aggregate_spans_by_slot(spans), pause).select(
            "user_id", "slot", "session_no"
        )
        repo_totals = spans.groupBy("user_id", "slot", "repo_id").agg(
            *build_aggregates()
        )
        return aggregate_sessions(
            skew_aware_join(repo_totals, slots, ["user_id", "slot"])
        )

    is_push = F.col("event_type").eqNullSafe("PushEvent")
    user_events = with_event_keys(events, "user_id", "created_at").withColumn(
        "pushes", is_push.cast("int")
    )
    return split_hot_keys(
        events_to_spans(user_events, pause),
        "user_id",
        sessionize_by_event,
        sessionize_by_slot,
        hot_rows,
    )

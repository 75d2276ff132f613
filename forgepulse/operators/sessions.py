"""Sessionization: group a user's events that are separated by at most a given inactivity gap.

Sessions are built from *spans*: rows with ``user_id``, ``started_at``, ``ended_at`` and ``events``
that are known to contain no session boundary. A span can be one event, a previously computed
session, or all of a user's events in a time slot as long as the gap. The number of slots per day is
bounded, which keeps the per-user window small even for an account with a third of all events.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.functions.utc import add_seconds, time_slot

SESSION_GAP_SECONDS = 30 * 60


def events_to_spans(events: DataFrame, gap_seconds: int) -> DataFrame:
    """Convert each timestamped event to a single-event span with its time ``slot``."""
    return events.withColumns(
        {
            "slot": time_slot("created_at", gap_seconds),
            "started_at": F.col("created_at"),
            "ended_at": F.col("created_at"),
            "events": F.lit(1),
        }
    )


def span_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge several spans into one."""
    return [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("events").alias("events"),
    ]


def aggregate_spans_by_slot(spans: DataFrame) -> DataFrame:
    """Aggregate to one span per user and slot."""
    return spans.groupBy("user_id", "slot").agg(*span_aggregates())


def assign_session_numbers(spans: DataFrame, gap_seconds: int) -> DataFrame:
    """Assign each span a ``session_no``, starting at 1 per user. Spans may overlap."""
    user_window = Window.partitionBy("user_id").orderBy("started_at")
    latest_end = F.max("ended_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_session = F.col("started_at") <= add_seconds(latest_end, gap_seconds)
    return (
        spans.withColumn("opens", F.when(continues_session, 0).otherwise(1))
        .withColumn("session_no", F.sum("opens").over(user_window))
        .drop("opens")
    )


def merge_spans(spans: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge spans into complete sessions."""
    numbered_spans = assign_session_numbers(spans, gap_seconds)
    return (
        numbered_spans.groupBy("user_id", "session_no")
        .agg(*span_aggregates())
        .drop("session_no")
    )

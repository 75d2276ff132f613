"""Streaming sessionization, where a late event can extend a session or merge two sessions.

The sessions table serves as the state. It is partitioned by session start date, so a batch only
reads and rewrites the partitions near its own events. Rare sessions that are too long for this,
such as those of always-active bots, go in the null partition, which every batch reprocesses.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.functions.utc import (
    SECONDS_PER_HOUR,
    event_date,
    seconds_between,
    add_seconds,
)
from forgepulse.operators.sessions import (
    SESSION_GAP_SECONDS,
    events_to_spans,
    aggregate_spans_by_slot,
    merge_spans,
)
from forgepulse.schemas import DATE, TIMESTAMP, INTEGER, record
from forgepulse.streaming.runner import Job
from forgepulse.streaming.sinks import make_idempotent_merge
from forgepulse.warehouse.journal import Journal
from forgepulse.warehouse.tables import Layout, Table

SESSIONS = Layout(
    record(
        day=DATE,
        user_id=INTEGER,
        started_at=TIMESTAMP,
        ended_at=TIMESTAMP,
        events=INTEGER,
    ),
    partition_by=("day",),
    cluster_by=("user_id", "started_at"),
)
LONGEST_DATED_SESSION_SECONDS = 12 * SECONDS_PER_HOUR


def track_sessions(
    events: DataFrame, table: Table, pause: int = SESSION_GAP_SECONDS
) -> Job:
    """Maintain each user's sessions, including open ones, in a table with the ``SESSIONS`` layout."""

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return aggregate_spans_by_slot(events_to_spans(batch_df, pause)).drop("slot")

    def merge_sessions(journal: Journal, spans: DataFrame, **progress: object) -> None:
        candidate_days = F.sequence(
            event_date(
                add_seconds("started_at", -pause - LONGEST_DATED_SESSION_SECONDS)
            ),
            event_date(add_seconds("ended_at", pause)),
        )
        days = journal.partitions_of(
            spans.select(F.explode(candidate_days).alias("day"))
        )
        journal.rewrite(
            days | {None},
            lambda existing_df: _with_partition_day(
                merge_spans(existing_df.drop("day").unionByName(spans), pause)
            ),
            **progress,
        )

    event_times = events.select(
        F.col("actor.id").alias("user_id"), "created_at"
    ).dropna()
    return {
        "sessions": event_times.writeStream.foreachBatch(
            make_idempotent_merge(table, merge_sessions, aggregate_batch)
        )
    }


def _with_partition_day(sessions: DataFrame) -> DataFrame:
    within_max_duration = (
        seconds_between("started_at", "ended_at") <= LONGEST_DATED_SESSION_SECONDS
    )
    return sessions.withColumn(
        "day", F.when(within_max_duration, event_date("started_at"))
    )

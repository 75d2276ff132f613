"""Streaming jobs that detect repository star bursts and pull request closures."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.functions.utc import (
    DAYS_PER_WEEK,
    SECONDS_PER_DAY,
    event_date,
    seconds_between,
    time_slot,
)
from forgepulse.operators.accounts import with_event_keys
from forgepulse.reports.contributions import pull_request_actions
from forgepulse.schemas import DATE, TIMESTAMP, INTEGER, record
from forgepulse.streaming.repeats import deduplicate_stream
from forgepulse.streaming.runner import Job
from forgepulse.streaming.sinks import append_to_folder, upsert_into
from forgepulse.warehouse.tables import Layout, Table

STAR_BURSTS = Layout(
    record(day=DATE, repo_id=INTEGER, window_start=TIMESTAMP, users=INTEGER),
    partition_by=("day",),
    cluster_by=("repo_id", "window_start"),
)
CLOSURES = record(
    repo_id=INTEGER,
    number=INTEGER,
    opened_at=TIMESTAMP,
    closed_at=TIMESTAMP,
    seconds_open=INTEGER,
)


def alert_on_star_bursts(
    events: DataFrame,
    table: Table,
    min_users: int = 5,
    window: str = "60 minutes",
    slide: str = "15 minutes",
) -> Job:
    """Upsert an alert for each window in which at least ``min_users`` users starred a repository.

    State is keyed per user rather than held as a set per repository, to avoid skew on popular ones.
    """
    stars = with_event_keys(
        events.filter(F.col("type") == "WatchEvent"), "user_id", "repo_id", "created_at"
    )
    window_start = F.window("created_at", window, slide)["start"].alias("window_start")
    windowed_stars = stars.select("repo_id", window_start, "user_id")
    alerts = (
        deduplicate_stream(windowed_stars, windowed_stars.columns)
        .groupBy("repo_id", "window_start")
        .agg(F.count("*").alias("users"))
        .filter(F.col("users") >= min_users)
        .withColumn("day", event_date("window_start"))
    )
    return {"alerts": upsert_into(alerts, table, ["repo_id", "window_start"])}


def match_closures(
    events: DataFrame,
    folder: str,
    within_seconds: int = DAYS_PER_WEEK * SECONDS_PER_DAY,
) -> Job:
    """Append a row for each pull request open event and each close up to ``within_seconds`` later.

    Events may arrive in either order. Both sides are deduplicated before the join to avoid duplicate
    matches, and the join key includes a time bucket so that only nearby events are compared.
    """
    actions = pull_request_actions(events)

    def get_action_times(action: str, timestamp_col: str) -> DataFrame:
        action_df = actions.filter(F.col("action") == action).select(
            "repo_id", "number", F.col("created_at").alias(timestamp_col)
        )
        return deduplicate_stream(action_df, action_df.columns).withColumn(
            "slot", time_slot(timestamp_col, within_seconds)
        )

    candidate_slots = F.explode(F.array("slot", F.col("slot") + 1))
    opened_df = get_action_times("opened", "opened_at").withColumn(
        "slot", candidate_slots
    )
    elapsed = seconds_between("opened_at", "closed_at")
    matches = (
        opened_df.join(
            get_action_times("closed", "closed_at"), ["repo_id", "number", "slot"]
        )
        .filter(elapsed.between(0, within_seconds))
        .withColumn("seconds_open", F.floor(elapsed))
        .select(*CLOSURES.names)
    )
    return {"closures": append_to_folder(matches, folder)}

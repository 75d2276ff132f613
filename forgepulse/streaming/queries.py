"""Predefined queries that replay event history through a streaming job and return its output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from forgepulse.operators.activity import select_flattened
from forgepulse.plans.targets import Warehouse
from forgepulse.scratch import new_scratch_path
from forgepulse.sources.datasets import TIMELINE_EVENTS
from forgepulse.sources.downloads import read_hourly_lines
from forgepulse.streaming import counts, loads, repeats, repos, sessions
from forgepulse.streaming.replay import replay_events, replay_hourly_files
from forgepulse.streaming.sinks import read_file_sink
from forgepulse.warehouse.catalog import create_scratch_namespace
from forgepulse.warehouse.tables import ACTIVE_USERS, create_scratch_table


def stream_archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load hourly files into ``general_activity`` as they arrive, and return the stored events."""
    warehouse = Warehouse.in_namespace(spark, create_scratch_namespace(spark))
    job = partial(loads.ingest_archives, warehouse=warehouse)
    replay_hourly_files(read_hourly_lines(spark, data_dir), job)
    return select_flattened(
        warehouse.activity.read(),
        *("archive_date", "created_at", "event_type"),
        *("user_id", "username", "repo_id"),
        *("day", "hour", "weekday"),
    )


def stream_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts per user, updated incrementally with each batch."""
    table = create_scratch_table(spark, "active_users", ACTIVE_USERS)
    events = _read_events(spark, data_dir, "type", "actor", "repo")
    replay_events(events, partial(loads.count_active_users, table=table))
    return table.read()


def stream_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per hour and type, excluding those delivered more than two hours late."""
    table = create_scratch_table(spark, "hourly_counts", counts.HOURLY_COUNTS)
    quarantine_folder = new_scratch_path(spark, "set_aside")
    job = partial(counts.count_hourly, table=table, set_aside_folder=quarantine_folder)
    replay_events(TIMELINE_EVENTS.read(spark, data_dir), job)
    return table.read().drop("month")


def stream_busiest_day_by_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's busiest day per event type, refreshed after every batch."""
    table = create_scratch_table(spark, "busiest_days", counts.BUSIEST_DAYS)
    events = _read_events(spark, data_dir, "type")
    replay_events(events, partial(counts.track_busiest_days, table=table))
    return table.read()


def stream_deduplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the event stream by event ID and return the unique events."""
    folder = new_scratch_path(spark, "unique_events")
    events = _read_events(spark, data_dir, "id", "type", "actor", "repo")
    replay_events(events, partial(repeats.unique_events, folder=folder))
    return read_file_sink(spark, folder, repeats.UNIQUE_EVENTS)


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize developer activity, extending and merging sessions as late events arrive."""
    table = create_scratch_table(spark, "sessions", sessions.SESSIONS)
    events = _read_events(spark, data_dir, "actor")
    replay_events(events, partial(sessions.track_sessions, table=table))
    return table.read().drop("day")


def stream_star_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours in which a repository was starred by five or more users."""
    table = create_scratch_table(spark, "star_bursts", repos.STAR_BURSTS)
    events = _read_events(spark, data_dir, "type", "actor", "repo")
    replay_events(events, partial(repos.alert_on_star_bursts, table=table))
    return table.read().drop("day")


def stream_pull_request_closures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match pull request open events to their close events within the next seven days."""
    folder = new_scratch_path(spark, "closures")
    events = _read_events(spark, data_dir, "type", "actor", "repo", "payload")
    replay_events(events, partial(repos.match_closures, folder=folder))
    return read_file_sink(spark, folder, repos.CLOSURES)


def _read_events(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    """Read only the given event fields and time columns, so a replay copies no unused data."""
    events = TIMELINE_EVENTS.read(spark, data_dir)
    return events.select(*fields, "created_at", "archive_date", "archive_hour")

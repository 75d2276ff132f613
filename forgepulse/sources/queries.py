"""Predefined jobs that read archives. Any output files go to the shared scratch folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.functions.utc import event_date, event_hour
from forgepulse.scratch import materialize, new_scratch_path
from forgepulse.session import session_settings
from forgepulse.sources.archives import read_archives, read_hourly_files
from forgepulse.sources.datasets import ARCHIVE_LINES
from forgepulse.sources.discovery import (
    discover_paths,
    field_coverage,
    read_with_inferred_schema,
)
from forgepulse.sources.downloads import read_hourly_lines, restore_hourly_files
from forgepulse.sources.events import parse_events, explode_payload_entries
from forgepulse.sources.packing import write_daily_objects
from forgepulse.sources.raw_area import RawArea


def union_hourly_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all hourly file lines, including duplicates, with their archive date and hour."""
    lines = read_hourly_files(spark, restore_hourly_files(spark, data_dir))
    return lines.select("archive_date", "archive_hour", "line")


def scan_events_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all hourly files into typed events with their archive date and hour."""
    lines = read_hourly_files(spark, restore_hourly_files(spark, data_dir))
    fields = ("id", "type", "actor", "repo", "org", "public", "created_at")
    return parse_events(lines, fields).selectExpr(
        "archive_date",
        "archive_hour",
        "id AS event_id",
        "type AS event_type",
        "created_at",
        "public AS is_public",
        "actor.id AS user_id",
        "actor.login AS username",
        "repo.id AS repo_id",
        "repo.name AS repo_name",
        "org.id AS org_id",
        "org.login AS org_login",
    )


def scan_gzip_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each date's hourly files into one gzip object and aggregate its events."""
    root = new_scratch_path(spark, "daily")
    write_daily_objects(spark, restore_hourly_files(spark, data_dir), root)
    events = parse_events(read_archives(spark, root), ("actor", "created_at"))
    return events.groupBy("archive_date").agg(
        F.count("*").alias("events"),
        F.count("created_at").alias("timed_events"),
        F.count_distinct("actor.id").alias("users"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )


def scan_raw_day(
    spark: SparkSession, data_dir: str, logical_date: date = date(2022, 5, 1)
) -> DataFrame:
    """Land all archives, then count one date partition's events by day, hour and type."""
    raw_area = RawArea(spark, new_scratch_path(spark, "raw"))
    raw_area.land(read_hourly_lines(spark, data_dir))
    events = raw_area.events([logical_date], ("type", "created_at"))
    return events.groupBy(
        event_date("created_at").alias("day"),
        event_hour("created_at").alias("hour"),
        F.col("type").alias("event_type"),
    ).agg(F.count("*").alias("events"))


def scan_json_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all archives, infer their schema and count the non-null rows for each field."""
    raw_area = RawArea(spark, new_scratch_path(spark, "raw"))
    raw_area.land(read_hourly_lines(spark, data_dir))
    # Without case sensitivity, keys that differ only in case are rejected as duplicate columns.
    with session_settings(spark, {"spark.sql.caseSensitive": "true"}):
        return materialize(
            field_coverage(read_with_inferred_schema(spark, raw_area.root))
        )


def infer_event_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every JSON path in the downloaded records, at any depth, with its inferred type."""
    return discover_paths(ARCHIVE_LINES.read_for_parsing(spark, data_dir))


def payload_as_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key-value entries of every payload in the hourly files, regardless of schema."""
    return explode_payload_entries(read_hourly_lines(spark, data_dir))

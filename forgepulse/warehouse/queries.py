"""Predefined jobs that write the event history to scratch storage and summarize the output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.operators.activity import active_users, general_activity
from forgepulse.scratch import cached, new_scratch_path
from forgepulse.sources.datasets import TIMELINE_EVENTS
from forgepulse.warehouse.exports import (
    DEFAULT_FILE_COUNT,
    rows_per_file,
    write_even_files,
)
from forgepulse.warehouse.tables import (
    ACTIVE_USERS,
    GENERAL_ACTIVITY,
    create_scratch_table,
)


def layout_general_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write events partitioned by day and clustered by type, then summarize the table by both."""
    table = create_scratch_table(spark, "general_activity", GENERAL_ACTIVITY)
    table.append(general_activity(TIMELINE_EVENTS.read(spark, data_dir)))
    return (
        table.read()
        .groupBy("day", "event_type")
        .agg(
            F.count("*").alias("events"),
            F.count_distinct("user.id").alias("users"),
            F.count_distinct("repo.id").alias("repos"),
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
        )
    )


def layout_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write per-user counts partitioned by day and clustered by username, then summarize by day."""
    table = create_scratch_table(spark, "active_users", ACTIVE_USERS)
    with cached(
        active_users(general_activity(TIMELINE_EVENTS.read(spark, data_dir)))
    ) as counts:
        table.append(counts)
    return (
        table.read()
        .groupBy("day")
        .agg(
            F.count("*").alias("row_count"),
            F.sum("count").alias("events"),
            F.min("username").alias("first_username"),
            F.max("username").alias("last_username"),
        )
    )


def repartition_events(
    spark: SparkSession, data_dir: str, num_files: int = DEFAULT_FILE_COUNT
) -> DataFrame:
    """Rewrite all events as evenly sized files and return the row count per file."""
    events = TIMELINE_EVENTS.read(spark, data_dir)
    return rows_per_file(
        write_even_files(events, new_scratch_path(spark, "events"), num_files),
        num_files,
    )

"""Streaming counts for the dashboard. State is one count per event type and hour or day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.functions.utc import epoch_hour, event_date, hour_start, month_start
from forgepulse.operators.accounts import with_event_keys
from forgepulse.quality.deliveries import delay_hours
from forgepulse.schemas import DATE, TIMESTAMP, INTEGER, TEXT, record
from forgepulse.scratch import cached
from forgepulse.streaming.runner import Job
from forgepulse.streaming.sinks import append_to_folder, upsert_into
from forgepulse.warehouse.tables import Layout, Table

HOURLY_COUNTS = Layout(
    record(month=DATE, hour_start=TIMESTAMP, event_type=TEXT, events=INTEGER),
    partition_by=("month",),
    cluster_by=("hour_start",),
)
BUSIEST_DAYS = Layout(
    record(month=DATE, event_type=TEXT, day=DATE, events=INTEGER),
    partition_by=("month",),
    cluster_by=("event_type",),
)


def count_hourly(
    events: DataFrame, table: Table, set_aside_folder: str, max_delay_hours: int = 2
) -> Job:
    """Count events per hour and type; quarantine early, overly late and null-timestamp events.

    Lateness is measured against the event's source file. Unlike a watermark, this does not depend
    on the other events in a batch, and rejected rows are retained.
    """
    is_on_time = F.coalesce(delay_hours().between(0, max_delay_hours), F.lit(False))
    counts = (
        with_event_keys(events.filter(is_on_time))
        .groupBy(
            month_start("day").alias("month"),
            hour_start(epoch_hour("created_at")).alias("hour_start"),
            "event_type",
        )
        .agg(F.count("*").alias("events"))
    )
    return {
        "counts": upsert_into(counts, table, ["hour_start", "event_type"]),
        "set_aside": append_to_folder(events.filter(~is_on_time), set_aside_folder),
    }


def track_busiest_days(events: DataFrame, table: Table) -> Job:
    """After each batch, write each month's busiest days per event type, including ties."""
    rank_window = Window.partitionBy("month", "event_type").orderBy(F.desc("events"))

    def write_busiest_days(batch: DataFrame, _batch_id: int) -> None:
        top_ranked = batch.withColumn("rank", F.rank().over(rank_window)).filter(
            "rank = 1"
        )
        with cached(top_ranked.drop("rank")) as busiest_days:
            table.overwrite_partitions(busiest_days)

    day = event_date("created_at")
    daily_counts = (
        events.filter(F.col("created_at").isNotNull())
        .groupBy(month_start(day).alias("month"), day.alias("day"), "type")
        .agg(F.count("*").alias("events"))
        .withColumnRenamed("type", "event_type")
    )
    return {
        "winners": daily_counts.writeStream.outputMode("complete").foreachBatch(
            write_busiest_days
        )
    }

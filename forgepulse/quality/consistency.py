"""Reconciliation of the two warehouse tables and detection of payload schema drift."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.functions.utc import event_date


def reconcile(activity: DataFrame, user_counts: DataFrame) -> DataFrame:
    """Compare the event counts of both tables per day and event type.

    A day duplicated by a retry has more ``activity_rows`` than ``distinct_rows``. A day left
    incomplete by an interrupted load has the status ``more_activity`` or ``more_counted``.
    """
    activity_counts = activity.groupBy(
        event_date("created_at").alias("day"), "event_type"
    ).agg(
        F.count("*").alias("activity_rows"),
        F.count_distinct(F.struct("created_at", "user.id", "repo.id")).alias(
            "distinct_rows"
        ),
    )
    rollup_counts = user_counts.select(
        "day", "event_type", F.col("count").alias("counted_events")
    )
    measures = ["activity_rows", "distinct_rows", "counted_events"]
    diff = F.col("activity_rows") - F.col("counted_events")
    status = (
        F.when(diff > 0, "more_activity")
        .when(diff < 0, "more_counted")
        .otherwise("match")
    )
    return (
        activity_counts.unionByName(rollup_counts, allowMissingColumns=True)
        .groupBy("day", "event_type")
        .agg(*[F.sum(name).alias(name) for name in measures])
        .fillna(0, measures)
        .withColumn("status", status)
    )


def payload_key_drift(events: DataFrame) -> DataFrame:
    """Profile each payload key per event type, including coverage and first and last seen dates."""
    key_stats = (
        events.select("type", "archive_date", F.explode("payload"))
        .groupBy(F.col("type").alias("event_type"), F.col("key").alias("payload_key"))
        .agg(
            F.count("*").alias("events"),
            F.count_if(F.col("value").isNull()).alias("null_values"),
            F.min("archive_date").alias("first_seen"),
            F.max("archive_date").alias("last_seen"),
            F.max(F.length("value")).cast("long").alias("max_length"),
        )
    )
    type_totals = events.groupBy("type").agg(F.count("*").alias("type_events"))
    return key_stats.join(
        type_totals, F.col("event_type").eqNullSafe(F.col("type"))
    ).select(
        "event_type",
        "payload_key",
        "events",
        "null_values",
        (F.col("events") / F.col("type_events")).alias("coverage"),
        "first_seen",
        "last_seen",
        "max_length",
    )

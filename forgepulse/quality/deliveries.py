"""Checks for late-arriving events, duplicate deliveries and changes between downloads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.functions.filters import date_in, collect_distinct_dates
from forgepulse.functions.utc import HOURS_PER_DAY, epoch_hour, epoch_hour_at
from forgepulse.operators.accounts import with_event_keys
from forgepulse.sources.events import parse_events

_DELIVERY_ORDER = (
    "archive_date",
    "archive_hour",
    "created_at",
    "event_type",
    "user_id",
    "username",
    "repo_id",
)


def delay_hours() -> Column:
    """Return the delay in hours from an event's creation hour to its archive file's hour."""
    return epoch_hour_at("archive_date", F.col("archive_hour")) - epoch_hour(
        "created_at"
    )


def lateness_report(events: DataFrame) -> DataFrame:
    """Count events and the other days they fall on, per archive date and ``lateness`` bucket."""
    delay = F.col("delay")
    lateness = (
        F.when(delay.isNull(), "untimed")
        .when(delay < 0, "early")
        .when(delay == 0, "on_time")
        .when(delay <= HOURS_PER_DAY, "late")
        .otherwise("very_late")
    )
    other_day = F.when(F.col("day") != F.col("archive_date"), F.col("day"))
    return (
        with_event_keys(events)
        .withColumn("delay", delay_hours())
        .groupBy("archive_date", lateness.alias("lateness"))
        .agg(
            F.count("*").alias("events"),
            F.count_distinct(other_day).alias("other_days"),
            F.max(delay).alias("max_delay_hours"),
        )
    )


def deduplicate_deliveries(events: DataFrame) -> DataFrame:
    """Deduplicate by event id, keeping the first delivery and the number of ``deliveries``.

    Events with a null id cannot be matched, so all are kept. An aggregate is used instead of a
    window so that each task keeps only one row per id, however many duplicates there are.
    """
    deliveries = (
        with_event_keys(events)
        .withColumn("username", F.col("actor.login"))
        .select(F.col("id").alias("event_id"), *_DELIVERY_ORDER)
    )
    nulls_last_keys = []
    for name in _DELIVERY_ORDER:
        nulls_last_keys += [F.col(name).isNull().alias(f"lacks_{name}"), name]
    first_deliveries = (
        deliveries.filter(F.col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(
            F.min(F.struct(*nulls_last_keys)).alias("first"),
            F.count("*").alias("deliveries"),
        )
        .select(
            "event_id", *[f"first.{name}" for name in _DELIVERY_ORDER], "deliveries"
        )
    )
    null_id_events = deliveries.filter(F.col("event_id").isNull()).withColumn(
        "deliveries", F.lit(1)
    )
    return first_deliveries.unionByName(null_id_events)


def diff_downloads(first_download: DataFrame, second_download: DataFrame) -> DataFrame:
    """Return the events ``added``, ``removed`` or ``changed`` on the second download's dates.

    Both inputs are hourly lines. Events are compared on parsed fields that the warehouse stores,
    so duplicates, JSON key order and timestamp formatting are ignored.
    """
    dates = collect_distinct_dates(second_download, "archive_date")
    lines = (
        first_download.filter(date_in("archive_date", dates))
        .select("archive_date", "line", F.lit(True).alias("is_first"))
        .union(second_download.select("archive_date", "line", F.lit(False)))
    )
    compared_fields = (
        "created_at",
        "type",
        "actor.id",
        "actor.login",
        "actor.avatar_url",
        "repo.id",
    )
    versions = (
        parse_events(lines, ("id", "type", "actor", "repo", "created_at"))
        .withColumnRenamed("id", "event_id")
        .filter(F.col("event_id").isNotNull())
        .groupBy("archive_date", "event_id", *compared_fields)
        .agg(
            F.max("is_first").alias("in_first"),
            F.max(~F.col("is_first")).alias("in_second"),
        )
    )
    change = (
        F.when(~F.max("in_first"), "added")
        .when(~F.max("in_second"), "removed")
        .when(F.max(F.col("in_first") != F.col("in_second")), "changed")
    )
    return (
        versions.groupBy("archive_date", "event_id")
        .agg(change.alias("change"))
        .filter(F.col("change").isNotNull())
    )

"""Checks for missing hours and hourly volume anomalies."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.functions.utc import (
    DAYS_PER_WEEK,
    HOURS_PER_DAY,
    epoch_hour,
    epoch_hour_at,
    event_date,
    event_hour,
    hour_start,
)
from forgepulse.periods import Period
from forgepulse.sources.archives import filter_hourly_files


def hourly_volume(events: DataFrame, period: Period) -> DataFrame:
    """Count ``events`` per ``epoch_hour`` and ``hour_start`` in a period, zero-filling gaps."""
    counts = (
        events.filter(period.covers())
        .groupBy(epoch_hour("created_at").alias("epoch_hour"))
        .agg(F.count("*").alias("events"))
    )
    hours = (
        period.hours(events.sparkSession).join(counts, "epoch_hour", "left").fillna(0)
    )
    return hours.withColumn("hour_start", hour_start(F.col("epoch_hour")))


def missing_hours(events: DataFrame, period: Period) -> DataFrame:
    """Return each UTC ``day`` and ``hour`` of a period in which no event was created."""
    empty_hours = hourly_volume(events, period).filter(F.col("events") == 0)
    return empty_hours.select(
        event_date("hour_start").alias("day"), event_hour("hour_start").alias("hour")
    )


def detect_volume_anomalies(
    events: DataFrame, period: Period, factor: float = 2.0
) -> DataFrame:
    """Compare each hour's volume with ``typical``, the median for the same hour of the week.

    The ``verdict`` is high above ``typical * factor`` and low below ``typical / factor``.
    """
    hour_of_week = F.pmod("epoch_hour", F.lit(DAYS_PER_WEEK * HOURS_PER_DAY))
    volume = F.col("events")
    baseline = F.col("typical")
    verdict = (
        F.when(volume > baseline * factor, "high")
        .when(volume * factor < baseline, "low")
        .otherwise("normal")
    )
    return (
        hourly_volume(events, period)
        .withColumn(
            "typical", F.percentile(volume, 0.5).over(Window.partitionBy(hour_of_week))
        )
        .select("hour_start", volume, baseline, verdict.alias("verdict"))
    )


def find_archive_outages(
    first_download: DataFrame, second_download: DataFrame
) -> DataFrame:
    """Find ranges of consecutive hours with no file and count the hours a second download recovers.

    Both inputs need only ``file_name``. A file is expected for every hour from the first download's
    earliest date through its latest. The unpartitioned window sees at most one row per hour.
    """
    file_names = first_download.select(
        "file_name", F.lit(True).alias("in_first")
    ).union(second_download.select("file_name", F.lit(False)))
    files = (
        filter_hourly_files(file_names.distinct())
        .groupBy("archive_date", "archive_hour")
        .agg(F.max("in_first").alias("in_first"))
    )
    expected = (
        files.filter("in_first")
        .agg(F.sequence(F.min("archive_date"), F.max("archive_date")).alias("dates"))
        .select(F.explode("dates").alias("archive_date"))
        .withColumn(
            "archive_hour", F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_DAY - 1)))
        )
    )
    missing = (
        expected.join(files, ["archive_date", "archive_hour"], "left")
        .filter(~F.col("in_first").eqNullSafe(True))
        .withColumn("hour", epoch_hour_at("archive_date", F.col("archive_hour")))
    )
    return (
        missing.withColumn(
            "outage", F.col("hour") - F.row_number().over(Window.orderBy("hour"))
        )
        .groupBy("outage")
        .agg(
            hour_start(F.min("hour")).alias("first_hour"),
            hour_start(F.max("hour")).alias("last_hour"),
            F.count("*").alias("hours"),
            F.count_if(~F.col("in_first")).alias("recovered_hours"),
        )
        .drop("outage")
    )

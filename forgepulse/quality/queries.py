"""Predefined data quality checks over the datasets in a directory."""

from pyspark.sql import DataFrame, SparkSession

from forgepulse.periods import COLLECTION_PERIOD, Period
from forgepulse.quality import consistency, coverage, deliveries
from forgepulse.sources.datasets import (
    ARCHIVE_LINES,
    REFETCHED_LINES,
    STORED_ACTIVITY,
    STORED_USER_COUNTS,
    TIMELINE_EVENTS,
)
from forgepulse.sources.downloads import read_hourly_lines


def missing_hours(
    spark: SparkSession, data_dir: str, period: Period = COLLECTION_PERIOD
) -> DataFrame:
    """Return the expected hours in which no event was recorded."""
    return coverage.missing_hours(TIMELINE_EVENTS.read(spark, data_dir), period)


def hourly_volume_anomalies(
    spark: SparkSession, data_dir: str, period: Period = COLLECTION_PERIOD
) -> DataFrame:
    """Compare each hour's volume with its baseline to detect bot spikes and partial outages."""
    return coverage.detect_volume_anomalies(
        TIMELINE_EVENTS.read(spark, data_dir), period
    )


def archive_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ranges of missing hourly files and how many hours the second download recovered."""
    return coverage.find_archive_outages(
        ARCHIVE_LINES.read(spark, data_dir), REFETCHED_LINES.read(spark, data_dir)
    )


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the delay from event time to file time and how many earlier days a load affects."""
    return deliveries.lateness_report(TIMELINE_EVENTS.read(spark, data_dir))


def deduplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events by id, keeping the first delivery."""
    return deliveries.deduplicate_deliveries(TIMELINE_EVENTS.read(spark, data_dir))


def refetch_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events that reloading from the second download would add, remove or change."""
    return deliveries.diff_downloads(
        read_hourly_lines(spark, data_dir),
        read_hourly_lines(spark, data_dir, REFETCHED_LINES),
    )


def reconcile_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the two warehouse tables to find duplicated and partially loaded days."""
    return consistency.reconcile(
        STORED_ACTIVITY.read(spark, data_dir), STORED_USER_COUNTS.read(spark, data_dir)
    )


def payload_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payload keys of each event type and when they were first and last seen."""
    return consistency.payload_key_drift(TIMELINE_EVENTS.read(spark, data_dir))

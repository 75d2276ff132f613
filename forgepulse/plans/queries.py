"""Predefined load jobs. Each writes to a scratch namespace and queries the resulting tables."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forgepulse.functions.utc import event_date
from forgepulse.operators.activity import (
    filter_activity,
    select_flattened,
    with_recomputed_day,
)
from forgepulse.periods import COLLECTION_PERIOD, REPORTING_MONTH, Period
from forgepulse.plans import upkeep
from forgepulse.plans.backfill import (
    BackfillResult,
    create_scratch_loader,
    get_succeeded_dates,
)
from forgepulse.plans.daily import activity_from_lines, run_daily
from forgepulse.plans.merge import LATEST_EVENTS, upsert_events
from forgepulse.plans.quarantine import validate_lines
from forgepulse.reports.busiest import activity_report
from forgepulse.scratch import cached, new_scratch_path
from forgepulse.sources.archives import read_hourly_files
from forgepulse.sources.datasets import (
    ARCHIVE_LINES,
    LOAD_RUNS,
    REFETCHED_LINES,
    STAMPED_ACTIVITY,
    STORED_ACTIVITY,
    STORED_USER_COUNTS,
)
from forgepulse.sources.downloads import read_hourly_lines, restore_hourly_files
from forgepulse.sources.raw_area import RawArea
from forgepulse.warehouse.catalog import create_scratch_namespace
from forgepulse.warehouse.tables import (
    ACTIVE_USERS,
    GENERAL_ACTIVITY,
    create_scratch_table,
)


def daily_load_general_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all hourly gzip files into ``general_activity`` and return every stored event."""
    table = create_scratch_table(spark, "general_activity", GENERAL_ACTIVITY)
    lines = read_hourly_files(spark, restore_hourly_files(spark, data_dir))
    with cached(activity_from_lines(lines).drop("archive_date")) as activity:
        table.append(activity)
    return select_flattened(
        table.read(),
        *("created_at", "event_type"),
        *(
            "user_id",
            "username",
            "display_login",
            "avatar_url",
            "gravatar_id",
            "user_url",
        ),
        *("repo_id", "repo_name", "repo_url"),
        *("day", "hour", "weekday"),
    )


def daily_load_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job on the files of every archive date and return the stored counts."""
    namespace = create_scratch_namespace(spark)
    warehouse = run_daily(
        spark,
        restore_hourly_files(spark, data_dir),
        f"{namespace}.general_activity",
        f"{namespace}.active_users",
        plain=True,
    )
    return warehouse.users.read()


def backfill_pending_dates(
    spark: SparkSession, data_dir: str, start: date = COLLECTION_PERIOD.first
) -> DataFrame:
    """Backfill dates from ``start`` to the latest archive that have no successful scheduled run.

    Returns each pending date with its status and the number of rows loaded into each table.
    """
    lines = read_hourly_lines(spark, data_dir)
    loader = create_scratch_loader(spark)
    (end,) = lines.agg(F.max("archive_date")).first()
    result = BackfillResult([], [])
    if end is not None and end >= start:
        succeeded_dates = get_succeeded_dates(LOAD_RUNS.read(spark, data_dir))
        result = loader.backfill(Period(start, end), lines, skip=succeeded_dates)
    return loader.describe(result)


def reload_refetched_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first download, reload the refetched dates, and return counts for both tables."""
    loader = create_scratch_loader(spark)
    loader.raw.land(read_hourly_lines(spark, data_dir))
    loader.resume()
    loader.reload(lines=read_hourly_lines(spark, data_dir, REFETCHED_LINES))
    return loader.warehouse.tally("archive_date", "day")


def monthly_activity_report(
    spark: SparkSession, data_dir: str, month: Period = REPORTING_MONTH
) -> DataFrame:
    """Append the archives to the stored activity and report a month's busiest days and weekdays."""
    raw = RawArea(spark, new_scratch_path(spark, "raw"))
    raw.land(read_hourly_lines(spark, data_dir))
    table = create_scratch_table(spark, "general_activity", GENERAL_ACTIVITY)
    table.append(with_recomputed_day(STORED_ACTIVITY.read(spark, data_dir)))
    with cached(activity_from_lines(raw.lines()).drop("archive_date")) as activity:
        table.append(activity)
    return activity_report(
        filter_activity(table.read(), month.first, month.last), month
    )


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every downloaded line and count the lines per file and verdict."""
    lines = ARCHIVE_LINES.read_for_parsing(spark, data_dir)
    return validate_lines(lines, new_scratch_path(spark, "validated")).verdict_counts()


def upsert_events_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert both downloads and return the latest version of each event id."""
    table = create_scratch_table(spark, "latest_events", LATEST_EVENTS)
    for download_no, download in enumerate((ARCHIVE_LINES, REFETCHED_LINES), start=1):
        upsert_events(
            table,
            read_hourly_lines(spark, data_dir, download),
            download.name,
            download_no,
        )
    return table.read().drop("download_no", "archive_hour")


def rebuild_disagreeing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute undercounted days that have reliable activity data and return all stored counts."""
    table = create_scratch_table(spark, "active_users", ACTIVE_USERS)
    table.append(STORED_USER_COUNTS.read(spark, data_dir))
    upkeep.rebuild_user_counts(table, STORED_ACTIVITY.read(spark, data_dir))
    return table.read()


def remove_retried_appends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete duplicates from load retries; count rows kept and removed per archive date and day."""
    stamped_activity = STAMPED_ACTIVITY.read(spark, data_dir)
    layout = replace(GENERAL_ACTIVITY, schema=STAMPED_ACTIVITY.schema)
    table = create_scratch_table(spark, "general_activity", layout)
    table.append(stamped_activity)
    upkeep.remove_retried_appends(table)

    key_columns = ["archive_date", event_date("created_at").alias("day"), "attempt"]
    kept_count = F.count_if("is_kept")
    input_count = F.count_if(~F.col("is_kept"))
    return (
        stamped_activity.select(*key_columns, F.lit(False).alias("is_kept"))
        .union(table.read().select(*key_columns, F.lit(True)))
        .groupBy("archive_date", "day")
        .agg(
            F.max("attempt").alias("kept_attempt"),
            kept_count.alias("rows_kept"),
            (input_count - kept_count).alias("rows_removed"),
        )
        .withColumn(
            "kept_attempt",
            F.max("kept_attempt").over(Window.partitionBy("archive_date")),
        )
    )

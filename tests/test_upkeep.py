from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from forgepulse.operators.activity import active_users, general_activity
from forgepulse.plans import queries
from forgepulse.plans.upkeep import (
    RepairResult,
    compact,
    count_rows_per_file,
    rebuild_user_counts,
    remove_retried_appends,
)
from forgepulse.sources.datasets import STAMPED_ACTIVITY, STORED_USER_COUNTS
from forgepulse.warehouse.tables import (
    ACTIVE_USERS,
    GENERAL_ACTIVITY,
    Table,
    create_scratch_table,
)
from tests.builders import april, event, timeline
from tests.comparing import assert_rows_equal, list_data_files, collect_rows


def day_of_events(day, users=10, **fields):
    created_at = day and f"2022-04-{day:02} 12:00"
    return [
        event(created_at, f"Type{user * 7 % 5}", user, **fields)
        for user in range(users)
    ]


def compute_activity(spark, *event_batches, keep=()):
    return general_activity(
        timeline(spark, [row for batch in event_batches for row in batch]), keep
    )


def test_rebuild_recounts_only_days_with_valid_activity(spark):
    correct, duplicated, incomplete, uncounted, uncounted_duplicated = map(
        day_of_events, range(1, 6)
    )
    undated = day_of_events(None)
    table = create_scratch_table(spark, "active_users", ACTIVE_USERS)
    table.append(active_users(compute_activity(spark, correct, duplicated, incomplete)))
    untouched_files = list_data_files(table)
    activity_df = compute_activity(
        spark,
        correct,
        duplicated * 2,
        incomplete[:5],
        uncounted,
        uncounted_duplicated * 2,
        undated,
    )

    corrupt_days = {"2022-04-02", "2022-04-03", "2022-04-05"}
    assert rebuild_user_counts(table, activity_df) == RepairResult(
        {"2022-04-04", None}, corrupt_days
    )
    assert rebuild_user_counts(table, activity_df) == RepairResult(set(), corrupt_days)
    assert untouched_files < list_data_files(table)
    expected_df = active_users(
        compute_activity(spark, correct, duplicated, incomplete, uncounted, undated)
    )
    assert_rows_equal(table.read(), expected_df)


def test_rebuild_skips_sample_days_with_duplicated_or_deleted_activity(
    spark, data_root
):
    def compute_daily_totals(counts_df):
        filtered_df = counts_df.filter(
            F.col("day").isin([april(day) for day in (5, 11, 14, 18)])
        )
        return filtered_df.groupBy("day").sum("count")

    data_dir = f"{data_root}/sf0.1"
    repaired_df = queries.rebuild_disagreeing_days(spark, data_dir)
    assert_rows_equal(
        compute_daily_totals(repaired_df),
        compute_daily_totals(STORED_USER_COUNTS.read(spark, data_dir)),
    )


@pytest.fixture
def scattered(spark):
    """Return a table with day 1 in three files, day 2 in one large file, and day 3 already compact."""
    table = create_scratch_table(spark, "general_activity", GENERAL_ACTIVITY)
    table.append(compute_activity(spark, day_of_events(2, 45), day_of_events(3)))
    for _ in range(3):
        table.append(compute_activity(spark, day_of_events(1), day_of_events(None, 2)))
    return table


def test_compaction_writes_fewest_sorted_files_and_skips_compact_partitions(scattered):
    original_rows = collect_rows(scattered.read())
    untouched_files = {path for path in list_data_files(scattered) if "04-03" in path}
    assert compact(scattered, rows_per_file=20) == {"2022-04-01", "2022-04-02", None}

    file_row_counts = {
        "2022-04-01": [20, 10],
        "2022-04-02": [20, 20, 5],
        "2022-04-03": [10],
        None: [6],
    }
    expected = [
        (day, row_count)
        for day in file_row_counts
        for row_count in file_row_counts[day]
    ]
    assert_rows_equal(count_rows_per_file(scattered).select("day", "rows"), expected)
    assert_rows_equal(scattered.read(), original_rows)
    assert untouched_files < list_data_files(scattered)
    for path in list_data_files(scattered):
        event_types = pq.ParquetFile(path).read()["event_type"].to_pylist()
        assert event_types == sorted(event_types)
    assert compact(scattered, rows_per_file=20) == set()


def test_compaction_recovers_from_partial_partition_overwrite(scattered, monkeypatch):
    original_rows = collect_rows(scattered.read())

    def fail_after_partial_overwrite(table, *_args, **_kwargs):
        table.overwrite_partitions(compute_activity(table.spark, day_of_events(1, 1)))
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Table, "replace", fail_after_partial_overwrite)
        compact(scattered)
    compact(scattered)
    assert_rows_equal(scattered.read(), original_rows)
    assert len(list_data_files(scattered)) == 4


def test_removes_only_earlier_attempts_without_rewriting_other_partitions(spark):
    def make_attempt(attempt_number, *event_batches):
        activity_df = compute_activity(spark, *event_batches, keep=["archive_date"])
        return activity_df.withColumn("attempt", F.lit(attempt_number))

    late_events = day_of_events(1, archive_date=april(2))
    expected_df = make_attempt(2, day_of_events(2) * 2).union(
        make_attempt(1, day_of_events(3) * 2)
    )
    layout = replace(GENERAL_ACTIVITY, schema=STAMPED_ACTIVITY.schema)
    table = create_scratch_table(spark, "general_activity", layout)
    table.append(make_attempt(1, late_events, day_of_events(2)).union(expected_df))
    untouched_files = {path for path in list_data_files(table) if "04-03" in path}

    assert remove_retried_appends(table) == {"2022-04-01", "2022-04-02"}
    assert remove_retried_appends(table) == set()
    assert untouched_files < list_data_files(table)
    assert_rows_equal(table.read(), expected_df.select(layout.schema.names))

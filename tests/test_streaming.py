"""Streaming tests that supply input manually and replay each batch to simulate crash recovery."""

import os
from datetime import timedelta

import pytest

from forgepulse.plans.targets import Warehouse
from forgepulse.scratch import ScratchFolder
from forgepulse.session import session_settings
from forgepulse.sources.archives import stream_hourly_files
from forgepulse.sources.datasets import TIMELINE_EVENTS
from forgepulse.streaming import (
    counts,
    loads,
    queries,
    repeats,
    repos,
    runner,
    sessions,
)
from forgepulse.streaming.replay import replay_events
from forgepulse.streaming.runner import run_available_now
from forgepulse.warehouse.catalog import create_scratch_namespace
from forgepulse.warehouse.tables import ACTIVE_USERS, create_scratch_table
from tests.builders import NOON, april, at, event, line, timeline, write_gzip
from tests.comparing import assert_rows_equal, collect_rows, run_sql


class StreamHarness:
    def __init__(self, spark, folder):
        self.spark = spark
        self.inbox = folder / "inbox"
        self.checkpoint = folder / "progress"
        self.inbox.mkdir()
        self.events = spark.readStream.schema(TIMELINE_EVENTS.schema).parquet(
            str(self.inbox)
        )

    def deliver(self, job, *events):
        timeline(self.spark, events).write.mode("append").parquet(str(self.inbox))
        self.run(job)
        self.forget_last_commit()
        self.run(job)

    def run(self, job):
        run_available_now(self.spark, job, str(self.checkpoint), state_partitions=2)

    def forget_last_commit(self):
        for commits_dir in self.checkpoint.glob("*/commits"):
            last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
            for path in commits_dir.iterdir():
                if path.name.lstrip(".").partition(".")[0] == str(last_batch_id):
                    path.unlink()


@pytest.fixture
def feed(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def test_replay_delivers_history_in_ordered_micro_batches(spark):
    days_by_batch = {}

    def record_days(batch_df, batch_id):
        days_by_batch[batch_id] = sorted(
            day.day for (day,) in collect_rows(batch_df, "archive_date")
        )

    history_df = timeline(
        spark, [event(archive_date=april(day)) for day in (6, 1, 4, 2, 3, 5)]
    )
    replay_events(
        history_df,
        lambda events_df: {"days": events_df.writeStream.foreachBatch(record_days)},
    )
    assert days_by_batch == {0: [1, 2], 1: [3, 4], 2: [5, 6]}


def test_state_partition_count_grows_at_most_with_sqrt_of_input_size(
    spark, monkeypatch
):
    partition_counts = []

    def record_partition_count(batch_df, _batch_id):
        assert collect_rows(batch_df, "id") == [("a",)]
        partition_counts.append(batch_df.rdd.getNumPartitions())

    def build_job(events_df):
        return {
            "ids": events_df.dropDuplicates(["id"]).writeStream.foreachBatch(
                record_partition_count
            )
        }

    with session_settings(spark, {"spark.sql.shuffle.partitions": "1000"}):
        for size in (25 << 20, 100 << 20):
            monkeypatch.setattr(ScratchFolder, "size", lambda _, size=size: size)
            replay_events(timeline(spark, [event(id="a")] * 2), build_job)
    small_count, large_count = partition_counts
    assert small_count**2 < large_count**2 <= 4 * small_count**2


def test_live_job_processes_available_data_and_stays_active(spark, feed, tmp_path):
    output_dir = str(tmp_path / "unique")
    job = repeats.unique_events(feed.events, output_dir)
    timeline(spark, [event(id="a")]).write.mode("append").parquet(str(feed.inbox))
    (query,) = runner.start(
        spark, job, str(feed.checkpoint), every="1 second", state_partitions=1
    )
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert collect_rows(spark.read.parquet(output_dir), "event_id") == [("a",)]


def test_each_file_is_ingested_exactly_once_regardless_of_age(spark, feed):
    warehouse = Warehouse.in_namespace(spark, create_scratch_namespace(spark))
    job = loads.ingest_archives(
        stream_hourly_files(spark, str(feed.inbox), 1), warehouse
    )
    write_gzip(
        feed.inbox / "2022-04-02-0.json.gz", [line(user=1), "", line(None, user=2)]
    )
    write_gzip(feed.inbox / "2022-04-02-1.json.gz", [line(user=3)])
    write_gzip(feed.inbox / "2022-04-02-1.json.gz.tmp", [line(user=3)])
    feed.run(job)
    feed.forget_last_commit()
    os.utime(write_gzip(feed.inbox / "2022-04-01-12.json.gz", [line(user=4)]), (1, 1))
    feed.run(job)
    assert_rows_equal(
        warehouse.activity.read().select("archive_date", "day", "user.id"),
        [
            (april(2), "2022-04-01", 1),
            (april(2), None, 2),
            (april(2), "2022-04-01", 3),
            (april(1), "2022-04-01", 4),
        ],
    )


def test_new_checkpoint_does_not_duplicate_or_drop_ingested_files(spark, tmp_path):
    warehouse = Warehouse.in_namespace(spark, create_scratch_namespace(spark))
    write_gzip(tmp_path / "first/2022-04-01-0.json.gz", [line(user=1), line(user=2)])
    write_gzip(tmp_path / "first/2022-04-01-1.json.gz", [line(user=3)])
    write_gzip(tmp_path / "second/2022-04-01-2.json.gz", [line(user=4)])
    for run_index, (input_dir, files_per_batch) in enumerate(
        [("first", 1), ("first", 2), ("second", 1)]
    ):
        lines_df = stream_hourly_files(
            spark, str(tmp_path / input_dir), files_per_batch
        )
        run_available_now(
            spark,
            loads.ingest_archives(lines_df, warehouse),
            f"{tmp_path}/progress{run_index}",
        )
    assert_rows_equal(
        warehouse.activity.read().select("user.id"), [(1,), (2,), (3,), (4,)]
    )
    assert_rows_equal(warehouse.tally("archive_date"), [(april(1), 4, 4, 4)])


def test_late_events_are_counted_once_on_their_event_date(spark, feed):
    table = create_scratch_table(spark, "active_users", ACTIVE_USERS)
    job = loads.count_active_users(feed.events, table)
    feed.deliver(job, event("2022-04-01 10:00"), event("2022-04-30 10:00"), event(None))
    feed.deliver(job, event("2022-04-01 11:00"), event(None))
    assert_rows_equal(
        table.read().select("day", "count"), [(april(1), 2), (april(30), 1), (None, 2)]
    )


def test_table_rejects_stream_with_different_checkpoint(spark, feed, tmp_path):
    table = create_scratch_table(spark, "active_users", ACTIVE_USERS)
    job = loads.count_active_users(feed.events, table)
    feed.deliver(job, event())
    with pytest.raises(Exception, match="another checkpoint"):
        run_available_now(spark, job, str(tmp_path / "other"))
    assert collect_rows(table.read(), "count") == [(1,)]


def test_hourly_counts_quarantine_events_based_only_on_arrival_delay(
    spark, feed, tmp_path
):
    table = create_scratch_table(spark, "hourly_counts", counts.HOURLY_COUNTS)
    job = counts.count_hourly(feed.events, table, str(tmp_path / "aside"))
    feed.deliver(
        job,
        event("2022-04-30 00:00"),
        event("2022-04-01 12:59", None),
        event(None, id="a"),
    )
    feed.deliver(
        job,
        event(NOON, None, archive_hour=14),
        event(NOON, archive_hour=15, id="b"),
        event(NOON, archive_hour=11, id="c"),
    )
    assert_rows_equal(
        table.read().drop("month"),
        [(at(NOON), None, 2), (at("2022-04-30 00:00"), "PushEvent", 1)],
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "aside")).select("id"),
        [("a",), ("b",), ("c",)],
    )


def test_busiest_day_is_removed_when_outranked(spark, feed):
    table = create_scratch_table(spark, "busiest_days", counts.BUSIEST_DAYS)
    job = counts.track_busiest_days(feed.events, table)
    feed.deliver(job, event("2022-04-01 10:00"), event("2022-04-02 10:00"))
    assert_rows_equal(
        table.read().select("day", "events"), [(april(1), 1), (april(2), 1)]
    )
    feed.deliver(job, event("2022-04-02 11:00"))
    assert_rows_equal(table.read().select("day", "events"), [(april(2), 2)])


def test_deduplication_state_persists_across_restarts(spark, feed, tmp_path):
    output_dir = str(tmp_path / "unique")
    job = repeats.unique_events(feed.events, output_dir)
    feed.deliver(
        job,
        *[event(id="a", user=2**60 + 1)] * 50,
        event(None, id="b", user=None),
        event(),
    )
    feed.deliver(job, event("2023-01-01 00:00", id="a"), event(id="b"), event(id="A"))
    assert_rows_equal(
        spark.read.parquet(output_dir).select("event_id", "user_id"),
        [("a", 2**60 + 1), ("b", None), ("A", 1)],
    )


def test_replay_deduplicates_to_one_source_row_per_id(spark, any_data):
    source_rows = run_sql(
        any_data,
        """SELECT id, created_at::TIMESTAMP, type, actor.id, repo.id
           FROM timeline_events WHERE id IS NOT NULL""",
    )
    rows = collect_rows(queries.stream_deduplicate_events(spark, any_data))
    assert set(rows) <= set(source_rows)
    assert sorted(row[0] for row in rows) == sorted({row[0] for row in source_rows})


def test_late_event_merges_sessions_across_midnight(spark, feed):
    table = create_scratch_table(spark, "sessions", sessions.SESSIONS)
    job = sessions.track_sessions(feed.events, table)
    start_ts = "2022-04-01 23:20"
    end_ts = "2022-04-02 00:20"
    isolated_ts = "2022-04-01 22:49:59.999999"
    feed.deliver(job, event(start_ts), event(end_ts), event(isolated_ts))
    assert table.read().count() == 3
    feed.deliver(job, event("2022-04-01 23:50"))
    assert_rows_equal(
        table.read().drop("day"),
        [(1, at(start_ts), at(end_ts), 3), (1, at(isolated_ts), at(isolated_ts), 1)],
    )


def test_multi_day_session_is_updated_by_events_on_any_of_its_days(spark, feed):
    table = create_scratch_table(spark, "sessions", sessions.SESSIONS)
    job = sessions.track_sessions(feed.events, table)
    timestamps = [at(NOON) + timedelta(minutes=30 * step) for step in range(300)]
    for batch in (
        timestamps[:10],
        timestamps[10:-1],
        [timestamps[150]],
        [timestamps[-1]],
    ):
        feed.deliver(job, *map(event, batch))
    assert_rows_equal(
        table.read().drop("day"), [(1, timestamps[0], timestamps[-1], 301)]
    )


def test_star_bursts_count_distinct_users_including_late_events(spark, feed):
    def make_star_events(event_time, *user_ids):
        return [
            event(f"2022-04-01 {event_time}", "WatchEvent", user_id)
            for user_id in user_ids
        ]

    table = create_scratch_table(spark, "star_bursts", repos.STAR_BURSTS)
    job = repos.alert_on_star_bursts(feed.events, table)
    feed.deliver(
        job,
        *make_star_events("12:00", 1, 2, 3, 4, 4),
        *make_star_events("12:45", 5),
        *make_star_events("13:00", 6),
    )
    assert_rows_equal(table.read().drop("day"), [(10, at(NOON), 5)])
    feed.deliver(job, *make_star_events("12:30", 1, 7))
    assert_rows_equal(
        table.read().drop("day"), [(10, at("2022-04-01 11:45"), 5), (10, at(NOON), 6)]
    )


def test_pull_request_closures_match_late_arriving_open_events(spark, feed, tmp_path):
    def make_pr_event(created_at, action, number="1"):
        return event(
            created_at, "PullRequestEvent", payload={"action": action, "number": number}
        )

    output_dir = str(tmp_path / "closures")
    job = repos.match_closures(feed.events, output_dir)
    week_later = "2022-04-08 12:00"
    close_times = ["2022-04-01 11:59:59", NOON, week_later, f"{week_later}:00.000001"]
    feed.deliver(
        job,
        *[make_pr_event(ts, "closed") for ts in close_times],
        make_pr_event(NOON, "closed", "2"),
    )
    feed.deliver(
        job,
        make_pr_event(NOON, "opened"),
        make_pr_event(NOON, "opened"),
        make_pr_event(NOON, "closed"),
    )
    assert_rows_equal(
        spark.read.parquet(output_dir),
        [(10, 1, at(NOON), at(NOON), 0), (10, 1, at(NOON), at(week_later), 7 * 86_400)],
    )

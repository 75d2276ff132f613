from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from forgepulse.operators.activity import filter_activity, general_activity
from forgepulse.plans.targets import with_lineage_partitions
from forgepulse.schemas import ACTOR
from forgepulse.session import create_local_df, session_settings
from forgepulse.sources.datasets import TIMELINE_EVENTS
from forgepulse.warehouse import files, queries
from forgepulse.warehouse.catalog import create_scratch_namespace
from forgepulse.warehouse.conformance import SchemaMismatchError, conform_to_schema
from forgepulse.warehouse.exports import write_even_files
from forgepulse.warehouse.journal import Journal
from forgepulse.warehouse.tables import (
    ACTIVE_USERS,
    GENERAL_ACTIVITY,
    Storage,
    Table,
    create_scratch_table,
)
from tests.builders import april, event, timeline
from tests.comparing import assert_rows_equal, list_data_files, collect_rows


def counts(spark, *rows):
    """Build a DataFrame of per-user counts from (day, username, count) tuples."""
    full_rows = [
        (day, 1, username, None, "PushEvent", count) for day, username, count in rows
    ]
    return create_local_df(spark, full_rows, ACTIVE_USERS.schema.toNullable())


def read_table(table):
    return table.read().select("day", "username", "count")


@pytest.fixture
def users_table(spark):
    return create_scratch_table(spark, "active_users", ACTIVE_USERS)


@pytest.fixture
def activity(spark):
    events = [event(), event(None, actor=None), event("2022-04-02 03:00", user=None)]
    return general_activity(timeline(spark, events))


def test_appended_rows_round_trip_with_declared_schema(spark, activity):
    with session_settings(spark, {"spark.sql.timestampType": "TIMESTAMP_NTZ"}):
        table = create_scratch_table(spark, "general_activity", GENERAL_ACTIVITY)
    assert table.read().count() == 0
    assert table.append(activity) == table.append(activity) == 3
    assert table.read().schema.simpleString() == GENERAL_ACTIVITY.schema.simpleString()
    assert_rows_equal(table.read(), activity.union(activity))


def test_conform_matches_columns_and_fields_by_name_and_widens_integers(activity):
    narrow_repo = F.struct(
        "repo.url", "repo.name", F.col("repo.id").cast("short").alias("id")
    )
    reversed_user = F.struct(*[f"user.{name}" for name in reversed(ACTOR.names)])
    input_df = activity.withColumns(
        {
            "repo": narrow_repo,
            "user": F.when(F.col("user").isNotNull(), reversed_user),
            "hour": F.col("hour").cast("int"),
        }
    )
    conformed_df = conform_to_schema(
        input_df.select(*reversed(input_df.columns)), GENERAL_ACTIVITY.schema
    )
    assert conformed_df.dtypes == activity.dtypes
    assert_rows_equal(conformed_df, activity)


@pytest.mark.parametrize(
    ("column", "bend"),
    [
        ("weekday", lambda rows: rows.drop("weekday")),
        ("weekday", lambda rows: rows.withColumnRenamed("weekday", "Weekday")),
        ("extra", lambda rows: rows.withColumn("extra", F.lit(1))),
        ("hour", lambda rows: rows.select("*", "hour")),
        ("hour", lambda rows: rows.withColumn("hour", F.col("hour").cast("double"))),
        ("day", lambda rows: rows.withColumn("day", F.col("day").cast("date"))),
        (
            "repo.url",
            lambda rows: rows.withColumn("repo", rows["repo"].dropFields("url")),
        ),
        (
            "repo.id",
            lambda rows: rows.withColumn(
                "repo", rows["repo"].withField("id", F.lit("1"))
            ),
        ),
    ],
)
def test_schema_mismatch_error_reports_column(activity, column, bend):
    with pytest.raises(SchemaMismatchError, match=column) as exc_info:
        conform_to_schema(bend(activity), GENERAL_ACTIVITY.schema)
    assert exc_info.value.column == column


def test_null_in_required_column_rejects_entire_batch(spark, users_table):
    users_table.append(counts(spark, (april(1), "a", 1)))
    invalid_df = counts(spark, (april(1), "b", 2), (april(2), "c", None))
    for write in (users_table.append, users_table.overwrite_partitions):
        with pytest.raises(SchemaMismatchError, match="count"):
            write(invalid_df)
    assert_rows_equal(read_table(users_table), [(april(1), "a", 1)])


def test_recreating_table_preserves_rows_even_after_catalog_drop(spark, users_table):
    rows = [(april(1), "a", 1), (None, "b", 2)]
    users_table.append(counts(spark, *rows))
    assert_rows_equal(
        read_table(Table.create(spark, users_table.name, ACTIVE_USERS)), rows
    )
    spark.sql(f"DROP TABLE {users_table.name}")
    with pytest.raises(ValueError, match="partitioned by"):
        Table.create(spark, users_table.name, with_lineage_partitions(ACTIVE_USERS))
    assert_rows_equal(
        read_table(Table.create(spark, users_table.name, ACTIVE_USERS)), rows
    )


def test_storage_format_and_options_are_applied(spark):
    storage = Storage("orc", {"compression": "zlib"})
    table = Table.create(
        spark, f"{create_scratch_namespace(spark)}.counts", ACTIVE_USERS, storage
    )
    table.append(counts(spark, (april(1), "a", 1)))
    assert [path.endswith(".zlib.orc") for path in list_data_files(table)] == [True]


def test_replace_clears_target_partitions_with_no_new_rows(spark, users_table):
    users_table.append(
        counts(
            spark, *[(day, "old", 1) for day in (april(1), april(2), april(3), None)]
        )
    )
    replacement = users_table.check(counts(spark, (april(1), "new", 5)))
    users_table.replace(replacement, "day", ["2022-04-01", "2022-04-02", None])
    expected = [(april(1), "new", 5), (april(3), "old", 1)]
    assert_rows_equal(read_table(users_table), expected)
    assert_rows_equal(
        spark.read.parquet(users_table.folder.path).select("day", "username", "count"),
        expected,
    )


def test_large_partition_splits_into_sorted_non_overlapping_files(
    spark, users_table, monkeypatch
):
    monkeypatch.setattr(files, "ROWS_PER_FILE", 100)
    names = [f"user{i * 7919 % 1000:03}" for i in range(1000)]
    users_table.append(counts(spark, *[(april(1), name, 1) for name in names]))
    names_per_file = sorted(
        pq.ParquetFile(path).read()["username"].to_pylist()
        for path in list_data_files(users_table)
    )
    assert len(names_per_file) == 10
    assert [
        name for names_in_file in names_per_file for name in names_in_file
    ] == sorted(names)


def test_duplicate_rows_are_distributed_across_files(spark, users_table, monkeypatch):
    monkeypatch.setattr(files, "ROWS_PER_FILE", 100)
    users_table.append(counts(spark, *[(april(1), "same", 1)] * 800).repartition(8))
    assert (
        max(pq.read_metadata(path).num_rows for path in list_data_files(users_table))
        <= 200
    )


def test_activity_is_sorted_by_event_type_and_day_filter_prunes_partitions(
    spark, awkward_data
):
    table = create_scratch_table(spark, "general_activity", GENERAL_ACTIVITY)
    activity_df = general_activity(TIMELINE_EVENTS.read(spark, awkward_data))
    table.append(activity_df)
    for path in list_data_files(table):
        event_types = pq.ParquetFile(path).read()["event_type"].drop_null().to_pylist()
        assert event_types == sorted(event_types)
        if "day=2022-04-02" not in path:
            Path(path).write_text("corrupted for the test")
    assert_rows_equal(
        filter_activity(table.read(), april(2), april(2)),
        filter_activity(activity_df, april(2), april(2)),
    )


def test_write_leaves_session_config_unchanged(spark, users_table):
    original_conf = spark.conf.getAll
    users_table.overwrite_partitions(counts(spark, (april(1), "a", 1)))
    assert spark.conf.getAll == original_conf


def doubled(rows):
    return rows.withColumn("count", F.col("count") * 2)


def test_rewrite_modifies_only_target_partitions(spark, users_table):
    users_table.append(
        counts(spark, (april(1), "a", 1), (april(2), "b", 1), (None, "c", 1))
    )
    untouched_files = {path for path in list_data_files(users_table) if "04-02" in path}
    Journal(users_table).rewrite([april(1), None], doubled, step=1)
    assert_rows_equal(
        read_table(users_table),
        [(april(1), "a", 2), (april(2), "b", 1), (None, "c", 2)],
    )
    assert untouched_files < list_data_files(users_table)
    assert Journal(users_table).progress == {"step": 1}


def test_journal_recovers_interrupted_rewrite_after_partition_loss(
    spark, users_table, monkeypatch
):
    users_table.append(counts(spark, (april(1), "a", 1), (april(2), "b", 3)))

    def fail_after_partial_write(table, *_args, **_kwargs):
        table.overwrite_partitions(
            counts(spark, (april(1), "a", 2), (april(2), "lost", 0))
        )
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Table, "replace", fail_after_partial_write)
        Journal(users_table).rewrite([april(1), april(2)], doubled, step=1)

    assert Journal(users_table).progress == {"step": 1}
    assert_rows_equal(read_table(users_table), [(april(1), "a", 2), (april(2), "b", 6)])


@pytest.mark.parametrize("count", ["raise_error('lost')", "NULL"])
def test_rewrite_staging_failure_leaves_table_and_progress_unchanged(
    spark, users_table, count
):
    users_table.append(counts(spark, (april(1), "a", 1)))
    with pytest.raises(Exception, match="lost|required"):
        Journal(users_table).rewrite(
            [april(1)],
            lambda rows: rows.withColumn("count", F.expr(count).cast("long")),
            step=1,
        )
    assert Journal(users_table).progress == {}
    assert_rows_equal(read_table(users_table), [(april(1), "a", 1)])


def test_export_preserves_input_rows_and_fails_if_path_exists(
    spark, awkward_data, tmp_path
):
    events_df = TIMELINE_EVENTS.read(spark, awkward_data)
    assert_rows_equal(
        write_even_files(events_df, str(tmp_path / "out"), files=5), events_df
    )
    assert len(list(tmp_path.glob("out/part-*"))) == 5
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_even_files(events_df, str(tmp_path / "out"))


def test_exported_files_have_balanced_row_counts(spark, any_data):
    row_counts = dict(collect_rows(queries.repartition_events(spark, any_data)))
    assert sorted(row_counts) == list(range(24))
    assert sum(row_counts.values()) == TIMELINE_EVENTS.read(spark, any_data).count()
    assert max(row_counts.values()) - min(row_counts.values()) <= 8

import json
from contextlib import contextmanager
from dataclasses import replace
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from forgepulse.periods import Period
from forgepulse.plans.backfill import (
    Loader,
    MissingArchiveError,
    BackfillResult,
    create_scratch_loader,
)
from forgepulse.plans.daily import run_daily, run_daily_through_connector
from forgepulse.plans.merge import LATEST_EVENTS, merge_archives, upsert_events
from forgepulse.plans.quarantine import validate_lines
from forgepulse.plans.targets import OutsideWarehouse, Warehouse, compute_table_totals
from forgepulse.session import create_local_df
from forgepulse.sources.archives import read_archives
from forgepulse.sources.lake import Lake
from forgepulse.warehouse.catalog import create_scratch_namespace
from forgepulse.warehouse.connector import ConnectorTable
from forgepulse.warehouse.tables import (
    ACTIVE_USERS,
    Storage,
    Table,
    create_scratch_table,
)
from tests.builders import NOON, april, at, download, hourly, line, write_gzip
from tests.comparing import assert_rows_equal, list_data_files, collect_rows

# The 2 April archive also contains a late-arriving 1 April event and one with no timestamp.
ARCHIVES = {
    "2022-04-01-12": [line("2022-04-01 12:00"), line("2022-04-01 12:30")],
    "2022-04-02-0": [line("2022-04-01 23:00"), line("2022-04-02 00:10"), line(None)],
    "2022-04-04-9": [line("2022-04-04 09:00", user=2)],
}
EXPECTED_LOADED_ROWS = [
    (april(1), april(1), 2, 1, 2),
    (april(2), april(1), 1, 1, 1),
    (april(2), april(2), 1, 1, 1),
    (april(2), None, 1, 1, 1),
    (april(4), april(4), 1, 1, 1),
]
FIRST_DAYS = Period(april(1), april(4))


def tally(warehouse):
    return warehouse.tally("archive_date", "day")


@pytest.fixture
def loader(spark):
    return create_scratch_loader(spark)


@contextmanager
def stopped_before_writing(table, monkeypatch):
    original_replace = Table.replace

    def fail_on_target_table(self, *args, **kwargs):
        if self == table:
            raise ConnectionError
        return original_replace(self, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Table, "replace", fail_on_target_table)
        yield


def test_directory_load_matches_loading_each_date_separately(spark, tmp_path):
    paths = [
        write_gzip(tmp_path / f"{name[:10]}.json.gz", lines)
        for name, lines in ARCHIVES.items()
    ]
    write_gzip(tmp_path / "2022-04-01.json.gz.tmp", [line()])
    namespace = create_scratch_namespace(spark)
    bulk_load = run_daily(spark, str(tmp_path), f"{namespace}.a", f"{namespace}.b")
    for path in paths:
        incremental_load = run_daily(
            spark, str(path), f"{namespace}.c", f"{namespace}.d"
        )

    assert_rows_equal(bulk_load.activity.read(), incremental_load.activity.read())
    assert_rows_equal(bulk_load.users.read(), incremental_load.users.read())
    assert_rows_equal(
        bulk_load.users.read().filter("day = '2022-04-01'").select("count"),
        [(2,), (1,)],
    )


def test_connector_receives_rows_and_options_for_both_tables(spark, tmp_path):
    class JsonLinesWriter(DataSourceWriter):
        def __init__(self, options):
            self.folder = Path(options["root"], options["table"])

        def write(self, rows):
            self.folder.mkdir(exist_ok=True)
            json_lines = [
                json.dumps(row.asDict(recursive=True), default=str) for row in rows
            ]
            (self.folder / f"{uuid4()}.json").write_text("\n".join(json_lines))
            return WriterCommitMessage()

    class OutsideWarehouse(DataSource):
        def writer(self, _schema, overwrite):
            return None if overwrite else JsonLinesWriter(self.options)

    spark.dataSource.register(OutsideWarehouse)
    archive = write_gzip(tmp_path / "2022-04-01.json.gz", [line(), line()])
    connector = Storage("OutsideWarehouse", {"root": str(tmp_path)})
    run_daily_through_connector(
        spark, str(archive), "set.activity", "set.users", connector
    )

    assert (
        collect_rows(spark.read.json(str(tmp_path / "set.activity")), "weekday")
        == [("Friday",)] * 2
    )
    users = spark.read.json(str(tmp_path / "set.users"))
    assert (users.columns, collect_rows(users, "count")) == (
        sorted(ACTIVE_USERS.schema.names),
        [(2,)],
    )


def test_reload_removes_duplicates_from_repeated_append(spark, loader):
    lines = hourly(spark, ARCHIVES)
    for _ in range(2):
        loader.warehouse.append(lines)
    assert_rows_equal(
        loader.warehouse.tally("archive_date").groupBy().sum(), [(12, 10, 12)]
    )
    loader.reload(lines=lines)
    assert_rows_equal(tally(loader.warehouse), EXPECTED_LOADED_ROWS)


def test_backfill_skips_missing_dates_and_is_idempotent(spark, loader):
    lines = hourly(spark, ARCHIVES)
    first_result = loader.backfill(FIRST_DAYS, lines, skip=[april(1)])
    assert first_result == BackfillResult([april(2), april(4)], [april(3)])
    assert loader.raw.dates() == [april(2), april(4)]
    files_before = list_data_files(loader.warehouse.activity)

    assert loader.backfill(FIRST_DAYS, lines) == BackfillResult([april(1)], [april(3)])
    assert loader.backfill(FIRST_DAYS, lines) == BackfillResult([], [april(3)])
    assert files_before < list_data_files(loader.warehouse.activity)
    assert_rows_equal(tally(loader.warehouse), EXPECTED_LOADED_ROWS)


def test_resume_recovers_from_failure_between_table_writes(spark, loader, monkeypatch):
    loader.raw.land(hourly(spark, ARCHIVES))
    loader.reload([april(1)])
    files_before = list_data_files(loader.warehouse.activity) | list_data_files(
        loader.warehouse.users
    )
    with stopped_before_writing(loader.warehouse.users, monkeypatch):
        loader.reload([april(2)])
    assert (april(2), april(2), 1, 0, 0) in collect_rows(tally(loader.warehouse))

    restarted_loader = Loader(loader.raw, loader.warehouse)
    assert restarted_loader.resume() == [april(2), april(4)]
    assert files_before < list_data_files(loader.warehouse.activity) | list_data_files(
        loader.warehouse.users
    )
    assert_rows_equal(tally(loader.warehouse), EXPECTED_LOADED_ROWS)


def test_reload_overwrites_only_rows_from_its_archive_dates(spark, loader, monkeypatch):
    loader.backfill(FIRST_DAYS, hourly(spark, ARCHIVES))
    corrected_lines = hourly(
        spark, {"2022-04-02-0": [line("2022-04-02 00:10")] * 3, "2022-04-04-9": [""]}
    )
    expected = [(april(1), april(1), 2, 1, 2), (april(2), april(2), 3, 1, 3)]

    with stopped_before_writing(loader.warehouse.users, monkeypatch):
        loader.reload(lines=corrected_lines)
    assert loader.resume() == [april(2), april(4)]
    assert_rows_equal(tally(loader.warehouse), expected)

    loader.reload(lines=corrected_lines)
    assert_rows_equal(tally(loader.warehouse), expected)


def test_reload_fails_without_writing_when_an_archive_is_missing(spark, loader):
    loader.raw.land(hourly(spark, ARCHIVES))
    with pytest.raises(MissingArchiveError, match="2022-04-03"):
        loader.reload([april(2), april(3)])
    assert loader.warehouse.activity.read().isEmpty()


def test_reload_reads_only_files_for_requested_dates(spark, loader, tmp_path):
    write_gzip(tmp_path / "2022-04-01-12.json.gz", [line()])
    corrupt_file = write_gzip(
        tmp_path / "2022-04-02-0.json.gz", [line(user=user) for user in range(99)]
    )
    corrupt_file.write_bytes(corrupt_file.read_bytes()[:-40])
    loader.reload([april(1)], read_archives(spark, str(tmp_path)))
    assert_rows_equal(tally(loader.warehouse), [(april(1), april(1), 1, 1, 1)])


def test_backfill_retry_reloads_only_the_failed_batch(spark, loader, tmp_path):
    paths = [
        write_gzip(tmp_path / f"{name}.json.gz", lines)
        for name, lines in ARCHIVES.items()
    ]
    original_bytes = paths[-1].read_bytes()
    paths[-1].write_bytes(original_bytes[:-12])
    loader = replace(loader, dates_per_group=2)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        loader.backfill(FIRST_DAYS, read_archives(spark, str(tmp_path)))
    files_before = list_data_files(loader.warehouse.activity)

    paths[-1].write_bytes(original_bytes)
    result = loader.backfill(FIRST_DAYS, read_archives(spark, str(tmp_path)))
    assert result == BackfillResult([april(4)], [april(3)])
    assert files_before and files_before < list_data_files(loader.warehouse.activity)
    assert_rows_equal(tally(loader.warehouse), EXPECTED_LOADED_ROWS)


def test_incremental_load_skips_already_loaded_files(spark, loader):
    files = {f"2022-04-01-{hour}": [line(user=hour)] for hour in range(5)}

    def read_hours(*hours):
        return hourly(spark, files).filter(f"archive_hour IN {hours}")

    loader.warehouse.append(read_hours(0, 1))
    loader.warehouse.add_files(read_hours(1, 2))
    loader.backfill(FIRST_DAYS, read_hours(2, 3))
    assert loader.warehouse.finished_dates() == {april(1)}
    loader.warehouse.add_files(read_hours(3, 4))
    assert_rows_equal(
        loader.warehouse.activity.read().select("user.id"),
        [(hour,) for hour in range(5)],
    )
    assert_rows_equal(tally(loader.warehouse), [(april(1), april(1), 5, 5, 5)])


def test_partially_landed_date_does_not_overwrite_or_block_other_hours(spark, loader):
    lines = hourly(
        spark, {f"2022-04-0{day}-{hour}": [line()] for day in (1, 2) for hour in (0, 1)}
    )
    loader.raw.land(lines.filter("archive_hour = 0"))
    loader.warehouse.add_files(lines.filter("archive_date = '2022-04-01'"))
    assert loader.resume() == [april(2)]
    loader.warehouse.add_files(lines)
    totals = loader.warehouse.tally("archive_date").drop("rollup_rows")
    assert_rows_equal(totals, [(april(1), 2, 2), (april(2), 2, 2)])


def test_retrying_failed_load_with_additional_files_creates_no_duplicates(
    spark, loader, monkeypatch
):
    files = {"2022-04-01-3": [line(user=3)], "2022-04-01-5": [line(None, user=5)]}
    with stopped_before_writing(loader.warehouse.users, monkeypatch):
        loader.warehouse.add_files(hourly(spark, files).filter("archive_hour = 5"))
    loader.warehouse.add_files(hourly(spark, files))
    assert_rows_equal(
        tally(loader.warehouse),
        [(april(1), april(1), 1, 1, 1), (april(1), None, 1, 1, 1)],
    )


@pytest.fixture
def lake(spark, tmp_path):
    for name, lines in ARCHIVES.items():
        write_gzip(tmp_path / f"lake/2022/2022-04/{name[:10]}.json.gz", lines)
    return Lake(spark, str(tmp_path / "lake"))


def test_lake_reads_by_path_without_listing_directories(lake, loader, tmp_path):
    # This symlink cycle would make a recursive listing of any parent directory loop forever.
    (tmp_path / "lake/2022/2022-04/loop").symlink_to(tmp_path / "lake")
    assert len(lake.lines([april(2)]).inputFiles()) == 1
    result = Loader(lake, loader.warehouse).backfill(FIRST_DAYS)
    assert result == BackfillResult([april(1), april(2), april(4)], [april(3)])
    assert_rows_equal(tally(loader.warehouse), EXPECTED_LOADED_ROWS)


@pytest.mark.parametrize("takes_effect", [False, True])
def test_external_warehouse_loads_each_date_exactly_once_despite_append_failure(
    spark, lake, tmp_path, monkeypatch, takes_effect
):
    storage = Storage("orc", {"path": str(tmp_path / "outside")})
    warehouse = OutsideWarehouse.open(
        spark, "events", "counts", storage, str(tmp_path / "log")
    )
    loader = Loader(lake, warehouse)
    original_append = ConnectorTable.append

    def fail_on_users_table(table, df):
        if takes_effect or table == warehouse.activity:
            original_append(table, df)
        if table == warehouse.users:
            raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(ConnectorTable, "append", fail_on_users_table)
        loader.backfill(FIRST_DAYS)
    assert bool(loader.backfill(FIRST_DAYS).loaded) != takes_effect
    assert loader.backfill(FIRST_DAYS) == BackfillResult([], [april(3)])

    assert warehouse.users.read().columns == ACTIVE_USERS.schema.names
    totals = compute_table_totals(warehouse).groupBy("table_name").sum()
    assert_rows_equal(totals, [("general_activity", 6, 6), ("active_users", 5, 6)])
    with pytest.raises(ValueError, match="only takes appends"):
        loader.reload([april(1)])


def test_plain_tables_reject_date_overwrites(spark, lake):
    warehouse = Warehouse.in_namespace(
        spark, create_scratch_namespace(spark), plain=True
    )
    with pytest.raises(ValueError, match="adopt"):
        Loader(lake, warehouse).reload([april(1)])


def test_merge_aggregates_by_key_and_counts_each_date_once(spark):
    table = create_scratch_table(spark, "active_users", ACTIVE_USERS)
    initial_rows = [
        (day, 1, "user1", None, "PushEvent", 10)
        for day in (april(1), None, april(9), april(9))
    ]
    table.append(create_local_df(spark, initial_rows, ACTIVE_USERS.schema))
    lines = hourly(spark, ARCHIVES)

    assert merge_archives(table, lines.filter("archive_date = '2022-04-02'")) == [
        april(2)
    ]
    unchanged_files = {path for path in list_data_files(table) if "04-09" in path}
    assert merge_archives(table, lines) == [april(1), april(4)]
    assert merge_archives(table, lines) == []

    assert unchanged_files < list_data_files(table)
    assert_rows_equal(
        table.read().select("day", "count"),
        [(april(1), 13), (april(2), 1), (april(4), 1), (april(9), 20), (None, 11)],
    )


def test_merge_with_empty_input_aggregates_existing_duplicate_keys(spark):
    table = create_scratch_table(spark, "active_users", ACTIVE_USERS)
    table.append(
        create_local_df(
            spark, [(None, None, None, None, None, 2)] * 2, ACTIVE_USERS.schema
        )
    )
    assert merge_archives(table, hourly(spark, {})) == []
    assert collect_rows(table.read(), "count") == [(4,)]


def test_merge_handles_timestamps_before_year_one(spark):
    table = create_scratch_table(spark, "active_users", ACTIVE_USERS)
    year_zero_line = line(created_at="0001-01-01T00:00:00+01:00")
    for name in ("2022-04-01-0", "2022-04-02-0"):
        merge_archives(table, hourly(spark, {name: [year_zero_line]}))
    assert_rows_equal(
        table.read().selectExpr("string(day)", "count"), [("0000-12-31", 2)]
    )


@pytest.mark.parametrize("order", [(1, 2, 2), (2, 1)])
def test_upsert_keeps_latest_version_regardless_of_order(spark, order):
    downloads = {
        1: {
            "2022-04-01-9": [line(id="a", user=1), line(id="b", user=9), line(id=None)],
            "2022-04-01-10": [line(id="b", user=2), line(id="b", user=3)],
            "2022-04-03-0": [line(id="c", user=4)],
        },
        2: {"2022-04-02-0": [line(id="c", actor=None), line(id="d", user=5)]},
    }
    table = create_scratch_table(spark, "latest_events", LATEST_EVENTS)
    for version in order:
        upsert_events(
            table, hourly(spark, downloads[version]), f"download {version}", version
        )
    assert_rows_equal(
        table.read().select("event_id", "source", "archive_date", "user_id"),
        [
            ("a", "download 1", april(1), 1),
            ("b", "download 1", april(1), 3),
            ("c", "download 2", april(2), None),
            ("d", "download 2", april(2), 5),
        ],
    )


def test_invalid_lines_are_quarantined_unchanged_with_first_failure_reason(
    spark, tmp_path
):
    # Synthetic lines, intentionally corrupted.
    invalid_lines = {
        " \t": "blank",
        line()[:-1]: "malformed",
        "[]": "malformed",
        "{}": "missing_time",
        line(None): "missing_time",
        line(created_at=""): "bad_time",
        line(created_at=1648814400): "bad_time",
    }
    valid_line = f" {line(payload={'size': 2}, unknown=1)} "
    files = {
        "2022-04-01-1.json.gz": [valid_line, *invalid_lines],
        "leftover": [valid_line, ""],
    }
    result = validate_lines(download(spark, files), str(tmp_path / "out"))

    assert collect_rows(result.events, "created_at", "payload.size") == [
        (at(NOON), "2")
    ]
    assert_rows_equal(
        result.quarantine.select("line", "verdict"),
        [*invalid_lines.items(), (valid_line, "bad_file_name"), ("", "bad_file_name")],
    )

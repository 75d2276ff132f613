import pytest

from forgepulse.cli import main
from forgepulse.scratch import new_scratch_path
from forgepulse.warehouse.catalog import create_scratch_namespace
from tests.builders import april, line, write_gzip
from tests.comparing import assert_rows_equal


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands placeholders for directories, tables and the date range."""
    write_gzip(
        tmp_path / "in/2022-04-01-12.json.gz", [line(), line(kind="ForkEvent"), ""]
    )
    write_gzip(tmp_path / "in/2022-04-02-0.json.gz", [line("2022-04-02 00:00")])
    namespace = create_scratch_namespace(spark)
    activity_option = f"--general_activity {namespace}.activity"
    placeholders = {
        "tmp": tmp_path,
        "namespace": namespace,
        "activity": activity_option,
        "tables": f"{activity_option} --active_users {namespace}.users",
        "period": "--start 2022-04-01 --end 2022-04-03",
    }

    def run_command(command, *extra_args, result=False):
        output_path = new_scratch_path(spark, "result")
        argv = [*command.format(**placeholders).split(), *extra_args]
        main([*argv, "--output", output_path] if result else argv, spark)
        return spark.read.parquet(output_path) if result else None

    return run_command


def test_daily_requires_input_file_and_both_tables(capsys):
    with pytest.raises(SystemExit):
        main(["daily"])
    assert "--input_file, --general_activity, --active_users" in capsys.readouterr().err


def test_load_then_report(run):
    run(
        "daily --input_file {tmp}/in/2022-04-01-*.json.gz {tables} --option compression zstd"
    )
    report_df = run("report {activity} {period} --types PushEvent", result=True)
    overall_df = report_df.filter("event_type IS NULL").select("answer", "events")
    assert_rows_equal(overall_df, [("2022-04-01", 1), ("Friday", 1)])
    assert run("gaps {activity} {period}", result=True).count() == 3 * 24 - 1


def test_backfill_then_reload_corrected_data(run, tmp_path):
    status_df = run(
        "backfill {period} --source {tmp}/in --raw_root {tmp}/raw {tables}", result=True
    )
    assert_rows_equal(
        status_df,
        [
            (april(1), "loaded", 2, 2),
            (april(2), "loaded", 1, 1),
            (april(3), "no_input", 0, 0),
        ],
    )
    write_gzip(tmp_path / "again/2022-04-01-12.json.gz", [line()] * 5)
    landed_df = run("land --source {tmp}/again --raw_root {tmp}/raw", result=True)
    assert_rows_equal(landed_df, [(april(1), 1, 5, 5 * len(line()))])
    run("reload 2022-04-01 --raw_root {tmp}/raw {tables}")
    total_df = run(
        "sql {activity}", "SELECT count(*) AS events FROM gen_activity", result=True
    )
    assert_rows_equal(total_df, [(6,)])


def test_reconcile_detects_and_repairs_missing_counts(run):
    run("daily --input_file {tmp}/in/2022-04-01-12.json.gz {tables}")
    run(
        "daily --input_file {tmp}/in/2022-04-02-0.json.gz {activity} --active_users {namespace}.x"
    )
    mismatches_df = run("reconcile {tables}", result=True)
    assert_rows_equal(
        mismatches_df, [(april(2), "PushEvent", 1, 1, 0, "more_activity")]
    )
    assert run("reconcile {tables} --repair", result=True).isEmpty()


def test_validate(run):
    validation_df = run(
        "validate --source {tmp}/in --target {tmp}/checked", result=True
    )
    assert_rows_equal(validation_df.groupBy("verdict").sum(), [("ok", 3), ("blank", 1)])


def test_all_load_commands_share_same_tables(run, tmp_path):
    run("daily --input_file {tmp}/in/2022-04-01-12.json.gz {tables}")
    run(
        "backfill {period} --source {tmp}/in --raw_root {tmp}/raw {tables}", result=True
    )
    write_gzip(tmp_path / "again/2022-04-01-12.json.gz", [line()] * 5)
    run("reload 2022-04-01 --source {tmp}/again --raw_root {tmp}/raw {tables}")
    write_gzip(tmp_path / "in/2022-04-02-1.json.gz", [line("2022-04-02 01:00")])
    run("ingest --source {tmp}/in {tables} --checkpoint {tmp}/progress")
    run("compact {tables} --rows_per_file 2")

    assert run("reconcile {tables}", result=True).isEmpty()
    daily_counts_df = run(
        "sql {activity}",
        "SELECT day, count(*) n FROM gen_activity GROUP BY 1",
        result=True,
    )
    assert_rows_equal(daily_counts_df, [("2022-04-01", 5), ("2022-04-02", 2)])


def test_backfill_from_lake_to_external_tables_then_adopt(run, tmp_path):
    write_gzip(tmp_path / "lake/2022/2022-04/2022-04-03.json.gz", [line()] * 4)
    sink_options = "--general_activity a --active_users b --connector parquet --option path {tmp}/out"
    run(
        f"backfill {{period}} --lake {{tmp}}/lake {sink_options} --progress {{tmp}}/log",
        result=True,
    )
    run("adopt --activity_from {tmp}/out/a --users_from {tmp}/out/b {tables}")
    assert run("sql {activity}", "TABLE gen_activity", result=True).count() == 4
    with pytest.raises(SystemExit, match="only empty tables"):
        run("adopt --activity_from {tmp}/out/a --users_from {tmp}/out/b {tables}")


def test_report_fails_instead_of_creating_missing_table(run):
    with pytest.raises(SystemExit, match="no table of activity"):
        run("report {activity} {period}")


def test_registered_query_prints_result(run, sample_data, capsys):
    run("query busiest_weekday --data_dir", sample_data)
    assert "|weekday" in capsys.readouterr().out

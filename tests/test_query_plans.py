"""Test the physical plan properties that determine whether a query scales."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from forgepulse.registry import get_all_queries
from forgepulse.session import session_settings
from tests.comparing import get_physical_plan

QUERIES = get_all_queries()
READ_ONLY_QUERY_NAMES = [
    name
    for name, query in QUERIES.items()
    if query.__module__.split(".")[1] in ("operators", "reports", "quality", "sketches")
]


@pytest.fixture
def plan(spark, awkward_data):
    def get_query_plan(name):
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
            return get_physical_plan(QUERIES[name](spark, awkward_data))

    return get_query_plan


@pytest.mark.parametrize("name", READ_ONLY_QUERY_NAMES)
def test_reports_avoid_python_udfs_use_equi_joins_and_prune_structs(plan, name):
    plan_text = plan(name)
    assert not re.search(
        "Python|InArrow|InPandas|CartesianProduct|NestedLoop", plan_text
    )
    assert not re.search(r"ReadSchema: .*[,<]url:", plan_text)


def test_active_users_reads_five_fields_and_shuffles_once(plan):
    plan_text = plan("active_users")
    actor_schema = "actor:struct<avatar_url:string,id:bigint,login:string>"
    assert (
        f"ReadSchema: struct<type:string,{actor_schema},created_at:timestamp>"
        in plan_text
    )
    assert plan_text.count("Exchange") == 1 and "partial_count" in plan_text


@pytest.mark.parametrize("name", ["busiest_day", "busiest_weekday", "missing_hours"])
def test_period_filter_is_pushed_down_and_only_timestamp_is_read(plan, name):
    plan_text = plan(name)
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(created_at.*LessThan\(created_at",
        plan_text,
    )
    assert "ReadSchema: struct<created_at:timestamp>" in plan_text


@pytest.mark.parametrize(
    "name", ["trending_repos", "commit_author_activity", "filter_activity"]
)
def test_event_type_filter_is_pushed_down(plan, name):
    assert re.search(r"PushedFilters: .*(EqualTo|In)\(type,", plan(name))


def test_funnel_scans_twice_and_reads_payloads_once(plan):
    scans = re.findall("ReadSchema: .*", plan("star_fork_pull_funnel"))
    assert sorted("payload" in scan for scan in scans) == [False, True]


def test_monthly_report_prunes_partitions_to_reporting_month(plan):
    plan_text = plan("monthly_activity_report")
    assert re.search(
        r"PartitionFilters: .*day#\d+ >= 2022-04-01.*day#\d+ <= 2022-04-30", plan_text
    )


@pytest.mark.parametrize(
    "name",
    [
        "backfill_pending_dates",
        "remove_retried_appends",
        "layout_active_users",
        "collaboration_core",
        "fork_lineage",
        "recommend_repos",
        "scan_raw_day",
        "stream_star_bursts",
    ],
)
def test_all_job_steps_use_equi_joins_and_avoid_python_udfs(plan, monkeypatch, name):
    step_plans = []

    def with_plan_recording(write_method):
        def record_and_write(writer, *args, **kwargs):
            step_plans.append(get_physical_plan(writer._df))
            return write_method(writer, *args, **kwargs)

        return record_and_write

    for method in ("parquet", "text", "insertInto"):
        monkeypatch.setattr(
            DataFrameWriter,
            method,
            with_plan_recording(getattr(DataFrameWriter, method)),
        )
    step_plans.append(plan(name))
    assert len(step_plans) > 1
    assert not re.search("EvalPython|CartesianProduct|NestedLoop", "".join(step_plans))

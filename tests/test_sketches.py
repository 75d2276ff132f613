"""Compare approximate query results with exact results."""

import math

import pytest
from pyspark.sql import functions as F

from forgepulse.sketches import queries
from forgepulse.sketches.intensity import find_heavy_hitters
from forgepulse.sketches.reach import daily_user_sketches, estimate_period_users
from forgepulse.sketches.sampling import sample_users
from forgepulse.sources.datasets import TIMELINE_EVENTS
from tests.comparing import assert_rows_equal, collect_rows, run_sql


def close_to(true_count):
    return pytest.approx(true_count, rel=0.05, abs=2 if true_count else 0)


def generate_events(spark, user_id_expr, num_events=400_000):
    return spark.range(num_events, numPartitions=16).selectExpr(
        f"named_struct('id', {user_id_expr}) AS actor",
        "named_struct('id', id % 1000) AS repo",
        "'PushEvent' AS type",
        "timestamp_seconds(id % 7 * 86400) AS created_at",
    )


def test_daily_reach(spark, any_data):
    exact_rows = run_sql(
        any_data,
        """SELECT created_at::DATE, type, count(*),
                  count(DISTINCT actor.id), count(DISTINCT repo.id)
           FROM timeline_events GROUP BY ALL""",
    )
    estimates = {
        row[:3]: row[3:]
        for row in collect_rows(queries.approx_daily_reach(spark, any_data))
    }
    assert estimates == {row[:3]: tuple(map(close_to, row[3:])) for row in exact_rows}


def test_period_users(spark, any_data):
    exact_rows = run_sql(
        any_data,
        """SELECT grain,
                  CASE grain WHEN 'week' THEN date_trunc('week', day)
                             WHEN 'month' THEN date_trunc('month', day) END::DATE,
                  count(DISTINCT day),
                  count(DISTINCT user_id)
           FROM (SELECT actor.id AS user_id, created_at::DATE AS day,
                        unnest(['week', 'month', 'all']) AS grain FROM timeline_events)
           WHERE user_id IS NOT NULL AND day IS NOT NULL
           GROUP BY ALL""",
    )
    estimates = {
        row[:3]: row[3]
        for row in collect_rows(queries.approx_period_users(spark, any_data))
    }
    assert estimates == {row[:3]: close_to(row[3]) for row in exact_rows}


def test_daily_sketches_stay_small_and_deduplicate_users_across_days(spark):
    sketches_df = daily_user_sketches(generate_events(spark, "id div 2"))
    assert sketches_df.agg(F.max(F.length("users"))).first()[0] < 20_000
    assert collect_rows(
        estimate_period_users(sketches_df).filter("grain = 'all'"), "days", "users"
    ) == [(7, close_to(200_000))]


def test_quantiles(spark, any_data):
    sorted_counts = dict(
        run_sql(
            any_data,
            """SELECT type, list(events ORDER BY events)
               FROM (SELECT type, count(*) AS events FROM timeline_events
                     WHERE actor.id IS NOT NULL AND created_at IS NOT NULL
                     GROUP BY type, actor.id, created_at::DATE)
               GROUP BY type""",
        )
    )
    rows = collect_rows(queries.approx_user_activity_quantiles(spark, any_data))
    expected = [
        (event_type, percentile, len(sorted_counts[event_type]))
        for event_type in sorted_counts
        for percentile in (50, 90, 99)
    ]
    assert_rows_equal([row[:3] for row in rows], expected)
    for event_type, percentile, user_days, estimate in rows:
        ranks = [
            rank
            for rank, value in enumerate(sorted_counts[event_type], start=1)
            if value == estimate
        ]
        assert (
            min(abs(rank - user_days * percentile / 100) for rank in ranks)
            <= user_days / 1000 + 1
        )


def assert_heavy_users(result_df, events_df):
    exact_counts = dict(
        collect_rows(
            events_df.filter("actor.id IS NOT NULL").groupBy("actor.id").count()
        )
    )
    total = sum(exact_counts.values())
    rows = collect_rows(result_df)
    assert {user for user in exact_counts if exact_counts[user] >= total * 0.005} <= {
        row[0] for row in rows
    }
    for user, estimate, total_events in rows:
        assert exact_counts[user] >= total * 0.0025
        assert abs(estimate - exact_counts[user]) <= total * 0.0025
        assert total_events == total


def test_heavy_users(spark, any_data):
    result_df = queries.approx_heavy_users(spark, any_data)
    assert_heavy_users(result_df, TIMELINE_EVENTS.read(spark, any_data))


def test_heavy_users_when_cardinality_exceeds_sketch_capacity(spark):
    user_id_expr = "if(id % 200 = 1, -1, if(id % 401 = 2, -2, if(id % 3 = 0, -3, id)))"
    events_df = generate_events(spark, user_id_expr)
    assert_heavy_users(find_heavy_hitters(events_df), events_df)


def test_trial_sample_keeps_all_events_for_ten_percent_of_users(
    spark, any_data, tmp_path
):
    output_dir = str(tmp_path / "trial")
    sampled_counts = dict(
        collect_rows(queries.sample_users_for_trial(spark, any_data, folder=output_dir))
    )
    events_df = TIMELINE_EVENTS.read(spark, any_data)
    exact_counts = dict(
        collect_rows(
            events_df.filter("actor.id IS NOT NULL").groupBy("actor.id").count()
        )
    )
    assert sampled_counts.items() <= exact_counts.items()
    assert abs(len(sampled_counts) - len(exact_counts) / 10) <= 1.5 * math.sqrt(
        len(exact_counts)
    )
    assert_rows_equal(
        spark.read.parquet(output_dir),
        events_df.filter(F.col("actor.id").isin(list(sampled_counts))),
    )


def test_user_sampling_is_deterministic_by_id_and_seed(spark):
    def sample_user_ids(num_events, fraction, seed):
        sample_df = sample_users(
            generate_events(spark, "id * 100", num_events), fraction, seed
        )
        return {user for (user,) in collect_rows(sample_df, "actor.id")}

    sampled_ids = sample_user_ids(10_000, 0.1, seed=1)
    assert len(sampled_ids) == pytest.approx(1_000, abs=150)
    assert sampled_ids == {
        user for user in sample_user_ids(20_000, 0.1, seed=1) if user < 1_000_000
    }
    assert sampled_ids < sample_user_ids(10_000, 0.2, seed=1)
    assert len(sampled_ids & sample_user_ids(10_000, 0.1, seed=2)) < 200
    assert (
        len(sample_user_ids(100, 0, seed=1)),
        len(sample_user_ids(100, 1, seed=1)),
    ) == (0, 100)

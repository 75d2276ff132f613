"""Test that models perform well on held-out data, without data leakage."""

import math
import re
from collections import Counter
from datetime import date
from itertools import takewhile

import numpy as np
import pytest
from pyspark.sql import functions as F

from forgepulse.functions.utc import midnight
from forgepulse.models import queries
from forgepulse.models.automation import classify_accounts, get_latest_labels
from forgepulse.models.forecast import forecast_activity
from forgepulse.models.recommend import recommend
from forgepulse.models.returns import predict_returns
from forgepulse.models.segments import segment_users
from forgepulse.models.work_kinds import ACTIVITY_CATEGORIES
from forgepulse.operators import skew
from forgepulse.periods import REPORTING_MONTH, Period
from forgepulse.scratch import materialize
from forgepulse.session import create_local_df
from forgepulse.sources.datasets import ACCOUNT_LABELS, TIMELINE_EVENTS
from tests.builders import april, at, event, timeline
from tests.comparing import assert_rows_equal, get_physical_plan, collect_rows, run_sql

MAY = date(2022, 5, 1)
CUTOFF = date(2022, 5, 18)


def pairwise_auc(scores_and_labels):
    positives = np.array([score for score, label in scores_and_labels if label])
    negatives = np.array([score for score, label in scores_and_labels if not label])
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


@pytest.fixture
def events(spark, sample_data):
    return TIMELINE_EVENTS.read(spark, sample_data)


@pytest.fixture
def verdicts(spark, sample_data):
    return ACCOUNT_LABELS.read(spark, sample_data)


def test_every_account_gets_a_split_and_a_score(spark, any_data):
    expected = run_sql(
        any_data,
        """SELECT login, CASE WHEN max(labelled_at) < '2022-05-01' THEN 'train'
                              WHEN max(labelled_at) IS NULL THEN 'unlabelled' ELSE 'test' END
           FROM (SELECT DISTINCT actor.login FROM timeline_events WHERE actor.login IS NOT NULL)
           LEFT JOIN (FROM account_labels WHERE is_automated IS NOT NULL) USING (login)
           GROUP BY login""",
    )
    rows = collect_rows(queries.classify_automated_accounts(spark, any_data))
    assert_rows_equal([row[:2] for row in rows], expected)
    assert all(0 <= score <= 1 for _, _, score in rows)


def test_classifier_detects_automated_accounts_in_test_split(events, verdicts):
    result = classify_accounts(events, verdicts, MAY)
    test_df = result.scores.filter("split = 'test'").join(
        get_latest_labels(verdicts), "login"
    )
    auc = pairwise_auc(collect_rows(test_df, "score", "is_automated"))
    assert auc > 0.8
    assert result.test_area_under_roc == pytest.approx(auc, abs=0.01)


def test_scores_are_independent_of_test_labels_and_login_text(events, verdicts):
    scores = dict(
        collect_rows(classify_accounts(events, verdicts, MAY).scores, "login", "score")
    )
    renamed_df = events.withColumn(
        "actor", F.col("actor").withField("login", F.reverse("actor.login"))
    )
    is_test = F.col("labelled_at") >= midnight(MAY)
    flipped_df = verdicts.withColumns(
        {"login": F.reverse("login"), "is_automated": F.col("is_automated") != is_test}
    )
    rescored = collect_rows(
        classify_accounts(renamed_df, flipped_df, MAY).scores, "login", "score"
    )
    assert {login[::-1]: score for login, score in rescored} == pytest.approx(
        scores, abs=1e-4
    )


def test_latest_labels_skip_nulls_and_prefer_true_on_ties(spark):
    early = at("2022-04-01 00:00+00:00")
    late = at("2022-04-02 00:00+00:00")
    rows = [
        ("a", True, early),
        ("a", False, late),
        ("b", False, late),
        ("b", True, late),
    ]
    rows += [("c", True, early), ("c", None, late), ("d", None, late)]
    labels = get_latest_labels(create_local_df(spark, rows, ACCOUNT_LABELS.schema))
    assert dict(collect_rows(labels, "login", "is_automated")) == {
        "a": False,
        "b": True,
        "c": True,
    }


def test_every_recent_user_gets_an_outcome_and_a_score(spark, any_data):
    expected = run_sql(
        any_data,
        """SELECT actor.id,
                  count(DISTINCT created_at::DATE) FILTER (created_at < '2022-05-18') AS days,
                  max(created_at) >= '2022-05-18'
           FROM timeline_events
           WHERE actor.id IS NOT NULL AND created_at >= '2022-04-20' AND created_at < '2022-06-01'
           GROUP BY actor.id HAVING days > 0""",
    )
    rows = collect_rows(queries.predict_user_return(spark, any_data))
    assert_rows_equal([row[:3] for row in rows], expected)
    assert all(0 <= row[3] <= 1 for row in rows)


def test_predicts_returning_users_without_data_leakage(events):
    rows = collect_rows(predict_returns(events, CUTOFF), "user_id", "score", "returned")
    assert pairwise_auc([row[1:] for row in rows]) > 0.7
    pre_cutoff_scores = predict_returns(
        events.filter(F.col("created_at") < midnight(CUTOFF)), CUTOFF
    )
    assert dict(collect_rows(pre_cutoff_scores, "user_id", "score")) == pytest.approx(
        dict(row[:2] for row in rows)
    )


def test_every_user_gets_activity_shares_and_a_consistent_segment(spark, any_data):
    share_exprs = ", ".join(
        f"count(*) FILTER (list_contains({list(event_types)}, type)) / count(*)"
        for event_types in ACTIVITY_CATEGORIES.values()
    )
    expected = run_sql(
        any_data,
        f"SELECT actor.id, {share_exprs} FROM timeline_events WHERE actor.id IS NOT NULL GROUP BY ALL",
    )
    rows = collect_rows(queries.segment_users_by_activity(spark, any_data))
    assert_rows_equal([row[:-1] for row in rows], expected)
    assert {row[-1] for row in rows} <= set(range(5))
    assert len({row[1:] for row in rows}) == len({row[1:-1] for row in rows})


def test_segments_converge_with_low_within_cluster_variance(events):
    rows = np.array(collect_rows(segment_users(events).drop("user_id")))
    shares = rows[:, :-1]
    segments = rows[:, -1].astype(int)
    centroids = np.array(
        [shares[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((shares[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() > 0.97
    within_cluster_sse = distances[np.arange(len(rows)), segments].sum()
    assert within_cluster_sse < 0.3 * ((shares - shares.mean(axis=0)) ** 2).sum()


def test_segmentation_handles_fewer_distinct_vectors_than_clusters(spark):
    events = timeline(
        spark, [event(user=1), event(user=2), event(kind="WatchEvent", user=3)]
    )
    assert dict(collect_rows(segment_users(events), "user_id", "segment")) == {
        1: 0,
        2: 0,
        3: 1,
    }


def test_every_known_event_type_gets_a_daily_forecast(spark, any_data):
    expected = run_sql(
        any_data,
        """SELECT type, day, count(*) FILTER (created_at::DATE = day)
           FROM (SELECT *, DATE '2022-05-25' + unnest(range(7))::INTEGER AS day
                 FROM timeline_events)
           WHERE type IS NOT NULL
           GROUP BY ALL HAVING bool_or(created_at::DATE BETWEEN '2022-04-01' AND '2022-05-24')""",
    )
    result = queries.forecast_daily_activity(spark, any_data)
    rows = collect_rows(result, "event_type", "day", "actual", "forecast")
    assert_rows_equal([row[:3] for row in rows], expected)
    assert all(0 <= row[3] < math.inf for row in rows)


def test_forecast_outperforms_mean_baseline(spark, data_root):
    events = TIMELINE_EVENTS.read(spark, f"{data_root}/sf0.1")
    recent_events = events.filter(Period.starting(april(27), 28).covers())
    baseline = {
        event_type: count / 28
        for event_type, count in collect_rows(recent_events.groupBy("type").count())
    }
    rows = collect_rows(forecast_activity(events, queries.FORECAST_HISTORY))
    error = sum(abs(forecast - actual) for _, _, forecast, actual in rows)
    assert sum(actual for *_, actual in rows) >= 10_000
    assert error <= 0.8 * sum(
        abs(baseline.get(event_type, 0) - actual) for event_type, _, _, actual in rows
    )


def test_forecast_learns_weekly_seasonality_and_ignores_outages_and_future_data(spark):
    history = Period(april(1), april(21))
    volumes = {day: 4 if day.weekday() >= 5 else 10 for day in history.dates()}
    volumes |= {april(12): 1, april(20): 0, april(25): 99}
    events = [
        event(f"{day} 12:00") for day, volume in volumes.items() for _ in range(volume)
    ]
    forecast = dict(
        collect_rows(
            forecast_activity(timeline(spark, events), history), "day", "forecast"
        )
    )
    forecast_dates = Period.starting(april(22), 7).dates()
    assert forecast == pytest.approx(
        {day: 4 if day.weekday() >= 5 else 10 for day in forecast_dates}
    )


def query_user_repo_pairs(data_dir, month):
    return set(
        run_sql(
            data_dir,
            f"""SELECT actor.id, repo.id FROM timeline_events
                WHERE actor.id IS NOT NULL
                QUALIFY NOT bool_or(coalesce(actor.login, '') LIKE '%[bot]')
                            OVER (PARTITION BY actor.id)
                    AND repo.id IS NOT NULL AND strftime(created_at, '%Y-%m') = '{month}'""",
        )
    )


def test_recommends_up_to_ten_unseen_repos_per_user(spark, any_data):
    train_pairs = query_user_repo_pairs(any_data, "2022-04")
    all_repos = {repo for _, repo in train_pairs}
    rows = collect_rows(queries.recommend_repos(spark, any_data))
    expected = [
        (user, index + 1)
        for user, seen_count in Counter(user for user, _ in train_pairs).items()
        for index in range(min(10, len(all_repos) - seen_count))
    ]
    assert_rows_equal([row[:2] for row in rows], expected)
    assert len(
        {(user, repo) for user, _, repo in rows if repo in all_repos} - train_pairs
    ) == len(rows)


def test_recommendations_outperform_popularity_baseline_on_next_month(
    spark, sample_data
):
    train_pairs = query_user_repo_pairs(sample_data, "2022-04")
    test_pairs = query_user_repo_pairs(sample_data, "2022-05")
    user_counts = Counter(repo for _, repo in train_pairs)
    ranked_repos = sorted(user_counts, key=lambda repo: (-user_counts[repo], repo))
    baseline = {
        pair
        for user in {user for user, _ in train_pairs}
        for pair in [
            (user, repo) for repo in ranked_repos if (user, repo) not in train_pairs
        ][:10]
    }
    recommended = set(
        collect_rows(queries.recommend_repos(spark, sample_data), "user_id", "repo_id")
    )
    assert len(recommended & test_pairs) > 1.5 * len(baseline & test_pairs)


def test_recommends_remaining_repos_when_user_has_seen_almost_all(spark):
    events = [event(user=1, repo=repo) for repo in range(2_500)]
    events += [event(user=2, repo=repo) for repo in (2_500, 2_501)]
    result = recommend(timeline(spark, events), REPORTING_MONTH).filter("user_id = 1")
    assert_rows_equal(result, [(1, 1, 2_500), (1, 2, 2_501)])


@pytest.fixture
def recommend_in_a_ring(spark, monkeypatch):
    """Provide a function that returns the recommender's rows and physical plan.

    Each user interacts with five consecutive repositories, wrapping around at the end.
    """

    def run(num_users):
        plans = []

        def record_plan_and_materialize(df):
            plans.append(get_physical_plan(df))
            return materialize(df)

        monkeypatch.setattr(
            "forgepulse.models.recommend.materialize", record_plan_and_materialize
        )
        links = [
            (user, (user + offset) % num_users)
            for user in range(num_users)
            for offset in range(5)
        ]
        events = timeline(spark, [event(user=user, repo=repo) for user, repo in links])
        return collect_rows(recommend(events, REPORTING_MONTH)), plans[0]

    return run


def test_neither_candidates_nor_pairs_are_broadcast(recommend_in_a_ring):
    _, plan = recommend_in_a_ring(40)
    nodes = [
        (len(indent), name) for indent, name in re.findall(r"(?m)^([ :+-]*)(\w+)", plan)
    ]
    assert "Generate" in {name for _, name in nodes}
    for index, (depth, name) in enumerate(nodes):
        if name == "BroadcastExchange":
            descendants = takewhile(
                lambda node, depth=depth: node[0] > depth, nodes[index + 1 :]
            )
            assert "Generate" not in {name for _, name in descendants}


def test_scoring_partitions_scale_with_candidates_without_changing_results(
    recommend_in_a_ring, monkeypatch
):
    def get_partition_count(plan):
        return int(
            re.search(r"\(user_id#\w+, offer#\w+, (\d+)\), REPARTITION_BY_NUM", plan)[1]
        )

    expected, baseline_plan = recommend_in_a_ring(40)
    assert len(expected) == 400
    monkeypatch.setattr(
        skew, "ROWS_PER_TASK", 2_400 // get_partition_count(baseline_plan)
    )
    rows, repartitioned_plan = recommend_in_a_ring(40)
    _, doubled_input_plan = recommend_in_a_ring(80)
    assert_rows_equal(rows, expected)
    assert get_partition_count(repartitioned_plan) > get_partition_count(baseline_plan)
    assert get_partition_count(doubled_input_plan) == pytest.approx(
        2 * get_partition_count(repartitioned_plan), abs=1
    )

"""Parameter and edge-case tests for reports. ``test_equivalent_sql`` provides general coverage."""

import pytest

from forgepulse.operators.activity import general_activity
from forgepulse.periods import REPORTING_MONTH, Period
from forgepulse.quality import coverage
from forgepulse.reports import busiest, contributions, identity, repos, users
from forgepulse.sources.datasets import TIMELINE_EVENTS
from tests.builders import april, at, download, event, timeline
from tests.comparing import assert_rows_equal, collect_rows


@pytest.mark.parametrize(
    ("period", "top", "expected"),
    [
        (REPORTING_MONTH, 1, {"2022-04-01": 3, "2022-04-02": 3}),
        (REPORTING_MONTH, 3, {"2022-04-01": 3, "2022-04-02": 3, "2022-04-08": 2}),
        (Period(april(8), april(30)), None, {"2022-04-08": 2, "2022-04-30": 1}),
        (Period.month(2022, 6), 1, {}),
        (None, 1, {"2022-05-01": 4}),
    ],
)
def test_busiest_days_by_period_and_rank(spark, period, top, expected):
    daily_counts = {"04-01": 3, "04-02": 3, "04-08": 2, "04-30": 1, "05-01": 4}
    events = [
        event(f"2022-{day} 00:00")
        for day, count in daily_counts.items()
        for _ in range(count)
    ]
    activity_df = general_activity(timeline(spark, events + [event(None)] * 9))
    assert dict(collect_rows(busiest.busiest_day(activity_df, period, top))) == expected


def test_gap_equal_to_timeout_does_not_split_session(spark):
    timestamps = [
        "2022-04-01 23:55",
        "2022-04-02 00:05",
        "2022-04-02 00:05",
        "2022-04-02 00:15:00.000001",
    ]
    events_df = timeline(
        spark, [event(ts, repo=index % 2) for index, ts in enumerate(timestamps)]
    )
    assert_rows_equal(
        users.work_sessions(events_df, pause=600),
        [
            (1, 1, at(timestamps[0]), at(timestamps[1]), 3, 3, 2),
            (1, 2, at(timestamps[3]), at(timestamps[3]), 1, 1, 1),
        ],
    )


def test_identity_history_spans_days_and_tracks_reverted_logins(spark):
    logins = {
        "01 10": "a",
        "02 10": "a",
        "03 10": "a",
        "03 11": "A",
        "04 10": "A",
        "05 10": "a",
    }
    events = [
        event(f"2022-04-{day_hour}:00", login=login)
        for day_hour, login in logins.items()
    ]
    assert_rows_equal(
        identity.identity_history(timeline(spark, events)).drop(
            "user_id", "avatar_url"
        ),
        [
            (1, "a", at("2022-04-01 10:00"), at("2022-04-03 11:00")),
            (2, "A", at("2022-04-03 11:00"), at("2022-04-05 10:00")),
            (3, "a", at("2022-04-05 10:00"), None),
        ],
    )


@pytest.mark.parametrize("hot_rows", [1, 100])
@pytest.mark.parametrize("report", [users.work_sessions, identity.identity_history])
def test_splitting_skewed_users_does_not_change_results(
    spark, awkward_data, report, hot_rows
):
    events_df = TIMELINE_EVENTS.read(spark, awkward_data)
    assert_rows_equal(report(events_df, hot_rows=hot_rows), report(events_df))


def test_core_contributor_cutoff_can_split_tied_contributors(spark):
    pushes_by_user = {9: 3, 4: 3, 1: 1, 2: 1, 3: 1, 5: 1, 6: 1, 7: 1, 8: 1}
    events = [
        event(user=user) for user, count in pushes_by_user.items() for _ in range(count)
    ]
    assert_rows_equal(
        repos.contributor_concentration(timeline(spark, events)),
        [(10, 13, 9, 4, 3 / 13, 3)],
    )


def test_related_repos_ignore_nulls_duplicates_bots_and_single_repo_users(spark):
    user_repos = [(user, repo) for user in (1, 2, 3, None) for repo in (10, 20, None)]
    user_repos += [(1, 30), (4, 10), (5, 40)]
    events = [event(user=user, repo=repo) for user, repo in 2 * user_repos]
    events += [event(user=3, repo=None, login="helper[bot]"), event(actor=None)]
    assert_rows_equal(
        repos.find_related_repos(timeline(spark, events)),
        [(10, 1, 20, 2, 2 / 3), (20, 1, 10, 2, 2 / 3)],
    )
    assert_rows_equal(repos.find_related_repos(timeline(spark, [event()])), [])
    assert_rows_equal(repos.find_related_repos(timeline(spark, [])), [])


def test_related_repos_include_popular_repo_with_nulls_and_duplicates(spark):
    user_repos = [(user, 10) for user in (*range(1, 151), None)]
    user_repos += [(user, repo) for user in (1, 2, None) for repo in (20, None)]
    events = [event(user=user, repo=repo) for user, repo in 2 * user_repos]
    assert_rows_equal(
        repos.find_related_repos(timeline(spark, events)),
        [(10, 1, 20, 2, 2 / 150), (20, 1, 10, 2, 2 / 150)],
    )


def test_pull_request_timestamp_ties_prefer_merged_then_closed_then_reopened(spark):
    def make_pr_event(number, event_time, action, merged="false"):
        payload = {
            "number": str(number),
            "action": action,
            "pull_request": f'{{"merged":{merged}}}',
        }
        return event(f"2022-04-01 {event_time}", "PullRequestEvent", payload=payload)

    events = [make_pr_event(number, "10:00:00.9", "opened") for number in (1, 2, 3, 4)]
    events += [
        make_pr_event(1, "11:00", "closed", "true"),
        make_pr_event(1, "11:00", "closed"),
    ]
    events += [
        make_pr_event(2, "11:00", "closed", "tr"),
        make_pr_event(2, "11:00", "reopened"),
    ]
    events += [
        make_pr_event(3, "11:00", "closed", "true"),
        make_pr_event(3, "12:00", "reopened"),
    ]
    events += [make_pr_event(4, "09:00", "closed"), make_pr_event(5, "11:00", "closed")]
    result_df = contributions.pull_request_cycle_times(timeline(spark, events))
    assert_rows_equal(
        result_df.select("number", "state", "seconds_open"),
        [
            (1, "merged", 3_599),
            (2, "closed", 3_599),
            (3, "open", None),
            (4, "open", None),
        ],
    )


def test_outages_span_midnight_and_extend_to_date_range_boundaries(spark):
    def make_download(*stems):
        return download(spark, {f"2022-{stem}.json.gz": [""] for stem in stems})

    outages_df = coverage.find_archive_outages(
        make_download("04-30-2", "04-30-3", "05-01-22"),
        make_download("04-30-3", "05-01-0", "05-02-0"),
    )
    assert_rows_equal(
        outages_df,
        [
            (at("2022-04-30 00:00"), at("2022-04-30 01:00"), 2, 0),
            (at("2022-04-30 04:00"), at("2022-05-01 21:00"), 42, 1),
            (at("2022-05-01 23:00"), at("2022-05-01 23:00"), 1, 0),
        ],
    )

"""Entry points that run predefined reports on the datasets in a directory."""

from pyspark.sql import DataFrame, SparkSession

from forgepulse.operators.activity import general_activity
from forgepulse.periods import COLLECTION_PERIOD, REPORTING_MONTH, Period
from forgepulse.reports import busiest, contributions, dashboard, identity, repos, users
from forgepulse.scratch import cached
from forgepulse.sources.datasets import STORED_USER_COUNTS, TIMELINE_EVENTS
from forgepulse.warehouse.tables import create_scratch_table


def busiest_day(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_MONTH,
    top: int | None = 1,
) -> DataFrame:
    """Return the day with the most events in the reporting period."""
    return busiest.busiest_day(_read_activity(spark, data_dir), period, top)


def busiest_weekday(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_MONTH,
    top: int | None = 1,
) -> DataFrame:
    """Return the weekday with the most events in the reporting period."""
    return busiest.busiest_weekday(_read_activity(spark, data_dir), period, top)


def busiest_day_by_event(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_MONTH,
    top: int | None = 1,
) -> DataFrame:
    """Return the busiest day per event type in the reporting period."""
    return busiest.busiest_day_by_event(_read_activity(spark, data_dir), period, top)


def busiest_weekday_by_event(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_MONTH,
    top: int | None = 1,
) -> DataFrame:
    """Return the busiest weekday per event type in the reporting period."""
    return busiest.busiest_weekday_by_event(
        _read_activity(spark, data_dir), period, top
    )


def weekday_daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each month's weekdays by total and mean daily events."""
    return dashboard.weekday_daily_means(TIMELINE_EVENTS.read(spark, data_dir))


def dashboard_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write dashboard subtotals for every filter combination to a table and return its contents."""
    table = create_scratch_table(spark, "dashboard_subtotals", dashboard.SUBTOTALS)
    with cached(
        dashboard.subtotals(TIMELINE_EVENTS.read(spark, data_dir))
    ) as subtotals:
        table.overwrite_partitions(subtotals)
    return table.read()


def daily_trend_by_event(
    spark: SparkSession, data_dir: str, period: Period = COLLECTION_PERIOD
) -> DataFrame:
    """Return daily counts per event type, with a 7-day rolling mean and week-over-week change."""
    return dashboard.daily_trend(TIMELINE_EVENTS.read(spark, data_dir), period)


def bot_share_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute declared bots' share of daily events and rank each month's days by non-bot events."""
    return dashboard.bot_share_by_day(TIMELINE_EVENTS.read(spark, data_dir))


def org_monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly event, user and repository counts and weekend share per organisation."""
    return dashboard.org_monthly_activity(TIMELINE_EVENTS.read(spark, data_dir))


def top_users_by_event(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_MONTH, top: int = 10
) -> DataFrame:
    """Return the most active users per event type in the reporting period, from stored counts."""
    return users.top_users_by_event(
        STORED_USER_COUNTS.read(spark, data_dir), period, top
    )


def rolling_active_users(
    spark: SparkSession, data_dir: str, period: Period = COLLECTION_PERIOD
) -> DataFrame:
    """Count rolling 1-, 7- and 28-day active users and new users per day."""
    return users.rolling_active_users(TIMELINE_EVENTS.read(spark, data_dir), period)


def weekly_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for cohorts defined by each user's first active week."""
    return users.weekly_retention(TIMELINE_EVENTS.read(spark, data_dir))


def user_activity_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's longest streak of consecutive active days."""
    return users.activity_streaks(TIMELINE_EVENTS.read(spark, data_dir))


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events, splitting on inactivity gaps of more than 30 minutes."""
    return users.work_sessions(TIMELINE_EVENTS.read(spark, data_dir))


def user_identity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's login and avatar history with validity intervals."""
    return identity.identity_history(TIMELINE_EVENTS.read(spark, data_dir))


def repo_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return activity metrics and the latest name for each repository."""
    return repos.activity_summary(TIMELINE_EVENTS.read(spark, data_dir))


def trending_repos(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return each day's top repositories by increase in stars over their prior 7-day mean."""
    return repos.trending(TIMELINE_EVENTS.read(spark, data_dir), top)


def repo_contributor_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each repository's contributions are among its top contributors."""
    return repos.contributor_concentration(TIMELINE_EVENTS.read(spark, data_dir))


def star_fork_pull_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users at each stage of the star -> fork -> pull request funnel, per repository."""
    return repos.star_fork_pull_funnel(TIMELINE_EVENTS.read(spark, data_dir))


def related_repos(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Return the repositories most similar to each repository by user overlap."""
    return repos.find_related_repos(TIMELINE_EVENTS.read(spark, data_dir), top)


def commit_author_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return commit activity per author, deduplicating commits that were pushed more than once."""
    return contributions.commit_authors(
        TIMELINE_EVENTS.read_for_parsing(spark, data_dir)
    )


def pull_request_cycle_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each opened pull request's final state and, if closed, its cycle time."""
    return contributions.pull_request_cycle_times(TIMELINE_EVENTS.read(spark, data_dir))


def issue_first_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the time from issue creation to the first non-author comment, per repository."""
    return contributions.issue_first_response(TIMELINE_EVENTS.read(spark, data_dir))


def _read_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return general_activity(TIMELINE_EVENTS.read(spark, data_dir))

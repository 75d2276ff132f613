"""Reports that parse event payloads: commits, pull requests and issues."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.functions.json_text import parse_json_objects
from forgepulse.functions.payload import payload_field, payload_integer, payload_text
from forgepulse.functions.utc import SECONDS_PER_HOUR, seconds_between
from forgepulse.operators.accounts import with_event_keys, exclude_bots
from forgepulse.operators.ranking import exact_median
from forgepulse.operators.skew import skew_aware_join
from forgepulse.schemas import BOOLEAN, INTEGER, TEXT, record
from forgepulse.scratch import materialize

_COMMIT_SCHEMA = record(sha=TEXT, author=record(email=TEXT))
_ISSUE_KEY = ["repo_id", "number"]


def commit_authors(events: DataFrame) -> DataFrame:
    """Aggregate distinct commits and push activity per author email (ASCII-lowercased)."""
    email = F.translate(
        "commit.author.email", string.ascii_uppercase, string.ascii_lowercase
    )
    commits = (
        with_event_keys(events.filter(F.col("type") == "PushEvent"))
        .withColumn(
            "commit",
            F.explode(parse_json_objects(payload_text("commits"), _COMMIT_SCHEMA)),
        )
        .filter(
            F.col("commit.sha").isNotNull() & F.col("commit.author.email").isNotNull()
        )
    )
    return commits.groupBy(email.alias("author_email")).agg(
        F.count_distinct("commit.sha").alias("commits"),
        F.count_distinct("repo_id").alias("repos"),
        F.count_distinct("user_id").alias("pushers"),
        F.min("created_at").alias("first_push_at"),
        F.max("created_at").alias("last_push_at"),
    )


def pull_request_actions(events: DataFrame) -> DataFrame:
    """Return pull request events with ``number`` and ``action`` extracted from the payload.

    Events without a repo id, timestamp or pull request number are dropped.
    """
    return (
        with_event_keys(
            events.filter(F.col("type") == "PullRequestEvent"), "repo_id", "created_at"
        )
        .withColumns(
            {"number": payload_integer("number"), "action": payload_text("action")}
        )
        .filter(F.col("number").isNotNull())
    )


def pull_request_cycle_times(events: DataFrame) -> DataFrame:
    """Return each opened pull request's final ``state`` and, if closed, its cycle time.

    The latest close or reopen event since opening determines the state. On timestamp ties, merged
    takes precedence over closed, and closed over open. The result is derived from four
    timestamps, so a single aggregation is enough.
    """

    def created_at_if(condition: Column) -> Column:
        return F.when(condition, F.col("created_at"))

    action = F.col("action")
    is_merge = (action == "closed") & payload_field("pull_request", "merged", BOOLEAN)
    pull_requests = (
        pull_request_actions(events)
        .groupBy(*_ISSUE_KEY)
        .agg(
            F.min(created_at_if(action == "opened")).alias("opened_at"),
            F.max(created_at_if(action == "reopened")).alias("last_reopening"),
            F.max(created_at_if(action == "closed")).alias("last_closing"),
            F.max(created_at_if(is_merge)).alias("last_merge"),
        )
        .filter(F.col("opened_at").isNotNull())
    )
    last_closed_at = F.col("last_closing")
    closed_at = F.when(
        last_closed_at >= F.greatest("opened_at", "last_reopening"), last_closed_at
    )
    state = (
        F.when(closed_at.isNull(), "open")
        .when(last_closed_at == F.col("last_merge"), "merged")
        .otherwise("closed")
    )
    return pull_requests.select(
        *_ISSUE_KEY,
        "opened_at",
        state.alias("state"),
        closed_at.alias("closed_at"),
        F.floor(seconds_between("opened_at", closed_at)).alias("seconds_open"),
    )


def issue_first_response(events: DataFrame) -> DataFrame:
    """Return the issue count, answered count and median first response time per repository.

    A response is a comment from a non-bot user other than the issue's author.
    """
    response_times = materialize(_issue_response_times(events))
    counts = response_times.groupBy("repo_id").agg(
        F.count("*").alias("issues"), F.count("seconds").alias("answered")
    )
    medians = exact_median(
        response_times, ["repo_id"], "seconds", bin_width=SECONDS_PER_HOUR
    )
    return counts.join(
        medians.withColumnRenamed("median", "median_seconds"), "repo_id", "left"
    )


def _issue_response_times(events: DataFrame) -> DataFrame:
    """Return ``repo_id`` and ``seconds`` to first response (null if none) per opened issue."""

    def select_issue_events(condition: Column) -> DataFrame:
        keyed_events = with_event_keys(
            events.filter(condition), "user_id", "repo_id", "created_at"
        )
        # Drop unparseable issue numbers with explode; a filter would parse every payload twice.
        number = F.explode(
            F.array_compact(F.array(payload_field("issue", "number", INTEGER)))
        )
        return keyed_events.select(
            "repo_id", number.alias("number"), "created_at", "user_id"
        )

    issues = (
        select_issue_events(
            (F.col("type") == "IssuesEvent") & (payload_text("action") == "opened")
        )
        .groupBy(*_ISSUE_KEY)
        .agg(F.min(F.struct("created_at", "user_id")).alias("opening"))
    )
    comments = exclude_bots(
        select_issue_events(F.col("type") == "IssueCommentEvent"), events
    )
    responses = (
        skew_aware_join(comments, issues, _ISSUE_KEY)
        .filter(F.col("created_at") >= F.col("opening.created_at"))
        .filter(F.col("user_id") != F.col("opening.user_id"))
        .groupBy(*_ISSUE_KEY)
        .agg(
            F.min(seconds_between("opening.created_at", "created_at")).alias("seconds")
        )
    )
    return issues.join(responses, _ISSUE_KEY, "left").select("repo_id", "seconds")

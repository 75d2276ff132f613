"""Event types grouped into activity categories."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ACTIVITY_CATEGORIES = {
    "push_share": ("PushEvent",),
    "upkeep_share": ("CreateEvent", "DeleteEvent", "ReleaseEvent"),
    "pull_share": ("PullRequestEvent", "PullRequestReviewEvent"),
    "issue_share": ("IssuesEvent", "IssueCommentEvent"),
    "follow_share": ("WatchEvent", "ForkEvent"),
}


def share_of(condition: Column, smoothing: int = 0) -> Column:
    """Return the fraction of a group's rows that match, adding ``smoothing`` to the denominator."""
    return F.count_if(condition) / (F.count("*") + smoothing)


def activity_share_aggregates(smoothing: int = 0) -> dict[str, Column]:
    """Return a share aggregate per category. Other event types only count in the denominator."""
    return {
        name: share_of(F.col("type").isin(*types), smoothing)
        for name, types in ACTIVITY_CATEGORIES.items()
    }

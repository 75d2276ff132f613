"""Reports on the busiest day and weekday of a period, overall and per event type.

Activity is the event count by UTC event time. All ties are returned. ``top`` is the number of
ranks to return; ``None`` returns the full series, e.g. for a chart.

Weekdays are ranked by total, which favours those that occur five times in a month. For an unbiased
comparison see ``dashboard.weekday_daily_means``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.functions.utc import event_date, weekday_name
from forgepulse.periods import Period

QUESTIONS = ("day", "weekday", "day_by_event", "weekday_by_event")


def activity_report(
    activity: DataFrame,
    period: Period | None = None,
    top: int | None = 1,
    questions: Sequence[str] = QUESTIONS,
) -> DataFrame:
    """Return the top-ranked ``answer`` and its ``events`` per ``question`` and ``event_type``.

    All questions are computed from the counts per date and event type, so they share one scan.
    """
    filtered = activity.filter(
        period.covers() if period else F.col("created_at").isNotNull()
    )
    type_keys = (
        ["event_type"] if any(name.endswith("_by_event") for name in questions) else []
    )
    daily_counts = filtered.groupBy(
        event_date("created_at").alias("date"), *type_keys
    ).count()
    totals = (
        daily_counts.select(
            F.inline(F.array(*map(_build_candidate_answer, questions))), "count"
        )
        .groupBy("question", "event_type", "answer")
        .agg(F.sum("count").alias("events"))
    )
    if top is None:
        return totals
    rank_window = Window.partitionBy("question", "event_type").orderBy(F.desc("events"))
    ranked = totals.withColumn("rank", F.rank().over(rank_window))
    return ranked.filter(F.col("rank") <= top).drop("rank")


def busiest_day(
    activity: DataFrame, period: Period | None = None, top: int | None = 1
) -> DataFrame:
    """Return the ``day`` with the most ``events``."""
    return activity_report(activity, period, top, ["day"]).selectExpr(
        "answer AS day", "events"
    )


def busiest_weekday(
    activity: DataFrame, period: Period | None = None, top: int | None = 1
) -> DataFrame:
    """Return the ``weekday`` with the most ``events`` in total."""
    report = activity_report(activity, period, top, ["weekday"])
    return report.selectExpr("answer AS weekday", "events")


def busiest_day_by_event(
    activity: DataFrame, period: Period | None = None, top: int | None = 1
) -> DataFrame:
    """Return the busiest ``day`` for each ``event_type``."""
    report = activity_report(activity, period, top, ["day_by_event"])
    return report.selectExpr("event_type", "answer AS day", "events")


def busiest_weekday_by_event(
    activity: DataFrame, period: Period | None = None, top: int | None = 1
) -> DataFrame:
    """Return the busiest ``weekday`` for each ``event_type``."""
    report = activity_report(activity, period, top, ["weekday_by_event"])
    return report.selectExpr("event_type", "answer AS weekday", "events")


def _build_candidate_answer(question: str) -> Column:
    """Build the (question, event_type, answer) grouping key that a daily count rolls up to."""
    if question not in QUESTIONS:
        raise ValueError(
            f"unknown question {question!r}; choose from {', '.join(QUESTIONS)}"
        )
    unit, _, by_event = question.partition("_")
    answer = F.col("date").cast("string") if unit == "day" else weekday_name("date")
    event_type = F.col("event_type") if by_event else F.lit(None).cast("string")
    return F.struct(
        F.lit(question).alias("question"),
        event_type.alias("event_type"),
        answer.alias("answer"),
    )

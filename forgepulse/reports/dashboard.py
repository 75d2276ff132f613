"""Time series metrics for the dashboard. Window functions only run on pre-aggregated rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.functions.utc import (
    DAYS_PER_WEEK,
    is_weekend,
    month_start,
    weekday_name,
)
from forgepulse.operators.accounts import has_bot_login, with_event_keys
from forgepulse.periods import Period
from forgepulse.schemas import DATE, INTEGER, TEXT, record
from forgepulse.warehouse.tables import Layout

SUBTOTALS = Layout(
    record(
        month=DATE,
        level=TEXT,
        day=DATE,
        weekday=TEXT,
        event_type=TEXT,
        events=INTEGER,
        users=INTEGER,
        repos=INTEGER,
    ),
    partition_by=("month",),
    cluster_by=("level", "event_type"),
)
_MEASURES = ["events", "users", "repos"]


def weekday_daily_means(events: DataFrame) -> DataFrame:
    """Rank each month's weekdays by total and mean daily events, ignoring dates with no events."""
    daily_counts = with_event_keys(events, "created_at").groupBy("day").count()
    weekday_stats = (
        daily_counts.groupBy(
            month_start("day").alias("month"), weekday_name("day").alias("weekday")
        )
        .agg(F.sum("count").alias("events"), F.count("*").alias("days"))
        .withColumn("mean_events", F.col("events") / F.col("days"))
    )
    return weekday_stats.withColumns(
        {
            "rank_by_total": _rank_within(F.col("month"), F.col("events")),
            "rank_by_mean": _rank_within(F.col("month"), F.col("mean_events")),
        }
    )


def subtotals(events: DataFrame) -> DataFrame:
    """Count events and exact distinct users and repositories per month and filter combination.

    ``level`` identifies the grouping: month, day or weekday, with or without event type.
    Plain grouping sets would shuffle each id once per level and day. Instead, each id is shuffled
    with a bitmask of its active days, and every level is derived from those bitmasks.
    """
    measure_ids = with_event_keys(events, "created_at").select(
        month_start("day").alias("month"),
        "event_type",
        F.expr("shiftleft(1, dayofmonth(day) - 1)").alias("day_bit"),
        F.dayofmonth("day").alias("events"),
        F.col("user_id").alias("users"),
        F.col("repo_id").alias("repos"),
    )
    unpivoted = measure_ids.unpivot(
        ["month", "event_type", "day_bit"], _MEASURES, "measure", "id"
    )
    group_cols = ["month", "measure", "id"]
    day_masks = (
        unpivoted.filter(F.col("id").isNotNull())
        .groupingSets(
            [[*group_cols, "event_type"], group_cols], *group_cols, "event_type"
        )
        .agg(
            (F.grouping("event_type") == 0).alias("by_type"),
            F.bit_or("day_bit").alias("day_mask"),
            # Count each user or repository once. For "events" the id is a day, so count every row.
            F.when(F.col("measure") == "events", F.count("*"))
            .otherwise(1)
            .alias("amount"),
        )
    )
    totals_by_mask = day_masks.groupBy(
        "month", "by_type", "event_type", "day_mask"
    ).agg(
        *[
            F.sum(F.when(F.col("measure") == name, F.col("amount")).otherwise(0)).alias(
                name
            )
            for name in _MEASURES
        ]
    )
    return (
        totals_by_mask.select("*", F.inline(_grouping_cells_from_mask()))
        .groupBy("month", "level", "day", "weekday", "event_type")
        .agg(*[F.sum(name).alias(name) for name in _MEASURES])
    )


def daily_trend(events: DataFrame, period: Period) -> DataFrame:
    """Count a period's daily events per type, with a 7-day mean and week-over-week change."""
    counts = (
        with_event_keys(events.filter(period.covers()))
        .groupBy("event_type", "day")
        .agg(F.count("*").alias("events"))
    )
    type_window = Window.partitionBy("event_type").orderBy("day")
    events_week_ago = F.lag("events", DAYS_PER_WEEK).over(type_window)
    rolling_window = type_window.rowsBetween(1 - DAYS_PER_WEEK, 0)
    is_full_week = F.count("*").over(rolling_window) == DAYS_PER_WEEK
    return fill_missing_days(counts, period).withColumns(
        {
            "mean_7d": F.when(is_full_week, F.avg("events").over(rolling_window)),
            "week_change": F.try_divide("events", events_week_ago) - 1,
        }
    )


def fill_missing_days(counts: DataFrame, period: Period) -> DataFrame:
    """Add a row with zero ``events`` for each ``day`` of the period missing per ``event_type``."""
    series = counts.groupBy("event_type").agg(
        F.collect_list("day").alias("day"), F.collect_list("events").alias("events")
    )
    all_days = F.array_union("day", period.date_array()).alias("day")
    return series.select(
        "event_type", F.inline(F.arrays_zip(all_days, "events"))
    ).fillna(0)


def bot_share_by_day(events: DataFrame) -> DataFrame:
    """Compute declared bots' share of daily events and rank each month's days by non-bot events."""
    user_days = (
        with_event_keys(events)
        .groupBy("user_id", "day")
        .agg(F.count("*").alias("events"), F.bool_or(has_bot_login()).alias("declared"))
    )
    is_bot = F.col("user_id").isNotNull() & F.max("declared").over(
        Window.partitionBy("user_id")
    )
    daily_counts = (
        user_days.withColumn("bot_events", F.when(is_bot, F.col("events")).otherwise(0))
        .filter(F.col("day").isNotNull())
        .groupBy("day")
        .agg(F.sum("events").alias("events"), F.sum("bot_events").alias("bot_events"))
    )
    non_bot_events = F.col("events") - F.col("bot_events")
    return daily_counts.withColumns(
        {
            "bot_share": F.col("bot_events") / F.col("events"),
            "rank_without_bots": _rank_within(month_start("day"), non_bot_events),
        }
    )


def org_monthly_activity(events: DataFrame) -> DataFrame:
    """Aggregate monthly activity per organisation.

    Returns the event count, distinct users and repositories, weekend share and previous month's
    event count. Events without an organisation are grouped under a null ``org_id``.
    """
    monthly_stats = (
        with_event_keys(events, "created_at")
        .withColumn("org_id", F.col("org.id"))
        .groupBy("org_id", month_start("day").alias("month"))
        .agg(
            F.count("*").alias("events"),
            F.count_distinct("user_id").alias("users"),
            F.count_distinct("repo_id").alias("repos"),
            (F.count_if(is_weekend("day")) / F.count("*")).alias("weekend_share"),
        )
    )
    org_window = Window.partitionBy("org_id").orderBy("month")
    is_consecutive = F.lag("month").over(org_window) == F.add_months("month", -1)
    return monthly_stats.withColumn(
        "previous_events",
        F.when(is_consecutive, F.lag("events").over(org_window)).otherwise(0),
    )


def _rank_within(partition_col: Column, measure: Column) -> Column:
    return (
        F.rank()
        .over(Window.partitionBy(partition_col).orderBy(measure.desc()))
        .cast("long")
    )


def _grouping_cells_from_mask() -> Column:
    """Expand an active-day bitmask into the (level, day, weekday) cells it contributes to."""

    def build_cell(
        level: str, type_level: str, day: Column | None, weekday: Column | None
    ) -> Column:
        return F.struct(
            F.when(F.col("by_type"), type_level).otherwise(level).alias("level"),
            F.lit(day).cast("date").alias("day"),
            F.lit(weekday).cast("string").alias("weekday"),
        )

    month_days = F.sequence("month", F.last_day("month"))
    active_days = F.filter(
        month_days, lambda _, index: F.getbit("day_mask", index) == 1
    )
    weekdays = F.array_distinct(F.transform(active_days, weekday_name))
    return F.concat(
        F.array(build_cell("all", "type", None, None)),
        F.transform(active_days, lambda day: build_cell("day", "day_type", day, None)),
        F.transform(
            weekdays,
            lambda weekday: build_cell("weekday", "weekday_type", None, weekday),
        ),
    )

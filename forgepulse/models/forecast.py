"""Forecast daily activity per event type from weekly seasonality."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from forgepulse.functions.utc import is_weekend
from forgepulse.operators.accounts import with_event_keys
from forgepulse.periods import Period
from forgepulse.reports.dashboard import fill_missing_days

# Days below this fraction of their weekday's median volume are excluded as outages.
OUTAGE_THRESHOLD = 0.6
HALF_LIFE_DAYS = 42


def forecast_activity(
    events: DataFrame, history: Period, horizon_days: int = 7
) -> DataFrame:
    """Return ``forecast`` and ``actual`` counts per event type for the days after ``history``.

    The forecast is the expected total volume for the day of the week times the type's share of
    workday or weekend events. Rare types therefore use the more stable seasonality of all events
    combined. Days are exponentially weighted by recency, and outages are excluded.
    """
    full_period = Period(
        history.first, Period.starting(history.day_after, horizon_days).last
    )
    counts = (
        with_event_keys(events.filter(full_period.covers()), "event_type")
        .groupBy("event_type", "day")
        .agg(F.count("*").alias("events"))
    )
    weekday_window = Window.partitionBy("event_type", F.weekday("day"))
    day_type_window = Window.partitionBy("event_type", is_weekend("day"))
    total = F.col("total")
    is_usable = total >= OUTAGE_THRESHOLD * F.percentile(total, 0.5).over(
        weekday_window
    )
    recency_weight = F.pow(0.5, F.datediff(F.lit(history.last), "day") / HALF_LIFE_DAYS)

    def weighted_ratio(
        numerator: Column, denominator: Column, window: WindowSpec
    ) -> Column:
        weight = F.col("weight")
        return F.try_divide(
            F.sum(weight * numerator).over(window),
            F.sum(weight * denominator).over(window),
        )

    # ``known`` is null after the history period, so future days cannot leak into the estimates.
    forecast = weighted_ratio(total, F.lit(1), weekday_window) * weighted_ratio(
        F.col("known"), total, day_type_window
    )
    return (
        fill_missing_days(counts, full_period)
        .withColumn("known", F.when(F.col("day") <= history.last, F.col("events")))
        .withColumn("total", F.sum("known").over(Window.partitionBy("day")))
        .withColumn(
            "was_seen", F.max("known").over(Window.partitionBy("event_type")) > 0
        )
        .withColumn("weight", F.when(is_usable, recency_weight))
        .withColumn("forecast", F.coalesce(forecast, F.lit(0.0)))
        .filter(F.col("was_seen") & (F.col("day") > history.last))
        .select("event_type", "day", "forecast", F.col("events").alias("actual"))
    )

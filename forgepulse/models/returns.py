"""Retention prediction for recently active users."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.functions.utc import DAYS_PER_WEEK
from forgepulse.models.likelihood import LikelihoodModel
from forgepulse.operators.accounts import with_event_keys
from forgepulse.periods import Period
from forgepulse.scratch import cached

_FEATURES = ("log_active_days", "log_events", "log_days_away", "recent_activity")


def predict_returns(
    events: DataFrame, cutoff: date, history_days: int = 28, horizon_days: int = 14
) -> DataFrame:
    """Predict the probability that each user active before ``cutoff`` returns within the horizon.

    The model is trained with a cutoff one horizon earlier, so all training labels are known by
    ``cutoff``. ``returned`` is the actual outcome and does not leak into ``score``.
    """
    train_cutoff = cutoff - timedelta(horizon_days)
    with cached(
        _build_user_features(events, train_cutoff, history_days, horizon_days)
    ) as examples:
        model = LikelihoodModel.fit(examples, _FEATURES, "returned")
    return _build_user_features(events, cutoff, history_days, horizon_days).select(
        "user_id", "active_days", "returned", model.score().alias("score")
    )


def _build_user_features(
    events: DataFrame, cutoff: date, history_days: int, horizon_days: int
) -> DataFrame:
    full_period = Period.starting(
        cutoff - timedelta(history_days), history_days + horizon_days
    )
    daily_counts = (
        with_event_keys(events.filter(full_period.covers()), "user_id")
        .groupBy("user_id", F.datediff(F.lit(cutoff), "day").alias("age"))
        .count()
    )
    age_days = F.col("age")
    is_before_cutoff = age_days > 0
    return (
        daily_counts.groupBy("user_id")
        .agg(
            F.count_if(is_before_cutoff).alias("active_days"),
            F.max(~is_before_cutoff).alias("returned"),
            F.log(F.count_if(is_before_cutoff)).alias("log_active_days"),
            F.log(F.sum(F.when(is_before_cutoff, F.col("count")))).alias("log_events"),
            F.log(F.min(F.when(is_before_cutoff, age_days))).alias("log_days_away"),
            F.sqrt(F.count_if(is_before_cutoff & (age_days <= DAYS_PER_WEEK))).alias(
                "recent_activity"
            ),
        )
        .filter(F.col("active_days") > 0)
    )

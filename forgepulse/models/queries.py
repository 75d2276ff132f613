"""Entry points that run the models on the datasets in a data directory."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from forgepulse.models.automation import classify_accounts
from forgepulse.models.forecast import forecast_activity
from forgepulse.models.recommend import recommend
from forgepulse.models.returns import predict_returns
from forgepulse.models.segments import segment_users
from forgepulse.periods import COLLECTION_PERIOD, REPORTING_MONTH, Period
from forgepulse.sources.datasets import ACCOUNT_LABELS, TIMELINE_EVENTS

logger = logging.getLogger(__name__)

# Hold out the last week of the collection period to evaluate the forecast.
FORECAST_HISTORY = Period(COLLECTION_PERIOD.first, date(2022, 5, 24))


def classify_automated_accounts(
    spark: SparkSession, data_dir: str, test_from: date = date(2022, 5, 1)
) -> DataFrame:
    """Return each account's probability of being automated, and log the test ROC AUC."""
    result = classify_accounts(
        TIMELINE_EVENTS.read(spark, data_dir),
        ACCOUNT_LABELS.read(spark, data_dir),
        test_from,
    )
    logger.info(
        "area under the ROC curve on the test split: %s", result.test_area_under_roc
    )
    return result.scores


def forecast_daily_activity(
    spark: SparkSession, data_dir: str, history: Period = FORECAST_HISTORY
) -> DataFrame:
    """Return forecast and actual event counts per day and type for the week after ``history``."""
    return forecast_activity(TIMELINE_EVENTS.read(spark, data_dir), history)


def segment_users_by_activity(
    spark: SparkSession, data_dir: str, segments: int = 5
) -> DataFrame:
    """Cluster users by their share of events in each activity category."""
    return segment_users(TIMELINE_EVENTS.read(spark, data_dir), segments)


def recommend_repos(
    spark: SparkSession,
    data_dir: str,
    history: Period = REPORTING_MONTH,
    count: int = 10,
) -> DataFrame:
    """Recommend repositories that each user has not interacted with during ``history``."""
    return recommend(TIMELINE_EVENTS.read(spark, data_dir), history, count)


def predict_user_return(
    spark: SparkSession, data_dir: str, cutoff: date = date(2022, 5, 18)
) -> DataFrame:
    """Predict each recently active user's probability of returning within two weeks of ``cutoff``."""
    return predict_returns(TIMELINE_EVENTS.read(spark, data_dir), cutoff)

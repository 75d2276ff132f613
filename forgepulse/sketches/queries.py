"""Predefined approximate aggregations and sampling queries over the event history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.scratch import cached, materialize
from forgepulse.sketches import intensity, reach
from forgepulse.sketches.sampling import DEFAULT_SEED, sample_users
from forgepulse.sources.datasets import TIMELINE_EVENTS
from forgepulse.warehouse.tables import create_scratch_table


def approx_daily_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users and repositories per day and event type."""
    return reach.estimate_daily_reach(TIMELINE_EVENTS.read(spark, data_dir))


def approx_period_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches and merge them to estimate weekly, monthly and all-time users."""
    table = create_scratch_table(
        spark, "daily_user_sketches", reach.DAILY_USER_SKETCHES
    )
    with cached(
        reach.daily_user_sketches(TIMELINE_EVENTS.read(spark, data_dir))
    ) as sketches:
        table.append(sketches)
    return reach.estimate_period_users(table.read())


def approx_user_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of daily activity per user for each event type."""
    return intensity.daily_activity_quantiles(TIMELINE_EVENTS.read(spark, data_dir))


def approx_heavy_users(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Return the heavy-hitter accounts with their estimated event counts."""
    return intensity.find_heavy_hitters(
        TIMELINE_EVENTS.read(spark, data_dir), min_share
    )


def sample_users_for_trial(
    spark: SparkSession,
    data_dir: str,
    fraction: float = 0.1,
    seed: int = DEFAULT_SEED,
    folder: str | None = None,
) -> DataFrame:
    """Write all events for a sample of users to a new folder and return counts per user."""
    sampled = materialize(
        sample_users(TIMELINE_EVENTS.read(spark, data_dir), fraction, seed), folder
    )
    return sampled.groupBy(F.col("actor.id").alias("user_id")).agg(
        F.count("*").alias("events")
    )

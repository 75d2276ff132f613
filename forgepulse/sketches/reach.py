"""HyperLogLog counts of distinct users and repositories, shuffling sketches instead of IDs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from forgepulse.functions.utc import month_start, week_start
from forgepulse.operators.accounts import with_event_keys
from forgepulse.schemas import DATE, record
from forgepulse.warehouse.tables import Layout

# 2 ** 14 registers take 16 KB and give a standard error of 0.8%. Small counts are nearly exact.
LOG2_REGISTERS = 14

DAILY_USER_SKETCHES = Layout(
    record(month=DATE, day=DATE, users=BinaryType()),
    partition_by=("month",),
    cluster_by=("day",),
)


def estimate_daily_reach(events: DataFrame) -> DataFrame:
    """Count ``events`` and estimate distinct ``users`` and ``repos`` per day and event type."""

    def approx_distinct(column: str) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(column, LOG2_REGISTERS))

    return (
        with_event_keys(events)
        .groupBy("day", "event_type")
        .agg(
            F.count("*").alias("events"),
            approx_distinct("user_id").alias("users"),
            approx_distinct("repo_id").alias("repos"),
        )
    )


def daily_user_sketches(events: DataFrame) -> DataFrame:
    """Build one ``users`` sketch per ``day``, matching the ``DAILY_USER_SKETCHES`` layout."""
    return (
        with_event_keys(events, "user_id", "created_at")
        .groupBy("day")
        .agg(F.hll_sketch_agg("user_id", LOG2_REGISTERS).alias("users"))
        .withColumn("month", month_start("day"))
    )


def estimate_period_users(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct ``users`` per week, per month and overall.

    A day may have multiple sketches, so late events can be included by appending new sketches.
    """
    periods = F.stack(
        F.lit(3),
        *(F.lit("week"), week_start("day")),
        *(F.lit("month"), month_start("day")),
        *(F.lit("all"), F.lit(None)),
    )
    return (
        sketches.select(periods.alias("grain", "period_start"), "day", "users")
        .groupBy("grain", "period_start")
        .agg(
            F.count_distinct("day").alias("days"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users"),
        )
    )

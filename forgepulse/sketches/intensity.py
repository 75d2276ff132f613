"""Approximate user activity metrics: heavy hitters and daily activity quantiles."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.operators.accounts import with_event_keys

# A frequent-items sketch tracking n items has an error bound of 3.5 / n of the total row count.
_FREQUENT_ITEMS_ERROR = 3.5
_SKETCHES_PER_MERGE = 256


def find_heavy_hitters(events: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find all users with at least ``min_share`` of the events that have a user id.

    False positives are possible, but users below half of ``min_share`` are never returned.

    Runs in a single pass, using a frequent-items sketch per task instead of per-user counts. The
    sketch is sized for an error of 1/4 of ``min_share``, and the cutoff is 3/4 of ``min_share``.
    Sketches are merged in two stages so that no single task has to read them all.
    """
    max_items_tracked = math.ceil(_FREQUENT_ITEMS_ERROR / (min_share / 4))
    top_k = math.ceil(2 / min_share)
    merge_group = F.floor(F.spark_partition_id() / _SKETCHES_PER_MERGE)
    merged_sketch = (
        with_event_keys(events, "user_id")
        .select("user_id", merge_group.alias("merge_group"))
        .groupBy("merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(user_id, {max_items_tracked}) AS sketch"),
            F.count("*").alias("events"),
        )
        # Group by a constant so empty input yields no rows; combining zero sketches would fail.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
            F.sum("events").alias("total_events"),
        )
    )
    estimates = F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})"))
    return merged_sketch.select(
        estimates.alias("user_id", "events"), "total_events"
    ).filter(F.col("events") >= F.col("total_events") * (min_share * 3 / 4))


def daily_activity_quantiles(
    events: DataFrame, percentiles: Sequence[int] = (50, 90, 99), accuracy: int = 10_000
) -> DataFrame:
    """Estimate percentiles of daily per-user event counts for each event type.

    The relative rank error is at most ``1 / accuracy``.
    """
    user_events = with_event_keys(events, "user_id", "created_at")
    user_days = user_events.groupBy("event_type", "user_id", "day").count()
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles_by_type = user_days.groupBy("event_type").agg(
        F.count("*").alias("user_days"),
        F.percentile_approx("count", fractions, accuracy).alias("events"),
        F.lit(list(percentiles)).cast("array<long>").alias("percentile"),
    )
    return quantiles_by_type.select(
        "event_type", "user_days", F.inline(F.arrays_zip("percentile", "events"))
    ).select("event_type", "percentile", "user_days", "events")

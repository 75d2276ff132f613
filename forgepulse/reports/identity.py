"""Type 2 slowly changing dimension (SCD) of each user's login and avatar.

Most users' events are sorted in a single window partition. Hot users are also partitioned by day.
A daily summary row then determines whether the day's first identity is new and how many versions
precede it, so even an account that changes with every event is never sorted in a single task.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from forgepulse.operators.accounts import with_event_keys
from forgepulse.operators.ranking import sum_preceding
from forgepulse.operators.skew import HOT_KEY_ROWS, split_hot_keys

_USER_DAY_KEY = ["user_id", "day"]


def identity_history(events: DataFrame, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Return one row per ``version`` of a user's login and avatar, valid until the next version.

    Timestamp ties are broken by taking the greatest identity. Reverting to an earlier identity
    starts a new version. ``hot_rows`` only tunes skew handling and does not affect the result.
    """
    observations = with_event_keys(
        events, "user_id", "actor.login", "created_at"
    ).select(
        *_USER_DAY_KEY,
        F.col("created_at").alias("valid_from"),
        F.struct(F.col("actor.login").alias("username"), "actor.avatar_url").alias(
            "identity"
        ),
    )
    versions = split_hot_keys(
        observations,
        "user_id",
        lambda df: _find_identity_runs(df, ["user_id"]),
        _versions_by_day,
        hot_rows,
    )
    return versions.select("user_id", "version", "identity.*", "valid_from", "valid_to")


def _find_identity_runs(sightings: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Collapse consecutive equal identities into runs, with a 1-based ``version`` per partition."""
    time_window = Window.partitionBy(*partition_cols).orderBy("valid_from")
    tiebreak_window = time_window.orderBy("valid_from", F.desc("identity"))

    def drop_consecutive_duplicates(
        df: DataFrame, column: str, window: WindowSpec
    ) -> DataFrame:
        is_repeat = F.col(column).eqNullSafe(F.lag(column).over(window))
        return df.withColumn("is_repeat", is_repeat).filter("NOT is_repeat")

    deduped = drop_consecutive_duplicates(sightings, "valid_from", tiebreak_window)
    return drop_consecutive_duplicates(deduped, "identity", time_window).select(
        *partition_cols,
        F.row_number().over(time_window).cast("long").alias("version"),
        "identity",
        "valid_from",
        F.lead("valid_from").over(time_window).alias("valid_to"),
    )


def _versions_by_day(sightings: DataFrame) -> DataFrame:
    deduped = sightings.groupBy(*_USER_DAY_KEY, "valid_from").agg(
        F.max("identity").alias("identity")
    )
    runs = _find_identity_runs(deduped, _USER_DAY_KEY)
    run_number = F.col("version")
    carried_over = F.col("carried_over")
    return (
        runs.join(_link_runs_across_days(runs), _USER_DAY_KEY)
        .filter(run_number > carried_over)
        .select(
            "user_id",
            (F.col("versions_before") + run_number - carried_over).alias("version"),
            "identity",
            "valid_from",
            F.coalesce("valid_to", "next_change_after_day").alias("valid_to"),
        )
    )


def _link_runs_across_days(runs: DataFrame) -> DataFrame:
    """Compute the values needed to merge runs across day boundaries, per user and day.

    Returns whether the day's first run continues the previous identity (1 or 0), the number of
    earlier versions, and the timestamp of the first change on a later day.
    """
    daily_summary = runs.groupBy(*_USER_DAY_KEY).agg(
        F.count("*").alias("runs"),
        F.min_by("identity", "version").alias("first_identity"),
        F.max_by("identity", "version").alias("last_identity"),
        F.min("valid_from").alias("first_run_from"),
        F.min("valid_to").alias("second_run_from"),
    )
    user_window = Window.partitionBy("user_id").orderBy("day")
    later_days_window = user_window.orderBy(F.desc("day")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    is_unchanged = F.col("first_identity").eqNullSafe(
        F.lag("last_identity").over(user_window)
    )
    first_change_at = F.expr("if(carried_over = 1, second_run_from, first_run_from)")
    return (
        daily_summary.withColumn("carried_over", is_unchanged.cast("int"))
        .withColumn("versions", F.col("runs") - F.col("carried_over"))
        .select(
            *_USER_DAY_KEY,
            "carried_over",
            sum_preceding("versions", user_window).alias("versions_before"),
            F.min(first_change_at)
            .over(later_days_window)
            .alias("next_change_after_day"),
        )
    )

"""Skew handling for joins and windows where one account or repository may dominate the rows."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.session import get_shuffle_partitions

# A key with more rows than this is hot and is spread across multiple tasks.
HOT_KEY_ROWS = 20_000

# Cap on hot keys. Any key outside the largest 1,000 has under 0.1% of the rows.
_MAX_HOT_KEYS = 1_000

# Keys are counted in a sample with about this many rows for a key at the hot threshold.
_SAMPLED_ROWS_PER_HOT_KEY = 50

# With a few numeric columns, this many rows produce a hash table of under 100 MB.
BROADCAST_ROWS = 500_000

# Target number of rows for one task to group or sort in a stage with row fan-out.
ROWS_PER_TASK = 500_000

Transformation = Callable[[DataFrame], DataFrame]


def detect_hot_keys(
    rows: DataFrame, key: str, hot_rows: int = HOT_KEY_ROWS
) -> Column | None:
    """Return a predicate for integer keys with over ``hot_rows`` rows, or ``None`` if none is found.

    Detection is based on a sample, so it may select an execution path but must never affect results.
    """
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / hot_rows)
    sampled_counts = (
        rows.select(key).dropna().sample(fraction, seed=0).groupBy(key).count()
    )
    hot_key_counts = sampled_counts.filter(
        F.col("count") > hot_rows * fraction
    ).orderBy(F.desc("count"))
    values_sql = ", ".join(
        str(row[key]) for row in hot_key_counts.limit(_MAX_HOT_KEYS).collect()
    )
    return (
        F.expr(f"{key} IS NOT NULL AND {key} IN ({values_sql})") if values_sql else None
    )


def estimate_task_count(spark: SparkSession, rows: int) -> int:
    """Estimate the task count for a stage that produces ``rows`` narrow rows; at least one per core.

    Spark sizes tasks by input bytes, regardless of how many rows they produce.
    """
    return max(math.ceil(rows / ROWS_PER_TASK), spark.sparkContext.defaultParallelism)


def skew_aware_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    key: str | Sequence[str],
    how: str = "inner",
    hot: Column | None = None,
    tasks: int | None = None,
    hashed: bool = False,
) -> DataFrame:
    """Join ``lookup_df``, with few rows per key, to ``fact_df``, where any key may be hot.

    Adaptive query execution (AQE) broadcasts the lookup if it turns out small, and otherwise splits
    a skewed fact partition across tasks. However, it only splits a join that has its own shuffles:
    not one directly before or after an aggregation on the same key, as most lookups are. An extra
    join key, by default just the key's hash, keeps those shuffles separate.

    AQE skew handling only triggers at hundreds of megabytes of input. For a join that runs many
    times or fans out, pass the ``detect_hot_keys`` predicate for distinct fact rows as ``hot``.
    Those keys are salted: their fact rows are spread over all partitions, and only their lookup
    rows are replicated to each.

    With ``tasks``, the join runs in at least that many tasks and neither side is broadcast,
    regardless of Spark's size estimate. No partition is split then, so only ``hot`` keys are spread.

    If no key is hot and ``tasks`` also bounds the lookup's partition size, pass ``hashed`` for a
    shuffle hash join. Nothing is salted or sorted, and a side that is already partitioned by the
    key into ``tasks`` partitions is not shuffled again.
    """
    join_keys = [key] if isinstance(key, str) else list(key)
    for name in join_keys:
        if fact_df.schema[name].dataType != lookup_df.schema[name].dataType:
            raise TypeError(
                f"{name} has two types, so equal values would not hash alike"
            )

    if hashed:
        if not tasks or hot is not None:
            raise ValueError(
                "a hashed lookup needs a number of tasks and cannot spread hot keys"
            )
        partitioned_lookup = lookup_df.repartition(tasks, *join_keys).hint(
            "shuffle_hash"
        )
        return fact_df.repartition(tasks, *join_keys).join(
            partitioned_lookup, join_keys, how
        )

    fact_salt = lookup_salt = key_hash = F.hash(*join_keys)
    if hot is not None:
        salt_count = max(get_shuffle_partitions(fact_df.sparkSession), tasks or 0)
        all_salts = F.sequence(F.lit(0), F.lit(salt_count - 1))
        # The hash is only needed for AQE splitting; a constant compresses better in the shuffle.
        default_salt = F.lit(0) if tasks else key_hash
        fact_salt = F.when(
            hot, F.pmod(F.hash(*fact_df.columns), F.lit(salt_count))
        ).otherwise(default_salt)
        lookup_salt = F.explode(F.when(hot, all_salts).otherwise(F.array(default_salt)))
    salted_keys = [*join_keys, "_salt"]
    salted_df = fact_df.withColumn("_salt", fact_salt)
    if tasks:
        salted_df = salted_df.repartition(tasks, *salted_keys).hint("merge")
    return salted_df.join(
        lookup_df.withColumn("_salt", lookup_salt), salted_keys, how
    ).drop("_salt")


def broadcast_if_small(table: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint if ``table`` has at most ``max_rows`` rows.

    Intended for materialized tables with a few fixed-width columns. Broadcasting avoids shuffling
    the other side of the join. A larger table uses the default join strategy.
    """
    return F.broadcast(table) if table.count() <= max_rows else table


def split_hot_keys(
    rows: DataFrame,
    key: str,
    default_transform: Transformation,
    hot_key_transform: Transformation,
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Apply ``hot_key_transform`` to rows with hot integer keys, ``default_transform`` to the rest.

    Both must compute the same result: ``default_transform`` cheaply, with each key in one task, and
    ``hot_key_transform`` with more shuffles but never all of a key's rows in one partition.
    """
    is_hot = detect_hot_keys(rows, key, hot_rows)
    if is_hot is None:
        return default_transform(rows)
    return default_transform(rows.filter(~is_hot)).unionByName(
        hot_key_transform(rows.filter(is_hot))
    )

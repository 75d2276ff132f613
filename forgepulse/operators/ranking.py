"""Distributed ranking, row numbering and medians that never need a whole group in one task."""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from forgepulse.operators.skew import skew_aware_join
from forgepulse.schemas import INTEGER, record
from forgepulse.scratch import materialize
from forgepulse.session import create_local_df

# ``monotonically_increasing_id`` holds a row's number within its partition in this many low bits.
_ROW_BITS = 33


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based ``position``.

    Spark applies this limit in every task before the shuffle, so large groups stay cheap.
    """
    position = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return (
        df.withColumn("position", position)
        .filter(F.col("position") <= n)
        .withColumn("position", F.col("position").cast("long"))
    )


def with_global_position(
    df: DataFrame,
    order_by: Sequence[Column | str],
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Add a 1-based global row number as ``position``.

    An unpartitioned window would sort everything in one task. Instead, each range partition of a
    distributed sort numbers its own rows and is offset by the sizes of the preceding partitions.
    The result reads the sorted rows from wherever ``materialize_fn`` stores them.
    """
    sorted_df = materialize_fn(
        df.orderBy(*order_by).withColumns(
            {
                "_range": F.spark_partition_id(),
                "_row": F.monotonically_increasing_id().bitwiseAND(
                    (1 << _ROW_BITS) - 1
                ),
            }
        )
    )
    # One row per sort partition, so both the collect and the broadcast are bounded.
    partition_sizes = dict(sorted(sorted_df.groupBy("_range").count().collect()))
    partition_offsets = create_local_df(
        df.sparkSession,
        zip(partition_sizes, accumulate(partition_sizes.values(), initial=1)),
        record(_range=INTEGER, _start=INTEGER),
    )
    return sorted_df.join(F.broadcast(partition_offsets), "_range").select(
        (F.col("_start") + F.col("_row")).alias("position"), *df.columns
    )


def exact_median(
    df: DataFrame, group_by: Sequence[str], value_column: str, bin_width: float
) -> DataFrame:
    """Compute each group's ``median``, ignoring nulls and averaging the middle two for even counts.

    Spark's ``median`` keeps all values of a group in one task. Instead, a histogram with bins of
    ``bin_width`` locates the one or two bins with the middle values, and only those are sorted.
    """
    value_counts = (
        df.filter(F.col(value_column).isNotNull())
        .groupBy(*group_by, value_column)
        .agg(F.count("*").alias("copies"))
        .withColumn("bin", F.floor(F.col(value_column) / bin_width))
    )
    group_window = Window.partitionBy(*group_by)
    group_size = F.sum("bin_size").over(group_window)
    median_bins = (
        value_counts.groupBy(*group_by, "bin")
        .agg(F.sum("copies").alias("bin_size"))
        .withColumns(
            {
                "before_bin": sum_preceding("bin_size", group_window.orderBy("bin")),
                "low": F.floor((group_size + 1) / 2),
                "high": F.ceil((group_size + 1) / 2),
            }
        )
        .filter(_contains_median(F.col("before_bin"), F.col("bin_size")))
    )
    bin_window = Window.partitionBy(*group_by, "bin").orderBy(value_column)
    return (
        skew_aware_join(value_counts, median_bins, [*group_by, "bin"])
        .withColumn("before", F.col("before_bin") + sum_preceding("copies", bin_window))
        .filter(_contains_median(F.col("before"), F.col("copies")))
        .groupBy(*group_by)
        .agg(F.avg(value_column).alias("median"))
    )


def sum_preceding(column: str, window: WindowSpec) -> Column:
    """Sum a column over the preceding rows of an ordered window; 0 for the first row."""
    return F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, 0)) - F.col(
        column
    )


def _contains_median(preceding_count: Column, row_count: Column) -> Column:
    return (preceding_count < F.col("high")) & (
        preceding_count + row_count >= F.col("low")
    )

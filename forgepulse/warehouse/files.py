"""Repartition and sort rows so that partitioned writes produce sorted, well-sized files."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.operators.ranking import sum_preceding
from forgepulse.operators.skew import skew_aware_join
from forgepulse.warehouse.conformance import ValidatedRows

ROWS_PER_FILE = 2_000_000

# Writes too small to fill one file per core are still parallelized, down to this many rows per task.
_MIN_ROWS_PER_TASK = 50_000


def cluster_rows(
    validated: ValidatedRows, partition_by: Sequence[str], cluster_by: Sequence[str]
) -> DataFrame:
    """Repartition rows into sorted runs of about one output file each.

    If every table partition fits in one task, rows are hash-partitioned by the partition columns.
    Otherwise Spark samples and range-partitions them: a large day spans many tasks, and each file
    covers its own range of the cluster columns, which enables file skipping. The input partition
    ID is the last range key, so that even large groups of identical rows can be split.
    """
    sort_cols = [*partition_by, *cluster_by]
    cores = validated.rows.sparkSession.sparkContext.defaultParallelism
    rows_per_task = min(
        max(math.ceil(validated.count / cores), _MIN_ROWS_PER_TASK), ROWS_PER_FILE
    )
    num_tasks = max(
        math.ceil(validated.count / rows_per_task),
        min(len(validated.partition_sizes), cores),
    )
    if max(validated.partition_sizes.values()) <= rows_per_task:
        return validated.rows.repartition(
            num_tasks, *partition_by
        ).sortWithinPartitions(*sort_cols)
    return (
        validated.rows.withColumn("_input", F.spark_partition_id())
        .repartitionByRange(num_tasks, *sort_cols, "_input")
        .drop("_input")
        .sortWithinPartitions(*sort_cols)
    )


def pack_rows_into_files(
    validated: ValidatedRows,
    partition_by: Sequence[str],
    cluster_by: Sequence[str],
    rows_per_file: int,
) -> DataFrame:
    """Repartition a Parquet scan into sorted runs of exactly ``rows_per_file`` rows.

    The last run in each table partition may be smaller. Writing with ``maxRecordsPerFile`` set to
    the same value then produces the fewest files possible.
    """
    num_files = sum(
        math.ceil(size / rows_per_file) for size in validated.partition_sizes.values()
    )
    df = validated.rows.withColumn("_file", F.lit(0))
    if num_files > len(validated.partition_sizes):
        df = _with_partition_row_number(validated.rows, partition_by)
        df = df.withColumn("_file", F.expr(f"_number DIV {rows_per_file}"))
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(num_files, max(cores, 2 * validated.count // rows_per_file))
    return (
        df.repartition(num_tasks, *partition_by, "_file")
        .sortWithinPartitions(*partition_by, "_file", *cluster_by)
        .select(validated.rows.columns)
    )


def _with_partition_row_number(
    scan_df: DataFrame, partition_by: Sequence[str]
) -> DataFrame:
    """Add ``_number``, a zero-based row number within each table partition.

    Each partition's rows must be contiguous within every input file.
    """
    chunk_key = F.struct("_metadata.file_name", *partition_by).alias("_piece")
    indexed_df = scan_df.select(
        "*", chunk_key, F.col("_metadata.row_index").alias("_row")
    )
    chunk_window = Window.partitionBy(
        *[f"_piece.{name}" for name in partition_by]
    ).orderBy("_piece")
    offsets = (
        indexed_df.groupBy("_piece")
        .agg(F.count("*").alias("size"), F.min("_row").alias("first"))
        .select(
            "_piece",
            (sum_preceding("size", chunk_window) - F.col("first")).alias("_shift"),
        )
    )
    return skew_aware_join(indexed_df, offsets, "_piece").withColumn(
        "_number", F.col("_row") + F.col("_shift")
    )

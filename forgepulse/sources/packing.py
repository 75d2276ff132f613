"""Write archives with the exact file names that their consumers expect.

Spark's writers generate their own file names, so tasks write these files directly. Gzip members
can be concatenated, which lets every task compress its own lines. Only compressed bytes are
shuffled, and the task writing a file streams them to storage regardless of the file's size.
"""

from collections.abc import Callable
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.filesystem import Folder
from forgepulse.functions.archive_names import daily_object_name
from forgepulse.sources import gzip_tasks
from forgepulse.sources.archives import filter_hourly_files, list_hourly_files

# Pickle the task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(gzip_tasks)


def write_hourly_files(
    lines: DataFrame, folder: str, subfolder: Column | None = None
) -> int:
    """Write (``file_name``, ``line``) rows as hourly gzip files and return the file count.

    Rows without an hourly file name are skipped. ``subfolder`` sets each file's subdirectory.
    """
    relative_path = F.concat_ws("/", F.lit(subfolder), "file_name")
    members = (
        filter_hourly_files(lines)
        .select(relative_path.alias("name"), F.col("line").cast("binary"))
        .sortWithinPartitions("name")
        .mapInArrow(gzip_tasks.compress_lines, "name string, member binary")
    )
    sorted_members = members.repartition("name").sortWithinPartitions("name")
    return _write_files(sorted_members, gzip_tasks.write_members, folder)


def write_daily_objects(spark: SparkSession, hourly_folder: str, root: str) -> int:
    """Concatenate hourly files into ``YYYY/YYYY-MM/YYYY-MM-DD.json.gz`` without decompressing.

    Each hourly file must end in a newline, or its last line merges with the next file's first.
    Gzip is not splittable, so a daily object is read by one task. It is meant for data exchange;
    loads are faster from the hourly files or the raw area. Returns the number of objects written.
    """
    sources = (
        list_hourly_files(spark, hourly_folder)
        .withColumn("name", daily_object_name(F.col("archive_date")))
        # Set the partition count explicitly: the rows are tiny, but each triggers a file copy.
        .repartition(spark.sparkContext.defaultParallelism, "name")
        .sortWithinPartitions("name", "archive_hour")
        .select("name", "uri")
    )
    return _write_files(sources, gzip_tasks.concatenate_files, root)


def _write_files(df: DataFrame, write_fn: Callable, root: str) -> int:
    folder = Folder(df.sparkSession, root)
    folder.create()
    return df.mapInArrow(partial(write_fn, folder.uri), "name string").count()

"""Read gzipped archive files as lines tagged with their archive date.

The archive date always comes from the file name, since a file can contain events from other days.
All members of a concatenated gzip file are read, and a truncated file fails the read.
"""

import re
from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.filesystem import Folder
from forgepulse.functions.archive_names import (
    parse_archive_date,
    hourly_file_date,
    parse_archive_hour,
)
from forgepulse.functions.filters import date_in

# Split on line feeds only, and fail on corrupt files regardless of the session config.
TEXT_OPTIONS = {"lineSep": "\n", "ignoreCorruptFiles": "false"}
_RECURSIVE_ARCHIVE_OPTIONS = {
    "recursiveFileLookup": "true",
    "pathGlobFilter": "*.json.gz",
}

# A gzip file below this size parses in about a second, so repartitioning would not help.
MIN_BYTES_TO_SPREAD = 4 << 20


def filter_hourly_files(rows: DataFrame) -> DataFrame:
    """Keep rows whose ``file_name`` is an hourly file name, and add the archive date and hour."""
    dated_rows = rows.withColumns(
        {
            "archive_date": hourly_file_date(F.col("file_name")),
            "archive_hour": parse_archive_hour(F.col("file_name")),
        }
    )
    return dated_rows.filter(F.col("archive_date").isNotNull())


def list_hourly_files(spark: SparkSession, folder: str) -> DataFrame:
    """List hourly files without opening them: ``file_name``, ``uri``, archive date and hour."""
    files = (
        spark.read.format("binaryFile")
        .options(**_RECURSIVE_ARCHIVE_OPTIONS)
        .load(folder)
    )
    return filter_hourly_files(
        files.select("_metadata.file_name", F.col("_metadata.file_path").alias("uri"))
    )


def read_hourly_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read all hourly files under a folder in one scan, as lines with archive date and hour.

    Filters on those two columns are pushed down to the listing, so pruned files are never opened.
    """
    text = spark.read.options(**TEXT_OPTIONS, **_RECURSIVE_ARCHIVE_OPTIONS).text(folder)
    return filter_hourly_files(_rebalance_lines(text, folder))


def stream_hourly_files(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream hourly files as they arrive, with the same schema as ``read_hourly_files``."""
    # Raise maxFileAge so that files downloaded long ago and moved in late are not skipped.
    reader = spark.readStream.options(
        **TEXT_OPTIONS, **_RECURSIVE_ARCHIVE_OPTIONS, maxFileAge="36500d"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Repartition because a micro-batch usually has far fewer files than there are cores.
    return filter_hourly_files(
        _repartition_large_files(reader.text(folder), MIN_BYTES_TO_SPREAD)
    )


def read_archives(
    spark: SparkSession, path: str, dates: Collection[date] | None = None
) -> DataFrame:
    """Read hourly or daily archives from a file, glob or folder, optionally filtered by date.

    Each line has ``archive_date`` and, for hourly files, ``archive_hour``. In a folder, files that
    do not match an archive name pattern are ignored. A file or glob is read regardless of its
    name; the archive date is null if the name has no date. Raises ``ValueError`` if a selected
    date has both hourly files and a daily file, since its events would be read twice.
    """
    is_folder = Folder(spark, path).is_directory()
    reader = spark.read.options(
        **TEXT_OPTIONS, **(_RECURSIVE_ARCHIVE_OPTIONS if is_folder else {})
    )
    text = reader.text(path)
    duplicate_dates = _find_dates_with_hourly_and_daily_files(text.inputFiles())
    lines = _with_archive_date_and_hour(_rebalance_lines(text, path))
    if dates is not None:
        duplicate_dates &= set(map(str, dates))
        lines = lines.filter(date_in("archive_date", dates))
    if duplicate_dates:
        raise ValueError(
            f"{path} has both hourly files and a daily one of {sorted(duplicate_dates)}"
        )
    return lines.filter(F.col("archive_date").isNotNull()) if is_folder else lines


def read_archive_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read an explicit list of files, with the same schema as ``read_archives``."""
    return _with_archive_date_and_hour(
        _rebalance_lines(spark.read.options(**TEXT_OPTIONS).text(list(paths)), *paths)
    )


def read_all_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read every file under a folder as (``file_name``, ``line``) rows, regardless of its name."""
    reader = spark.read.options(**TEXT_OPTIONS, recursiveFileLookup="true")
    return _rebalance_lines(reader.text(folder), folder)


def _with_archive_date_and_hour(lines: DataFrame) -> DataFrame:
    name = F.col("file_name")
    hour = F.when(hourly_file_date(name).isNotNull(), parse_archive_hour(name))
    return lines.withColumns(
        {"archive_date": parse_archive_date(name), "archive_hour": hour}
    )


def _find_dates_with_hourly_and_daily_files(paths: Sequence[str]) -> set[str]:
    matches = filter(
        None, map(re.compile(r"/([\d-]{10})(-\d\d?)?\.json\.gz$").search, paths)
    )
    date_grains = {(match[1], bool(match[2])) for match in matches}
    return {
        day
        for day, is_hourly in date_grains
        if is_hourly and (day, False) in date_grains
    }


def _rebalance_lines(text: DataFrame, *paths: str) -> DataFrame:
    """Return (``file_name``, ``line``) rows, repartitioning files large enough to cause skew."""
    spark = text.sparkSession
    total_bytes = sum(Folder(spark, path).size() for path in paths)
    max_bytes = max(
        MIN_BYTES_TO_SPREAD, 2 * total_bytes // spark.sparkContext.defaultParallelism
    )
    return (
        _repartition_large_files(text, max_bytes)
        if total_bytes > max_bytes
        else _select_file_name_and_line(text)
    )


def _repartition_large_files(text: DataFrame, max_bytes: int) -> DataFrame:
    """Return (``file_name``, ``line``) rows, repartitioning only large files across all cores.

    A single task must decompress each file, but parsing costs several times as much and can run
    in parallel.
    """
    is_large = F.col("_metadata.file_size") > max_bytes
    parallelism = text.sparkSession.sparkContext.defaultParallelism
    repartitioned = _select_file_name_and_line(text.filter(is_large)).repartition(
        parallelism
    )
    return _select_file_name_and_line(text.filter(~is_large)).union(repartitioned)


def _select_file_name_and_line(text: DataFrame) -> DataFrame:
    return text.select("_metadata.file_name", F.col("value").alias("line"))

"""Export events to plain directories. Exports never overwrite existing data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_FILE_COUNT = 24


def repartition_events(
    events: DataFrame, num_partitions: int = DEFAULT_FILE_COUNT
) -> DataFrame:
    """Repartition round-robin rather than by key, so a high-volume account cannot cause skew."""
    return events.repartition(num_partitions)


def write_even_files(
    events: DataFrame, folder: str, files: int = DEFAULT_FILE_COUNT
) -> DataFrame:
    """Write events unchanged to ``files`` evenly sized Parquet files and return a scan of them."""
    repartition_events(events, files).write.option("maxRecordsPerFile", 0).parquet(
        folder
    )
    return events.sparkSession.read.schema(events.schema).parquet(folder)


def rows_per_file(scan_df: DataFrame, files: int) -> DataFrame:
    """Count ``events`` per ``file_no`` in an export, with 0 for files that received no rows."""
    file_no = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast("long")
    counts = scan_df.groupBy(file_no.alias("file_no")).agg(F.count("*").alias("events"))
    return (
        scan_df.sparkSession.range(files)
        .toDF("file_no")
        .join(counts, "file_no", "left")
        .fillna(0)
    )

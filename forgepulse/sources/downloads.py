"""Convert downloads stored as tables of lines into the input formats that loads expect."""

from pyspark.sql import DataFrame, SparkSession

from forgepulse.scratch import new_scratch_path
from forgepulse.sources.archives import filter_hourly_files
from forgepulse.sources.datasets import ARCHIVE_LINES, Dataset
from forgepulse.sources.packing import write_hourly_files


def read_hourly_lines(
    spark: SparkSession, data_dir: str, dataset: Dataset = ARCHIVE_LINES
) -> DataFrame:
    """Read the lines of a dataset's hourly files, with archive date and hour."""
    return filter_hourly_files(dataset.read_for_parsing(spark, data_dir))


def restore_hourly_files(spark: SparkSession, data_dir: str) -> str:
    """Rebuild hourly gzip files from the downloaded lines and return the output folder."""
    folder = new_scratch_path(spark, "hourly")
    write_hourly_files(ARCHIVE_LINES.read_for_parsing(spark, data_dir), folder)
    return folder

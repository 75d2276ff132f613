"""Parquet datasets read by the predefined queries, each at ``<data_dir>/<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from forgepulse import schemas
from forgepulse.filesystem import Folder
from forgepulse.schemas import (
    DATE,
    BOOLEAN,
    TIMESTAMP,
    INTEGER,
    TEXT,
    extend_schema,
    record,
)

_ROW_GROUP_BYTES = 128 << 20


@dataclass(frozen=True)
class Dataset:
    """A named Parquet file or folder. The explicit schema avoids a schema inference job."""

    name: str
    schema: StructType

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def read_for_parsing(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the dataset with enough partitions for expensive per-row processing.

        Parquet only splits at row group boundaries. A few small files would leave most cores idle,
        so they are repartitioned first; larger datasets are not shuffled.
        """
        df = self.read(spark, data_dir)
        parallelism = spark.sparkContext.defaultParallelism
        row_groups = Folder(spark, self.path(data_dir)).size() // _ROW_GROUP_BYTES
        needs_repartition = (
            row_groups < parallelism / 2 and len(df.inputFiles()) < parallelism / 2
        )
        return df.repartition(parallelism) if needs_repartition else df


# Typed events, one row per delivery, with the date and hour of the source file.
TIMELINE_EVENTS = Dataset(
    "timeline_events",
    extend_schema(schemas.EVENT, archive_date=DATE, archive_hour=INTEGER),
)

# Downloaded files, one row per line, and a second download of some dates.
ARCHIVE_LINES = Dataset("archive_lines", record(file_name=TEXT, line=TEXT))
REFETCHED_LINES = Dataset("refetched_lines", ARCHIVE_LINES.schema)

# Exports of the two warehouse tables.
STORED_ACTIVITY = Dataset("stored_activity", schemas.GENERAL_ACTIVITY)
STORED_USER_COUNTS = Dataset("stored_user_counts", schemas.ACTIVE_USERS)

# An activity export in which each row is tagged with the load that appended it.
STAMPED_ACTIVITY = Dataset(
    "stamped_activity",
    extend_schema(schemas.GENERAL_ACTIVITY, archive_date=DATE, attempt=INTEGER),
)

# The scheduler's log, one row per attempt to load an archive date.
LOAD_RUNS = Dataset(
    "load_runs",
    record(
        attempt_id=INTEGER,
        logical_date=DATE,
        attempt=INTEGER,
        outcome=TEXT,
        started_at=TIMESTAMP,
        ended_at=TIMESTAMP,
    ),
)

# Manual labels indicating whether an account is automated, one row per label.
ACCOUNT_LABELS = Dataset(
    "account_labels", record(login=TEXT, is_automated=BOOLEAN, labelled_at=TIMESTAMP)
)

ALL_DATASETS = (
    TIMELINE_EVENTS,
    ARCHIVE_LINES,
    REFETCHED_LINES,
    STORED_ACTIVITY,
    STORED_USER_COUNTS,
    STAMPED_ACTIVITY,
    LOAD_RUNS,
    ACCOUNT_LABELS,
)

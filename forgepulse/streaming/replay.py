"""Replay historical data through a streaming job in its original arrival order.

The data is split into batches. The job processes one batch and stops, so each runs as a separate
micro-batch and every batch after the first resumes from the checkpoint.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.filesystem import Folder
from forgepulse.functions.utc import epoch_hour_at
from forgepulse.scratch import ScratchFolder, new_scratch_path
from forgepulse.session import get_shuffle_partitions
from forgepulse.sources.archives import stream_hourly_files
from forgepulse.sources.packing import write_hourly_files
from forgepulse.streaming.runner import Job, run_available_now

REPLAY_BATCHES = 3

# Each state partition writes files in every batch, and each task sends the driver a metric for every
# partition, up to 1 KB per (task, partition) pair. So scale the number of pairs with the input size.
_INPUT_BYTES_PER_PARTITION_PAIR = 1 << 20
_MIN_STATE_PARTITIONS = 4

JobFactory = Callable[[DataFrame], Job]


def replay_events(
    events: DataFrame, job_factory: JobFactory, num_batches: int = REPLAY_BATCHES
) -> None:
    """Replay events as a Parquet file stream. Requires ``archive_date`` and ``archive_hour``."""
    spark = events.sparkSession
    folder = _create_replay_folder(spark)
    batched_df = events.withColumn(
        "instalment", _replay_batch_number(events, num_batches)
    )
    batched_df.write.partitionBy("instalment").parquet(f"{folder.path}/pending")
    reader = spark.readStream.schema(events.schema).option(
        "recursiveFileLookup", "true"
    )
    _run_replay(spark, folder, job_factory(reader.parquet(f"{folder.path}/arrived")))


def replay_hourly_files(
    lines: DataFrame, job_factory: JobFactory, num_batches: int = REPLAY_BATCHES
) -> None:
    """Replay raw archive lines as a stream of hourly gzip files, their original format."""
    spark = lines.sparkSession
    folder = _create_replay_folder(spark)
    subfolder = F.format_string(
        "instalment=%d", _replay_batch_number(lines, num_batches)
    )
    write_hourly_files(lines, f"{folder.path}/pending", subfolder)
    _run_replay(
        spark, folder, job_factory(stream_hourly_files(spark, f"{folder.path}/arrived"))
    )


def _create_replay_folder(spark: SparkSession) -> ScratchFolder:
    folder = ScratchFolder(spark, "replay")
    Folder(spark, f"{folder.path}/arrived").create()
    return folder


def _replay_batch_number(df: DataFrame, num_batches: int) -> Column:
    """Return each row's batch number, splitting the archive time range into equal intervals."""
    hour = epoch_hour_at("archive_date", F.col("archive_hour"))
    min_hour, max_hour = df.agg(F.min(hour), F.max(hour)).first()
    if min_hour is None:
        return F.lit(0)
    return F.floor((hour - min_hour) * num_batches / (max_hour - min_hour + 1))


def _run_replay(spark: SparkSession, folder: ScratchFolder, job: Job) -> None:
    estimated_partitions = math.ceil(
        math.sqrt(folder.size() / _INPUT_BYTES_PER_PARTITION_PAIR)
    )
    state_partitions = min(
        max(estimated_partitions, _MIN_STATE_PARTITIONS), get_shuffle_partitions(spark)
    )
    checkpoint_dir = new_scratch_path(spark, "progress")
    batch_dirs = folder.names("pending/instalment=*")
    for batch_dir in sorted(
        batch_dirs, key=lambda name: int(name.removeprefix("instalment="))
    ):
        folder.move(f"pending/{batch_dir}", f"arrived/{batch_dir}")
        run_available_now(spark, job, checkpoint_dir, state_partitions)
    folder.discard()

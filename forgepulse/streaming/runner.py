"""Run streaming jobs. A job is a set of named stream writers, each with its own checkpoint."""

from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from forgepulse.session import session_settings

Job = Mapping[str, DataStreamWriter]

# State is never evicted, so store it on disk instead of the heap. Session settings take precedence.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Otherwise each state store preallocates megabytes of disk on every start, regardless of size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def start(
    spark: SparkSession,
    job: Job,
    checkpoint_dir: str,
    *,
    every: str | None = None,
    state_partitions: int | None = None,
) -> list[StreamingQuery]:
    """Start a job, or resume it from the checkpoints under ``checkpoint_dir``.

    If ``every`` sets a trigger interval, such as ``"5 minutes"``, the job runs until stopped;
    otherwise it processes the available data and terminates. ``state_partitions`` is fixed on the
    first run and defaults to ``spark.sql.shuffle.partitions``.
    """
    settings = {
        key: value
        for key, value in _STATE_STORE_DEFAULTS.items()
        if spark.conf.get(key, None) is None
    }
    if state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    trigger = {"processingTime": every} if every else {"availableNow": True}
    with session_settings(spark, settings):
        return [
            writer.trigger(**trigger).start(
                checkpointLocation=f"{checkpoint_dir}/{name}"
            )
            for name, writer in job.items()
        ]


def await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()


def run_available_now(
    spark: SparkSession,
    job: Job,
    checkpoint_dir: str,
    state_partitions: int | None = None,
) -> None:
    """Process all data that has arrived since the last checkpoint, then stop."""
    await_queries(start(spark, job, checkpoint_dir, state_partitions=state_partitions))

"""Storage for intermediate results that is resilient to executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from forgepulse.filesystem import Folder
from forgepulse.session import session_settings

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory for intermediate data that all executors can access.

    It must be configured on a cluster. Only local mode falls back to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="forgepulse-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


class ScratchFolder(Folder):
    """A uniquely named folder owned by this run. No other folder type supports ``discard``."""

    def __init__(self, spark: SparkSession, prefix: str, parent: str | None = None):
        self.name = f"{prefix}_{uuid4().hex}"
        super().__init__(spark, f"{parent or get_shared_folder(spark)}/{self.name}")

    def discard(self) -> None:
        self._fs.delete(self._root, True)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in the shared directory."""
    return ScratchFolder(spark, prefix).path


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write a DataFrame to shared storage as Parquet and read it back to truncate its lineage.

    This also gives the optimizer accurate size statistics. ``checkpoint()`` would propagate the
    old size estimate, which grows across iterative joins until query planning stalls.
    """
    spark = rows.sparkSession
    path = path or new_scratch_path(spark, "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


class Snapshot:
    """The materialized state of one iteration, with metrics observed during the write."""

    def __init__(self, rows: DataFrame, **aggregates: Column):
        self._folder = ScratchFolder(rows.sparkSession, "snapshot")
        self._aggregates = aggregates
        observation = Observation()
        if aggregates:
            metric_exprs = [
                aggregate.alias(name) for name, aggregate in aggregates.items()
            ]
            rows = rows.observe(observation, *metric_exprs)
        self.rows = materialize(rows, self._folder.path)
        self.measures = observation.get if aggregates else {}

    def followed_by(self, rows: DataFrame) -> "Snapshot":
        """Materialize the next snapshot with the same aggregates, then delete this one."""
        next_snapshot = Snapshot(rows, **self._aggregates)
        self.discard()
        return next_snapshot

    def discard(self) -> None:
        self._folder.discard()


class Workspace:
    """Context manager that tracks a job's intermediate tables and deletes any remaining on exit.

    The job's result must not depend on them after exit, so ``materialize`` it inside the block.
    """

    def __init__(self):
        self._folders: dict[DataFrame, ScratchFolder] = {}

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *exc_info) -> None:
        self.release(*self._folders)

    def store(self, rows: DataFrame) -> DataFrame:
        folder = ScratchFolder(rows.sparkSession, "step")
        table = materialize(rows, folder.path)
        self._folders[table] = folder
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete intermediate tables that are no longer needed."""
        for table in tables:
            self._folders.pop(table).discard()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within the context. Lineage is kept, so lost blocks are recomputed."""
    # Enable AQE coalescing, or a small aggregate is cached with its initial shuffle partition count.
    coalesce_settings = {
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
    }
    with session_settings(rows.sparkSession, coalesce_settings):
        rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield rows
    finally:
        rows.unpersist()

"""Streaming sinks that write each micro-batch exactly once, even when it is replayed."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from forgepulse.filesystem import Folder
from forgepulse.scratch import Snapshot
from forgepulse.session import create_local_df
from forgepulse.warehouse.journal import Journal
from forgepulse.warehouse.tables import Table

# Set by Spark while it runs a batch. The query ID is stable across restarts from the same checkpoint.
_STREAM_ID_PROPERTY = "sql.streaming.queryId"


def append_to_folder(stream: DataFrame, folder: str) -> DataStreamWriter:
    """Append to a Parquet file sink. Spark's metadata log hides uncommitted batches from readers."""
    return stream.writeStream.format("parquet").option("path", folder)


def read_file_sink(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read a file sink's output, or return an empty DataFrame before the first batch."""
    if not Folder(spark, folder).exists():
        return create_local_df(spark, [], schema)
    return spark.read.schema(schema).parquet(folder)


def make_idempotent_merge(
    table: Table,
    merge: Callable[..., None],
    summarise: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> Callable[[DataFrame, int], None]:
    """Build a ``foreachBatch`` function that calls ``merge(journal, summarise(batch_df), **progress)``.

    The table's journal commits the query ID and batch ID together with the rows, so a replay of
    an already committed batch is skipped.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        journal = Journal(table)
        stream_id = table.spark.sparkContext.getLocalProperty(_STREAM_ID_PROPERTY)
        if journal.progress.get("stream_id", stream_id) != stream_id:
            raise RuntimeError(f"{table.name} was fed from another checkpoint")
        # Stateful operators commit their state each time a batch is evaluated, and only then.
        # Materialize the batch exactly once, even if it is a replay.
        snapshot = Snapshot(summarise(batch_df))
        if batch_id > journal.progress.get("batch_id", -1):
            merge(journal, snapshot.rows, stream_id=stream_id, batch_id=batch_id)
        snapshot.discard()

    return process_batch


def upsert_into(
    updates: DataFrame, table: Table, key_cols: Sequence[str]
) -> DataStreamWriter:
    """Upsert a streaming aggregate into a table, rewriting only the affected partitions."""
    join_condition = [
        F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}")) for name in key_cols
    ]

    def upsert(journal: Journal, batch_df: DataFrame, **progress: object) -> None:
        def apply_updates(existing_df: DataFrame) -> DataFrame:
            return (
                existing_df.alias("old")
                .join(batch_df.alias("new"), join_condition, "left_anti")
                .unionByName(batch_df)
            )

        journal.rewrite(journal.partitions_of(batch_df), apply_updates, **progress)

    return updates.writeStream.outputMode("update").foreachBatch(
        make_idempotent_merge(table, upsert)
    )

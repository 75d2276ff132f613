"""Streaming deduplication."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from forgepulse.operators.accounts import with_event_keys
from forgepulse.schemas import TIMESTAMP, INTEGER, TEXT, record
from forgepulse.streaming.runner import Job
from forgepulse.streaming.sinks import append_to_folder

UNIQUE_EVENTS = record(
    event_id=TEXT,
    created_at=TIMESTAMP,
    event_type=TEXT,
    user_id=INTEGER,
    repo_id=INTEGER,
)


def deduplicate_stream(stream: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Keep the first row seen for each key.

    On a stream, ``dropDuplicates`` sends all rows for a key to one task, with no partial
    aggregation before the shuffle. Each Arrow batch is therefore deduplicated locally first.
    """
    key_cols = list(key_cols)

    def deduplicate_batches(batches):
        for batch in batches:
            indexed = pa.table(batch.select(key_cols)).append_column(
                "_row", [np.arange(len(batch))]
            )
            first_rows = indexed.group_by(key_cols, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_rows["_row_min"].combine_chunks())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        key_cols
    )


def unique_events(events: DataFrame, folder: str) -> Job:
    """Append events to a folder, deduplicated by ID regardless of how late duplicates arrive."""
    keyed_events = with_event_keys(events, "id").withColumnRenamed("id", "event_id")
    deduplicated = deduplicate_stream(
        keyed_events.select(*UNIQUE_EVENTS.names), ["event_id"]
    )
    return {"events": append_to_folder(deduplicated, folder)}

"""Incrementally update the two warehouse tables as archives and events arrive."""

from pyspark.sql import DataFrame

from forgepulse.operators.activity import (
    USER_COUNT_KEY,
    count_by_user,
    flatten_user,
    general_activity,
)
from forgepulse.plans.merge import add_user_counts
from forgepulse.plans.targets import Warehouse
from forgepulse.streaming.runner import Job
from forgepulse.streaming.sinks import make_idempotent_merge
from forgepulse.warehouse.tables import Table


def ingest_archives(lines: DataFrame, warehouse: Warehouse) -> Job:
    """Load a stream of hourly file lines into both warehouse tables.

    The warehouse's load log determines which files are new, so no file is loaded twice or
    overwrites another, even if a batch is replayed, the checkpoint is lost or another load ran
    first.
    """
    return {
        "activity": lines.writeStream.foreachBatch(
            lambda batch, _: warehouse.add_files(batch)
        )
    }


def count_active_users(events: DataFrame, table: Table) -> Job:
    """Merge batch counts into an ``active_users`` table. Late events count on their event date."""
    keys = flatten_user(general_activity(events)).select(*USER_COUNT_KEY)
    merge_batch = make_idempotent_merge(table, add_user_counts, summarise=count_by_user)
    return {"counts": keys.writeStream.foreachBatch(merge_batch)}

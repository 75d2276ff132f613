"""Maintenance jobs for tables populated by append loads.

Only the affected days are rewritten. Rewrites go through the table's journal, so an interrupted job
is safe to rerun.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.functions.filters import text_in
from forgepulse.functions.utc import event_date
from forgepulse.operators.activity import active_users
from forgepulse.quality.consistency import reconcile
from forgepulse.schemas import DATE
from forgepulse.scratch import Workspace
from forgepulse.warehouse.journal import Journal
from forgepulse.warehouse.tables import Table

COMPACT_ROWS_PER_FILE = 1_000_000

# About 1% of events in the source archive are duplicates. A much higher ratio indicates a retry.
MAX_DUPLICATE_RATIO = 0.05


@dataclass(frozen=True)
class RepairResult:
    """The days that were recomputed and the days that require a reload, as strings."""

    recounted: set[str | None]
    need_reload: set[str | None]


def rebuild_user_counts(table: Table, activity: DataFrame) -> RepairResult:
    """Recompute the user counts of each undercounted day for which ``activity`` is reliable.

    A day's activity is unreliable if any event type has fewer rows than were counted, if duplicates
    exceed ``MAX_DUPLICATE_RATIO``, or if duplicates explain most of the difference.
    """
    duplicate_count = F.sum("activity_rows") - F.sum("distinct_rows")
    is_reliable = (
        F.bool_and(F.col("status") != "more_counted")
        & (duplicate_count <= MAX_DUPLICATE_RATIO * F.sum("activity_rows"))
        & (duplicate_count < F.sum("distinct_rows") - F.sum("counted_events"))
    )
    journal = Journal(table)
    mismatches = (
        reconcile(activity, table.read())
        .groupBy(F.col("day").cast("string").alias("day"))
        .agg(
            is_reliable.alias("is_sound"),
            F.bool_or(F.col("status") != "match").alias("disagrees"),
        )
        .filter("disagrees")
        .collect()
    )
    repairable_days = {row.day for row in mismatches if row.is_sound}
    if repairable_days:
        events = activity.withColumn("day", event_date("created_at"))
        _, *lineage_columns = table.layout.partition_by
        counts = active_users(
            events.filter(text_in("day", repairable_days, DATE)), lineage_columns
        )
        journal.rewrite(repairable_days, lambda _existing: counts)
    return RepairResult(
        repairable_days, {row.day for row in mismatches} - repairable_days
    )


def count_rows_per_file(table: Table) -> DataFrame:
    """Return the partition values and number of ``rows`` for each data file."""
    return (
        table.read()
        .groupBy(*table.layout.partition_by, "_metadata.file_name")
        .agg(F.count("*").alias("rows"))
    )


def compact(
    table: Table, rows_per_file: int = COMPACT_ROWS_PER_FILE
) -> set[str | None]:
    """Compact days with too many or oversized files, in clustering order, and return those days.

    Each partition ends up with the fewest possible files of at most ``rows_per_file`` rows.
    """
    journal, layout = Journal(table), table.layout
    is_compact = (F.max("rows") <= rows_per_file) & (
        F.count("*") == F.ceil(F.sum("rows") / rows_per_file)
    )
    partitions = (
        count_rows_per_file(table)
        .groupBy(*layout.partition_by)
        .agg(is_compact.alias("is_compact"))
    )
    if days := journal.partitions_of(partitions.filter("NOT is_compact")):
        sort_columns = [*layout.partition_by, *layout.cluster_by]
        journal.rewrite(
            days, lambda df: df.orderBy(sort_columns), rows_per_file=rows_per_file
        )
    return days


def remove_retried_appends(table: Table) -> set[str | None]:
    """Keep only the latest ``attempt`` per ``archive_date`` and return the affected days.

    Each attempt appended the full date, so earlier ones are superseded. Row contents are never
    compared: source duplicates are kept, as are rows with a null ``archive_date`` or ``attempt``.
    """
    journal = Journal(table)
    attempt_keys = ["archive_date", "attempt"]
    latest_attempt = F.max("attempt").over(Window.partitionBy("archive_date"))
    attempts = (
        table.read()
        .select(journal.partition_column, *attempt_keys)
        .dropna(subset=attempt_keys)
        .distinct()
    )
    with Workspace() as workspace:
        # Materialize so Spark knows this is small enough to broadcast, avoiding a table shuffle.
        superseded = workspace.store(
            attempts.withColumn("latest", latest_attempt).filter("attempt < latest")
        )
        if days := journal.partitions_of(superseded):
            journal.rewrite(
                days, lambda df: df.join(superseded, attempt_keys, "left_anti")
            )
    return days

"""Upserts into tables with one row per key. Only the affected partitions are rewritten."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.functions.filters import date_in, collect_distinct_dates
from forgepulse.operators.activity import active_users, sum_user_counts
from forgepulse.plans.daily import activity_from_lines
from forgepulse.schemas import DATE, TIMESTAMP, INTEGER, TEXT, record
from forgepulse.scratch import Snapshot, cached
from forgepulse.sources.events import parse_events
from forgepulse.warehouse.journal import Journal
from forgepulse.warehouse.tables import Layout, Table

LATEST_EVENTS = Layout(
    record(
        event_id=TEXT,
        download_no=INTEGER,
        source=TEXT,
        archive_date=DATE,
        archive_hour=INTEGER,
        created_at=TIMESTAMP,
        event_type=TEXT,
        user_id=INTEGER,
        username=TEXT,
        repo_id=INTEGER,
    ),
    partition_by=("archive_date",),
    cluster_by=("event_id",),
)


def add_user_counts(journal: Journal, counts: DataFrame, **progress: object) -> None:
    """Upsert counts into an ``active_users`` table, summing them where keys match.

    A previously append-only table can contain duplicate keys, so the first merge re-aggregates
    every day. Later merges rewrite only the days present in ``counts``.
    """
    days = journal.partitions_of(counts)
    if not journal.progress.get("folded"):
        days |= journal.partitions_of(journal.table.read())
    journal.rewrite(
        days,
        lambda existing: sum_user_counts(
            existing.unionByName(counts.select(*existing.columns))
        ),
        folded=True,
        **progress,
    )


def merge_archives(table: Table, lines: DataFrame) -> list[date]:
    """Merge events from hourly lines into per-user counts and return the new archive dates.

    Merged dates are committed with the counts, and later calls filter them out before parsing.
    """
    journal = Journal(table)
    merged_dates = {
        date.fromisoformat(day) for day in journal.progress.get("archive_dates", [])
    }
    new_lines = lines.filter(~date_in("archive_date", merged_dates))
    with cached(
        active_users(activity_from_lines(new_lines), ["archive_date"])
    ) as counts:
        new_dates = collect_distinct_dates(counts, "archive_date")
        if new_dates or not journal.progress.get("folded"):
            add_user_counts(
                journal,
                counts,
                archive_dates=sorted(map(str, merged_dates | new_dates)),
            )
    return sorted(new_dates)


def upsert_events(
    table: Table, lines: DataFrame, source: str, download_no: int
) -> None:
    """Upsert the latest version of each event id into a table with the ``LATEST_EVENTS`` layout.

    Versions are ordered by ``download_no``, then by archive date and hour, with the line text as
    the tiebreaker. The upsert is idempotent and downloads can be applied in any order.
    """
    journal = Journal(table)
    versions = (
        parse_events(lines, ("id", "type", "actor", "repo", "created_at"))
        .filter(F.col("id").isNotNull())
        .withColumns(
            {"download_no": F.lit(download_no).cast("long"), "source": F.lit(source)}
        )
        .selectExpr(
            "id AS event_id",
            "download_no",
            "source",
            "archive_date",
            "archive_hour",
            "created_at",
            "type AS event_type",
            "actor.id AS user_id",
            "actor.login AS username",
            "repo.id AS repo_id",
            "line AS tie_break",
        )
    )
    incoming = Snapshot(
        _get_latest_versions(versions), first=F.min("event_id"), last=F.max("event_id")
    )

    def merge_incoming(existing: DataFrame) -> DataFrame:
        updates = incoming.rows.withColumn("tie_break", F.lit(1))
        return _get_latest_versions(
            existing.withColumn("tie_break", F.lit(0)).unionByName(updates)
        )

    # An id can move to another archive date, so its old partition is rewritten as well. Files are
    # clustered by id, so the range filter lets the scan skip those outside the incoming id range.
    in_range = F.col("event_id").between(
        incoming.measures["first"], incoming.measures["last"]
    )
    matched = table.read().filter(in_range).join(incoming.rows, "event_id", "left_semi")
    journal.rewrite(
        journal.partitions_of(matched.unionByName(incoming.rows)), merge_incoming
    )
    incoming.discard()


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version per id. Partial aggregation avoids skew from duplicates."""
    order_columns = ["download_no", "archive_date", "archive_hour", "tie_break"]
    value_columns = [
        name for name in versions.columns if name not in ("event_id", *order_columns)
    ]
    latest = versions.groupBy("event_id").agg(
        F.max(F.struct(*order_columns, *value_columns)).alias("winner")
    )
    return latest.select("event_id", "winner.*").drop("tie_break")

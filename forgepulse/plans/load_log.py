"""Commit logs that track which archive files are fully loaded into a warehouse.

Two tables cannot be written in one transaction, so a file only counts as loaded once it is recorded
in the log, which is written last. The next load overwrites any partial output of an interrupted one.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.functions.archive_names import ALL_HOURS_MASK, hour_bitmask
from forgepulse.functions.filters import date_in
from forgepulse.notes import VersionedMetadataLog
from forgepulse.warehouse.connector import ConnectorTable

# Maps each archive date to a bitmask with one bit per hourly file.
HoursByDate = Mapping[date, int]


class LoadLog:
    """Tracks the loaded hours of each archive date and the finished dates that backfills skip."""

    def __init__(self, spark: SparkSession, path: str):
        self._notes = VersionedMetadataLog(spark, path)

    def hours(self) -> dict[date, int]:
        return {
            date.fromisoformat(day): hour_mask
            for day, (hour_mask, _) in self._notes.latest().items()
        }

    def finished_dates(self) -> set[date]:
        return {
            date.fromisoformat(day)
            for day, (_, finished) in self._notes.latest().items()
            if finished
        }

    def add(self, hours_by_date: HoursByDate, finished: bool = False) -> None:
        """Record additional hours as loaded. A date with all hours loaded is always finished."""
        entries = self._notes.latest()
        for day, added_mask in hours_by_date.items():
            previous_mask, was_finished = entries.get(day.isoformat(), (0, False))
            merged_mask = previous_mask | added_mask
            entries[day.isoformat()] = (
                merged_mask,
                finished or was_finished or merged_mask == ALL_HOURS_MASK,
            )
        if hours_by_date:
            self._notes.add(entries)

    def forget(self, dates: Iterable[date]) -> None:
        entries = self._notes.latest()
        dates_to_remove = {day.isoformat() for day in dates}
        if dates_to_remove.intersection(entries):
            self._notes.add(
                {
                    day: entry
                    for day, entry in entries.items()
                    if day not in dates_to_remove
                }
            )

    def covers(self) -> Column:
        """Return a predicate for lines from loaded hourly files that supports file pruning."""
        dates_by_mask = defaultdict(list)
        for day, hour_mask in self.hours().items():
            dates_by_mask[hour_mask].append(day)
        loaded_mask = F.when(F.lit(False), 0)
        for hour_mask, dates in dates_by_mask.items():
            loaded_mask = loaded_mask.when(date_in("archive_date", dates), hour_mask)
        return loaded_mask.otherwise(0).bitwiseAND(hour_bitmask()) != 0


class AppendLog:
    """Write-ahead log for appending each archive date exactly once to an append-only table.

    Before an append, the log records the table's current and expected row counts. After a failure,
    the actual row count shows whether the append was committed.
    """

    def __init__(self, table: ConnectorTable, path: str):
        self._table = table
        self._notes = VersionedMetadataLog(table.spark, path)

    def finished_dates(self) -> set[date]:
        entry = self._notes.latest()
        dates = entry.get("dates", [])
        if "appending" in entry:
            row_count = self._table.read().count()
            if row_count not in (entry["before"], entry["after"]):
                raise RuntimeError(
                    f"{self._table.name} has {row_count} rows, not {entry['before']} or {entry['after']}: "
                    f"the append of {entry['appending']} was torn, or another job writes to it"
                )
            dates += entry["appending"] if row_count == entry["after"] else []
            self._notes.add({"dates": dates})
        return set(map(date.fromisoformat, dates))

    def append(self, dates: Iterable[date], df: DataFrame) -> None:
        """Append the rows for any ``dates`` not yet loaded, dropping the ``archive_date`` column."""
        finished_dates = self.finished_dates()
        if not (pending_dates := set(dates) - finished_dates):
            return
        validated_batch = self._table.check(
            df.filter(date_in("archive_date", pending_dates)).drop("archive_date")
        )
        row_count = self._table.read().count()
        committed_dates = sorted(map(str, finished_dates))
        in_flight_dates = sorted(map(str, pending_dates))
        self._notes.add(
            {
                "dates": committed_dates,
                "appending": in_flight_dates,
                "before": row_count,
                "after": row_count + validated_batch.count,
            }
        )
        self._table.append(validated_batch)
        self._notes.add({"dates": committed_dates + in_flight_dates})

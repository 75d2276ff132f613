"""Idempotent loads: backfilling, resuming after a failure, and reloading corrected data.

Dates are loaded in batches, each with one scan and one write per table. A batch is logged as soon
as it is written, so a failure loses only the batch in progress.
"""

from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.functions.filters import date_in, collect_distinct_dates
from forgepulse.periods import Period
from forgepulse.plans.load_log import HoursByDate
from forgepulse.plans.targets import OutsideWarehouse, Warehouse
from forgepulse.schemas import DATE, TEXT, record
from forgepulse.scratch import new_scratch_path
from forgepulse.session import create_local_df
from forgepulse.sources.lake import Lake
from forgepulse.sources.raw_area import RawArea
from forgepulse.warehouse.catalog import create_scratch_namespace

DATES_PER_GROUP = 31


class MissingArchiveError(LookupError):
    """Loading a date would lose data: its input is missing or lacks previously loaded files."""


@dataclass(frozen=True)
class BackfillResult:
    """The pending dates that were loaded in full, and those that had no input."""

    loaded: list[date]
    without_input: list[date]


def get_succeeded_dates(load_runs: DataFrame) -> set[date]:
    """Return the archive dates that have a successful run in the scheduler's log."""
    return collect_distinct_dates(
        load_runs.filter(F.col("outcome") == "success"), "logical_date"
    )


@dataclass(frozen=True)
class Loader:
    """Loads each archive date from a raw area or a lake into a warehouse exactly once."""

    raw: RawArea | Lake
    warehouse: Warehouse | OutsideWarehouse
    dates_per_group: int = DATES_PER_GROUP

    def backfill(
        self, period: Period, lines: DataFrame | None = None, skip: Iterable[date] = ()
    ) -> BackfillResult:
        """Load each date in ``period`` that no earlier load has finished and is not in ``skip``.

        If downloaded ``lines`` are given, those for the pending dates are landed in the raw area
        first. A date without input stays pending and does not block other dates.
        """
        result = BackfillResult([], [])
        pending_dates = (
            set(period.dates()) - set(skip) - self.warehouse.finished_dates()
        )
        for batch in self._groups(pending_dates):
            landed_dates = self._land(batch, lines)
            available_hours = self.raw.hours(batch)
            loaded_dates = self._load(
                self._complete(available_hours, landed_dates, lines)
            )
            result.loaded.extend(loaded_dates)
            result.without_input.extend(sorted(batch - set(available_hours)))
        return result

    def resume(self) -> list[date]:
        """Load every unfinished date in the raw area, including partially written ones."""
        pending_dates = set(self.raw.dates()) - self.warehouse.finished_dates()
        pending_batches = (
            self._complete(self.raw.hours(batch))
            for batch in self._groups(pending_dates)
        )
        return [
            day
            for hours_by_date in pending_batches
            for day in self._load(hours_by_date)
        ]

    def reload(
        self, dates: Iterable[date] | None = None, lines: DataFrame | None = None
    ) -> None:
        """Reload dates, overwriting their previously loaded rows; defaults to all dates with input.

        The input is newly downloaded ``lines``, which are landed first, or otherwise the raw area.
        A date without input is rejected, since reloading it would only delete its rows.
        """
        dates = None if dates is None else set(dates)
        if lines is None:
            available_dates = set(
                self.raw.dates() if dates is None else self.raw.hours(dates)
            )
        else:
            requested_lines = (
                lines if dates is None else lines.filter(date_in("archive_date", dates))
            )
            available_dates = collect_distinct_dates(requested_lines, "archive_date")
        if missing_dates := sorted((dates or available_dates) - available_dates):
            raise MissingArchiveError(
                f"no input for {', '.join(map(str, missing_dates))}"
            )
        for batch in self._groups(available_dates):
            self.warehouse.withdraw(batch)
            self._land(batch, lines)
            self._load(self.raw.hours(batch))

    def describe(self, result: BackfillResult) -> DataFrame:
        """Return each ``logical_date`` of a backfill with its ``status``, plus its row counts in
        both tables if they track archive dates.
        """
        statuses = [(day, "loaded") for day in result.loaded]
        statuses += [(day, "no_input") for day in result.without_input]
        status_df = create_local_df(
            self.raw.spark, statuses, record(archive_date=DATE, status=TEXT)
        )
        if isinstance(self.warehouse, Warehouse):
            row_counts = self.warehouse.tally("archive_date").drop("rollup_events")
            loaded_counts = row_counts.filter(date_in("archive_date", result.loaded))
            status_df = status_df.join(loaded_counts, "archive_date", "left").fillna(0)
        return status_df.withColumnRenamed("archive_date", "logical_date")

    def _groups(self, dates: set[date]) -> Iterator[set[date]]:
        sorted_dates = sorted(dates)
        for start in range(0, len(sorted_dates), self.dates_per_group):
            yield set(sorted_dates[start : start + self.dates_per_group])

    def _land(self, dates: set[date], lines: DataFrame | None) -> set[date]:
        if lines is None:
            return set()
        return self.raw.land(lines.filter(date_in("archive_date", dates)))

    def _complete(
        self,
        available_hours: HoursByDate,
        landed_dates: Collection[date] = (),
        lines: DataFrame | None = None,
    ) -> HoursByDate:
        """Finalize dates where an overwrite is unnecessary or unsafe, and return the rest.

        Another load may have written all available hours of a date, or some that are not available.
        Any hours still missing for such a date are appended from the hourly ``lines`` that were
        just landed for ``landed_dates``.
        """
        loaded_hours = (
            self.warehouse.log.hours() if isinstance(self.warehouse, Warehouse) else {}
        )
        preserved_dates = {
            day
            for day, hour_mask in available_hours.items()
            if day in loaded_hours
            and (loaded_hours[day] == hour_mask or loaded_hours[day] & ~hour_mask)
        }
        incomplete_dates = {
            day for day in preserved_dates if available_hours[day] & ~loaded_hours[day]
        }
        if blocked_dates := sorted(map(str, incomplete_dates.difference(landed_dates))):
            raise MissingArchiveError(
                f"the raw area lacks stored hours of {blocked_dates}; load hourly files"
            )
        if incomplete_dates:
            self.warehouse.add_files(
                lines.filter(date_in("archive_date", incomplete_dates))
            )
        if preserved_dates:
            self.warehouse.log.add(
                {day: available_hours[day] for day in preserved_dates}, finished=True
            )
        return {
            day: hour_mask
            for day, hour_mask in available_hours.items()
            if day not in preserved_dates
        }

    def _load(self, hours_by_date: HoursByDate) -> list[date]:
        if hours_by_date:
            self.warehouse.load(hours_by_date, self.raw.lines(hours_by_date))
        return sorted(hours_by_date)


def create_scratch_loader(spark: SparkSession) -> Loader:
    """Create a loader with an empty raw area and empty tables in the shared scratch directory."""
    raw_area = RawArea(spark, new_scratch_path(spark, "raw"))
    return Loader(
        raw_area, Warehouse.in_namespace(spark, create_scratch_namespace(spark))
    )

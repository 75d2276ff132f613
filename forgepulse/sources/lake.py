"""Read daily objects in place from an existing data lake."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from forgepulse.filesystem import Folder
from forgepulse.functions.archive_names import ALL_HOURS_MASK
from forgepulse.sources.archives import read_archive_files


@dataclass(frozen=True)
class Lake:
    """One gzip object per archive date, at ``<root>/YYYY/YYYY-MM/YYYY-MM-DD.json.gz``.

    Paths are derived directly from dates, so no directory listing or copying is needed.
    """

    spark: SparkSession
    root: str

    def path(self, day: date) -> str:
        iso_date = day.isoformat()
        return f"{self.root}/{iso_date[:4]}/{iso_date[:7]}/{iso_date}.json.gz"

    def hours(self, dates: Iterable[date]) -> dict[date, int]:
        """Map each requested date that has a daily object to the all-hours bitmask."""
        return {
            day: ALL_HOURS_MASK
            for day in dates
            if Folder(self.spark, self.path(day)).exists()
        }

    def lines(self, dates: Iterable[date]) -> DataFrame:
        """Read (``archive_date``, ``line``) rows for the given dates, which must be available."""
        lines = read_archive_files(
            self.spark, [self.path(day) for day in sorted(dates)]
        )
        return lines.select("archive_date", "line")

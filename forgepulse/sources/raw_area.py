"""The raw area: unparsed lines, partitioned by archive date so that any date can be reloaded."""

import json
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from forgepulse.filesystem import Folder
from forgepulse.functions.archive_names import ALL_HOURS_MASK, hour_bitmask
from forgepulse.notes import VersionedMetadataLog
from forgepulse.schemas import DATE, INTEGER, TEXT, record
from forgepulse.session import create_local_df
from forgepulse.sources.archives import TEXT_OPTIONS
from forgepulse.sources.events import EVENT_FIELDS, parse_events

# Gzip is not splittable, so limit file length to let each date be read in parallel.
LINES_PER_FILE = 250_000

_STORAGE_SCHEMA = record(line=TEXT, year=TEXT, month=TEXT, archive_date=DATE)


@dataclass(frozen=True)
class RawArea:
    """Gzipped text under ``<root>/year=YYYY/month=MM/archive_date=YYYY-MM-DD``."""

    spark: SparkSession
    root: str

    def land(self, lines: DataFrame) -> set[date]:
        """Write (``archive_date``, ``line``) rows unchanged, without a shuffle.

        Overwrites the date partitions present in the input and leaves the others untouched.
        Returns the dates written.
        """
        day = F.col("archive_date").cast("string")
        observation = Observation()
        hour_mask = (
            hour_bitmask() if "archive_hour" in lines.columns else F.lit(ALL_HOURS_MASK)
        )
        files_metric = F.to_json(
            F.collect_set(F.array(day, hour_mask.cast("string")))
        ).alias("files")
        output = lines.observe(observation, files_metric).select(
            "line",
            day.substr(1, 4).alias("year"),
            day.substr(6, 2).alias("month"),
            "archive_date",
        )
        (
            output.write.mode("overwrite")
            .options(partitionOverwriteMode="dynamic", maxRecordsPerFile=LINES_PER_FILE)
            .partitionBy("year", "month", "archive_date")
            .text(self.root, compression="gzip")
        )
        hour_masks = defaultdict(int)
        for landed_date, mask in json.loads(observation.get["files"]):
            hour_masks[landed_date] |= int(mask)
        if hour_masks:
            self._notes.add(self._notes.latest() | hour_masks)
        return set(map(date.fromisoformat, hour_masks))

    def dates(self) -> list[date]:
        """List the landed dates in order, using only the partition folder names."""
        folders = Folder(self.spark, self.root).names("year=*/month=*/archive_date=*")
        return [
            date.fromisoformat(name.removeprefix("archive_date=")) for name in folders
        ]

    def hours(self, dates: Iterable[date]) -> dict[date, int]:
        """Map each requested date that has landed to its hour bitmask, defaulting to all hours."""
        landed_dates = set(dates).intersection(self.dates())
        hour_masks = self._notes.latest()
        return {
            day: hour_masks.get(day.isoformat(), ALL_HOURS_MASK) for day in landed_dates
        }

    def lines(self, dates: Iterable[date] | None = None) -> DataFrame:
        """Read (``archive_date``, ``line``) rows for the given dates, or all dates by default.

        Files in other partitions are not listed.
        """
        landed_dates = self.dates()
        selected_dates = (
            landed_dates
            if dates is None
            else sorted(set(dates).intersection(landed_dates))
        )
        folders = [
            f"{self.root}/year={day.year:04}/month={day.month:02}/archive_date={day}"
            for day in selected_dates
        ]
        if not folders:
            return create_local_df(self.spark, [], record(archive_date=DATE, line=TEXT))
        reader = self.spark.read.schema(_STORAGE_SCHEMA).options(
            **TEXT_OPTIONS, basePath=self.root
        )
        return reader.text(folders).select("archive_date", "line")

    def events(
        self, dates: Iterable[date] | None = None, fields: Sequence[str] = EVENT_FIELDS
    ) -> DataFrame:
        """Read typed events for some or all archive dates, regardless of event time."""
        return parse_events(self.lines(dates), fields).drop("line")

    def inventory(self, hourly_files: DataFrame) -> DataFrame:
        """Count hourly files, landed lines and landed bytes for each date in a file listing."""
        file_counts = dict(hourly_files.groupBy("archive_date").count().collect())
        line_stats = (
            self.lines(file_counts)
            .groupBy("archive_date")
            .agg(
                F.count("*").alias("line_count"),
                F.sum(F.octet_length("line")).alias("line_bytes"),
            )
        )
        schema = record(archive_date=DATE, hourly_files=INTEGER)
        file_counts_df = create_local_df(self.spark, file_counts.items(), schema)
        return file_counts_df.join(line_stats, "archive_date", "left").fillna(0)

    @property
    def _notes(self) -> VersionedMetadataLog:
        return VersionedMetadataLog(self.spark, f"{self.root}/_hours")

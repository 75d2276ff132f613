"""Crash-safe partition rewrites using a write-ahead log.

A merge reads partitions and overwrites them. If it fails partway, a retry could duplicate rows or
find a partition missing. To prevent this, the new rows are first staged next to the table, and a
log entry records the pending rewrite. Publishing then only copies the staged rows, which is
idempotent, and the next writer completes any pending rewrite before doing anything else.

There must be only one writer per table at a time.
"""

from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import DataFrame

from forgepulse.functions.filters import collect_distinct_strings, text_in
from forgepulse.notes import VersionedMetadataLog
from forgepulse.scratch import ScratchFolder
from forgepulse.warehouse.conformance import ValidatedRows, conform_to_schema
from forgepulse.warehouse.tables import Table


class Journal:
    """Write-ahead log for table rewrites, scoped by string values of the first partition column."""

    def __init__(self, table: Table):
        self.table = table
        self.partition_column = table.layout.partition_by[0]
        self._notes = VersionedMetadataLog(table.spark, f"{table.folder.path}_journal")
        entry = self._notes.latest()
        self._progress = entry.get("progress", {})
        if "staged" in entry:
            self._publish(entry, self._staged_rows(entry["staged"]))

    @property
    def progress(self) -> dict:
        """The ingestion progress recorded by committed rewrites."""
        return dict(self._progress)

    def partitions_of(self, df: DataFrame) -> set[str | None]:
        """Return the distinct values of the first partition column in ``df``, as strings."""
        return collect_distinct_strings(df, self.partition_column)

    def rewrite(
        self,
        partitions: Iterable[str | date | None],
        transform: Callable[[DataFrame], DataFrame],
        *,
        rows_per_file: int | None = None,
        **progress: object,
    ) -> None:
        """Overwrite partitions with ``transform`` applied to their rows, and record ``progress``.

        The new rows and the progress are committed together or not at all. With ``rows_per_file``,
        each partition is compacted into the fewest files of at most that many rows.
        """
        partition_values = {
            None if value is None else str(value) for value in partitions
        }
        column = self.table.layout.schema[self.partition_column]
        existing_df = self.table.read().filter(
            text_in(column.name, partition_values, column.dataType)
        )
        staging_folder = ScratchFolder(
            self.table.spark, "staged", parent=self._notes.folder.path
        )
        conform_to_schema(
            transform(existing_df), self.table.layout.schema
        ).write.parquet(staging_folder.path)
        validated = self._staged_rows(staging_folder.name)

        if (
            unexpected_partitions := {
                partition[0] for partition in validated.partition_sizes
            }
            - partition_values
        ):
            raise ValueError(
                f"rows of {unexpected_partitions} would replace partitions that were not read"
            )
        entry = {
            "staged": staging_folder.name,
            "partitions": list(partition_values),
            "rows_per_file": rows_per_file,
            "progress": {**self._progress, **progress},
        }
        self._notes.add(entry)
        self._publish(entry, validated)
        staging_folder.discard()

    def _staged_rows(self, folder_name: str) -> ValidatedRows:
        reader = self.table.spark.read.schema(self.table.layout.schema)
        return self.table.check(
            reader.parquet(f"{self._notes.folder.path}/{folder_name}")
        )

    def _publish(self, entry: dict, validated: ValidatedRows) -> None:
        partition_filter = self.partition_column, entry["partitions"]
        self.table.replace(
            validated, *partition_filter, rows_per_file=entry["rows_per_file"]
        )
        self._progress = entry["progress"]
        self._notes.add({"progress": self._progress})

"""Lightweight job state, stored alongside the job's tables as versioned JSON files."""

import json
from bisect import bisect_left

from pyspark.sql import SparkSession

from forgepulse.filesystem import Folder


class VersionedMetadataLog:
    """Append-only log whose latest version is the current state. Requires a single writer."""

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Folder(spark, path)

    def latest(self) -> dict:
        """Return the latest entry, or an empty dict if the log is empty."""
        version = self._count()
        return json.loads(self.folder.read_text(f"{version}.json")) if version else {}

    def add(self, entry: dict) -> None:
        self.folder.write_text(f"{self._count() + 1}.json", json.dumps(entry))

    def _count(self) -> int:
        """Count entries. Versions are contiguous from 1, so exponential search avoids a file listing."""

        def is_missing(version: int) -> bool:
            return not self.folder.contains(f"{version}.json")

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)

"""Column expressions for parsing and building archive file names.

Hourly files are named ``YYYY-MM-DD-H.json.gz`` with an unpadded hour; daily files omit the hour.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A set of hours within a date is stored as a bitmask with one bit per hour.
ALL_HOURS_MASK = (1 << 24) - 1

_HOURLY_FILE_PATTERN = r"\A\d{4}-\d\d-\d\d-(?:1?\d|2[0-3])\.json\.gz\z"
_ARCHIVE_FILE_PATTERN = r"\A\d{4}-\d\d-\d\d(?:-(?:1?\d|2[0-3]))?\.json\.gz\z"


def hourly_file_date(file_name: Column) -> Column:
    """Parse the date from an hourly file name; null for other names or invalid dates."""
    return _parse_date_prefix(file_name, _HOURLY_FILE_PATTERN)


def parse_archive_hour(file_name: Column) -> Column:
    """Parse the hour from an hourly file name."""
    return F.substring_index(F.substring_index(file_name, ".", 1), "-", -1).try_cast(
        "long"
    )


def hour_bitmask() -> Column:
    """Return the bitmask for ``archive_hour``. Daily files have no hour and set all 24 bits."""
    return F.expr(f"coalesce(shiftleft(1, int(archive_hour)), {ALL_HOURS_MASK})")


def parse_archive_date(file_name: Column) -> Column:
    """Parse the date from an hourly or daily file name; null for other names."""
    return _parse_date_prefix(file_name, _ARCHIVE_FILE_PATTERN)


def daily_object_name(archive_date: Column) -> Column:
    """Build the relative path of a daily object: ``YYYY/YYYY-MM/YYYY-MM-DD.json.gz``."""
    return F.format_string("%1$.4s/%1$.7s/%1$s.json.gz", archive_date.cast("string"))


def _parse_date_prefix(file_name: Column, pattern: str) -> Column:
    # This runs for every line, and ``rlike`` is much cheaper than ``regexp_extract``.
    return F.when(
        file_name.rlike(pattern),
        file_name.substr(1, len("YYYY-MM-DD")).try_cast("date"),
    )

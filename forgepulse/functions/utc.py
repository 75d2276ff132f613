"""Date and time expressions evaluated in UTC.

Spark's ``to_date`` and ``hour`` depend on the session time zone. These helpers use epoch seconds
instead, so results are the same in every session. Null inputs return null.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
HOURS_PER_DAY = 24
SECONDS_PER_DAY = SECONDS_PER_HOUR * HOURS_PER_DAY
DAYS_PER_WEEK = 7
WEEKDAYS = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]


def time_slot(timestamp: Column | str, window_seconds: int) -> Column:
    """Return the index of the epoch-aligned tumbling window containing a timestamp."""
    return F.floor(F.unix_seconds(timestamp) / window_seconds)


def epoch_hour(timestamp: Column | str) -> Column:
    """Return whole hours since the Unix epoch."""
    return time_slot(timestamp, SECONDS_PER_HOUR)


def epoch_hour_at(day: Column | str, hour: Column) -> Column:
    """Return whole hours since the Unix epoch for a date and hour of day."""
    return F.unix_date(day).cast("long") * HOURS_PER_DAY + hour


def hour_start(epoch_hours: Column) -> Column:
    """Return the start timestamp of an epoch hour."""
    return F.timestamp_seconds(epoch_hours * SECONDS_PER_HOUR)


def event_date(timestamp: Column | str) -> Column:
    """Return the UTC date."""
    return F.date_from_unix_date(time_slot(timestamp, SECONDS_PER_DAY).cast("int"))


def event_day(timestamp: Column | str) -> Column:
    """Return the UTC date as a string, such as ``2022-04-01``."""
    return event_date(timestamp).cast("string")


def event_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour, 0 to 23."""
    return F.pmod(epoch_hour(timestamp), F.lit(HOURS_PER_DAY))


def event_weekday(timestamp: Column | str) -> Column:
    """Return the full English name of the UTC weekday."""
    return weekday_name(event_date(timestamp))


def weekday_name(day: Column | str) -> Column:
    """Return the full English name of a date's weekday."""
    return F.get(F.lit(WEEKDAYS), F.weekday(day))


def is_weekend(day: Column | str) -> Column:
    """Check whether a date is a Saturday or Sunday."""
    return F.weekday(day) >= WEEKDAYS.index("Saturday")


def day_to_date(day: Column) -> Column:
    """Cast a day string to a date; null if invalid."""
    return day.try_cast("date")


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def week_start(day: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(day, "week")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    """Add elapsed seconds to a timestamp, regardless of DST in the session time zone."""
    return F.timestamp_micros(F.unix_micros(timestamp) + seconds * MICROS_PER_SECOND)


def epoch_day(day: date) -> int:
    """Return days since the Unix epoch."""
    return (day - date(1970, 1, 1)).days


def midnight(day: date) -> Column:
    """Return a constant timestamp for midnight UTC at the start of a date."""
    return F.timestamp_seconds(F.lit(epoch_day(day) * SECONDS_PER_DAY))

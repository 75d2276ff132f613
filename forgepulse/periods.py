"""Reporting periods: contiguous ranges of whole UTC days."""

import calendar
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.functions.utc import HOURS_PER_DAY, epoch_day, midnight


@dataclass(frozen=True)
class Period:
    """The date range from ``first`` through ``last``, inclusive."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"the period ends on {self.last}, before it starts on {self.first}"
            )

    @classmethod
    def month(cls, year: int, month: int) -> "Period":
        _, num_days = calendar.monthrange(year, month)
        return cls.starting(date(year, month, 1), num_days)

    @classmethod
    def starting(cls, start_date: date, num_days: int) -> "Period":
        """Create a period of ``num_days`` days beginning on ``start_date``."""
        return cls(start_date, start_date + timedelta(num_days - 1))

    @property
    def day_after(self) -> date:
        return self.last + timedelta(1)

    def dates(self) -> list[date]:
        num_days = (self.day_after - self.first).days
        return [self.first + timedelta(offset) for offset in range(num_days)]

    def date_array(self) -> Column:
        return F.sequence(F.lit(self.first), F.lit(self.last))

    def covers(self, timestamp_column: str = "created_at") -> Column:
        """Return a predicate for timestamps within the period that supports predicate pushdown."""
        timestamp = F.col(timestamp_column)
        return (timestamp >= midnight(self.first)) & (
            timestamp < midnight(self.day_after)
        )

    def days(self, spark: SparkSession) -> DataFrame:
        """Return one row per date of the period, as ``day``."""
        epoch_days = spark.range(
            epoch_day(self.first), epoch_day(self.day_after), numPartitions=1
        )
        return epoch_days.select(
            F.date_from_unix_date(F.col("id").cast("int")).alias("day")
        )

    def hours(self, spark: SparkSession) -> DataFrame:
        """Return one row per hour of the period, as ``epoch_hour``."""
        start, end = (
            epoch_day(day) * HOURS_PER_DAY for day in (self.first, self.day_after)
        )
        return spark.range(start, end, numPartitions=1).toDF("epoch_hour")


# Report defaults: the month being analyzed and the full event collection period.
REPORTING_MONTH = Period.month(2022, 4)
COLLECTION_PERIOD = Period(date(2022, 4, 1), date(2022, 5, 31))

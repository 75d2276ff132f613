"""Helpers for collecting distinct dates and building partition pruning predicates."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from forgepulse.schemas import DATE


def collect_distinct_dates(df: DataFrame, column: str) -> set[date | None]:
    """Collect a column's distinct dates. Cardinality is bounded by date range, not row count."""
    return {day for (day,) in df.select(column).distinct().collect()}


def collect_distinct_strings(df: DataFrame, column: str) -> set[str | None]:
    """Collect distinct values as strings, since outlier dates may exceed Python's year range."""
    distinct_df = df.select(column).distinct().select(F.col(column).cast("string"))
    return {value for (value,) in distinct_df.collect()}


def date_in(column: str, dates: Iterable[date | None]) -> Column:
    """Build an IN predicate for a date column, where ``None`` matches null."""
    return text_in(column, {day and day.isoformat() for day in dates}, DATE)


def text_in(column: str, values: Iterable[str | None], data_type: DataType) -> Column:
    """Build an IN predicate from strings cast to ``data_type``, where ``None`` matches null."""
    value_set = set(values)
    # Build a single SQL string, since ``isin`` makes several JVM calls per value.
    literals = ", ".join(
        f"CAST({sql_literal(value)} AS {data_type.simpleString()})"
        for value in sorted(value_set - {None})
    )
    predicate = F.expr(f"`{column}` IN ({literals})") if literals else F.lit(False)
    return predicate | F.col(column).isNull() if None in value_set else predicate


def sql_literal(value: object) -> str:
    """Format a value as an escaped SQL string literal, or NULL for ``None``."""
    if value is None:
        return "NULL"
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"

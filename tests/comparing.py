"""Helpers for comparing results regardless of row order and time zone."""

from collections import Counter
from contextlib import redirect_stdout
from datetime import UTC, datetime
from io import StringIO
from pathlib import Path
from urllib.parse import unquote, urlparse

import duckdb
from pyspark.sql import DataFrame

from forgepulse.registry import get_equivalent_sql
from forgepulse.warehouse.tables import Table


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, with timestamps normalized to naive UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    return [
        tuple(map(_normalize_to_utc, row))
        for row in zip(*(column.to_pylist() for column in table))
    ]


def assert_rows_equal(actual: DataFrame | list, expected: DataFrame | list) -> None:
    actual = _to_multiset(actual)
    expected = _to_multiset(expected)
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not unexpected and not missing
    ), f"surplus: {unexpected[:5]}\nmissing: {missing[:5]}"


def run_sql(data_dir: str, sql: str) -> list[tuple]:
    return _build_duckdb_relation(data_dir, sql).fetchall()


def assert_matches_sql(spark, query, data_dir: str) -> None:
    result_df = query(spark, data_dir)
    expected = _build_duckdb_relation(data_dir, get_equivalent_sql(query))
    assert result_df.columns == list(expected.columns)
    assert_rows_equal(result_df, expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final plan if the DataFrame has been collected."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def local_path(uri: str) -> str:
    return unquote(urlparse(uri).path)


def list_data_files(table: Table) -> set[str]:
    return set(map(local_path, table.read().inputFiles()))


def _build_duckdb_relation(data_dir: str, sql: str):
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection.sql(sql)


def _normalize_to_utc(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _to_multiset(rows: DataFrame | list) -> Counter:
    def normalize_value(value):
        if isinstance(value, float):
            return float(f"{value:.10g}")
        return (
            repr(value) if isinstance(value, list | dict) else _normalize_to_utc(value)
        )

    rows = collect_rows(rows) if isinstance(rows, DataFrame) else rows
    return Counter(tuple(map(normalize_value, row)) for row in rows)

"""Finding the ready-made queries: the public functions of each package's ``queries`` module."""

import inspect
import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "operators",
    "sources",
    "warehouse",
    "plans",
    "reports",
    "quality",
    "streaming",
    "graph",
    "sketches",
    "models",
)

# Subqueries that SQL files use by name. Each may use those above it.
_SHARED_SQL = (
    ("sources", "timeline"),
    ("sources", "download_lines"),
    ("sources", "hourly_events"),
    ("sources", "archive_events"),
    ("operators", "declared_bots"),
    ("operators", "contribution_counts"),
    ("operators", "session_events"),
    ("reports", "pull_request_actions"),
)


def get_all_queries() -> dict[str, Query]:
    """Every query by name. Each takes a session and the folder that holds the data sets."""
    return {
        name: query
        for package in PACKAGES
        for name, query in get_package_queries(f"forgepulse.{package}").items()
    }


def get_package_queries(package: str) -> dict[str, Query]:
    """The queries of one package by name."""
    module = import_module(f"{package}.queries")
    return {
        name: value
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    }


def get_equivalent_sql(query: Query) -> str | None:
    """Plain DuckDB SQL that gives the same rows as a query; ``None`` if SQL cannot state them.

    The SQL lies in the ``sql`` folder beside the query and sees each data set under its name.
    """
    package, _, _ = query.__module__.rpartition(".")
    sql = _read_sql(package, query.__name__) if package else None
    if sql is None:
        return None
    views: list[str] = []
    for package, name in reversed(_SHARED_SQL):
        if any(re.search(rf"\b{name}\b", text) for text in [sql, *views]):
            views.insert(0, f"{name} AS (\n{_read_sql(f'forgepulse.{package}', name)})")
    return f"WITH {', '.join(views)}\nSELECT * FROM (\n{sql})" if views else sql


def _read_sql(package: str, name: str) -> str | None:
    file = resources.files(package) / "sql" / f"{name}.sql"
    return file.read_text(encoding="utf-8") if file.is_file() else None

"""Builders for small test inputs. All accounts, addresses and events are synthetic."""

import gzip
import json
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from forgepulse.schemas import INTEGER, record
from forgepulse.session import create_local_df
from forgepulse.sources.archives import filter_hourly_files
from forgepulse.sources.datasets import ARCHIVE_LINES, TIMELINE_EVENTS

NOON = "2022-04-01 12:00"


def at(timestamp: str) -> datetime:
    """Parse an ISO timestamp into a naive UTC datetime, matching ``collect_rows`` output."""
    return datetime.fromisoformat(timestamp)


def april(day: int) -> date:
    return date(2022, 4, day)


def event(
    when: str | datetime | None = NOON,
    kind: str | None = "PushEvent",
    user: int | None = 1,
    repo: int | None = 10,
    *,
    login: str | None = None,
    avatar: str | None = None,
    **fields,
) -> dict:
    """Build a typed event, archived in the hour it was created unless overridden by ``fields``."""
    created_at = at(when) if isinstance(when, str) else when
    delivered_at = created_at or at(NOON)
    return {
        "type": kind,
        "actor": {"id": user, "login": login or f"user{user}", "avatar_url": avatar},
        "repo": {"id": repo, "name": f"owner/repo{repo}"},
        "created_at": created_at and created_at.replace(tzinfo=UTC),
        "archive_date": delivered_at.date(),
        "archive_hour": delivered_at.hour,
        **fields,
    }


def timeline(spark: SparkSession, events: Iterable[dict]) -> DataFrame:
    table = pa.Table.from_pylist(list(events), to_arrow_schema(TIMELINE_EVENTS.schema))
    return spark.createDataFrame(table, TIMELINE_EVENTS.schema)


def line(
    when: str | None = NOON, kind: str = "PushEvent", user: int = 1, **fields
) -> str:
    """Build an event serialized as a JSON archive line."""
    return json.dumps(
        {
            "id": "1",
            "type": kind,
            "actor": {"id": user, "login": f"user{user}"},
            "repo": {"id": 10},
            "created_at": when and f"{at(when).isoformat()}Z",
            **fields,
        }
    )


def download(spark: SparkSession, files: Mapping[str, Iterable[str]]) -> DataFrame:
    """Create a DataFrame of (file_name, line) rows."""
    rows = [(name, text) for name, lines in files.items() for text in lines]
    return create_local_df(spark, rows, ARCHIVE_LINES.schema)


def hourly(spark: SparkSession, files: Mapping[str, Iterable[str]]) -> DataFrame:
    """Create a DataFrame of hourly archive lines. Keys of ``files`` omit the ``.json.gz`` extension."""
    return filter_hourly_files(
        download(spark, {f"{name}.json.gz": lines for name, lines in files.items()})
    )


def write_gzip(path: Path, lines: Iterable[str]) -> Path:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress("".join(f"{text}\n" for text in lines).encode()))
    return path


def create_links_df(spark: SparkSession, links: Iterable[tuple[int, int]]) -> DataFrame:
    return create_local_df(
        spark, sorted(links), record(user_id=INTEGER, repo_id=INTEGER)
    )

"""Small synthetic datasets that cover the edge cases the schemas allow.

Keys are skewed (one account and one repository each hold a third of the rows), timestamps fall on
and around boundaries, any field can be null, and lines and payloads are deliberately corrupted.
"""

import json
import random
from datetime import UTC, date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from forgepulse.sources.datasets import ALL_DATASETS

EVENT_TYPES = [
    *["PushEvent", "PullRequestEvent", "WatchEvent"] * 3,
    *["IssuesEvent", "IssueCommentEvent"] * 2,
    *["ForkEvent", "CreateEvent", "pushevent", "WatchEvent ", "", None],
]
DAYS = [
    "03-31",
    "04-01",
    "04-01",
    "04-01",
    "04-02",
    "04-03",
    "04-08",
    "04-30",
    "05-01",
    "05-20",
]
OUT_OF_RANGE_TIMES = [
    "1969-12-31 23:59:59.5",
    "1970-01-01 00:00",
    "2021-04-01 12:00",
    "2022-06-01 00:00",
]
BAD_FILE_NAMES = [
    "2022-04-30-7.json.gz.tmp",
    "2022-04-30-07.json.gz",
    "2022-02-30-1.json.gz",
    "../x",
]
BAD_LINES = [
    "",
    " \t",
    "null",
    "[]",
    '[{"id":"1"},{"id":"2"}]',
    "7",
    "busy",
    '{"id":"1"} x',
    "{}",
]
BAD_TIMES = [
    "",
    "soon",
    "2022",
    "2022-04-30",
    "2022-02-30T00:00:00Z",
    1651276800,
    {"at": 1},
]


def write_datasets(folder: Path, rows_by_dataset: dict[str, list[dict]]) -> str:
    """Write every dataset as Parquet, using an empty table where no rows are given."""
    for dataset in ALL_DATASETS:
        table = pa.Table.from_pylist(
            rows_by_dataset.get(dataset.name, []), to_arrow_schema(dataset.schema)
        )
        pq.write_table(table, folder / f"{dataset.name}.parquet")
    return str(folder)


class EdgeCaseDataGenerator(random.Random):
    def data_sets(self) -> dict[str, list[dict]]:
        first_download = self.lines(400, ["04-29", "04-30", "05-01", "05-03"])
        first_download.append({"file_name": "2022-05-04-5.json.gz", "line": " "})
        overlapping_rows = [
            row for row in first_download if "04-30" in row["file_name"]
        ][10:]
        second_download = [*overlapping_rows, *self.lines(40, ["04-30", "05-02"])]
        second_download.append({"file_name": "2022-05-03-0.json.gz", "line": ""})
        return {
            "timeline_events": self.with_repeats(
                [self.delivery() for _ in range(1500)]
            ),
            "archive_lines": self.with_repeats(first_download),
            "refetched_lines": self.with_repeats(second_download),
            "stored_activity": self.with_repeats([self.activity() for _ in range(200)]),
            "stored_user_counts": self.with_repeats(
                [self.user_count() for _ in range(400)]
            ),
            "load_runs": [self.load_run(attempt_id) for attempt_id in range(30)],
            "account_labels": [self.label() for _ in range(60)],
            "stamped_activity": self.with_repeats([self.stamped() for _ in range(200)]),
        }

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        return [*rows, *self.choices(rows, k=len(rows) // 10)]

    def sometimes_null(self, value):
        return None if self.random() < 0.04 else value

    def key(self, count: int) -> int:
        return 7 if self.random() < 1 / 3 else self.choice([*range(-1, count), 2**40])

    def time(self) -> datetime:
        if self.random() < 0.02:
            return datetime.fromisoformat(self.choice(OUT_OF_RANGE_TIMES)).replace(
                tzinfo=UTC
            )
        return datetime.fromisoformat(f"2022-{self.choice(DAYS)}T00:00Z") + timedelta(
            hours=self.choice([0, 0, 1, 12, 23]),
            minutes=self.choice([0, 0, 15, 30, 59]),
            microseconds=self.choice([0, 0, 0, 1, -1, 500_000]),
        )

    def actor(self) -> dict:
        user_id = self.key(40)
        logins = [f"user{user_id}"] * 4 + [
            f"User{user_id}",
            f"ｕser{user_id}",
            f"🙂{user_id}",
        ]
        logins += [f"user{user_id}[bot]"] * (user_id % 9 == 0)
        return {
            "id": self.sometimes_null(user_id),
            "login": self.sometimes_null(self.choice(logins)),
            "avatar_url": self.choice(["a", "a", "a", "b", "", None]),
        }

    def payload(self) -> dict:
        number = self.choice([1, 1, 1, 2, 3, 4, 1.5, "two", None])
        email = self.choice(
            ["a@example.test", "A@example.test", "É@example.test", "é@example.test"]
        )
        commit = {
            "sha": self.choice("abcAB"),
            "author": {"email": self.sometimes_null(email)},
        }
        entries = {
            "action": self.choice(
                ["opened", "opened", "closed", "closed", "reopened", "Opened"]
            ),
            "number": number,
            "issue": self.choice(
                [{"number": number}] * 6 + ['{"number":1', [{"number": 1}]]
            ),
            "pull_request": self.choice(
                [{"merged": True}, {"merged": False}, '{"merged":true,', {}]
            ),
            "commits": self.choice(
                [[commit], [commit, 3, None, {"author": 1}], commit, [], "[{"]
            ),
            "forkee": self.choice(
                [{"id": self.randrange(90)}] * 6 + [{"id": None}, "{"]
            ),
        }
        return {
            key: self.sometimes_null(value)
            for key, value in entries.items()
            if self.random() < 0.9
        }

    def event(self) -> dict:
        repo_id = self.key(30)
        fields = {
            "id": str(self.key(600)),
            "type": self.choice(EVENT_TYPES),
            "actor": self.actor(),
            "repo": {
                "id": self.sometimes_null(repo_id),
                "name": self.choice(["o/a", "o/B", None]),
            },
            "org": self.choice(
                [None, None, {"id": repo_id % 3, "login": "org"}, {"id": None}]
            ),
            "payload": self.payload(),
            "public": self.random() < 0.9,
            "created_at": self.time(),
        }
        return {name: self.sometimes_null(value) for name, value in fields.items()}

    def delivery(self) -> dict:
        event = self.event()
        delay = timedelta(hours=self.choice([0, 0, 0, 0, 1, 2, 3, 24, 25, 900, -1]))
        delivered_at = max(
            (event["created_at"] or self.time()) + delay,
            datetime(2022, 3, 1, tzinfo=UTC),
        )
        payload = event["payload"] and {
            key: value if isinstance(value, str | None) else json.dumps(value)
            for key, value in event["payload"].items()
        }
        archive_partition = {
            "archive_date": delivered_at.date(),
            "archive_hour": delivered_at.hour,
        }
        return {**event, "payload": payload, **archive_partition}

    def lines(self, count: int, days: list[str]) -> list[dict]:
        file_names = [
            f"2022-{day}-{hour}.json.gz" for day in days for hour in (0, 1, 9, 10, 22)
        ]
        return [
            {
                "file_name": self.choice(file_names * 4 + BAD_FILE_NAMES),
                "line": self.line(),
            }
            for _ in range(count)
        ]

    def line(self) -> str:
        event = self.event()
        if self.random() < 0.1:
            event["created_at"] = self.choice(BAD_TIMES)
        elif event["created_at"]:
            tz = timezone(timedelta(minutes=self.choice([0, 330, -420])))
            event["created_at"] = event["created_at"].astimezone(tz).isoformat()
        if self.random() < 0.1:
            event[self.choice(["actor", "repo", "public", "payload", "extra"])] = (
                self.choice(["text", [1, {"id": 2}], {"id": "seven", "login": "kept"}])
            )
        text = json.dumps(event, ensure_ascii=self.random() < 0.5)
        truncated = text[: self.randrange(1, len(text))]
        return self.choice(
            [text] * 12 + [f" {text}\t", f"{text}\r", truncated, self.choice(BAD_LINES)]
        )

    def activity(self) -> dict:
        event = self.event()
        created_at = event["created_at"]
        return {
            "created_at": self.sometimes_null(created_at),
            "event_type": event["type"],
            "user": event["actor"],
            "repo": event["repo"],
            "day": self.sometimes_null(created_at and created_at.date().isoformat()),
            "hour": self.sometimes_null(created_at and created_at.hour),
            "weekday": self.sometimes_null(created_at and f"{created_at:%A}"),
        }

    def stamped(self) -> dict:
        day = self.randint(1, 4)
        load_metadata = {
            "archive_date": date(2022, 4, day),
            "attempt": self.randint(1, day),
        }
        return {**self.activity(), **load_metadata}

    def user_count(self) -> dict:
        actor = self.actor()
        return {
            "day": self.sometimes_null(self.time().date()),
            "user_id": actor["id"],
            "username": actor["login"],
            "avatar_url": actor["avatar_url"],
            "event_type": self.choice(EVENT_TYPES),
            "count": self.choice([0, 1, 1, 2, 2**33]),
        }

    def load_run(self, attempt_id: int) -> dict:
        return {
            "attempt_id": attempt_id,
            "logical_date": date(2022, 4, 10) + timedelta(self.randrange(25)),
            "attempt": 1,
            "outcome": self.choice(["success", "failed", "Success", "running", None]),
        }

    def label(self) -> dict:
        return {
            "login": f"user{self.key(50)}",
            "is_automated": self.choice([True, False, False, None]),
            "labelled_at": self.time(),
        }

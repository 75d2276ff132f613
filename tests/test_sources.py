import gzip
import json
from datetime import date

import pytest
from pyspark.sql import functions as F

from forgepulse.functions.filters import date_in
from forgepulse.schemas import EVENT
from forgepulse.session import session_settings
from forgepulse.sources import archives, queries, raw_area
from forgepulse.sources.archives import (
    filter_hourly_files,
    read_archives,
    read_hourly_files,
)
from forgepulse.sources.datasets import ARCHIVE_LINES
from forgepulse.sources.discovery import discover_paths, read_with_inferred_schema
from forgepulse.sources.downloads import read_hourly_lines
from forgepulse.sources.events import parse_events, explode_payload_entries
from forgepulse.sources.packing import write_daily_objects, write_hourly_files
from forgepulse.sources.raw_area import RawArea
from tests.awkward_data import write_datasets
from tests.builders import NOON, april, at, download, hourly, line, write_gzip
from tests.comparing import assert_rows_equal, get_physical_plan, collect_rows

# Synthetic data; the truncated, blank and non-JSON lines are intentionally malformed.
FILES = {
    "2022-04-30-2.json.gz": [
        line("2022-04-30 02:00"),
        "",
        '{"id":"9","type":',
        "a\rb é 🙂",
    ],
    "2022-04-30-10.json.gz": [line("2022-04-29 23:00")] * 2,
    "2022-05-01-0.json.gz": [line("2022-04-30 23:59"), " \t"],
}
IGNORED_FILES = {
    "2022-04-30-2.json.gz.tmp": [line()],
    "2022-04-31-2.json.gz": [line()],
    "../x": ["x"],
}
DATED_LINES = [
    (date.fromisoformat(name[:10]), text)
    for name, lines in FILES.items()
    for text in lines
]


def parse_event_rows(spark, lines, *columns):
    return collect_rows(parse_events(download(spark, {"any": lines})), *columns)


def test_invalid_field_is_null_and_other_fields_are_preserved(spark):
    lines = [
        line(actor={"id": "seven", "login": "kept"}),
        line(actor=[1, {"id": 2}]),
        line(created_at="soon", user=3_000_000_000, unknown={"deep": [1]}),
    ]
    assert parse_event_rows(
        spark, lines, "actor.id", "actor.login", "repo.id", "created_at"
    ) == [
        (None, "kept", 10, at(NOON)),
        (None, None, 10, at(NOON)),
        (3_000_000_000, "user3000000000", 10, None),
    ]


def test_string_fields_null_out_objects_and_arrays_but_keep_json_like_strings(spark):
    lines = [
        line(kind=["x"], actor={"id": 1, "login": {"z": 1}, "url": "[kept]"}),
        line(kind='["x"]', actor={"id": 2, "login": "{z"}, payload={"nested": [1]}),
        line(kind={}, actor=None),
    ]
    columns = "type", "actor.id", "actor.login", "actor.url", "payload.nested"
    assert parse_event_rows(spark, lines, *columns) == [
        (None, 1, None, "[kept]", None),
        ('["x"]', 2, "{z", None, "[1]"),
        (None, None, None, None, None),
    ]


def test_non_object_line_parses_to_one_all_null_row(spark):
    lines = [line()[:-1], line() + line(), f"[{line()},{line()}]", "[]", "null", "busy"]
    lines.append('{"id":"4b","created_at":"2022-04-25T09:30:00Z"}],"x":[1')
    assert parse_event_rows(spark, [*lines, "", " \t"], *EVENT.names) == [
        (None,) * 8
    ] * len(lines)


def test_events_match_declared_schema_and_are_parsed_once(spark):
    events_df = parse_events(spark.range(1).selectExpr("string(id) AS line"))
    assert events_df.drop("line").schema.simpleString() == EVENT.simpleString()
    assert (
        get_physical_plan(events_df.filter("id IS NOT NULL AND actor.id > 0")).count(
            "from_json"
        )
        == 1
    )


def test_write_hourly_files_preserves_lines(spark, tmp_path):
    output_dir = tmp_path / "with space"
    lines_df = download(spark, {**FILES, **IGNORED_FILES}).repartition(5)
    assert write_hourly_files(lines_df, str(output_dir)) == len(FILES)
    assert {path.name for path in tmp_path.rglob("*") if path.is_file()} == set(FILES)
    for name, lines in FILES.items():
        content = gzip.decompress((output_dir / name).read_bytes()).decode()
        assert sorted(content.removesuffix("\n").split("\n")) == sorted(lines)


def test_hourly_reader_ignores_invalid_file_names(spark, tmp_path):
    for name, lines in {**FILES, **IGNORED_FILES}.items():
        write_gzip(tmp_path / "in" / name, lines)
    lines_df = read_hourly_files(spark, str(tmp_path))
    assert_rows_equal(lines_df.select("archive_date", "line"), DATED_LINES)
    assert_rows_equal(lines_df.select("archive_hour").distinct(), [(0,), (2,), (10,)])


def test_date_filter_prunes_hourly_files(spark, tmp_path):
    write_gzip(tmp_path / "2022-04-01-0.json.gz", [line()])
    (tmp_path / "2022-04-02-0.json.gz").write_text(
        "made up for the test: this is no gzip"
    )
    lines_df = read_hourly_files(spark, str(tmp_path))
    assert lines_df.filter(date_in("archive_date", [april(1)])).count() == 1


def test_daily_objects_concatenate_hourly_files_in_order(spark, tmp_path):
    hourly_paths = [
        write_gzip(tmp_path / "hour ly" / name, lines) for name, lines in FILES.items()
    ]
    assert (
        write_daily_objects(spark, str(tmp_path / "hour ly"), str(tmp_path / "daily"))
        == 2
    )
    daily_path = tmp_path / "daily/2022/2022-04/2022-04-30.json.gz"
    assert (
        daily_path.read_bytes()
        == hourly_paths[0].read_bytes() + hourly_paths[1].read_bytes()
    )
    lines_df = read_archives(spark, str(tmp_path / "daily"))
    assert_rows_equal(lines_df.select("archive_date", "line"), DATED_LINES)


def test_date_with_hourly_and_daily_files_is_rejected_without_blocking_other_dates(
    spark, tmp_path
):
    for name in ("2022-04-01-0", "daily/2022-04-01", "2022-04-02"):
        write_gzip(tmp_path / f"{name}.json.gz", [line()])
    with pytest.raises(
        ValueError, match="both hourly files and a daily one.*2022-04-01"
    ):
        read_archives(spark, str(tmp_path))
    assert read_archives(spark, str(tmp_path), [april(2)]).count() == 1


def test_reading_truncated_archive_raises(spark, tmp_path):
    path = write_gzip(
        tmp_path / "2022-04-01.json.gz", [line(user=user) for user in range(200)]
    )
    path.write_bytes((path.read_bytes() * 2)[:-40])
    with (
        session_settings(spark, {"spark.sql.files.ignoreCorruptFiles": "true"}),
        pytest.raises(Exception, match="FAILED_READ_FILE"),
    ):
        read_archives(spark, str(path)).count()


def test_oversized_file_is_repartitioned(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archives, "MIN_BYTES_TO_SPREAD", 0)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 8)
    write_gzip(
        tmp_path / "2022-04-01-0.json.gz", [line(user=user) for user in range(800)]
    )
    write_gzip(tmp_path / "2022-04-01-1.json.gz", ["small"] * 20)
    partition_count = F.count_distinct("task")
    lines_df = read_hourly_files(spark, str(tmp_path)).withColumn(
        "task", F.spark_partition_id()
    )
    assert_rows_equal(
        lines_df.groupBy("archive_hour").agg(F.count("*"), partition_count),
        [(0, 800, 8), (1, 20, 1)],
    )


def test_explicit_file_path_is_read_regardless_of_name(spark, tmp_path):
    path = write_gzip(tmp_path / "export.json.gz", [line()])
    assert collect_rows(read_archives(spark, str(path)), "archive_date", "line") == [
        (None, line())
    ]


def test_relanding_date_overwrites_only_its_partition(spark, tmp_path):
    raw = RawArea(spark, str(tmp_path / "raw"))
    assert raw.dates() == [] and raw.events().count() == 0
    raw.land(filter_hourly_files(download(spark, FILES)))
    assert_rows_equal(raw.lines(), DATED_LINES)
    assert list(tmp_path.glob("raw/year=2022/month=05/archive_date=2022-05-01/*.gz"))

    raw.land(hourly(spark, {"2022-04-30-5": ["new"]}))
    assert_rows_equal(raw.lines(), [(april(30), "new"), *DATED_LINES[-2:]])


def test_raw_area_prunes_partitions_by_archive_date(spark, tmp_path):
    raw = RawArea(spark, str(tmp_path))
    raw.land(filter_hourly_files(download(spark, FILES)))
    events_df = raw.events([date(2022, 5, 1), date(2022, 5, 2)])
    assert collect_rows(events_df, "created_at") == [(at("2022-04-30 23:59"),)]
    assert all("archive_date=2022-05-01" in path for path in events_df.inputFiles())


def test_large_date_partition_is_split_into_multiple_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(raw_area, "LINES_PER_FILE", 10)
    RawArea(spark, str(tmp_path)).land(
        hourly(spark, {"2022-04-01-0": ["x"] * 35}).coalesce(1)
    )
    assert len(list(tmp_path.rglob("part-*.gz"))) == 4


def test_payload_values_preserve_source_text(spark):
    payload = '{"a":1.50,"b":1e3,"c":-0,"d":"1.50 \\u00e9","e":null,"f":true,"g":[1,{"k":2.0}]}'
    lines = [
        f'{{"id":"1","payload":{text}}}'
        for text in (payload, "{}", "null", "[1]", '"x"')
    ]
    entries_df = explode_payload_entries(
        download(spark, {"any": [*lines, '{"payload":{"z":-0}}']})
    )
    assert_rows_equal(
        entries_df.select("payload_key", "scalar_value", "json_value"),
        [
            ("a", "1.50", None),
            ("b", "1e3", None),
            ("c", "-0", None),
            ("d", "1.50 é", None),
            ("e", None, None),
            ("f", "true", None),
            ("g", None, '[1,{"k":2.0}]'),
            ("z", "-0", None),
        ],
    )


def parse_json_records(lines_df):
    for (text,) in collect_rows(lines_df, "line"):
        try:
            value = json.loads(text)
        except ValueError:
            continue
        if isinstance(value, dict):
            yield value


def test_payload_entries_match_python_reference(spark, any_data):
    def to_value_columns(value):
        if isinstance(value, str | None):
            return (None, value) if value and value[0] in "{[" else (value, None)
        return to_value_columns(
            json.dumps(value, separators=(",", ":"), ensure_ascii=False)
        )

    expected = [
        (record.get("id"), record.get("type"), key, *to_value_columns(value))
        for record in parse_json_records(read_hourly_lines(spark, any_data))
        if isinstance(record.get("payload"), dict)
        for key, value in record["payload"].items()
    ]

    def normalize_json(rows):
        for *other_values, json_text in rows:
            try:
                yield *other_values, json_text and json.dumps(json.loads(json_text))
            except ValueError:
                yield *other_values, json_text

    actual = collect_rows(queries.payload_as_map(spark, any_data))
    assert_rows_equal(list(normalize_json(actual)), list(normalize_json(expected)))


def test_inferred_types_are_merged_across_lines(spark):
    lines = [
        '{"n":1,"mixed":{"below":1},"empty":[],"never":{},"late":{},"nil":null,"a":{"b":{}}}',
        '{"n":1.0,"N":true,"mixed":"x","late":{"k":[[1]]},"list":[{}],"blank":"","big":1e3}',
        '{"blank":1,"huge":123456789012345678901234567890123456789012}',
        '{"cut":1',
    ]
    assert dict(collect_rows(discover_paths(download(spark, {"any": lines})))) == {
        **dict.fromkeys(["n", "big"], "double"),
        **dict.fromkeys(["mixed", "empty[]", "nil", "blank"], "string"),
        **dict.fromkeys(["empty", "late.k", "late.k[]", "list"], "array"),
        **dict.fromkeys(["late", "a"], "struct"),
        **dict.fromkeys(["late.k[][]", "huge"], "bigint"),
        "N": "boolean",
    }


def test_discovered_paths_match_python_reference(spark, any_data):
    def infer_field_types(prefix, records):
        for key in {key for record in records for key in record}:
            yield from infer_path_types(
                prefix + key, [record.get(key) for record in records]
            )

    def infer_path_types(path, values):
        values = [value for value in values if value is not None]
        value_types = set(map(type, values))
        if value_types == {dict}:
            yield from [(path, "struct")] * any(values)
            yield from infer_field_types(f"{path}.", values)
        elif value_types == {list}:
            yield path, "array"
            yield from infer_path_types(
                f"{path}[]", [item for value in values for item in value]
            )
        elif value_types in ({float}, {int, float}):
            yield path, "double"
        else:
            yield path, (
                "bigint"
                if value_types == {int}
                else "boolean" if value_types == {bool} else "string"
            )

    expected = infer_field_types(
        "", list(parse_json_records(ARCHIVE_LINES.read(spark, any_data)))
    )
    assert_rows_equal(queries.infer_event_schema(spark, any_data), list(expected))


def test_inferred_schema_exposes_nested_payload_fields(spark, tmp_path):
    lines = [line(payload={"size": 2}), line(payload={"issue": {"number": 5}})]
    write_gzip(tmp_path / "2022-04-01-0.json.gz", lines)
    events_df = read_with_inferred_schema(spark, str(tmp_path))
    assert_rows_equal(
        events_df.select("payload.size", "payload.issue.number"), [(2, None), (None, 5)]
    )


def test_inferred_fields_are_counted_at_any_depth(spark, tmp_path):
    lines = [
        '{"a":{"b.c":1,"d":[1]},"A":"x"}',
        '{"a":{"b.c":null,"d":[]}}',
        "",
        '{"cut":',
    ]
    rows = [{"file_name": "2022-04-01-0.json.gz", "line": text} for text in lines]
    assert_rows_equal(
        queries.scan_json_inferred(
            spark, write_datasets(tmp_path, {"archive_lines": rows})
        ),
        [
            ("A", "string", 1),
            ("a.b.c", "bigint", 1),
            ("a.d", "array<bigint>", 2),
            ("_corrupt_record", "string", 1),
        ],
    )


def test_inferred_and_fixed_schemas_agree_on_sample_data(
    spark, sample_data, empty_data
):
    non_null_counts = dict(
        collect_rows(queries.scan_json_inferred(spark, sample_data), "field", "filled")
    )
    fields = ["actor.id", "org.login", "payload.size"]
    events_df = parse_events(read_hourly_lines(spark, sample_data))
    assert [non_null_counts[name] for name in fields] == list(
        events_df.agg(*map(F.count, fields)).first()
    )
    assert queries.scan_json_inferred(spark, empty_data).isEmpty()

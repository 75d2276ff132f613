import json
from datetime import date

import pytest
from pyspark.sql import functions as F

from forgepulse.functions import archive_names, json_text, utc
from forgepulse.periods import Period
from forgepulse.schemas import ACTOR, BOOLEAN, TEXT, record
from forgepulse.session import create_local_df
from tests.builders import april, at, event, timeline
from tests.comparing import collect_rows


def evaluate(spark, column_fn, texts):
    df = create_local_df(spark, [(text,) for text in texts], record(text=TEXT))
    return dict(collect_rows(df.select("text", column_fn(F.col("text")))))


def test_calendar_fields_use_utc(spark):
    timestamps = [
        "2022-04-01 00:00",
        "2022-04-02 23:59:59.999999",
        "1969-12-31 23:59:59.5",
        None,
    ]
    calendar_df = timeline(spark, map(event, timestamps)).select(
        utc.event_day("created_at"),
        utc.event_hour("created_at"),
        utc.event_weekday("created_at"),
        utc.week_start(utc.event_date("created_at")),
    )
    assert collect_rows(calendar_df) == [
        ("2022-04-01", 0, "Friday", date(2022, 3, 28)),
        ("2022-04-02", 23, "Saturday", date(2022, 3, 28)),
        ("1969-12-31", 23, "Wednesday", date(1969, 12, 29)),
        (None, None, None, None),
    ]


def test_day_to_date_returns_null_for_invalid_input(spark):
    expected = {"2022-04-01": april(1), "2022-04-31": None, "": None, None: None}
    assert evaluate(spark, utc.day_to_date, expected) == expected


def test_parse_instant_accepts_only_valid_iso_timestamps(spark):
    expected = {
        "2022-04-25T09:30:00Z": at("2022-04-25 09:30"),
        "2022-04-25T09:30:00": at("2022-04-25 09:30"),
        "2022-04-25T09:30:00.123456789Z": at("2022-04-25 09:30:00.123456"),
        "2022-04-25T01:30:00+02:00": at("2022-04-24 23:30"),
        "2022-04-25T01:30:00-0530": at("2022-04-25 07:00"),
        "2022-04-25T09:30Z": at("2022-04-25 09:30"),
        "2022-04-25T09-02": at("2022-04-25 11:00"),
        "2022-04-25T09:30:00,5Z": at("2022-04-25 09:30:00.5"),
        "20220425T093000Z": at("2022-04-25 09:30"),
        "20220425T093000.25+0100": at("2022-04-25 08:30:00.25"),
        "2022-04-25T9:30Z": None,
        **dict.fromkeys(["2022-04-25T09:", "2022-0425T0930Z", "20220230T000000Z"]),
        **dict.fromkeys(
            ["", "now", "2022", "2022-04-25", "09:30:00", "1650879000", None]
        ),
        **dict.fromkeys(
            ["2022-02-30T00:00:00Z", "2022-04-25T25:00:00Z", "2022-04-25T09:30:00Z\n"]
        ),
    }
    assert evaluate(spark, json_text.parse_instant, expected) == expected


def test_hourly_file_names_require_valid_date_and_unpadded_hour(spark):
    valid = {
        "2022-04-01-0.json.gz": april(1),
        "2024-02-29-23.json.gz": date(2024, 2, 29),
    }
    stems = [
        "2022-04-01-00",
        "2022-04-01-24",
        "2022-02-29-1",
        "2022-4-1-1",
        "2022-04-01",
        "x",
    ]
    invalid = [f"{stem}.json.gz" for stem in stems]
    invalid += ["2022-04-01-0.json.gz.tmp", "a/2022-04-01-0.json.gz"]
    expected = {**valid, **dict.fromkeys(invalid)}
    assert evaluate(spark, archive_names.hourly_file_date, expected) == expected


def test_parse_json_accepts_only_single_complete_object(spark):
    # Corrupt a synthetic record by truncating it and by deleting or duplicating characters.
    valid_json = '{"id":"1","actor":{"id":12,"login":"a\\"b"},"other":[1,{"k":null}],"public":true}'
    texts = {
        valid_json,
        valid_json + valid_json,
        f"{valid_json},{valid_json}",
        f"[{valid_json}]",
        valid_json.replace('"', "'"),
    }
    texts |= {
        valid_json + tail
        for tail in ('],"x":[1', ',null],"x":[1', '],"reached_end":true}')
    }
    for index in range(len(valid_json)):
        head, tail = valid_json[:index], valid_json[index:]
        texts |= {head, tail, head + tail[1:], head + tail[0] + tail}

    def is_json_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    schema = record(id=TEXT, actor=ACTOR, public=BOOLEAN)
    accepted = evaluate(
        spark, lambda text: json_text.parse_json(text, schema).isNotNull(), texts
    )
    assert accepted == {text: is_json_object(text) for text in texts}


def test_json_shape_preserves_keys_and_types_but_normalizes_values(spark):
    text = '{"k1\\":false": "a\\": 7", "n": [":", "x", {"i": -10, "f": 2.50e3, "b": false}]}'
    shape = evaluate(spark, json_text.json_shape, [text])[text]
    assert shape == '{"k1\\":false":"0", "n": [":", "x", {"i":0, "f":0.5e3, "b":true}]}'


def test_large_json_is_processed_without_truncation(spark):
    text = json.dumps({"body": 'a"\n' * 200_000, "items": ["x"] * 50_000, "size": 1.5})
    quoted = evaluate(spark, json_text.quote_numbers, [text])[text]
    assert json.loads(quoted) == {**json.loads(text), "size": "1.5"}
    shape = evaluate(spark, json_text.json_shape, [text])[text]
    assert json.loads(shape) == {"body": "0", "items": ["x"] * 50_000, "size": 0.5}


def test_period_bounds_are_inclusive(spark):
    february = Period.month(2024, 2)
    assert (february.last, len(february.dates())) == (date(2024, 2, 29), 29)
    assert february.hours(spark).count() == 29 * 24
    assert [day for (day,) in collect_rows(february.days(spark))] == february.dates()
    with pytest.raises(ValueError, match="before it starts"):
        Period(april(2), april(1))

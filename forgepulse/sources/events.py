"""Parse JSON lines into typed events, consistently across tables, files and streams.

Blank lines are skipped and every other line yields exactly one event. If a line is not a JSON
object, all its fields are null. Missing or invalid fields are null, and unknown keys are ignored.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.functions.json_text import (
    is_blank,
    parse_instant,
    parse_json,
    nullify_non_scalars_sql,
)
from forgepulse.functions.payload import is_nested, restore_number_literals
from forgepulse.schemas import EVENT, TEXT, record

EVENT_FIELDS = tuple(EVENT.names)


def with_parsed_record(
    lines: DataFrame, fields: Sequence[str] = EVENT_FIELDS
) -> DataFrame:
    """Parse ``line`` into a ``record`` struct, which is null if the line is not a JSON object.

    ``created_at`` is left as a string. The parser skips fields that are not requested, which
    avoids parsing most of each line when the payload is not needed.
    """
    field_types = {name: EVENT[name].dataType for name in fields}
    raw_types = {
        name: TEXT if name == "created_at" else data_type
        for name, data_type in field_types.items()
    }
    parsed = parse_json(F.col("line"), record(**raw_types))
    validation_sql = nullify_non_scalars_sql("event", "line", record(**field_types))
    # Using a generator stops the optimizer from duplicating the parse in downstream filters.
    return lines.withColumn("record", F.array(parsed)).withColumn(
        "record", F.expr(f"explode(transform(record, event -> {validation_sql}))")
    )


def unpack_record(df: DataFrame) -> DataFrame:
    """Flatten ``record`` into top-level columns, typed according to the event schema."""
    unpacked = df.select("*", "record.*").drop("record")
    if "created_at" not in unpacked.columns:
        return unpacked
    return unpacked.withColumn("created_at", parse_instant(F.col("created_at")))


def parse_events(lines: DataFrame, fields: Sequence[str] = EVENT_FIELDS) -> DataFrame:
    """Parse each non-blank ``line`` into the requested event fields, keeping the input columns."""
    return unpack_record(
        with_parsed_record(lines.filter(~is_blank(F.col("line"))), fields)
    )


def explode_payload_entries(lines: DataFrame) -> DataFrame:
    """Return one row per line and payload key, with scalars and nested JSON in separate columns."""
    events = parse_events(lines, ("id", "type", "payload"))
    payload = restore_number_literals(F.col("payload"), F.col("line"))
    value = F.col("value")
    return events.select("id", "type", F.explode(payload)).select(
        F.col("id").alias("event_id"),
        F.col("type").alias("event_type"),
        F.col("key").alias("payload_key"),
        F.when(~is_nested(value), value).alias("scalar_value"),
        F.when(is_nested(value), value).alias("json_value"),
    )

"""Accessors for event payloads, stored as string maps because their schema varies by event type."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from forgepulse.functions.json_text import parse_json, quote_numbers
from forgepulse.schemas import PAYLOAD, record

# Matches the JSON parser's output for number literals it may normalize, such as 1.50, 1e3 and -0.
_NORMALIZED_NUMBER_PATTERN = r'\A(?:-?\d+\.\d+(?:E-?\d+)?|"-?Infinity")\z'


def payload_text(key: str) -> Column:
    """Return a payload value, or null if the key is missing."""
    return F.try_element_at("payload", F.lit(key))


def payload_integer(key: str) -> Column:
    """Return a payload value as a 64-bit integer, or null if it is not one."""
    text = payload_text(key)
    return F.when(text.rlike(r"\A-?\d+\z"), text.try_cast("long"))


def payload_field(key: str, field: str, data_type: DataType) -> Column:
    """Extract a field from a JSON object in the payload; null if it cannot be parsed."""
    return parse_json(payload_text(key), record(**{field: data_type}))[field]


def restore_number_literals(payload: Column, line: Column) -> Column:
    """Restore a payload's top-level numbers to their original literals in ``line``.

    Parsing normalizes ``1.50`` to ``1.5``. The few lines that may be affected are reparsed with
    their numbers quoted. Nested objects and arrays keep the text from the first parse.
    """
    values = F.map_values(payload)
    needs_reparse = F.exists(
        values,
        lambda value: value.rlike(_NORMALIZED_NUMBER_PATTERN)
        | ((value == "0") & line.rlike(r":\s*-0")),
    )
    quoted_payload = parse_json(quote_numbers(line), record(payload=PAYLOAD))["payload"]
    restored = F.map_zip_with(
        payload,
        quoted_payload,
        lambda _, parsed, literal: F.when(is_nested(parsed), parsed).otherwise(literal),
    )
    return F.when(needs_reparse, restored).otherwise(payload)


def is_nested(value: Column) -> Column:
    """Check whether a payload value is a serialized JSON object or array."""
    return value.startswith("{") | value.startswith("[")

"""Strict JSON parsing. Malformed input yields null instead of failing the job."""

from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from forgepulse.schemas import BOOLEAN, TEXT, extend_schema, record

# The contents of a JSON string. Possessive quantifiers avoid regex stack overflows on long input.
_STRING_BODY = r'[^"\\]*+(?:\\.[^"\\]*+)*+'

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_LOCAL_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"

# ISO 8601 extended and basic formats, with optional minutes, seconds and fractional seconds.
_ISO_TIMESTAMP_PATTERN = (
    r"\A(?:(\d{4})-(\d\d)-(\d\d)T(\d\d)(?::(\d\d)(?::(\d\d)(?:[.,](\d+))?)?)?"
    r"|(\d{4})(\d\d)(\d\d)T(\d\d)(?:(\d\d)(?:(\d\d)(?:[.,](\d+))?)?)?)"
    rf"({_UTC_OFFSET_PATTERN}?)\z"
)

# The sentinel key is random so that input data cannot forge it.
_SENTINEL = f"seal{uuid4().hex[:12]}"


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only spaces and tabs."""
    return line.rlike(r"\A[ \t]*+\z")


def parse_json(text: Column, schema: DataType) -> Column:
    """Parse text with the given schema; null unless it is exactly one complete JSON value.

    A field with a type mismatch becomes null without affecting other fields. ``from_json`` alone
    cannot distinguish this from a syntax error, which also gives a partial result, and it ignores
    trailing content. The text is therefore wrapped in an array with a sentinel element, followed
    by an end flag. Both parse in their expected positions only if the text is well formed and does
    not break out of the array, so one parse is enough. ``schema`` is a struct or array of structs.
    """
    is_array = isinstance(schema, ArrayType)
    extended_schema = extend_schema(
        schema.elementType if is_array else schema, **{_SENTINEL: BOOLEAN}
    )
    sentinel_json = f'{{"{_SENTINEL}":true}}'
    if is_array:
        extended_schema = ArrayType(extended_schema)
        sentinel_json = f"[{sentinel_json}]"
    envelope = F.from_json(
        F.concat(
            F.lit(f'{{"{_SENTINEL}":['),
            text,
            F.lit(f',{sentinel_json}],"reached_end":true}}'),
        ),
        record(**{_SENTINEL: ArrayType(extended_schema)}, reached_end=BOOLEAN),
        _STRICT_JSON_OPTIONS,
    )

    def unwrap_value(parsed: Column) -> Column:
        value, sentinel = (F.get(parsed[_SENTINEL], index) for index in range(2))
        if is_array:
            value = F.transform(value, lambda element: element.dropFields(_SENTINEL))
            sentinel = F.get(sentinel, 0)
        else:
            value = value.dropFields(_SENTINEL)
        return F.when(parsed["reached_end"] & sentinel[_SENTINEL], value)

    # Bind the result to a lambda variable so its three references share a single parse.
    return F.transform(F.array(envelope), unwrap_value)[0]


def parse_json_objects(text: Column, element_schema: StructType) -> Column:
    """Parse a JSON array into an array of structs, with null for non-object elements."""
    schema = ArrayType(element_schema)
    # The typed parser is faster, but rejects the whole array at the first mismatched element.
    variant_fallback = F.try_variant_get(
        F.try_parse_json(text), "$", schema.simpleString()
    )
    return F.coalesce(parse_json(text, schema), variant_fallback)


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset; null if invalid.

    A plain cast would also accept a bare year or date, and would use the session time zone.
    """
    extended_format = F.regexp_replace(
        text, _ISO_TIMESTAMP_PATTERN, "$1$8-$2$9-$3$10T$4$11:$5$12:$6$13.$7$14$15"
    )
    # Default missing time fields to zero and a missing offset to UTC.
    normalized = F.regexp_replace(
        F.regexp_replace(extended_format, r"(?<=[:.])(?!\d)", "00"), r"\.\d+\z", "$0Z"
    )
    is_canonical = text.rlike(_LOCAL_TIMESTAMP_PATTERN + _UTC_OFFSET_PATTERN + r"\z")
    return (
        F.when(is_canonical, text)
        .when(text.rlike(_ISO_TIMESTAMP_PATTERN), normalized)
        .try_cast("timestamp_ltz")
    )


def nullify_non_scalars_sql(struct_expr: str, text: str, schema: StructType) -> str:
    """Build SQL that nulls string fields holding non-scalars in a struct parsed from ``text``.

    The parser returns objects and arrays as JSON text, indistinguishable from a string that starts
    with a bracket. Only the rare rows with such a field are reparsed to resolve the ambiguity.
    """
    reparse_conditions = []

    def build_field_sql(path: str, data_type: DataType) -> str:
        if isinstance(data_type, StructType):
            field_exprs = {
                field.name: build_field_sql(f"{path}.{field.name}", field.dataType)
                for field in data_type
            }
            fields = ", ".join(f"'{name}', {sql}" for name, sql in field_exprs.items())
            return f"IF({struct_expr}{path} IS NULL, NULL, named_struct({fields}))"
        if data_type != TEXT:
            return struct_expr + path
        reparse_conditions.append(
            f"startswith({struct_expr}{path}, '{{') OR startswith({struct_expr}{path}, '[')"
        )
        json_expr = f"to_json(try_variant_get(try_parse_json({text}), '${path}'))"
        return f"IF(left({json_expr}, 1) IN ('{{', '['), NULL, {struct_expr}{path})"

    cleaned_expr = build_field_sql("", schema)
    return (
        f"IF({' OR '.join(reparse_conditions)}, {cleaned_expr}, {struct_expr})"
        if reparse_conditions
        else struct_expr
    )


def quote_numbers(text: Column) -> Column:
    """Quote every number in valid JSON text, preserving the exact literal."""
    next_number_pattern = rf'\G((?:"{_STRING_BODY}"|[^"\d-]++)*+)([\d.eE+-]++)'
    return F.regexp_replace(text, next_number_pattern, '$1"$2"')


def json_shape(text: Column) -> Column:
    """Replace most values in valid JSON text with placeholders, preserving keys and types."""
    # A quote after a letter or digit can only close a string, so with a colon it ends a key.
    key_end = r'":(?<=\w":)\s*+'
    string_or_number = rf'(?:("){_STRING_BODY}"|-?\d++(?:(\.\d)\d*+)?)'
    shape = F.regexp_replace(text, key_end + string_or_number, r'":$1\0$2$1')
    return F.regexp_replace(shape, key_end + "false", '":true')

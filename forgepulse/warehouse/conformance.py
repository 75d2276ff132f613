"""Schema enforcement for table writes.

``DataFrame.to`` is too permissive for a warehouse: it fills missing columns with nulls, drops
unknown columns and casts between unrelated types.
"""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    IntegerType,
    LongType,
    ShortType,
    StructType,
)

_INTEGERS_BY_WIDTH = [ByteType(), ShortType(), IntegerType(), LongType()]

# Partition column values, as strings.
Partition = tuple[str | None, ...]


class SchemaMismatchError(ValueError):
    """Data does not match the table schema. ``column`` is the offending column's dotted path."""

    def __init__(self, column: str, reason: str):
        super().__init__(f"column {column} {reason}")
        self.column = column


@dataclass(frozen=True)
class ValidatedRows:
    """A DataFrame validated against a table schema, with its row count per table partition."""

    rows: DataFrame
    partition_sizes: Mapping[Partition, int]

    @property
    def count(self) -> int:
        return sum(self.partition_sizes.values())


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Conform a DataFrame to ``schema``, or raise ``SchemaMismatchError``.

    Columns and struct fields match by exact name, in any order. Integer types may be widened.
    """
    if df.schema.simpleString() == schema.simpleString():
        return df
    return df.select(*_conform_fields(F.col, df.schema, schema, prefix=""))


def validate_rows(
    df: DataFrame, schema: StructType, partition_by: Sequence[str]
) -> ValidatedRows:
    """Enforce the schema, then check non-nullable columns and count rows per partition in one pass."""
    df = conform_to_schema(df, schema)
    required_cols = [field.name for field in schema if not field.nullable]
    partition = F.struct(*[F.col(name).cast("string") for name in partition_by])
    partition_counts = (
        df.groupBy(*partition_by)
        .agg(
            F.count("*").alias("_rows"),
            *[F.count(name).alias(name) for name in required_cols],
        )
        .select(partition.alias("_partition"), "_rows", *required_cols)
        .collect()
    )
    for name in required_cols:
        if null_count := sum(row["_rows"] - row[name] for row in partition_counts):
            raise SchemaMismatchError(
                name, f"is required, but null in {null_count} rows"
            )
    return ValidatedRows(
        df, {tuple(row["_partition"]): row["_rows"] for row in partition_counts}
    )


def _conform_fields(
    get_column: Callable[[str], Column],
    actual: StructType,
    expected: StructType,
    prefix: str,
) -> list[Column]:
    actual_names = Counter(actual.names)
    expected_names = Counter(expected.names)
    if missing := list(expected_names - actual_names):
        raise SchemaMismatchError(prefix + missing[0], "is missing")
    if unexpected := list(actual_names - expected_names):
        raise SchemaMismatchError(
            prefix + unexpected[0], "is not declared, or is given twice"
        )

    def conform_field(name: str) -> Column:
        data_types = actual[name].dataType, expected[name].dataType
        return _conform_value(get_column(name), *data_types, path=prefix + name).alias(
            name
        )

    return [conform_field(name) for name in expected.names]


def _conform_value(
    value: Column, actual: DataType, expected: DataType, path: str
) -> Column:
    if actual.simpleString() == expected.simpleString():
        return value
    if isinstance(actual, StructType) and isinstance(expected, StructType):
        fields = _conform_fields(value.getField, actual, expected, prefix=f"{path}.")
        return F.when(value.isNotNull(), F.struct(*fields))
    if _can_widen(actual, expected):
        return value.cast(expected)
    raise SchemaMismatchError(
        path, f"is {actual.simpleString()}, not {expected.simpleString()}"
    )


def _can_widen(actual: DataType, expected: DataType) -> bool:
    return (
        expected in _INTEGERS_BY_WIDTH
        and actual in _INTEGERS_BY_WIDTH[: _INTEGERS_BY_WIDTH.index(expected)]
    )

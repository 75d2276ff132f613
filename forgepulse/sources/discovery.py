"""Schema discovery for raw records. Not used by loads, which have a fixed schema."""

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from forgepulse.functions.json_text import json_shape
from forgepulse.schemas import INTEGER, TEXT, record
from forgepulse.scratch import materialize
from forgepulse.sources.events import with_parsed_record


def read_with_inferred_schema(
    spark: SparkSession, path: str, sampling_ratio: float = 1.0
) -> DataFrame:
    """Read gzipped JSON with an inferred, merged schema to explore payloads as nested structs.

    Each file is read by a single task, so a raw area, which limits file size, is the best input.
    """
    reader = spark.read.options(recursiveFileLookup="true", pathGlobFilter="*.gz")
    if not reader.text(path).inputFiles():
        return spark.range(0).drop("id")
    return reader.json(path, samplingRatio=sampling_ratio)


def field_coverage(records: DataFrame) -> DataFrame:
    """Return each leaf ``field`` with its ``data_type`` and non-null row count (``filled``)."""

    def iter_leaf_counts(
        path: str, value: Column, data_type: DataType
    ) -> Iterator[Column]:
        if isinstance(data_type, StructType):
            for field in data_type:
                yield from iter_leaf_counts(
                    f"{path}.{field.name}", value[field.name], field.dataType
                )
        else:
            yield F.struct(
                F.lit(path[1:]), F.lit(data_type.simpleString()), F.count(value)
            )

    schema = ArrayType(record(field=TEXT, data_type=TEXT, filled=INTEGER))
    counts = list(iter_leaf_counts("", F.struct("*"), records.schema))
    return records.agg(F.array(*counts).cast(schema).alias("fields")).select(
        F.inline("fields")
    )


def discover_paths(lines: DataFrame) -> DataFrame:
    """Return every ``path`` and its inferred type (``kind``) for lines that are JSON objects.

    Paths join keys with ``.`` and mark array elements with ``[]``. A mix of integers and floats
    widens to ``double``. Any other type conflict, or an all-null path, falls back to ``string``
    and has no child paths. Objects that are always empty are omitted.

    Lines are deduplicated by JSON shape in the JVM, so Python traverses very few of them. The
    result is a DataFrame rather than a schema object, so it scales to payloads with many keys.
    """
    objects = with_parsed_record(lines, ["id"]).filter(F.col("record").isNotNull())
    shapes = objects.select(json_shape(F.col("line")).alias("shape")).distinct()
    path_types = materialize(_extract_paths(shapes).distinct())

    string_paths = (
        _merge_path_types(path_types)
        .filter(F.col("kind") == "string")
        .select(F.col("path").alias("above"))
    )
    string_descendants = path_types.select(
        "ancestors", F.explode("ancestors").alias("above")
    ).join(string_paths, "above", "left_semi")
    return _merge_path_types(
        path_types.join(string_descendants, "ancestors", "left_anti")
    )


def _extract_paths(shapes: DataFrame) -> DataFrame:
    """Extract each ``path`` with its ``ancestors`` and observed type (``seen``) from the shapes."""
    type_names = {
        str: "string",
        bool: "boolean",
        int: "bigint",
        float: "double",
        list: "array",
    }
    schema = pa.schema(
        {"path": pa.string(), "ancestors": pa.list_(pa.string()), "seen": pa.string()}
    )

    def iter_path_types(shape):
        stack = [(key, (), value) for key, value in json.loads(shape).items()]
        while stack:
            path, ancestors, value = stack.pop()
            child_ancestors = (*ancestors, path)
            if isinstance(value, dict):
                yield path, ancestors, "struct" if value else "keyless"
                stack += [
                    (f"{path}.{key}", child_ancestors, item)
                    for key, item in value.items()
                ]
                continue
            yield path, ancestors, type_names.get(type(value))
            if isinstance(value, list):
                stack += [
                    (f"{path}[]", child_ancestors, item) for item in value or [None]
                ]

    def extract_from_batches(batches):
        for batch in batches:
            rows = {
                row for shape in batch[0].to_pylist() for row in iter_path_types(shape)
            }
            if rows:
                yield pa.record_batch(
                    [list(column) for column in zip(*rows)], schema=schema
                )

    return shapes.mapInArrow(
        extract_from_batches, "path string, ancestors array<string>, seen string"
    )


def _merge_path_types(path_types: DataFrame) -> DataFrame:
    def has_only_types(*type_names: str) -> Column:
        return F.size(F.array_except("seen", F.lit(list(type_names)))) == 0

    merged_type = (
        F.when(F.size("seen") == 0, "string")
        .when(F.size("seen") == 1, F.col("seen")[0])
        .when(has_only_types("bigint", "double"), "double")
        .when(has_only_types("struct", "keyless"), "struct")
        .otherwise("string")
    )
    return (
        path_types.groupBy("path")
        .agg(F.collect_set("seen").alias("seen"))
        .select("path", merged_type.alias("kind"))
        .filter(F.col("kind") != "keyless")
    )

"""``format("warc")``: a Python data source that reads and appends WARC archives.

The reader bin-packs a folder's files into partitions. Predicates on the record type and other
headers are pushed down and evaluated before a record's block is read. Blocks are only read if the
schema includes ``http_headers`` or ``payload``.

Spark 4.1 shares one set of pushed predicates across all scans of a loaded DataFrame, so filtering
the same DataFrame in two ways returns incorrect rows. Reload for each filter, or use ``read_warc``.
"""

import io
import operator
import struct
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as source
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructType

from forgepulse.filesystem import Folder
from forgepulse.llm.storage import resolve_filesystem
from forgepulse.llm.warc_records import (
    build_gzip_member,
    build_http_block,
    serialize_record,
    scan_records,
    split_block,
)
from forgepulse.schemas import INTEGER, TEXT, record
from forgepulse.session import set_active_session

# Maps each column to its WARC header. Missing headers are read as null.
HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "profile": "WARC-Profile",
    "refers_to": "WARC-Refers-To",
    "refers_to_uri": "WARC-Refers-To-Target-URI",
    "page_id": "Page-ID",
    "content_type": "Content-Type",
    "content_length": "Content-Length",
}
_NUMERIC_COLUMNS = ("page_id", "content_length")

SCHEMA = record(
    **{column: INTEGER if column in _NUMERIC_COLUMNS else TEXT for column in HEADERS},
    file=TEXT,
    http_headers=TEXT,
    payload=BinaryType(),
)

FILE_BYTES = 128 << 20
_BATCH_BYTES = 4 << 20
_BYTES_PER_ROW = 512

_COMPARISONS = {
    source.EqualTo: operator.eq,
    source.GreaterThan: operator.gt,
    source.GreaterThanOrEqual: operator.ge,
    source.LessThan: operator.lt,
    source.LessThanOrEqual: operator.le,
    source.In: lambda value, in_list: value in in_list
    or (None if None in in_list else False),
    source.StringStartsWith: str.startswith,
    source.StringEndsWith: str.endswith,
    source.StringContains: operator.contains,
}


def register(spark: SparkSession) -> None:
    """Register the WARC data source and enable filter pushdown for Python data sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    set_active_session(spark)


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    where: Column | str = "true",
) -> DataFrame:
    """Read records from an archive, or from all ``.warc`` and ``.warc.gz`` files under a folder.

    Spark does not prune columns for Python data sources, so list the required ``columns``,
    including those used by ``where``. Only ``where`` is pushed down; later filters are not, so the
    result is safe to reuse.
    """
    register(spark)
    records = (
        spark.read.format("warc")
        .schema(StructType([SCHEMA[name] for name in columns or SCHEMA.names]))
        .option("min_partitions", spark.sparkContext.defaultParallelism)
        .load(Folder(spark, path).uri)
    )
    # The optimizer does not push filters through observe(), so it acts as a pushdown barrier.
    return records.where(where).observe(
        f"warc_{uuid4().hex}", F.count("*").alias("records")
    )


def write_warc(records: DataFrame, path: str, **options: int) -> None:
    """Append the rows to a folder as new archives. Columns not in ``SCHEMA`` are ignored."""
    register(records.sparkSession)
    folder = Folder(records.sparkSession, path)
    folder.create()
    columns = [name for name in SCHEMA.names if name in records.columns]
    records.select(columns).write.format("warc").mode("append").options(**options).save(
        folder.uri
    )


class WarcSource(source.DataSource):
    """WARC data source. Read options: ``partition_bytes`` and ``min_partitions``. Write options:
    ``file_bytes`` and ``level`` (compression level).
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> StructType:
        return SCHEMA

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(schema, self.options)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError("archives are only ever appended")
        return WarcWriter(self.options)


class WarcReader(source.DataSourceReader):
    def __init__(self, schema: StructType, options: dict):
        self._schema, self._options = schema, options
        self._predicates: list[source.Filter] = []

    def pushFilters(self, filters: list[source.Filter]) -> list[source.Filter]:
        self._predicates = [
            predicate for predicate in filters if _is_header_predicate(predicate)
        ]
        return [
            predicate for predicate in filters if not _is_header_predicate(predicate)
        ]

    def partitions(self) -> list[source.InputPartition]:
        """Bin-pack files into partitions, largest first. Files are never split."""
        files = sorted(
            _list_archives(self._options["path"]),
            key=lambda file: (-file.size, file.path),
        )
        bytes_per_partition = sum(file.size for file in files) / int(
            self._options.get("min_partitions", 1)
        )
        target_bytes = min(
            int(self._options.get("partition_bytes", FILE_BYTES)), bytes_per_partition
        )
        groups, size = [[]], 0
        for file in files:
            if size and size + file.size > target_bytes:
                groups.append([])
                size = 0
            groups[-1].append(file.path)
            size += file.size
        return [source.InputPartition(group) for group in groups]

    def read(self, partition: source.InputPartition) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(self._schema)
        rows = []
        size = 0
        for row in chain.from_iterable(map(self._rows, partition.value)):
            rows.append(row)
            size += _BYTES_PER_ROW + len(row.get("payload", b""))
            if size >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _rows(self, path: str) -> Iterator[dict]:
        filesystem, _ = resolve_filesystem(self._options["path"])
        columns = [name for name in self._schema.names if name in HEADERS]
        needs_block = not {"http_headers", "payload"}.isdisjoint(self._schema.names)
        with io.BufferedReader(filesystem.open_input_file(path), 1 << 20) as file:
            try:
                for headers, read_block in scan_records(file):
                    if all(
                        _evaluate_predicate(predicate, headers)
                        for predicate in self._predicates
                    ):
                        row = {
                            name: _get_header_value(name, headers) for name in columns
                        } | {"file": path}
                        if needs_block:
                            row["http_headers"], row["payload"] = split_block(
                                headers, read_block()
                            )
                        yield row
            except (EOFError, ValueError, struct.error, zlib.error) as error:
                raise OSError(f"damaged archive {path}: {error}") from error


@dataclass
class _StagedFiles(source.WriterCommitMessage):
    names: list[str]


class WarcWriter(source.DataSourceArrowWriter):
    """Writes hidden staging files and, on commit, publishes those of successful task attempts."""

    def __init__(self, options: dict):
        self._uri = options["path"]
        self._file_bytes = int(options.get("file_bytes", FILE_BYTES))
        self._level = int(options.get("level", 3))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _StagedFiles:
        filesystem, root = resolve_filesystem(self._uri)
        members = (self._member(row) for batch in iterator for row in batch.to_pylist())
        names = []
        for first_member in members:
            names.append(
                f"part-{TaskContext.get().partitionId():05d}-{uuid4().hex}.warc.gz"
            )
            with filesystem.open_output_stream(
                f"{root}/.{names[-1]}", None, 1 << 20
            ) as file:
                size = file.write(first_member)
                while size < self._file_bytes and (member := next(members, None)):
                    size += file.write(member)
        return _StagedFiles(names)

    def commit(self, messages: list[_StagedFiles | None]) -> None:
        filesystem, root = resolve_filesystem(self._uri)
        for name in _staged_file_names(messages):
            filesystem.move(f"{root}/.{name}", f"{root}/{name}")

    def abort(self, messages: list[_StagedFiles | None]) -> None:
        filesystem, root = resolve_filesystem(self._uri)
        for name in _staged_file_names(messages):
            filesystem.delete_file(f"{root}/.{name}")

    def _member(self, row: dict) -> bytes:
        headers = {
            HEADERS[name]: row[name] for name in HEADERS if row.get(name) is not None
        }
        block = build_http_block(row.get("http_headers"), row.get("payload"))
        return build_gzip_member(serialize_record(headers, block), self._level)


def _staged_file_names(messages: list[_StagedFiles | None]) -> list[str]:
    return [name for message in messages if message for name in message.names]


def _list_archives(uri: str) -> list[fs.FileInfo]:
    filesystem, root = resolve_filesystem(uri)
    if (root_info := filesystem.get_file_info(root)).is_file:
        return [root_info]
    return [
        file
        for file in filesystem.get_file_info(fs.FileSelector(root, recursive=True))
        if file.is_file
        and file.base_name.endswith((".warc", ".warc.gz"))
        and not file.base_name.startswith((".", "_"))
    ]


def _get_header_value(column: str, headers: dict[str, str]) -> str | int | None:
    raw_value = headers.get(HEADERS[column].lower())
    if raw_value is None or column not in _NUMERIC_COLUMNS:
        return raw_value
    return int(raw_value) if raw_value.removeprefix("-").isdecimal() else None


def _is_header_predicate(predicate: source.Filter) -> bool:
    if isinstance(predicate, source.Not):
        return _is_header_predicate(predicate.child)
    supported_types = (
        source.IsNull,
        source.IsNotNull,
        source.EqualNullSafe,
        *_COMPARISONS,
    )
    return isinstance(predicate, supported_types) and predicate.attribute[0] in HEADERS


def _evaluate_predicate(
    predicate: source.Filter, headers: dict[str, str]
) -> bool | None:
    """Evaluate the predicate with SQL three-valued logic, where ``None`` means unknown."""
    if isinstance(predicate, source.Not):
        child_result = _evaluate_predicate(predicate.child, headers)
        return None if child_result is None else not child_result
    value = _get_header_value(predicate.attribute[0], headers)
    if isinstance(predicate, source.IsNull | source.IsNotNull):
        return (value is None) == isinstance(predicate, source.IsNull)
    if isinstance(predicate, source.EqualNullSafe):
        return value == predicate.value
    return (
        None if value is None else _COMPARISONS[type(predicate)](value, predicate.value)
    )

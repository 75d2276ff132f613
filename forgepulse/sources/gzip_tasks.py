"""Executor-side functions for writing named gzip files, one Arrow batch at a time."""

import gzip
import posixpath
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem

_COMPRESSION_LEVEL = 3
_COPY_BYTES = 8 << 20

Batches = Iterator[pa.RecordBatch]


def compress_lines(batches: Batches) -> Batches:
    """Compress each file's consecutive (name, line) rows in a batch into a (name, member) row."""
    for batch in batches:
        names, members = [], []
        for name, lines in _group_by_file_name([batch]):
            names.append(name)
            members.append(
                gzip.compress(b"\n".join(lines) + b"\n", _COMPRESSION_LEVEL, mtime=0)
            )
        if names:
            yield pa.record_batch({"name": names, "member": members})


def write_members(root: str, batches: Batches) -> Batches:
    """Write consecutive (name, gzip member) rows with the same name to one file."""
    for name, members in _group_by_file_name(batches):
        yield _publish(root, name, members)


def concatenate_files(root: str, batches: Batches) -> Batches:
    """Concatenate the sources in consecutive (name, source URI) rows into one file per name."""
    for name, source_uris in _group_by_file_name(batches):
        yield _publish(
            root, name, (chunk for uri in source_uris for chunk in _read_chunks(uri))
        )


def _group_by_file_name(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, Iterator]]:
    rows = (
        row
        for batch in batches
        for row in zip(batch[0].to_pylist(), batch[1].to_pylist())
    )
    for name, group in groupby(rows, itemgetter(0)):
        yield name, map(itemgetter(1), group)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _read_chunks(uri: str) -> Iterator[bytes]:
    fs, path = _resolve_filesystem(uri)
    with fs.open_input_stream(path, compression=None) as source:
        while chunk := source.read(_COPY_BYTES):
            yield chunk


def _publish(root: str, name: str, chunks: Iterable[bytes]) -> pa.RecordBatch:
    """Write to a hidden temp file and rename it, so a failed task publishes no partial file."""
    fs, root_path = _resolve_filesystem(root)
    target_path = posixpath.join(root_path, name)
    folder = posixpath.dirname(target_path)
    temp_path = posixpath.join(folder, f".{uuid4().hex}.draft")
    fs.create_dir(folder)
    with fs.open_output_stream(temp_path, compression=None) as sink:
        for chunk in chunks:
            sink.write(chunk)
    fs.move(temp_path, target_path)
    return pa.record_batch({"name": [name]})

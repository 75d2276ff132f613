"""Serialization and parsing of WARC records (ISO 28500), with lazily read content blocks.

Each record is written as a separate gzip member, with its length in the ``sl`` extra field, so a
reader only needs to decompress its headers. Other archives, plain or gzipped, are read as a
stream in which unneeded blocks are skipped.
"""

import gzip
import io
import re
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import BinaryIO

# Header names are lowercase. The block can only be read before advancing to the next record.
Record = tuple[dict[str, str], Callable[[], bytes]]

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"

# A gzip header with one extra field. Its data follows: 32-bit compressed and uncompressed lengths.
_MEMBER_HEADER_PREFIX = _GZIP_MAGIC + b"\x08\x04\0\0\0\0\0\xff" + b"\x0c\0sl\x08\0"
_LENGTHS_FORMAT = "<II"
_MEMBER_HEADER_BYTES = len(_MEMBER_HEADER_PREFIX) + 8

_INFLATE_STEP = 512
_MAX_LINE_BYTES = 1 << 20


def serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, percent-encoding control characters in headers to prevent injection."""
    lines = ["WARC/1.1"]
    for name, value in {**headers, "Content-Length": len(block)}.items():
        escaped = re.sub(
            r"[\x00-\x1f\x7f]", lambda match: f"%{ord(match[0]):02X}", str(value)
        )
        lines.append(f"{name}: {escaped}")
    return _BLANK_LINE.join(["\r\n".join(lines).encode(), block, b""])


def build_gzip_member(record: bytes, level: int) -> bytes:
    body = zlib.compress(record, level, wbits=-zlib.MAX_WBITS)
    trailer = struct.pack(_LENGTHS_FORMAT, zlib.crc32(record), len(record))
    size = _MEMBER_HEADER_BYTES + len(body) + len(trailer)
    return b"".join(
        [
            _MEMBER_HEADER_PREFIX,
            struct.pack(_LENGTHS_FORMAT, size, len(record)),
            body,
            trailer,
        ]
    )


def build_http_block(http_headers: str | None, payload: bytes | None) -> bytes:
    raw_headers = b"" if http_headers is None else http_headers.encode() + _BLANK_LINE
    return raw_headers + (payload or b"")


def split_block(headers: Mapping[str, str], block: bytes) -> tuple[str | None, bytes]:
    """Split a block into its HTTP headers (``None`` if not HTTP) and its de-chunked payload."""
    if not headers.get("content-type", "").startswith("application/http"):
        return None, block
    raw_headers, *body = re.split(rb"\r?\n\r?\n", block, maxsplit=1)
    payload = b"".join(body)
    if re.search(rb"(?im)^transfer-encoding:\s*chunked", raw_headers):
        payload = _decode_chunked_body(payload)
    return raw_headers.decode(errors="replace"), payload


def scan_records(file: io.BufferedReader) -> Iterator[Record]:
    """Yield the records of an archive, raising an error if it is corrupt or truncated."""
    while (member_header := file.read(_MEMBER_HEADER_BYTES)).startswith(
        _MEMBER_HEADER_PREFIX
    ):
        size, _ = struct.unpack_from(
            _LENGTHS_FORMAT, member_header, len(_MEMBER_HEADER_PREFIX)
        )
        yield _open_member(
            member_header + _read_exactly(file, size - len(member_header))
        )
    file.seek(-len(member_header), io.SEEK_CUR)
    yield from _scan_stream(
        gzip.GzipFile(fileobj=file) if member_header.startswith(_GZIP_MAGIC) else file
    )


def _open_member(member: bytes) -> Record:
    decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
    decompressed = decompressor.decompress(member, _INFLATE_STEP)
    while _BLANK_LINE not in decompressed and decompressor.unconsumed_tail:
        decompressed += decompressor.decompress(
            decompressor.unconsumed_tail, len(decompressed)
        )
    raw_headers, _, block_prefix = decompressed.partition(_BLANK_LINE)
    headers = _parse_headers(raw_headers)

    def read_block() -> bytes:
        block_stream = io.BytesIO(
            block_prefix + decompressor.decompress(decompressor.unconsumed_tail)
        )
        if not decompressor.eof:
            raise EOFError("a gzip member ends before its checksum")
        return _read_exactly(block_stream, int(headers["content-length"]))

    return headers, read_block


def _scan_stream(stream: BinaryIO) -> Iterator[Record]:
    while line := stream.readline(_MAX_LINE_BYTES):
        if not line.strip():
            continue
        lines = [line]
        while lines[0].startswith(b"WARC/") and lines[-1].strip():
            lines.append(stream.readline(_MAX_LINE_BYTES))
        headers = _parse_headers(b"".join(lines))
        length = int(headers["content-length"])
        block_end = stream.tell() + length
        yield headers, lambda: _read_exactly(stream, length)
        stream.seek(block_end)
        # A newline follows every block, so this detects truncation even if the block was skipped.
        _read_exactly(stream, 1)


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    version, *lines = re.sub(
        r"\r?\n[ \t]+", " ", raw_headers.decode(errors="replace")
    ).split("\n")
    fields = (line.partition(":") for line in lines)
    headers = {
        name.lower(): value.strip(" \t\r") for name, colon, value in fields if colon
    }
    if (
        not version.startswith("WARC/")
        or not headers.get("content-length", "").isdecimal()
    ):
        raise ValueError(f"not a WARC record: {raw_headers[:40]!r}")
    return headers


def _read_exactly(stream: BinaryIO, size: int) -> bytes:
    if len(content := stream.read(size)) < size:
        raise EOFError("the archive ends within a record")
    return content


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode chunked transfer encoding, or return the body unchanged if it is not validly chunked.

    Some crawlers keep the ``Transfer-Encoding`` header but store the body already decoded.
    """
    stream, chunks = io.BytesIO(body), []
    while size_match := re.fullmatch(
        rb"([0-9a-fA-F]{1,15})\s*(;.*)?\n", stream.readline()
    ):
        if not (length := int(size_match[1], 16)):
            return b"".join(chunks)
        chunks.append(stream.read(length))
        stream.readline()
    return body

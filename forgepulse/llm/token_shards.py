"""A random-access shard file format for token ids. All numbers are little-endian.

==================  =====================================================================
magic, 8 bytes
blocks              concatenated token ids of all documents, in PFOR blocks of 128
block index         64-bit start offset of each block, plus the end offset of the last
documents           id, id validity flag and token count of each document
footer              64-bit token and document counts, followed by the magic bytes
==================  =====================================================================
"""

import struct

import numpy as np
import pyarrow as pa

from forgepulse.llm.patched_frames import BLOCK_VALUES, PERCENTILE, decode, encode
from forgepulse.llm.ragged import lengths_to_offsets

_MAGIC = b"PFORIDS1"
_FOOTER = "<QQ8s"
_DOCUMENT = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("length", "<i8")])

# Small enough for the codec's working arrays to fit in the CPU cache.
IDS_PER_STEP = 1024 * BLOCK_VALUES


class ShardWriter:
    """Streams documents to a shard, holding only the block and document indexes until finished."""

    def __init__(self, file: pa.NativeFile, percentile: float = PERCENTILE):
        self._file, self._percentile = file, percentile
        self._waiting = np.empty(0, np.uint32)
        self._block_sizes = []
        self._documents = [np.empty(0, _DOCUMENT)]
        file.write(_MAGIC)

    def append(self, doc_ids: pa.Array, ids: np.ndarray, lengths: np.ndarray) -> None:
        columns = [
            np.asarray(doc_ids.fill_null(0)),
            np.asarray(doc_ids.is_valid()),
            lengths,
        ]
        self._documents.append(np.rec.fromarrays(columns, dtype=_DOCUMENT))
        self._waiting = np.concatenate([self._waiting, ids])
        while len(self._waiting) >= IDS_PER_STEP:
            self._write_step()

    def finish(self) -> tuple[int, int]:
        """Flush buffered ids, write the indexes and footer, and return token and document counts."""
        self._write_step()
        block_offsets = len(_MAGIC) + lengths_to_offsets(
            np.concatenate(self._block_sizes)
        )
        documents = np.concatenate(self._documents)
        counts = int(documents["length"].sum()), len(documents)
        self._file.write(block_offsets.astype("<i8").tobytes())
        self._file.write(documents.tobytes() + struct.pack(_FOOTER, *counts, _MAGIC))
        return counts

    def _write_step(self) -> None:
        ids, self._waiting = np.split(self._waiting, [IDS_PER_STEP])
        encoded, block_sizes = encode(ids, self._percentile)
        self._file.write(encoded.tobytes())
        self._block_sizes.append(block_sizes)


class ShardReader:
    """Random-access shard reader. The token ids of document ``i`` start at ``offsets[i]``."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        footer_size = struct.calcsize(_FOOTER)
        footer_start = file.size() - footer_size
        footer = file.read_at(footer_size, max(footer_start, 0))
        if footer_start < 0 or not footer.endswith(_MAGIC):
            raise ValueError("not a complete token shard")
        n_ids, n_documents, _ = struct.unpack(_FOOTER, footer)

        doc_index_size = n_documents * _DOCUMENT.itemsize
        documents = np.frombuffer(
            file.read_at(doc_index_size, footer_start - doc_index_size), _DOCUMENT
        )
        self.doc_ids = pa.array(documents["doc_id"].copy(), mask=~documents["has_id"])
        self.offsets = lengths_to_offsets(documents["length"])
        self._index_start = (
            footer_start - doc_index_size - 8 * (_count_blocks(n_ids) + 1)
        )

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)``, reading only the blocks needed."""
        first_block, offset_in_block = divmod(int(start), BLOCK_VALUES)
        n_entries = _count_blocks(int(stop)) - first_block + 1
        block_offsets = np.frombuffer(
            self._file.read_at(8 * n_entries, self._index_start + 8 * first_block),
            "<i8",
        )
        encoded = self._file.read_at(
            int(block_offsets[-1] - block_offsets[0]), int(block_offsets[0])
        )
        return decode(encoded, block_offsets[:-1] - block_offsets[0])[offset_in_block:][
            : stop - start
        ]


def _count_blocks(n_ids: int) -> int:
    return -(-n_ids // BLOCK_VALUES)

"""Vectorized tokenization and hashing of text chunks, without a Python object per word."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from forgepulse.llm.ragged import lengths_to_offsets, concat_ranges

SPACE = ord(" ")


def _build_translation_table(separators: bytes) -> bytes:
    """Build a translation table that lower-cases A-Z and then maps every separator to a space."""
    return re.sub(separators, b" ", bytes(range(256)).lower())


WHITESPACE_TABLE = _build_translation_table(rb"[\x20\x09-\x0D]")
ALPHANUMERIC_TABLE = _build_translation_table(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]")

# Spaces and punctuation of the Latin-1, General Punctuation and CJK blocks.
_UNICODE_PUNCTUATION = r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{3003}]"

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LANE = 8
_LANE_MASKS = np.array(
    [(1 << 8 * length) - 1 for length in range(_LANE + 1)], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 values with full avalanche."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def compute_ngram_hashes(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every complete n-gram of ``ngram_size`` consecutive words."""
    num_ngrams = max(len(word_hashes) - ngram_size + 1, 0)
    hashes = word_hashes[:num_ngrams].copy()
    for shift in range(1, ngram_size):
        hashes *= _GOLDEN_GAMMA
        hashes += word_hashes[shift : shift + num_ngrams]
    return mix64(hashes)


def concat_texts_to_bytes(
    texts: pa.Array, translation_table: bytes | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return a space-separated UTF-8 buffer of all texts and the start offset of each.

    An extra offset points past the last separator. The buffer is padded so that a full 8-byte lane
    can be read from any offset.
    """
    encoded = texts.cast(pa.large_binary()).to_pylist()
    data = b" ".join([b"", *encoded, b" " * _LANE]).translate(translation_table)
    return (
        np.frombuffer(data, np.uint8),
        lengths_to_offsets([len(text) + 1 for text in encoded]) + 1,
    )


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Lower-case Unicode text and map typographic punctuation to spaces, keeping character offsets."""
    return pc.replace_substring_regex(pc.utf8_lower(texts), _UNICODE_PUNCTUATION, " ")


class TokenizedTexts:
    """A batch of texts split into consecutively indexed words; text ``i`` has ``counts[i]`` words."""

    def __init__(self, texts: pa.Array, translation_table: bytes):
        self.data, self.text_starts = concat_texts_to_bytes(texts, translation_table)
        is_word_byte = self.data != SPACE
        self._edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts, self.ends = self._edges[::2], self._edges[1::2]
        self.lengths = self.ends - self.starts
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        hashes = (
            self.lanes(self.starts, self.lengths)
            + self.lengths.view(np.uint64) * _GOLDEN_GAMMA
        )
        long_word_indices = np.flatnonzero(self.lengths > _LANE)
        tail_lane_counts = (self.lengths[long_word_indices] - 1) // _LANE
        lane_offsets = concat_ranges(1, tail_lane_counts) * _LANE
        word_indices = np.repeat(long_word_indices, tail_lane_counts)
        tail_lanes = self.lanes(
            self.starts[word_indices] + lane_offsets,
            self.lengths[word_indices] - lane_offsets,
        )
        tail_lanes = mix64(tail_lanes + lane_offsets.view(np.uint64) * _GOLDEN_GAMMA)
        hashes[long_word_indices] += np.add.reduceat(
            tail_lanes, lengths_to_offsets(tail_lane_counts)[:-1]
        )
        return mix64(hashes)

    def lanes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read up to eight bytes at each start offset as a little-endian uint64."""
        strided_view = np.ndarray(
            len(self.data) - _LANE + 1, "<u8", self.data, strides=(1,)
        )
        return strided_view[starts] & _LANE_MASKS[np.minimum(lengths, _LANE)]

    def strings(self, word_indices: np.ndarray) -> pa.Array:
        """Return the words at the given indices as an Arrow string array."""
        edges = np.append(self._edges, len(self.data))
        words_and_gaps = pa.LargeStringArray.from_buffers(
            len(self._edges), pa.py_buffer(edges), pa.py_buffer(self.data)
        )
        return words_and_gaps.take(2 * word_indices).cast(pa.string())

    def character_offsets(
        self, byte_offsets: np.ndarray, text_indices: np.ndarray
    ) -> np.ndarray:
        """Convert buffer byte offsets to character offsets from the start of their texts."""
        continuations = np.flatnonzero((self.data & 0xC0) == 0x80)
        char_starts = self.text_starts - np.searchsorted(
            continuations, self.text_starts
        )
        return (
            byte_offsets
            - np.searchsorted(continuations, byte_offsets)
            - char_starts[text_indices]
        )

"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Values are encoded in independent blocks of 128, each with this little-endian layout:

======================  =========================================================================
header, 7 bytes         block minimum; bits per slot; number of exceptions; bytes per patch
slots                   bit-packed low bits of each value's delta from the minimum
exception positions     one byte for each delta that overflows its slot
exception patches       the remaining high bits of those deltas
======================  =========================================================================

The slot width is sized for a given percentile of the block, so outliers do not inflate it.
"""

import math

import numpy as np

from forgepulse.llm.ragged import lengths_to_offsets, parent_indices, concat_ranges

BLOCK_VALUES = 128
PERCENTILE = 90

_HEADER = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("patch", "u1")]
)
_SLOTS = np.arange(BLOCK_VALUES)


def encode(
    values: np.ndarray, percentile: float = PERCENTILE
) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded bytes and block sizes, padding the last block with the last value."""
    padding = np.repeat(values[-1:], -len(values) % BLOCK_VALUES)
    blocks = (
        np.concatenate([values, padding]).astype(np.uint32).reshape(-1, BLOCK_VALUES)
    )
    sorted_blocks = np.sort(blocks)
    minimum = sorted_blocks[:, 0]
    cutoff_rank = min(max(math.ceil(BLOCK_VALUES * percentile / 100), 1), BLOCK_VALUES)
    width = _bit_length(sorted_blocks[:, cutoff_rank - 1] - minimum)
    patch_size = (_bit_length(sorted_blocks[:, -1] - minimum) - width + 7) // 8

    deltas = blocks - minimum[:, None]
    slot_mask = _mask(width).astype(np.uint32)[:, None]
    block_idx, positions = np.divmod(np.flatnonzero(deltas > slot_mask), BLOCK_VALUES)
    n_exceptions = np.bincount(block_idx, minlength=len(blocks))
    sizes = (
        _HEADER.itemsize + width * BLOCK_VALUES // 8 + n_exceptions * (1 + patch_size)
    )
    starts = lengths_to_offsets(sizes)[:-1]

    encoded = np.zeros(sizes.sum(), np.uint8)
    headers = np.rec.fromarrays(
        [minimum, width, n_exceptions, patch_size], dtype=_HEADER
    )
    _write_rows(encoded, starts, headers.view(np.uint8).reshape(-1, _HEADER.itemsize))
    for bits in np.unique(width[width > 0]):
        group_idx = np.flatnonzero(width == bits)
        slots = _pack_bits(deltas[group_idx] & slot_mask[group_idx], bits)
        _write_rows(encoded, starts[group_idx] + _HEADER.itemsize, slots)

    position_offsets, patch_offsets = _exception_offsets(
        starts, width, n_exceptions, patch_size
    )
    encoded[position_offsets] = positions
    high_bits = deltas[block_idx, positions] >> width[block_idx]
    for byte in range(patch_size.max(initial=0)):
        has_byte = patch_size[block_idx] > byte
        encoded[patch_offsets[has_byte] + byte] = high_bits[has_byte] >> 8 * byte & 0xFF
    return encoded, sizes


def decode(encoded: bytes, starts: np.ndarray) -> np.ndarray:
    """Decode the blocks at the given byte offsets and return their values, including padding."""
    padded = np.frombuffer(bytes(encoded) + bytes(8), np.uint8)
    unaligned_words = np.ndarray(len(padded) - 7, "<i8", padded, strides=(1,))
    headers = np.ndarray(len(padded) - 7, _HEADER, padded, strides=(1,))[starts]
    width, n_exceptions, patch_size = (
        headers[name].astype(np.int64) for name in _HEADER.names[1:]
    )

    deltas = np.zeros((len(starts), BLOCK_VALUES), np.uint32)
    for bits in np.unique(width[width > 0]):
        group_idx = np.flatnonzero(width == bits)
        byte, shift = np.divmod(_SLOTS * bits, 8)
        slots = unaligned_words[starts[group_idx, None] + (_HEADER.itemsize + byte)]
        deltas[group_idx] = slots >> shift & _mask(bits)

    block_idx = parent_indices(n_exceptions)
    position_offsets, patch_offsets = _exception_offsets(
        starts, width, n_exceptions, patch_size
    )
    high_bits = unaligned_words[patch_offsets] & _mask(8 * patch_size[block_idx])
    deltas[block_idx, padded[position_offsets]] |= (
        high_bits << width[block_idx]
    ).astype(np.uint32)
    return (deltas + headers["minimum"][:, None]).ravel()


def _pack_bits(slots: np.ndarray, bits: int) -> np.ndarray:
    """Bit-pack each row into bytes, using ``bits`` bits per value."""
    word_idx, shift = np.divmod(_SLOTS * bits, 64)
    slots = slots.astype("<u8")
    shift = shift.astype(np.uint64)
    word_starts = np.flatnonzero(np.diff(word_idx, prepend=-1))
    words = np.bitwise_or.reduceat(slots << shift, word_starts, axis=1)
    straddling = np.flatnonzero(shift + bits > 64)
    words[:, word_idx[straddling] + 1] |= slots[:, straddling] >> (
        64 - shift[straddling]
    )
    return np.ascontiguousarray(words).view(np.uint8)


def _exception_offsets(
    starts, width, n_exceptions, patch_size
) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte offsets of each exception's position and patch."""
    base = starts + _HEADER.itemsize + width * BLOCK_VALUES // 8
    block_idx = parent_indices(n_exceptions)
    rank = concat_ranges(0, n_exceptions)
    return (
        base[block_idx] + rank,
        (base + n_exceptions)[block_idx] + rank * patch_size[block_idx],
    )


def _write_rows(target: np.ndarray, starts: np.ndarray, rows: np.ndarray) -> None:
    if len(rows):
        windows = np.lib.stride_tricks.sliding_window_view(
            target, rows.shape[1], writeable=True
        )
        windows[starts] = rows


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1].astype(np.int64)


def _mask(bits):
    return (np.int64(1) << bits) - 1

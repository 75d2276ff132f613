"""Helpers for ragged arrays: variable-length lists stored as flat values plus offsets."""

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading zero."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def reduce_lists(
    values: np.ndarray, offsets: np.ndarray, ufunc: np.ufunc = np.add
) -> np.ndarray:
    """Reduce each list to a float with ``ufunc`` (sum by default). Empty lists yield 0."""
    reduced = np.zeros((len(offsets) - 1, *values.shape[1:]))
    non_empty = np.diff(offsets) > 0
    reduced[non_empty] = ufunc.reduceat(
        values[: offsets[-1]], offsets[:-1][non_empty], dtype=float
    )
    return reduced


def to_lists(values: np.ndarray | pa.Array, lengths) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def from_lists(lists: pa.ListArray | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list column and the length of each list."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return (
        lists.flatten().to_numpy(zero_copy_only=False),
        lists.value_lengths().to_numpy(),
    )


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    return to_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def lists_to_matrix(lists: pa.ListArray | pa.ChunkedArray, width: int) -> np.ndarray:
    return from_lists(lists)[0].reshape(len(lists), width)

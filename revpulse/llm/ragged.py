"""Helpers for ragged arrays: variable-length lists stored as one flat numpy array plus the list sizes."""

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return each list's start offset in the flat array, followed by the total size."""
    return np.append(0, np.cumsum(sizes, dtype=np.int64))


def owners(sizes: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, start + 1, ..., start + size - 1``, one per list."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def split_sizes_evenly(sizes: np.ndarray, n_chunks: np.ndarray) -> np.ndarray:
    """Return the chunk sizes after splitting each list into its ``n_chunks`` nearly equal chunks."""
    return (np.repeat(sizes, n_chunks) + concat_ranges(0, n_chunks)) // np.repeat(
        n_chunks, n_chunks
    )


def as_lists(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and list sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def rows_as_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return as_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def as_matrix(lists: pa.ListArray) -> np.ndarray:
    """Convert one or more equal-length Arrow lists to a matrix with one row per list."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def as_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the texts and the byte length of each. Texts must be non-null."""
    if not len(texts):
        return np.empty(0, np.uint8), np.empty(0, np.int64)
    binary = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]], np.diff(
        offsets
    )

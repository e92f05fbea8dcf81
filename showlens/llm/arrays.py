"""Ragged array helpers for tasks: a flat NumPy array plus ``bounds``, the row offsets into it."""

import numpy as np
import pyarrow as pa


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to offsets: zero followed by their cumulative sum."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def element_row_indices(bounds: np.ndarray, dtype: type = np.int64) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(bounds) - 1, dtype=dtype), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the sum of each row, or 0 for an empty row."""
    sums = np.zeros(len(bounds) - 1)
    non_empty = np.diff(bounds) > 0
    sums[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty], dtype=np.float64)
    return sums


def find_true_runs(mask: np.ndarray) -> np.ndarray:
    """Return a (start, exclusive end) row for each run of true values."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2)


def unpack_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and row bounds of a string or binary column, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def pack_bytes(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a binary column from the raw bytes of each row's values."""
    offsets = pa.array(bounds * values.itemsize).cast(pa.int32()).buffers()[1]
    buffers = [None, offsets, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def pack_lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Build a list column from flat values and row bounds."""
    return pa.ListArray.from_arrays(pa.array(bounds).cast(pa.int32()), values)


def pack_struct(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build a struct column from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))

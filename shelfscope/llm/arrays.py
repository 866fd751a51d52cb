"""Vectorised helpers for ragged arrays: many short lists stored as flat values plus offsets."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

# Odd multipliers with well-mixed bits.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive elements with equal keys."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def unpack_list_array(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and values of a numeric list column, treating nulls as empty lists."""
    lengths = column.value_lengths().fill_null(0).to_numpy()
    return lengths_to_offsets(lengths), column.flatten().to_numpy()


def unpack_binary_array(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and bytes of a string or binary column, treating nulls as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return offsets - offsets[0], np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]


def to_binary_array(offsets: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """Pack each numeric list into one binary value to avoid per-element overhead in Spark."""
    buffers = [
        pa.py_buffer(array) for array in (offsets * np.int64(values.itemsize), values)
    ]
    column = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, *buffers]
    )
    return column.cast(pa.binary())


def chain_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two arrays of 64-bit hashes element-wise into order-sensitive 64-bit hashes."""
    mixed = first * _GOLDEN_RATIO_64
    mixed += second
    mixed ^= mixed >> np.uint64(29)
    mixed *= _MIX_MULTIPLIER
    return mixed


def sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of `width` values by doubling. Combined halves may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def window_starts(offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return per-list offsets and start indices of the `width`-element windows within each list."""
    window_counts = np.maximum(np.diff(offsets) - width + 1, 0)
    return lengths_to_offsets(window_counts), concat_ranges(offsets[:-1], window_counts)

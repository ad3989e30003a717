"""Helpers for ragged arrays stored as flat values plus offsets, a layout Arrow and NumPy can share zero-copy."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def count_per_segment(indices: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count how many of the sorted ``indices`` fall in each segment."""
    return np.diff(np.searchsorted(indices, offsets))


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def to_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and zero-based offsets of ``strings``, which must not contain nulls."""
    strings = strings.cast(pa.large_binary())
    if not len(strings):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 ``data`` and ``offsets``."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def balanced_slices(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Split items into contiguous batches of similar size. Each exceeds ``budget`` by at most its last item."""
    offsets = lengths_to_offsets(sizes + 1)
    n_batches = -(-offsets[-1] // budget)
    boundaries = np.unique(
        np.searchsorted(offsets, np.linspace(0, offsets[-1], n_batches + 1))
    )
    return (slice(start, end) for start, end in pairwise(boundaries.tolist()))


def slices_by_bytes(strings: pa.Array, budget: int) -> Iterator[slice]:
    return balanced_slices(pc.binary_length(strings).to_numpy(), budget)

"""NumPy helpers for ragged arrays, stored as variable-length segments of one flat array."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

# 2^64 divided by the golden ratio, the standard Fibonacci hashing multiplier.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def sizes_to_offsets(sizes) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_segment_ids(sizes) -> np.ndarray:
    """Return the segment ID of each element."""
    return np.repeat(np.arange(len(sizes)), sizes)


def segment_ids_and_positions(sizes) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment ID and its position within that segment."""
    segment_ids = sizes_to_segment_ids(sizes)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - sizes_to_offsets(sizes)[segment_ids],
    )


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each maximal run in which all keys are constant."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    boundaries = np.flatnonzero(is_boundary)
    return boundaries[:-1], boundaries[1:]


def iter_slices(data: bytes, starts: np.ndarray, ends: np.ndarray) -> Iterable[bytes]:
    return map(data.__getitem__, map(slice, starts.tolist(), ends.tolist()))


def binary_array(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Wrap consecutive slices of ``data`` in an Arrow binary array without copying them."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit-mixing function to unsigned 64-bit values."""
    mixed = values * GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(32)
    mixed *= GOLDEN_RATIO_64
    return mixed

"""Helpers for ragged arrays, which store a batch of texts as flat values plus group offsets.

``offsets`` always has one more entry than there are groups: group ``i`` is the slice
``offsets[i]:offsets[i + 1]``.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

# Odd multipliers with well-distributed bits, used for hash mixing.
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert group lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def group_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in every column."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def find_runs(
    classes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return start and stop indices of runs of the same non-zero class within each group."""
    is_boundary = np.ones(len(classes) + 1, bool)
    is_boundary[1:-1] = classes[1:] != classes[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    nonzero_runs = np.flatnonzero(classes[boundaries[:-1]])
    return boundaries[nonzero_runs], boundaries[nonzero_runs + 1]


def concat_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, stop)`` into one array."""
    offsets = lengths_to_offsets(stops - starts)
    return np.repeat(starts - offsets[:-1], stops - starts) + np.arange(offsets[-1])


def flatten_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the strings' concatenated bytes and their offsets. Nulls are treated as empty."""
    strings = strings.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with each group's raw bytes as one value."""
    buffers = [None, pa.py_buffer(offsets * data.itemsize), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per group."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def hash_integers(values: np.ndarray) -> np.ndarray:
    """Hash integers to well-distributed unsigned 64-bit values."""
    hashes = (values.astype(np.uint64, copy=False) + _GOLDEN_RATIO) * _MIX_MULTIPLIER
    hashes ^= hashes >> np.uint64(32)
    hashes *= _MIX_MULTIPLIER
    hashes ^= hashes >> np.uint64(32)
    return hashes


def chain(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    return hash_integers(first * _GOLDEN_RATIO + second)


def hash_slots(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map hashes to slot indices in a hash table of size ``2 ** bits``."""
    return (hashes >> np.uint64(64 - bits)).view(np.int64)


def reduce_windows(
    values: np.ndarray, width: int, combine: Callable = chain
) -> np.ndarray:
    """Reduce each sliding window to one value, producing n-gram hashes by default.

    Each window combines two possibly overlapping halves, so the cost is logarithmic in ``width``.
    """
    if width == 1:
        return values
    half_windows = reduce_windows(values, (width + 1) // 2, combine)
    step = width // 2
    return combine(half_windows[:-step], half_windows[step:])

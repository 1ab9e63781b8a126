"""NumPy utilities for ragged arrays and 64-bit hashing.

A ragged array is stored as flat values plus offsets, called ``bounds``: list ``i`` is
``values[bounds[i]:bounds[i + 1]]``.
"""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=bounds[1:])
    return bounds


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the list that each value belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + size - 1`` for each start and size."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def reduce_lists(
    values: np.ndarray,
    bounds: np.ndarray,
    ufunc: np.ufunc = np.add,
    dtype: type | None = None,
) -> np.ndarray:
    """Reduce each list along the last axis. Empty lists reduce to 0."""
    non_empty = bounds[1:] > bounds[:-1]
    reduced = ufunc.reduceat(
        values[..., : bounds[-1]], bounds[:-1][non_empty], axis=-1, dtype=dtype
    )
    result = np.zeros((*values.shape[:-1], len(non_empty)), reduced.dtype)
    result[..., non_empty] = reduced
    return result


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of consecutive rows with equal keys."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def count_distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts."""
    sorted_values = np.sort(values)
    bounds = run_bounds(sorted_values)
    return sorted_values[bounds[:-1]], np.diff(bounds)


def to_lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def from_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Convert an Arrow list array to values and bounds, treating null lists as empty."""
    sizes = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), sizes_to_bounds(sizes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each span ``data[start:end]``, reading it in 8-byte blocks."""
    padded = np.concatenate([data.view(np.uint8), np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    lengths = (ends - starts) * data.itemsize
    block_counts = (lengths + 7) >> 3
    bounds = sizes_to_bounds(block_counts)
    offsets = (np.arange(bounds[-1]) - np.repeat(bounds[:-1], block_counts)) << 3
    remaining_bytes = np.repeat(lengths, block_counts) - offsets
    blocks = uint64_view[np.repeat(starts * data.itemsize, block_counts) + offsets]
    blocks <<= (np.maximum(8 - remaining_bytes, 0) << 3).view(np.uint64)
    blocks += remaining_bytes.view(np.uint64) * _GOLDEN_RATIO
    prefix_sums = np.zeros(len(blocks) + 1, np.uint64)
    np.cumsum(mix64(blocks), out=prefix_sums[1:])
    return np.diff(prefix_sums[bounds])


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of ``width`` hashes at each position, zero-padding past the end."""
    rolling_hashes = hashes.copy()
    for step in range(1, width):
        rolling_hashes *= _GOLDEN_RATIO
        rolling_hashes[:-step] += hashes[step:]
    return mix64(rolling_hashes)


def window_starts(bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start of every full window of ``width`` values in each list, as a ragged array."""
    counts = np.maximum(np.diff(bounds) - width + 1, 0)
    return ranges(bounds[:-1], counts), sizes_to_bounds(counts)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)

"""NumPy helpers for executor-side code.

Variable-length lists are stored as a flat array plus ``offsets``: list ``i`` is ``offsets[i]:offsets[i + 1]``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Map integers to evenly distributed 64-bit hashes using the bijective SplitMix64 finalizer."""
    values = values.astype(np.uint64)
    values ^= values >> np.uint64(30)
    values *= _MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def sizes_to_offsets(sizes) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each list, or 0 for an empty list."""
    is_nonempty = np.diff(offsets) > 0
    sums = np.zeros(
        (len(is_nonempty), *values.shape[1:]), np.result_type(values, np.int64)
    )
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=sums.dtype
    )
    return sums


def expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand integer ranges into parallel arrays of range indices and values."""
    offsets = sizes_to_offsets(sizes)
    parent_indices = offsets_to_parent_indices(offsets)
    return (
        parent_indices,
        np.arange(offsets[-1]) + (starts - offsets[:-1])[parent_indices],
    )


def slice_by_weight(weights, max_weight: int) -> Iterator[slice]:
    """Yield contiguous slices with a total weight of at most ``max_weight``. A heavier element gets its own slice."""
    prefix_sums, start = sizes_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(prefix_sums, prefix_sums[start] + max_weight, "right"))
            - 1,
        )
        yield slice(start, stop)
        start = stop


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_start)


def first_occurrence_indices(keys: np.ndarray) -> np.ndarray:
    """Return the index of each key's first occurrence."""
    order = np.argsort(keys)
    starts = run_starts(keys[order])
    first_indices = np.empty_like(order)
    first_indices[order] = np.repeat(
        np.minimum.reduceat(order, starts), np.diff(starts, append=len(keys))
    )
    return first_indices


def span_coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by at least one half-open span."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def to_struct_array(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(values, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten(list_array: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Flatten an Arrow list array into ``(parent row indices, values)``. Null lists are treated as empty."""
    return (
        offsets_to_parent_indices(
            sizes_to_offsets(list_array.value_lengths().fill_null(0).to_numpy())
        ),
        list_array.flatten(),
    )

"""NumPy helpers for ragged arrays, stored as flat values and row ``offsets`` like an Arrow list array."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Map integers to well-distributed unsigned 64-bit hashes with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def window_hashes(values: np.ndarray, width: int, step: int = 1) -> np.ndarray:
    """Hash every complete sliding window of ``width`` values spaced ``step`` apart."""
    count = max(0, len(values) - (width - 1) * step)
    hashes = values[:count].astype(np.uint64)
    for shift in range(step, width * step, step):
        hashes *= GOLDEN_RATIO_64
        hashes += values[shift : shift + count]
    return mix64(hashes)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the offsets of rows with the given lengths."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers starting at each ``starts[i]``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true at index 0 and wherever any column differs from its previous value."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def run_start_indices(is_run_start: np.ndarray) -> np.ndarray:
    """Return the start index of the run that contains each position."""
    return np.maximum.accumulate(np.arange(len(is_run_start)) * is_run_start)


def sort_rows(values: np.ndarray, offsets: np.ndarray) -> None:
    """Sort each row in place."""
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()


def chunk_by_weight(weights: np.ndarray, budget: int) -> Iterator[tuple[int, int]]:
    """Split a sequence into index ranges whose total weight, excluding the last element, is below ``budget``."""
    starts = np.flatnonzero(mark_run_starts(counts_to_offsets(weights)[:-1] // budget))
    return pairwise([*starts.tolist(), len(weights)])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(list_array: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a numeric list array, treating null lists as empty."""
    return list_array.flatten().to_numpy(), counts_to_offsets(
        list_array.value_lengths().fill_null(0).to_numpy()
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))

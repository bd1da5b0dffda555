"""NumPy helpers for segmented (ragged) arrays, such as the words of a batch of documents.

Segment ``i`` is ``values[offsets[i]:offsets[i + 1]]``, and may be empty.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def segment_bounds(lengths: np.ndarray) -> np.ndarray:
    """Return the offsets of consecutive segments with the given lengths."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(starts[i], starts[i] + lengths[i])`` for every ``i``."""
    offsets = segment_bounds(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of an integer or boolean array. Unsigned 64-bit sums wrap on overflow."""
    prefix_sums = np.zeros(
        len(values) + 1, np.uint64 if values.dtype == np.uint64 else np.int64
    )
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def duplicate_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking every element whose value occurs more than once."""
    order = np.argsort(values)
    sorted_mask = ~run_start_mask(values[order])
    sorted_mask[:-1] |= sorted_mask[1:]
    mask = np.empty_like(sorted_mask)
    mask[order] = sorted_mask
    return mask


def slice_by_budget(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Slice items into one or more batches. Each may exceed ``budget`` by less than its last item."""
    split_points = np.flatnonzero(run_start_mask(segment_bounds(sizes)[:-1] // budget))[
        1:
    ].tolist()
    return map(slice, [0, *split_points], [*split_points, len(sizes)])


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Convert the segments to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array | list) -> pa.StructArray:
    """Combine columns of equal length into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))

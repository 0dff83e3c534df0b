"""NumPy helpers for ragged arrays: variable-length items stored as one flat array plus offsets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``width`` values. The inputs must already be well mixed."""
    count = max(len(values) - width + 1, 0)
    hashes = np.zeros(count, np.uint64)
    for step in range(width):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += values[step : step + count]
    return mix64(hashes)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent item index of each element in the flat array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start .. start + length - 1``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def gather_windows(values: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Return one row of ``width`` values per start index, zero-padded past the end of the array."""
    min_start = starts.min(initial=len(values))
    padded = np.concatenate(
        [
            values[min_start : starts.max(initial=0) + width],
            np.zeros(width, values.dtype),
        ]
    )
    return np.lib.stride_tricks.sliding_window_view(padded, width)[starts - min_start]


def is_run_start(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first element and wherever any key differs from its previous value."""
    run_starts = np.zeros(len(keys[0]), bool)
    run_starts[:1] = True
    for key in keys:
        run_starts[1:] |= key[1:] != key[:-1]
    return run_starts


def is_singleton_run(run_starts: np.ndarray) -> np.ndarray:
    """Given a mask of run starts, return a mask of the runs of length one."""
    return run_starts & np.roll(run_starts, -1)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    values = np.sort(values)
    return values[is_run_start(values)]


def is_duplicated(values: np.ndarray) -> np.ndarray:
    """Return a mask of all elements whose value occurs more than once."""
    order = np.argsort(values)
    duplicated = np.empty(len(values), bool)
    duplicated[order] = ~is_singleton_run(is_run_start(values[order]))
    return duplicated


def iter_batch_slices(offsets: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of items with a total length of at most ``max_size``. An oversized item gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def merge_spans(
    parent_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent spans per parent. Return parent indices, starts and ends, sorted in that order."""
    base = parent_indices.astype(np.int64) << 32
    starts = np.sort(base + starts)
    ends = np.sort(base + ends)
    is_new_span = starts > np.concatenate([[-1], ends])[:-1]
    starts = starts[is_new_span]
    ends = ends[np.roll(is_new_span, -1)]
    return starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF


def build_struct_lists(
    parent_indices: np.ndarray, count: int, **fields: np.ndarray | pa.Array
) -> pa.ListArray:
    """Build a list of structs for each of ``count`` parents. ``parent_indices`` must be sorted ascending."""
    offsets = np.searchsorted(parent_indices, np.arange(count + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(list(fields.values()), list(fields))
    )

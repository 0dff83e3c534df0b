"""Single-shard suffix arrays, built by prefix doubling (Manber and Myers 1993; Larsson and Sadakane 2007)."""

import numpy as np

from skyledger.llm.arrays import is_singleton_run, is_run_start


def add_terminators(
    symbols: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Increment every symbol and append a 0 terminator to each sequence. Return the new symbols and offsets."""
    return np.insert(symbols.astype(np.int32) + 1, offsets[1:], 0), offsets + np.arange(
        len(offsets)
    )


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the rank of each suffix for sequences from ``add_terminators``.

    A suffix ends at its sequence's terminator, and equal suffixes share a rank. Each iteration doubles the
    compared prefix length and sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    suffix_array = np.arange(size)
    rank = np.zeros(size, np.int64)
    ends = np.flatnonzero(symbols == 0)
    suffix_lengths = np.repeat(ends, np.diff(ends, prepend=-1)) - suffix_array

    bits_per_symbol = int(symbols.max(initial=255)).bit_length()
    depth = 63 // bits_per_symbol
    keys = np.zeros(size, np.int64)
    for step in range(depth):
        keys <<= bits_per_symbol
        keys[: max(size - step, 0)] |= symbols[step:]
    padding_bits = bits_per_symbol * np.maximum(depth - suffix_lengths, 0)
    keys = keys >> padding_bits << padding_bits

    tied = suffix_array.copy()
    while len(tied):
        key_order = np.argsort(keys)
        suffixes = suffix_array[tied[key_order]]
        suffix_array[tied] = suffixes
        is_group_start = is_run_start(keys[key_order])
        rank[suffixes] = np.maximum.accumulate(np.where(is_group_start, tied, 0))
        is_unresolved = ~is_singleton_run(is_group_start) & (
            suffix_lengths[suffixes] >= depth
        )
        tied = tied[is_unresolved]
        suffixes = suffixes[is_unresolved]
        keys = rank[suffixes] << 32 | rank[suffixes + depth]
        depth *= 2
    return suffix_array, rank


def batch_lower_bound(
    symbols: np.ndarray,
    suffix_array: np.ndarray,
    depth: int,
    targets: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
) -> np.ndarray:
    """Binary search each ``suffix_array[low:high]`` for the first suffix whose symbol at ``depth`` is >= its target.

    The searches are vectorized. All suffixes in a range must share their first ``depth`` symbols.
    """
    low, high = low.copy(), high.copy()
    active = np.flatnonzero(low < high)
    while len(active):
        middle = (low[active] + high[active]) >> 1
        below_target = symbols[suffix_array[middle] + depth] < targets[active]
        low[active[below_target]] = middle[below_target] + 1
        high[active[~below_target]] = middle[~below_target]
        active = active[low[active] < high[active]]
    return low

"""Order MinHash (Marçais et al. 2019): fingerprints whose similarity decreases with edit distance.

Each k-mer is tagged with its occurrence number, so repeating a passage changes the set. For each random
permutation, the smallest few k-mers are selected, sorted by text position, and hashed as a tuple. Two texts match
in a slot only if they share those k-mers in the same order, so unlike plain MinHash this is sensitive to
reordered text.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.llm.arrays import hash_windows, mix64, is_run_start
from skyledger.llm.texts import Texts, map_text_blocks

KMERS_PER_BATCH = 1 << 12
# Padding sentinel: the first value beyond the Unicode code point range.
BOUNDARY = 0x110000


def order_minhash(
    text: Column | str,
    num_slots: int = 64,
    k: int = 6,
    tuple_size: int = 2,
    seed: int = 0,
) -> Column:
    """Fingerprint each full text as an array of ``num_slots`` integers, each a hash of ``tuple_size`` k-mers.

    A k-mer is a window of ``k`` code points. The text is padded at both ends, so even an empty string has enough
    k-mers. Null is treated as empty. Fingerprints are deterministic for the same text and parameters.
    """
    if num_slots < 1 or not 0 < tuple_size < k:
        raise ValueError("needs slots >= 1 and 0 < tuple_size < k")
    # Multiplying hashes by an odd number permutes them, so each slot gets its own odd multiplier.
    multipliers = (
        mix64(
            np.arange(1, num_slots + 1, dtype=np.uint64) + np.uint64(seed << 32)
        ).astype(np.uint32)
        | 1
    )

    def compute_fingerprints(texts: Texts) -> dict:
        kmer_tuples = np.array(
            [
                _select_min_kmers(string, multipliers, k, tuple_size)
                for string in texts.strings()
            ]
        )
        slot_hashes = hash_windows(kmer_tuples.ravel(), tuple_size)[
            ::tuple_size
        ].astype(np.int32)
        return {
            "fingerprint": pa.ListArray.from_arrays(
                np.arange(0, len(slot_hashes) + 1, num_slots), slot_hashes
            )
        }

    return map_text_blocks(text, compute_fingerprints, "fingerprint array<int>")[
        "fingerprint"
    ]


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of slots in which two fingerprints match, from 0 to 1."""
    return F.size(
        F.array_remove(F.zip_with(left, right, lambda a, b: a == b), False)
    ) / F.size(left)


def to_hex(fingerprint: Column | str) -> Column:
    """Encode a fingerprint as a lowercase hex string with eight digits per slot."""
    hex_slots = F.transform(
        fingerprint, lambda slot: F.lpad(F.hex(F.pmod(slot, F.lit(1 << 32))), 8, "0")
    )
    return F.lower(F.array_join(hex_slots, ""))


def _select_min_kmers(
    text: str, multipliers: np.ndarray, k: int, count: int
) -> np.ndarray:
    """Select the ``count`` smallest occurrence-tagged k-mers per permutation and return their hashes in text order."""
    code_points = np.full(len(text) + 2 * (k - 1), BOUNDARY, np.uint64)
    code_points[k - 1 : k - 1 + len(text)] = np.frombuffer(
        text.encode("utf-32-le"), np.uint32
    )
    kmers = hash_windows(mix64(code_points), k)

    # Sort by hash, then position, so identical k-mers are adjacent and in order of occurrence.
    index = np.arange(len(kmers), dtype=np.uint64)
    sorted_keys = np.sort(kmers >> 32 << 32 | index)
    positions = (sorted_keys & 0xFFFFFFFF).astype(np.intp)
    occurrence = index - np.maximum.accumulate(index * is_run_start(sorted_keys >> 32))
    tagged_hashes = mix64(kmers[positions] + occurrence).astype(np.uint32)

    num_batches = -(-len(kmers) // KMERS_PER_BATCH)
    bounds = pairwise(len(kmers) * i // num_batches for i in range(num_batches + 1))
    min_idx = np.hstack(
        [
            start
            + _pop_smallest_indices(
                multipliers[:, None] * tagged_hashes[start:stop], count
            )
            for start, stop in bounds
        ]
    )
    if num_batches > 1:
        min_idx = np.take_along_axis(
            min_idx,
            _pop_smallest_indices(multipliers[:, None] * tagged_hashes[min_idx], count),
            axis=1,
        )
    return kmers[np.sort(positions[min_idx], axis=1)]


def _pop_smallest_indices(ranks: np.ndarray, count: int) -> np.ndarray:
    """Return the column indices of the ``count`` smallest values per row, overwriting those values in place."""
    rows = np.arange(len(ranks))
    columns = np.empty((len(ranks), count), np.intp)
    for step in range(count):
        columns[:, step] = ranks.argmin(axis=1)
        ranks[rows, columns[:, step]] = 0xFFFFFFFF
    return columns

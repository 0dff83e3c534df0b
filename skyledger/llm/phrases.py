"""Prefix-free parsing (Boucher et al. 2019), adapted so that each shard can sort its suffixes independently.

A trigger is a window whose rolling hash falls in the lowest ``1 / period`` of the hash range, and a phrase extends
to the end of the next trigger. Suffixes are ordered by the rest of their phrase, then by the parse that follows.
Suffixes that share their first ``length`` bytes end their phrases at the same trigger, so triggers serve as shard
keys. If a span of ``length`` bytes has no trigger, its minimum-hash window ends the phrase instead.

A *context* is the data a shard needs for one phrase occurrence: the phrase, starting at the first suffix assigned
to it, plus enough of the following text to make its last suffix ``length`` bytes long.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from skyledger.llm.arrays import (
    is_duplicated,
    mix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    is_run_start,
    gather_windows,
)
from skyledger.llm.suffix_array import build_suffix_array, add_terminators
from skyledger.llm.texts import Texts

SUFFIXES_PER_BATCH = 1 << 17
HASH_BASE = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class PhraseParser:
    """Parser for comparing text suffixes on their first ``length`` bytes, using triggers of ``window`` bytes."""

    length: int = 50
    window: int = 10
    period: int = 64

    def __post_init__(self) -> None:
        if not 0 < self.window < self.length <= 1000 or self.period < 2:
            raise ValueError("needs 0 < window < length <= 1000 and period >= 2")

    @property
    def reach(self) -> int:
        """Maximum distance in bytes from the start of a suffix to its trigger."""
        return self.length - self.window

    def parse(
        self, texts: Texts
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of phrases as (first suffix offset in ``texts.data``, suffix count, trigger offset)."""
        is_long_enough = np.ones(len(texts.data), bool)
        tail_lengths = np.minimum(texts.lengths, self.length - 1)
        is_long_enough[
            concat_ranges(texts.offsets[1:] - tail_lengths, tail_lengths)
        ] = False

        for batch_start in range(
            0, len(texts.data) - self.length + 1, SUFFIXES_PER_BATCH
        ):
            triggers = self._closing_triggers(
                texts.data[
                    batch_start : batch_start + SUFFIXES_PER_BATCH + self.length - 1
                ]
            )
            is_valid_suffix = is_long_enough[batch_start : batch_start + len(triggers)]
            starts = np.flatnonzero(is_run_start(triggers, is_valid_suffix))
            suffix_counts = np.diff(starts, append=len(triggers))
            is_valid_phrase = is_valid_suffix[starts]
            if is_valid_phrase.any():
                yield batch_start + starts[is_valid_phrase], suffix_counts[
                    is_valid_phrase
                ], batch_start + triggers[starts[is_valid_phrase]]

    def _closing_triggers(self, data: np.ndarray) -> np.ndarray:
        n_windows = len(data) - self.window + 1
        hashes = np.ones(n_windows, np.uint32)
        values = data.astype(np.uint32)
        for step in range(self.window):
            hashes += values[step : step + n_windows]
            hashes *= HASH_BASE
        hashes = (hashes ^ hashes >> 15) * HASH_BASE

        # Clamp all trigger hashes to the same value and break ties by position, so the first trigger is selected.
        min_keys = np.maximum(hashes, np.uint32(2**32 // self.period)).astype(
            np.int64
        ) << 32 | np.arange(n_windows)
        span = 1
        while span <= self.reach:
            step = min(span, self.reach + 1 - span)
            min_keys = np.minimum(min_keys[:-step], min_keys[step:])
            span += step
        return min_keys & 0xFFFFFFFF

    def contexts(
        self, data: np.ndarray, starts: np.ndarray, suffix_counts: np.ndarray
    ) -> Texts:
        return _gather_slices(data, starts, suffix_counts + self.length - 1)

    def may_match(self, contexts: Texts, trigger_offsets: np.ndarray) -> np.ndarray:
        """Return a candidate mask that is False only for contexts that cannot share a suffix with another.

        ``trigger_offsets`` holds each trigger's position within its context. Any match covers the trigger, with at
        least half of its remaining bytes on one side of it.
        """
        half_reach = (self.reach + 1) // 2
        is_candidate = np.zeros(len(contexts), bool)
        for start in (trigger_offsets - half_reach, trigger_offsets):
            rows = np.flatnonzero(
                (start >= 0) & (start + half_reach + self.window <= contexts.lengths)
            )
            side_hashes = hash_at(
                contexts.data,
                contexts.offsets[rows] + start[rows],
                half_reach + self.window,
            )
            is_candidate[rows[is_duplicated(side_hashes)]] = True
        return is_candidate

    def corpus_order(
        self, contexts: Texts, trigger_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return all suffixes in sorted order as (context index, offset in context, differs from previous suffix)."""
        dictionary, phrase_ids = _gather_slices(
            contexts.data, contexts.offsets[:-1], trigger_offsets + self.window
        ).dictionary()
        symbols, phrase_offsets = add_terminators(dictionary.data, dictionary.offsets)
        _, dictionary_rank = build_suffix_array(symbols)
        parse_rank, parse_group = self._sort_parse(
            contexts, trigger_offsets + self.window
        )

        suffix_counts = contexts.lengths - self.length + 1
        context_ids = lengths_to_parent_indices(suffix_counts)
        offsets = concat_ranges(0, suffix_counts)
        phrase_key = dictionary_rank[phrase_offsets[phrase_ids][context_ids] + offsets]
        parse_key = parse_rank[context_ids]
        order = np.argsort(phrase_key << 32 | parse_key)
        bytes_after_phrase = self.reach - (trigger_offsets[context_ids] - offsets)
        is_group_start = is_run_start(
            (phrase_key << 32 | parse_group[bytes_after_phrase, parse_key])[order]
        )
        return context_ids[order], offsets[order], is_group_start

    def _sort_parse(
        self, contexts: Texts, phrase_lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the rank of the parse suffix after each phrase, and common-prefix group IDs by depth and rank.

        Later phrases belong to other shards' dictionaries, so parse suffixes are compared by their raw bytes.
        """
        suffix_bytes = gather_windows(
            contexts.data, contexts.offsets[:-1] + phrase_lengths, self.reach
        )
        suffix_bytes *= (
            np.arange(self.reach) < (contexts.lengths - phrase_lengths)[:, None]
        )
        order = np.argsort(suffix_bytes.view(f"S{self.reach}").ravel())
        mismatches = suffix_bytes[order[1:]] != suffix_bytes[order[:-1]]
        lcp = np.concatenate(
            [
                [0],
                np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), self.reach),
            ]
        )
        groups = np.cumsum(
            lcp < np.arange(self.reach + 1)[:, None], axis=1, dtype=np.int32
        )
        return np.argsort(order), groups


def hash_at(data: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of the ``width`` bytes at each start offset."""
    padded = gather_windows(data, starts, -(-width // 8) * 8)
    padded[:, width:] = 0
    hashes = np.ones(len(starts), np.uint64)
    for chunk in padded.view(np.uint64).T:
        hashes = mix64(hashes + chunk)
    return hashes


def _gather_slices(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> Texts:
    """Gather short, possibly overlapping slices of ``data``."""
    width = int(lengths.max())
    length_masks = np.arange(width) < np.arange(width + 1)[:, None]
    return Texts(
        gather_windows(data, starts, width)[length_masks[lengths]],
        lengths_to_offsets(lengths),
    )

"""Prefix filtering with k-wise token signatures (Wang, Xiao et al., SIGMOD 2016).

A set's tokens are sorted by ascending frequency and partitioned into frequency classes. Rare tokens are used as
single-token signatures. Class ``k`` uses combinations of ``k`` tokens, which are far more selective. To limit
the number of combinations, each class is hash-partitioned into groups, and tokens combine only within a group.

Two sets with no common signature share at most ``k - 1`` tokens per group. From a group's ``k``-th token onward,
each token scanned without a signature match therefore implies one more token missing from the other set. The
prefix is extended until more tokens are missing than the threshold allows, so there are no false negatives.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from skyledger.llm.arrays import (
    mix64,
    lengths_to_parent_indices,
    concat_ranges,
    is_run_start,
)


@dataclass(frozen=True)
class PrefixScheme:
    """Prefix filter for a Jaccard threshold of ``percent``. ``class_limits[k - 1]`` is class ``k``'s max frequency."""

    percent: int = 75
    class_limits: Sequence[int] = (32, 1024)

    def least_overlap(self, size: int) -> int:
        return -(-size * self.percent // 100)

    def signatures(
        self, size: int, tokens: np.ndarray, frequencies: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a set's distinct signatures and the *reach* of each.

        The reach is the size of the largest set for which the signature can be the first match. ``size`` is the
        full set size, while ``tokens`` holds only the tokens shared with other sets, in global order.
        """
        signatures, reaches = map(
            np.concatenate, zip(*self._by_level(size, tokens, frequencies), strict=True)
        )
        order = np.lexsort((-reaches, signatures))
        order = order[is_run_start(signatures[order])]
        return signatures[order], reaches[order]

    def _by_level(
        self, size: int, tokens: np.ndarray, frequencies: np.ndarray
    ) -> Iterator[tuple]:
        """Yield signatures and reaches for each level at which the set can match.

        A set's level is the bit length of its size, and higher levels use more groups. A pair is matched at the
        level of the larger set.
        """
        classes = np.searchsorted(self.class_limits, frequencies) + 1
        slack_per_group = sum(range(len(self.class_limits) + 1))
        for level in range(
            size.bit_length(), (size * 100 // self.percent).bit_length() + 1
        ):
            min_size = 1 << level - 1
            # Cap the group count so tokens consumed before groups emit signatures are at most half of any overlap.
            num_groups = self.least_overlap(min_size) // max(2 * slack_per_group, 1)
            min_reach = self.least_overlap(size) if min_size <= size else min_size
            arity = classes if num_groups else np.ones_like(classes)
            yield from self._combine(size, tokens, arity, max(num_groups, 1), min_reach)

    def _combine(
        self,
        size: int,
        tokens: np.ndarray,
        arity: np.ndarray,
        num_groups: int,
        min_reach: int,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        group_ids = arity * num_groups + (tokens % np.uint64(num_groups)).astype(
            np.int64
        )
        order = np.argsort(group_ids, kind="stable")
        indices = np.arange(len(tokens))
        group_starts = np.maximum.accumulate(indices * is_run_start(group_ids[order]))
        emits_signature = np.empty(len(tokens), bool)
        emits_signature[order] = indices - group_starts + 1 >= arity[order]

        max_overlap = len(tokens) - (np.cumsum(emits_signature) - emits_signature)
        reach = max_overlap * (100 + self.percent) // self.percent - size
        in_prefix = emits_signature & (reach >= min_reach)
        tokens = tokens[order]
        arity = arity[order]
        reach = reach[order]
        in_prefix = in_prefix[order]

        for k in range(1, len(self.class_limits) + 2):
            # Build combinations backward from their last token, extending with each earlier token in the group.
            first_idx = np.flatnonzero(in_prefix & (arity == k))
            signatures = tokens[first_idx]
            reaches = reach[first_idx]
            for _ in range(k - 1 if len(first_idx) else 0):
                num_choices = first_idx - group_starts[first_idx]
                parent = lengths_to_parent_indices(num_choices)
                first_idx = concat_ranges(group_starts[first_idx], num_choices)
                signatures = mix64(signatures)[parent] + tokens[first_idx]
                reaches = reaches[parent]
            yield signatures, reaches

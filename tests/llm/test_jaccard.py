import random

import numpy as np
import pytest
from skyledger.llm.arrays import mix64
from skyledger.llm.prefixes import PrefixScheme
from tests.support import values


@pytest.mark.parametrize("percent", [40, 75, 100])
def test_sets_at_threshold_share_signature_within_size_bounds(percent):
    scheme = PrefixScheme(percent, (30, 60))
    rng = random.Random(percent)
    for _ in range(400):
        union_size = rng.choice([3, 9, 40, 85, 170, 700])
        tokens = mix64(
            np.arange(union_size, dtype=np.uint64) + np.uint64(rng.getrandbits(60))
        )
        frequencies = np.sort(rng.choices(range(rng.randrange(80), 90), k=union_size))
        # Place the differing tokens early so they push the shared tokens out of the prefix.
        diff_size = union_size - scheme.least_overlap(union_size)
        diff = rng.sample(range(rng.randint(diff_size, union_size)), diff_size)
        split = rng.randint(0, diff_size)
        left, right = (
            np.delete(np.arange(union_size), np.array(absent, int))
            for absent in (diff[:split], diff[split:])
        )
        left_bounds, right_bounds = (
            dict(
                zip(
                    *scheme.signatures(len(idx), tokens[idx], frequencies[idx]),
                    strict=True
                )
            )
            for idx in (left, right)
        )
        assert any(
            bound >= len(right) and right_bounds.get(key, 0) >= len(left)
            for key, bound in left_bounds.items()
        )


def test_single_shared_frequent_token_yields_no_candidate():
    left, right = (
        mix64(np.array([0, *range(start, start + 99)], np.uint64) + np.uint64(1))
        for start in (100, 200)
    )
    for frequency, expected_shared in ((2, 1), (100, 0), (5000, 0)):
        signatures = (
            PrefixScheme().signatures(100, tokens, np.full(100, frequency))[0]
            for tokens in (left, right)
        )
        assert len(np.intersect1d(*signatures)) == expected_shared

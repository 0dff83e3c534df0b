import random

import numpy as np
import pytest
from skyledger.llm.rans import Coder
from skyledger.llm.tokenizing import tokenize
from tests.support import values


def skewed_ids(count):
    return np.minimum(np.random.default_rng(count).zipf(1.2, count), 70_000)


@pytest.mark.parametrize(
    "ids", [np.full(700, 5), *map(skewed_ids, (1, 511, 513, 1_200_000))], ids=len
)
def test_segments_decode_independently(ids):
    coder = Coder.for_counts(np.bincount(ids))
    stream, checkpoints = coder.encode(ids)
    segments = [
        coder.decode(stream, checkpoint) for checkpoint in reversed(checkpoints)
    ]
    assert np.array_equal(np.concatenate(segments[::-1]), ids)
    assert len(checkpoints) == (3 if len(ids) > 1000 else 1)


def test_encoded_size_is_within_one_percent_of_entropy():
    ids = np.random.default_rng(0).geometric(0.01, 500_000)
    counts = np.bincount(ids)
    stream, _ = Coder.for_counts(counts).encode(ids)
    assert 8 * len(stream) == pytest.approx(
        -np.log2(counts[ids] / len(ids)).sum(), rel=0.01
    )


def test_rejects_corrupted_streams_and_unknown_ids():
    ids = skewed_ids(5000)
    coder = Coder.for_counts(np.bincount(ids))
    stream, (checkpoint,) = coder.encode(ids)
    # Deliberately corrupt the stream by flipping a bit or truncating it.
    for corrupted in (
        stream[:100] + bytes([stream[100] ^ 16]) + stream[101:],
        stream[:-40],
    ):
        with pytest.raises(ValueError, match="damaged block"):
            coder.decode(corrupted, checkpoint)
    with pytest.raises(ValueError, match="missing"):
        coder.encode(np.array([0]))

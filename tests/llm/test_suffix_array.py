import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm.arrays import merge_spans, lengths_to_offsets
from skyledger.llm.suffix_array import build_suffix_array, add_terminators


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from([0, 0, 0, 1, 70_000]), max_size=40), max_size=5)
)
def test_suffix_array_is_sorted_and_equal_suffixes_share_rank(sequences):
    symbols, _ = add_terminators(
        np.array(sum(sequences, []), np.int64),
        lengths_to_offsets([len(s) for s in sequences]),
    )
    symbol_list = symbols.tolist()
    suffixes = [
        symbol_list[start : symbol_list.index(0, start)]
        for start in range(len(symbol_list))
    ]
    order, rank = build_suffix_array(symbols)
    sorted_suffixes = sorted(suffixes)
    assert [suffixes[start] for start in order] == sorted_suffixes
    assert rank.tolist() == [sorted_suffixes.index(suffix) for suffix in suffixes]


def test_merges_overlapping_or_adjacent_spans_within_each_sequence():
    spans = np.array(
        [(1, 4, 6), (0, 9, 12), (0, 0, 8), (0, 2, 3), (1, 0, 4), (1, 7, 8)]
    )
    assert np.transpose(merge_spans(*spans.T)).tolist() == [
        [0, 0, 8],
        [0, 9, 12],
        [1, 0, 6],
        [1, 7, 8],
    ]

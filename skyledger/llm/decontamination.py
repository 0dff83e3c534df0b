"""Detection of benchmark contamination in a training corpus using suffix arrays.

Each task splits its documents into shards and builds a suffix array over each shard's words. Every suffix of every
benchmark item is then binary-searched in it, word by word, until it stops matching. This yields the longest
verbatim matches and their positions. The corpus is never shuffled, and words are compared exactly.

Words are runs of ASCII letters, digits and non-ASCII characters. Only A to Z are lowercased.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import (
    distinct,
    merge_spans,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    is_run_start,
    iter_batch_slices,
    build_struct_lists,
)
from skyledger.llm.columns import pack_doc_struct, unpack_doc_struct
from skyledger.llm.suffix_array import (
    batch_lower_bound,
    build_suffix_array,
    add_terminators,
)
from skyledger.llm.texts import LETTERS_AND_DIGITS, Texts, as_bytes, map_text_blocks
from skyledger.runtime import materialize

WINDOW_WORDS = 10
SHARD_BYTES = 4 << 20
BENCHMARK_BLOCK_BYTES = 16 << 20
MATCHES_PER_BATCH = 1 << 20

SEARCH_RESULT_SCHEMA = """
    n_words long,
    spans array<struct<start: long, end: long>>,
    matches array<struct<item_id: string, start: long, length: long>>"""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Annotate every row of ``docs`` with its overlap with the items of ``benchmark`` (``item_id``, ``text``).

    A match is ``window`` or more consecutive words of an item, or the whole of a shorter item. Adds:

    - ``n_words`` and ``n_hit``: the total word count and the number of words covered by any match;
    - ``matches``: for each matching item, its id as a string and the zero-based word offset and length of its
      longest match. Ties are broken by earliest position.

    Null and empty texts have no words and match nothing, on either side. Duplicate documents are preserved,
    duplicate items count once, and ids may be null. The benchmark is sent to the executors in blocks of about
    ``block_bytes``, with one pass over the corpus per block.
    """
    if window < 1:
        raise ValueError("window must be at least one word")
    items = benchmark.select(
        F.col("item_id").cast("string"), as_bytes("text").alias("text")
    ).dropna(subset="text")
    num_blocks = max(
        math.ceil(
            (items.agg(F.sum(F.length("text") + 16)).first()[0] or 0) / block_bytes
        ),
        1,
    )

    df = pack_doc_struct(docs, spans=F.array(), matches=F.array())
    for block in range(num_blocks):
        block_df = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block
        ).distinct()
        df = (materialize(df) if block else df).withColumn(
            "found", _search(F.col("doc.text"), block_df, window)
        )
        merged_columns = (
            F.concat(name, f"found.{name}").alias(name) for name in ("spans", "matches")
        )
        df = df.select("doc", "found.n_words", *merged_columns)
    return unpack_doc_struct(
        df,
        n_words=F.col("n_words"),
        n_hit=_count_covered_words(F.col("spans")),
        matches=F.sort_array("matches"),
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, in which ``find_contamination`` finds no match."""
    annotated_df = find_contamination(
        pack_doc_struct(docs, text=F.col("text")), benchmark, window
    )
    return unpack_doc_struct(annotated_df.filter(F.size("matches") == 0))


def _count_covered_words(spans: Column) -> Column:
    """Count the words covered by at least one span."""

    def make_state(word_count: Column, end: Column) -> Column:
        return F.struct(
            word_count.cast("long").alias("words"), end.cast("long").alias("end")
        )

    def add_span(acc: Column, span: Column) -> Column:
        end = F.greatest(acc["end"], span["end"])
        return make_state(
            acc["words"] + end - F.greatest(acc["end"], span["start"]), end
        )

    return F.aggregate(F.sort_array(spans), make_state(F.lit(0), F.lit(0)), add_span)[
        "words"
    ]


@dataclass(frozen=True)
class _Items:
    """Benchmark items encoded as terminated sequences of word ids."""

    ids: pa.Array
    vocabulary: Texts
    symbols: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "_Items":
        words, offsets = (
            Texts.of(table["text"].combine_chunks()).lower().words(LETTERS_AND_DIGITS)
        )
        vocabulary, word_ids = words.dictionary()
        return cls(
            table["item_id"].combine_chunks(),
            vocabulary,
            *add_terminators(word_ids, offsets),
        )


def _search(text: Column, block_df: DataFrame, window: int) -> Column:
    items = _Items.of(block_df.toArrow())
    return map_text_blocks(
        text,
        lambda shard: _search_shard(shard, items, window),
        SEARCH_RESULT_SCHEMA,
        SHARD_BYTES,
    )


def _search_shard(shard: Texts, items: _Items, window: int) -> dict:
    words, word_offsets = shard.lower().words(LETTERS_AND_DIGITS)
    # Prepend the benchmark vocabulary so that its words keep their ids in the dictionary encoding.
    _, word_ids = Texts.of(
        pa.concat_arrays([items.vocabulary.to_arrow(), words.to_arrow()])
    ).dictionary()
    symbols, offsets = add_terminators(word_ids[len(items.vocabulary) :], word_offsets)
    doc_idx = lengths_to_parent_indices(np.diff(offsets))

    match_lengths = np.zeros(len(symbols), np.int64)
    longest = [np.zeros((4, 0), np.int64)]
    for item, position, length in _iter_matches(symbols, items, window):
        match_lengths[position] = length
        longest.append(
            _select_longest_matches(
                np.stack(
                    [doc_idx[position], item, position, np.full(len(item), length)]
                )
            )
        )
    doc, item, position, length = _select_longest_matches(
        np.concatenate(longest, axis=1)
    )

    hits = np.flatnonzero(match_lengths)
    match_starts = hits - offsets[doc_idx[hits]]
    span_doc_idx, starts, ends = merge_spans(
        doc_idx[hits], match_starts, match_starts + match_lengths[hits]
    )
    match_fields = {
        "item_id": items.ids.take(item),
        "start": position - offsets[doc],
        "length": length,
    }
    return {
        "n_words": np.diff(word_offsets),
        "spans": build_struct_lists(span_doc_idx, len(shard), start=starts, end=ends),
        "matches": build_struct_lists(doc, len(shard), **match_fields),
    }


def _select_longest_matches(matches: np.ndarray) -> np.ndarray:
    """Select the longest match per document and item, breaking ties by earliest position.

    The four rows of ``matches`` hold documents, items, positions and lengths.
    """
    doc, item, position, length = matches
    matches = matches[:, np.lexsort((position, -length, item, doc))]
    return matches[:, is_run_start(matches[0], matches[1])]


def _iter_matches(
    symbols: np.ndarray, items: _Items, window: int
) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Yield batches of item indices, shard positions and their longest match length, shortest first."""
    suffix_array, _ = build_suffix_array(symbols)
    lengths = np.diff(items.offsets) - 1
    min_len = np.clip(lengths, 1, window)
    item, suffix = lengths_to_parent_indices(lengths - min_len + 1), concat_ranges(
        items.offsets[:-1], lengths - min_len + 1
    )
    low, high = np.zeros_like(suffix), np.full_like(suffix, len(suffix_array))

    depth = 0
    while len(suffix):
        targets = items.symbols[suffix + depth]
        next_low = batch_lower_bound(symbols, suffix_array, depth, targets, low, high)
        next_high = batch_lower_bound(
            symbols, suffix_array, depth, targets + 1, next_low, high
        )
        can_extend = (next_low < next_high) & (targets > 0)

        # An item's ranges at one depth are identical or disjoint. Matches outside the next depth's ranges end here.
        is_match = min_len[item] <= depth
        outer_low, outer_high = (
            distinct((item << 32 | bound)[is_match]) for bound in (low, high)
        )
        inner_low, inner_high = (
            distinct((item << 32 | bound)[is_match & can_extend])
            for bound in (next_low, next_high)
        )
        starts = np.sort(np.concatenate([outer_low, inner_high]))
        sizes = np.sort(np.concatenate([inner_low, outer_high])) - starts
        for batch in iter_batch_slices(lengths_to_offsets(sizes), MATCHES_PER_BATCH):
            packed_matches = concat_ranges(starts[batch], sizes[batch])
            yield packed_matches >> 32, suffix_array[packed_matches & 0xFFFFFFFF], depth

        item, suffix, low, high = (
            item[can_extend],
            suffix[can_extend],
            next_low[can_extend],
            next_high[can_extend],
        )
        depth += 1

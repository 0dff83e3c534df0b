"""Build word shingle sets for documents and find the shingles that occur in more than one set.

Texts are split on ASCII whitespace and ASCII letters are lowercased. Each shingle is identified by a 64-bit
hash and each set by a 128-bit digest, so duplicate texts map to the same set from the start.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame

from skyledger.llm.arrays import (
    distinct,
    hash_windows,
    is_duplicated,
    lengths_to_offsets,
    is_run_start,
)
from skyledger.llm.exchange import (
    BUNDLE_SCHEMA,
    Bundle,
    ShuffleSpec,
    group_indices_by_shard,
    concat_bundles,
    receive,
)
from skyledger.llm.texts import NOT_WHITESPACE, Texts, as_bytes, map_text_blocks

SHARD_SHINGLES = 2_000_000


def summarise_shingle_set(text: Column, shingle_size: int) -> Column:
    """Return a struct with the shingle set's ``size`` and the ``high`` and ``low`` halves of its digest."""

    def summarise_block(texts: Texts) -> dict:
        sets = _build_shingle_sets(texts, shingle_size)
        return {name: sets[name] for name in ("size", "high", "low")}

    return map_text_blocks(text, summarise_block, "size long, high long, low long")


def find_shared_shingles(
    docs: DataFrame, shingle_size: int, total_shingles: int
) -> DataFrame:
    """Return the ``shingles`` that each set shares with other sets, keyed by set digest.

    ``total_shingles`` is the approximate combined size of all sets. The first shuffle is by shingle hash, which
    drops shingles unique to one set (the majority) before they become Spark rows. The rest are shuffled by set.
    """
    shards = max(
        math.ceil(total_shingles / SHARD_SHINGLES),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    by_shingle = ShuffleSpec(_partition_by_shingle, shards)
    by_set = ShuffleSpec(_partition_by_set, shards)

    def build_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[Bundle]:
        for batch in batches:
            for _, texts in Texts.of(batch["text"]).blocks():
                sets = _build_shingle_sets(texts, shingle_size)
                yield sets | {"is_shared": np.zeros(len(sets["shingle"]), bool)}

    texts_df = docs.select(as_bytes("text").alias("text"))
    bundles_df = texts_df.mapInArrow(
        lambda batches: by_shingle.send(build_bundles(batches)), BUNDLE_SCHEMA
    )
    bundles_df = receive(
        bundles_df,
        by_shingle,
        lambda bundles: by_set.send([_filter_shared_shingles(bundles)]),
        BUNDLE_SCHEMA,
    )
    return receive(
        bundles_df,
        by_set,
        _to_record_batches,
        "high long, low long, shingles array<long>",
    )


def _build_shingle_sets(texts: Texts, shingle_size: int) -> Bundle:
    """Build each text's shingle set. A text with fewer than ``shingle_size`` words forms at most one shingle."""
    words, offsets = texts.lower().words(NOT_WHITESPACE)
    vocabulary, word_indices = words.dictionary()
    unique_words = vocabulary.to_arrow().to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
    )[word_indices]
    shingles = hash_windows(hashes, shingle_size)

    sets = [
        (
            distinct(shingles[start : stop - shingle_size + 1])
            if stop - start >= shingle_size
            else hash_windows(hashes[start:stop], max(stop - start, 1))
        )
        for start, stop in pairwise(offsets.tolist())
    ]
    digests = np.frombuffer(
        b"".join(xxhash.xxh3_128_digest(members.tobytes()) for members in sets),
        np.int64,
    )
    sizes = np.array([len(members) for members in sets])
    return {
        "high": digests[::2].copy(),
        "low": digests[1::2].copy(),
        "size": sizes,
        "shingle": np.concatenate(sets),
    }


def _get_canonical_set_indices(sets: Bundle) -> np.ndarray:
    """Map each posting to a canonical row of ``sets``. Sets with the same digest map to the same row."""
    digest_order = np.lexsort((sets["low"], sets["high"]))
    is_first = is_run_start(sets["high"][digest_order], sets["low"][digest_order])
    canonical_indices = np.empty_like(digest_order)
    canonical_indices[digest_order] = digest_order[is_first][np.cumsum(is_first) - 1]
    return np.repeat(canonical_indices, sets["size"])


def _select_postings(
    sets: Bundle, set_indices: np.ndarray, rows: np.ndarray, *columns: str
) -> Bundle:
    """Bundle ``columns`` of the postings at ``rows``. Each run of equal ``set_indices`` becomes one set row."""
    run_starts = np.flatnonzero(is_run_start(set_indices[rows]))
    digests = {
        name: sets[name][set_indices[rows[run_starts]]] for name in ("high", "low")
    }
    return (
        digests
        | {"size": np.diff(run_starts, append=len(rows))}
        | {name: sets[name][rows] for name in columns}
    )


def _mark_shared_shingles(
    bundles: list[Bundle],
) -> tuple[Bundle, np.ndarray, np.ndarray, np.ndarray]:
    """Concatenate bundles and flag the shingles that occur in more than one set.

    Also returns each posting's set index, a mask that deduplicates the postings, and the indices of the
    deduplicated postings that are not the first for their shingle.
    """
    sets = concat_bundles(bundles)
    set_indices = _get_canonical_set_indices(sets)
    shingles = sets["shingle"]
    rows = np.flatnonzero(is_duplicated(shingles))
    rows = rows[
        np.lexsort((~sets["is_shared"][rows], set_indices[rows], shingles[rows]))
    ]
    dedup_mask = np.ones(len(shingles), bool)
    dedup_mask[rows] = is_run_start(shingles[rows], set_indices[rows])
    rows = rows[dedup_mask[rows]]
    is_repeat = ~is_run_start(shingles[rows])
    sets["is_shared"][rows[is_repeat | np.roll(is_repeat, -1)]] = True
    return sets, set_indices, dedup_mask, rows[is_repeat]


def _partition_by_shingle(
    bundles: list[Bundle], shards: int
) -> Iterator[tuple[int, Bundle]]:
    """Partition each shingle's first posting by shingle hash, and the rest (already flagged shared) by set digest."""
    sets, set_indices, dedup_mask, repeat_rows = _mark_shared_shingles(bundles)
    keys = sets["shingle"].copy()
    distinct_rows = np.flatnonzero(dedup_mask)
    keys[repeat_rows] = sets["low"].view(np.uint64)[set_indices[repeat_rows]]
    for shard, indices in group_indices_by_shard(keys[distinct_rows], shards):
        yield shard, _select_postings(
            sets, set_indices, distinct_rows[indices], "shingle", "is_shared"
        )


def _filter_shared_shingles(bundles: list[Bundle]) -> Bundle:
    sets, set_indices, dedup_mask, _ = _mark_shared_shingles(bundles)
    return _select_postings(
        sets, set_indices, np.flatnonzero(dedup_mask & sets["is_shared"]), "shingle"
    )


def _partition_by_set(
    bundles: list[Bundle], shards: int
) -> Iterator[tuple[int, Bundle]]:
    """Deduplicate sets and their shingles, then partition by set digest."""
    sets = concat_bundles(bundles)
    set_indices = _get_canonical_set_indices(sets)
    rows = np.lexsort((sets["shingle"], set_indices))
    rows = rows[is_run_start(set_indices[rows], sets["shingle"][rows])]
    for shard, indices in group_indices_by_shard(
        sets["low"].view(np.uint64)[set_indices[rows]], shards
    ):
        yield shard, _select_postings(sets, set_indices, rows[indices], "shingle")


def _to_record_batches(bundles: list[Bundle]) -> Iterator[pa.RecordBatch]:
    for _, sets in _partition_by_set(bundles, 1):
        shingles = pa.ListArray.from_arrays(
            lengths_to_offsets(sets["size"]), sets["shingle"].view(np.int64)
        )
        yield pa.record_batch(
            {"high": sets["high"], "low": sets["low"], "shingles": shingles}
        )

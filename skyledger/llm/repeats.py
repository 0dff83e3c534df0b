"""Exact substring deduplication across documents, using suffix ordering from a prefix-free parse.

1. Each task parses its documents into phrase contexts (see ``phrases``) and deduplicates them map-side, keeping
   the occurrences in the earliest document. All other occurrences are known duplicates, so highly repetitive
   text adds little shuffle data.
2. Contexts are sharded by trigger. Each shard combines the suffix arrays of its dictionary and its parse to
   sort its suffixes, which makes equal substrings adjacent.
3. The duplicate spans are joined back to their documents and removed.

To handle skew, hot triggers (those with too many distinct contexts for one shard) are detected on a sample. Their
contexts are split into individual suffixes, which are sharded by their full contents. This affects only
partitioning: equal substrings still go to the same shard.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import (
    merge_spans,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    is_run_start,
    build_struct_lists,
)
from skyledger.llm.columns import pack_doc_struct, unpack_doc_struct
from skyledger.llm.exchange import (
    BUNDLE_SCHEMA,
    FAN_OUT,
    Bundle,
    ShuffleSpec,
    group_indices_by_shard,
    exchanging,
    concat_bundles,
    receive,
)
from skyledger.llm.phrases import PhraseParser, hash_at
from skyledger.llm.texts import Texts, as_bytes
from skyledger.operators.joins import join_lookup, union_by_name
from skyledger.runtime import materialize

SHARD_BYTES = 6 << 20
CONTEXTS_PER_BATCH = 20_000
# The sample is sized so that a trigger filling a quarter of a shard is expected to have this many sampled contexts.
HOT_TRIGGER_SAMPLE_COUNT = 64
MAX_HOT_TRIGGERS = 1 << 20

SPAN_SCHEMA = "doc_id long, variant long, start long, end long"


def remove_repeats(
    docs: DataFrame,
    parser: PhraseParser = PhraseParser(),
    shard_bytes: int = SHARD_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Remove every substring of ``parser.length`` bytes that also occurs in a document with a smaller ``doc_id``.

    Returns every row of ``docs`` with ``removed`` (maximal removed spans, as ``start`` and exclusive ``end``) and
    ``kept`` (the remaining bytes). A span boundary may split a multi-byte character. Substrings are matched exactly
    against the original input and never cross documents. Null text is treated as empty. Rows with the same id are
    not deduplicated against each other, and rows with a null id are excluded from matching. Each shard processes
    the suffixes of about ``shard_bytes`` of text.
    """
    # Disambiguate rows with duplicate ids by a hash of their text. Other rows use 0 to avoid carrying the hash.
    id_counts = (
        docs.groupBy(F.col("doc_id").cast("long").alias("doc_id")).count().dropna()
    )
    duplicate_ids = materialize(id_counts.filter(F.col("count") > 1).select("doc_id"))
    texts = docs.select(
        F.col("doc_id").cast("long"), as_bytes("text").alias("text")
    ).dropna()
    unique_id_texts = texts.join(duplicate_ids, "doc_id", "left_anti").withColumn(
        "variant", F.lit(0).cast("long")
    )
    variant = F.xxhash64(as_bytes("text")).bitwiseOR(1)
    texts = union_by_name(
        [
            unique_id_texts,
            texts.join(duplicate_ids, "doc_id", "left_semi")
            .distinct()
            .withColumn("variant", variant),
        ]
    )

    with exchanging(docs.sparkSession):
        spans = materialize(_find_repeated_spans(texts, parser, shard_bytes, fan_out))

    df = pack_doc_struct(docs, doc_id=F.col("doc_id").cast("long"), variant=variant)
    df = df.join(duplicate_ids.withColumn("shared", F.lit(True)), "doc_id", "left")
    df = df.withColumn(
        "variant", F.when(F.col("shared"), F.col("variant")).otherwise(0)
    )
    spans_by_doc = spans.groupBy("doc_id", "variant").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )
    df = join_lookup(df, spans_by_doc, ["doc_id", "variant"], "left")

    remove_spans_udf = F.arrow_udf(
        _remove_spans, "removed array<struct<start: long, end: long>>, kept binary"
    )
    df = df.select("doc", remove_spans_udf(as_bytes("doc.text"), "spans").alias("cut"))
    return unpack_doc_struct(df, removed=F.col("cut.removed"), kept=F.col("cut.kept"))


def _find_repeated_spans(
    texts: DataFrame, parser: PhraseParser, shard_bytes: int, fan_out: int
) -> DataFrame:
    total_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    num_shards = max(
        math.ceil(total_bytes / shard_bytes),
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    search = _RepeatSearch(parser, _find_hot_triggers(texts, parser, shard_bytes))
    shuffle = ShuffleSpec(search.deal, num_shards, fan_out)
    map_output = texts.mapInArrow(
        lambda batches: shuffle.send(chain.from_iterable(map(search.produce, batches))),
        BUNDLE_SCHEMA,
    )
    return receive(map_output, shuffle, search.finish, SPAN_SCHEMA)


def _find_hot_triggers(
    texts: DataFrame, parser: PhraseParser, shard_bytes: int
) -> np.ndarray:
    """Return the sorted hashes of the top triggers with enough distinct contexts to skew a shard."""

    def extract_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = Texts.of(batch["text"])
            for starts, counts, triggers in parser.parse(block):
                trigger_hashes = hash_at(block.data, triggers, parser.window).view(
                    np.int64
                )
                contexts = (
                    parser.contexts(block.data, starts, counts)
                    .to_arrow()
                    .cast(pa.binary())
                )
                yield pa.record_batch({"trigger": trigger_hashes, "context": contexts})

    contexts_per_shard = shard_bytes / (parser.reach / 2 + 1)
    sample_modulus = max(int(contexts_per_shard / 4 / HOT_TRIGGER_SAMPLE_COUNT), 1)
    sample = texts.filter(
        F.pmod(F.xxhash64("doc_id", "variant"), F.lit(sample_modulus)) == 0
    )
    contexts = sample.mapInArrow(extract_contexts, "trigger long, context binary")
    context_counts = (
        contexts.select("trigger", F.xxhash64("context"))
        .distinct()
        .groupBy("trigger")
        .count()
    )
    hot_triggers = (
        context_counts.filter(F.col("count") >= HOT_TRIGGER_SAMPLE_COUNT)
        .orderBy(F.desc("count"), "trigger")
        .limit(MAX_HOT_TRIGGERS)
    )
    return np.sort(hot_triggers.toArrow()["trigger"].to_numpy().view(np.uint64))


@dataclass(frozen=True)
class _Contexts:
    """A columnar batch of phrase contexts and their occurrences.

    Each context has a trigger offset (``lead``), a ``doc_id`` and an occurrence count (``uses``). ``variant`` and
    ``place`` (the byte offset in the document) have one entry per occurrence, stored contiguously by context.
    """

    texts: Texts
    lead: np.ndarray
    doc_id: np.ndarray
    uses: np.ndarray
    variant: np.ndarray
    place: np.ndarray

    @classmethod
    def of(cls, bundle: Bundle) -> "_Contexts":
        texts = Texts(bundle["text"], lengths_to_offsets(bundle["size"]))
        return cls(
            texts,
            *(bundle[name] for name in ("lead", "doc_id", "uses", "variant", "place")),
        )

    def bundle(self) -> Bundle:
        return {
            "text": self.texts.data,
            "size": self.texts.lengths.astype(np.int16),
            "lead": self.lead.astype(np.int16),
            "doc_id": self.doc_id,
            "uses": self.uses.astype(np.int32),
            "variant": self.variant,
            "place": self.place.astype(np.int32),
        }

    def bundles(
        self, rows_by_shard: Iterator[tuple[int, np.ndarray]]
    ) -> Iterator[tuple[int, Bundle]]:
        """Yield a ``(shard, bundle)`` pair containing the contexts at each shard's row indices."""
        use_offsets = lengths_to_offsets(self.uses)
        for shard, rows in rows_by_shard:
            texts = self.texts.take(rows)
            use_idx = concat_ranges(use_offsets[rows], self.uses[rows])
            columns = (
                self.lead[rows],
                self.doc_id[rows],
                self.uses[rows],
                self.variant[use_idx],
                self.place[use_idx],
            )
            yield shard, _Contexts(texts, *columns).bundle()

    def folded(self) -> tuple["_Contexts", Bundle]:
        """Return the contexts deduplicated to their earliest document, and the duplicate spans in later documents."""
        texts, codes = self.texts.dictionary()
        trigger_offsets = np.empty(len(texts), np.int64)
        min_doc_id = np.full(len(texts), np.iinfo(np.int64).max)
        trigger_offsets[codes] = self.lead
        np.minimum.at(min_doc_id, codes, self.doc_id)
        is_duplicate = self.doc_id > min_doc_id[codes]

        keep_idx = np.flatnonzero(~np.repeat(is_duplicate, self.uses))
        keep_codes = np.repeat(codes, self.uses)[keep_idx]
        keep_idx = keep_idx[np.argsort(keep_codes, kind="stable")]
        deduplicated = _Contexts(
            texts,
            trigger_offsets,
            min_doc_id,
            np.bincount(keep_codes),
            self.variant[keep_idx],
            self.place[keep_idx],
        )
        duplicate_idx = np.flatnonzero(is_duplicate)
        return deduplicated, self.spans(
            duplicate_idx,
            np.zeros_like(duplicate_idx),
            self.texts.lengths[duplicate_idx],
        )

    def spans(self, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Bundle:
        """Map one context-relative span per entry in ``rows`` to merged document spans covering all occurrences."""
        span_idx = lengths_to_parent_indices(self.uses[rows])
        use_idx = concat_ranges(lengths_to_offsets(self.uses)[rows], self.uses[rows])
        order = np.lexsort((self.variant[use_idx], self.doc_id[rows[span_idx]]))
        span_idx = span_idx[order]
        use_idx = use_idx[order]
        doc_id = self.doc_id[rows[span_idx]]
        variant = self.variant[use_idx]
        offset = self.place[use_idx]
        is_new_doc = is_run_start(doc_id, variant)
        doc_idx, start, end = merge_spans(
            np.cumsum(is_new_doc) - 1,
            offset + starts[span_idx],
            offset + ends[span_idx],
        )
        return {
            "doc_id": doc_id[is_new_doc][doc_idx],
            "variant": variant[is_new_doc][doc_idx],
            "start": start,
            "end": end,
        }


@dataclass(frozen=True)
class _RepeatSearch:
    """Map, partition and reduce steps of the shuffle. A bundle holds either contexts or known duplicate spans."""

    parsing: PhraseParser
    hot_triggers: np.ndarray

    def produce(self, batch: pa.RecordBatch) -> Iterator[Bundle]:
        doc_ids = batch["doc_id"].to_numpy()
        variants = batch["variant"].to_numpy()
        texts = Texts.of(batch["text"])
        for starts, counts, triggers in self.parsing.parse(texts):
            num_splits = np.where(
                self._is_hot(hash_at(texts.data, triggers, self.parsing.window)),
                counts,
                1,
            )
            starts = concat_ranges(starts, num_splits)
            triggers = np.repeat(triggers, num_splits)
            contexts = self.parsing.contexts(
                texts.data, starts, np.repeat(counts // num_splits, num_splits)
            )
            rows = np.searchsorted(texts.offsets, starts, "right") - 1
            occurrences = variants[rows], starts - texts.offsets[rows]
            yield _Contexts(
                contexts,
                triggers - starts,
                doc_ids[rows],
                np.ones_like(rows),
                *occurrences,
            ).bundle()

    def deal(
        self, bundles: list[Bundle], num_shards: int
    ) -> Iterator[tuple[int, Bundle]]:
        contexts, span_bundles = self._fold(bundles)
        for spans in span_bundles:
            yield int(spans["doc_id"][0]) % num_shards, spans
        if contexts:
            yield from contexts.bundles(
                group_indices_by_shard(
                    self._shard_keys(contexts.texts, contexts.lead), num_shards
                )
            )

    def finish(self, bundles: list[Bundle]) -> Iterator[pa.RecordBatch]:
        contexts, span_bundles = self._fold(bundles)
        yield from map(pa.record_batch, span_bundles)
        if not contexts:
            return
        candidates = np.flatnonzero(
            self.parsing.may_match(contexts.texts, contexts.lead)
        )
        keys = self._shard_keys(
            contexts.texts.take(candidates), contexts.lead[candidates]
        )
        for _, batch_idx in group_indices_by_shard(
            keys >> 32, len(candidates) // CONTEXTS_PER_BATCH + 1
        ):
            rows = candidates[batch_idx]
            context_idx, offset, is_group_start = self.parsing.corpus_order(
                contexts.texts.take(rows), contexts.lead[rows]
            )
            doc_id = contexts.doc_id[rows][context_idx]
            is_duplicate = (
                doc_id
                > np.minimum.reduceat(doc_id, np.flatnonzero(is_group_start))[
                    np.cumsum(is_group_start) - 1
                ]
            )
            context_idx, start, end = merge_spans(
                context_idx[is_duplicate],
                offset[is_duplicate],
                offset[is_duplicate] + self.parsing.length,
            )
            yield pa.record_batch(contexts.spans(rows[context_idx], start, end))

    def _fold(self, bundles: list[Bundle]) -> tuple[_Contexts | None, list[Bundle]]:
        contexts = None
        span_bundles = [bundle for bundle in bundles if "text" not in bundle]
        if len(span_bundles) < len(bundles):
            contexts, spans = _Contexts.of(
                concat_bundles([bundle for bundle in bundles if "text" in bundle])
            ).folded()
            span_bundles.append(spans)
        return contexts, [spans for spans in span_bundles if len(spans["start"])]

    def _is_hot(self, hashes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.hot_triggers, hashes) < np.searchsorted(
            self.hot_triggers, hashes, "right"
        )

    def _shard_keys(self, contexts: Texts, trigger_offsets: np.ndarray) -> np.ndarray:
        starts = contexts.offsets[:-1]
        keys = hash_at(contexts.data, starts + trigger_offsets, self.parsing.window)
        is_hot = self._is_hot(keys)
        keys[is_hot] = hash_at(contexts.data, starts[is_hot], self.parsing.length)
        return keys


def _remove_spans(text: pa.Array, spans: pa.Array) -> pa.Array:
    texts = Texts.of(text)
    flat_spans = spans.flatten()
    parent_idx = lengths_to_parent_indices(
        spans.value_lengths().fill_null(0).to_numpy()
    )
    row, start, end = merge_spans(
        parent_idx,
        flat_spans.field("start").to_numpy(),
        flat_spans.field("end").to_numpy(),
    )

    boundaries = np.stack([start, end], axis=1) + texts.offsets[row, None]
    run_lengths = np.diff(boundaries.ravel(), prepend=0, append=len(texts.data))
    kept_lengths = texts.lengths - np.bincount(row, end - start, len(texts)).astype(
        np.int64
    )
    kept_texts = Texts(
        texts.data[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)],
        lengths_to_offsets(kept_lengths),
    )
    removed_spans = build_struct_lists(row, len(texts), start=start, end=end)
    return pa.StructArray.from_arrays(
        [removed_spans, kept_texts.to_arrow().cast(pa.binary())], ["removed", "kept"]
    )

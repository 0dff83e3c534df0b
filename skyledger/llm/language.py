"""Language identification with interpolated Kneser-Ney character models (Chen and Goodman 1999).

Spark counts and smooths the character 4-grams of all labelled documents, producing one model per language, stored
as sorted hash arrays. Each text is assigned the language with the lowest per-character cross-entropy, and is
rejected if that value exceeds a threshold calibrated on holdout documents. Models that are too large to fit in
memory at once stay distributed, and the texts are scored against one block of n-grams at a time.

Texts are lowercased, and each run of digits, punctuation and whitespace is collapsed to a single space.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from unicodedata import category

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.llm.arrays import lengths_to_offsets
from skyledger.llm.kneser_ney import (
    ORDER,
    SYMBOL_BITS,
    CharacterModel,
    ModelPart,
    compute_additive_terms,
    build_ngram_levels,
    compute_smoothing_statistics,
)
from skyledger.llm.memory import release_free_memory, limit_arrow_batches
from skyledger.llm.texts import Texts, as_bytes, map_text_blocks
from skyledger.operators.joins import join_lookup, union_by_name
from skyledger.operators.numbering import number_rows
from skyledger.runtime import materialize

UNDETERMINED = "und"
SPACE = ord(" ")
MAX_NGRAMS = 2_000_000
HOLDOUT_MODULUS = 10
# A cross-entropy measured on n characters is reduced by this many bits divided by sqrt(n) before thresholding.
RANDOM_BASELINE_BITS = 6.0
# Minimum margin between the holdout median and the rejection threshold, however low the holdout variance is.
MIN_MARGIN_BITS = 1.5
# Cross-entropies within this tolerance are tied, so floating-point summation order cannot change the prediction.
TIE_TOLERANCE_BITS = 1e-10

PREDICTION_SCHEMA = (
    "lang string, score double, cross_entropy double, n_symbols long, rejected boolean"
)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language models, with a cross-entropy rejection threshold for each language that could be calibrated.

    ``models`` hold the most frequent n-grams. The rest are in ``blocks``, which stay distributed.
    """

    models: dict[str, CharacterModel]
    limits: dict[str, float]
    blocks: tuple[DataFrame, ...] = ()

    def identify(self, docs: DataFrame, output_col: str = "verdict") -> DataFrame:
        """Return ``docs`` with a struct column ``output_col`` holding the prediction for each row's full ``text``.

        ``lang`` is the most likely language, with ties broken alphabetically. ``score`` is its normalized tempered
        likelihood, from 0 to 1. ``cross_entropy`` is in bits per symbol, over ``n_symbols`` symbols. ``rejected`` is
        true if the text exceeds that language's threshold. Texts that are null or contain no letters are ``und``,
        with score 0, and rejected. If no language was trained, all other texts are also ``und``, but not rejected.
        """
        models = self.models
        thresholds = self.limits
        languages = list(self.models)
        if not self.blocks:
            prediction = map_text_blocks(
                "text",
                lambda texts: _predict_batch(
                    *_compute_total_bits(texts, models), languages, thresholds
                ),
                PREDICTION_SCHEMA,
            )
            return docs.withColumn(output_col, prediction)

        digest = F.unhex(F.sha2(F.coalesce(as_bytes("text"), F.lit(b"")), 256))
        docs = docs.withColumn("_text_digest", digest)
        partial_scores = [_score_texts(docs, models, languages)]
        partial_scores += [
            _score_texts(docs, _collect_by_language(block, ModelPart), languages)
            for block in self.blocks
        ]
        bits_by_language = (
            union_by_name(partial_scores)
            .groupBy("_text_digest", "n_symbols", "language")
            .agg(F.sum("bits").alias("bits"))
        )
        ordered_bits = F.sort_array(F.collect_list(F.struct("language", "bits")))[
            "bits"
        ]
        totals = bits_by_language.groupBy("_text_digest", "n_symbols").agg(
            ordered_bits.alias("bits")
        )
        predictions = materialize(
            totals.select(
                "_text_digest",
                _predict_from_totals(languages, thresholds).alias(output_col),
            )
        )
        return join_lookup(
            docs.drop(output_col), predictions, ["_text_digest"], "left"
        ).drop("_text_digest")


def train_language_identifier(
    docs: DataFrame, false_rejection_rate: float = 0.001, max_ngrams: int = MAX_NGRAMS
) -> LanguageIdentifier:
    """Train on all rows with non-null ``text`` and ``lang``. Rows are not deduplicated.

    All n-grams are used for both smoothing and scoring. ``max_ngrams`` only limits how many are collected and
    broadcast at once: each additional block of that size costs one more pass over the texts being scored.
    For calibration, 10% of the texts are held out and scored by models trained on the rest. Each language's threshold
    rejects at most ``false_rejection_rate`` of its holdout texts. A language with no holdout texts rejects nothing.
    """
    is_holdout = F.pmod(F.xxhash64("text"), F.lit(HOLDOUT_MODULUS)) == 0
    labelled = docs.select(
        F.col("lang").cast("string"), as_bytes("text").alias("text")
    ).dropna()
    partial_counts = labelled.withColumn("held_back", is_holdout).mapInArrow(
        _count_ngrams, "lang string, ngram long, seen long, seen_in_trial long"
    )
    sum_exprs = (F.sum(name).alias(name) for name in ("seen", "seen_in_trial"))
    with limit_arrow_batches(docs.sparkSession):
        counts = materialize(partial_counts.groupBy("lang", "ngram").agg(*sum_exprs))
    full_counts = counts.selectExpr("lang", "false AS is_trial", "ngram", "seen")
    train_counts = counts.selectExpr(
        "lang", "true AS is_trial", "ngram", "seen_in_trial AS seen"
    ).where("seen > 0")
    statistics = compute_smoothing_statistics(
        union_by_name([full_counts, train_counts]), ["lang", "is_trial"]
    )

    calibration_identifier = _build_identifier(
        statistics.where("is_trial"), {}, max_ngrams
    )
    holdout = labelled.where(
        is_holdout & F.col("lang").isin(list(calibration_identifier.models))
    )
    holdout = calibration_identifier.identify(holdout).select("verdict.*")
    # Round so that the exact percentiles only have to track a few thousand distinct values.
    bits = F.round("cross_entropy", 2)
    adjusted_bits = F.round(
        bits - F.try_divide(F.lit(RANDOM_BASELINE_BITS), F.sqrt("n_symbols")), 2
    )
    threshold = F.greatest(
        F.percentile(adjusted_bits, 1 - false_rejection_rate),
        F.median(bits) + MIN_MARGIN_BITS,
    )
    thresholds = (
        holdout.groupBy("lang").agg(threshold.alias("limit")).dropna().collect()
    )
    return _build_identifier(
        statistics.where("NOT is_trial"), dict(thresholds), max_ngrams
    )


def _build_identifier(
    statistics: DataFrame, thresholds: dict[str, float], max_ngrams: int
) -> LanguageIdentifier:
    model_sizes = dict(statistics.groupBy("lang").count().collect())
    total_ngrams = sum(model_sizes.values())
    if total_ngrams <= max_ngrams:
        return LanguageIdentifier(
            _collect_by_language(statistics.drop("share"), CharacterModel), thresholds
        )

    terms = compute_additive_terms(statistics, ["lang"])
    rank = F.col("place")
    top_terms = (
        terms.where(rank <= max_ngrams)
        .drop("place", "leads", "gain")
        .toArrow()
        .to_pandas()
    )
    indices_by_lang = top_terms.groupby("lang").indices
    models = {
        lang: CharacterModel.of(top_terms.iloc[indices_by_lang.get(lang, [])])
        for lang in sorted(model_sizes)
    }
    # Sort by language so that each block spans few languages and its pass emits only a few values per text.
    sort_columns = ["lang", "order", "ngram", "weight", "leads", "gain"]
    remaining_terms = materialize(
        number_rows(terms.where(rank > max_ngrams), sort_columns, "place")
    )
    block_starts = range(1, total_ngrams - max_ngrams + 1, max_ngrams)
    blocks = (
        remaining_terms.where(rank.between(start, start + max_ngrams - 1)).drop("place")
        for start in block_starts
    )
    return LanguageIdentifier(models, thresholds, tuple(blocks))


def _collect_by_language(
    df: DataFrame, model_cls: type[CharacterModel | ModelPart]
) -> dict:
    return {
        lang: model_cls.of(group)
        for lang, group in df.toArrow().to_pandas().groupby("lang")
    }


def _score_texts(
    docs: DataFrame,
    models: Mapping[str, CharacterModel | ModelPart],
    languages: list[str],
) -> DataFrame:
    """Run one scoring pass, returning the ``language`` index and total ``bits`` per distinct text and model."""
    broadcast_models = docs.sparkSession.sparkContext.broadcast(models)

    def score_batch(texts: Texts) -> dict:
        lengths, total_bits = _compute_total_bits(texts, broadcast_models.value)
        return {"n_symbols": lengths, "bits": list(total_bits.T)}

    scores = docs.select(
        "_text_digest",
        map_text_blocks(
            "text", score_batch, "n_symbols long, bits array<double>"
        ).alias("score"),
    )
    scores = scores.dropDuplicates(["_text_digest"]).select("_text_digest", "score.*")
    scores = scores.withColumn(
        "language", F.lit([languages.index(lang) for lang in models])
    )
    try:
        with limit_arrow_batches(docs.sparkSession):
            return materialize(
                scores.select(
                    "_text_digest",
                    "n_symbols",
                    F.inline(F.arrays_zip("language", "bits")),
                )
            )
    finally:
        broadcast_models.destroy()


def _predict_from_totals(languages: list[str], thresholds: dict[str, float]) -> Column:
    """Build the prediction column from each text's ``n_symbols`` and per-language ``bits``."""
    spark_schema = StructType.fromDDL(PREDICTION_SCHEMA)
    arrow_schema = to_arrow_schema(spark_schema)

    def predict(lengths: pa.Array, bits: pa.Array) -> pa.Array:
        total_bits = bits.flatten().to_numpy().reshape(-1, len(languages)).T
        predictions = _predict_batch(
            lengths.to_numpy(), total_bits, languages, thresholds
        )
        return pa.record_batch(predictions, schema=arrow_schema).to_struct_array()

    return F.arrow_udf(predict, spark_schema)("n_symbols", "bits")


def _encode_character(character: str) -> int:
    """Encode a letter or mark as its lowercase 16-bit code point, and any other character as a space.

    Code points above 0xFFFF are mapped into the unused surrogate range, where they may collide.
    """
    if category(character)[0] not in "LM":
        return SPACE
    code_point = ord(character.lower()[0])
    return code_point if code_point <= 0xFFFF else 0xD800 + code_point % 0x800


def _extract_ngrams(strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each symbol of the texts, and the offsets of each text's n-grams."""
    code_points = np.frombuffer(
        " ".join(["", *strings, ""]).encode("utf-32-le"), np.uint32
    )
    symbol_lookup = np.zeros(int(code_points.max()) + 1, np.uint16)
    alphabet = [
        *range(min(len(symbol_lookup), 128)),
        *pc.unique(code_points[code_points >= 128]).to_pylist(),
    ]
    symbol_lookup[alphabet] = [
        _encode_character(chr(code_point)) for code_point in alphabet
    ]
    symbols = symbol_lookup[code_points]

    is_space = symbols == SPACE
    is_repeated_space = is_space[1:] & is_space[:-1]
    offsets = lengths_to_offsets([len(string) + 1 for string in strings])
    offsets -= np.searchsorted(np.flatnonzero(is_repeated_space), offsets)
    symbols = np.concatenate(
        [np.full(ORDER - 1, SPACE, np.uint16), symbols[1:][~is_repeated_space]]
    )

    ngrams = np.ndarray(offsets[-1], "<u8", symbols, strides=symbols.strides).copy()
    for position in range(ORDER - 2):
        # Mask out context from the previous text, except for its trailing space.
        masked_bits = SYMBOL_BITS * (ORDER - 2 - position)
        indices = offsets[:-1][np.diff(offsets) > position] + position
        ngrams[indices] = ngrams[indices] >> masked_bits << masked_bits
    return ngrams, offsets


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    release_free_memory()
    for batch in batches:
        for lang in pc.unique(batch["lang"]):
            partial_counts = []
            lang_mask = pc.equal(batch["lang"], lang)
            for is_holdout in (False, True):
                texts = Texts.of(
                    batch["text"].filter(
                        pc.and_(lang_mask, pc.equal(batch["held_back"], is_holdout))
                    )
                )
                for _, block in texts.blocks():
                    ngrams, counts = np.unique(
                        _extract_ngrams(block.strings())[0], return_counts=True
                    )
                    train_counts = np.zeros_like(counts) if is_holdout else counts
                    partial_counts.append(
                        pa.table(
                            {
                                "ngram": ngrams.view(np.int64),
                                "all": counts,
                                "trial": train_counts,
                            }
                        )
                    )
            by_ngram = pa.concat_tables(partial_counts).group_by(
                "ngram", use_threads=False
            )
            sums = by_ngram.aggregate([("all", "sum"), ("trial", "sum")])
            columns = [
                pa.repeat(lang, len(sums)),
                sums["ngram"],
                sums["all_sum"],
                sums["trial_sum"],
            ]
            yield from pa.table(
                columns, ["lang", "ngram", "seen", "seen_in_trial"]
            ).to_batches()


def _compute_total_bits(
    texts: Texts, models: Mapping[str, CharacterModel | ModelPart]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's symbol count, and a matrix of total bits with one row per model and one column per text."""
    strings = [
        string if any(map(str.isalpha, string)) else "" for string in texts.strings()
    ]
    ngrams, offsets = _extract_ngrams(strings)
    lengths = np.diff(offsets)
    total_bits = np.zeros((len(models), len(texts)))

    nonempty = np.flatnonzero(lengths)
    if models and len(nonempty):
        encoded = pa.array(ngrams).dictionary_encode()
        levels = build_ngram_levels(encoded.dictionary.to_numpy())
        ngram_ids = encoded.indices.to_numpy().astype(np.intp)
        total_bits[:, nonempty] = [
            np.add.reduceat(model.bits(levels)[ngram_ids], offsets[nonempty])
            for model in models.values()
        ]
    return lengths, total_bits


def _predict_batch(
    lengths: np.ndarray,
    total_bits: np.ndarray,
    languages: list[str],
    thresholds: dict[str, float],
) -> dict:
    lang = np.full(len(lengths), UNDETERMINED, object)
    score = np.zeros(len(lengths))
    best_bits = np.full(len(lengths), np.nan)
    rejected = lengths == 0

    nonempty = np.flatnonzero(lengths)
    if languages and len(nonempty):
        bits_per_symbol = total_bits[:, nonempty] / lengths[nonempty]
        sqrt_lengths = np.sqrt(lengths[nonempty])
        best_bits[nonempty] = bits_per_symbol.min(axis=0)
        best_index = (
            bits_per_symbol <= best_bits[nonempty] + TIE_TOLERANCE_BITS
        ).argmax(axis=0)

        lang[nonempty] = np.array(languages, object)[best_index]
        score[nonempty] = 1 / np.exp2(
            (best_bits[nonempty] - bits_per_symbol) * sqrt_lengths
        ).sum(axis=0)
        threshold = np.array([thresholds.get(name, np.inf) for name in languages])[
            best_index
        ]
        rejected[nonempty] = (
            best_bits[nonempty] - RANDOM_BASELINE_BITS / sqrt_lengths > threshold
        )
    cross_entropy = pa.array(best_bits, from_pandas=True)
    return {
        "lang": lang,
        "score": score,
        "cross_entropy": cross_entropy,
        "n_symbols": lengths,
        "rejected": rejected,
    }

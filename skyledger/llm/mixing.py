"""Mix sources to target weights using entropy balancing (Hainmueller 2012).

Each document gets a sampling rate as close to 1 as possible in relative entropy, subject to every source meeting
its target word count and no rate exceeding a cap. The solution is ``min(cap, exp(dual * size))``, with one dual
variable per source. The dual problem is convex and separable by source, so a Newton step for all sources takes one
aggregation over the histogram of document sizes. The rates are then rounded to integer copy counts.

Only histograms are shuffled. The source table also stays distributed, and its measured size determines the
strategy for joining it to the documents.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.columns import pack_doc_struct, null_safe_key, unpack_doc_struct
from skyledger.operators.joins import join_lookup
from skyledger.runtime import materialize

TOLERANCE = 1e-6
MAX_NEWTON_STEPS = 100
# A dual value low enough that every rate underflows to exactly 0.
ZERO_RATE_DUAL = -1000.0
# Resolution of the threshold between rounding up and rounding down.
ROUNDING_STEPS = 128


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace. Return 0 for null."""
    return F.regexp_count(
        F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")
    ).cast("long")


def build_mixing_plan(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
    size: Column | None = None,
) -> DataFrame:
    """Return every row of ``docs`` with its number of copies in the mix.

    A budget of ``share`` times the corpus word count is split among the sources in ``weights`` (``source``,
    ``weight``). Each source is capped at ``max_copies`` times its own word count, and the excess is redistributed
    by weight. Adds ``size`` (in words), ``source_size``, the source's ``target``, the document's ``rate``, and
    ``copies``: the rate rounded up or down to bring the source close to its target. The result is deterministic
    for the same rows and ``seed``. To use token counts instead of word counts, pass them as ``size``; null and
    negative counts are treated as 0.

    Null is treated as a regular source. A source without a positive weight has target 0, and multiple weights for
    a source are summed. Documents without words contribute to no target and keep rate 1. Duplicate rows are all
    counted and get the same number of copies.
    """
    if share < 0 or max_copies < 1:
        raise ValueError("needs share >= 0 and max_copies >= 1")
    uniform_draw = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) / 2.0**53
    )
    df = pack_doc_struct(
        docs, key=_source_key(), size=_document_size(size), draw=uniform_draw
    )
    sizes = materialize(df.drop("doc"))
    histogram = materialize(
        sizes.groupBy("key", "size").agg(F.sum("size").alias("words"))
    )

    sources = _solve_duals(
        histogram,
        _compute_source_targets(histogram, weights, share, max_copies),
        max_copies,
    )
    rate = _sampling_rate(max_copies)
    thresholds = _compute_rounding_thresholds(
        join_lookup(sizes, sources, ["key"]).withColumn("rate", rate)
    )
    sources = materialize(sources.join(thresholds, "key", "left"))

    df = join_lookup(df, sources, ["key"]).withColumn("rate", rate)
    should_round_up = (_fractional_rate() > 0) & (
        _rounding_step() < F.get("lines", _size_band())
    )
    copies = (F.floor("rate") + F.when(should_round_up, 1).otherwise(0)).cast("int")
    return unpack_doc_struct(
        df,
        **{name: F.col(name) for name in ("size", "source_size", "target", "rate")},
        copies=copies
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
    size: Column | None = None,
) -> DataFrame:
    """Resample ``docs``, emitting each row unchanged as many times as ``build_mixing_plan`` specifies."""
    df = pack_doc_struct(
        docs,
        **{name: F.col(name) for name in ("doc_id", "text", "source")},
        size=_document_size(size)
    )
    plan = build_mixing_plan(df, weights, share, max_copies, seed, F.col("size"))
    return unpack_doc_struct(
        plan.select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
    )


def _document_size(size: Column | None) -> Column:
    return (
        word_count(F.col("text"))
        if size is None
        else F.greatest(size.cast("long"), F.lit(0))
    )


def _source_key() -> Column:
    return null_safe_key(F.col("source").cast("string"))


def _sampling_rate(max_copies: int) -> Column:
    return F.least(F.exp(F.col("dual") * F.col("size")), F.lit(float(max_copies)))


def _compute_source_targets(
    histogram: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Allocate targets by water-filling: raise the words per unit weight until uncapped sources absorb the rest."""
    size, words = F.col("size"), F.col("words")
    sources = histogram.groupBy("key").agg(
        F.sum(words).alias("source_size"),
        F.min(F.when(size > 0, size)).alias("shortest"),
        F.max(size).alias("longest"),
        F.try_divide(F.sum(words.cast("decimal(19,0)") * size), F.sum(words))
        .cast("double")
        .alias("typical"),
    )
    weights = weights.where(F.col("weight") > 0).groupBy(_source_key().alias("key"))
    sources = materialize(
        sources.join(
            weights.agg(F.sum("weight").cast("double").alias("weight")), "key", "left"
        )
    )

    weight = F.col("weight")
    cap = F.col("source_size") * float(max_copies)
    level = 0.0
    while True:
        is_capped = cap <= level * weight
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_level = (
            (share * total_words - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn(
                "target", F.least(cap, F.coalesce(level * weight, F.lit(0.0)))
            )
        level = next_level


def _solve_duals(
    histogram: DataFrame, sources: DataFrame, max_copies: int
) -> DataFrame:
    """Solve for each source's ``dual`` with Newton's method, using bisection when a step leaves the bracket."""
    target = F.col("target")
    dual = F.col("dual")
    words = F.col("words")
    log_ratio = F.log(F.try_divide(target, "source_size"))
    is_capped = target >= F.col("source_size") * max_copies
    boundary_dual = F.when(target == 0, ZERO_RATE_DUAL).when(
        is_capped, math.log(max_copies) + 1
    )
    bounds = log_ratio / F.col("shortest"), log_ratio / F.col("longest")
    state = sources.select(
        "key",
        "source_size",
        "target",
        F.coalesce(boundary_dual, log_ratio / F.col("typical")).alias("dual"),
        F.least(*bounds).alias("low"),
        F.greatest(*bounds).alias("high"),
        boundary_dual.isNotNull().alias("solved"),
    )

    rate = _sampling_rate(max_copies)
    for _ in range(MAX_NEWTON_STEPS):
        # The gradient of the dual objective is `taken - target`, and its curvature is the derivative of `taken`.
        by_source = join_lookup(histogram, state, ["key"]).groupBy(*state.columns)
        slope = F.when(rate < max_copies, rate * words * F.col("size")).otherwise(0)
        totals = by_source.agg(
            _deterministic_sum(rate * words).alias("taken"),
            _deterministic_sum(slope).alias("slope"),
        )

        residual = F.col("taken") - target
        low = F.when(residual < 0, dual).otherwise(F.col("low"))
        high = F.when(residual > 0, dual).otherwise(F.col("high"))
        newton_dual = dual - F.try_divide(
            F.log(F.try_divide("taken", target)) * F.col("taken"), "slope"
        )
        next_dual = F.when(
            (newton_dual > low) & (newton_dual < high), newton_dual
        ).otherwise(F.signum(dual) * F.sqrt(low * high))
        converged = F.col("solved") | (
            F.abs(residual) <= TOLERANCE * F.greatest(target, F.lit(1))
        )
        updates = {
            "dual": F.when(converged, dual).otherwise(next_dual),
            "low": low,
            "high": high,
            "solved": converged,
        }
        state = materialize(totals.withColumns(updates).select(*state.columns))
        if state.where(~F.col("solved")).isEmpty():
            return state.select("key", "source_size", "target", "dual")
    raise ArithmeticError("entropy balancing did not converge")


def _deterministic_sum(values: Column) -> Column:
    """Sum as decimals so that the result does not depend on row order."""
    return F.sum(values.cast("decimal(38,10)")).cast("double")


def _fractional_rate() -> Column:
    return F.col("rate") - F.floor("rate")


def _size_band() -> Column:
    return F.floor(F.log2("size")).cast("int")


def _rounding_step() -> Column:
    """Quantize ``draw`` minus the fractional rate. Negative where plain stochastic rounding would round up."""
    return F.floor((F.col("draw") - _fractional_rate()) * ROUNDING_STEPS)


def _compute_rounding_thresholds(doc_rates: DataFrame) -> DataFrame:
    """Compute the rounding step below which documents are rounded up, per source and size band.

    Plain stochastic rounding can miss a small source's target by several long documents. The threshold is therefore
    adjusted per band, longest documents first, and each band's rounding error is carried over to the next.
    """
    steps = doc_rates.where(_fractional_rate() > 0).groupBy(
        "key", _size_band().alias("band"), _rounding_step().alias("step")
    )
    steps = steps.agg(
        F.sum("size").alias("words"),
        _deterministic_sum(_fractional_rate() * F.col("size")).alias("owed"),
    )

    def select_thresholds(source_pdf: pd.DataFrame) -> pd.DataFrame:
        thresholds = [0] * (int(source_pdf["band"].max()) + 1)
        residual = 0.0
        for band, bins in reversed(
            list(source_pdf.sort_values("step").groupby("band"))
        ):
            residual += bins["owed"].sum()
            cumulative_words = np.concatenate([[0], bins["words"].cumsum()])
            best_index = int(np.abs(cumulative_words - residual).argmin())
            thresholds[band] = (
                int(bins["step"].iloc[best_index])
                if best_index < len(bins)
                else ROUNDING_STEPS
            )
            residual -= cumulative_words[best_index]
        return pd.DataFrame({"key": source_pdf["key"].iloc[:1], "lines": [thresholds]})

    # Groups stay small: a source has at most 2 * ROUNDING_STEPS rows per size band, regardless of document count.
    return steps.groupBy("key").applyInPandas(
        select_thresholds, "key array<string>, lines array<int>"
    )

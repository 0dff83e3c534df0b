"""An interpolated Kneser-Ney character 4-gram model, stored in sorted hash arrays.

Smoothing statistics are computed in Spark from the full counts. A model can then be built from any subset of the
n-grams: retained n-grams keep their exact discounted probability, and the probability mass of pruned n-grams is
redistributed to the next lower order.

A model too large to fit in memory can be scored exactly in shards, because surprisal is a sum of one term per
known context and one per known n-gram.

Each n-gram is packed into an unsigned 64-bit integer, 16 bits per symbol, with the first symbol in the lowest bits.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.arrays import mix64
from skyledger.operators.joins import join_lookup, union_by_name
from skyledger.operators.numbering import number_rows
from skyledger.runtime import materialize

ORDER = 4
SYMBOL_BITS = 16
ORDERS = range(ORDER, 0, -1)


def compute_smoothing_statistics(
    counts: DataFrame, model_keys: Sequence[str]
) -> DataFrame:
    """Compute smoothing statistics for every n-gram ``order`` of each model identified by ``model_keys``.

    ``counts`` holds each 4-gram in ``ngram`` and its count in ``seen``. At lower orders, ``seen`` is the continuation
    count (the number of distinct left extensions) rather than the raw count. Each output row also has its context's
    ``total``, its order's ``discount``, and ``share``, the fraction of text positions at which the n-gram ends.
    """
    ngram_count, ngram = F.col("seen"), F.col("ngram")
    level = counts.select(
        *model_keys, "ngram", "seen", ngram_count.alias("occurrences")
    )
    levels = []
    for order in ORDERS:
        levels.append(
            level.withColumns(
                {
                    "order": F.lit(order),
                    "context": ngram.bitwiseAND(_context_mask(order)),
                }
            )
        )
        suffix_groups = level.groupBy(
            *model_keys, F.shiftrightunsigned(ngram, SYMBOL_BITS).alias("ngram")
        )
        level = suffix_groups.agg(
            F.count("*").alias("seen"), F.sum("occurrences").alias("occurrences")
        )
    # Window partitions are bounded: a context has at most one row for each of the 65,536 symbols.
    context_total = F.sum(ngram_count).over(
        Window.partitionBy(*model_keys, "order", "context")
    )
    statistics = materialize(union_by_name(levels).withColumn("total", context_total))

    num_singletons = F.count_if(ngram_count == 1)
    num_doubletons = F.count_if(ngram_count == 2)
    estimate = F.least(
        F.greatest(num_singletons / (num_singletons + 2 * num_doubletons), F.lit(0.1)),
        F.lit(0.9),
    )
    discount = F.when(num_singletons > 0, estimate).otherwise(0.75).alias("discount")
    order_stats = statistics.groupBy(*model_keys, "order").agg(
        discount, F.sum("occurrences").alias("symbols")
    )
    relative_frequency = (F.col("occurrences") / F.col("symbols")).alias("share")
    statistics = join_lookup(statistics, order_stats, [*model_keys, "order"])
    return statistics.select(
        *model_keys, "order", "ngram", "seen", "total", "discount", relative_frequency
    )


def compute_additive_terms(
    statistics: DataFrame, model_keys: Sequence[str]
) -> DataFrame:
    """Derive the terms needed for sharded scoring from the output of ``compute_smoothing_statistics``.

    ``place`` is the 1-based rank by descending ``share``; an n-gram never ranks before its suffixes. ``weight`` is
    the context's backoff weight, and ``leads`` flags the first row of each context. ``gain`` is the reduction in
    surprisal, in bits, compared with treating the n-gram as unseen.
    """
    ngram = F.col("ngram")
    backoff_weight = F.col("weight")
    columns = ["order", *model_keys, "ngram", "seen", "total", "discount"]
    ranked = number_rows(
        statistics.withColumn("rarity", -F.col("share")), ["rarity", *columns], "place"
    )
    ranked = materialize(
        ranked.withColumn("shorter", F.shiftrightunsigned(ngram, SYMBOL_BITS))
    )
    levels = []
    for order in reversed(ORDERS):
        context_window = Window.partitionBy(
            *model_keys, ngram.bitwiseAND(_context_mask(order))
        )
        level = ranked.where(F.col("order") == order).select(
            "*",
            (
                F.col("discount") * F.count("*").over(context_window) / F.col("total")
            ).alias("weight"),
            (F.col("place") == F.min("place").over(context_window)).alias("leads"),
        )
        if levels:
            lower_level = levels[-1].select(
                *model_keys, ngram.alias("shorter"), F.col("probability").alias("below")
            )
            level = join_lookup(level, lower_level, [*model_keys, "shorter"])
        backoff_prob = backoff_weight * (
            F.col("below") if levels else 2.0**-SYMBOL_BITS
        )
        probability = (F.col("seen") - F.col("discount")) / F.col(
            "total"
        ) + backoff_prob
        levels.append(
            level.withColumns(
                {"probability": probability, "gain": F.log2(probability / backoff_prob)}
            )
        )
    return materialize(
        union_by_name(levels).select(*columns, "place", "weight", "leads", "gain")
    )


def _context_mask(order: int) -> int:
    return (1 << SYMBOL_BITS * (order - 1)) - 1


@dataclass(frozen=True)
class HashArray:
    """A lookup table keyed by sorted hashes. The hash function is bijective, so lookups are exact."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> "HashArray":
        hashes, sort_idx = np.unique(mix64(keys), return_index=True)
        return cls(hashes, values[sort_idx])

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        if not len(self.hashes):
            return np.full(len(hashes), default)
        indices = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)


@dataclass(frozen=True)
class NgramLevel:
    """Sorted hashes of the distinct n-grams of one order and of their contexts, with index mappings.

    ``context`` maps each n-gram to its index in ``context_hashes``. ``of_longer`` maps each n-gram of the next
    higher order to the index of its suffix (the n-gram without its first symbol) in ``hashes``.
    """

    hashes: np.ndarray
    context_hashes: np.ndarray
    context: np.ndarray
    of_longer: np.ndarray


def build_ngram_levels(ngrams: np.ndarray) -> list[NgramLevel]:
    """Decompose 4-grams into one level per order, highest first. The result can be reused across models."""
    levels = []
    for order in ORDERS:
        hashes, first_idx, inverse_idx = np.unique(
            mix64(ngrams), return_index=True, return_inverse=True
        )
        ngrams = ngrams[first_idx]
        contexts = ngrams & np.uint64(_context_mask(order))
        levels.append(
            NgramLevel(
                hashes, *np.unique(mix64(contexts), return_inverse=True), inverse_idx
            )
        )
        ngrams = ngrams >> SYMBOL_BITS
    return levels


@dataclass(frozen=True)
class CharacterModel:
    """Discounted n-gram probabilities and context backoff weights for each order, highest first."""

    orders: list[tuple[HashArray, HashArray]]

    @classmethod
    def of(cls, statistics: pd.DataFrame) -> "CharacterModel":
        """Build a model from a subset of one model's ``compute_smoothing_statistics`` rows.

        Also accepts the top-ranked rows of ``compute_additive_terms``. In that case their precomputed ``weight``
        is used, and the remaining rows are scored by ``ModelPart``.
        """
        orders = []
        for order in ORDERS:
            rows = statistics[statistics["order"] == order]
            ngrams = rows["ngram"].to_numpy().view(np.uint64)
            counts, total, discount = (
                rows[name].to_numpy() for name in ("seen", "total", "discount")
            )
            hashes, sort_idx = np.unique(mix64(ngrams), return_index=True)
            contexts = mix64(ngrams & np.uint64(_context_mask(order)))
            contexts, first_idx, context_idx = np.unique(
                contexts, return_index=True, return_inverse=True
            )
            backoff_mass = (
                total[first_idx]
                - np.bincount(context_idx, counts)
                + np.bincount(context_idx, discount)
            )
            discounted_probs = HashArray(
                hashes, ((counts - discount) / total)[sort_idx]
            )
            weights = (
                rows["weight"].to_numpy()[first_idx]
                if "weight" in rows
                else backoff_mass / total[first_idx]
            )
            orders.append((discounted_probs, HashArray(contexts, weights)))
        return cls(orders)

    def bits(self, levels: list[NgramLevel]) -> np.ndarray:
        """Return the surprisal, in bits, of the last symbol of each 4-gram used to build ``levels``."""
        probability = np.full(len(levels[-1].hashes), 2.0**-SYMBOL_BITS)
        for level, (discounted_probs, weights) in zip(
            reversed(levels), reversed(self.orders), strict=True
        ):
            backoff_weight = weights.get(level.context_hashes, 1.0)[level.context]
            probability = (
                discounted_probs.get(level.hashes, 0.0) + backoff_weight * probability
            )[level.of_longer]
        return -np.log2(probability)


@dataclass(frozen=True)
class ModelPart:
    """A model shard holding n-gram gains and context backoff costs, in bits, for each order, highest first."""

    orders: list[tuple[HashArray, HashArray]]

    @classmethod
    def of(cls, terms: pd.DataFrame) -> "ModelPart":
        """Build a shard from a subset of one model's ``compute_additive_terms`` rows."""
        orders = []
        for order in ORDERS:
            rows = terms[terms["order"] == order]
            ngrams = rows["ngram"].to_numpy().view(np.uint64)
            gain, weight, is_first_in_context = (
                rows[name].to_numpy() for name in ("gain", "weight", "leads")
            )
            contexts = ngrams[is_first_in_context] & np.uint64(_context_mask(order))
            orders.append(
                (
                    HashArray.of(ngrams, gain),
                    HashArray.of(contexts, -np.log2(weight[is_first_in_context])),
                )
            )
        return cls(orders)

    def bits(self, levels: list[NgramLevel]) -> np.ndarray:
        """Return this shard's contribution to the surprisal, in bits, of each 4-gram used to build ``levels``."""
        surprisal = np.zeros(len(levels[-1].hashes))
        for level, (gains, costs) in zip(
            reversed(levels), reversed(self.orders), strict=True
        ):
            backoff_cost = costs.get(level.context_hashes, 0.0)[level.context]
            surprisal = (surprisal + backoff_cost - gains.get(level.hashes, 0.0))[
                level.of_longer
            ]
        return surprisal

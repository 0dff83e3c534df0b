"""Skew-aware joins that stay parallel in the presence of hot keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.runtime import cached, materialize, estimate_partitions

TILE_ROWS = 1024
OUTPUT_ROWS_PER_TASK = 20_000_000
# Shuffling and sorting one input row costs about as much as producing this many output rows.
INPUT_ROW_COST = 10


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup_df`` that has one row per key and the same key types.

    Spark broadcasts the lookup if its measured size is small, and otherwise splits the skewed partitions of ``df``.
    Splitting requires both sides to come directly from a shuffle, which is not the case for a lookup just
    aggregated by the same keys. Adding the key hash to the join keys forces that shuffle.
    """
    key_hash = F.xxhash64(*keys)
    left = df.withColumn("_key_hash", key_hash)
    right = lookup_df.withColumn("_key_hash", key_hash)
    return left.join(right, ["_key_hash", *keys], how).drop("_key_hash")


def join_many_to_many(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Perform a high fan-out inner join, salting hot keys.

    Spark sizes and splits tasks by input bytes, a poor estimate here, so the partition count is derived from input
    and output row counts instead. Hot keys are salted into tiles of about ``tile_rows`` rows per side, with every
    matching pair in exactly one tile. Only rows with hot keys are replicated.
    """
    keys_df = union_by_name(
        [
            left.select(*keys, F.lit(1).alias("_left")),
            right.select(*keys, F.lit(1).alias("_right")),
        ]
    )
    match_count = F.col("_left").cast("double") * F.col("_right")
    is_hot = (match_count > 0) & (F.greatest("_left", "_right") > tile_rows)

    salt_columns = []
    with cached(
        keys_df.groupBy(*keys).agg(
            F.count("_left").alias("_left"), F.count("_right").alias("_right")
        )
    ) as key_counts:
        cost = F.sum(match_count + INPUT_ROW_COST * (F.col("_left") + F.col("_right")))
        total_cost, num_hot_keys = key_counts.agg(cost, F.count_if(is_hot)).first()
        if num_hot_keys:
            salt_columns = ["_left", "_right"]
            num_salts = (
                F.ceil(F.col(side) / tile_rows).alias(side) for side in salt_columns
            )
            salt_counts = materialize(
                key_counts.filter(is_hot).select(*keys, *num_salts)
            )
            left, right = _salt_hot_keys(
                left, salt_counts, keys, "_left", "_right"
            ), _salt_hot_keys(right, salt_counts, keys, "_right", "_left")

    num_partitions = estimate_partitions(
        left.sparkSession, total_cost or 0, OUTPUT_ROWS_PER_TASK
    )
    left, right = (
        side.repartition(num_partitions, *keys, *salt_columns) for side in (left, right)
    )
    return left.join(right.hint("merge"), [*keys, *salt_columns]).drop(*salt_columns)


def _salt_hot_keys(
    df: DataFrame,
    salt_counts: DataFrame,
    keys: Sequence[str],
    own_salt: str,
    other_salt: str,
) -> DataFrame:
    """Assign each hot-key row one ``own_salt`` value and replicate it for every ``other_salt`` value."""
    # Row ids spread even exact duplicates across salts. Materialize them so that task retries see the same ids.
    hot_df = materialize(
        join_lookup(df, salt_counts, keys).withColumn(
            "_row", F.monotonically_increasing_id()
        )
    )
    salted_df = hot_df.withColumn(
        own_salt, F.pmod(F.xxhash64("_row"), F.col(own_salt))
    ).drop("_row")
    replicated_df = salted_df.withColumn(
        other_salt, F.explode(F.sequence(F.lit(0), F.col(other_salt) - 1))
    )
    return union_by_name(
        [replicated_df, join_lookup(df, salt_counts, keys, "left_anti")]
    ).fillna(0, [own_salt, other_salt])

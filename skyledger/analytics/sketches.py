"""Sketch-based approximate aggregations, for cases where an exact result would shuffle all staged data."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.analytics.inputs import join_location
from skyledger.functions.clock import week_start

PERCENTILES = {"p05_c": 0.05, "p50_c": 0.5, "p95_c": 0.95, "p99_c": 0.99}

# The relative rank error of an approximate percentile is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 1000

# 2 ** 14 registers: a standard error of 0.8 percent in about 8 KB.
SKETCH_BITS = 14

# Frequent-items sketches are pre-aggregated into this many groups before the final merge.
MERGE_GROUPS = 256


def estimate_high_percentiles(
    staged_forecast: DataFrame, location: DataFrame
) -> DataFrame:
    """Return the count and approximate percentiles (not interpolated) of forecast highs per country."""
    highs = staged_forecast.filter(F.col("maxtemp_c").isNotNull()).select(
        "location_id", "maxtemp_c"
    )
    estimates = F.percentile_approx(
        "maxtemp_c", list(PERCENTILES.values()), RANK_ACCURACY
    )
    return (
        join_location(highs, location, ["country"])
        .groupBy("country")
        .agg(
            F.count("*").alias("n"),
            *(estimates[i].alias(name) for i, name in enumerate(PERCENTILES)),
        )
    )


def daily_city_sketches(staged: DataFrame) -> DataFrame:
    """Return the row count and a HyperLogLog sketch of the cities for each load day."""
    # The sketch ignores empty IDs, so hash them first to have them counted.
    sketch = F.hll_sketch_agg(F.xxhash64("location_id"), SKETCH_BITS)
    return staged.groupBy("load_day").agg(
        F.count("*").alias("row_count"), sketch.alias("cities")
    )


def estimate_distinct_cities(sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into row counts and approximate distinct city counts per day, per week and overall."""
    periods = {
        "day": F.col("load_day"),
        "week": week_start("load_day"),
        "all": F.lit(None).cast("date"),
    }
    labels = (
        F.struct(F.lit(level).alias("level"), start.alias("start"))
        for level, start in periods.items()
    )
    return (
        sketches.select("*", F.inline(F.array(*labels)))
        .groupBy("level", "start")
        .agg(
            F.coalesce("start", F.min("load_day")).alias("period_start"),
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("cities")).alias("locations"),
        )
        .drop("start")
    )


def find_frequent_cities(staged: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find, in one pass, every city with at least ``min_share`` of the rows and none with less than half that.

    The frequent-items sketch's error is at most ``3.5 / max_tracked`` of the rows, which is under a fifth of
    ``min_share``, so a cutoff at ``0.75 * min_share`` satisfies both bounds.
    """
    max_tracked = math.ceil(20 / min_share)
    top_k = math.ceil(2 / min_share)
    sketches = (
        staged.withColumn("group", F.spark_partition_id() % MERGE_GROUPS)
        .groupBy("group")
        .agg(
            F.expr(f"approx_top_k_accumulate(location_id, {max_tracked})").alias(
                "summary"
            ),
            F.count("*").alias("rows"),
        )
    )
    # Group by a constant so that empty input yields no rows; Spark would fail on an empty sketch.
    merged = sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(summary, {max_tracked})").alias("summary"),
        F.sum("rows").alias("total_rows"),
    )
    most_frequent = F.inline(F.expr(f"approx_top_k_estimate(summary, {top_k})"))
    candidates = merged.select(
        most_frequent.alias("location_id", "estimated_rows"), "total_rows"
    )
    return candidates.filter(
        F.col("estimated_rows") >= 0.75 * min_share * F.col("total_rows")
    )

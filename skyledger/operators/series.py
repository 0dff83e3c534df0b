"""Window functions over daily time series.

The input has at most one row per city and date, so each window partition is bounded by the number of dates,
regardless of how many raw rows the city has.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def find_streaks(
    days: DataFrame, min_days: int, same: Sequence[str] = (), **aggregations: Column
) -> DataFrame:
    """Find each city's maximal streaks of consecutive dates with equal values in the columns listed in ``same``.

    Streaks of at least ``min_days`` are returned with ``start_date``, ``end_date``, ``days`` and ``aggregations``.
    """
    # Gaps and islands: date minus row number is constant within a streak, so it serves as the streak id.
    row_number = F.row_number().over(
        Window.partitionBy("location_id").orderBy(*same, "date")
    )
    numbered_df = days.withColumn("_streak", F.unix_date("date") - row_number)
    streaks_df = numbered_df.groupBy("location_id", *same, "_streak").agg(
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        F.count("*").cast("int").alias("days"),
        *(expr.alias(name) for name, expr in aggregations.items()),
    )
    return streaks_df.filter(F.col("days") >= min_days).drop("_streak")


def with_exponential_mean(
    days: DataFrame, key: str, column: str, alpha: float, output_column: str
) -> DataFrame:
    """Add the exponential moving average ``s = alpha * value + (1 - alpha) * previous s`` in date order.

    The average is seeded with the first value and computed as a running sum of values scaled by growing powers.
    These would overflow in a long series, so they reset in blocks, each carrying over the previous block's final
    value. A value decays by a factor of 1e-100 across a full block, far below double precision.
    """
    if not 0 < alpha < 1:
        raise ValueError("the weight must lie strictly between 0 and 1")
    decay = 1 - alpha
    block_size = math.ceil(-100 / math.log10(decay))

    series_window = Window.partitionBy(key).orderBy("date")
    index = F.row_number().over(series_window) - 1
    offset = F.col("_index") % block_size
    block_window = Window.partitionBy(key, F.col("_index") - offset).orderBy("date")
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    weighted_value = F.when(F.col("_index") == 0, 1.0).otherwise(alpha) * F.col(column)
    block_ema = F.sum(weighted_value / F.pow(decay, offset)).over(
        running_window
    ) * F.pow(decay, offset)
    carryover = F.first("_before").over(running_window) * F.pow(decay, offset + 1)
    return (
        days.withColumn("_index", index)
        .withColumn("_within", block_ema)
        .withColumn("_before", F.lag("_within", default=0.0).over(series_window))
        .select(*days.columns, (F.col("_within") + carryover).alias(output_column))
    )

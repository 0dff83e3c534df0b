"""Distributed global row numbering."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.runtime import create_local_df, materialize, estimate_partitions

COPIES_PER_CHUNK = 100_000


def number_rows(df: DataFrame, order: Sequence[str], output_column: str) -> DataFrame:
    """Return the ``order`` columns of every row, sorted, with a 1-based global row number in ``output_column``.

    An unpartitioned window would sort everything in one task. Instead, each range partition is numbered separately
    and offset by the row count of the preceding ones. Duplicates are shuffled as a single row with a count.
    """
    counts_df = df.groupBy(*order).agg(F.count("*").alias("_copies"))
    # Range boundaries are sampled, so materialize the partitions before counting their rows.
    ranges_df = materialize(
        counts_df.repartitionByRange(*order).withColumn(
            "_range", F.spark_partition_id()
        )
    )

    offsets, total_rows = [], 0
    for range_id, row_count in sorted(
        ranges_df.groupBy("_range").agg(F.sum("_copies")).collect()
    ):
        offsets.append((range_id, total_rows))
        total_rows += row_count
    # Small enough to broadcast: one row per shuffle partition.
    offsets_df = F.broadcast(
        create_local_df(df.sparkSession, offsets, "_range int, _offset long")
    )

    window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    partitioned_df = ranges_df.join(offsets_df, "_range").repartitionById(
        max(dict(offsets), default=0) + 1, "_range"
    )
    spans_df = partitioned_df.withColumn(
        "_last", F.col("_offset") + F.sum("_copies").over(window)
    )

    # Expand duplicates in chunks, and repartition the chunks if a range may contain very many rows.
    first = F.col("_last") - F.col("_copies") + 1
    last = F.col("_last")
    chunks_df = spans_df.select(
        *order,
        "_last",
        F.explode(F.sequence(first, last, F.lit(COPIES_PER_CHUNK))).alias("_from"),
    )
    if total_rows > COPIES_PER_CHUNK * len(offsets):
        num_partitions = estimate_partitions(
            df.sparkSession, total_rows, 50 * COPIES_PER_CHUNK
        )
        partition_id = F.floor((F.col("_from") - 1) / total_rows * num_partitions).cast(
            "int"
        )
        chunks_df = chunks_df.repartitionById(
            num_partitions, partition_id
        ).sortWithinPartitions("_from")
    row_numbers = F.sequence(
        "_from", F.least(F.col("_from") + (COPIES_PER_CHUNK - 1), last)
    )
    return chunks_df.select(F.explode(row_numbers).alias(output_column), *order)

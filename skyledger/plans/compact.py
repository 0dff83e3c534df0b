"""Compact the small files left by appends and micro-batches without changing the data."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import date_array, date_literal
from skyledger.runtime import MAX_TASKS
from skyledger.sources.table import Table

FILE_BYTES = 256 << 20
ROWS_PER_APPENDED_FILE = 1_000_000


def compact(table: Table, file_bytes: int = FILE_BYTES) -> None:
    """Rewrite the day partitions that have more files than needed at a target size of ``file_bytes``.

    An unpartitioned table counts as one partition, and adopted history is first partitioned by day. The new files
    are committed atomically, so an interruption neither loses nor duplicates rows, and a second call rewrites
    nothing. Replaced folders are then removed if this run wrote them; ``Table.unused_folders`` lists the others.
    """
    if table.head().adopted:
        table.replace(table.read())
    if not table.head().folders:
        return
    label = f"packed-{file_bytes}-"
    day = _day_column(table)
    files = (
        table.read()
        .select(day.alias("day"), "_metadata.file_path", "_metadata.file_size")
        .distinct()
    )
    target_count = F.ceil(F.sum("file_size") / file_bytes)
    needs_compaction = (F.count("*") > target_count) & ~F.bool_and(
        F.col("file_path").contains(label)
    )
    # Safe to collect: at most one row per day.
    files_per_day = dict(
        files.groupBy("day")
        .agg(F.when(needs_compaction, target_count).alias("needed"))
        .dropna(subset="needed")
        .collect()
    )

    if files_per_day:
        days = list(files_per_day) if table.day_column else None
        df = table.read(days)
        compacted_df = df.repartition(
            min(sum(files_per_day.values()), MAX_TASKS),
            day,
            _assign_file_number(df, day, files_per_day),
        )
        table.replace(compacted_df, days, laid_out_as=label)
    table.remove_own_unused_folders()


def write_as_daily_appends(table: Table, df: DataFrame) -> None:
    """Write a backlog in one job with the file layout of daily appends: each file holds a single ``load_dt`` date."""
    load_date = F.col("load_dt").cast("date")
    counts = dict(df.groupBy(load_date).count().collect())
    files_per_day = math.ceil(max(counts.values(), default=1) / ROWS_PER_APPENDED_FILE)
    partition_id = F.array_position(
        date_array(counts), load_date
    ) * files_per_day + F.pmod(F.xxhash64(*df.columns), F.lit(files_per_day))
    table.replace(
        df.repartitionById(
            max(len(counts), 1) * files_per_day, partition_id.cast("int")
        ),
        laid_out_as="appended-",
    )


def count_files(table: Table, **aggregations: Column) -> DataFrame:
    """Return the number of ``files`` per ``day``, plus any extra ``aggregations`` over that day's rows."""
    grouped = (
        table.read()
        .withColumn("_file", F.input_file_name())
        .groupBy(_day_column(table).alias("day"))
    )
    return grouped.agg(
        F.count_distinct("_file").alias("files"),
        *(expr.alias(name) for name, expr in aggregations.items()),
    )


def _day_column(table: Table) -> Column:
    return F.col(table.day_column) if table.day_column else date_literal(None)


def _assign_file_number(
    df: DataFrame, day: Column, files_per_day: dict[date | None, int]
) -> Column:
    """Assign each row a file number by hashing it modulo its day's target file count."""
    day_index = F.array_position(date_array(files_per_day), day).cast("int")
    num_files = F.when(day.isNull(), files_per_day.get(None)).otherwise(
        F.element_at(F.lit(list(files_per_day.values())), day_index)
    )
    return F.pmod(F.xxhash64(*df.columns), num_files)

"""Latest-record selection and upserts by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.joins import join_lookup, union_by_name
from skyledger.runtime import get_shuffle_partitions

# Hot keys are detected by counting rows in this many hash buckets, so the collected result stays small at any scale.
KEY_BUCKETS = 4096
# A window buffers all rows of a key. A key is hot above this fraction of a task's rows plus this fixed row count.
CROWD_SHARE = 0.1
CROWD_ROWS = 1024


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the ``columns`` of the latest record for each key, according to ``order``.

    Ties are broken by the greatest column values, with null sorting lowest. Partial aggregation reduces each
    input partition to one row per key before the shuffle.
    """
    sort_key = F.struct(*order, *(column for column in columns if column not in order))
    latest_df = df.groupBy(*keys).agg(F.max(sort_key).alias("_best"))
    return latest_df.select(
        *keys, *(F.col("_best")[column].alias(column) for column in columns)
    )


def standing_rows(
    batches: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    stored: DataFrame | None = None,
) -> DataFrame:
    """Return the result of upserting ``batches`` into ``stored`` by key, applying the batches in ``order``.

    Each key keeps all rows of its latest batch, including duplicates. Rows with a null key column are always kept,
    as are stored rows whose key is in no batch. The latest batch is found by aggregating and joining back, because
    a ranking window would send all duplicates of a row to one task. A sort-merge join is forced: the aggregate
    has a row for every batch key, but compresses so well that Spark would underestimate it and broadcast it.
    """
    version = F.struct(*order)
    latest_versions = batches.groupBy(*keys).agg(F.max(version).alias("_last"))
    df = batches.withColumn("_incoming", F.lit(True))
    df = df if stored is None else union_by_name([df, stored])
    is_current = F.isnull("_last") | (F.col("_incoming") & (version == F.col("_last")))
    return (
        join_lookup(df, latest_versions.hint("merge"), keys, "left")
        .filter(is_current)
        .drop("_incoming", "_last")
    )


def standing_rows_by_day(
    batches: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    stored: DataFrame,
    day_column: str,
) -> DataFrame:
    """Upsert like ``standing_rows``, producing balanced partitions that each span few days.

    ``day_column`` must be one of the keys. Range partitioning by day also co-locates each key's rows, so a window
    can find the latest batch. Hot keys would overload the window, so they are upserted first and pass through it
    unchanged, split by input partition. Unioning them after the window would force another full sort on write.
    """
    has_null_key = F.array_contains(F.array(*map(F.isnull, keys)), True)
    df = union_by_name([batches.withColumn("_replaces", ~has_null_key), stored])
    is_hot = _in_hot_bucket(df, keys)

    def select_hot_rows(source_df: DataFrame) -> DataFrame:
        return source_df.filter(is_hot).withColumn("_part", F.spark_partition_id())

    df = union_by_name(
        [
            standing_rows(
                select_hot_rows(batches), keys, order, select_hot_rows(stored)
            ),
            df.filter(~is_hot),
        ]
    )
    partition_keys = [day_column, *(key for key in keys if key != day_column), "_part"]
    version = F.when(F.col("_replaces"), F.struct(*order))
    df = df.repartitionByRange(*partition_keys).withColumn(
        "_last", F.max(version).over(Window.partitionBy(*partition_keys))
    )
    return df.filter(version.eqNullSafe(F.col("_last"))).drop(
        "_replaces", "_last", "_part"
    )


def _in_hot_bucket(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return whether a row's key hashes to a bucket that is hot in ``df``. Null keys are counted like any other."""
    bucket = F.pmod(F.xxhash64(*keys), F.lit(KEY_BUCKETS))
    bucket_counts = dict(df.groupBy(bucket).count().collect())
    # Regardless of the partition count, a hot bucket must exceed twice the average bucket size.
    max_fraction = max(
        CROWD_SHARE / get_shuffle_partitions(df.sparkSession), 2 / KEY_BUCKETS
    )
    threshold = max_fraction * sum(bucket_counts.values()) + CROWD_ROWS
    hot_buckets = [
        bucket_id for bucket_id, count in bucket_counts.items() if count > threshold
    ]
    return bucket.isin(hot_buckets) if hot_buckets else F.lit(False)


def delete_insert(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``stored`` after deleting the keys found in ``batch`` and inserting all rows of ``batch``."""
    return union_by_name(
        [batch, join_lookup(stored, batch.select(*keys).distinct(), keys, "left_anti")]
    )

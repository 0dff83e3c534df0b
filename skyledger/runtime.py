"""Spark session setup, shared scratch storage and job execution utilities."""

import math
import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from functools import cache
from threading import Lock
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.sources.files import FilePath

T = TypeVar("T")

SESSION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Recording the Python call site of every expression takes seconds for wide projections.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs run many small plans concurrently, which overflows the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Partition discovery does not need one task per date partition.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "16",
}

# Inputs up to this size have too few file splits and shuffle blocks to use all cores without repartitioning.
SMALL_INPUT_BYTES = 32 << 20
# Above this many tasks per stage, scheduling overhead outweighs the cost of larger tasks.
MAX_TASKS = 200_000

_STAND_IN_LOCK = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("skyledger").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    with _STAND_IN_LOCK:
        return _get_fallback_dir().name


@cache
def _get_fallback_dir() -> tempfile.TemporaryDirectory:
    """Return the temporary directory used in local mode when none is configured. It is deleted on process exit."""
    return tempfile.TemporaryDirectory(prefix="skyledger-", ignore_cleanup_errors=True)


def create_scratch_dir(spark: SparkSession, label: str) -> FilePath:
    """Create a unique subdirectory of the shared directory. It is deleted on application exit."""
    scratch_dir = (
        FilePath(spark, get_shared_dir(spark)) / f"skyledger-{label}-{uuid.uuid4().hex}"
    )
    scratch_dir.make_temporary()
    return scratch_dir


def materialize(rows: DataFrame, compression: str = "snappy") -> DataFrame:
    """Write ``rows`` to shared scratch storage and read them back.

    The result survives executor loss, has no lineage, and has accurate size statistics, so Spark broadcasts it
    in joins only when it really is small.
    """
    path = str(create_scratch_dir(rows.sparkSession, "step") / "rows")
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def session_settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark SQL settings for the actions in the block."""
    original_settings = {name: spark.conf.get(name) for name in changes}
    try:
        for name, value in changes.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete shuffle files as each action finishes instead of waiting for garbage collection."""
    return session_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def limit_partition_bytes(
    spark: SparkSession, most_bytes: int
) -> AbstractContextManager[None]:
    """Cap file scan partitions at ``most_bytes``, keeping the configured limit if it is lower."""
    configured_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    return session_settings(
        spark,
        {"spark.sql.files.maxPartitionBytes": str(min(configured_bytes, most_bytes))},
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's default number of shuffle partitions."""
    return spark._jsparkSession.sessionState().conf().numShufflePartitions()


def estimate_partitions(spark: SparkSession, amount: float, per_task: int) -> int:
    """Estimate the partition count as ``amount / per_task``, with at least one per core and at most ``MAX_TASKS``."""
    return min(
        max(math.ceil(amount / per_task), spark.sparkContext.defaultParallelism),
        MAX_TASKS,
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across the actions in the block, then unpersist."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_in_parallel(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark jobs concurrently. Wait for all of them to finish before raising the first failure."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def is_small_input(rows: DataFrame) -> bool:
    """Return whether the estimated total size of the sources of ``rows`` is at most ``SMALL_INPUT_BYTES``."""
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (int(sources.apply(i).stats().sizeInBytes()) for i in range(sources.size()))
    return sum(sizes) <= SMALL_INPUT_BYTES


def get_small_input_partitions(spark: SparkSession) -> int:
    """Return the partition count for a small input: one per core, capped at 64."""
    return min(spark.sparkContext.defaultParallelism, 64)


def repartition_if_small(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input to parallelise expensive per-row work. Large inputs are not shuffled."""
    return (
        rows.repartition(get_small_input_partitions(rows.sparkSession), *keys)
        if is_small_input(rows)
        else rows
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few config or summary rows, using Arrow so that no Python worker is needed."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimiser recognises as an empty relation."""
    return (
        spark.range(0)
        .select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in schema))
        .limit(0)
    )

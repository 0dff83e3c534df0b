"""Limit Python worker memory usage. Workers run outside the executor heap and are reused across jobs."""

from contextlib import AbstractContextManager

import pyarrow as pa
from pyspark.sql import SparkSession

from skyledger.runtime import session_settings

# Keep batches small because the JVM and the Python worker each hold several copies of a batch.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def limit_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit the size of the Arrow batches sent to Python for actions run inside the ``with`` block."""
    return session_settings(spark, SMALL_BATCH_CONF)


def set_arrow_batch_limit(spark: SparkSession) -> None:
    """Limit the Arrow batch size for the rest of the session, so it also applies to lazily evaluated results."""
    for name, value in SMALL_BATCH_CONF.items():
        spark.conf.set(name, value)


def release_free_memory() -> None:
    """Release unused memory from Arrow's allocator and the system allocator used by NumPy.

    Otherwise, each would retain its peak allocation.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()

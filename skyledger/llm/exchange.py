"""Shuffle large numbers of small records as compressed bundles.

One Spark row per shingle or phrase would take several times the size of the corpus. Instead, each task buffers
its records, combines them by key, and writes one compressed bundle of arrays per shard. Bundling is only efficient
for large bundles, so a task never writes to more than ``fan_out`` shards. Higher shard counts use a multi-pass
shuffle, similar to a radix sort. Every pass combines records by key again, which progressively reduces skew from
hot keys.
"""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.memory import release_free_memory, limit_arrow_batches
from skyledger.runtime import (
    eager_shuffle_cleanup,
    session_settings,
    estimate_partitions,
)

FAN_OUT = 256
BUFFER_BYTES = 12 << 20
SHARDS_PER_TASK = 2
BUNDLE_SCHEMA = "shard int, bundle binary"

# The map-side combine depends on input order, so a retried task may emit different bundles than the original
# attempt. These settings make Spark detect the checksum mismatch and rerun all downstream tasks.
SAFE_RETRY_CONF = {
    "spark.sql.shuffle.orderIndependentChecksum.enabled": "true",
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch": "true",
}

Bundle = dict[str, np.ndarray]
Partitioner = Callable[[list[Bundle], int], Iterable[tuple[int, Bundle]]]


@dataclass(frozen=True)
class ShuffleSpec:
    """Configuration for shuffling records into at least ``shards`` shards.

    ``deal(bundles, num_shards)`` is the partitioner: it combines records and returns one bundle for each value
    of ``key % num_shards``.
    """

    deal: Partitioner
    shards: int
    fan_out: int = FAN_OUT

    @property
    def counts(self) -> list[int]:
        """The shard count after each pass. Each count divides the next."""
        num_passes = max(math.ceil(math.log(self.shards, self.fan_out)), 1)
        radix = math.ceil(self.shards ** (1 / num_passes))
        return [radix**step for step in range(1, num_passes + 1)]

    def send(self, bundles: Iterable[Bundle]) -> Iterator[pa.RecordBatch]:
        """Run the first partitioning pass inside a task, returning batches that match ``BUNDLE_SCHEMA``."""
        return _partition_bundles(bundles, self.deal, self.counts[0])


@contextmanager
def exchanging(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the session settings for actions that shuffle bundles."""
    with eager_shuffle_cleanup(spark), limit_arrow_batches(spark), session_settings(
        spark, SAFE_RETRY_CONF
    ):
        yield


def receive(
    bundles: DataFrame,
    spec: ShuffleSpec,
    reducer: Callable[[list[Bundle]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Run the remaining shuffle passes on the output of ``spec.send`` and apply ``reducer`` to each shard.

    Bundles arrive in a fixed order, so task retries are deterministic. Evaluate the result inside the
    ``exchanging`` context.
    """
    num_shards = spec.counts[-1]
    num_partitions = estimate_partitions(
        bundles.sparkSession, num_shards, SHARDS_PER_TASK
    )

    def make_repartitioner(shard_count: int) -> Callable:
        def repartition_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _partition_bundles(
                _deserialize_bundles(batches), spec.deal, shard_count
            )

        return repartition_batches

    def reduce_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from reducer(list(_deserialize_bundles(batches)))

    def group_by_shard(df: DataFrame, shard_count: int) -> GroupedData:
        """Salt the current ``shard_count`` shards into as many groups as there are final shards."""
        salt = F.pmod(F.hash("bundle"), F.lit(num_shards // shard_count))
        salted = df.withColumn("shard", F.col("shard") + shard_count * salt)
        return (
            salted.repartitionById(num_partitions, "shard")
            .sortWithinPartitions("shard", "bundle")
            .groupBy("shard")
        )

    for shard_count, next_shard_count in pairwise(spec.counts):
        bundles = group_by_shard(bundles, shard_count).applyInArrow(
            make_repartitioner(next_shard_count), BUNDLE_SCHEMA
        )
    return group_by_shard(bundles, num_shards).applyInArrow(reduce_shard, schema)


def concat_bundles(bundles: list[Bundle]) -> Bundle:
    """Concatenate the records of all bundles into a single bundle."""
    return {
        name: np.concatenate([bundle[name] for bundle in bundles])
        for name in bundles[0]
    }


def group_indices_by_shard(
    keys: np.ndarray, num_shards: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each non-empty shard (``key % num_shards``) with the indices of its keys in ascending order."""
    packed = np.sort(
        (keys % np.uint64(num_shards)).astype(np.int64) << 32 | np.arange(len(keys))
    )
    for group in np.split(packed, np.flatnonzero(np.diff(packed >> 32)) + 1):
        if len(group):
            yield int(group[0] >> 32), group & 0xFFFFFFFF


def _partition_bundles(
    bundles: Iterable[Bundle], partitioner: Partitioner, num_shards: int
) -> Iterator[pa.RecordBatch]:
    release_free_memory()
    compressor = zstandard.ZstdCompressor(level=1)
    for buffer in _buffer_bundles(bundles):
        rows = [
            (shard, _serialize_bundle(bundle, compressor))
            for shard, bundle in partitioner(buffer, num_shards)
        ]
        buffer.clear()
        if rows:
            shards, payloads = zip(*rows, strict=True)
            yield pa.record_batch(
                {"shard": pa.array(shards, pa.int32()), "bundle": pa.array(payloads)}
            )


def _buffer_bundles(bundles: Iterable[Bundle]) -> Iterator[list[Bundle]]:
    buffer, buffered_bytes = [], 0
    for bundle in bundles:
        buffer.append(bundle)
        buffered_bytes += sum(values.nbytes for values in bundle.values())
        if buffered_bytes >= BUFFER_BYTES:
            yield buffer
            buffer, buffered_bytes = [], 0
    if buffer:
        yield buffer


def _serialize_bundle(bundle: Bundle, compressor: zstandard.ZstdCompressor) -> bytes:
    """Serialize a bundle, compressing each byte plane separately so constant high bytes take almost no space."""
    encoded = {}
    for name, values in bundle.items():
        planes = values.view(np.uint8).reshape(-1, values.itemsize).T
        encoded[name] = values.dtype.str, [
            compressor.compress(np.ascontiguousarray(plane)) for plane in planes
        ]
    return pickle.dumps(encoded)


def _deserialize_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[Bundle]:
    decompressor = zstandard.ZstdDecompressor()

    def decode_array(dtype: str, compressed_planes: list[bytes]) -> np.ndarray:
        planes = [
            np.frombuffer(decompressor.decompress(plane), np.uint8)
            for plane in compressed_planes
        ]
        return np.stack(planes, axis=1).ravel().view(dtype)

    for batch in batches:
        for payload in batch["bundle"]:
            yield {
                name: decode_array(*encoded)
                for name, encoded in pickle.loads(payload.as_buffer()).items()
            }

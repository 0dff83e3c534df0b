"""Read and write a corpus of token ids as entropy-coded blocks that can be decoded in parallel.

The corpus directory holds three Parquet tables, which Spark commits on any file system, even with task retries:

- ``frequencies``: the frequency table used to encode all blocks (see ``rans``);
- ``blocks``: groups of whole documents in ascending ``doc_id`` order, with their stream, checkpoints,
  ``shard`` and ``offset`` within the shard;
- ``shards``: each shard's start position in the corpus. It is written last and serves as the completion marker.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.llm.arrays import lengths_to_offsets
from skyledger.llm.memory import limit_arrow_batches
from skyledger.llm.rans import Coder
from skyledger.llm.texts import Texts
from skyledger.runtime import (
    create_local_df,
    materialize,
    eager_shuffle_cleanup,
    estimate_partitions,
)

BLOCK_TOKENS = 1 << 20
SHARD_TOKENS = 16 << 20
# Blocks are about 1 MB each, so the Parquet writer must check its buffer size far more often than by default.
BLOCK_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size.row.check.min": "1",
}

FREQUENCIES_SCHEMA = "id long, frequency long"
SHARDS_SCHEMA = "shard int, start long"
BLOCKS_SCHEMA = """
    shard int, offset long, n_tokens long, doc_ids array<long>, lengths array<long>, stream binary,
    checkpoints array<struct<states: binary, word: long, n_tokens: long, crc32: long>>"""


def write_token_files(
    tokens: DataFrame,
    path: str,
    block_tokens: int = BLOCK_TOKENS,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Write the output of ``tokenize`` to ``path``, which must not already contain a corpus.

    Rows are not deduplicated. They are sorted by ``doc_id``, nulls last, with a hash of the tokens as tie-breaker.
    A document longer than ``block_tokens`` gets its own block. Empty input produces an empty corpus.
    """
    spark = tokens.sparkSession
    # Unique row ids let range partitioning split up large groups of identical rows.
    tie_breakers = {"digest": F.xxhash64("ids"), "row": F.monotonically_increasing_id()}
    with limit_arrow_batches(spark):
        tokens = materialize(tokens.withColumns(tie_breakers), compression="zstd")

    # Safe to collect: at most one row per token id in the vocabulary.
    id_counts = tokens.select("ids", "id_bytes").mapInArrow(
        _count_ids, "id long, seen long"
    )
    id_counts = id_counts.groupBy("id").agg(F.sum("seen").alias("seen")).toArrow()
    dense_counts = _to_dense(id_counts["id"], id_counts["seen"])
    coder = Coder.for_counts(dense_counts)
    used_ids = np.flatnonzero(coder.frequencies)
    frequency_table = pa.table(
        {"id": used_ids, "frequency": coder.frequencies[used_ids].astype(np.int64)}
    )
    spark.createDataFrame(frequency_table).coalesce(1).write.parquet(
        f"{path}/frequencies"
    )

    sort_keys = F.col("doc_id").asc_nulls_last(), "digest", "row"
    num_partitions = estimate_partitions(spark, dense_counts.sum(), shard_tokens)
    shards = tokens.repartitionByRange(num_partitions, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    schema = to_arrow_schema(StructType.fromDDL(BLOCKS_SCHEMA))
    blocks = shards.withColumn("shard", F.spark_partition_id()).mapInArrow(
        lambda batches: _encode_shard(batches, coder, block_tokens, schema),
        BLOCKS_SCHEMA,
    )
    with eager_shuffle_cleanup(spark):
        blocks.write.options(**BLOCK_WRITE_OPTIONS).parquet(f"{path}/blocks")

    shard_sizes = (
        spark.read.schema(BLOCKS_SCHEMA)
        .parquet(f"{path}/blocks")
        .groupBy("shard")
        .agg(F.sum("n_tokens"))
    )
    shard_sizes = dict(sorted(shard_sizes.collect()))
    shard_starts = zip(
        shard_sizes,
        lengths_to_offsets(list(shard_sizes.values()))[:-1].tolist(),
        strict=True,
    )
    create_local_df(spark, shard_starts, SHARDS_SCHEMA).coalesce(1).write.parquet(
        f"{path}/shards"
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (token offset in the corpus), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers. A corrupt block fails the job.
    """
    coder, blocks = _open_corpus(spark, path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _rows(batches):
            ids = np.concatenate(
                [
                    coder.decode(block["stream"], checkpoint)
                    for checkpoint in block["checkpoints"]
                ]
            )
            offsets = lengths_to_offsets(block["lengths"])
            columns = {
                "doc_id": pa.array(block["doc_ids"], pa.int64()),
                "start": block["start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": Texts(ids.view(np.uint8), offsets * ids.itemsize)
                .to_arrow()
                .cast(pa.binary()),
            }
            yield pa.record_batch(columns)

    return blocks.mapInArrow(
        decode, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read the tokens in ``[start, stop)`` as chunks, each with its ``start`` offset and 32-bit ``ids``.

    Only shards that overlap the range are read, and only overlapping segments are decoded.
    """
    coder, blocks = _open_corpus(spark, path)
    shard_bounds = (
        F.max(F.when(F.col("start") <= pos, F.col("shard")).otherwise(0))
        for pos in (start, stop - 1)
    )
    blocks = blocks.where(
        F.col("shard").between(*_read_shards(spark, path).agg(*shard_bounds).first())
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _rows(batches):
            segment_start = block["start"]
            for checkpoint in block["checkpoints"]:
                low = max(start - segment_start, 0)
                high = min(stop - segment_start, checkpoint["n_tokens"])
                if low < high:
                    ids = coder.decode(block["stream"], checkpoint)[low:high]
                    yield pa.record_batch(
                        {"start": [segment_start + low], "ids": [ids.tobytes()]}
                    )
                segment_start += checkpoint["n_tokens"]

    overlapping_blocks = blocks.where(
        (F.col("start") < stop) & (F.col("start") + F.col("n_tokens") > start)
    )
    return overlapping_blocks.select("start", "stream", "checkpoints").mapInArrow(
        decode, "start long, ids binary"
    )


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SHARDS_SCHEMA).parquet(f"{path}/shards")


def _open_corpus(spark: SparkSession, path: str) -> tuple[Coder, DataFrame]:
    """Return the coder and the blocks, with each block's ``start`` offset in the corpus."""
    # Small enough to broadcast: at most one row per write task.
    shards = F.broadcast(_read_shards(spark, path))
    table = (
        spark.read.schema(FREQUENCIES_SCHEMA).parquet(f"{path}/frequencies").toArrow()
    )
    blocks = (
        spark.read.schema(BLOCKS_SCHEMA).parquet(f"{path}/blocks").join(shards, "shard")
    )
    return Coder(_to_dense(table["id"], table["frequency"])), blocks.withColumn(
        "start", F.col("start") + F.col("offset")
    )


def _to_dense(ids: pa.ChunkedArray, values: pa.ChunkedArray) -> np.ndarray:
    dense = np.zeros(ids.to_numpy().max(initial=0) + 1, np.int64)
    dense[ids.to_numpy()] = values.to_numpy()
    return dense


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row in range(len(batch)):
            yield batch.slice(row, 1).to_pylist()[0]


def _chunk_documents(
    batch: pa.RecordBatch, chunk_tokens: int
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield (row slice, token ids, document lengths) for chunks of about ``chunk_tokens`` tokens."""
    id_bytes = batch["id_bytes"][0].as_py()
    for rows, chunk in Texts.of(batch["ids"]).blocks(chunk_tokens * id_bytes):
        yield rows, chunk.data.view(f"<u{id_bytes}"), chunk.lengths // id_bytes


def _count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(0, np.int64)
    for batch in batches:
        for _, ids, _ in _chunk_documents(batch, BLOCK_TOKENS):
            previous_counts = counts
            counts = np.bincount(ids, minlength=len(counts))
            counts[: len(previous_counts)] += previous_counts
    yield pa.record_batch({"id": np.flatnonzero(counts), "seen": counts[counts > 0]})


def _encode_shard(
    batches: Iterator[pa.RecordBatch],
    coder: Coder,
    block_tokens: int,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    offset = 0
    for batch in batches:
        for rows, ids, lengths in _chunk_documents(batch, block_tokens):
            doc_metadata = batch["doc_id"][rows].to_pylist(), lengths
            block = (
                batch["shard"][0].as_py(),
                offset,
                len(ids),
                *doc_metadata,
                *coder.encode(ids),
            )
            yield pa.record_batch([[value] for value in block], schema=schema)
            offset += len(ids)

"""Read and write daily documents as JSON files. Both readers return the columns of ``schemas.DOCUMENTS``."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import date

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem, SubTreeFileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.functions.clock import is_in_dates
from skyledger.operators.joins import union_by_name
from skyledger.operators.latest import get_latest_records
from skyledger.runtime import (
    create_local_df,
    materialize,
    is_small_input,
    repartition_if_small,
    estimate_partitions,
)
from skyledger.schemas import DELIVERY_ORDER, DOCUMENTS
from skyledger.sources.lake import Lake
from skyledger.sources.table import collect_distinct_days

# Object names that are safe as paths: no path traversal, and no collisions between file and directory names.
_SAFE_NAME = r"\A([A-Za-z0-9][\w-]{0,99}/){0,6}[A-Za-z0-9][\w.-]{0,199}\.json\z"

READ_BYTES_PER_TASK = 128 << 20
# Estimated cost of opening a file, expressed as the bytes that could be read in the same time.
OPEN_COST_BYTES = 16 << 10
# A task emits a batch once it has buffered this many bytes.
READ_BYTES_AT_ONCE = 8 << 20


def read_dropped_files(
    spark: SparkSession, drop_dir: str, days: Iterable[date]
) -> DataFrame:
    """Recursively read the feed files under ``drop_dir`` whose names end in ``<day>.json``.

    Each subdirectory is treated as a feed, and a rewritten file as a new delivery. A zero-byte file has an
    empty body, and its ``received_at`` is the start of its day.
    """
    pattern = "*{" + ",".join(map(str, days)) + "}.json"
    text_df = spark.read.text(
        drop_dir, wholetext=True, recursiveFileLookup=True, pathGlobFilter=pattern
    )
    files_df = text_df.select(
        _normalize_uri("_metadata.file_path"),
        "_metadata.file_modification_time",
        "value",
    )
    # Spark skips zero-byte files when scanning, but includes them in the file listing.
    listed_df = create_local_df(spark, zip(text_df.inputFiles()), "uri string").select(
        _normalize_uri("uri")
    )
    scanned_df = spark.read.load(
        drop_dir, "binaryFile", recursiveFileLookup=True, pathGlobFilter=pattern
    )
    empty_files_df = listed_df.join(
        scanned_df.select(_normalize_uri("_metadata.file_path")), "path", "left_anti"
    )

    path = F.col("path")
    modified_at = F.col("file_modification_time")
    day = F.regexp_extract(path, r"(.{10})\.json$", 1).cast("date")
    received_at = F.lit("1970-01-01").cast("timestamp_ntz") + F.unix_micros(
        modified_at
    ) * F.expr("INTERVAL 1 MICROSECOND")
    return union_by_name(
        [files_df, empty_files_df.withColumn("value", F.lit(""))]
    ).select(
        F.xxhash64(path, modified_at).alias("doc_id"),
        F.xxhash64(F.regexp_extract(path, r"(.*)/", 1)).alias("feed_id"),
        day.alias("exec_date"),
        path.alias("object_name"),
        F.coalesce(received_at, day.cast("timestamp_ntz")).alias("received_at"),
        F.col("value").alias("body"),
    )


def _normalize_uri(column: str) -> Column:
    """Return the URI as ``path``, with an empty authority removed (``file:///a`` becomes ``file:/a``)."""
    return F.regexp_replace(column, r"^(\w+):///", "$1:/").alias("path")


def get_latest_deliveries(
    documents_df: DataFrame, days: Sequence[date] | None = None
) -> DataFrame:
    """Return the latest delivery of each file for each of ``days``, or across all days if ``days`` is None.

    Deduplication uses only the key and ordering columns, to avoid sorting the document bodies.
    """
    keys = ["object_name"]
    if days is not None:
        documents_df = documents_df.filter(is_in_dates("exec_date", days))
        keys = ["exec_date", *keys]
    latest_df = get_latest_records(documents_df, keys, DELIVERY_ORDER, ["doc_id"])
    if is_small_input(documents_df):
        return documents_df.join(latest_df, "doc_id", "left_semi")
    # Superseded ids are usually few. With a known size on disk they can be broadcast, avoiding a shuffle of the bodies.
    superseded_df = materialize(
        documents_df.select("doc_id").join(
            latest_df.hint("merge"), "doc_id", "left_anti"
        )
    )
    return documents_df.filter(F.isnotnull("doc_id")).join(
        superseded_df, "doc_id", "left_anti"
    )


class LandingZone:
    """Stores document bodies as JSON files at ``<exec_date>/<object_name>``.

    A log table tracks the active files. Spark's writers can't set file names, so tasks write and read them with
    PyArrow, which takes object store credentials from the executor environment rather than the Spark config.
    """

    def __init__(self, lake: Lake) -> None:
        self.spark = lake.spark
        self.files = lake.root / "landing" / "files"
        self.log = lake.table("landing", "deliveries", "exec_date")

    def land(
        self, deliveries_df: DataFrame, days: Sequence[date] | None = None
    ) -> list[date]:
        """Write the latest delivery of each file for ``days`` (all days present by default) and return the days.

        ``deliveries_df`` must contain all deliveries for these days, since their log partitions are overwritten.
        """
        files_df = repartition_if_small(
            get_latest_deliveries(deliveries_df, days), "doc_id"
        ).withColumns({"file": _file_name(), "bytes": F.octet_length("body")})
        days = (
            collect_distinct_days(deliveries_df, "exec_date") if days is None else days
        )
        self.log.replace(
            _write_bodies(files_df, _make_filesystem_factory(str(self.files))), days
        )
        return list(days)

    def read(self, days: Sequence[date]) -> DataFrame:
        """Read the documents for ``days``. The files are read once and compacted into Parquet for later passes.

        Each task opens the files named in its partition of the log. This avoids a directory listing, which needs
        one task per feed and day and collects all file names on the driver.
        """
        log_df = self.log.read(days)
        read_cost_bytes = log_df.agg(
            F.sum(F.col("bytes").cast("long") + OPEN_COST_BYTES)
        ).first()[0]
        num_partitions = estimate_partitions(
            self.spark, read_cost_bytes or 0, READ_BYTES_PER_TASK
        )
        # Each range partition spans few days, which keeps the file count low in downstream staging writes.
        partitioned_df = log_df.repartitionByRange(
            num_partitions, "exec_date", F.xxhash64("doc_id")
        )
        contents_df = _read_contents(
            partitioned_df.sortWithinPartitions("file"),
            _make_filesystem_factory(str(self.files)),
        )

        content = F.coalesce("content", F.lit(b""))
        integrity_error = F.raise_error(
            F.concat(F.lit("a landed file is missing or was altered: "), "file")
        )
        body = F.when(F.length(content) == F.col("bytes"), content.cast("string")).when(
            F.isnotnull("file"), integrity_error
        )
        return materialize(
            contents_df.select(*DOCUMENTS.names[:-1], body.alias("body"))
        )


def _file_name() -> Column:
    """Return the relative output path for a delivery's body, or null if the body is null."""
    name = F.col("object_name")
    hashed_name = F.concat(F.lit("odd.names/"), F.sha2(name, 256), F.lit(".json"))
    safe_name = F.when(name.rlike(_SAFE_NAME), name).otherwise(hashed_name)
    return F.when(
        F.isnotnull("body"),
        F.concat_ws("/", F.col("exec_date").cast("string"), safe_name),
    )


def _make_filesystem_factory(root: str) -> Callable[[], FileSystem]:
    """Return a factory that tasks call to create a PyArrow file system rooted at ``root``."""

    def create_filesystem() -> FileSystem:
        if root.startswith("file:"):
            return SubTreeFileSystem(root.removeprefix("file:"), LocalFileSystem())
        fs, base_path = FileSystem.from_uri(root.replace("s3a://", "s3://", 1))
        return SubTreeFileSystem(base_path, fs)

    return create_filesystem


def _write_bodies(
    documents_df: DataFrame, fs_factory: Callable[[], FileSystem]
) -> DataFrame:
    """Write each ``body`` to its ``file`` on the executors and return the remaining columns.

    Task retries are idempotent, and each file is moved from a temporary path only once it is fully written.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs = fs_factory()
        for batch in batches:
            for path, body in zip(
                batch["file"].drop_null().to_pylist(),
                batch["body"].drop_null(),
                strict=True,
            ):
                parent_dir = path.rpartition("/")[0]
                temp_path = f"{parent_dir}/.{uuid.uuid4().hex}"
                fs.create_dir(parent_dir)
                with fs.open_output_stream(temp_path) as stream:
                    stream.write(body.as_buffer())
                fs.move(temp_path, path)
            yield batch.drop_columns("body")

    return documents_df.mapInArrow(write_partition, documents_df.drop("body").schema)


def _read_contents(
    log_df: DataFrame, fs_factory: Callable[[], FileSystem]
) -> DataFrame:
    """Read each ``file`` on the executors into a ``content`` column, which is null for missing files."""

    def read_file(fs: FileSystem, path: str) -> bytes | None:
        try:
            with fs.open_input_file(path) as stream:
                return stream.read()
        except FileNotFoundError:
            return None

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs = fs_factory()
        for batch in batches:
            contents, buffered_bytes = [], 0
            for end, path in enumerate(batch["file"].to_pylist(), 1):
                contents.append(read_file(fs, path) if path else None)
                buffered_bytes += len(contents[-1] or b"")
                if buffered_bytes >= READ_BYTES_AT_ONCE or end == len(batch):
                    yield batch[end - len(contents) : end].append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0

    return log_df.mapInArrow(
        read_partition, StructType(list(log_df.schema)).add("content", "binary")
    )

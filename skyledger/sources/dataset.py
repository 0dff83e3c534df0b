"""Read a directory of source tables, each a Parquet file or directory named ``<table>.parquet``."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skyledger import schemas
from skyledger.config.layouts import Layouts, layouts_from_table
from skyledger.config.rules import Rule, rules_from_table
from skyledger.sources.files import FilePath
from skyledger.sources.lake import Lake

# Maximum input size per micro-batch when processing a backlog.
MICRO_BATCH_BYTES = 64 << 30


def read_stream(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet directory or single file as a stream."""
    path = str(FilePath(spark, path).required())
    # Spark's file stream source requires a directory or a glob, so turn the last path segment into a glob.
    parent, slash, name = re.sub(r"([\\{}\[\]*?,])", r"\\\1", path).rpartition("/")
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", MICRO_BATCH_BYTES
    )
    # By default Spark skips files a week older than the newest one, but late-arriving files must be processed.
    return reader.option("maxFileAge", "36500d").parquet(f"{parent}{slash}{{{name}}}")


class Dataset:
    """Reads the tables in a directory with their declared schemas."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.folder = str(data_dir).rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str, schema: StructType | None = None) -> DataFrame:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path(table))

    def documents(self) -> DataFrame:
        return self.read("day_documents", schemas.DOCUMENTS)

    def staged(self, kind: str) -> DataFrame:
        return self.read(f"staged_{kind}", schemas.staged_schema(kind))

    def base(self, kind: str) -> DataFrame:
        return self.read(f"base_{kind}", schemas.history_schema(kind))

    def base_tables(self) -> dict[str, DataFrame]:
        """Return the three base tables, keyed by the names used in the data quality rules."""
        return {f"base_{kind}": self.base(kind) for kind in schemas.RECORD_KINDS}

    def layouts(self) -> Layouts:
        return layouts_from_table(self.read("column_specs", schemas.COLUMN_SPECS))

    def rules(self) -> list[Rule]:
        return rules_from_table(self.read("quality_rules", schemas.QUALITY_RULES))

    def document_stream(self) -> DataFrame:
        return read_stream(self.spark, self.path("day_documents"), schemas.DOCUMENTS)

    def staged_stream(self, kind: str) -> DataFrame:
        return read_stream(
            self.spark, self.path(f"staged_{kind}"), schemas.staged_schema(kind)
        )

    def adopt_history(self, lake: Lake, *kinds: str) -> Lake:
        """Seed the base tables of ``lake`` with this dataset's history. The source files are never modified."""
        for kind in kinds or schemas.RECORD_KINDS:
            lake.base(kind).adopt(
                self.path(f"base_{kind}"), schemas.history_schema(kind)
            )
        return lake

    def scratch_lake(self, *kinds: str) -> Lake:
        """Create a scratch lake seeded with this dataset's history for ``kinds`` (all three by default)."""
        return self.adopt_history(Lake.scratch(self.spark), *kinds)

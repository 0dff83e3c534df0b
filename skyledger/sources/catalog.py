"""Register stored tables in the Spark SQL catalog."""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from skyledger.functions.sql_text import identifier, string_literal

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class ParquetFiles:
    """Parquet data at ``location``, filtered by the SQL ``condition`` and, if partitioned, limited to ``folders``."""

    location: str
    schema: StructType
    partitioned_by: Sequence[str] = ()
    folders: Sequence[str] = ()
    condition: str = "true"


def partition_values(folder: str) -> dict[str, str | None]:
    """Parse a partition path such as ``write_id=4f1c/date=2024-02-05`` into a column-to-value mapping."""
    pairs = (part.split("=", 1) for part in folder.split("/"))
    return {
        column: None if value == _NULL_PARTITION else value for column, value in pairs
    }


def create_namespace(spark: SparkSession, namespace: str, folder: str) -> None:
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION {string_literal(folder)}"
    )


def create_or_replace_view(
    spark: SparkSession,
    view: str,
    columns: Sequence[str],
    sources: Sequence[ParquetFiles],
) -> None:
    """Define ``view`` as the union of ``columns`` from all ``sources``.

    Each source is an external table to which only new partitions are added, and the view filters on the active
    partitions. This makes the switch atomic and still allows partition pruning through the view.
    """
    fingerprint = _digest(sources)
    if (
        spark.catalog.tableExists(view)
        and spark.catalog.getTable(view).description == fingerprint
    ):
        return
    select_list = ", ".join(map(identifier, columns))
    queries = (
        f"SELECT {select_list} FROM {_register_external_table(spark, view, source)} WHERE {_build_filter_sql(source)}"
        for source in sources
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW {view} COMMENT {string_literal(fingerprint)} AS {' UNION ALL '.join(queries)}"
    )


def _digest(value: object) -> str:
    return hashlib.sha256(repr(value).encode()).hexdigest()[:16]


def _build_filter_sql(source: ParquetFiles) -> str:
    if not source.partitioned_by:
        return source.condition
    key_literals = (
        string_literal("/".join(filter(None, partition_values(folder).values())))
        for folder in source.folders
    )
    key_expr = f"concat_ws('/', {', '.join(f'string({identifier(column)})' for column in source.partitioned_by)})"
    return (
        f"({source.condition}) AND {key_expr} IN ({', '.join(key_literals)})"
        if source.folders
        else "false"
    )


def _register_external_table(
    spark: SparkSession, view: str, source: ParquetFiles
) -> str:
    table_name = f"{view}_files_{_digest((source.location, source.schema))}"
    partition_columns = ", ".join(map(identifier, source.partitioned_by))
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table_name} ({source.schema.toDDL()}) USING parquet "
        + (f"PARTITIONED BY ({partition_columns}) " if partition_columns else "")
        + f"LOCATION {string_literal(source.location)}"
    )
    existing_partitions = (
        {folder for (folder,) in spark.sql(f"SHOW PARTITIONS {table_name}").collect()}
        if source.folders
        else set()
    )
    new_partitions = [
        ", ".join(
            f"{identifier(column)} = {string_literal(value)}"
            for column, value in partition.items()
        )
        for partition in map(
            partition_values, sorted(set(source.folders) - existing_partitions)
        )
    ]
    if new_partitions:
        spark.sql(
            f"ALTER TABLE {table_name} ADD IF NOT EXISTS "
            + " ".join(f"PARTITION ({spec})" for spec in new_partitions)
        )
    return table_name

"""Helpers for passing a caller's columns through joins without name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pack_doc_struct(docs: DataFrame, **extra_columns: Column) -> DataFrame:
    """Pack all columns of ``docs`` into a ``doc`` struct and select it alongside ``extra_columns``."""
    return docs.select(
        F.struct("*").alias("doc"),
        *(value.alias(name) for name, value in extra_columns.items())
    )


def unpack_doc_struct(df: DataFrame, **new_columns: Column) -> DataFrame:
    """Unpack the ``doc`` struct and append ``new_columns``, replacing any columns of the same name."""
    fields = [
        name
        for name in df.schema["doc"].dataType.names
        if name.lower() not in new_columns
    ]
    return df.select(
        *(F.col("doc")[name].alias(name) for name in fields),
        *(value.alias(name) for name, value in new_columns.items())
    )


def null_safe_key(column: Column) -> Column:
    """Return a join key that treats nulls as equal."""
    return F.array(column)

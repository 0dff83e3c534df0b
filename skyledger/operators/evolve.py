"""Schema evolution: type widening, schema merging and conforming DataFrames to a schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructField, StructType

from skyledger.functions.sql_text import identifier

# Lossless type changes that the Parquet reader applies to existing files automatically.
_WIDENINGS = {
    ("int", "bigint"),
    ("int", "double"),
    ("float", "double"),
    ("date", "timestamp_ntz"),
}
# Types with a single exact string representation. Casting them to string is lossless but requires a rewrite.
_STRING_PROMOTIONS = {(name, "string") for name in ("int", "bigint", "boolean", "date")}


def _can_widen(source: StructField, target: StructField, as_text: bool = False) -> bool:
    change = (source.dataType.simpleString(), target.dataType.simpleString())
    return (
        change[0] == change[1]
        or change in _WIDENINGS
        or (as_text and change in _STRING_PROMOTIONS)
    )


def can_evolve_in_place(existing: StructType, target: StructType) -> bool:
    """Return whether a table can evolve from the ``existing`` schema to ``target`` without rewriting its files.

    Dropping a column requires a rewrite: its old values would reappear if the name were ever reused.
    """
    return all(
        field.name in target.names and _can_widen(field, target[field.name])
        for field in existing
    )


def widen_schema(
    existing: StructType,
    incoming: StructType,
    trailing: Sequence[str] = (),
    as_text: bool = False,
) -> StructType:
    """Merge two schemas losslessly. New columns are appended, but before the ``trailing`` columns.

    With ``as_text``, integers, booleans and dates may also be promoted to string.
    """
    fields = {field.name: field for field in existing}
    for field in incoming:
        existing_field = fields.get(field.name)
        if existing_field is None or _can_widen(existing_field, field, as_text):
            fields[field.name] = field
        elif not _can_widen(field, existing_field, as_text):
            type_change = f"{existing_field.dataType.simpleString()} to {field.dataType.simpleString()}"
            raise ValueError(
                f"column {field.name} can't change from {type_change} without losing values"
            )
    return StructType(sorted(fields.values(), key=lambda field: field.name in trailing))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match ``schema``, filling missing columns with null."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({identifier(f.name) if f.name in existing_columns else 'NULL'} AS {f.dataType.simpleString()})"
            f" AS {identifier(f.name)}"
            for f in schema
        )
    )


def nested_to_json(df: DataFrame) -> DataFrame:
    """Serialize struct, array and map columns to JSON strings, preserving null fields."""
    nested_columns = [
        f.name
        for f in df.schema
        if isinstance(f.dataType, StructType | ArrayType | MapType)
    ]
    return df.withColumns(
        {
            name: F.to_json(identifier(name), {"ignoreNullFields": "false"})
            for name in nested_columns
        }
    )

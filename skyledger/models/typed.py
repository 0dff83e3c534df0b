"""The typed layer: casts base table columns to their declared types to handle schema drift."""

from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    StringType,
    StructType,
    TimestampNTZType,
)

from skyledger.config.layouts import TableLayout
from skyledger.functions.sql_text import identifier, string_literal
from skyledger.schemas import record_schema

# Type overrides for columns whose view type differs from the type declared in the base table.
_VIEW_TYPES = {"localtime": StringType()}

_LOAD_DT_EXPR = (
    "convert_timezone(current_timezone(), 'UTC', localtimestamp()) AS load_dt"
)


def build_typed_select(layout: TableLayout, stored_schema: StructType) -> list[str]:
    """Build the SQL select list that casts ``stored_schema`` to ``layout``. Columns not yet loaded are null."""
    select_exprs = []
    for field in record_schema(layout):
        target_type = _VIEW_TYPES.get(field.name, field.dataType)
        if field.name not in stored_schema.names:
            select_exprs.append(
                f"CAST(NULL AS {target_type.simpleString()}) AS {identifier(field.name)}"
            )
        elif field.name != "load_dt":
            cast_expr = _strict_cast(
                field.name, stored_schema[field.name].dataType, target_type
            )
            select_exprs.append(f"{cast_expr} AS {identifier(field.name)}")
    return [*select_exprs, _LOAD_DT_EXPR]


def _strict_cast(name: str, source_type: DataType, target_type: DataType) -> str:
    """Build a SQL cast that fails the job on an invalid value, regardless of the reader's ANSI mode."""
    column = value = identifier(name)
    if source_type == target_type:
        return column
    if isinstance(source_type, TimestampNTZType) and isinstance(
        target_type, StringType
    ):
        return f"substring_index(CAST({column} AS STRING), '.', 1)"
    if isinstance(source_type, FractionalType) and isinstance(
        target_type, IntegralType
    ):
        value = f"rint({column})"
    message = string_literal(f"{name} doesn't fit {target_type.simpleString()}: ")
    error_expr = f"raise_error({message} || CAST({column} AS STRING))"
    return f"IF({column} IS NULL, NULL, coalesce(try_cast({value} AS {target_type.simpleString()}), {error_expr}))"

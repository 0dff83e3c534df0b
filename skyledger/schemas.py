"""Declared schemas, keys and ordering columns for the source tables."""

from collections.abc import Sequence

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from skyledger.config.layouts import TableLayout, default_layouts

RECORD_KINDS = ("location", "current", "forecast")

CITY_DATE_KEY = ("location_id", "date")

# Ordering columns that determine the latest loaded row, staged row and file delivery, respectively.
LOAD_ORDER = ("load_dt", "batch_id")
BATCH_ORDER = ("load_day", *LOAD_ORDER)
DELIVERY_ORDER = ("received_at", "doc_id")

# Composite key of a staged batch.
BATCH_KEY = ("load_day", "batch_id")

AUDIT_COLUMNS = ("batch_id", "load_dt")

# Schema drift: these percentages are declared as integers but stored as doubles in historical data.
DRIFTED_COLUMNS = ("avghumidity", "daily_chance_of_rain", "daily_chance_of_snow")


def get_business_key(columns: Sequence[str]) -> Sequence[str]:
    """Return the business key: ``location_id``, plus ``date`` if the table has that column."""
    return CITY_DATE_KEY if "date" in columns else ("location_id",)


def struct_of(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


DOCUMENTS = struct_of(
    doc_id=LongType(),
    feed_id=LongType(),
    exec_date=DateType(),
    object_name=StringType(),
    received_at=TimestampNTZType(),
    body=StringType(),
)

COLUMN_SPECS = struct_of(
    spec_id=LongType(),
    table_name=StringType(),
    column_name=StringType(),
    mapping=StringType(),
    data_type=StringType(),
    transformation=StringType(),
    validation=StringType(),
)

QUALITY_RULES = struct_of(
    rule_id=LongType(),
    table_name=StringType(),
    column_name=StringType(),
    test_name=StringType(),
    min_value=DoubleType(),
    max_value=DoubleType(),
    accepted=ArrayType(StringType()),
    parent_table=StringType(),
    parent_column=StringType(),
)


def record_schema(layout: TableLayout | str) -> StructType:
    """Build a schema of ``location_id``, configured columns and audit columns. A name selects its default layout."""
    layout = default_layouts()[layout] if isinstance(layout, str) else layout
    return struct_of(
        location_id=StringType(),
        **{spec.column_name: spec.spark_type for spec in layout.columns},
        batch_id=StringType(),
        load_dt=TimestampNTZType(),
    )


def staged_schema(layout: TableLayout | str) -> StructType:
    """Return the staging schema: the record schema plus the ``load_day`` partition column."""
    return record_schema(layout).add("load_day", DateType())


def history_schema(kind: str) -> StructType:
    """Return the record schema for historical data, with drifted columns as doubles."""
    return struct_of(
        **{
            f.name: DoubleType() if f.name in DRIFTED_COLUMNS else f.dataType
            for f in record_schema(kind)
        }
    )

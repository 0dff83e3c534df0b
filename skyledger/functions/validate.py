"""Validators for converted values. Each returns the value if it is valid and null otherwise."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.clock import seconds_between
from skyledger.functions.convert import to_date, to_minute
from skyledger.functions.json_values import Leaf

Validator = Callable[[Column], Column]

MAX_CLOCK_GAP_MINUTES = 15


def make_range_validator(min_value: float, max_value: float) -> Validator:
    return lambda value: F.when(
        value.try_cast("double").between(min_value, max_value), value
    )


def not_blank(value: Column) -> Column:
    return F.when(value.cast("string").rlike(r"(?U)\S"), value)


def is_flag(value: Column) -> Column:
    return F.when(value.cast("string").isin("0", "1", "true", "false"), value)


def make_format_validator(convert: Callable[[Leaf], Column]) -> Validator:
    """Return a validator that accepts the strings ``convert`` can parse."""
    return lambda value: F.when(
        convert(Leaf(value.cast("string"), F.lit("STRING"))).isNotNull(), value
    )


def ensured_by_conversion(value: Column) -> Column:
    return value


# The validators that a column configuration may use. The temperature limits are the extremes recorded on Earth.
VALIDATORS: dict[str, Validator] = {
    "latitude": make_range_validator(-90, 90),
    "longitude": make_range_validator(-180, 180),
    "celsius": make_range_validator(-89.2, 56.7),
    "fahrenheit": make_range_validator(-128.6, 134),
    "humidity": make_range_validator(0, 100),
    "timezone": not_blank,
    "date": ensured_by_conversion,
    "timestamp": ensured_by_conversion,
    "boolean": ensured_by_conversion,
    # Date, timestamp and boolean validators for columns stored as strings or integers.
    "date_text": make_format_validator(to_date),
    "timestamp_text": make_format_validator(to_minute),
    "flag": is_flag,
}


def clock_gap_minutes(*timestamps: Column) -> Column:
    """Return the whole minutes between a record's earliest and latest timestamps, or null if any is null."""
    timestamp_array = F.array(*timestamps)
    gap_seconds = seconds_between(
        F.array_min(timestamp_array), F.array_max(timestamp_array)
    )
    return F.when(
        F.forall(timestamp_array, lambda ts: ts.isNotNull()), F.floor(gap_seconds / 60)
    )


def is_clock_consistent(
    gap_minutes: Column, limit: int = MAX_CLOCK_GAP_MINUTES
) -> Column:
    return F.coalesce(gap_minutes < limit, F.lit(False))

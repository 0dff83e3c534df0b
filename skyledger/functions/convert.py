"""Convert JSON values to typed columns. Invalid values become null instead of raising an error."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    StringType,
    TimestampNTZType,
)

from skyledger.functions.json_values import Leaf

# Spark's casts also accept '1.5f', 'NaN', '2024-03' or a 'T' before the time, so the format is validated first.
_INTEGER = r" *[+-]?\d+ *"
_DECIMAL = r" *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *"
_DAY = r"(?!0000)\d{4}-\d\d?-\d\d?"
_MINUTE = _DAY + r" \d\d?:\d\d?"
_SECOND = _MINUTE + r":\d\d?"

# The VARIANT type names for strings and integers, including integers wider than 64 bits.
_STRING_OR_INTEGER = r"^(STRING|BIGINT|DECIMAL\((19|[23]\d),0\))"


def _text_if_matches(value: Leaf, pattern: str) -> Column:
    return F.when(value.text.rlike(rf"\A{pattern}\z"), value.text)


def to_text(value: Leaf) -> Column:
    """Return strings unchanged and convert integers to strings."""
    return F.when(value.kind.rlike(_STRING_OR_INTEGER), value.text)


def to_double(value: Leaf) -> Column:
    """Convert numbers and decimal strings to double. Non-finite values become null."""
    number = _text_if_matches(value, _DECIMAL).cast("double")
    return F.nullif(F.nullif(number, F.lit(float("inf"))), F.lit(float("-inf")))


def to_integer(value: Leaf) -> Column:
    """Convert numbers and integer strings to 32-bit int, truncating toward zero: 3.7 gives 3, but "3.7" gives null."""
    as_double = F.when(value.kind.rlike("^(DECIMAL|DOUBLE)"), value.text).try_cast(
        "double"
    )
    return F.coalesce(
        _text_if_matches(value, _INTEGER).try_cast("int"), as_double.try_cast("int")
    )


def to_boolean(value: Leaf) -> Column:
    """Convert false, zero, and empty or all-zero strings to false. Other scalars are true, including "false"."""
    non_string_flag = F.coalesce(
        value.text.try_cast("boolean"), value.text.try_cast("double") != 0
    )
    return F.when(value.kind == "STRING", value.text.rlike("[^0]")).otherwise(
        non_string_flag
    )


def to_date(value: Leaf) -> Column:
    """Parse a valid calendar date from a string like ``2024-03-04`` or ``2024-3-4``."""
    return _text_if_matches(value, _DAY).try_cast("date")


def to_minute(value: Leaf) -> Column:
    """Strings like ``2024-03-04 09:15``, as clock time without a zone."""
    return _text_if_matches(value, _MINUTE).try_cast("timestamp_ntz")


def to_second(value: Leaf) -> Column:
    """Strings like ``2024-03-04 09:15:30``, as clock time without a zone."""
    return _text_if_matches(value, _SECOND).try_cast("timestamp_ntz")


def parse_date_any_format(value: Leaf) -> Column:
    """Parse any of the three supported formats into a struct of ``time_format`` and ``day``; null if none matches."""

    def tag_format(name: str, parsed: Column) -> Column:
        return F.when(
            parsed.isNotNull(),
            F.struct(
                F.lit(name).alias("time_format"), parsed.cast("date").alias("day")
            ),
        )

    return F.coalesce(
        tag_format("minutes", to_minute(value)),
        tag_format("seconds", to_second(value)),
        tag_format("day", to_date(value)),
    )


def extract_date(value: Leaf) -> Leaf:
    """Keep the text before the first space. Non-string scalars contain no spaces and are unchanged."""
    return Leaf(F.substring_index(value.text, " ", 1), value.kind)


class Conversion(NamedTuple):
    spark_type: DataType
    apply: Callable[[Leaf], Column]


# The type and transformation names that a column configuration may use.
CONVERSIONS = {
    "STRING": Conversion(StringType(), to_text),
    "FLOAT": Conversion(DoubleType(), to_double),
    "INTEGER": Conversion(IntegerType(), to_integer),
    "BOOLEAN": Conversion(BooleanType(), to_boolean),
    "DATE": Conversion(DateType(), to_date),
    "DATETIME": Conversion(TimestampNTZType(), to_minute),
    "TIMESTAMP": Conversion(TimestampNTZType(), to_second),
}

TRANSFORMATIONS: dict[str, Callable[[Leaf], Leaf]] = {"extract_date": extract_date}

"""Numeric rounding and formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Below this magnitude, a value scaled to integer millionths is exactly representable as a double.
_MAX_EXACT_MAGNITUDE = 1e9


def round2(value: Column) -> Column:
    """Round to 6 and then to 2 decimal places, with ties away from zero.

    The first step removes floating-point error, so 20.005 - 10 rounds up as it would in decimal arithmetic. The
    common case uses plain arithmetic because Spark's ``round`` converts every double to a string and back.
    """
    magnitude = F.abs(value)
    hundredths = F.floor((F.floor(magnitude * 1e6 + 0.5) + 5000) / 10000)
    return (
        F.when(magnitude >= _MAX_EXACT_MAGNITUDE, F.round(F.round(value, 6), 2))
        .when(value < 0, -hundredths / 100)
        .otherwise(hundredths / 100)
    )


def snap_to_zero(value: Column) -> Column:
    """Replace near-zero values with zero to remove floating-point error from sums that should cancel out."""
    return F.when(F.abs(value) <= 1e-9, 0.0).otherwise(value)


def format_decimals(value: Column, decimals: int) -> Column:
    """Format with exactly ``decimals`` decimal places, rounding ties away from zero. Null becomes ``n/a``."""
    return F.when(value.isNull(), "n/a").otherwise(
        F.format_string(f"%.{decimals}f", F.round(value, decimals))
    )

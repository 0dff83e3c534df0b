"""Thresholds and condition codes for classifying heat, storms and rain."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# The condition codes that the feeds report.
DRY_CODES = (1000, 1003, 1006)
RAIN_CODES = (1063, 1150, 1186)
KNOWN_CODES = DRY_CODES + RAIN_CODES


@dataclass(frozen=True)
class Thresholds:
    """Thresholds a forecast row must exceed to trigger an alert. Flags follow SQL three-valued logic for nulls."""

    heat_c: float = 35
    precip_mm: float = 20
    wind_kph: float = 15

    def heat(self) -> Column:
        return F.col("maxtemp_c") > self.heat_c

    def storm(self) -> Column:
        return (F.col("totalprecip_mm") > self.precip_mm) | (
            F.col("maxwind_kph") > self.wind_kph
        )

    def alert(self) -> Column:
        return self.heat() | self.storm()


THRESHOLDS = Thresholds()


def is_true(flag: Column) -> Column:
    """Return the flag with null treated as false."""
    return F.coalesce(flag, F.lit(False))


def rained(condition_code: Column) -> Column:
    """Check whether the condition code indicates rain. Unknown codes give null."""
    return F.when(condition_code.isin(*KNOWN_CODES), condition_code.isin(*RAIN_CODES))

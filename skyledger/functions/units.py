"""Unit conversions for forecast measures reported in both metric and imperial units."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class UnitPair(NamedTuple):
    """Two columns related by the unit conversion ``second = first * times / per + offset``."""

    first: str
    second: str
    times: float = 1
    per: float = 1
    offset: float = 0

    def second_from_first(self) -> Column:
        return F.col(self.first) * self.times / self.per + self.offset

    def first_from_second(self) -> Column:
        return (F.col(self.second) - self.offset) * self.per / self.times


# The conversion factors that the feeds use.
UNIT_PAIRS = (
    UnitPair("maxtemp_c", "maxtemp_f", times=9, per=5, offset=32),
    UnitPair("mintemp_c", "mintemp_f", times=9, per=5, offset=32),
    UnitPair("avgtemp_c", "avgtemp_f", times=9, per=5, offset=32),
    UnitPair("maxwind_mph", "maxwind_kph", times=1.60934),
    UnitPair("totalprecip_mm", "totalprecip_in", per=25.4),
    UnitPair("avgvis_km", "avgvis_miles", times=0.621371),
)

"""Helpers that deduplicate tables without enforced keys to one row per city, or per city and date.

Analyses use these as inputs so that duplicate deliveries don't affect downstream results.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.joins import join_lookup
from skyledger.operators.latest import get_latest_records
from skyledger.schemas import CITY_DATE_KEY, LOAD_ORDER


def drop_null_dates(df: DataFrame) -> DataFrame:
    return df.filter(F.col("date").isNotNull())


def observations(
    current: DataFrame, columns: Sequence[str], order_by: Sequence[str] = LOAD_ORDER
) -> DataFrame:
    """Return ``columns`` from the most recently loaded observation for each city and date."""
    return get_latest_records(
        drop_null_dates(current), CITY_DATE_KEY, order_by, columns
    )


def get_observed_temperatures(
    current: DataFrame, order_by: Sequence[str] = LOAD_ORDER
) -> DataFrame:
    """Return the latest ``temp_c`` per city and date. Nulls are dropped, with no fallback to older observations."""
    return observations(current, ["temp_c"], order_by).filter(
        F.col("temp_c").isNotNull()
    )


def get_daily_highs(forecast: DataFrame) -> DataFrame:
    """Return the maximum non-null ``maxtemp_c`` per city and date."""
    valid_forecasts = drop_null_dates(forecast).filter(F.col("maxtemp_c").isNotNull())
    return valid_forecasts.groupBy(*CITY_DATE_KEY).agg(
        F.max("maxtemp_c").alias("maxtemp_c")
    )


def places(location: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``columns`` from each city's most recently loaded location record."""
    return get_latest_records(location, ["location_id"], LOAD_ORDER, columns)


def join_location(
    df: DataFrame, location: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Left join ``columns`` from each city's latest location record; they are null for unmatched cities."""
    return join_lookup(df, places(location, columns), ["location_id"], "left")

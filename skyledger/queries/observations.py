"""Analytical queries on weather observations and the cities that report them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.analytics import cities, repair, sensors
from skyledger.queries import LAST_LOADED_DAY
from skyledger.schemas import RECORD_KINDS
from skyledger.sources.dataset import Dataset
from skyledger.sources.lake import Lake


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cities that report an identical temperature for at least four consecutive days."""
    return sensors.detect_stuck_sensors(Dataset(spark, data_dir).base("current"))


def neighbour_temperature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each temperature with the same-day median of cities within 50 km."""
    dataset = Dataset(spark, data_dir)
    return sensors.compare_with_neighbours(
        dataset.base("current"), dataset.base("location")
    )


def rolling_temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each temperature's z-score against the same city's previous 14 days."""
    return sensors.compute_rolling_z_scores(Dataset(spark, data_dir).base("current"))


def smoothed_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply exponential smoothing to each city's temperatures to dampen spikes in trend lines."""
    return sensors.smooth_temperatures(Dataset(spark, data_dir).base("current"))


def fill_missing_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linearly interpolate gaps of up to seven days in each city's daily temperatures."""
    return repair.interpolate_gaps(Dataset(spark, data_dir).base("current"))


def temperature_grid_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate observations to a daily one-degree grid, filling empty cells up to three cells from observed data."""
    dataset = Dataset(spark, data_dir)
    return cities.build_temperature_grid(
        dataset.base("current"), dataset.base("location")
    )


def location_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 location table from daily snapshots and return its contents."""
    table = Lake.scratch(spark).table("warehouse", "location_history")
    table.replace(
        cities.build_location_history(Dataset(spark, data_dir).staged("location"))
    )
    return table.read()


def city_outlook(
    spark: SparkSession, data_dir: str, today: date = LAST_LOADED_DAY
) -> DataFrame:
    """Return one row per city with its latest temperature and three-day forecast highs."""
    return cities.build_city_outlook(
        *map(Dataset(spark, data_dir).base, RECORD_KINDS), today
    )

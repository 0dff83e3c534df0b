"""Forecast verification and weather event detection queries."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.analytics import events, verification
from skyledger.sources.dataset import Dataset


def forecast_accuracy_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute temperature forecast error by country and lead time."""
    data = Dataset(spark, data_dir)
    return verification.compute_accuracy_by_lead(
        data.staged("forecast"), data.staged("current"), data.base("location")
    )


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each forecast high between successive issue dates."""
    return verification.compute_forecast_revisions(
        Dataset(spark, data_dir).staged("forecast")
    )


def alert_reliability_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alert hits, false alarms and misses by lead time, measured against the same-day forecast."""
    return verification.compute_alert_reliability(
        Dataset(spark, data_dir).staged("forecast")
    )


def condition_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a confusion matrix of forecast versus observed conditions."""
    data = Dataset(spark, data_dir)
    return verification.build_condition_confusion_matrix(
        data.base("forecast"), data.base("current")
    )


def rain_chance_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the forecast rain probability with the observed rain frequency."""
    data = Dataset(spark, data_dir)
    return verification.compute_rain_calibration(
        data.base("forecast"), data.base("current")
    )


def heat_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect heat waves of three or more consecutive hot days."""
    return events.detect_heat_waves(Dataset(spark, data_dir).base("forecast"))


def alert_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count heat and storm days per week by region, by country and overall."""
    data = Dataset(spark, data_dir)
    return events.build_alert_rollup(data.base("forecast"), data.base("location"))


def hottest_locations_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the three hottest cities per country and day."""
    data = Dataset(spark, data_dir)
    return events.rank_hottest_cities(data.base("forecast"), data.base("location"))


def storm_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group storm alerts adjacent in space or time into connected components, so each storm is reported once."""
    data = Dataset(spark, data_dir)
    return events.storm_systems(data.base("forecast"), data.base("location"))

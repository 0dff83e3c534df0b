"""Approximate aggregations and machine learning models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.analytics import sketches
from skyledger.config.rules import load_rules
from skyledger.learning import conditions, plausibility, rain, temperature, zones
from skyledger.schemas import RECORD_KINDS
from skyledger.sources.dataset import Dataset
from skyledger.sources.lake import Lake

# Train/test split date: models train on earlier dates and predict from this date onward.
FIRST_HELD_OUT_DAY = date(2024, 1, 22)


def approx_temperature_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of forecast highs per country, to assess how well the heat threshold fits each."""
    data = Dataset(spark, data_dir)
    return sketches.estimate_high_percentiles(
        data.staged("forecast"), data.base("location")
    )


def approx_reporting_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily cardinality sketches and use them to estimate distinct cities per day, per week and overall."""
    table = Lake.scratch(spark).table("audit", "daily_city_sketches")
    table.replace(
        sketches.daily_city_sketches(Dataset(spark, data_dir).staged("forecast"))
    )
    return sketches.estimate_distinct_cities(table.read())


def approx_heavy_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cities that account for at least 1% of the staged forecasts."""
    return sketches.find_frequent_cities(Dataset(spark, data_dir).staged("forecast"))


def condition_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each country's weather conditions up to a week ahead using a Markov chain of daily transitions."""
    data = Dataset(spark, data_dir)
    return conditions.condition_outlook(data.base("current"), data.base("location"))


def climate_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the cities into six climate zones."""
    return zones.cluster_climate_zones(Dataset(spark, data_dir).base("forecast"))


def forecast_bias_correction(
    spark: SparkSession, data_dir: str, test_from: date = FIRST_HELD_OUT_DAY
) -> DataFrame:
    """Predict the observed temperature from the day's forecast, the location and the observation hour."""
    return temperature.correct_forecast_bias(
        *map(Dataset(spark, data_dir).base, RECORD_KINDS), test_from
    )


def rain_probability_model(
    spark: SparkSession, data_dir: str, test_from: date = FIRST_HELD_OUT_DAY
) -> DataFrame:
    """Predict rain probability with a model trained on past forecasts and observed conditions."""
    data = Dataset(spark, data_dir)
    return rain.predict_rain_probabilities(
        data.base("current"), data.base("forecast"), test_from
    )


def implausible_forecast_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag staged forecasts that pass every column check but are multivariate outliers relative to the history."""
    data = Dataset(spark, data_dir)
    rules = [rule for rule in load_rules("base") if rule.table_name == "base_forecast"]
    return plausibility.find_implausible_rows(
        data.base("forecast"), data.staged("forecast"), rules
    )

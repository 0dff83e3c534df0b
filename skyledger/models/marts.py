"""The five warehouse models.

``after`` is the watermark for incremental runs: only rows with a later date are processed. ``per`` lists extra
key columns, which lets a single Spark job compute the results of many daily runs.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import date_literal
from skyledger.functions.numbers import round2
from skyledger.functions.weather import THRESHOLDS, Thresholds
from skyledger.operators.joins import join_lookup, join_many_to_many

# Watermark for an empty incremental table. It also filters out placeholder dates such as 1970.
INITIAL_WATERMARK = date(2000, 1, 1)

ALERT_MEASURES = ("maxtemp_c", "totalprecip_mm", "maxwind_kph")


def filter_after_date(df: DataFrame, after: date | None) -> DataFrame:
    return df if after is None else df.filter(F.col("date") > date_literal(after))


def weather_alerts(
    forecast: DataFrame,
    after: date | None = None,
    per: Sequence[str] = (),
    thresholds: Thresholds = THRESHOLDS,
) -> DataFrame:
    """Return the forecast rows that trigger an extreme heat or storm alert, with a flag for each type."""
    return (
        filter_after_date(forecast, after)
        .filter(thresholds.alert())
        .select(
            "location_id",
            "date",
            *ALERT_MEASURES,
            thresholds.heat().alias("alert_extreme_heat"),
            thresholds.storm().alias("alert_storm"),
            *per,
        )
    )


def highest_temperature(forecast: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return each location's hottest day, breaking ties by earliest date.

    A null maximum temperature ranks first, since that day may have been the hottest.
    """
    max_temp, day = F.col("maxtemp_c"), F.col("date")
    sort_key = F.struct(
        (-max_temp).alias("coolness"), day.isNull().alias("undated"), day, max_temp
    )
    hottest_days = forecast.groupBy("location_id", *per).agg(
        F.min(sort_key).alias("winner")
    )
    return hottest_days.select("location_id", "winner.date", "winner.maxtemp_c", *per)


def temperature_comparison(
    current: DataFrame,
    forecast: DataFrame,
    after: date | None = INITIAL_WATERMARK,
    per: Sequence[str] = (),
) -> DataFrame:
    """Compare every observed day with every forecast day per location. Null temperatures compare as ``Equal``."""
    join_keys = ["location_id", *per]
    observed_temp = F.col("current_temp_c")
    forecast_temp = F.col("forecast_temp_c")
    pairs = join_many_to_many(
        filter_after_date(current, after).selectExpr(
            *join_keys, "date AS observed_date", "temp_c AS current_temp_c"
        ),
        filter_after_date(forecast, after).selectExpr(
            *join_keys, "date AS forecast_date", "avgtemp_c AS forecast_temp_c"
        ),
        join_keys,
    )
    comparison = (
        F.when(observed_temp > forecast_temp, "Higher")
        .when(observed_temp < forecast_temp, "Lower")
        .otherwise("Equal")
    )
    return pairs.select(
        "location_id",
        "observed_date",
        "forecast_date",
        observed_temp,
        forecast_temp,
        round2(observed_temp - forecast_temp).alias("difference_temp_c"),
        comparison.alias("comparison"),
        *per,
    )


def temperature_statistics(
    forecast: DataFrame, after: date | None = INITIAL_WATERMARK, per: Sequence[str] = ()
) -> DataFrame:
    """Return each location's temperature min, max, mean and range in Celsius and Fahrenheit, plus its date range."""
    measures, variations = [], []
    for unit in "cf":
        low = F.min(f"mintemp_{unit}")
        high = F.max(f"maxtemp_{unit}")
        mean = F.avg(f"avgtemp_{unit}")
        measures += [
            low.alias(f"min_temp_{unit}"),
            high.alias(f"max_temp_{unit}"),
            mean.alias(f"avg_temp_{unit}"),
        ]
        variations.append((high - low).alias(f"temperature_variation_{unit}"))
    start_date = F.min("date")
    end_date = F.max("date")
    return (
        filter_after_date(forecast, after)
        .groupBy("location_id", *per)
        .agg(
            *measures,
            start_date.alias("date_range_start"),
            end_date.alias("date_range_end"),
            (F.datediff(end_date, start_date) + 1).alias("total_days"),
            *variations,
        )
    )


def daily_statistics(forecast: DataFrame) -> DataFrame:
    """Return one statistics row per location and date, matching incremental runs that each add one date."""
    return temperature_statistics(forecast, per=["date"]).drop("date")


def city_temperature_comparison(
    location: DataFrame, current: DataFrame, forecast: DataFrame
) -> DataFrame:
    """Return mean observed and forecast temperatures for each city name that has forecasts."""
    name_counts = location.groupBy("location_id", "name").agg(
        F.count("*").alias("records")
    )
    observed_means = _means_by_name(current, name_counts, avg_current_temp_c="temp_c")
    forecast_means = _means_by_name(
        forecast,
        name_counts,
        avg_max_temp_c="maxtemp_c",
        avg_min_temp_c="mintemp_c",
        avg_forecast_temp_c="avgtemp_c",
    )
    return observed_means.join(forecast_means, "name", "right")


def _means_by_name(
    df: DataFrame, name_counts: DataFrame, **columns_by_alias: str
) -> DataFrame:
    """Average by name, weighted by location record count. Pre-aggregating by location avoids join fan-out."""
    totals = df.groupBy("location_id").agg(
        *(F.sum(column).alias(f"sum_{column}") for column in columns_by_alias.values()),
        *(
            F.count(column).alias(f"count_{column}")
            for column in columns_by_alias.values()
        ),
    )
    weight = F.col("records")
    return (
        join_lookup(name_counts, totals, ["location_id"])
        .groupBy("name")
        .agg(
            *(
                F.try_divide(
                    F.sum(weight * F.col(f"sum_{c}")),
                    F.sum(weight * F.col(f"count_{c}")),
                ).alias(alias)
                for alias, c in columns_by_alias.items()
            )
        )
    )

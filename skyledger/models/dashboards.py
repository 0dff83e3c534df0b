"""Dashboard panel queries over the temperature statistics table."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.clock import date_literal, week_start
from skyledger.functions.numbers import round2
from skyledger.functions.weather import THRESHOLDS

RECENT_DAYS = 7


def temperature_trend(statistics: DataFrame) -> DataFrame:
    """Return each location's mean temperature over time."""
    series = statistics.select("location_id", "avg_temp_c", "date_range_start")
    return series.orderBy("location_id", "date_range_start")


def warmest_recent(
    statistics: DataFrame, today: date, days: int = RECENT_DAYS, places: int = 5
) -> DataFrame:
    """Rank the ``places`` warmest locations since ``days`` days ago. Nulls sort first to highlight missing data."""
    recent = statistics.filter(
        F.col("date_range_start") >= date_literal(today - timedelta(days=days))
    )
    means = recent.groupBy("location_id").agg(
        round2(F.avg("avg_temp_c")).alias("avg_temperature")
    )
    sort_key = F.struct(
        (-F.col("avg_temperature")).alias("coolness"), "location_id", "avg_temperature"
    )
    top_locations = means.select(sort_key.alias("entry")).orderBy("entry").limit(places)
    ranked = top_locations.agg(
        F.sort_array(F.collect_list("entry")).alias("entries")
    ).select(F.posexplode("entries"))
    return ranked.select(
        (F.col("pos") + 1).alias("position"), "col.location_id", "col.avg_temperature"
    )


def fluctuation(statistics: DataFrame) -> DataFrame:
    """Return each location's temperature range (maximum minus minimum) over time."""
    temp_range = round2(F.col("max_temp_c") - F.col("min_temp_c")).alias(
        "fluctuation_c"
    )
    return statistics.select("location_id", "date_range_start", temp_range).orderBy(
        "location_id", "date_range_start"
    )


def heat_days(
    statistics: DataFrame, threshold_c: float = THRESHOLDS.heat_c
) -> DataFrame:
    """Count the days each location exceeded the heat threshold, sorted by descending count."""
    hot_days = statistics.filter(F.col("max_temp_c") > threshold_c)
    return (
        hot_days.groupBy("location_id")
        .agg(F.count("*").alias("heat_alert_days"))
        .orderBy(F.desc("heat_alert_days"))
    )


def week_over_week(statistics: DataFrame) -> DataFrame:
    """Return the change in each location's weekly mean temperature from the previous week with data.

    A location has at most one statistics row per run, so the aggregation and window share one shuffle by location.
    """
    by_week = statistics.repartition("location_id").groupBy(
        "location_id", week_start("date_range_start").alias("week")
    )
    weekly_means = by_week.agg(round2(F.avg("avg_temp_c")).alias("weekly_avg_temp"))
    previous_mean = F.lag("weekly_avg_temp").over(
        Window.partitionBy("location_id").orderBy("week")
    )
    return (
        weekly_means.withColumn("prev_week_temp", previous_mean)
        .filter(F.col("prev_week_temp").isNotNull())
        .withColumn(
            "wow_change", round2(F.col("weekly_avg_temp") - F.col("prev_week_temp"))
        )
    )

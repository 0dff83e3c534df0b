"""Freshness checks for tables and cities, and detection of missing dates."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.config.rules import FreshnessLimits
from skyledger.functions.clock import date_literal, seconds_between, time_literal
from skyledger.operators.joins import union_by_name

DAILY_LIMITS = FreshnessLimits()


def _status(age: Column, limits: FreshnessLimits) -> Column:
    """Return the freshness status for an ``age`` interval. A null age (never loaded) maps to ``error``."""
    warn_after, error_after = (
        timedelta(hours=hours)
        for hours in (limits.warn_after_hours, limits.error_after_hours)
    )
    return (
        F.when(age <= F.lit(warn_after), "pass")
        .when(age <= F.lit(error_after), "warn")
        .otherwise("error")
    )


def check_table_freshness(
    tables: Mapping[str, DataFrame],
    checked_at: Sequence[datetime],
    table_limits: Mapping[str, FreshnessLimits] | None = None,
    to_the_second: bool = True,
) -> DataFrame:
    """Return the age in whole seconds and freshness status of each table's last load at each given UTC time.

    Tables not in ``table_limits`` use ``DAILY_LIMITS``. If ``to_the_second`` is false, the status uses the exact age.
    """
    check_times = F.array(*map(time_literal, checked_at))
    last_load = F.col("last_load_dt")
    now = F.col("checked_at")
    age = (
        F.col("age_seconds").cast("interval second")
        if to_the_second
        else now - last_load
    )

    def check_table(name: str, limits: FreshnessLimits) -> DataFrame:
        return (
            tables[name]
            .agg(F.max(limits.loaded_at).cast("timestamp_ntz").alias("last_load_dt"))
            .select(
                F.lit(name).alias("table_name"),
                F.explode(check_times).alias("checked_at"),
                last_load,
            )
            .withColumn("age_seconds", seconds_between(last_load, now))
            .withColumn("status", _status(age, limits))
        )

    return union_by_name(
        check_table(name, (table_limits or {}).get(name, DAILY_LIMITS))
        for name in tables
    )


def check_city_freshness(
    location: DataFrame,
    current: DataFrame,
    forecast: DataFrame,
    checked_at: datetime,
    limits: FreshnessLimits = DAILY_LIMITS,
) -> DataFrame:
    """Check freshness for each city in any of the tables, since a fresh table can still contain stale cities."""
    loads = union_by_name(
        [
            location.select("location_id"),
            current.select("location_id", F.col("load_dt").alias("current")),
            forecast.select("location_id", F.col("load_dt").alias("forecast")),
        ]
    )
    kinds = ("current", "forecast")
    return loads.groupBy("location_id").agg(
        *(F.max(kind).alias(f"{kind}_load_dt") for kind in kinds),
        *(
            _status(time_literal(checked_at) - F.max(kind), limits).alias(
                f"{kind}_status"
            )
            for kind in kinds
        ),
    )


def missing_day_ranges(
    location: DataFrame, current: DataFrame, start: date, end: date
) -> DataFrame:
    """Return each known city's date ranges with no observations, from ``start`` through ``end``.

    Gaps are derived from adjacent observed dates to avoid generating a date spine per city. A sentinel row on the
    day after ``end`` closes the last gap and also indicates that the city has a location record.
    """
    range_start = date_literal(start)
    sentinel = date_literal(end + timedelta(days=1))
    observed = current.filter(
        (F.col("date") >= range_start) & (F.col("date") < sentinel)
    ).select("location_id", "date")
    city_dates = observed.union(location.select("location_id", sentinel)).distinct()
    window = Window.partitionBy("location_id")
    gaps = city_dates.select(
        "location_id",
        F.coalesce(
            F.date_add(F.lag("date").over(window.orderBy("date")), 1), range_start
        ).alias("start_date"),
        F.date_sub("date", 1).alias("end_date"),
        (F.max("date").over(window) == sentinel).alias("known"),
    )
    gap_lengths = gaps.withColumn("days", F.datediff("end_date", "start_date") + 1)
    return gap_lengths.filter("known AND days > 0").drop("known")

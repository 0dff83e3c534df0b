"""Imputation and interpolation of missing values."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.analytics.inputs import get_observed_temperatures
from skyledger.functions.numbers import round2, snap_to_zero
from skyledger.functions.units import UNIT_PAIRS
from skyledger.schemas import CITY_DATE_KEY


def repair_units(forecast: DataFrame) -> DataFrame:
    """Impute null measures by unit conversion, averages from the min/max midpoint, and rain/snow flags from totals.

    Only original values are used as inputs, and none is overwritten. ``repaired`` counts the imputed values per row.
    """
    derived = {}
    for pair in UNIT_PAIRS:
        derived[pair.first], derived[pair.second] = (
            pair.first_from_second(),
            pair.second_from_first(),
        )
    for unit in "cf":
        midpoint = (F.col(f"maxtemp_{unit}") + F.col(f"mintemp_{unit}")) / 2
        derived[f"avgtemp_{unit}"] = F.coalesce(derived[f"avgtemp_{unit}"], midpoint)
    derived = {name: round2(value) for name, value in derived.items()}
    derived["daily_will_it_rain"] = F.col("totalprecip_mm") > 0
    derived["daily_will_it_snow"] = F.col("totalsnow_cm") > 0

    imputed = forecast.withColumns(
        {
            f"fill_{name}": F.when(F.isnull(name), value)
            for name, value in derived.items()
        }
    )
    return imputed.select(
        *CITY_DATE_KEY,
        *(F.coalesce(name, f"fill_{name}").alias(name) for name in derived),
        sum(F.isnotnull(f"fill_{name}").cast("int") for name in derived).alias(
            "repaired"
        ),
    )


def interpolate_gaps(current: DataFrame, max_gap_days: int = 7) -> DataFrame:
    """Return each city's observed temperatures, linearly interpolating gaps of up to ``max_gap_days``."""
    window = Window.partitionBy("location_id").orderBy("date")
    spans = get_observed_temperatures(current).withColumns(
        {
            "span": F.datediff(F.lead("date").over(window), "date"),
            "next_temp_c": F.lead("temp_c").over(window),
        }
    )
    span = F.col("span")
    step = F.col("step")
    temp = F.col("temp_c")
    last_step = F.when(span <= max_gap_days + 1, span - 1).otherwise(0)
    interpolated = snap_to_zero(temp + (F.col("next_temp_c") - temp) * step / span)
    return spans.withColumn("step", F.explode(F.sequence(F.lit(0), last_step))).select(
        "location_id",
        F.date_add("date", step).alias("date"),
        F.when(step > 0, interpolated).otherwise(temp).alias("temp_c"),
        (step > 0).alias("filled"),
    )

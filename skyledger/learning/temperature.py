"""Prediction of observed temperatures from the forecast daily mean.

An observation's deviation from the daily mean depends mostly on the time of day and grows with the daily
temperature range. A linear model fits this diurnal cycle. The residual is a constant location bias, which
is estimated per city and shrunk toward the regional bias when the city has few examples.
"""

import math
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.analytics.inputs import drop_null_dates, observations, join_location
from skyledger.functions.clock import date_literal
from skyledger.operators.joins import join_lookup
from skyledger.runtime import materialize
from skyledger.schemas import CITY_DATE_KEY

# Errors and ranges beyond these limits come from bad rows and are clipped.
MAX_ERROR_C = 25.0
MAX_RANGE_C = 30.0
TYPICAL_RANGE_C = 10.0

# Shrinkage priors: an offset estimated from this many examples gets half weight.
CITY_PRIOR = 3
REGION_PRIOR = 100


def correct_forecast_bias(
    location: DataFrame, current: DataFrame, forecast: DataFrame, test_from: date
) -> DataFrame:
    """Train on the observations before ``test_from`` and predict each observation from that date on."""
    examples = materialize(_build_examples(current, forecast))
    is_train = F.col("date") < date_literal(test_from)
    raw_error = F.col("observed_temp_c") - F.col("forecast_temp_c")
    clipped_error = F.signum(raw_error) * F.least(F.abs(raw_error), F.lit(MAX_ERROR_C))

    diurnal_cycle = _fit_diurnal_cycle(examples.filter(is_train), clipped_error)
    offsets = _fit_city_offsets(
        examples, location, F.when(is_train, clipped_error), diurnal_cycle
    )
    predicted = F.col("forecast_temp_c") + F.coalesce(
        diurnal_cycle + F.col("offset"), "offset_without_hour"
    )
    return (
        examples.filter(~is_train)
        .join(offsets, "location_id")
        .select(
            *CITY_DATE_KEY,
            "observed_temp_c",
            "forecast_temp_c",
            predicted.alias("predicted_temp_c")
        )
    )


def _build_examples(current: DataFrame, forecast: DataFrame) -> DataFrame:
    observed_df = observations(current, ["temp_c", "last_updated"]).withColumnRenamed(
        "temp_c", "observed_temp_c"
    )
    day_range = F.coalesce(
        F.avg(F.abs(F.col("maxtemp_c") - F.col("mintemp_c"))), F.lit(TYPICAL_RANGE_C)
    )
    daily_forecast_df = (
        drop_null_dates(forecast)
        .groupBy(*CITY_DATE_KEY)
        .agg(
            F.avg("avgtemp_c").alias("forecast_temp_c"),
            F.least(day_range, F.lit(MAX_RANGE_C)).alias("range_c"),
        )
    )
    return observed_df.join(daily_forecast_df, list(CITY_DATE_KEY)).dropna(
        subset=["observed_temp_c", "forecast_temp_c"]
    )


def _fit_diurnal_cycle(train_df: DataFrame, error: Column) -> Column:
    """Fit the error on time of day and daily range, and return the prediction as a column expression.

    The result is null if the timestamp is null or there are no timestamped training rows.
    """
    angle = (F.hour("last_updated") + F.minute("last_updated") / 60) * (math.tau / 24)
    terms = [
        trig_fn(angle) * scale
        for trig_fn in (F.sin, F.cos)
        for scale in (F.lit(1), F.col("range_c"))
    ]
    timestamped_df = train_df.filter(F.col("last_updated").isNotNull())
    if timestamped_df.isEmpty():
        return F.lit(None).cast("double")
    features_df = timestamped_df.select(
        array_to_vector(F.array(*terms)).alias("features"), error.alias("label")
    )
    model = LinearRegression(solver="normal", regParam=0.01).fit(features_df)
    return model.intercept + sum(
        float(weight) * term
        for weight, term in zip(model.coefficients, terms, strict=True)
    )


def _fit_city_offsets(
    examples: DataFrame, location: DataFrame, train_error: Column, diurnal_cycle: Column
) -> DataFrame:
    """Estimate each city's ``offset`` from the diurnal cycle, and a fallback mean error for null timestamps."""
    residual = train_error - diurnal_cycle
    cities = examples.groupBy("location_id").agg(
        F.coalesce(F.sum(residual), F.lit(0.0)).alias("residual"),
        F.count(residual).alias("n"),
        F.coalesce(F.sum(train_error) / (F.count(train_error) + 1), F.lit(0.0)).alias(
            "offset_without_hour"
        ),
    )
    cities = join_location(cities, location, ["country", "region"]).withColumn(
        "area", F.struct("country", "region")
    )
    regions = cities.groupBy("area").agg(
        (F.sum("residual") / (F.sum("n") + REGION_PRIOR)).alias("regional")
    )
    offset = (F.col("residual") + CITY_PRIOR * F.col("regional")) / (
        F.col("n") + CITY_PRIOR
    )
    return join_lookup(cities, regions, ["area"]).select(
        "location_id", offset.alias("offset"), "offset_without_hour"
    )

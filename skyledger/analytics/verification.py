"""Forecast revisions and verification against observations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.analytics.inputs import (
    drop_null_dates,
    observations,
    get_observed_temperatures,
    join_location,
)
from skyledger.functions.numbers import round2
from skyledger.functions.weather import THRESHOLDS, Thresholds, is_true, rained
from skyledger.operators.joins import join_lookup
from skyledger.operators.latest import get_latest_records
from skyledger.schemas import BATCH_ORDER, CITY_DATE_KEY, LOAD_ORDER


def get_forecast_issues(staged_forecast: DataFrame, **agg_exprs: Column) -> DataFrame:
    """Return the forecast issued per city, date and load day, applying ``agg_exprs`` to that day's latest batch."""
    aggregates = (expr.alias(name) for name, expr in agg_exprs.items())
    batches = (
        drop_null_dates(staged_forecast)
        .groupBy(*CITY_DATE_KEY, *BATCH_ORDER)
        .agg(*aggregates)
    )
    return get_latest_records(
        batches, [*CITY_DATE_KEY, "load_day"], LOAD_ORDER, list(agg_exprs)
    )


def compute_accuracy_by_lead(
    staged_forecast: DataFrame,
    staged_current: DataFrame,
    location: DataFrame,
    max_lead_days: int = 2,
) -> DataFrame:
    """Compute the bias, MAE and RMSE of the forecast mean temperature by country and lead time."""
    lead_days = F.datediff("date", "load_day")
    issued = get_forecast_issues(
        staged_forecast.filter(lead_days.between(0, max_lead_days)),
        value=F.avg("avgtemp_c"),
    )
    pairs = issued.filter(F.col("value").isNotNull()).join(
        get_observed_temperatures(staged_current, BATCH_ORDER), list(CITY_DATE_KEY)
    )

    error = F.col("value") - F.col("temp_c")
    city_errors = pairs.groupBy("location_id", lead_days.alias("lead_days")).agg(
        F.count("*").alias("n"),
        F.sum(error).alias("signed"),
        F.sum(F.abs(error)).alias("absolute"),
        F.sum(error * error).alias("squared"),
    )
    pair_count = F.sum("n")
    return (
        join_location(city_errors, location, ["country"])
        .groupBy("country", "lead_days")
        .agg(
            pair_count.alias("pairs"),
            (F.sum("signed") / pair_count).alias("bias_c"),
            (F.sum("absolute") / pair_count).alias("mae_c"),
            F.sqrt(F.sum("squared") / pair_count).alias("rmse_c"),
        )
    )


def compute_forecast_revisions(
    staged_forecast: DataFrame, heat_c: float = THRESHOLDS.heat_c
) -> DataFrame:
    """Compare each forecast high with the previously issued one and classify the change in the heat alert."""
    window = Window.partitionBy(*CITY_DATE_KEY).orderBy("load_day")
    highs = get_latest_records(
        drop_null_dates(staged_forecast),
        [*CITY_DATE_KEY, "load_day"],
        LOAD_ORDER,
        ["maxtemp_c"],
    )
    with_previous = highs.select(
        *CITY_DATE_KEY,
        "load_day",
        F.lag("load_day").over(window).alias("previous_load_day"),
        "maxtemp_c",
        F.lag("maxtemp_c").over(window).alias("previous_maxtemp_c"),
    )
    high = F.col("maxtemp_c")
    previous_high = F.col("previous_maxtemp_c")
    is_hot = high > heat_c
    was_hot = previous_high > heat_c
    change = (
        F.when(is_hot == was_hot, "same")
        .when(is_hot & ~was_hot, "raised")
        .when(was_hot & ~is_hot, "withdrawn")
    )
    revisions = with_previous.filter(F.col("previous_load_day").isNotNull())
    return revisions.withColumns(
        {"change_c": round2(high - previous_high), "heat_change": change}
    )


def compute_alert_reliability(
    staged_forecast: DataFrame, thresholds: Thresholds = THRESHOLDS
) -> DataFrame:
    """Compare early warnings with the same-day forecast, by alert kind and lead time.

    An early warning is either ``confirmed`` or ``withdrawn`` by the same-day forecast. An alert raised only by
    the same-day forecast counts as ``unannounced`` at that lead time.
    """
    alert_flags = {"heat": thresholds.heat(), "storm": thresholds.storm()}
    alert_aggs = {kind: F.bool_or(is_true(flag)) for kind, flag in alert_flags.items()}
    lead_days = F.datediff("date", "load_day")
    window = Window.partitionBy(*CITY_DATE_KEY)
    alert_structs = (
        F.struct(
            F.lit(kind).alias("kind"),
            F.col(kind).alias("early"),
            F.max(F.when(lead_days == 0, F.col(kind))).over(window).alias("final"),
        )
        for kind in alert_flags
    )
    early_alert = F.col("early")
    final_alert = F.col("final")
    return (
        get_forecast_issues(staged_forecast.filter(lead_days >= 0), **alert_aggs)
        .select(lead_days.alias("lead_days"), F.array(*alert_structs).alias("calls"))
        .select("lead_days", F.inline("calls"))
        .filter("lead_days > 0 AND final IS NOT NULL")
        .groupBy("kind", "lead_days")
        .agg(
            F.count("*").alias("city_days"),
            F.count_if(early_alert & final_alert).alias("confirmed"),
            F.count_if(early_alert & ~final_alert).alias("withdrawn"),
            F.count_if(~early_alert & final_alert).alias("unannounced"),
        )
    )


def build_condition_confusion_matrix(
    forecast: DataFrame, current: DataFrame
) -> DataFrame:
    """Count each (forecast, observed) condition pair and compute its share of that forecast condition."""
    predicted = forecast.select(
        *CITY_DATE_KEY, F.col("condition_code").alias("forecast_code")
    )
    observed = observations(current, ["condition_code"]).withColumnRenamed(
        "condition_code", "observed_code"
    )
    pairs = join_lookup(predicted, observed, CITY_DATE_KEY).filter(
        "forecast_code IS NOT NULL AND observed_code IS NOT NULL"
    )
    counts = pairs.groupBy("forecast_code", "observed_code").agg(
        F.count("*").alias("pairs")
    )
    return counts.withColumn(
        "share",
        F.col("pairs") / F.sum("pairs").over(Window.partitionBy("forecast_code")),
    )


def get_rain_outcomes(current: DataFrame) -> DataFrame:
    """Return a ``rained`` flag for each city and date whose observation has a known condition code."""
    observed = observations(current, ["condition_code"])
    return observed.select(
        *CITY_DATE_KEY, rained(F.col("condition_code")).alias("rained")
    ).filter(F.isnotnull("rained"))


def filter_valid_rain_chances(forecast: DataFrame) -> DataFrame:
    """Keep forecast rows with a non-null date and a chance of rain between 0 and 100."""
    chance = F.col("daily_chance_of_rain")
    return (
        drop_null_dates(forecast)
        .filter(chance.between(0, 100))
        .select(*CITY_DATE_KEY, chance)
    )


def compute_rain_calibration(forecast: DataFrame, current: DataFrame) -> DataFrame:
    """Compute the observed rain frequency and Brier score for each 10-point bin of the forecast chance of rain."""
    percent = F.col("daily_chance_of_rain")
    probability = percent / 100
    outcome = F.col("rained").cast("int")
    return (
        join_lookup(
            filter_valid_rain_chances(forecast),
            get_rain_outcomes(current),
            CITY_DATE_KEY,
        )
        .groupBy(
            F.least(F.floor(percent / 10) * 10, F.lit(90))
            .cast("int")
            .alias("chance_bin")
        )
        .agg(
            F.count("*").alias("pairs"),
            F.avg(probability).alias("mean_chance"),
            F.avg(outcome).alias("rain_share"),
            F.avg((probability - outcome) ** 2).alias("brier_score"),
        )
    )

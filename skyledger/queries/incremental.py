"""Incremental builds of the warehouse tables across multiple runs."""

from dataclasses import replace
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.analytics.drift import detect_alert_drift
from skyledger.functions.clock import date_literal
from skyledger.functions.weather import THRESHOLDS
from skyledger.models.marts import filter_after_date
from skyledger.plans.load import load_batches
from skyledger.plans.replay import catch_up
from skyledger.plans.run import Run
from skyledger.plans.warehouse import (
    ALERTS,
    COMPARISON,
    HIGHEST,
    STATISTICS,
    Model,
    build_models,
    partition_by_load_day,
    update_highest_by_load_time,
)
from skyledger.queries import LAST_LOADED_DAY, LAST_STAGED_DAY
from skyledger.runtime import run_in_parallel
from skyledger.schemas import CITY_DATE_KEY
from skyledger.sources.dataset import Dataset
from skyledger.sources.lake import Lake

FIRST_WEEKLY_RUN = datetime(2023, 12, 25)


def _run_initial_and_incremental(
    spark: SparkSession, data_dir: str, model: Model, changed_model: Model | None = None
) -> DataFrame:
    """Build from history, load all staged data, run incrementally, and return the table with each row's ``run_no``."""
    data = Dataset(spark, data_dir)
    initial_run = Run(LAST_LOADED_DAY)
    lake = data.scratch_lake(*model.inputs)
    build_models(lake, initial_run, [model])

    incremental_run = Run(LAST_STAGED_DAY)
    run_in_parallel(
        spark,
        [
            partial(load_batches, lake.base(kind), data.staged(kind), incremental_run)
            for kind in model.inputs
        ],
    )
    build_models(lake, incremental_run, [changed_model or model])

    # Parquet data skipping works on the date but not the run timestamp, so a filter on run 2 skips run 1's files.
    run_no = F.when(
        F.col("run_day").eqNullSafe(date_literal(incremental_run.day)), 2
    ).otherwise(1)
    return (
        model.table(lake)
        .read()
        .withColumn("run_no", run_no)
        .drop("run_day", model.stamp_column)
    )


def weather_alerts_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the alerts table, load staged data, and append the alerts dated after its watermark."""
    return _run_initial_and_incremental(spark, data_dir, ALERTS)


def highest_temperature_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hottest-day table, load staged data, and upsert the new maxima, keeping old ones on other dates."""
    return _run_initial_and_incremental(spark, data_dir, HIGHEST)


def temperature_comparison_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the comparison table, load staged data, and return the rows appended by the incremental run."""
    return (
        _run_initial_and_incremental(spark, data_dir, COMPARISON)
        .filter("run_no = 2")
        .drop("run_no")
    )


def temperature_statistics_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the statistics table, load staged data, and append one new date range per location."""
    return _run_initial_and_incremental(spark, data_dir, STATISTICS)


def _alerts_model_with_measures(*measures: str) -> Model:
    def build(forecast: DataFrame, after: date | None = None) -> DataFrame:
        return (
            filter_after_date(forecast, after)
            .filter(THRESHOLDS.alert())
            .select(*CITY_DATE_KEY, *measures)
        )

    return replace(ALERTS, build=build)


def sync_model_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evolve the alerts table's schema between two runs: drop the wind column and add UV and condition."""
    old_model = _alerts_model_with_measures(
        "maxtemp_c", "totalprecip_mm", "maxwind_kph"
    )
    new_model = _alerts_model_with_measures(
        "maxtemp_c", "totalprecip_mm", "uv", "condition_text"
    )
    return _run_initial_and_incremental(spark, data_dir, old_model, new_model).drop(
        "run_no"
    )


def highest_temperature_by_load_time(
    spark: SparkSession,
    data_dir: str,
    first_run: datetime = FIRST_WEEKLY_RUN,
    weeks: int = 7,
) -> DataFrame:
    """Update the hottest-day table in weekly runs, each reading only the rows loaded since the previous run."""
    lake = Lake.scratch(spark)
    forecast_highs = partition_by_load_day(
        lake, Dataset(spark, data_dir).base("forecast")
    )
    for week in range(weeks):
        update_highest_by_load_time(
            lake, Run(started_at=first_run + timedelta(weeks=week)), forecast_highs
        )
    return HIGHEST.table(lake).read().drop("run_day")


def replay_alerts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all staged days at once, producing the same alerts as daily loads and runs would."""
    data = Dataset(spark, data_dir)
    lake = data.scratch_lake("forecast")
    build_models(lake, Run(), [ALERTS])
    catch_up(lake, {"forecast": data.staged("forecast")}, Run(), models=[ALERTS])
    return ALERTS.table(lake).read().drop(ALERTS.stamp_column)


def alerts_missed_by_high_water(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where the incremental alerts table drifts from a full refresh because it ignores revised forecasts."""
    data = Dataset(spark, data_dir)
    return detect_alert_drift(data.base("forecast"), data.staged("forecast"))

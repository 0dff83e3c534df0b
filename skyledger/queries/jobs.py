"""End-to-end pipeline runs, from JSON ingestion to the alert message."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.config.layouts import load_layouts
from skyledger.functions.clock import date_range
from skyledger.operators.joins import union_by_name
from skyledger.plans.daily import JobSettings, run_day, run_range
from skyledger.plans.monitored import run_monitored
from skyledger.plans.relayout import change_layout
from skyledger.plans.typed import publish_views
from skyledger.plans.warehouse import (
    ALERTS,
    CITIES,
    COMPARISON,
    HIGHEST,
    STATISTICS,
    Model,
)
from skyledger.queries import FIRST_DOCUMENT_DAY, LAST_DOCUMENT_DAY
from skyledger.schemas import AUDIT_COLUMNS
from skyledger.sources.dataset import Dataset
from skyledger.sources.documents import LandingZone, get_latest_deliveries
from skyledger.sources.lake import Lake

# Long enough after the last documents for the tables to go stale.
LAST_MONITORED_DAY = LAST_DOCUMENT_DAY + timedelta(days=3)


def daily_run(
    spark: SparkSession,
    data_dir: str,
    day: date = FIRST_DOCUMENT_DAY,
    stop_on_failure: bool = False,
) -> DataFrame:
    """Run the daily job for one date on top of the loaded history and return its alert report."""
    dataset = Dataset(spark, data_dir)
    lake = dataset.scratch_lake()
    landing_zone = LandingZone(lake)
    landing_zone.land(dataset.documents(), [day])
    settings = JobSettings(
        rules={"base": dataset.rules()}, stop_on_failure=stop_on_failure
    )
    return run_day(lake, landing_zone.read([day]), day, settings)


def _run_backfill(
    spark: SparkSession, data_dir: str, start: date, end: date, stop_on_failure: bool
) -> Lake:
    lake = Lake.scratch(spark)
    landing_zone = LandingZone(lake)
    days = landing_zone.land(
        Dataset(spark, data_dir).documents(), date_range(start, end)
    )
    run_range(
        lake,
        landing_zone.read(days),
        start,
        end,
        JobSettings(stop_on_failure=stop_on_failure),
    )
    return lake


def backfill_run(
    spark: SparkSession,
    data_dir: str,
    start: date = FIRST_DOCUMENT_DAY,
    end: date = LAST_DOCUMENT_DAY,
    stop_on_failure: bool = False,
) -> DataFrame:
    """Backfill a date range starting from empty tables and return the statistics from each daily run."""
    lake = _run_backfill(spark, data_dir, start, end, stop_on_failure)
    statistics_df = STATISTICS.table(lake).read().drop(STATISTICS.stamp_column)
    return statistics_df.select(
        "run_day", *(column for column in statistics_df.columns if column != "run_day")
    )


def backfill_warehouse_tables(
    spark: SparkSession,
    data_dir: str,
    start: date = FIRST_DOCUMENT_DAY,
    end: date = LAST_DOCUMENT_DAY,
    stop_on_failure: bool = False,
) -> DataFrame:
    """Backfill a date range and union the four warehouse tables other than statistics, with each row's run day."""
    lake = _run_backfill(spark, data_dir, start, end, stop_on_failure)

    def read_model_table(model: Model) -> DataFrame:
        return (
            model.table(lake)
            .read()
            .select(
                F.lit(model.name).alias("model"), "run_day", *model.read(lake).columns
            )
        )

    return union_by_name(map(read_model_table, (ALERTS, HIGHEST, COMPARISON, CITIES)))


def monitored_daily_runs(
    spark: SparkSession,
    data_dir: str,
    start: date = FIRST_DOCUMENT_DAY,
    end: date = LAST_MONITORED_DAY,
) -> DataFrame:
    """Run the job for each date on top of the loaded history, logging freshness, timestamps and test results."""
    dataset = Dataset(spark, data_dir)
    days = date_range(start, end)
    settings = JobSettings(rules={"base": dataset.rules()})
    return run_monitored(
        dataset.scratch_lake(),
        get_latest_deliveries(dataset.documents(), days),
        days,
        settings,
    )


def layout_change_run(
    spark: SparkSession, data_dir: str, columns_file: str | None = None
) -> DataFrame:
    """Migrate observations to a schema with wind speed and string condition codes, and return the new view."""
    dataset = Dataset(spark, data_dir)
    lake = Lake.scratch(spark)
    lake.base("current").replace(dataset.base("current"))
    publish_views(lake, ["current"])
    views = change_layout(
        lake,
        dataset.documents(),
        load_layouts(columns_file, "columns_with_wind.toml"),
        "new-layout",
    )
    return views["current"].drop(*AUDIT_COLUMNS)

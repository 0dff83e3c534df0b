"""Dashboards and alert reports."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.clock import date_literal
from skyledger.functions.weather import THRESHOLDS
from skyledger.models import alert_report, dashboards, marts
from skyledger.plans.report import read_report, write_message
from skyledger.plans.run import Run
from skyledger.plans.warehouse import ALERTS, build_models
from skyledger.queries import FIRST_LOADED_DAY, LAST_LOADED_DAY
from skyledger.sources.dataset import Dataset
from skyledger.sources.lake import Lake

LAST_REPORT_DAY = LAST_LOADED_DAY + timedelta(days=4)


def _build_statistics(
    spark: SparkSession, data_dir: str, needed: Column | str = "true"
) -> DataFrame:
    """Build daily statistics from the forecast rows matching ``needed``.

    A panel's filter on an aggregate cannot be pushed down to the scan, so the row predicate is passed explicitly.
    """
    return marts.daily_statistics(
        Dataset(spark, data_dir).base("forecast").filter(needed)
    )


def _build_lake_with_alerts(spark: SparkSession, data_dir: str) -> Lake:
    lake = Dataset(spark, data_dir).scratch_lake("forecast")
    build_models(lake, Run(), [ALERTS])
    return lake


def dashboard_temperature_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's mean temperature over time."""
    return dashboards.temperature_trend(_build_statistics(spark, data_dir))


def dashboard_warmest_recent(
    spark: SparkSession, data_dir: str, today: date = LAST_LOADED_DAY
) -> DataFrame:
    """List the five warmest locations of the last seven days."""
    is_recent = F.col("date") >= date_literal(
        today - timedelta(days=dashboards.RECENT_DAYS)
    )
    return dashboards.warmest_recent(
        _build_statistics(spark, data_dir, is_recent), today
    )


def dashboard_fluctuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's daily temperature range (maximum minus minimum)."""
    return dashboards.fluctuation(_build_statistics(spark, data_dir))


def dashboard_heat_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each location's days above the heat threshold."""
    return dashboards.heat_days(_build_statistics(spark, data_dir, THRESHOLDS.heat()))


def dashboard_week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the week-over-week change in each location's mean temperature."""
    return dashboards.week_over_week(_build_statistics(spark, data_dir))


def alerts_since(
    spark: SparkSession, data_dir: str, report_date: date = LAST_LOADED_DAY
) -> DataFrame:
    """Build the alerts table and return alerts dated on or after ``report_date``."""
    return read_report(_build_lake_with_alerts(spark, data_dir), report_date)


def alert_message(
    spark: SparkSession, data_dir: str, report_date: date = LAST_LOADED_DAY
) -> DataFrame:
    """Write the daily alert message as text and return its numbered lines, excluding the footer."""
    alerts_df = marts.weather_alerts(Dataset(spark, data_dir).base("forecast"))
    message = write_message(
        Lake.scratch(spark), report_date, Run(report_date), alerts_df
    )
    return message.lines.filter("NOT is_footer").drop("is_footer").orderBy("line_no")


def alert_summary_by_day(
    spark: SparkSession,
    data_dir: str,
    start: date = FIRST_LOADED_DAY,
    end: date = LAST_REPORT_DAY,
) -> DataFrame:
    """Return the message's alert counts and a heat alert flag for each report date in the range."""
    return alert_report.summarize_by_day(
        marts.weather_alerts(Dataset(spark, data_dir).base("forecast")), start, end
    )

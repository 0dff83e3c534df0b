"""Streaming jobs, each run until all available input files have been processed."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.sources.dataset import Dataset
from skyledger.sources.lake import Lake
from skyledger.streaming.catalog import STREAMS


def _run_stream(spark: SparkSession, data_dir: str, stream: str) -> DataFrame:
    return STREAMS[stream](Dataset(spark, data_dir)).catch_up(Lake.scratch(spark))


def stream_documents_to_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the observation table from incoming documents."""
    return _run_stream(spark, data_dir, "observations")


def stream_forecast_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming forecasts without letting a late-arriving older batch overwrite a newer one."""
    return _run_stream(spark, data_dir, "forecasts")


def stream_distinct_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings, regardless of how often or how late duplicates arrive."""
    return _run_stream(spark, data_dir, "readings")


def stream_alert_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track whether each raised alert is still active as newer forecasts arrive."""
    return _run_stream(spark, data_dir, "alert_status")


def stream_country_temperature_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate temperatures per country over six-hour tumbling windows."""
    return _run_stream(spark, data_dir, "country_windows")


def stream_observed_vs_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join streamed observations to the latest streamed forecast issued before the observation date."""
    return _run_stream(spark, data_dir, "observed_vs_forecast")


def stream_reporting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each city's deliveries, closing a session after more than two days of inactivity."""
    return _run_stream(spark, data_dir, "sessions")


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid, stale and delayed observations per hour as they arrive."""
    return _run_stream(spark, data_dir, "quality")

"""Registry of streaming jobs by name. Each job reads from a folder of source tables."""

from collections.abc import Callable

from skyledger.sources.dataset import Dataset
from skyledger.streaming import ingest, monitors
from skyledger.streaming.live import StreamJob

STREAMS: dict[str, Callable[[Dataset], StreamJob]] = {
    "observations": lambda data: ingest.build_observations_job(data.document_stream()),
    "forecasts": lambda data: ingest.build_forecast_upsert_job(
        data.staged_stream("forecast")
    ),
    "readings": lambda data: ingest.build_reading_dedup_job(
        data.staged_stream("current")
    ),
    "alert_status": lambda data: monitors.alert_status(data.staged_stream("forecast")),
    "country_windows": lambda data: monitors.country_windows(
        data.staged_stream("current"), data.base("location")
    ),
    "observed_vs_forecast": lambda data: monitors.observed_vs_forecast(
        data.staged_stream("current"), data.staged_stream("forecast")
    ),
    "sessions": lambda data: monitors.reporting_sessions(data.staged_stream("current")),
    "quality": lambda data: monitors.build_quality_monitor_job(
        data.staged_stream("current")
    ),
}

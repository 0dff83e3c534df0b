"""Detection of drift in the incremental alerts table caused by its high-water mark."""

from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.analytics.inputs import drop_null_dates
from skyledger.functions.clock import date_array, date_literal
from skyledger.functions.weather import THRESHOLDS, Thresholds, is_true
from skyledger.models.marts import INITIAL_WATERMARK
from skyledger.operators.latest import get_latest_records
from skyledger.runtime import materialize
from skyledger.schemas import CITY_DATE_KEY, LOAD_ORDER


def detect_alert_drift(
    forecast: DataFrame, staged_forecast: DataFrame, thresholds: Thresholds = THRESHOLDS
) -> DataFrame:
    """Find differences between daily incremental runs over the staged days and a full refresh after the last day.

    A (city, date) pair is ``missed`` if its final forecast triggers an alert that was never stored, and
    ``outdated`` if an alert was stored but the revised forecast no longer triggers it.
    """
    initial_alerts = drop_null_dates(forecast).filter(thresholds.alert())
    flagged = drop_null_dates(staged_forecast).withColumn(
        "alerts", is_true(thresholds.alert())
    )
    snapshots = materialize(
        get_latest_records(
            flagged, [*CITY_DATE_KEY, "load_day"], LOAD_ORDER, ["alerts"]
        )
    )

    # Each run's watermark is the latest alert date from the initial load or any earlier load day.
    max_alert_dates = dict(
        sorted(
            snapshots.filter("alerts").groupBy("load_day").agg(F.max("date")).collect()
        )
    )
    first_watermark = initial_alerts.agg(F.max("date")).first()[0] or INITIAL_WATERMARK
    watermarks = list(
        accumulate(max_alert_dates.values(), max, initial=first_watermark)
    )[:-1]
    watermark = F.map_from_arrays(date_array(max_alert_dates), date_array(watermarks))[
        F.col("load_day")
    ]

    alert_history = snapshots.withColumn(
        "stored", F.col("alerts") & (F.col("date") > watermark)
    ).union(
        initial_alerts.select(
            *CITY_DATE_KEY, date_literal(date.min), F.lit(True), F.lit(True)
        )
    )
    was_stored = F.bool_or("stored")
    is_alert = F.max_by("alerts", "load_day")
    drift_type = F.when(is_alert & ~was_stored, "missed").when(
        was_stored & ~is_alert, "outdated"
    )
    return (
        alert_history.groupBy(*CITY_DATE_KEY)
        .agg(drift_type.alias("finding"))
        .filter(F.isnotnull("finding"))
    )

"""City-level history and outlook tables, and an interpolated temperature grid."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.analytics.inputs import places, get_observed_temperatures
from skyledger.functions.clock import date_literal
from skyledger.functions.numbers import snap_to_zero
from skyledger.functions.weather import THRESHOLDS, Thresholds, is_true
from skyledger.operators.latest import get_latest_records
from skyledger.schemas import LOAD_ORDER

VERSIONED_COLUMNS = (
    "name",
    "region",
    "country",
    "latitude",
    "longitude",
    "timezone_id",
)
OUTLOOK_COLUMNS = ("high_today_c", "high_tomorrow_c", "high_day_after_c")


def build_location_history(staged_location: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history from each city's daily snapshots. ``valid_to`` is exclusive."""
    snapshots = get_latest_records(
        staged_location, ["location_id", "load_day"], LOAD_ORDER, VERSIONED_COLUMNS
    )
    window = Window.partitionBy("location_id").orderBy("load_day")
    attributes = F.struct(*VERSIONED_COLUMNS)
    changes = snapshots.withColumn(
        "same", attributes.eqNullSafe(F.lag(attributes).over(window))
    ).filter(~F.col("same"))
    return changes.select(
        "location_id",
        F.row_number().over(window).alias("version_no"),
        *VERSIONED_COLUMNS,
        F.col("load_day").alias("valid_from"),
        F.lead("load_day").over(window).alias("valid_to"),
    )


def build_city_outlook(
    location: DataFrame,
    current: DataFrame,
    forecast: DataFrame,
    today: date,
    thresholds: Thresholds = THRESHOLDS,
) -> DataFrame:
    """Return one row per known city with its latest temperature, three days of highs, and an alert flag for them."""
    date_col = F.col("date")
    valid_readings = current.filter(
        (date_col <= date_literal(today)) & F.col("temp_c").isNotNull()
    )
    latest_readings = get_latest_records(
        valid_readings, ["location_id"], ["date", *LOAD_ORDER], ["date", "temp_c"]
    )

    outlook_dates = {
        name: F.date_add(date_literal(today), offset)
        for offset, name in enumerate(OUTLOOK_COLUMNS)
    }
    highs = (
        F.max(F.when(date_col == day, F.col("maxtemp_c"))).alias(name)
        for name, day in outlook_dates.items()
    )
    outlook = (
        forecast.filter(date_col.isin(*outlook_dates.values()))
        .groupBy("location_id")
        .agg(*highs, F.bool_or(thresholds.alert()).alias("any_alert"))
    )
    return (
        places(location, ["name", "country"])
        .join(
            latest_readings.withColumnRenamed("date", "observed_date"),
            "location_id",
            "left",
        )
        .join(outlook, "location_id", "left")
        .withColumn("any_alert", is_true(F.col("any_alert")))
    )


def build_temperature_grid(
    current: DataFrame, location: DataFrame, max_rings: int = 3
) -> DataFrame:
    """Build a daily one-degree grid of mean observed temperatures, iteratively filling adjacent empty cells.

    Each iteration fills one ring of cells. ``round_no`` is the iteration that filled a cell, or 0 if it was observed.
    """
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    has_valid_coords = latitude.between(-90, 90) & longitude.between(-180, 180)
    coordinates = places(location, ["latitude", "longitude"]).filter(has_valid_coords)
    city_cells = coordinates.select(
        "location_id",
        F.least(F.floor(latitude), F.lit(89)).cast("int").alias("cell_lat"),
        _wrap_longitude(F.floor(longitude).cast("int")).alias("cell_lon"),
    )
    cells = (
        get_observed_temperatures(current)
        .join(city_cells, "location_id")
        .groupBy("date", "cell_lat", "cell_lon")
        .agg(F.avg("temp_c").alias("temp_c"), F.lit(0).alias("round_no"))
    )
    for ring in range(1, max_rings + 1):
        cells = _fill_next_ring(cells, ring)
    return cells.withColumn("temp_c", snap_to_zero(F.col("temp_c")))


def _wrap_longitude(cell_lon: Column) -> Column:
    return F.pmod(cell_lon + 180, F.lit(360)) - 180


def _fill_next_ring(cells: DataFrame, ring: int) -> DataFrame:
    """Fill empty cells with the mean of their neighbours in the previous ring, keeping existing values.

    Earlier rings have no empty neighbours left. Uses a single aggregation to avoid joining back to the grid.
    """
    offsets = [
        F.struct(F.lit(north).alias("north"), F.lit(east).alias("east"))
        for north in (0, -1, 1)
        for east in (0, -1, 1)
    ]
    is_frontier = F.col("round_no") == ring - 1
    candidates = cells.select(
        "*",
        F.inline(F.when(is_frontier, F.array(*offsets)).otherwise(F.array(offsets[0]))),
    )
    is_same_cell = (F.col("north") == 0) & (F.col("east") == 0)
    temp = F.col("temp_c")
    return (
        candidates.withColumns(
            {
                "cell_lat": F.col("cell_lat") + F.col("north"),
                "cell_lon": _wrap_longitude(F.col("cell_lon") + F.col("east")),
            }
        )
        .filter(F.col("cell_lat").between(-90, 89))
        .groupBy("date", "cell_lat", "cell_lon")
        .agg(
            F.coalesce(F.max(F.when(is_same_cell, temp)), F.avg(temp)).alias("temp_c"),
            F.min(F.when(is_same_cell, F.col("round_no")).otherwise(ring)).alias(
                "round_no"
            ),
        )
    )

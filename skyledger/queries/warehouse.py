"""Initial builds of the typed views and the warehouse tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.config.rules import load_rules
from skyledger.operators.joins import union_by_name
from skyledger.plans import warehouse
from skyledger.plans.quality import check_layer
from skyledger.plans.run import Run
from skyledger.plans.typed import publish_views
from skyledger.sources.dataset import Dataset


def _read_typed_view(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return publish_views(Dataset(spark, data_dir).scratch_lake(kind), [kind])[
        kind
    ].drop("load_dt")


def _build_model(
    spark: SparkSession, data_dir: str, model: warehouse.Model
) -> DataFrame:
    lake = Dataset(spark, data_dir).scratch_lake(*model.inputs)
    warehouse.build_models(lake, Run(), [model])
    return model.read(lake)


def typed_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and read the typed observations view."""
    return _read_typed_view(spark, data_dir, "current")


def typed_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and read the typed forecasts view, with drifted columns cast to their declared types."""
    return _read_typed_view(spark, data_dir, "forecast")


def typed_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and read the typed locations view."""
    return _read_typed_view(spark, data_dir, "location")


def typed_layer_build(
    spark: SparkSession, data_dir: str, stop_on_failure: bool = False
) -> DataFrame:
    """Publish the three typed views and return the results of their data quality checks."""
    lake = Dataset(spark, data_dir).scratch_lake()
    report = check_layer(
        lake, "typed", publish_views(lake), load_rules("typed"), Run(), stop_on_failure
    )
    return report.results.drop("rule_id", "column_name").withColumnRenamed(
        "table_name", "view_name"
    )


def weather_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of forecast days with extreme heat or storms."""
    return _build_model(spark, data_dir, warehouse.ALERTS)


def highest_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of each location's hottest forecast day."""
    return _build_model(spark, data_dir, warehouse.HIGHEST)


def temperature_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table comparing each observed day with each forecast day per location."""
    return _build_model(spark, data_dir, warehouse.COMPARISON)


def temperature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of each location's temperature extremes, means and date range."""
    return _build_model(spark, data_dir, warehouse.STATISTICS)


def city_temperature_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of mean observed and forecast temperatures per city name."""
    return _build_model(spark, data_dir, warehouse.CITIES)


def warehouse_build(
    spark: SparkSession, data_dir: str, stop_on_failure: bool = False
) -> DataFrame:
    """Build and validate the typed views and all five warehouse tables, and return counts per table."""
    lake = Dataset(spark, data_dir).scratch_lake()
    warehouse.build_layers(lake, Run(), stop_on_failure=stop_on_failure)
    return union_by_name(
        model.read(lake).agg(
            F.lit(model.name).alias("model"),
            F.count("*").alias("row_count"),
            F.count_distinct(
                "name" if model is warehouse.CITIES else "location_id"
            ).alias("subjects"),
        )
        for model in warehouse.MODELS
    )

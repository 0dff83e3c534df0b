"""Data quality checks and audits for the staging and base tables."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.analytics import audits, freshness, repair
from skyledger.config.rules import load_freshness
from skyledger.operators.joins import union_by_name
from skyledger.plans.quality import check_layer, split_failing_rows
from skyledger.plans.run import Run
from skyledger.queries import FIRST_LOADED_DAY, FIRST_STAGED_DAY, LAST_LOADED_DAY
from skyledger.schemas import RECORD_KINDS
from skyledger.sources.dataset import Dataset
from skyledger.sources.lake import Lake

END_OF_HISTORY = datetime.combine(FIRST_STAGED_DAY, time.min)


def base_quality_suite(
    spark: SparkSession, data_dir: str, stop_on_failure: bool = False
) -> DataFrame:
    """Validate the base tables against ``quality_rules``, then store and return one result per rule."""
    dataset = Dataset(spark, data_dir)
    return check_layer(
        Lake.scratch(spark),
        "base",
        dataset.base_tables(),
        dataset.rules(),
        Run(),
        stop_on_failure,
    ).results


def quality_failing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the base tables into valid and failing rows, and return the failing rows with the rules they violate."""
    dataset = Dataset(spark, data_dir)
    quarantined = split_failing_rows(
        Lake.scratch(spark), dataset.base_tables(), dataset.rules()
    )
    failing_df = union_by_name(
        df.withColumn("table_name", F.lit(name)) for name, df in quarantined.items()
    )
    return failing_df.select(
        "table_name", "location_id", "batch_id", "date", "rule_ids"
    )


def source_freshness(
    spark: SparkSession, data_dir: str, first_check: datetime = END_OF_HISTORY
) -> DataFrame:
    """Check the freshness of each base table on three consecutive days."""
    check_times = [first_check + timedelta(days=offset) for offset in range(3)]
    return freshness.check_table_freshness(
        Dataset(spark, data_dir).base_tables(), check_times, load_freshness()
    )


def location_freshness(
    spark: SparkSession, data_dir: str, checked_at: datetime = END_OF_HISTORY
) -> DataFrame:
    """Check the freshness of each city's observations and forecasts."""
    return freshness.check_city_freshness(
        *map(Dataset(spark, data_dir).base, RECORD_KINDS), checked_at
    )


def missing_day_ranges(
    spark: SparkSession,
    data_dir: str,
    start: date = FIRST_LOADED_DAY,
    end: date = LAST_LOADED_DAY,
) -> DataFrame:
    """Find each city's date ranges with no observations, for planning backfills."""
    dataset = Dataset(spark, data_dir)
    return freshness.missing_day_ranges(
        dataset.base("location"), dataset.base("current"), start, end
    )


def orphan_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List cities that have weather data but no location record, and whether one is staged."""
    dataset = Dataset(spark, data_dir)
    return audits.find_orphan_locations(
        *map(dataset.base, RECORD_KINDS), dataset.staged("location")
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the base tables, distinguishing exact duplicates from conflicting records."""
    return audits.find_duplicate_keys(Dataset(spark, data_dir).base_tables())


def staging_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (city, load day) pairs present in some staging tables but missing from others."""
    dataset = Dataset(spark, data_dir)
    return audits.reconcile_staging(
        {kind: dataset.staged(kind) for kind in RECORD_KINDS}
    )


def forecast_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every floating-point measure of the staged forecasts per load day."""
    return audits.profile_measures(Dataset(spark, data_dir).staged("forecast"))


def repair_unit_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null forecast values by unit conversion, and derive missing means and flags."""
    return repair.repair_units(Dataset(spark, data_dir).base("forecast"))


def unit_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """List forecast measures with mismatched metric and imperial values, which range checks do not detect."""
    return audits.find_unit_mismatches(Dataset(spark, data_dir).base("forecast"))


def lookalike_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List location IDs that are likely spelling variants of the same city."""
    return audits.find_similar_location_ids(Dataset(spark, data_dir).base("location"))

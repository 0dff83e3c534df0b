"""Extraction and audit queries for the JSON documents."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.analytics import documents
from skyledger.config.layouts import default_layouts
from skyledger.plans import extract
from skyledger.plans.run import Run
from skyledger.queries import FIRST_DOCUMENT_DAY, LAST_DOCUMENT_DAY
from skyledger.sources.dataset import Dataset
from skyledger.sources.documents import LandingZone
from skyledger.sources.lake import Lake


def _stage_and_read(
    spark: SparkSession,
    data_dir: str,
    kind: str,
    days: Sequence[date] | None,
    *position: str
) -> DataFrame:
    lake = Lake.scratch(spark)
    extract.stage_documents(
        lake, Dataset(spark, data_dir).documents(), Run(), days, [kind]
    )
    value_columns = (spec.column_name for spec in default_layouts()[kind].columns)
    return (
        lake.staging(kind)
        .read()
        .select("doc_id", "load_day", *position, "location_id", *value_columns)
    )


def extract_current(
    spark: SparkSession, data_dir: str, days: Sequence[date] | None = None
) -> DataFrame:
    """Stage one typed, validated observation per document and city."""
    return _stage_and_read(spark, data_dir, "current", days)


def extract_location(
    spark: SparkSession, data_dir: str, days: Sequence[date] | None = None
) -> DataFrame:
    """Stage one typed, validated location record per document and city."""
    return _stage_and_read(spark, data_dir, "location", days)


def extract_forecast(
    spark: SparkSession, data_dir: str, days: Sequence[date] | None = None
) -> DataFrame:
    """Stage one typed, validated row per document, city and forecast day."""
    return _stage_and_read(spark, data_dir, "forecast", days, "day_index")


def stage_documents_strict(
    spark: SparkSession, data_dir: str, days: Sequence[date] | None = None
) -> DataFrame:
    """Land each file's latest delivery, stage it all-or-nothing per table, and return the staging report."""
    lake = Lake.scratch(spark)
    landing = LandingZone(lake)
    days = landing.land(Dataset(spark, data_dir).documents(), days)
    extract.stage_documents(lake, landing.read(days), Run(), days, strict=True)
    return extract.staging_report_table(lake).read().drop("exec_date")


def extract_by_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the tables defined in ``column_specs`` and count the cast and validation outcomes per column."""
    data = Dataset(spark, data_dir)
    return extract.extract_tables(
        Lake.scratch(spark), data.documents(), data.layouts(), Run()
    )


def document_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the documents and city entries that can't be extracted, and list them with the reason."""
    lake = Lake.scratch(spark)
    extract.stage_documents(
        lake, Dataset(spark, data_dir).documents(), Run(), tables=[]
    )
    return (
        extract.quarantine_table(lake)
        .read()
        .select("doc_id", "feed_id", "exec_date", "entry_key", "reason")
    )


def timestamp_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the city entries whose local time and observation time differ by 15 minutes or more."""
    return documents.check_clock_consistency(Dataset(spark, data_dir).documents())


def staging_day_from_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entries by execution date and observation date, flagging mismatches."""
    return documents.count_entries_by_observation_day(
        Dataset(spark, data_dir).documents()
    )


def document_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every JSON path and value type in the documents to detect new fields and type changes."""
    return documents.profile_json_paths(Dataset(spark, data_dir).documents())


def feed_delivery_report(
    spark: SparkSession,
    data_dir: str,
    start: date = FIRST_DOCUMENT_DAY,
    end: date = LAST_DOCUMENT_DAY,
) -> DataFrame:
    """Count missing, late, unusable and repeated deliveries per feed, to identify providers that need follow-up."""
    return documents.build_feed_report(Dataset(spark, data_dir).documents(), start, end)


def redelivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cities added, dropped or changed in a redelivered file compared with its previous delivery."""
    return documents.diff_redeliveries(Dataset(spark, data_dir).documents())

"""Audits of keys and values in the staging and base tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.analytics.inputs import drop_null_dates
from skyledger.functions.numbers import round2
from skyledger.functions.units import UNIT_PAIRS, UnitPair
from skyledger.operators.joins import join_lookup, union_by_name
from skyledger.operators.latest import get_latest_records
from skyledger.runtime import repartition_if_small
from skyledger.schemas import (
    AUDIT_COLUMNS,
    BATCH_ORDER,
    CITY_DATE_KEY,
    get_business_key,
)


def preview_forecast_overwrites(
    forecast: DataFrame, staged_forecast: DataFrame
) -> DataFrame:
    """Return the existing forecast rows that a load would delete, each with the batch that would replace it."""
    batches = (
        drop_null_dates(staged_forecast)
        .groupBy(*CITY_DATE_KEY, *BATCH_ORDER)
        .agg(F.count("*").alias("new_rows"), F.max("maxtemp_c").alias("new_maxtemp_c"))
        .withColumn("new_batch_id", F.col("batch_id"))
    )
    latest = get_latest_records(
        batches,
        CITY_DATE_KEY,
        BATCH_ORDER,
        ["new_batch_id", "new_rows", "new_maxtemp_c"],
    )
    existing = forecast.selectExpr(
        *CITY_DATE_KEY, "batch_id AS old_batch_id", "maxtemp_c AS old_maxtemp_c"
    )
    return join_lookup(existing, latest, CITY_DATE_KEY)


def find_orphan_locations(
    location: DataFrame,
    current: DataFrame,
    forecast: DataFrame,
    staged_location: DataFrame,
) -> DataFrame:
    """Find cities with forecasts or observations but no location record, with the first day one was staged."""
    references = union_by_name(
        [
            forecast.select(*CITY_DATE_KEY, F.lit(1).alias("forecast")),
            current.select(*CITY_DATE_KEY, F.lit(1).alias("current")),
            location.select("location_id", F.lit(1).alias("record")),
            staged_location.select("location_id", "load_day"),
        ]
    )
    city_stats = references.groupBy("location_id").agg(
        F.count("forecast").alias("forecast_rows"),
        F.count("current").alias("current_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.min("load_day").alias("first_staged_day"),
        F.count("record").alias("records"),
    )
    return city_stats.filter("records = 0 AND forecast_rows + current_rows > 0").drop(
        "records"
    )


def find_duplicate_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find duplicate business keys in each table, and flag those whose rows differ in non-audit columns."""
    duplicate_dfs = []
    for name, df in tables.items():
        keys = get_business_key(df.columns)
        records = df.dropna(subset=list(keys)).drop(*AUDIT_COLUMNS)
        versions = records.groupBy(*records.columns).agg(F.count("*").alias("copies"))
        key_counts = versions.groupBy(*keys).agg(
            F.sum("copies").alias("row_count"), F.count("*").alias("versions")
        )
        duplicate_dfs.append(
            key_counts.filter("row_count > 1").select(
                F.lit(name).alias("table_name"),
                "location_id",
                "date" if "date" in keys else F.lit(None).cast("date").alias("date"),
                "row_count",
                "versions",
                (F.col("versions") > 1).alias("conflicting"),
            )
        )
    return union_by_name(duplicate_dfs)


def find_similar_location_ids(location: DataFrame) -> DataFrame:
    """Find ids that differ from another only in case, accents, Unicode normalization or surrounding spaces.

    Jobs treat these ids as distinct, so one city may be split across them. Each row includes its group's lowest id.
    """
    collated_id = F.collate(F.trim("location_id"), "UNICODE_CI_AI")
    ids = location.select("location_id").distinct().withColumn("plain", collated_id)
    groups = ids.groupBy("plain").agg(
        F.min("location_id").alias("first_id"), F.count("*").alias("spellings")
    )
    return ids.join(groups.filter("spellings > 1"), "plain").drop("plain")


def find_unit_mismatches(forecast: DataFrame) -> DataFrame:
    """Find measures whose values in the two units disagree by more than the two-decimal rounding error."""

    def check_pair(pair: UnitPair) -> Column:
        actual = F.col(pair.second)
        expected = pair.second_from_first()
        tolerance = 0.005 * (1 + pair.times / pair.per) + 1e-9
        details = (
            F.lit(pair.second).alias("column_name"),
            actual.alias("stated"),
            round2(expected).alias("expected"),
        )
        return F.when(F.abs(actual - expected) > tolerance, F.struct(*details))

    return forecast.select(
        *CITY_DATE_KEY,
        "batch_id",
        F.inline(F.array_compact(F.array(*map(check_pair, UNIT_PAIRS)))),
    )


def reconcile_staging(staged: Mapping[str, DataFrame]) -> DataFrame:
    """Find (load day, city) pairs present in only some of the staging tables, with batch counts per table."""
    keys = ["load_day", "location_id"]
    batches = union_by_name(
        df.select(*keys, "batch_id", F.lit(kind).alias("kind"))
        for kind, df in staged.items()
    )
    counts = {f"{kind}_batches": F.count_if(F.col("kind") == kind) for kind in staged}
    city_counts = (
        batches.distinct()
        .groupBy(*keys)
        .agg(*(count.alias(name) for name, count in counts.items()))
    )
    return city_counts.filter(F.array_contains(F.array(*counts), 0))


def profile_measures(staged: DataFrame) -> DataFrame:
    """Compute null counts, distinct counts and summary statistics per double column and load day in a single scan."""
    measures = [name for name, dtype in staged.dtypes if dtype == "double"]
    unpivoted = repartition_if_small(staged.select("load_day", *measures)).unpivot(
        "load_day", measures, "column_name", "value"
    )
    return unpivoted.groupBy("load_day", "column_name").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.isnull("value")).alias("null_count"),
        F.count_distinct(F.col("value") + 0.0).alias("distinct_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"),
        F.stddev_samp("value").alias("stddev_value"),
    )

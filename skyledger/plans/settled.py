"""Precompute statistics on historical partitions for reuse in the checks of multiple runs.

A load changes only the day partitions its rows belong to, so once a date range is staged, the affected (*open*)
base table partitions are known. All other partitions stay unchanged and contribute the same results to every run.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.analytics.freshness import DAILY_LIMITS
from skyledger.functions.clock import is_in_dates
from skyledger.operators.quality import QualityStats, compute_quality_stats
from skyledger.plans.daily import JobSettings
from skyledger.plans.load import read_staged
from skyledger.plans.quality import base_tables
from skyledger.schemas import RECORD_KINDS, get_business_key
from skyledger.sources.lake import Lake
from skyledger.sources.table import Days, collect_distinct_days


@dataclass(frozen=True)
class HistorySummary:
    """Freshness and data quality statistics for the base rows outside each record kind's ``open_days``."""

    open_days: Mapping[str, Days]
    schemas: Mapping[str, StructType]
    last_loads: Mapping[str, DataFrame]
    tally: QualityStats

    def fits(self, lake: Lake) -> bool:
        """Return whether the base schemas still match. Schema evolution can change test results for historical rows."""
        return all(
            lake.base(kind).head().schema == schema
            for kind, schema in self.schemas.items()
        )

    def load_times(self, lake: Lake, settings: JobSettings) -> dict[str, DataFrame]:
        """Return each base table's load timestamps from open partitions, plus the latest from unchanged ones."""
        tables = base_tables(lake, self.open_days)
        for table_name, last_load_df in self.last_loads.items():
            tables[table_name] = (
                tables[table_name]
                .select(_loaded_at_column(table_name, settings))
                .union(last_load_df)
            )
        return tables


def summarize_history(
    lake: Lake, days: Sequence[date], settings: JobSettings
) -> HistorySummary:
    """Summarize the base partitions unaffected by loading the staged ``days``. For a single run, all stay open."""
    open_days = {}
    for kind in RECORD_KINDS if len(days) > 1 else ():
        table = lake.base(kind)
        staged_df = read_staged(lake, kind, days, settings.layouts)
        if table.exists() and table.day_column in get_business_key(staged_df.columns):
            open_days[kind] = collect_distinct_days(staged_df, table.day_column)

    unchanged_dfs, schemas, last_loads = {}, {}, {}
    for kind, affected_days in open_days.items():
        table = lake.base(kind)
        table_name = f"base_{kind}"
        unchanged_dfs[table_name], schemas[kind] = (
            table.read().filter(~is_in_dates(table.day_column, affected_days)),
            table.head().schema,
        )
        last_load_df = unchanged_dfs[table_name].agg(
            F.max(_loaded_at_column(table_name, settings)).alias("last_load")
        )
        last_loads[table_name] = lake.spark.createDataFrame(
            last_load_df.toArrow(), last_load_df.schema
        )
    return HistorySummary(
        open_days,
        schemas,
        last_loads,
        compute_quality_stats(unchanged_dfs, settings.base_rules),
    )


def _loaded_at_column(table_name: str, settings: JobSettings) -> str:
    return settings.freshness.get(table_name, DAILY_LIMITS).loaded_at

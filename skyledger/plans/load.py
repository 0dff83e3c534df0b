"""Load staged batches into the base tables using delete+insert by key.

Each batch deletes the existing rows that match its keys and inserts all of its own rows. Multiple batches are
merged in a single pass, with the same result as applying them sequentially in ``BATCH_ORDER``. Every load writes
a manifest of its batches under ``receipts``, committed atomically with the data, so no batch is ever applied
partially or twice.
"""

import uuid
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.config.layouts import Layouts, default_layouts
from skyledger.functions.clock import is_in_dates
from skyledger.operators.evolve import conform_to_schema, nested_to_json, widen_schema
from skyledger.operators.joins import union_by_name
from skyledger.operators.latest import standing_rows, standing_rows_by_day
from skyledger.plans.run import Run
from skyledger.runtime import run_in_parallel, create_empty_df
from skyledger.schemas import (
    AUDIT_COLUMNS,
    BATCH_KEY,
    BATCH_ORDER,
    RECORD_KINDS,
    get_business_key,
    record_schema,
    staged_schema,
)
from skyledger.sources.lake import Lake
from skyledger.sources.table import FEW_DAYS, Table, collect_distinct_days


def pending_batches(
    table: Table, staged: DataFrame, days: Sequence[date] | None = None
) -> DataFrame:
    """Return the staged rows whose batch is not loaded yet. Pass all their load ``days`` to avoid a scan."""
    if not table.head().notes.get("receipts"):
        return staged
    loaded_batches_df = _read_loaded_batches(
        table,
        staged,
        collect_distinct_days(staged, "load_day") if days is None else days,
    )
    return staged.join(loaded_batches_df, list(BATCH_KEY), "left_anti").select(
        *staged.columns
    )


def pending_days(
    table: Table, pending_df: DataFrame, days: Sequence[date] | None = None
) -> list[date]:
    """Return the load days in ``pending_df``, skipping the scan if staged ``days`` are given and none has a manifest."""
    manifests_by_day = table.head().notes.get("receipts", {})
    if days is None or any(str(day) in manifests_by_day for day in days):
        return collect_distinct_days(pending_df, "load_day")
    return list(days)


def _read_loaded_batches(
    table: Table, staged: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Return the batch keys loaded for ``days``, reading only the manifest that the commit metadata lists for each."""
    manifests_by_day = table.head().notes.get("receipts", {})
    schema = staged.select(*BATCH_KEY).schema
    manifest_paths = {
        str(table.path / manifests_by_day[str(day)])
        for day in days
        if str(day) in manifests_by_day
    }
    if not manifest_paths:
        return create_empty_df(table.spark, schema)
    return (
        table.spark.read.schema(schema)
        .parquet(*manifest_paths)
        .filter(is_in_dates("load_day", days))
    )


def load_batches(
    table: Table,
    staged: DataFrame,
    run: Run,
    keys: Sequence[str] | None = None,
    days: Sequence[date] | None = None,
) -> None:
    """Merge the pending batches of ``staged`` into ``table``, creating it if it does not exist.

    Schema evolution adds columns and widens types, including to string, but never drops a column. Nested values
    are stored as JSON strings. Inserted rows get the run timestamp as their ``load_dt``. If given, ``days`` must
    be exactly the load days present in ``staged``.
    """
    keys = keys or get_business_key(staged.columns)
    head = table.head()
    pending_df = nested_to_json(pending_batches(table, staged, days))
    target_schema = widen_schema(
        head.schema, pending_df.drop("load_day").schema, AUDIT_COLUMNS, as_text=True
    ).toNullable()
    days_to_load = pending_days(table, pending_df, days)
    if target_schema == head.schema and not days_to_load:
        table.publish()
        return

    manifest_path = f"receipts/{uuid.uuid4().hex}"
    manifest_df = pending_df.select(*BATCH_KEY).union(
        _read_loaded_batches(table, staged, days_to_load)
    )
    manifest_df.distinct().write.parquet(str(table.path / manifest_path))

    # A backlog spans too many days to write without repartitioning. Reuse the merge's shuffle to cluster rows by day.
    is_keyed_by_day = table.day_column in keys
    is_backlog = is_keyed_by_day and len(days_to_load) > FEW_DAYS
    get_latest_rows = (
        partial(standing_rows_by_day, day_column=table.day_column)
        if is_backlog
        else standing_rows
    )

    def apply_batches(existing_df: DataFrame, batches_df: DataFrame) -> DataFrame:
        batches_df = conform_to_schema(
            batches_df, StructType([*target_schema, batches_df.schema["load_day"]])
        )
        merged_df = get_latest_rows(
            batches_df, keys, BATCH_ORDER, conform_to_schema(existing_df, target_schema)
        )
        load_dt = F.when(F.isnull("load_day"), F.col("load_dt")).otherwise(run.stamp())
        return conform_to_schema(
            merged_df.withColumn("load_dt", load_dt), target_schema
        )

    commit_metadata = {
        "receipts": head.notes.get("receipts", {})
        | dict.fromkeys(map(str, days_to_load), manifest_path)
    }
    table.merge(
        pending_df,
        apply_batches,
        commit_metadata,
        is_keyed_by_day,
        laid_out_as="backlog-" if is_backlog else None,
    )


def read_staged(
    lake: Lake, kind: str, days: Sequence[date] | None, layouts: Layouts | None = None
) -> DataFrame:
    """Read the staging partitions for ``days`` (all if None) with the declared schema."""
    return lake.staging(kind).read(
        days, staged_schema((layouts or default_layouts())[kind])
    )


def staged_days(
    lake: Lake, kind: str, days: Sequence[date] | None
) -> list[date] | None:
    """Return the ``days`` that have a staging partition directory, or None if ``days`` is or contains None."""
    if days is None or None in days:
        return None
    return sorted(set(lake.staging(kind).days()) & set(days))


def load_days(
    lake: Lake,
    days: Sequence[date] | None,
    run: Run,
    kinds: Sequence[str] = RECORD_KINDS,
    layouts: Layouts | None = None,
) -> None:
    """Load the staging partitions for ``days`` (all if None) into the base tables for ``kinds``."""

    def load_table(kind: str) -> None:
        load_batches(
            lake.base(kind),
            read_staged(lake, kind, days, layouts),
            run,
            days=staged_days(lake, kind, days),
        )

    run_in_parallel(lake.spark, [partial(load_table, kind) for kind in kinds])


def load_and_count(
    lake: Lake,
    days: Sequence[date],
    run: Run,
    kinds: Sequence[str] = RECORD_KINDS,
    layouts: Layouts | None = None,
) -> DataFrame:
    """Load like ``load_days`` and return each table's before, staged, deleted, inserted and after row counts.

    Only the partitions affected by the load are compared. Rows in other partitions are just counted.
    """

    def load_table(kind: str) -> DataFrame:
        table = lake.base(kind)
        staged_df = read_staged(lake, kind, days, layouts)
        affected_days = (
            collect_distinct_days(staged_df, table.day_column)
            if table.day_column
            else None
        )
        before_df = table.read(affected_days, record_schema(kind))
        load_batches(table, staged_df, run)

        is_new = F.col("load_dt") == run.stamp()
        dfs_by_state = {"old": before_df, "staged": staged_df, "after": table.read()}
        state_dfs = [
            df.select(F.lit(state).alias("state")) for state, df in dfs_by_state.items()
        ]
        state_dfs.append(
            table.read(affected_days).select(
                F.when(is_new, "inserted").otherwise("kept").alias("state")
            )
        )
        counts = {
            state: F.count_if(F.col("state") == state)
            for state in (*dfs_by_state, "inserted", "kept")
        }
        deleted_count = counts["old"] - counts["kept"]
        return union_by_name(state_dfs).agg(
            F.lit(f"base_{kind}").alias("table_name"),
            (counts["after"] - counts["inserted"] + deleted_count).alias("rows_before"),
            counts["staged"].alias("rows_staged"),
            deleted_count.alias("rows_deleted"),
            counts["inserted"].alias("rows_inserted"),
            counts["after"].alias("rows_after"),
        )

    return union_by_name(
        run_in_parallel(lake.spark, [partial(load_table, kind) for kind in kinds])
    )

"""Extract raw documents into the staging tables.

Each job reads all documents for a set of days and overwrites exactly those partitions in its target tables.
Reruns are therefore idempotent: they create no duplicates, and clear any partition that no longer yields rows.
"""

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from skyledger.config.layouts import Layouts, TableLayout, default_layouts
from skyledger.functions.clock import format_partition_label, is_in_dates
from skyledger.functions.validate import clock_gap_minutes, is_clock_consistent
from skyledger.operators import flatten
from skyledger.operators.joins import union_by_name
from skyledger.plans.run import Run
from skyledger.runtime import (
    cached,
    run_in_parallel,
    create_local_df,
    limit_partition_bytes,
    repartition_if_small,
)
from skyledger.schemas import staged_schema
from skyledger.sources.lake import Lake
from skyledger.sources.table import Table, collect_distinct_days

log = logging.getLogger(__name__)

_DELIVERY_COLUMNS = ("doc_id", "received_at", "exec_date")

# Stored JSON decompresses to many times its size and is slow to parse. Larger tasks straggle and leave cores idle.
DOCUMENT_BYTES_PER_TASK = 16 << 20

OUTCOME_COLUMNS = (
    "spec_id long, table_name string, column_name string, "
    "records long, missing long, unconvertible long, invalid long, kept long"
)


def quarantine_table(lake: Lake) -> Table:
    """Return the table of rejected documents and entries, with their rejection reason and raw text."""
    return lake.table("quarantine", "documents", "exec_date")


def staging_report_table(lake: Lake) -> Table:
    """Return the audit table of strict-mode staging statuses per document and target table."""
    return lake.table("audit", "staged_documents", "exec_date")


def clock_checks_table(lake: Lake) -> Table:
    """Return the audit table of record counts and clock check failures for each day and table with records."""
    return lake.table("audit", "clock_checks", "load_day")


def stage_documents(
    lake: Lake,
    documents: DataFrame,
    run: Run,
    days: Sequence[date] | None = None,
    tables: Sequence[str] | None = None,
    layouts: Layouts | None = None,
    strict: bool = False,
) -> None:
    """Stage the documents for ``days`` (default: all present) into ``tables`` (default: all configured).

    Invalid documents and entries are quarantined with their raw text. By default, the rest of a document is still
    staged. If ``strict``, staging is all-or-nothing per document and table, and the staging report records the status.
    """
    layouts = layouts or default_layouts()
    selected_layouts = [
        layouts[name] for name in (layouts if tables is None else tables)
    ]
    parsed_df, days = _parse_days(documents, days)

    def stage_table(layout: TableLayout) -> None:
        accepted_df = (
            parsed_df.filter(flatten.strict_row_count(layout) > 0)
            if strict
            else parsed_df
        )
        records_df = flatten.extract_valid_records(
            accepted_df, layout, _DELIVERY_COLUMNS
        )
        lake.staging(layout.name).replace(_with_audit_columns(records_df, run), days)

    def write_report(table: Table, report_df: DataFrame) -> None:
        # Each task produces only a few of these rows, so rebalance to avoid many small files.
        table.replace(report_df.hint("rebalance"), days)

    jobs = [partial(stage_table, layout) for layout in selected_layouts]
    jobs.append(
        lambda: write_report(
            quarantine_table(lake), flatten.find_rejects(parsed_df, layouts.values())
        )
    )
    if strict:
        jobs.append(
            lambda: write_report(
                staging_report_table(lake),
                _build_staging_report(parsed_df, selected_layouts),
            )
        )
    with limit_partition_bytes(lake.spark, DOCUMENT_BYTES_PER_TASK), cached(parsed_df):
        run_in_parallel(lake.spark, jobs)


def check_clocks(
    lake: Lake, days: Sequence[date], layouts: Layouts | None = None
) -> None:
    """Store and log counts of the staged records for ``days`` with missing or inconsistent timestamps.

    The check covers every timestamp column in a table's layout. Failing records are still loaded.
    """

    def count_clock_warnings(layout: TableLayout) -> DataFrame:
        timestamp_columns = [
            F.col(spec.column_name)
            for spec in layout.columns
            if spec.spark_type == TimestampNTZType()
        ]
        is_consistent = (
            is_clock_consistent(clock_gap_minutes(*timestamp_columns))
            if timestamp_columns
            else F.lit(True)
        )
        staged_df = lake.staging(layout.name).read(days, staged_schema(layout))
        grouped_by_day = staged_df.groupBy(
            "load_day", F.lit(layout.name).alias("table_name")
        )
        return grouped_by_day.agg(
            F.count("*").alias("records"),
            F.count_if(~is_consistent).alias("clock_warnings"),
        )

    counts_df = union_by_name(
        map(count_clock_warnings, (layouts or default_layouts()).values())
    )
    rows = sorted(counts_df.collect())
    clock_checks_table(lake).replace(
        create_local_df(lake.spark, rows, counts_df.schema), days
    )
    for row in rows:
        if row.clock_warnings:
            log.warning(
                "%s, %s: of %d records, %d have missing or disagreeing times", *row
            )


def extract_tables(
    lake: Lake,
    documents: DataFrame,
    layouts: Layouts,
    run: Run,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Test a configuration by extracting every entry into its tables, and return outcome counts per column.

    Each extracted row records the reasons for its null values. Unknown names in the configuration are logged and
    written to ``audit/unknown_names``.
    """
    parsed_df, days = _parse_days(documents, days)
    entries_df = flatten.explode_city_entries(parsed_df)

    def extract_table(layout: TableLayout) -> DataFrame:
        table = lake.table("extracted", layout.name, "load_day")
        passthrough_columns = [*_DELIVERY_COLUMNS, "location_id"]
        table.replace(
            _with_audit_columns(
                flatten.extract_typed_records(
                    entries_df, layout, passthrough_columns, explain=True
                ),
                run,
            ),
            days,
        )

        row_specs = [
            spec for spec in layout.columns if spec.array_path == layout.array_path
        ]
        outcomes_df = flatten.count_outcomes(table.read(days), row_specs)
        # Exploding an array repeats the entry-level values, so count those separately, once per entry.
        if entry_specs := tuple(
            spec for spec in layout.columns if spec not in row_specs
        ):
            entry_records_df = flatten.extract_typed_records(
                entries_df, TableLayout(layout.name, entry_specs), (), explain=True
            )
            outcomes_df = outcomes_df.union(
                flatten.count_outcomes(entry_records_df, entry_specs)
            )
        return outcomes_df

    _report_unknown_names(lake, layouts)
    with cached(parsed_df):
        outcome_dfs = run_in_parallel(
            lake.spark, [partial(extract_table, layout) for layout in layouts.values()]
        )
    return (
        union_by_name(outcome_dfs)
        if outcome_dfs
        else create_local_df(lake.spark, [], OUTCOME_COLUMNS)
    )


def _report_unknown_names(lake: Lake, layouts: Layouts) -> None:
    specs = [spec for layout in layouts.values() for spec in layout.columns]
    unknown_names = [
        (spec.spec_id, *setting)
        for spec in specs
        for setting in spec.unknown_names().items()
    ]
    for row in unknown_names:
        log.warning("column spec %s names the unknown %s %r", *row)
    unknown_names_df = create_local_df(
        lake.spark, unknown_names, "spec_id long, setting string, name string"
    )
    lake.table("audit", "unknown_names").replace(unknown_names_df)


def _parse_days(
    documents: DataFrame, days: Sequence[date] | None
) -> tuple[DataFrame, Sequence[date]]:
    if days is None:
        days = collect_distinct_days(documents, "exec_date")
    else:
        documents = documents.filter(is_in_dates("exec_date", days))
    return flatten.parse_documents(repartition_if_small(documents, "doc_id")), days


def _with_audit_columns(df: DataFrame, run: Run) -> DataFrame:
    audit_columns = {
        "batch_id": _delivery_batch_id(run),
        "load_dt": run.stamp(),
        "load_day": F.col("exec_date"),
    }
    return df.withColumns(audit_columns).drop("received_at", "exec_date")


def _delivery_batch_id(run: Run) -> Column:
    """Build one batch ID per delivery, prefixed with the run's ID and sortable by arrival order."""
    doc_id = F.col("doc_id")
    # Encode negative IDs as a minus sign and their offset from the minimum 64-bit integer to preserve sort order.
    digits = F.lpad(doc_id.bitwiseAND(2**63 - 1).cast("string"), 19, "0")
    sortable_id = F.when(doc_id < 0, F.concat(F.lit("-"), digits)).otherwise(digits)
    return F.concat_ws(
        "#", F.lit(run.batch_id), F.col("received_at").cast("string"), sortable_id
    )


def _build_staging_report(
    parsed_df: DataFrame, layouts: Sequence[TableLayout]
) -> DataFrame:
    table_counts = (
        F.struct(
            F.lit(layout.name).alias("table_name"),
            flatten.strict_row_count(layout).alias("staged_rows"),
        )
        for layout in layouts
    )
    is_staged = F.col("staged_rows") > 0
    return parsed_df.select(
        "doc_id", "object_name", "exec_date", F.inline(F.array(*table_counts))
    ).select(
        "doc_id",
        "object_name",
        "table_name",
        F.when(is_staged, "staged").otherwise("failed").alias("status"),
        "staged_rows",
        F.when(
            is_staged, format_partition_label(F.col("table_name"), F.col("exec_date"))
        ).alias("folder"),
        "exec_date",
    )

"""Scheduled daily runs with an audit log of table freshness, record counts and data quality results."""

from collections.abc import Sequence
from datetime import date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import date_literal
from skyledger.operators.joins import union_by_name
from skyledger.plans.daily import JobSettings, stage_days
from skyledger.plans.extract import clock_checks_table
from skyledger.plans.load import load_days
from skyledger.plans.quality import (
    QualityReport,
    base_tables,
    check_freshness,
    check_layer,
    freshness_table,
    record_test_results,
)
from skyledger.plans.run import Run
from skyledger.plans.settled import summarize_history
from skyledger.plans.warehouse import build_layers
from skyledger.schemas import RECORD_KINDS
from skyledger.sources.lake import Lake
from skyledger.sources.table import Table

RUN_TIME = time(10)


def run_log_table(lake: Lake) -> Table:
    """Return the audit table with one row per completed run and base table."""
    return lake.table("audit", "daily_runs", "run_day")


def run_monitored(
    lake: Lake,
    documents: DataFrame,
    days: Sequence[date],
    settings: JobSettings | None = None,
    run_time: time = RUN_TIME,
) -> DataFrame:
    """Execute the runs scheduled at ``run_time`` on ``days`` and return their log rows.

    Each run checks base table freshness, loads the day and runs the data quality tests. It builds the views and
    the warehouse only if all tests pass. A run executes even if there are no documents or earlier runs had
    failures. Runs already in the log are skipped.
    """
    settings, completed_days = settings or JobSettings(), set(
        run_log_table(lake).days()
    )
    pending_runs = [
        Run(day, settings.batch_id, datetime.combine(day, run_time))
        for day in sorted(set(days) - completed_days)
    ]
    if pending_runs:
        stage_days(
            lake,
            documents,
            [run.day for run in pending_runs],
            pending_runs[0],
            settings,
        )
        _execute_runs(lake, pending_runs, settings)
    return run_log_table(lake).read(days)


def _execute_runs(
    lake: Lake, pending_runs: Sequence[Run], settings: JobSettings
) -> None:
    """Execute the runs in order. Checks cover the full tables but rescan only partitions the loads can change."""
    days = [run.day for run in pending_runs]
    history = summarize_history(lake, days, settings)
    tested_versions = None
    report = None
    for run in pending_runs:
        # Keep any earlier freshness result: a retried run may already have loaded its own data.
        if run.day not in freshness_table(lake).days():
            check_freshness(
                lake, settings.freshness, run, history.load_times(lake, settings)
            )
        load_days(lake, [run.day], run, layouts=settings.layouts)
        if not history.fits(lake):
            history = summarize_history(lake, days, settings)

        versions = [lake.base(kind).head().version for kind in RECORD_KINDS]
        if versions == tested_versions:
            record_test_results(lake, report, run)
        else:
            tables = base_tables(lake, history.open_days)
            tested_versions = versions
            report = check_layer(
                lake, "base", tables, settings.base_rules, run, tally=history.tally
            )
        if report.passed:
            build_layers(lake, run, rules=settings.rules, layouts=settings.layouts)
        run_log_table(lake).replace(_build_log_rows(lake, run.day, report), [run.day])


def _build_log_rows(lake: Lake, day: date, report: QualityReport) -> DataFrame:
    clock_checks_df = (
        clock_checks_table(lake)
        .read([day])
        .withColumn("table_name", F.concat(F.lit("base_"), "table_name"))
    )
    freshness_df = (
        freshness_table(lake).read([day]).withColumnRenamed("status", "freshness")
    )
    grouped_by_table = union_by_name(
        [freshness_df, clock_checks_df, report.results]
    ).groupBy(date_literal(day).alias("run_day"), "table_name")
    log_df = grouped_by_table.agg(
        *(F.max(name).alias(name) for name in ("last_load_dt", "freshness")),
        *(
            F.coalesce(F.sum(name), F.lit(0)).alias(name)
            for name in ("records", "clock_warnings")
        ),
        F.count_if(F.col("status") != "pass").alias("failed_rules"),
        F.coalesce(F.sum("failing_rows"), F.lit(0)).alias("failures"),
        F.lit(report.passed).alias("warehouse_built"),
    )
    # A rule may reference a table that doesn't exist, so drop rows without a freshness result.
    return log_df.filter(F.isnotnull("freshness"))

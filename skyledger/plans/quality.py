"""Run data quality tests on a layer and quarantine failing rows."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from skyledger.analytics.freshness import check_table_freshness
from skyledger.config.rules import FreshnessLimits, Rule
from skyledger.functions.clock import date_literal
from skyledger.operators.quality import (
    EMPTY_STATS,
    Tables,
    QualityStats,
    run_rules,
    with_failed_rules,
)
from skyledger.plans.run import Run
from skyledger.runtime import run_in_parallel, create_local_df
from skyledger.schemas import RECORD_KINDS, record_schema
from skyledger.sources.lake import Lake
from skyledger.sources.table import Days, Table

log = logging.getLogger(__name__)


class QualityError(RuntimeError):
    """Raised when data quality tests fail and ``stop_on_failure`` is set."""


@dataclass(frozen=True)
class QualityReport:
    """All test ``results`` for a layer, with those that didn't pass listed in ``failures``."""

    layer: str
    results: DataFrame
    failures: Sequence[Row]

    @property
    def passed(self) -> bool:
        return not self.failures

    def describe(self) -> str:
        failed_tests = ", ".join(
            f"{row.table_name}.{row.column_name} {row.test_name}"
            for row in self.failures
        )
        return f"{self.layer} layer: " + (
            f"failed {failed_tests}" if failed_tests else "all tests passed"
        )


def verdicts_table(lake: Lake, layer: str) -> Table:
    """Return the audit table of the layer's latest test results for each day."""
    return lake.table("audit", f"{layer}_tests", "run_day")


def check_layer(
    lake: Lake,
    layer: str,
    tables: Tables,
    rules: Sequence[Rule],
    run: Run,
    stop_on_failure: bool = False,
    tally: QualityStats = EMPTY_STATS,
) -> QualityReport:
    """Run all rules and store the results, then raise ``QualityError`` on failures if ``stop_on_failure`` is set."""
    results_df = run_rules(tables, rules, tally)
    rows = sorted(results_df.collect(), key=lambda row: row.rule_id)
    local_results_df = create_local_df(lake.spark, rows, results_df.schema)
    report = QualityReport(
        layer, local_results_df, [row for row in rows if row.status != "pass"]
    )
    return record_test_results(lake, report, run, stop_on_failure)


def record_test_results(
    lake: Lake, report: QualityReport, run: Run, stop_on_failure: bool = False
) -> QualityReport:
    """Store the test results with the day and timestamp of ``run``, and log a summary."""
    day = run.day or run.started_at.date()
    results_df = report.results.withColumns(
        {"checked_at": run.stamp(), "run_day": date_literal(day)}
    )
    verdicts_table(lake, report.layer).replace(results_df, [day])

    if stop_on_failure and not report.passed:
        raise QualityError(report.describe())
    log.log(logging.INFO if report.passed else logging.WARNING, "%s", report.describe())
    return report


def freshness_table(lake: Lake) -> Table:
    """Return the audit table of the latest freshness check for each day."""
    return lake.table("audit", "freshness", "run_day")


def check_freshness(
    lake: Lake,
    thresholds: Mapping[str, FreshnessLimits],
    run: Run,
    load_times: Tables | None = None,
) -> DataFrame:
    """Store and return each base table's time since last load and freshness status, as of the run's start.

    If given, ``load_times`` is read instead of the base tables.
    """
    day = run.day or run.started_at.date()
    freshness_df = check_table_freshness(
        load_times or base_tables(lake),
        [run.started_at],
        thresholds,
        to_the_second=False,
    )
    freshness_table(lake).replace(
        freshness_df.withColumn("run_day", date_literal(day)), [day]
    )
    return freshness_table(lake).read([day])


def base_tables(
    lake: Lake, days: Mapping[str, Days] | None = None
) -> dict[str, DataFrame]:
    """Return the base tables keyed by the names used in rules. A table that was never loaded is empty.

    For record kinds listed in ``days``, only the given partitions are read.
    """
    schemas = {
        kind: lake.base(kind).head().schema or record_schema(kind)
        for kind in RECORD_KINDS
    }
    return {
        f"base_{kind}": lake.base(kind).read((days or {}).get(kind), schema)
        for kind, schema in schemas.items()
    }


def split_failing_rows(
    lake: Lake, tables: Tables, rules: Sequence[Rule]
) -> dict[str, DataFrame]:
    """Write each table's passing rows to ``clean`` and its failing rows, with ``rule_ids``, to ``quarantine``.

    Returns the quarantine tables.
    """

    def split_table(name: str) -> DataFrame:
        flagged_df = with_failed_rules(tables, name, rules)
        has_failures = F.size("rule_ids") > 0
        quarantine = lake.table("quarantine", name)
        run_in_parallel(
            lake.spark,
            [
                partial(quarantine.replace, flagged_df.filter(has_failures)),
                partial(
                    lake.table("clean", name).replace,
                    flagged_df.filter(~has_failures).drop("rule_ids"),
                ),
            ],
        )
        return quarantine.read()

    return dict(
        zip(
            tables,
            run_in_parallel(
                lake.spark, [partial(split_table, name) for name in tables]
            ),
            strict=True,
        )
    )

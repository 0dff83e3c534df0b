"""End-to-end pipeline from raw documents to the alert message, for a single day or a date range."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from skyledger.config.layouts import Layouts, default_layouts
from skyledger.config.rules import FreshnessLimits, Rule, load_freshness, load_rules
from skyledger.functions.clock import date_range
from skyledger.plans.extract import check_clocks, stage_documents
from skyledger.plans.load import load_days, read_staged, staged_days
from skyledger.plans.quality import QualityError, base_tables, check_layer
from skyledger.plans.replay import catch_up
from skyledger.plans.report import read_report, write_message
from skyledger.plans.run import Run
from skyledger.plans.warehouse import build_layers, run_gated
from skyledger.runtime import create_local_df
from skyledger.schemas import RECORD_KINDS
from skyledger.sources.lake import Lake


@dataclass(frozen=True)
class JobSettings:
    """Configuration for the daily job.

    ``rules`` overrides the default tests per layer. ``strict`` makes staging all-or-nothing for each document.
    ``batch_id`` is stable across runs, so that a restart recognises input it has already loaded; change it to
    force a reload, for example after correcting the column configuration.
    """

    layouts: Layouts = field(default_factory=default_layouts)
    rules: Mapping[str, Sequence[Rule]] = field(default_factory=dict)
    strict: bool = False
    stop_on_failure: bool = False
    batch_id: str = "daily"
    freshness: Mapping[str, FreshnessLimits] = field(default_factory=load_freshness)

    @property
    def base_rules(self) -> Sequence[Rule]:
        return self.rules.get("base", load_rules("base"))


def run_day(
    lake: Lake, documents: DataFrame, day: date, settings: JobSettings | None = None
) -> DataFrame:
    """Stage and load the documents for ``day``, test and build every layer, and return the alert report."""
    settings = settings or JobSettings()
    run = Run(day, settings.batch_id)
    stage_days(lake, documents, [day], run, settings)
    _finish_day(lake, run, settings)
    return read_report(lake, day)


def run_range(
    lake: Lake,
    documents: DataFrame,
    start: date,
    end: date,
    settings: JobSettings | None = None,
) -> None:
    """Backfill the staging, base and warehouse tables as if ``run_day`` ran for each day through ``end``.

    All days are processed in one batch. Tests run on the final tables, and only the last day gets an alert message.

    With ``stop_on_failure``, tests must run on each day's tables, so days are loaded sequentially. A failing day
    writes nothing to the warehouse, but later days still run because they may contain corrections. The
    ``QualityError`` raised at the end lists all failed days.
    """
    settings = settings or JobSettings()
    run = Run(end, settings.batch_id)
    days = date_range(start, end)
    stage_days(lake, documents, days, run, settings)
    if settings.stop_on_failure:
        _finish_days_sequentially(lake, days, settings)
        return
    staged = {
        kind: read_staged(lake, kind, days, settings.layouts) for kind in RECORD_KINDS
    }
    catch_up(
        lake,
        staged,
        run,
        days,
        staged_days={kind: staged_days(lake, kind, days) for kind in RECORD_KINDS},
    )
    _test_and_build(lake, run, settings)
    write_message(lake, end, run)


def stage_days(
    lake: Lake,
    documents: DataFrame,
    days: Sequence[date],
    run: Run,
    settings: JobSettings,
) -> None:
    """Extract the documents for ``days`` into the three staging tables, and check the record timestamps."""
    stage_documents(
        lake, documents, run, days, RECORD_KINDS, settings.layouts, settings.strict
    )
    check_clocks(lake, days, settings.layouts)


def _finish_days_sequentially(
    lake: Lake, days: Sequence[date], settings: JobSettings
) -> None:
    """Process days in order, checkpointing each so that a restart never runs earlier days on top of later data."""
    checkpoint_table, failures = lake.table("audit", "gated_backfill"), {}
    job_key = [settings.batch_id, str(days[0]), str(days[-1])]
    if (checkpoint := checkpoint_table.head().notes).get("job") == job_key:
        days, failures = [day for day in days if str(day) >= checkpoint["day"]], dict(
            checkpoint["failures"]
        )

    def save_checkpoint(**state: object) -> None:
        failures_df = create_local_df(
            lake.spark, failures.items(), "day string, reason string"
        )
        checkpoint_table.replace(
            failures_df, notes={**state, "failures": dict(failures)}
        )

    for day in days:
        save_checkpoint(job=job_key, day=str(day))
        try:
            _finish_day(lake, Run(day, settings.batch_id), settings)
        except QualityError as error:
            failures[str(day)] = str(error)
    save_checkpoint(job=None)
    if failures:
        raise QualityError(
            "; ".join(f"{day}: {reason}" for day, reason in failures.items())
        )


def _finish_day(lake: Lake, run: Run, settings: JobSettings) -> None:
    load_days(lake, [run.day], run, layouts=settings.layouts)
    _test_and_build(lake, run, settings)
    write_message(lake, run.day, run)


def _test_and_build(lake: Lake, run: Run, settings: JobSettings) -> None:
    fail_fast = settings.stop_on_failure
    test_base = partial(
        check_layer,
        lake,
        "base",
        base_tables(lake),
        settings.base_rules,
        run,
        fail_fast,
    )
    build = partial(
        build_layers,
        lake,
        run,
        rules=settings.rules,
        stop_on_failure=fail_fast,
        layouts=settings.layouts,
    )
    run_gated(lake, [test_base, build], fail_fast)

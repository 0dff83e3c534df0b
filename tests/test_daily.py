"""Tests that backfilling a date range in one run produces the same tables as one run per day."""

from datetime import date

import pytest

from skyledger.functions.clock import date_range
from skyledger.plans.daily import JobSettings, run_day, run_range
from skyledger.plans.load import load_batches
from skyledger.plans.quality import QualityError
from skyledger.plans.replay import catch_up
from skyledger.plans.run import Run
from skyledger.plans.warehouse import (
    ALERTS,
    COMPARISON,
    INCREMENTAL_MODELS,
    build_models,
)
from skyledger.sources.dataset import Dataset
from skyledger.sources.documents import get_latest_deliveries
from skyledger.sources.lake import Lake
from tests.stops import SimulatedCrash, stop_after_commit, stop_before_commit
from tests.support import assert_same_tables, day, staged, values

START, END = date(2024, 3, 4), date(2024, 3, 8)


@pytest.fixture(scope="module")
def documents(spark, odd_folder):
    return get_latest_deliveries(
        Dataset(spark, odd_folder).documents(), date_range(START, END)
    )


def test_backfill_matches_daily_runs_after_crash_recovery(spark, lake, documents):
    daily_lake = Lake.scratch(spark)
    for run_date in date_range(START, END):
        if run_date == END:
            with pytest.raises(SimulatedCrash), stop_after_commit(
                "warehouse/highest_temperature"
            ):
                run_day(daily_lake, documents, run_date)
        run_day(daily_lake, documents, run_date)

    for table in ("warehouse/temperature_comparison", "base/current"):
        with pytest.raises(SimulatedCrash), stop_before_commit(table):
            run_range(lake, documents, START, END)
    run_range(Lake(spark, lake.root, lake.name), documents, START, END)

    assert_same_tables(lake, daily_lake)
    assert len(set(values(COMPARISON.table(lake).read(), "run_day"))) > 1


def test_stop_on_failure_skips_warehouse_build_when_base_checks_fail(lake, documents):
    with pytest.raises(QualityError, match="base layer"):
        run_day(lake, documents, START, JobSettings(stop_on_failure=True))
    assert lake.base("forecast").exists() and not ALERTS.table(lake).exists()


def test_catch_up_across_two_runs_joins_late_arriving_rows(spark, lake):
    def make_row(load_day, record_date, **extra_fields):
        return {
            "load_day": day(load_day),
            "batch_id": f"b{load_day}",
            "date": record_date,
            **extra_fields,
        }

    staged_by_kind = {
        "forecast": staged(
            spark,
            "forecast",
            make_row(1, date(1970, 1, 1), maxtemp_c=40.0),
            make_row(1, day(9), maxtemp_c=30.0, avgtemp_c=1.0),
            make_row(2, date(1980, 1, 1), maxtemp_c=39.0),
            make_row(2, day(9), maxtemp_c=45.0, avgtemp_c=2.0),
            make_row(4, day(9), maxtemp_c=20.0, avgtemp_c=4.0),
        ),
        "current": staged(
            spark,
            "current",
            make_row(1, day(1), location_id="Brin"),
            make_row(3, day(3), temp_c=5.0),
        ),
    }
    daily_lake = Lake.scratch(spark)
    for run_date in date_range(day(1), day(4)):
        for kind, staged_df in staged_by_kind.items():
            load_batches(
                daily_lake.base(kind),
                staged_df.filter(f"load_day = '{run_date}'"),
                Run(),
            )
        build_models(daily_lake, Run(run_date), INCREMENTAL_MODELS)

    catch_up(lake, staged_by_kind, Run(), [day(1)], INCREMENTAL_MODELS)
    catch_up(lake, staged_by_kind, Run(), models=INCREMENTAL_MODELS)

    assert_same_tables(lake, daily_lake, staged_by_kind, INCREMENTAL_MODELS)
    assert values(COMPARISON.table(lake).read(), "run_day", "forecast_temp_c") == [
        (day(3), 2.0)
    ]

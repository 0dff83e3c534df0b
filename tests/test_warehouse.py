from datetime import date, datetime, timedelta
from unittest import mock

import pytest

from skyledger.config.layouts import ColumnSpec, group_specs
from skyledger.config.rules import Rule, load_rules
from skyledger.plans import warehouse
from skyledger.plans.load import load_batches
from skyledger.plans.quality import QualityError, split_failing_rows, verdicts_table
from skyledger.plans.run import Run, utc_now
from skyledger.plans.typed import publish_views
from skyledger.plans.warehouse import (
    ALERTS,
    COMPARISON,
    HIGHEST,
    build_layers,
    build_models,
)
from skyledger.sources.dataset import Dataset
from skyledger.sources.lake import Lake
from tests.stops import SimulatedCrash, stop_after_commit, stop_before_commit
from tests.support import assert_same_rows, base, day, settings, staged, values


def hot(forecast_date, max_temp=40.0, **overrides):
    return {"date": forecast_date, "maxtemp_c": max_temp, **overrides}


def test_views_round_half_to_even_and_set_load_dt_to_query_time(spark, lake):
    lake.base("forecast").replace(
        base(spark, "forecast", {"avghumidity": 62.5}, {"avghumidity": 63.5}, {})
    )
    publish_views(lake, ["forecast"])
    view_df = spark.table(f"{lake.name}_typed.forecast")
    assert values(view_df, "avghumidity") == [None, 62, 64]
    assert abs(view_df.first().load_dt - utc_now()) < timedelta(minutes=5)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_cast_overflow_raises_on_read(spark, lake, ansi):
    lake.base("forecast").replace(base(spark, "forecast", {"avghumidity": 3e9}))
    raises_overflow = pytest.raises(Exception, match="avghumidity doesn't fit int")
    with settings(spark, {"spark.sql.ansi.enabled": ansi}), raises_overflow:
        publish_views(lake, ["forecast"])["forecast"].collect()


def test_restarted_run_is_idempotent(spark, lake):
    models = [ALERTS, HIGHEST]
    load_batches(
        lake.base("forecast"),
        staged(spark, "forecast", hot(day(2)), hot(None, 45.0)),
        Run(),
    )
    build_models(lake, Run(), models)
    load_batches(
        lake.base("forecast"),
        staged(spark, "forecast", *(hot(day(n), batch_id="b1") for n in (1, 3))),
        Run(),
    )

    with pytest.raises(SimulatedCrash), stop_before_commit("warehouse/weather_alerts"):
        build_models(lake, Run(), models)
    assert values(ALERTS.read(lake), "date") == [None, day(2)]
    with pytest.raises(SimulatedCrash), stop_after_commit("warehouse/weather_alerts"):
        build_models(lake, Run(), models)
    build_models(lake, Run(), models)

    assert values(spark.table(ALERTS.table(lake).view), "date") == [
        None,
        day(2),
        day(3),
    ]
    assert values(HIGHEST.read(lake), "date") == [None, None]

    for run_day in (day(5), day(5), day(4)):
        build_models(lake, Run(run_day), [HIGHEST])
    assert values(HIGHEST.read(lake), "date") == [
        None,
        None,
        None,
    ], "an undated winner is added once for a new day"

    build_models(lake, Run(), models, full_refresh=True)
    assert values(ALERTS.read(lake), "date") == [None, day(1), day(2), day(3)]
    assert values(HIGHEST.read(lake), "date") == [None]


def test_watermark_persists_after_run_that_adds_no_rows(spark, lake):
    for n, row in enumerate([hot(day(5)), hot(day(6), 20.0), hot(day(4))]):
        load_batches(
            lake.base("forecast"),
            staged(spark, "forecast", {**row, "batch_id": f"b{n}"}),
            Run(),
        )
        build_models(lake, Run(), [ALERTS])
    assert values(ALERTS.read(lake), "date") == [day(5)]


def test_watermark_lookup_after_empty_write_does_not_scan_table(spark, lake):
    for n, record_date in enumerate([day(5), day(4)]):
        for kind in COMPARISON.inputs:
            load_batches(
                lake.base(kind),
                staged(spark, kind, {"date": record_date, "batch_id": f"b{n}"}),
                Run(),
            )
        build_models(lake, Run(), [COMPARISON])
    table = COMPARISON.table(Lake(spark, lake.root, lake.name))
    with mock.patch.object(
        table, "_read", side_effect=AssertionError("the table was read")
    ):
        assert table.head().version == 2 and table.high_water() == day(5)


def test_view_columns_match_layout(spark, lake):
    lake.base("current").replace(base(spark, "current", {"temp_c": 1.5}))
    specs = [
        ColumnSpec(n, "current", name, f"current.{name}", "FLOAT")
        for n, name in enumerate(("temp_c", "gust"))
    ]
    view_df = publish_views(lake, ["current"], group_specs(specs))["current"]
    assert view_df.drop("batch_id", "load_dt").first().asDict() == {
        "location_id": "Avel",
        "temp_c": 1.5,
        "gust": None,
    }


def test_weekly_load_time_runs_are_idempotent(spark, lake):
    mondays = [datetime(2024, 1, 1), datetime(2024, 1, 8)]
    lake.base("forecast").replace(
        base(spark, "forecast", *(hot(None, load_dt=monday) for monday in mondays))
    )
    for monday in mondays + mondays:
        warehouse.update_highest_by_load_time(lake, Run(started_at=monday))
    assert values(HIGHEST.table(lake).read(), "load_process_dt") == mondays


def test_failed_quality_checks_are_recorded_and_can_abort_build(spark, odd_folder):
    lake = Dataset(spark, odd_folder).scratch_lake()
    with pytest.raises(QualityError, match="location.location_id unique"):
        build_layers(lake, Run(date(2024, 2, 5)), stop_on_failure=True)
    assert values(verdicts_table(lake, "typed").read(), "status") == [
        "fail",
        "fail",
        "pass",
        "pass",
        "pass",
    ]
    assert not any(model.table(lake).exists() for model in warehouse.MODELS)


def test_every_row_is_either_clean_or_quarantined(spark, lake, odd_folder):
    tables = Dataset(spark, odd_folder).base_tables()
    rules = [*load_rules("base"), Rule(99, "base_current", "nothing", "not_null")]
    for name, quarantined_df in split_failing_rows(lake, tables, rules).items():
        combined_df = (
            lake.table("clean", name).read().union(quarantined_df.drop("rule_ids"))
        )
        assert_same_rows(combined_df.collect(), tables[name].collect())

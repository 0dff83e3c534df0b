"""Tests for jobs that gate warehouse builds on data quality checks, using synthetic deliveries."""

import json
from contextlib import suppress
from datetime import datetime

import pytest

from skyledger.config.layouts import load_layouts
from skyledger.config.rules import Rule, load_freshness
from skyledger.functions.clock import date_range
from skyledger.plans.daily import JobSettings, run_day, run_range
from skyledger.plans.monitored import run_monitored
from skyledger.plans.quality import QualityError
from skyledger.plans.relayout import change_layout
from skyledger.plans.typed import publish_views
from skyledger.plans.warehouse import ALERTS
from skyledger.queries.jobs import monitored_daily_runs
from skyledger.sources.lake import Lake
from tests.stops import SimulatedCrash, stop_before_commit
from tests.support import assert_same_tables, base, day, documents, values

MAX_TEMP_RULE = Rule(1, "base_forecast", "maxtemp_c", "between", max_value=50)


def make_delivery(day_number, max_temps_by_day, time="09:00", **current_overrides):
    entry = {
        "location": {"name": "Avel", "localtime": f"{day(day_number)} 09:00"},
        "current": {
            "last_updated": f"{day(day_number)} {time}",
            "temp_c": 30,
            **current_overrides,
        },
        "forecast": {
            "forecastday": [
                {"date": str(day(n)), "day": {"maxtemp_c": temp}}
                for n, temp in max_temps_by_day.items()
            ]
        },
    }
    return {"exec_date": day(day_number), "body": json.dumps({"Avel": entry})}


@pytest.fixture
def bad_middle_day(spark):
    """Return three deliveries. Day 2 has an invalid time and an out-of-range maxtemp_c, which day 3 corrects."""
    return documents(
        spark,
        make_delivery(1, {1: 36}),
        make_delivery(2, {2: 55}, "late"),
        make_delivery(3, {2: 37, 3: 38}),
    )


def test_range_run_matches_daily_runs_with_quality_gate(spark, lake, bad_middle_day):
    settings = JobSettings(rules={"base": [MAX_TEMP_RULE]}, stop_on_failure=True)
    daily_lake = Lake.scratch(spark)
    for run_date in date_range(day(1), day(3)):
        with suppress(QualityError):
            run_day(daily_lake, bad_middle_day, run_date, settings)

    with pytest.raises(SimulatedCrash), stop_before_commit("base/current", version=3):
        run_range(lake, bad_middle_day, day(1), day(3), settings)
    with pytest.raises(
        QualityError,
        match="^2024-01-02: base layer: failed base_forecast.maxtemp_c between$",
    ):
        run_range(lake, bad_middle_day, day(1), day(3), settings)

    assert_same_tables(lake, daily_lake)
    assert values(ALERTS.table(lake).read(), "maxtemp_c", "run_day") == [
        (36.0, day(1)),
        (37.0, day(3)),
        (38.0, day(3)),
    ]


def test_run_log_is_complete_after_crash_and_retry(
    spark, lake, bad_middle_day, tmp_path
):
    (tmp_path / "rules.toml").write_text(
        """[freshness]
        base_location = { loaded_at = "localtime", warn_after_hours = 24.5, error_after_hours = 100 }"""
    )
    settings = JobSettings(
        rules={"base": [MAX_TEMP_RULE]},
        freshness=load_freshness(str(tmp_path / "rules.toml")),
    )
    days = [day(1), day(2), day(3), day(6)]
    with pytest.raises(SimulatedCrash), stop_before_commit("audit/daily_runs"):
        run_monitored(lake, bad_middle_day, days, settings)
    log_df = run_monitored(lake, bad_middle_day, days, settings)

    assert values(log_df.filter("table_name = 'base_forecast'").drop("table_name")) == [
        (day(1), None, "error", 1, 0, 0, 0, True),
        (day(2), datetime(2024, 1, 1, 10), "pass", 1, 0, 1, 1, False),
        (day(3), datetime(2024, 1, 2, 10), "pass", 2, 0, 0, 0, True),
        (day(6), datetime(2024, 1, 3, 10), "error", 0, 0, 0, 0, True),
    ]
    assert values(log_df.filter("clock_warnings > 0"), "run_day", "table_name") == [
        (day(2), "base_current")
    ]
    assert values(log_df.filter("table_name = 'base_location'"), "freshness") == [
        "error",
        "warn",
        "warn",
        "warn",
    ]
    assert values(ALERTS.read(lake), "maxtemp_c") == [36.0, 37.0, 38.0]


def test_rules_that_cannot_run_block_warehouse_build(spark, empty_folder):
    log_df = monitored_daily_runs(spark, str(empty_folder), day(1), day(1))
    assert values(
        log_df, "table_name", "failed_rules", "failures", "warehouse_built"
    ) == [
        ("base_current", 3, 0, False),
        ("base_forecast", 0, 0, False),
        ("base_location", 0, 0, False),
    ]


def test_layout_change_preserves_view_on_crash_and_is_idempotent_on_retry(spark, lake):
    lake.base("current").replace(
        base(spark, "current", {"date": day(1), "condition_code": -7}, {})
    )
    view = publish_views(lake, ["current"])["current"]
    layouts = load_layouts(shipped="columns_with_wind.toml")
    undated_delivery = make_delivery(
        3, {}, last_updated=None, condition={"code": " n/a"}
    )
    documents_df = documents(
        spark,
        make_delivery(2, {}, wind_kph="900", condition={"code": 2**40}),
        undated_delivery,
    )
    with pytest.raises(SimulatedCrash), stop_before_commit("base/current"):
        change_layout(lake, documents_df, layouts, "wind")
    assert values(view, "condition_code") == [None, -7]

    for _ in range(2):
        view = change_layout(lake, documents_df, layouts, "wind")["current"]
    expected = [(None, None), (" n/a", None), ("-7", None), ("1099511627776", 900.0)]
    assert values(view, "condition_code", "wind_kph") == expected

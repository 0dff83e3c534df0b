"""Tests for quality checks that reuse one history scan across runs, using synthetic rows and deliveries."""

from datetime import datetime

from skyledger.config.rules import Rule
from skyledger.operators.evolve import conform_to_schema
from skyledger.operators.quality import run_rules, compute_quality_stats
from skyledger.plans.daily import JobSettings
from skyledger.plans.monitored import run_monitored
from skyledger.plans.quality import verdicts_table
from skyledger.runtime import create_local_df
from skyledger.schemas import history_schema
from tests.support import base, day, documents, values, collect_row_metrics
from tests.test_monitored import MAX_TEMP_RULE, make_delivery

HISTORY_ROWS = 1000


def test_precomputed_stats_plus_remaining_rows_match_full_validation(spark):
    schema = "id string, parent string, x double"
    old_df = create_local_df(
        spark,
        [("a", "c", 9.0), ("b", "z", None), ("b", "z", None), (None, None, 8.0)],
        schema,
    )
    new_df = create_local_df(
        spark, [("a", "b", 9.0), ("c", "z", 1.0), (None, None, None)], schema
    )
    rules = [
        Rule(1, "t", "id", "unique"),
        Rule(2, "t", "parent", "relationships", parent_table="t", parent_column="id"),
        Rule(3, "t", "x", "between", max_value=5),
        Rule(4, "t", "x", "not_null"),
        Rule(5, "t", "absent", "unique"),
    ]
    expected = [(1, 4, 2), (2, 3, 1), (3, 3, 2), (4, 3, 0), (5, None, None)]
    for history_df, remaining_df in [
        (old_df, new_df),
        (old_df.limit(0), old_df.union(new_df)),
    ]:
        results_df = run_rules(
            {"t": remaining_df}, rules, compute_quality_stats({"t": history_df}, rules)
        )
        assert (
            values(results_df, "rule_id", "failing_rows", "failing_values") == expected
        )


def test_unchanged_history_is_not_rescanned_on_every_run(spark, lake):
    history_df = spark.range(HISTORY_ROWS).selectExpr(
        "id AS location_id", "DATE '2023-12-01' AS date", "55 AS maxtemp_c"
    )
    lake.base("forecast").replace(
        conform_to_schema(history_df, history_schema("forecast"))
    )
    documents_df = documents(
        spark, make_delivery(1, {1: 36}), make_delivery(2, {2: 55})
    )
    days = [day(1), day(2), day(3)]
    settings = JobSettings(rules={"base": [MAX_TEMP_RULE]})

    assert (
        collect_row_metrics(
            spark, lambda: run_monitored(lake, documents_df, days, settings)
        )["read"]
        < 3 * HISTORY_ROWS
    )
    failure_counts = values(
        verdicts_table(lake, "base").read(), "run_day", "failing_rows"
    )
    assert failure_counts == [
        (day(1), HISTORY_ROWS),
        (day(2), HISTORY_ROWS + 1),
        (day(3), HISTORY_ROWS + 1),
    ]


def test_checks_account_for_replaced_rows_null_dates_and_new_columns(spark, lake):
    future_load_dt = datetime(2024, 2, 1)
    latest_load_dt = datetime(2024, 3, 1)
    unchanged_row = {"date": day(-9), "maxtemp_c": 55.0, "load_dt": future_load_dt}
    replaced_row = {"date": day(0), "maxtemp_c": 56.0, "load_dt": latest_load_dt}
    lake.base("forecast").replace(
        base(
            spark,
            "forecast",
            unchanged_row,
            unchanged_row,
            replaced_row,
            {"maxtemp_c": 57.0},
        ).drop("uv")
    )
    settings = JobSettings(
        rules={"base": [MAX_TEMP_RULE, Rule(2, "base_forecast", "uv", "not_null")]}
    )

    log_df = run_monitored(
        lake,
        documents(spark, make_delivery(2, {0: 20})),
        [day(1), day(2), day(3)],
        settings,
    )
    assert values(
        log_df.filter("table_name = 'base_forecast'"),
        "run_day",
        "last_load_dt",
        "failures",
    ) == [
        (day(1), latest_load_dt, 4 + 4),
        (day(2), latest_load_dt, 3 + 4),
        (day(3), future_load_dt, 3 + 4),
    ]


def test_adopted_files_are_not_scanned_for_overwritten_partitions(
    spark, lake, tmp_path
):
    table = lake.base("current")
    history_dir = str(tmp_path / "history")
    base(spark, "current", {"date": day(1)}, {"date": day(2)}, {"date": None}).coalesce(
        1
    ).write.parquet(history_dir)
    table.adopt(history_dir, history_schema("current"))
    table.replace(base(spark, "current", {"date": None, "temp_c": 1.0}), [None, day(3)])

    df = table.read([None, day(4)])
    assert collect_row_metrics(spark, df.collect)["read"] == 1
    assert values(table.read([None, day(2)]), "date", "temp_c") == [
        (None, 1.0),
        (day(2), None),
    ]

"""Compare a single catch-up run with a DuckDB reference that loads data and runs the models day by day."""

from unittest import mock

import pytest

from skyledger.plans import replay
from skyledger.plans.replay import catch_up
from skyledger.plans.run import Run
from skyledger.plans.warehouse import COMPARISON, INCREMENTAL_MODELS
from skyledger.queries import shared_sql as sql
from skyledger.runtime import materialize
from skyledger.sources.dataset import Dataset
from tests import odd_tables
from tests.support import assert_same_rows, day, connect_duckdb, staged, values

RECORD_KINDS = ("current", "forecast")


def run_day_by_day(connection):
    days = [
        day
        for (day,) in connection.execute(
            "SELECT DISTINCT load_day FROM staged_forecast ORDER BY 1"
        ).fetchall()
    ]
    for day in days:
        for kind in RECORD_KINDS:
            merge_sql = sql.base_after_load(
                kind, staged=f"(FROM staged_{kind} WHERE load_day = '{day}')"
            )
            connection.execute(f'CREATE TABLE "{kind} {day}" AS {merge_sql}')
            connection.execute(
                f'CREATE OR REPLACE VIEW base_{kind} AS FROM "{kind} {day}"'
            )
        run_models(connection, day, first=day == days[0])


def run_models(connection, day, first):
    def get_watermark_sql(table, column):
        return (
            sql.INITIAL_WATERMARK
            if first
            else f"(SELECT coalesce(max({column}), {sql.INITIAL_WATERMARK}) FROM {table})"
        )

    incremental_filter = (
        "true" if first else f"date > {get_watermark_sql('weather_alerts', 'date')}"
    )
    hottest_days = sql.hottest_days_sql("base_forecast")
    model_queries = {
        "weather_alerts": f"SELECT {sql.ALERT_COLUMNS} FROM base_forecast WHERE {sql.ALERT} AND {incremental_filter}",
        "highest_temperature": f"FROM {hottest_days}",
        "temperature_comparison": sql.comparison(
            "base_current",
            "base_forecast",
            get_watermark_sql("temperature_comparison", "forecast_date"),
        ),
        "temperature_statistics": f"""SELECT location_id, {sql.STATISTICS_COLUMNS} FROM base_forecast
            WHERE date > {get_watermark_sql("temperature_statistics", "date_range_end")} GROUP BY location_id""",
    }
    if not first:
        join_condition = "h.location_id = w.location_id AND h.date = w.date"
        connection.execute(
            f"DELETE FROM highest_temperature h USING {hottest_days} w WHERE {join_condition}"
        )
    for table, query in model_queries.items():
        write_clause = f"CREATE TABLE {table} AS" if first else f"INSERT INTO {table}"
        connection.execute(
            f"{write_clause} SELECT *, DATE '{day}' AS run_day FROM ({query})"
        )


@pytest.mark.parametrize("seed", [1, 2])
def test_catch_up_on_existing_history_matches_daily_runs(spark, tmp_path, seed):
    dataset = Dataset(
        spark, odd_tables.write_tables(tmp_path, odd_tables.make_edge_case_tables(seed))
    )
    lake = dataset.scratch_lake(*RECORD_KINDS)
    catch_up(lake, {kind: dataset.staged(kind) for kind in RECORD_KINDS}, Run())

    connection = connect_duckdb(tmp_path)
    run_day_by_day(connection)
    for model in INCREMENTAL_MODELS:
        actual_df = model.table(lake).read().drop(model.stamp_column)
        assert_same_rows(
            actual_df.collect(), connection.execute(f"FROM {model.name}").fetchall()
        )
    for kind in RECORD_KINDS:
        expected = connection.execute(
            f"SELECT * EXCLUDE (load_dt) FROM base_{kind}"
        ).fetchall()
        assert_same_rows(lake.base(kind).read().drop("load_dt").collect(), expected)


def test_catch_up_materializes_only_columns_used_by_models(spark, lake):
    rows = [
        {"date": day(n), "load_day": day(run), "batch_id": f"b{run}"}
        for run in (1, 2)
        for n in (run, run + 1)
    ]
    with mock.patch.object(replay, "materialize", wraps=materialize) as materialize_spy:
        catch_up(
            lake, {kind: staged(spark, kind, *rows) for kind in RECORD_KINDS}, Run()
        )
    columns = {
        column
        for call in materialize_spy.call_args_list
        for column in call.args[0].columns
    }
    assert "maxtemp_c" in columns and not columns & {"uv", "condition_text"}
    assert {"uv", "condition_text"} < set(lake.base("forecast").read().columns)
    assert values(COMPARISON.table(lake).read(), "run_day") == [day(1)] * 4 + [day(2)]

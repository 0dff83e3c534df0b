"""Verify that query plans for cluster-scale inputs return the same rows as those for small inputs."""

import pytest

from skyledger import runtime
from skyledger.queries import extraction_sql, incremental_sql
from skyledger.queries.catalog import QUERIES
from tests.support import assert_same_rows, connect_duckdb, settings

SQL_BY_QUERY = {
    "extract_forecast": extraction_sql.EXTRACT_FORECAST_SQL,
    "highest_temperature_incremental": incremental_sql.HIGHEST_TEMPERATURE_INCREMENTAL_SQL,
    "weather_alerts_incremental": incremental_sql.WEATHER_ALERTS_INCREMENTAL_SQL,
}


@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_query_matches_reference_sql_without_small_input_optimizations(
    spark, odd_folder, monkeypatch, name
):
    monkeypatch.setattr(runtime, "SMALL_INPUT_BYTES", -1)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        rows = QUERIES[name](spark, str(odd_folder)).collect()
    assert_same_rows(
        rows, connect_duckdb(odd_folder).execute(SQL_BY_QUERY[name]).fetchall()
    )

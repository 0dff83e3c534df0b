"""DuckDB SQL equivalents of the ``warehouse`` queries."""

from skyledger.queries.shared_sql import (
    ALERT,
    ALERT_COLUMNS,
    INITIAL_WATERMARK,
    STATISTICS_COLUMNS,
    comparison,
    hottest_days_sql,
)

TYPED_CURRENT_SQL = "SELECT * EXCLUDE (load_dt) FROM base_current"

TYPED_FORECAST_SQL = """
SELECT * EXCLUDE (load_dt) REPLACE (
    round_even(avghumidity, 0)::INT AS avghumidity,
    round_even(daily_chance_of_rain, 0)::INT AS daily_chance_of_rain,
    round_even(daily_chance_of_snow, 0)::INT AS daily_chance_of_snow)
FROM base_forecast"""

TYPED_LOCATION_SQL = """
SELECT * EXCLUDE (load_dt) REPLACE (strftime("localtime", '%Y-%m-%d %H:%M:%S') AS "localtime") FROM base_location"""


def _data_test_sql(view: str, test_name: str, failure_predicate: str) -> str:
    return f"""
        SELECT '{view}' AS view_name, '{test_name}' AS test_name, count(*) AS failing_rows,
            count(DISTINCT location_id) AS failing_values, if(count(*) = 0, 'pass', 'fail') AS status
        FROM base_{view} WHERE location_id {failure_predicate}"""


TYPED_LAYER_BUILD_SQL = " UNION ALL ".join(
    [
        *(
            _data_test_sql(view, "not_null", "IS NULL")
            for view in ("location", "current", "forecast")
        ),
        _data_test_sql(
            "location",
            "unique",
            "IN (SELECT location_id FROM base_location GROUP BY 1 HAVING count(*) > 1)",
        ),
        _data_test_sql(
            "forecast",
            "relationships",
            "NOT IN (SELECT location_id FROM base_location)",
        ),
    ]
)

WEATHER_ALERTS_SQL = f"SELECT {ALERT_COLUMNS} FROM base_forecast WHERE {ALERT}"

HIGHEST_TEMPERATURE_SQL = f"SELECT * FROM {hottest_days_sql('base_forecast')}"

TEMPERATURE_COMPARISON_SQL = comparison("base_current", "base_forecast")

TEMPERATURE_STATISTICS_SQL = f"""
SELECT location_id, {STATISTICS_COLUMNS} FROM base_forecast WHERE date > {INITIAL_WATERMARK} GROUP BY location_id"""

CITY_TEMPERATURE_COMPARISON_SQL = """
SELECT name, avg_current_temp_c, avg_max_temp_c, avg_min_temp_c, avg_forecast_temp_c
FROM (
    SELECT name, avg(maxtemp_c) AS avg_max_temp_c, avg(mintemp_c) AS avg_min_temp_c,
        avg(avgtemp_c) AS avg_forecast_temp_c
    FROM base_forecast JOIN base_location USING (location_id) GROUP BY name)
LEFT JOIN (
    SELECT name, avg(temp_c) AS avg_current_temp_c
    FROM base_current JOIN base_location USING (location_id) GROUP BY name) USING (name)"""

WAREHOUSE_BUILD_SQL = " UNION ALL ".join(
    f"SELECT '{model}' AS model, count(*) AS row_count, count(DISTINCT {key_column}) AS subjects FROM ({query})"
    for model, key_column, query in [
        ("weather_alerts", "location_id", WEATHER_ALERTS_SQL),
        ("highest_temperature", "location_id", HIGHEST_TEMPERATURE_SQL),
        ("temperature_comparison", "location_id", TEMPERATURE_COMPARISON_SQL),
        ("temperature_statistics", "location_id", TEMPERATURE_STATISTICS_SQL),
        ("city_temperature_comparison", "name", CITY_TEMPERATURE_COMPARISON_SQL),
    ]
)

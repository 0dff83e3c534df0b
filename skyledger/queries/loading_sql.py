"""DuckDB SQL equivalents of the queries in ``loading``."""

from skyledger.queries.shared_sql import LATEST_BATCH_ORDER, base_after_load

_SNAPSHOT_KEY = 'location_id, "localtime"'

LOAD_CURRENT_SQL = f"SELECT * EXCLUDE (load_dt) FROM {base_after_load('current')}"

LOAD_FORECAST_SQL = f"SELECT * EXCLUDE (load_dt) FROM {base_after_load('forecast')}"

LOAD_LOCATION_SQL = (
    f"SELECT * EXCLUDE (load_dt) FROM {base_after_load('location', 'location_id')}"
)

LOAD_LOCATION_BY_LOCALTIME_SQL = (
    f"SELECT * EXCLUDE (load_dt) FROM {base_after_load('location', _SNAPSHOT_KEY)}"
)

LOAD_SCHEMA_EVOLUTION_SQL = f"""
SELECT location_id, date, last_updated, temp_c, temp_f, is_day, condition_text, condition_code, wind_kph,
    to_json(air_quality)::VARCHAR AS air_quality, to_json(stations)::VARCHAR AS stations, batch_id
FROM {base_after_load("current", staged="staged_current_wide")}"""


def _day_counts(kind: str, keys: str) -> str:
    staged_sql = f"(SELECT * FROM staged_{kind} WHERE load_day = DATE '2024-02-05')"
    return f"""
        SELECT 'base_{kind}' AS table_name,
            (SELECT count(*) FROM base_{kind}) AS rows_before,
            (SELECT count(*) FROM {staged_sql}) AS rows_staged,
            (SELECT count(*) FROM base_{kind} SEMI JOIN {staged_sql} USING ({keys})) AS rows_deleted,
            (SELECT count(*) FROM {base_after_load(kind, keys, staged_sql)}) AS rows_after"""


LOAD_ONE_DAY_SQL = f"""
SELECT table_name, rows_before, rows_staged, rows_deleted,
    rows_after - rows_before + rows_deleted AS rows_inserted, rows_after
FROM ({_day_counts("location", "location_id")}
    UNION ALL {_day_counts("current", "location_id, date")}
    UNION ALL {_day_counts("forecast", "location_id, date")})"""

LOAD_CHANGE_AUDIT_SQL = f"""
WITH standing AS (
    SELECT location_id, date, batch_id AS new_batch_id, count(*) AS new_rows, max(maxtemp_c) AS new_maxtemp_c
    FROM (
        SELECT * FROM staged_forecast QUALIFY rank() OVER (PARTITION BY location_id, date ORDER BY {LATEST_BATCH_ORDER}) = 1)
    GROUP BY ALL)
SELECT location_id, date, batch_id AS old_batch_id, maxtemp_c AS old_maxtemp_c, new_batch_id, new_rows, new_maxtemp_c
FROM base_forecast JOIN standing USING (location_id, date)"""

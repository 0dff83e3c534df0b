"""DuckDB SQL equivalents of the queries in ``streams``."""

from skyledger.queries.extraction_sql import EXTRACT_CURRENT_SQL
from skyledger.queries.shared_sql import (
    HEAT,
    LATEST_BATCH_ORDER,
    LATEST_LOCATIONS,
    STAGED_OBSERVATIONS,
    STORM,
    round2,
)

_IS_LATEST_BATCH = (
    f"rank() OVER (PARTITION BY location_id, date ORDER BY {LATEST_BATCH_ORDER}) = 1"
)

STREAM_DOCUMENTS_TO_CURRENT_SQL = f"""
SELECT location_id, date, last_updated, temp_c, temp_f, is_day, condition_text, condition_code, doc_id
FROM ({EXTRACT_CURRENT_SQL}) JOIN day_documents USING (doc_id) WHERE date NOTNULL
QUALIFY row_number() OVER (PARTITION BY location_id, date ORDER BY exec_date DESC, received_at DESC, doc_id DESC) = 1"""

STREAM_FORECAST_UPSERT_SQL = (
    f"SELECT * FROM staged_forecast QUALIFY {_IS_LATEST_BATCH} OR date IS NULL"
)

STREAM_DISTINCT_OBSERVATIONS_SQL = """
SELECT DISTINCT location_id, last_updated, temp_c, condition_code FROM staged_current WHERE last_updated NOTNULL"""

STREAM_ALERT_STATUS_SQL = f"""
WITH forecasts AS (SELECT *, {_IS_LATEST_BATCH} AS stands FROM staged_forecast WHERE date NOTNULL)
SELECT location_id, date, kind, min(load_dt) FILTER (raises) AS first_raised_at,
    max(batch_id) FILTER (stands) AS standing_batch_id, if(bool_or(stands AND raises), 'active', 'withdrawn') AS status
FROM (SELECT *, 'heat' AS kind, {HEAT} AS raises FROM forecasts UNION ALL SELECT *, 'storm', {STORM} FROM forecasts)
GROUP BY location_id, date, kind HAVING bool_or(raises)"""

STREAM_COUNTRY_TEMPERATURE_WINDOWS_SQL = f"""
SELECT country, time_bucket(INTERVAL 6 HOUR, last_updated) AS window_start, count(*) AS readings,
    min(temp_c) AS min_temp_c, max(temp_c) AS max_temp_c, avg(temp_c) AS avg_temp_c
FROM staged_current LEFT JOIN {LATEST_LOCATIONS} USING (location_id) WHERE last_updated NOTNULL GROUP BY ALL"""

STREAM_OBSERVED_VS_FORECAST_SQL = f"""
WITH foretold AS (
    SELECT location_id, date, load_day AS issued_day, max(avgtemp_c) AS forecast_temp_c
    FROM (SELECT * FROM staged_forecast WHERE load_day < date QUALIFY {_IS_LATEST_BATCH}) GROUP BY ALL)
SELECT location_id, date, issued_day, temp_c AS current_temp_c, forecast_temp_c,
    {round2("temp_c - forecast_temp_c")} AS difference_temp_c
FROM foretold JOIN {STAGED_OBSERVATIONS} USING (location_id, date)"""

STREAM_REPORTING_SESSIONS_SQL = """
WITH marked AS (
    SELECT location_id, load_dt,
        load_dt > lag(load_dt) OVER (PARTITION BY location_id ORDER BY load_dt) + INTERVAL 48 HOUR AS starts
    FROM staged_current)
SELECT location_id, min(load_dt) AS first_load_dt, max(load_dt) AS last_load_dt, count(*) AS readings
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY location_id ORDER BY load_dt) AS session FROM marked)
GROUP BY location_id, session"""

STREAM_QUALITY_MONITOR_SQL = """
SELECT date_trunc('hour', load_dt) AS hour_start, count(*) AS readings,
    count(*) FILTER (date IS NULL OR last_updated IS NULL OR temp_c IS NULL) AS incomplete,
    count(*) FILTER (condition_code NOT IN (1000, 1003, 1006, 1063, 1150, 1186)) AS unknown_conditions,
    count(*) FILTER (date < load_day) AS stale, count(*) FILTER (load_dt::DATE > load_day) AS delayed
FROM staged_current GROUP BY ALL"""

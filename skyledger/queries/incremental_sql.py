"""DuckDB reference queries for ``incremental``."""

from skyledger.queries.shared_sql import (
    ALERT,
    ALERT_COLUMNS,
    INITIAL_WATERMARK,
    ISSUE_ROWS,
    STATISTICS_COLUMNS,
    comparison,
    hottest_days_sql,
    base_after_load,
)
from skyledger.queries.warehouse_sql import (
    TEMPERATURE_COMPARISON_SQL,
    TEMPERATURE_STATISTICS_SQL,
    WEATHER_ALERTS_SQL,
)


def _watermark(column: str) -> str:
    return f"(SELECT coalesce(max({column}), {INITIAL_WATERMARK}) FROM first_run)"


WEATHER_ALERTS_INCREMENTAL_SQL = f"""
WITH first_run AS ({WEATHER_ALERTS_SQL})
SELECT *, 1 AS run_no FROM first_run
UNION ALL
SELECT {ALERT_COLUMNS}, 2 FROM {base_after_load("forecast")} WHERE {ALERT} AND date > {_watermark("date")}"""

HIGHEST_TEMPERATURE_INCREMENTAL_SQL = f"""
WITH second_run AS {hottest_days_sql(base_after_load("forecast"))}
SELECT *, 1 AS run_no FROM {hottest_days_sql("base_forecast")} ANTI JOIN second_run USING (location_id, date)
UNION ALL
SELECT *, 2 FROM second_run"""

TEMPERATURE_COMPARISON_INCREMENTAL_SQL = f"""
WITH first_run AS ({TEMPERATURE_COMPARISON_SQL})
{comparison(base_after_load("current"), base_after_load("forecast"), _watermark("forecast_date"))}"""

TEMPERATURE_STATISTICS_INCREMENTAL_SQL = f"""
WITH first_run AS ({TEMPERATURE_STATISTICS_SQL})
SELECT *, 1 AS run_no FROM first_run
UNION ALL
SELECT location_id, {STATISTICS_COLUMNS}, 2
FROM {base_after_load("forecast")} WHERE date > {_watermark("date_range_end")} GROUP BY location_id"""

SYNC_MODEL_COLUMNS_SQL = f"""
WITH first_run AS ({WEATHER_ALERTS_SQL})
SELECT location_id, date, maxtemp_c, totalprecip_mm, NULL::DOUBLE AS uv, NULL::VARCHAR AS condition_text FROM first_run
UNION ALL
SELECT location_id, date, maxtemp_c, totalprecip_mm, uv, condition_text
FROM {base_after_load("forecast")} WHERE {ALERT} AND date > {_watermark("date")}"""

HIGHEST_TEMPERATURE_BY_LOAD_TIME_SQL = f"""
WITH runs AS (FROM generate_series(TIMESTAMP '2023-12-25', TIMESTAMP '2024-02-05', INTERVAL 7 DAY) r(load_process_dt)),
seen AS (SELECT * FROM base_forecast ASOF JOIN runs ON load_dt <= load_process_dt WHERE load_dt > {INITIAL_WATERMARK})
SELECT location_id, date, maxtemp_c, load_process_dt FROM {hottest_days_sql("seen", "location_id, load_process_dt")}
QUALIFY date IS NULL OR load_process_dt = max(load_process_dt) OVER (PARTITION BY location_id, date)"""

REPLAY_ALERTS_BY_DAY_SQL = f"""
WITH first_run AS ({WEATHER_ALERTS_SQL}),
issued AS (SELECT {ALERT_COLUMNS}, load_day AS run_day FROM {ISSUE_ROWS} WHERE {ALERT} AND date > {_watermark("date")})
SELECT *, NULL::DATE AS run_day FROM first_run
UNION ALL
SELECT * FROM issued i
WHERE NOT EXISTS (
    FROM (SELECT DISTINCT run_day, date FROM issued) e WHERE e.run_day < i.run_day AND e.date >= i.date)"""

ALERTS_MISSED_BY_HIGH_WATER_SQL = f"""
WITH kept AS (SELECT location_id, date FROM ({REPLAY_ALERTS_BY_DAY_SQL}) WHERE date IS NOT NULL),
rebuilt AS (SELECT location_id, date FROM {base_after_load("forecast")} WHERE {ALERT} AND date IS NOT NULL)
SELECT *, 'missed' AS finding FROM (FROM rebuilt EXCEPT FROM kept)
UNION ALL
SELECT *, 'outdated' FROM (FROM kept EXCEPT FROM rebuilt)"""

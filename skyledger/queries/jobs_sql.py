"""DuckDB SQL equivalents of the queries in ``jobs``."""

from skyledger.functions.clock import date_range
from skyledger.queries import FIRST_DOCUMENT_DAY, LAST_DOCUMENT_DAY
from skyledger.queries.extraction_sql import (
    EXTRACT_CURRENT_SQL,
    EXTRACT_FORECAST_SQL,
    EXTRACT_LOCATION_SQL,
    OBSERVATIONS_WITH_WIND_SQL,
)
from skyledger.queries.shared_sql import (
    ALERT,
    ALERT_COLUMNS,
    INITIAL_WATERMARK,
    STATISTICS_COLUMNS,
    comparison,
    hottest_days_sql,
)
from skyledger.queries.warehouse_sql import CITY_TEMPERATURE_COMPARISON_SQL

_WEEK_FILTER = (
    f"exec_date BETWEEN DATE '{FIRST_DOCUMENT_DAY}' AND DATE '{LAST_DOCUMENT_DAY}'"
)


def _latest_delivery_records(records_sql: str, days: str = "true") -> str:
    return f"""(
        SELECT * FROM ({records_sql}) JOIN (
            SELECT doc_id, received_at FROM day_documents WHERE {days}
            QUALIFY row_number() OVER (PARTITION BY exec_date, object_name ORDER BY received_at DESC, doc_id DESC) = 1
        ) USING (doc_id))"""


def _daily_forecasts(days: str) -> str:
    return f"""(
        FROM {_latest_delivery_records(EXTRACT_FORECAST_SQL, days)}
        QUALIFY rank() OVER (PARTITION BY load_day, location_id, date ORDER BY received_at DESC, doc_id DESC) = 1)"""


def _standing(records_sql: str, keys: str = "location_id, date") -> str:
    return f"""(
        FROM {records_sql}
        QUALIFY rank() OVER (PARTITION BY {keys} ORDER BY load_day DESC, received_at DESC, doc_id DESC) = 1
            OR {keys.split(", ")[-1]} IS NULL)"""


def _daily_runs() -> str:
    """Build CTEs for the table state after each daily run, numbered from 0, each building on the previous day."""
    ctes = []
    for n, day in enumerate(date_range(FIRST_DOCUMENT_DAY, LAST_DOCUMENT_DAY)):
        select = f"SELECT DATE '{day}' AS run_day,"
        watermark = (
            f"(SELECT coalesce(max(forecast_date), {INITIAL_WATERMARK}) FROM pairs_{n - 1})"
            if n
            else INITIAL_WATERMARK
        )
        alerts_sql = f"{select} {ALERT_COLUMNS} FROM forecast_{n} WHERE {ALERT}"
        comparison_sql = f"{select} * FROM ({comparison(f'current_{n}', f'forecast_{n}', watermark)})"
        hottest_sql = f"{select} * FROM {hottest_days_sql(f'forecast_{n}')}"
        if n:
            alerts_sql += f" AND date > (SELECT coalesce(max(date), {INITIAL_WATERMARK}) FROM alerts_{n - 1})"
            alerts_sql += f" UNION ALL FROM alerts_{n - 1}"
            comparison_sql += f" UNION ALL FROM pairs_{n - 1}"
            hottest_sql += f" UNION ALL FROM hottest_{n - 1} ANTI JOIN ({hottest_sql}) USING (location_id, date)"
        base_queries = {
            kind: _standing(f"{kind}_records WHERE load_day <= DATE '{day}'")
            for kind in ("current", "forecast")
        }
        queries = base_queries | {
            "alerts": alerts_sql,
            "pairs": comparison_sql,
            "hottest": hottest_sql,
        }
        ctes += [
            f"{name}_{n} AS MATERIALIZED ({query})" for name, query in queries.items()
        ]
    return ",\n".join(ctes)


DAILY_RUN_SQL = f"""
WITH delivered AS {_daily_forecasts("exec_date = DATE '2024-03-04'")}
SELECT {ALERT_COLUMNS}
FROM (FROM base_forecast ANTI JOIN delivered USING (location_id, date) UNION ALL BY NAME FROM delivered)
WHERE {ALERT} AND date >= DATE '2024-03-04'"""

BACKFILL_RUN_SQL = f"""
WITH delivered AS {_daily_forecasts(_WEEK_FILTER)}
SELECT load_day AS run_day, location_id, {STATISTICS_COLUMNS}
FROM delivered d
WHERE date > {INITIAL_WATERMARK} AND NOT EXISTS (
    FROM (SELECT DISTINCT load_day, date FROM delivered) e WHERE e.load_day < d.load_day AND e.date >= d.date)
GROUP BY load_day, location_id"""

BACKFILL_WAREHOUSE_TABLES_SQL = f"""
WITH current_records AS MATERIALIZED {_latest_delivery_records(EXTRACT_CURRENT_SQL, _WEEK_FILTER)},
forecast_records AS MATERIALIZED {_latest_delivery_records(EXTRACT_FORECAST_SQL, _WEEK_FILTER)},
{_daily_runs()},
base_location AS {_standing(_latest_delivery_records(EXTRACT_LOCATION_SQL, _WEEK_FILTER), "location_id")},
base_current AS (FROM current_6),
base_forecast AS (FROM forecast_6)
SELECT 'weather_alerts' AS model, * FROM alerts_6
UNION ALL BY NAME SELECT 'highest_temperature' AS model, * FROM hottest_6
UNION ALL BY NAME SELECT 'temperature_comparison' AS model, * FROM pairs_6
UNION ALL BY NAME
SELECT 'city_temperature_comparison' AS model, DATE '{LAST_DOCUMENT_DAY}' AS run_day, *
FROM ({CITY_TEMPERATURE_COMPARISON_SQL})"""

LAYOUT_CHANGE_RUN_SQL = f"""
WITH delivered AS {_standing(_latest_delivery_records(OBSERVATIONS_WITH_WIND_SQL))}
SELECT location_id, date, last_updated, temp_c, temp_f, is_day, condition_text, condition_code, wind_kph
FROM (
    SELECT * REPLACE (condition_code::VARCHAR AS condition_code)
    FROM base_current ANTI JOIN delivered USING (location_id, date)
    UNION ALL BY NAME FROM delivered)"""

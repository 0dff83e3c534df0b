"""DuckDB SQL equivalents of the queries in ``reports``."""

from skyledger.queries.shared_sql import (
    ALERT,
    INITIAL_WATERMARK,
    HEAT,
    STATISTICS_COLUMNS,
    STORM,
    round2,
)
from skyledger.queries.warehouse_sql import WEATHER_ALERTS_SQL

_STATISTICS = f"""(
    SELECT location_id, {STATISTICS_COLUMNS} FROM base_forecast WHERE date > {INITIAL_WATERMARK} GROUP BY location_id, date)"""

DASHBOARD_TEMPERATURE_TREND_SQL = f"""
SELECT location_id, avg_temp_c, date_range_start FROM {_STATISTICS} ORDER BY location_id, date_range_start"""

DASHBOARD_WARMEST_RECENT_SQL = f"""
SELECT (row_number() OVER (ORDER BY avg_temperature DESC NULLS FIRST, location_id))::INT AS position, *
FROM (
    SELECT location_id, {round2("avg(avg_temp_c)")} AS avg_temperature
    FROM {_STATISTICS} WHERE date_range_start >= DATE '2024-01-28' GROUP BY location_id)
ORDER BY position LIMIT 5"""

DASHBOARD_FLUCTUATION_SQL = f"""
SELECT location_id, date_range_start, {round2("max_temp_c - min_temp_c")} AS fluctuation_c
FROM {_STATISTICS} ORDER BY location_id, date_range_start"""

DASHBOARD_HEAT_DAYS_SQL = f"""
SELECT location_id, count(*) AS heat_alert_days FROM {_STATISTICS} WHERE max_temp_c > 35
GROUP BY location_id ORDER BY heat_alert_days DESC"""

DASHBOARD_WEEK_OVER_WEEK_SQL = f"""
WITH weekly AS (
    SELECT location_id, date_trunc('week', date_range_start)::DATE AS week,
        {round2("avg(avg_temp_c)")} AS weekly_avg_temp
    FROM {_STATISTICS} GROUP BY ALL)
SELECT *, {round2("weekly_avg_temp - prev_week_temp")} AS wow_change
FROM (SELECT *, lag(weekly_avg_temp) OVER (PARTITION BY location_id ORDER BY week) AS prev_week_temp FROM weekly)
WHERE prev_week_temp IS NOT NULL"""

ALERTS_SINCE_SQL = (
    f"{WEATHER_ALERTS_SQL} AND date >= DATE '2024-02-04' ORDER BY location_id, date"
)


def _format_decimal(column: str, scale: int) -> str:
    return f"coalesce({column}::VARCHAR::DECIMAL(30, {scale})::VARCHAR, 'n/a')"


ALERT_MESSAGE_SQL = f"""
WITH due AS ({ALERTS_SINCE_SQL}),
lines(part, date, place, location_id, line) AS (
    SELECT 1, NULL::DATE, 1, '', '🌦️ *Weather Alerts Summary for 2024-02-04* 🌦️'
    UNION ALL SELECT 1, NULL, 2, '', ''
    UNION ALL SELECT DISTINCT 2, date, 1, '', '📅 *' || date || '*' FROM due
    UNION ALL SELECT 2, date, 2, location_id, '• *' || location_id || '* → ' || concat_ws(', ',
        CASE WHEN {HEAT} THEN '🔥 Heat (' || {_format_decimal("maxtemp_c", 1)} || '°C)' END,
        CASE WHEN {STORM} THEN '🌪️ Storm (🌧️ ' || {_format_decimal("totalprecip_mm", 2)} || 'mm, 💨 '
            || {_format_decimal("maxwind_kph", 2)} || ' kph)' END) FROM due
    UNION ALL SELECT DISTINCT 2, date, 3, '', '' FROM due
    UNION ALL SELECT 3, NULL, 1, '',
        if(count(*) = 0, '✅ No weather alerts detected for today.', '✅ No cities with 🔥 Extreme Heat today.')
    FROM due HAVING count(*) FILTER {HEAT} = 0)
SELECT row_number() OVER (ORDER BY part, date, place, location_id, line) AS line_no, line FROM lines ORDER BY line_no"""

ALERT_SUMMARY_BY_DAY_SQL = f"""
SELECT day::DATE AS report_date, count(location_id) AS alerts, count(*) FILTER {HEAT} AS heat_alerts,
    count(*) FILTER {STORM} AS storm_alerts, count(DISTINCT location_id) AS locations, heat_alerts > 0 AS any_heat
FROM generate_series(DATE '2023-12-18', DATE '2024-02-08', INTERVAL 1 DAY) days(day)
LEFT JOIN (FROM base_forecast WHERE {ALERT}) ON date >= day GROUP BY day"""

"""DuckDB SQL equivalents of the queries in ``quality``."""

from skyledger.queries.shared_sql import round2

_TABLES = ("base_location", "base_current", "base_forecast")


def _day_column(table: str) -> str:
    return "NULL::DATE" if table == "base_location" else "date"


def _union_all_tables(build_select) -> str:
    return " UNION ALL ".join(map(build_select, _TABLES))


def _unpivot_table(table: str) -> str:
    return f"""
        SELECT '{table}' AS table_name, row_no, location_id, batch_id, day, c.key AS column_name,
            CASE WHEN c.type = 'BOOLEAN' THEN if(c.value::BOOLEAN, '1', '0') ELSE json_extract_string(c.value, '$') END
                AS cell
        FROM (SELECT row_number() OVER () AS row_no, location_id, batch_id, {_day_column(table)} AS day, to_json(t) AS j
            FROM {table} t), json_each(j) c"""


def _last_load(table: str) -> str:
    return f"SELECT '{table}' AS table_name, max(load_dt) AS last_load_dt FROM {table}"


def _versions(table: str) -> str:
    date_filter = "true" if table == "base_location" else "date IS NOT NULL"
    return f"""
        SELECT '{table}' AS table_name, location_id, {_day_column(table)} AS date, copies
        FROM (SELECT * EXCLUDE (batch_id, load_dt), count(*) AS copies FROM {table} WHERE {date_filter} GROUP BY ALL)"""


def _column_names(table: str) -> str:
    return f"SELECT '{table}.' || column_name AS name FROM (DESCRIBE {table})"


_FAILURES = f"""
WITH cells AS MATERIALIZED ({_union_all_tables(_unpivot_table)}),
counts AS (SELECT table_name, column_name, cell, count(*) AS n FROM cells GROUP BY ALL),
known AS ({_union_all_tables(_column_names)}),
runnable AS (
    SELECT * FROM quality_rules
    WHERE table_name || '.' || column_name IN (FROM known) AND (
        test_name IN ('not_null', 'unique', 'between', 'accepted_values')
        OR test_name = 'relationships' AND parent_table || '.' || parent_column IN (FROM known))),
failures AS (
    SELECT r.rule_id, c.*
    FROM runnable r JOIN cells c USING (table_name, column_name)
    LEFT JOIN counts own ON own.table_name = c.table_name AND own.column_name = c.column_name AND own.cell = c.cell
    LEFT JOIN counts parent
        ON parent.table_name = r.parent_table AND parent.column_name = r.parent_column AND parent.cell = c.cell
    WHERE CASE WHEN c.cell IS NULL THEN test_name = 'not_null'
        WHEN test_name = 'between' THEN try_cast(c.cell AS DOUBLE) NOT BETWEEN min_value AND max_value
        WHEN test_name = 'accepted_values' THEN NOT coalesce(list_contains(accepted, c.cell), false)
        WHEN test_name = 'unique' THEN own.n > 1
        WHEN test_name = 'relationships' THEN parent.n IS NULL END)"""

BASE_QUALITY_SUITE_SQL = f"""{_FAILURES}
SELECT rule_id, table_name, column_name, test_name, failing_rows, failing_values,
    CASE WHEN failing_rows = 0 THEN 'pass' WHEN failing_rows > 0 THEN 'fail' ELSE 'error' END AS status
FROM quality_rules LEFT JOIN (
    SELECT rule_id, count(row_no) AS failing_rows, count(DISTINCT cell) AS failing_values
    FROM runnable LEFT JOIN failures USING (rule_id) GROUP BY rule_id) USING (rule_id)"""

QUALITY_FAILING_ROWS_SQL = f"""{_FAILURES}
SELECT table_name, location_id, batch_id, day AS date, list(rule_id ORDER BY rule_id) AS rule_ids
FROM failures GROUP BY table_name, row_no, location_id, batch_id, day"""

SOURCE_FRESHNESS_SQL = f"""
SELECT table_name, checked_at, last_load_dt, (epoch_us(checked_at) - epoch_us(last_load_dt)) // 1000000 AS age_seconds,
    CASE WHEN age_seconds <= 86400 THEN 'pass' WHEN age_seconds <= 172800 THEN 'warn' ELSE 'error' END AS status
FROM ({_union_all_tables(_last_load)}),
    generate_series(TIMESTAMP '2024-02-05', TIMESTAMP '2024-02-07', INTERVAL 1 DAY) checks(checked_at)"""


def _status(load_time: str) -> str:
    return f"CASE WHEN {load_time} >= '2024-02-04' THEN 'pass' WHEN {load_time} >= '2024-02-03' THEN 'warn' ELSE 'error' END"


LOCATION_FRESHNESS_SQL = f"""
SELECT *, {_status("current_load_dt")} AS current_status, {_status("forecast_load_dt")} AS forecast_status
FROM (SELECT DISTINCT location_id FROM base_location)
FULL JOIN (SELECT location_id, max(load_dt) AS current_load_dt FROM base_current GROUP BY ALL) USING (location_id)
FULL JOIN (SELECT location_id, max(load_dt) AS forecast_load_dt FROM base_forecast GROUP BY ALL) USING (location_id)"""

MISSING_DAY_RANGES_SQL = """
WITH expected AS (
    SELECT DISTINCT location_id, day::DATE AS date
    FROM base_location, generate_series(DATE '2023-12-18', DATE '2024-02-04', INTERVAL 1 DAY) days(day)),
missing AS (
    SELECT *, date - (row_number() OVER (PARTITION BY location_id ORDER BY date))::INT AS stretch
    FROM expected ANTI JOIN base_current USING (location_id, date))
SELECT location_id, min(date) AS start_date, max(date) AS end_date, count(*)::INT AS days
FROM missing GROUP BY location_id, stretch"""

ORPHAN_LOCATIONS_SQL = """
SELECT location_id, count(f) AS forecast_rows, count(c) AS current_rows,
    min(date) AS first_date, max(date) AS last_date,
    (SELECT min(load_day) FROM staged_location s WHERE s.location_id = w.location_id) AS first_staged_day
FROM (
    SELECT location_id, date, 1 AS f, NULL AS c FROM base_forecast
    UNION ALL SELECT location_id, date, NULL, 1 FROM base_current) w
WHERE location_id NOT IN (SELECT location_id FROM base_location) GROUP BY location_id"""

DUPLICATE_KEYS_SQL = f"""
SELECT table_name, location_id, date, sum(copies)::BIGINT AS row_count,
    count(*) AS versions, count(*) > 1 AS conflicting
FROM ({_union_all_tables(_versions)}) GROUP BY ALL HAVING sum(copies) > 1"""

STAGING_RECONCILIATION_SQL = """
SELECT load_day, location_id, count(DISTINCT l) AS location_batches, count(DISTINCT c) AS current_batches,
    count(DISTINCT f) AS forecast_batches
FROM (
    SELECT load_day, location_id, batch_id AS l FROM staged_location
    UNION ALL BY NAME SELECT load_day, location_id, batch_id AS c FROM staged_current
    UNION ALL BY NAME SELECT load_day, location_id, batch_id AS f FROM staged_forecast)
GROUP BY ALL HAVING least(location_batches, current_batches, forecast_batches) = 0"""

FORECAST_COLUMN_PROFILE_SQL = """
SELECT load_day, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
    count(DISTINCT value) AS distinct_count, min(value) AS min_value, max(value) AS max_value,
    avg(value) AS mean_value, stddev_samp(value) AS stddev_value
FROM staged_forecast UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    maxtemp_c, maxtemp_f, mintemp_c, mintemp_f, avgtemp_c, avgtemp_f, maxwind_mph, maxwind_kph,
    totalprecip_mm, totalprecip_in, totalsnow_cm, avgvis_km, avgvis_miles, uv))
GROUP BY ALL"""

_FILL_EXPRESSIONS = {
    "maxtemp_c": round2("(f.maxtemp_f - 32) * 5 / 9"),
    "maxtemp_f": round2("f.maxtemp_c * 9 / 5 + 32"),
    "mintemp_c": round2("(f.mintemp_f - 32) * 5 / 9"),
    "mintemp_f": round2("f.mintemp_c * 9 / 5 + 32"),
    "avgtemp_c": round2(
        "coalesce((f.avgtemp_f - 32) * 5 / 9, (f.maxtemp_c + f.mintemp_c) / 2)"
    ),
    "avgtemp_f": round2(
        "coalesce(f.avgtemp_c * 9 / 5 + 32, (f.maxtemp_f + f.mintemp_f) / 2)"
    ),
    "maxwind_mph": round2("f.maxwind_kph / 1.60934"),
    "maxwind_kph": round2("f.maxwind_mph * 1.60934"),
    "totalprecip_mm": round2("f.totalprecip_in * 25.4"),
    "totalprecip_in": round2("f.totalprecip_mm / 25.4"),
    "avgvis_km": round2("f.avgvis_miles / 0.621371"),
    "avgvis_miles": round2("f.avgvis_km * 0.621371"),
    "daily_will_it_rain": "(f.totalprecip_mm > 0)",
    "daily_will_it_snow": "(f.totalsnow_cm > 0)",
}
_REPAIRED_COLUMNS = ",\n".join(
    f"coalesce(f.{name}, {expr}) AS {name}" for name, expr in _FILL_EXPRESSIONS.items()
)
_REPAIRED_CELLS = " + ".join(
    f"(f.{name} IS NULL AND {expr} IS NOT NULL)::INT"
    for name, expr in _FILL_EXPRESSIONS.items()
)

REPAIR_UNIT_COLUMNS_SQL = f"""
SELECT location_id, date, {_REPAIRED_COLUMNS}, {_REPAIRED_CELLS} AS repaired FROM base_forecast f"""

UNIT_DISAGREEMENTS_SQL = " UNION ALL ".join(
    f"""SELECT location_id, date, batch_id, '{column}' AS column_name, {column} AS stated, {round2(expected)} AS expected
    FROM base_forecast WHERE abs({column} - ({expected})) > 0.005 * (1 + {factor}) + 1e-9"""
    for column, expected, factor in [
        ("maxtemp_f", "maxtemp_c * 9 / 5 + 32", "9 / 5"),
        ("mintemp_f", "mintemp_c * 9 / 5 + 32", "9 / 5"),
        ("avgtemp_f", "avgtemp_c * 9 / 5 + 32", "9 / 5"),
        ("maxwind_kph", "maxwind_mph * 1.60934", "1.60934"),
        ("totalprecip_in", "totalprecip_mm / 25.4", "1 / 25.4"),
        ("avgvis_miles", "avgvis_km * 0.621371", "0.621371"),
    ]
)

LOOKALIKE_LOCATIONS_SQL = """
SELECT location_id, min(location_id) OVER alike AS first_id, count(*) OVER alike AS spellings
FROM (SELECT DISTINCT location_id FROM base_location)
WINDOW alike AS (PARTITION BY lower(strip_accents(trim(location_id)))) QUALIFY spellings > 1"""

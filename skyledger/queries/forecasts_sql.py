"""DuckDB reference queries for ``forecasts``."""

from skyledger.queries.shared_sql import (
    HEAT,
    ISSUE_ROWS,
    NEIGHBOURS,
    OBSERVATIONS,
    LATEST_LOCATIONS,
    STAGED_OBSERVATIONS,
    STORM,
    round2,
)

_DAILY_HIGHS = """(
    SELECT location_id, date, max(maxtemp_c) AS maxtemp_c FROM base_forecast
    WHERE date NOTNULL AND maxtemp_c NOTNULL GROUP BY ALL)"""

FORECAST_ACCURACY_BY_LEAD_SQL = f"""
WITH issues AS (
    SELECT location_id, date, (date - load_day)::INT AS lead_days, avg(avgtemp_c) AS value
    FROM {ISSUE_ROWS} GROUP BY ALL)
SELECT country, lead_days, count(*) AS pairs, avg(value - temp_c) AS bias_c, avg(abs(value - temp_c)) AS mae_c,
    sqrt(avg((value - temp_c) ^ 2)) AS rmse_c
FROM issues JOIN {STAGED_OBSERVATIONS} USING (location_id, date) LEFT JOIN {LATEST_LOCATIONS} USING (location_id)
WHERE lead_days BETWEEN 0 AND 2 AND value NOTNULL AND temp_c NOTNULL GROUP BY ALL"""

FORECAST_REVISIONS_SQL = f"""
WITH issues AS (SELECT location_id, date, load_day, max(maxtemp_c) AS maxtemp_c FROM {ISSUE_ROWS} GROUP BY ALL),
steps AS (
    SELECT location_id, date, load_day, lag(load_day) OVER w AS previous_load_day,
        maxtemp_c, lag(maxtemp_c) OVER w AS previous_maxtemp_c
    FROM issues WINDOW w AS (PARTITION BY location_id, date ORDER BY load_day))
SELECT *, {round2("maxtemp_c - previous_maxtemp_c")} AS change_c,
    CASE WHEN change_c IS NULL THEN NULL WHEN maxtemp_c > 35 AND previous_maxtemp_c <= 35 THEN 'raised'
        WHEN maxtemp_c <= 35 AND previous_maxtemp_c > 35 THEN 'withdrawn' ELSE 'same' END AS heat_change
FROM steps WHERE previous_load_day NOTNULL"""

ALERT_RELIABILITY_BY_LEAD_SQL = f"""
WITH calls AS (
    SELECT location_id, date, (date - load_day)::INT AS lead_days, kind,
        coalesce(bool_or(if(kind = 'heat', {HEAT}, {STORM})), false) AS raised
    FROM {ISSUE_ROWS}, (VALUES ('heat'), ('storm')) kinds(kind) GROUP BY ALL)
SELECT kind, early.lead_days, count(*) AS city_days, count(*) FILTER (early.raised AND late.raised) AS confirmed,
    count(*) FILTER (early.raised AND NOT late.raised) AS withdrawn,
    count(*) FILTER (late.raised AND NOT early.raised) AS unannounced
FROM calls early JOIN calls late USING (location_id, date, kind)
WHERE early.lead_days > 0 AND late.lead_days = 0 GROUP BY ALL"""

CONDITION_CONFUSION_SQL = f"""
SELECT *, pairs / sum(pairs) OVER (PARTITION BY forecast_code) AS share
FROM (
    SELECT f.condition_code AS forecast_code, o.condition_code AS observed_code, count(*) AS pairs
    FROM base_forecast f JOIN {OBSERVATIONS} o USING (location_id, date)
    WHERE f.condition_code NOTNULL AND o.condition_code NOTNULL GROUP BY ALL)"""

RAIN_CHANCE_CALIBRATION_SQL = f"""
SELECT least(floor(chance / 10) * 10, 90)::INT AS chance_bin, count(*) AS pairs, avg(chance / 100) AS mean_chance,
    avg(outcome) AS rain_share, avg((chance / 100 - outcome) ^ 2) AS brier_score
FROM (
    SELECT daily_chance_of_rain AS chance, (o.condition_code IN (1063, 1150, 1186))::INT AS outcome
    FROM base_forecast JOIN {OBSERVATIONS} o USING (location_id, date)
    WHERE daily_chance_of_rain BETWEEN 0 AND 100 AND o.condition_code IN (1000, 1003, 1006, 1063, 1150, 1186))
GROUP BY ALL"""

HEAT_WAVES_SQL = f"""
SELECT location_id, min(date) AS start_date, max(date) AS end_date, count(*)::INT AS days,
    max(maxtemp_c) AS peak_temp_c, first(date ORDER BY maxtemp_c DESC, date) AS peak_date
FROM (
    SELECT *, date - (row_number() OVER (PARTITION BY location_id ORDER BY date))::INT AS stretch
    FROM {_DAILY_HIGHS} WHERE {HEAT})
GROUP BY location_id, stretch HAVING count(*) >= 3"""

ALERT_ROLLUP_SQL = f"""
WITH days AS (
    SELECT location_id, date, date_trunc('week', date)::DATE AS week, bool_or({HEAT}) AS heat, bool_or({STORM}) AS storm
    FROM base_forecast WHERE date NOTNULL GROUP BY ALL)
SELECT week, CASE grouping(country, region) WHEN 0 THEN 'region' WHEN 1 THEN 'country' ELSE 'all' END AS level,
    country, region, count(*) AS city_days, count(*) FILTER (heat) AS heat_days, count(*) FILTER (storm) AS storm_days,
    count(DISTINCT location_id) FILTER (heat OR storm) AS alerted_locations
FROM days LEFT JOIN {LATEST_LOCATIONS} USING (location_id) GROUP BY week, ROLLUP (country, region)"""

HOTTEST_LOCATIONS_BY_COUNTRY_SQL = f"""
SELECT country, date,
    (row_number() OVER (PARTITION BY country, date ORDER BY maxtemp_c DESC, location_id))::INT AS position,
    location_id, maxtemp_c
FROM {_DAILY_HIGHS} JOIN {LATEST_LOCATIONS} USING (location_id) WHERE country NOTNULL QUALIFY position <= 3"""

STORM_SYSTEMS_SQL = f"""
WITH RECURSIVE days AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY date, location_id) AS node
    FROM (SELECT DISTINCT location_id, date FROM base_forecast WHERE {STORM} AND date NOTNULL)),
links AS MATERIALIZED (
    SELECT a.node, b.node AS other FROM days a JOIN days b USING (location_id) WHERE abs(a.date - b.date) = 1
    UNION ALL
    SELECT a.node, b.node FROM days a JOIN {NEIGHBOURS} USING (location_id)
    JOIN days b ON b.location_id = neighbour_id AND b.date = a.date),
reached AS (
    SELECT node, node AS origin FROM days
    UNION
    SELECT other, origin FROM reached JOIN links USING (node) WHERE origin < other)
SELECT min(date) AS start_date, arg_min(location_id, node) AS first_location_id, max(date) AS end_date,
    count(*) AS storm_days, count(DISTINCT location_id) AS locations
FROM days JOIN (SELECT node, min(origin) AS origin FROM reached GROUP BY node) USING (node) GROUP BY origin"""

"""DuckDB SQL equivalents of the queries in ``observations``."""

from skyledger.queries.shared_sql import (
    ALERT,
    NEIGHBOURS,
    LATEST_LOAD_ORDER,
    LATEST_LOCATIONS,
    TEMPERATURES,
    snap_to_zero,
)

STUCK_SENSORS_SQL = f"""
SELECT location_id, min(date) AS start_date, max(date) AS end_date, count(*)::INT AS days, temp_c
FROM (
    SELECT *, date - (row_number() OVER (PARTITION BY location_id, temp_c ORDER BY date))::INT AS stretch
    FROM {TEMPERATURES})
GROUP BY location_id, temp_c, stretch HAVING count(*) >= 4"""

NEIGHBOUR_TEMPERATURE_CHECK_SQL = f"""
WITH readings AS (
    SELECT t.* FROM {TEMPERATURES} t JOIN {LATEST_LOCATIONS} USING (location_id) WHERE latitude NOTNULL AND longitude NOTNULL),
around AS (
    SELECT n.location_id, date, count(*) AS n, median(temp_c) AS median_temp_c
    FROM {NEIGHBOURS} n JOIN readings r ON r.location_id = neighbour_id GROUP BY ALL)
SELECT location_id, date, temp_c, coalesce(n, 0) AS neighbours, median_temp_c,
    coalesce(n >= 3 AND round(abs(temp_c - median_temp_c), 6) > 8, false) AS suspect
FROM readings LEFT JOIN around USING (location_id, date)"""

ROLLING_TEMPERATURE_ANOMALIES_SQL = f"""
SELECT t.location_id, t.date, t.temp_c, count(b.temp_c)::INT AS baseline_days,
    {snap_to_zero("avg(b.temp_c)")} AS baseline_mean_c,
    CASE WHEN count(b.temp_c) >= 7 AND min(b.temp_c) < max(b.temp_c)
        THEN {snap_to_zero("(t.temp_c - avg(b.temp_c)) / stddev_samp(b.temp_c)")} END AS z_score
FROM {TEMPERATURES} t LEFT JOIN {TEMPERATURES} b
    ON b.location_id = t.location_id AND b.date BETWEEN t.date - 14 AND t.date - 1
GROUP BY t.location_id, t.date, t.temp_c"""

SMOOTHED_TEMPERATURE_SQL = f"""
WITH RECURSIVE series AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY date) AS n FROM {TEMPERATURES}),
smoothed AS (
    SELECT *, temp_c AS level FROM series WHERE n = 1
    UNION ALL
    SELECT s.*, 0.3::DOUBLE * s.temp_c + 0.7::DOUBLE * p.level
    FROM smoothed p JOIN series s ON s.location_id = p.location_id AND s.n = p.n + 1)
SELECT location_id, date, temp_c, {snap_to_zero("level")} AS smoothed_c FROM smoothed"""

FILL_MISSING_TEMPERATURES_SQL = f"""
WITH spans AS (
    SELECT *, lead(date) OVER w - date AS span, lead(temp_c) OVER w AS next_temp_c
    FROM {TEMPERATURES} WINDOW w AS (PARTITION BY location_id ORDER BY date))
SELECT location_id, date, temp_c, false AS filled FROM spans
UNION ALL
SELECT location_id, date + step::INT, {snap_to_zero("temp_c + (next_temp_c - temp_c) * step / span")}, true
FROM spans, range(1, 8) steps(step) WHERE step < span AND span <= 8"""


def _grid_fill_step(step: int) -> str:
    return f"""
        map_{step} AS MATERIALIZED (
            FROM map_{step - 1} UNION ALL
            SELECT date, cell_lat, cell_lon, avg(temp_c), {step}
            FROM (
                SELECT date, (cell_lat + north)::INT AS cell_lat,
                    ((cell_lon + east + 540) % 360 - 180)::INT AS cell_lon, temp_c
                FROM map_{step - 1}, range(-1, 2) a(north), range(-1, 2) b(east))
            ANTI JOIN map_{step - 1} USING (date, cell_lat, cell_lon)
            WHERE cell_lat BETWEEN -90 AND 89 GROUP BY date, cell_lat, cell_lon)"""


TEMPERATURE_GRID_FILL_SQL = f"""
WITH map_0 AS MATERIALIZED (
    SELECT date, least(floor(latitude), 89)::INT AS cell_lat,
        if(longitude = 180, -180, floor(longitude))::INT AS cell_lon,
        avg(temp_c) AS temp_c, 0 AS round_no
    FROM {TEMPERATURES} JOIN {LATEST_LOCATIONS} USING (location_id)
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 GROUP BY ALL),
{_grid_fill_step(1)}, {_grid_fill_step(2)}, {_grid_fill_step(3)}
SELECT * REPLACE ({snap_to_zero("temp_c")} AS temp_c) FROM map_3"""

LOCATION_HISTORY_SQL = f"""
WITH snapshots AS (
    SELECT *, struct_pack(name, region, country, latitude, longitude, timezone_id) AS state FROM staged_location
    QUALIFY row_number() OVER (PARTITION BY location_id, load_day ORDER BY {LATEST_LOAD_ORDER}) = 1),
changes AS (
    SELECT * FROM snapshots QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY location_id ORDER BY load_day))
SELECT location_id, (row_number() OVER w)::INT AS version_no, name, region, country, latitude, longitude, timezone_id,
    load_day AS valid_from, lead(load_day) OVER w AS valid_to
FROM changes WINDOW w AS (PARTITION BY location_id ORDER BY load_day)"""

CITY_OUTLOOK_SQL = f"""
WITH observed AS (
    SELECT location_id, date AS observed_date, temp_c FROM base_current WHERE date <= '2024-02-04' AND temp_c NOTNULL
    QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY date DESC, {LATEST_LOAD_ORDER}) = 1),
ahead AS (
    SELECT location_id, bool_or({ALERT}) AS alerting,
        max(maxtemp_c) FILTER (date = '2024-02-04') AS high_today_c,
        max(maxtemp_c) FILTER (date = '2024-02-05') AS high_tomorrow_c,
        max(maxtemp_c) FILTER (date = '2024-02-06') AS high_day_after_c
    FROM base_forecast WHERE date BETWEEN '2024-02-04' AND '2024-02-06' GROUP BY location_id)
SELECT location_id, name, country, observed_date, temp_c, high_today_c, high_tomorrow_c, high_day_after_c,
    coalesce(alerting, false) AS any_alert
FROM {LATEST_LOCATIONS} LEFT JOIN observed USING (location_id) LEFT JOIN ahead USING (location_id)"""

"""DuckDB reference queries for the ``estimates`` results that are exact."""

from skyledger.queries.shared_sql import OBSERVATIONS, LATEST_LOCATIONS

CONDITION_OUTLOOK_SQL = f"""
WITH RECURSIVE codes(code) AS (VALUES (1000), (1003), (1006), (1063), (1150), (1186)),
kept AS MATERIALIZED (
    SELECT location_id, country, date, condition_code FROM {OBSERVATIONS} JOIN {LATEST_LOCATIONS} USING (location_id)
    WHERE condition_code IN (FROM codes) AND country NOTNULL),
moves AS (
    SELECT a.country, a.condition_code AS from_code, b.condition_code AS to_code, count(*) AS n
    FROM kept a JOIN kept b ON a.location_id = b.location_id AND b.date = a.date + 1 GROUP BY ALL),
one_day AS MATERIALIZED (
    SELECT country, from_code, to_code,
        coalesce(coalesce(n, 0) / sum(n) OVER (PARTITION BY country, from_code), (from_code = to_code)::DOUBLE)
            AS chance
    FROM (SELECT DISTINCT country, a.code AS from_code, b.code AS to_code FROM moves, codes a, codes b)
    LEFT JOIN moves USING (country, from_code, to_code)),
outlook AS (
    SELECT country, from_code, to_code, 1 AS days_ahead, chance AS probability FROM one_day
    UNION ALL
    SELECT o.country, o.from_code, s.to_code, days_ahead + 1, sum(probability * chance)
    FROM outlook o JOIN one_day s ON s.country = o.country AND s.from_code = o.to_code
    WHERE days_ahead < 7 GROUP BY ALL)
SELECT * FROM outlook"""

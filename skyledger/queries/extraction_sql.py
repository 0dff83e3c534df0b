"""DuckDB reference queries for ``extraction``."""

_NUMERIC_TYPES = "('UBIGINT', 'BIGINT', 'DOUBLE')"
_DATE_PATTERN = r"\d{4}-\d\d?-\d\d?"
_MINUTE_PATTERN = _DATE_PATTERN + r" ([01]?\d|2[0-3]):[0-5]?\d"


def _json_type(source: str, path: str) -> str:
    return f"coalesce(json_type({source}, '$.{path}'), 'ABSENT')"


def _json_string(source: str, path: str) -> str:
    return f"json_extract_string({source}, '$.{path}')"


def _text(source: str, path: str) -> str:
    return f"CASE WHEN {_json_type(source, path)} IN ('VARCHAR', 'UBIGINT', 'BIGINT') THEN {_json_string(source, path)} END"


def _extract_double(source: str, path: str) -> str:
    raw = _json_string(source, path)
    is_decimal = (
        rf"regexp_full_match({raw}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')"
    )
    return f"CASE WHEN {is_decimal} AND isfinite(try_cast({raw} AS DOUBLE)) THEN try_cast({raw} AS DOUBLE) END"


def _extract_integer(source: str, path: str) -> str:
    raw = _json_string(source, path)
    return rf"""CASE WHEN {_json_type(source, path)} IN {_NUMERIC_TYPES} OR regexp_full_match({raw}, ' *[+-]?\d+ *')
        THEN try_cast(trunc(try_cast({raw} AS DOUBLE)) AS INT) END"""


def _extract_boolean(source: str, path: str) -> str:
    json_type = _json_type(source, path)
    raw = _json_string(source, path)
    return f"""CASE WHEN {json_type} = 'BOOLEAN' THEN {raw} = 'true' WHEN {json_type} = 'VARCHAR' THEN trim({raw}, '0') <> ''
        WHEN {json_type} IN {_NUMERIC_TYPES} THEN try_cast({raw} AS DOUBLE) <> 0 END"""


def _parse_timestamp(text: str, pattern: str, time_format: str) -> str:
    is_valid = f"regexp_full_match({text}, '{pattern}') AND {text} >= '0001'"
    return f"CASE WHEN {is_valid} THEN try_strptime({text}, '{time_format}') END"


def _parse_date(text: str) -> str:
    return f"({_parse_timestamp(text, _DATE_PATTERN, '%Y-%m-%d')})::DATE"


def _parse_minute_timestamp(text: str) -> str:
    return _parse_timestamp(text, _MINUTE_PATTERN, "%Y-%m-%d %H:%M")


def _parse_second_timestamp(text: str) -> str:
    return _parse_timestamp(text, _MINUTE_PATTERN + r":[0-5]?\d", "%Y-%m-%d %H:%M:%S")


def _within(value: str, low: float, high: float) -> str:
    return f"CASE WHEN ({value}) BETWEEN {low} AND {high} THEN {value} END"


def _extract_temperature(source: str, path: str) -> str:
    limits = (-89.2, 56.7) if path.endswith("_c") else (-128.6, 134)
    return _within(_extract_double(source, path), *limits)


def _section_ok(path: str) -> str:
    return f"{_json_type('entry', path)} IN ('ABSENT', 'NULL', 'OBJECT')"


def _day_values(extractor, *names: str) -> str:
    return ",\n".join(
        f"{extractor('element', 'day.' + name)} AS {name}" for name in names
    )


_BODY_KIND = "CASE WHEN json_valid(body) THEN json_type(body) END"
_LOCATION_OK = _section_ok("location")
_CURRENT_OK = f"({_section_ok('current')} AND {_section_ok('current.condition')})"
_FORECAST_DAYS = "coalesce(json_extract(entry, '$.forecast.forecastday[*]'), [])"
_FORECAST_OK = f"""({_json_type("entry", "forecast")} IN ('ABSENT', 'OBJECT')
    AND {_json_type("entry", "forecast.forecastday")} IN ('ABSENT', 'ARRAY')
    AND len([1 FOR kind IN json_type(entry, '$.forecast.forecastday[*]') IF kind <> 'OBJECT']) = 0)"""
_UPDATED = _json_string("entry", "current.last_updated")

_MEMBERS = f"""(
    SELECT doc_id, feed_id, exec_date, received_at, m.key AS location_id, m.value AS entry, m.type AS kind
    FROM day_documents, json_each(CASE WHEN {_BODY_KIND} = 'OBJECT' THEN body ELSE '{{}}' END) m)"""
_ENTRIES = f"(SELECT * FROM {_MEMBERS} WHERE location_id <> '' AND kind = 'OBJECT')"
_ELEMENTS = f"""(
    SELECT * FROM (
        SELECT doc_id, exec_date, location_id, unnest(days) AS element, generate_subscripts(days, 1) - 1 AS day_index
        FROM (SELECT *, {_FORECAST_DAYS} AS days FROM {_ENTRIES}))
    WHERE json_type(element) = 'OBJECT')"""

_OBSERVATION = f"""doc_id, exec_date AS load_day, location_id,
    {_parse_date(f"split_part({_UPDATED}, ' ', 1)")} AS date,
    {_parse_minute_timestamp(_UPDATED)} AS last_updated,
    {_extract_temperature("entry", "current.temp_c")} AS temp_c,
    {_extract_temperature("entry", "current.temp_f")} AS temp_f,
    {_extract_boolean("entry", "current.is_day")} AS is_day,
    {_text("entry", "current.condition.text")} AS condition_text"""

EXTRACT_CURRENT_SQL = f"""
SELECT {_OBSERVATION}, {_extract_integer("entry", "current.condition.code")} AS condition_code
FROM {_ENTRIES} WHERE {_CURRENT_OK}"""

OBSERVATIONS_WITH_WIND_SQL = f"""
SELECT {_OBSERVATION}, {_text("entry", "current.condition.code")} AS condition_code,
    {_extract_double("entry", "current.wind_kph")} AS wind_kph
FROM {_ENTRIES} WHERE {_CURRENT_OK}"""

EXTRACT_LOCATION_SQL = rf"""
SELECT doc_id, exec_date AS load_day, location_id,
    {_text("entry", "location.name")} AS name,
    {_text("entry", "location.region")} AS region,
    {_text("entry", "location.country")} AS country,
    {_within(_extract_double("entry", "location.lat"), -90, 90)} AS latitude,
    {_within(_extract_double("entry", "location.lon"), -180, 180)} AS longitude,
    CASE WHEN regexp_matches({_json_string("entry", "location.tz_id")}, '[^\s\pZ]') THEN {_text("entry", "location.tz_id")} END
        AS timezone_id,
    {_extract_integer("entry", "location.localtime_epoch")} AS localtime_epoch,
    {_parse_minute_timestamp(_json_string("entry", "location.localtime"))} AS "localtime"
FROM {_ENTRIES} WHERE {_LOCATION_OK}"""

EXTRACT_FORECAST_SQL = f"""
SELECT doc_id, exec_date AS load_day, day_index::INT AS day_index, location_id,
    {_parse_date(_json_string("element", "date"))} AS date,
    {_extract_integer("element", "date_epoch")} AS date_epoch,
    {_day_values(_extract_temperature, "maxtemp_c", "maxtemp_f", "mintemp_c", "mintemp_f", "avgtemp_c", "avgtemp_f")},
    {_day_values(_extract_double, "maxwind_mph", "maxwind_kph", "totalprecip_mm", "totalprecip_in", "totalsnow_cm")},
    {_day_values(_extract_double, "avgvis_km", "avgvis_miles")},
    {_within(_extract_integer("element", "day.avghumidity"), 0, 100)} AS avghumidity,
    {_day_values(_extract_boolean, "daily_will_it_rain")}, {_day_values(_extract_integer, "daily_chance_of_rain")},
    {_day_values(_extract_boolean, "daily_will_it_snow")}, {_day_values(_extract_integer, "daily_chance_of_snow")},
    {_text("element", "day.condition.text")} AS condition_text,
    {_extract_integer("element", "day.condition.code")} AS condition_code,
    {_day_values(_extract_double, "uv")}
FROM {_ELEMENTS}"""

STAGE_DOCUMENTS_STRICT_SQL = f"""
WITH last_deliveries AS (
    SELECT * FROM day_documents
    QUALIFY row_number() OVER (PARTITION BY object_name ORDER BY received_at DESC, doc_id DESC) = 1),
sizes AS (
    SELECT doc_id, [
        if(bool_and({_LOCATION_OK}), count(*), 0),
        if(bool_and({_CURRENT_OK}), count(*), 0),
        if(bool_and({_FORECAST_OK}), sum(len({_FORECAST_DAYS})), 0)] AS sizes
    FROM {_MEMBERS} GROUP BY doc_id HAVING bool_and(location_id <> '' AND kind = 'OBJECT')),
verdicts AS (
    SELECT doc_id, object_name, exec_date, unnest(['location', 'current', 'forecast']) AS table_name,
        unnest(coalesce(sizes, [0, 0, 0]))::BIGINT AS staged_rows
    FROM last_deliveries LEFT JOIN sizes USING (doc_id))
SELECT doc_id, object_name, table_name, if(staged_rows > 0, 'staged', 'failed') AS status, staged_rows,
    CASE WHEN staged_rows > 0 THEN table_name || strftime(exec_date, '/%Y/%m/%d') END AS folder
FROM verdicts"""

EXTRACT_BY_CONFIG_SQL = rf"""
WITH found AS (
    SELECT s.*, json_extract(entry, '$.' || mapping) AS found FROM column_specs s, {_ENTRIES}
    WHERE NOT contains(mapping, '[]')
    UNION ALL
    SELECT s.*, json_extract(element, '$' || split_part(mapping, '[]', 2)) FROM column_specs s, {_ELEMENTS}
    WHERE contains(mapping, '[]')),
boxed AS (
    SELECT *, json_object('v', CASE WHEN transformation = 'extract_date' AND json_type(found) = 'VARCHAR'
        THEN to_json(split_part(json_extract_string(found, '$'), ' ', 1)) ELSE found END) AS box
    FROM found),
converted AS (
    SELECT spec_id, validation, {_json_type("box", "v")} = 'NULL' AS is_missing, CASE data_type
        WHEN 'STRING' THEN {_text("box", "v")}
        WHEN 'FLOAT' THEN ({_extract_double("box", "v")})::VARCHAR
        WHEN 'INTEGER' THEN ({_extract_integer("box", "v")})::VARCHAR
        WHEN 'BOOLEAN' THEN ({_extract_boolean("box", "v")})::VARCHAR
        WHEN 'DATE' THEN {_parse_date(_json_string("box", "v"))}::VARCHAR
        WHEN 'DATETIME' THEN ({_parse_minute_timestamp(_json_string("box", "v"))})::VARCHAR
        WHEN 'TIMESTAMP' THEN ({_parse_second_timestamp(_json_string("box", "v"))})::VARCHAR END AS value
    FROM boxed),
outcomes AS (
    SELECT spec_id, CASE WHEN is_missing THEN 'missing' WHEN value IS NULL THEN 'unconvertible'
        WHEN CASE validation
            WHEN 'latitude' THEN try_cast(value AS DOUBLE) NOT BETWEEN -90 AND 90
            WHEN 'longitude' THEN try_cast(value AS DOUBLE) NOT BETWEEN -180 AND 180
            WHEN 'celsius' THEN try_cast(value AS DOUBLE) NOT BETWEEN -89.2 AND 56.7
            WHEN 'fahrenheit' THEN try_cast(value AS DOUBLE) NOT BETWEEN -128.6 AND 134
            WHEN 'humidity' THEN try_cast(value AS DOUBLE) NOT BETWEEN 0 AND 100
            WHEN 'timezone' THEN NOT regexp_matches(value, '[^\s\pZ]') END THEN 'invalid'
        ELSE 'kept' END AS outcome
    FROM converted)
SELECT spec_id, table_name, column_name, count(outcome) AS records,
    count(*) FILTER (outcome = 'missing') AS missing, count(*) FILTER (outcome = 'unconvertible') AS unconvertible,
    count(*) FILTER (outcome = 'invalid') AS invalid, count(*) FILTER (outcome = 'kept') AS kept
FROM column_specs LEFT JOIN outcomes USING (spec_id) GROUP BY ALL"""

DOCUMENT_QUARANTINE_SQL = f"""
SELECT * FROM (
    SELECT doc_id, feed_id, exec_date, NULL::VARCHAR AS entry_key,
        CASE WHEN {_BODY_KIND} IS NULL THEN 'malformed' WHEN {_BODY_KIND} <> 'OBJECT' THEN 'not_object'
            WHEN len(json_keys(body)) = 0 THEN 'empty' END AS reason
    FROM day_documents
    UNION ALL
    SELECT doc_id, feed_id, exec_date, location_id,
        CASE WHEN location_id = '' THEN 'empty_key' WHEN kind <> 'OBJECT' THEN 'entry_not_object'
            WHEN NOT {_LOCATION_OK} THEN 'bad_location' WHEN NOT {_CURRENT_OK} THEN 'bad_current'
            WHEN NOT {_FORECAST_OK} THEN 'bad_forecast' END
    FROM {_MEMBERS})
WHERE reason IS NOT NULL"""

TIMESTAMP_CONSISTENCY_SQL = f"""
SELECT doc_id, location_id,
    abs(date_diff('minute', {_parse_minute_timestamp(_json_string("entry", "location.localtime"))}, {_parse_minute_timestamp(_UPDATED)})) AS gap_minutes,
    coalesce(gap_minutes < 15, false) AS consistent
FROM {_ENTRIES}"""

STAGING_DAY_FROM_CONTENT_SQL = f"""
WITH parsed AS (
    SELECT exec_date, {_parse_second_timestamp(_UPDATED)} AS s, {_parse_minute_timestamp(_UPDATED)} AS m, {_parse_date(_UPDATED)} AS d FROM {_ENTRIES}),
named AS (
    SELECT exec_date, coalesce(s::DATE, m::DATE, d) AS content_day,
        CASE WHEN s NOTNULL THEN 'seconds' WHEN m NOTNULL THEN 'minutes' WHEN d NOTNULL THEN 'day' ELSE 'unknown' END
            AS time_format
    FROM parsed)
SELECT exec_date, time_format, content_day, strftime(content_day, 'current/%Y/%m/%d') AS folder,
    content_day <> exec_date AS misfiled, count(*) AS entries
FROM named GROUP BY ALL"""

DOCUMENT_SCHEMA_DRIFT_SQL = f"""
WITH RECURSIVE nodes AS (
    SELECT doc_id, exec_date, m.key AS path, m.value AS node, m.type AS kind FROM {_ENTRIES}, json_each(entry) m
    UNION ALL
    SELECT doc_id, exec_date, n.path || if(n.kind = 'ARRAY', '[]', '.' || m.key), m.value, m.type
    FROM (SELECT * FROM nodes WHERE kind IN ('OBJECT', 'ARRAY')) n, json_each(n.node) m)
SELECT path, CASE WHEN kind IN {_NUMERIC_TYPES} THEN 'number' WHEN kind = 'VARCHAR' THEN 'string' ELSE lower(kind) END
        AS json_kind,
    count(*) AS occurrences, count(DISTINCT doc_id) AS doc_count,
        min(exec_date) AS first_day, max(exec_date) AS last_day
FROM nodes GROUP BY ALL"""

FEED_DELIVERY_REPORT_SQL = f"""
WITH days AS (
    SELECT feed_id, count(*) AS deliveries, min(received_at)::DATE - exec_date AS delay,
        last(doc_id IN (SELECT doc_id FROM {_ENTRIES}) ORDER BY received_at, doc_id) AS usable
    FROM day_documents WHERE exec_date BETWEEN '2024-03-04' AND '2024-03-10' GROUP BY feed_id, exec_date)
SELECT feed_id, 7 - count(deliveries) AS missing_days, count(*) FILTER (delay > 0) AS late_days,
    count(*) FILTER (NOT usable) AS unusable_days, coalesce(sum(deliveries - 1), 0)::BIGINT AS redeliveries,
    max(delay)::INT AS longest_delay_days
FROM (SELECT DISTINCT feed_id FROM day_documents) LEFT JOIN days USING (feed_id) GROUP BY feed_id"""

REDELIVERY_CHANGES_SQL = f"""
WITH compared AS (
    SELECT object_name, doc_id,
        row_number() OVER (PARTITION BY object_name ORDER BY received_at DESC, doc_id DESC) AS age
    FROM day_documents SEMI JOIN {_ENTRIES} USING (doc_id)
    QUALIFY age <= 2 AND count(*) OVER (PARTITION BY object_name) > 1),
contents AS (
    SELECT object_name, location_id, age, list_sort(list(t.fullkey || ' ' || CASE
        WHEN t.type IN {_NUMERIC_TYPES} THEN t.value::DOUBLE::VARCHAR
        WHEN t.type IN ('VARCHAR', 'BOOLEAN') THEN t.value::VARCHAR
        ELSE t.type END)) AS content
    FROM {_ENTRIES} JOIN compared USING (doc_id), json_tree(entry) t GROUP BY ALL)
SELECT object_name, location_id,
    CASE WHEN earlier.age IS NULL THEN 'added' WHEN later.age IS NULL THEN 'dropped' ELSE 'changed' END AS change
FROM (FROM contents WHERE age = 1) later
FULL JOIN (FROM contents WHERE age = 2) earlier USING (object_name, location_id)
WHERE later.content IS DISTINCT FROM earlier.content
UNION ALL
SELECT object_name, NULL, 'unusable' FROM day_documents GROUP BY object_name
HAVING count(*) > 1 AND NOT last(doc_id IN (SELECT doc_id FROM {_ENTRIES}) ORDER BY received_at, doc_id)"""

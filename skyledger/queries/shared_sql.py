"""DuckDB SQL fragments shared by the ``*_sql`` modules."""

HEAT = "(maxtemp_c > 35)"
STORM = "(totalprecip_mm > 20 OR maxwind_kph > 15)"
ALERT = f"({HEAT} OR {STORM})"
ALERT_COLUMNS = f"""location_id, date, maxtemp_c, totalprecip_mm, maxwind_kph,
    {HEAT} AS alert_extreme_heat, {STORM} AS alert_storm"""

INITIAL_WATERMARK = "DATE '2000-01-01'"
LATEST_LOAD_ORDER = "load_dt DESC, batch_id DESC"
LATEST_BATCH_ORDER = f"load_day DESC, {LATEST_LOAD_ORDER}"

LATEST_LOCATIONS = f"""(
    SELECT * FROM base_location QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY {LATEST_LOAD_ORDER}) = 1)"""

OBSERVATIONS = f"""(
    SELECT * FROM base_current WHERE date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY location_id, date ORDER BY {LATEST_LOAD_ORDER}) = 1)"""

TEMPERATURES = (
    f"(SELECT location_id, date, temp_c FROM {OBSERVATIONS} WHERE temp_c IS NOT NULL)"
)

STAGED_OBSERVATIONS = f"""(
    SELECT * FROM staged_current WHERE date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY location_id, date ORDER BY {LATEST_BATCH_ORDER}) = 1)"""

ISSUE_ROWS = f"""(
    SELECT * FROM staged_forecast WHERE date IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY location_id, date, load_day ORDER BY {LATEST_LOAD_ORDER}) = 1)"""

NEIGHBOURS = f"""(
    SELECT a.location_id, b.location_id AS neighbour_id
    FROM {LATEST_LOCATIONS} a JOIN {LATEST_LOCATIONS} b ON a.location_id <> b.location_id
    WHERE sin(radians(a.latitude - b.latitude) / 2) ^ 2
        + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(a.longitude - b.longitude) / 2) ^ 2
        <= sin(50 / 6371 / 2) ^ 2)"""

STATISTICS_COLUMNS = """
    min(mintemp_c) AS min_temp_c, max(maxtemp_c) AS max_temp_c, avg(avgtemp_c) AS avg_temp_c,
    min(mintemp_f) AS min_temp_f, max(maxtemp_f) AS max_temp_f, avg(avgtemp_f) AS avg_temp_f,
    min(date) AS date_range_start, max(date) AS date_range_end, (max(date) - min(date) + 1)::INT AS total_days,
    max(maxtemp_c) - min(mintemp_c) AS temperature_variation_c,
    max(maxtemp_f) - min(mintemp_f) AS temperature_variation_f"""


def round2(expr: str) -> str:
    return f"round(({expr})::DECIMAL(30, 6), 2)::DOUBLE"


def snap_to_zero(expr: str) -> str:
    return f"CASE WHEN abs({expr}) <= 1e-9 THEN 0 ELSE {expr} END"


def base_after_load(
    kind: str, keys: str = "location_id, date", staged: str | None = None
) -> str:
    """Return a subquery for the base table of ``kind`` after upserting all staged batches."""
    staged = staged or f"staged_{kind}"
    has_null_key = " OR ".join(f"{key} IS NULL" for key in keys.split(", "))
    return f"""(
        SELECT * FROM base_{kind} ANTI JOIN {staged} USING ({keys})
        UNION ALL BY NAME
        SELECT * EXCLUDE (load_day) FROM {staged}
        QUALIFY rank() OVER (PARTITION BY {keys} ORDER BY {LATEST_BATCH_ORDER}) = 1 OR {has_null_key})"""


def hottest_days_sql(forecast_table: str, partition_by: str = "location_id") -> str:
    return f"""(
        SELECT {partition_by}, date, maxtemp_c FROM {forecast_table}
        QUALIFY row_number() OVER (PARTITION BY {partition_by} ORDER BY maxtemp_c DESC NULLS FIRST, date NULLS LAST) = 1)"""


def comparison(
    current_table: str, forecast_table: str, watermark: str = INITIAL_WATERMARK
) -> str:
    return f"""
        SELECT location_id, c.date AS observed_date, f.date AS forecast_date,
            c.temp_c AS current_temp_c, f.avgtemp_c AS forecast_temp_c,
            {round2("c.temp_c - f.avgtemp_c")} AS difference_temp_c,
            CASE WHEN c.temp_c > f.avgtemp_c THEN 'Higher' WHEN c.temp_c < f.avgtemp_c THEN 'Lower' ELSE 'Equal' END
                AS comparison
        FROM {current_table} c JOIN {forecast_table} f USING (location_id) WHERE c.date > {watermark} AND f.date > {watermark}"""

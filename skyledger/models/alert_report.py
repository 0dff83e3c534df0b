"""Build the alert report and its chat message from the alerts table."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import date_literal
from skyledger.functions.numbers import format_decimals
from skyledger.functions.weather import THRESHOLDS, Thresholds
from skyledger.operators.joins import union_by_name
from skyledger.operators.numbering import number_rows
from skyledger.runtime import create_local_df

# Message templates, in chat markdown.
TITLE = "🌦️ *Weather Alerts Summary for %s* 🌦️"
DATE_HEADING = "📅 *%s*"
ALERT_LINE = "• *%s* → %s"
HEAT = "🔥 Heat (%s°C)"
STORM = "🌪️ Storm (🌧️ %smm, 💨 %s kph)"
NO_HEAT = "✅ No cities with 🔥 Extreme Heat today."
NO_ALERTS = "✅ No weather alerts detected for today."
FOOTER = (
    "",
    "_Heat is a high above {heat_c:g}°C. A storm brings over {precip_mm:g} mm of rain or wind above {wind_kph:g} kph._",
)

# Lines are sorted by section, then date, then position (``place``) within the section or date block.
_OPENING, _BLOCKS, _CLOSING, _FOOTER = range(4)
_LINE_ORDER = ("section", "date", "place", "location_id", "line")


def filter_alerts_since(alerts: DataFrame, report_date: date) -> DataFrame:
    return alerts.filter(F.col("date") >= date_literal(report_date))


def alerts_since(alerts: DataFrame, report_date: date) -> DataFrame:
    """Return the alerts on or after the report date, sorted by location and date."""
    return filter_alerts_since(alerts, report_date).orderBy("location_id", "date")


def build_message_lines(
    alerts: DataFrame, report_date: date, thresholds: Thresholds = THRESHOLDS
) -> DataFrame:
    """Return the ordered message as ``line_no``, ``line`` and ``is_footer``, without a single-partition sort."""
    active_alerts = filter_alerts_since(alerts, report_date)
    alert_lines = active_alerts.select(
        "date", "location_id", _explode_lines((_BLOCKS, 1, _format_alert_line()))
    )
    heading = F.format_string(DATE_HEADING, F.col("date").cast("string"))
    date_lines = (
        active_alerts.select("date")
        .distinct()
        .select("date", _explode_lines((_BLOCKS, 0, heading), (_BLOCKS, 2, "")))
    )

    has_alerts = F.col("alerts") > 0
    status = F.when(~has_alerts, NO_ALERTS).when(F.col("heat") == 0, NO_HEAT)
    footer = (
        (_FOOTER, n, F.when(has_alerts, line.format(**vars(thresholds))))
        for n, line in enumerate(FOOTER)
    )
    header_footer_lines = (
        active_alerts.agg(
            F.count("*").alias("alerts"), F.count_if("alert_extreme_heat").alias("heat")
        )
        .select(
            _explode_lines(
                (_OPENING, 0, TITLE % report_date),
                (_OPENING, 1, ""),
                (_CLOSING, 0, status),
                *footer
            )
        )
        .filter(F.isnotnull("line"))
    )

    numbered_lines = number_rows(
        union_by_name([header_footer_lines, date_lines, alert_lines]),
        _LINE_ORDER,
        "line_no",
    )
    return numbered_lines.select(
        "line_no", "line", (F.col("section") == _FOOTER).alias("is_footer")
    )


def _explode_lines(*lines: tuple[int, int, Column | str]) -> Column:
    """Generate one row per (section, position, text) tuple."""
    structs = (
        F.struct(*map(F.lit, line)).cast("struct<section:int,place:int,line:string>")
        for line in lines
    )
    return F.inline(F.array(*structs))


def _format_alert_line() -> Column:
    heat = F.format_string(HEAT, format_decimals(F.col("maxtemp_c"), 1))
    storm = F.format_string(
        STORM,
        format_decimals(F.col("totalprecip_mm"), 2),
        format_decimals(F.col("maxwind_kph"), 2),
    )
    causes = F.concat_ws(
        ", ",
        F.when(F.col("alert_extreme_heat"), heat),
        F.when(F.col("alert_storm"), storm),
    )
    return F.format_string(ALERT_LINE, "location_id", causes)


def summarize_by_day(alerts: DataFrame, start: date, end: date) -> DataFrame:
    """Return alert and location counts for each report date from ``start`` through ``end``.

    An alert appears in every report up to its own date, and a location in every report up to its last alert. Both
    are pre-aggregated by date, so only the daily counts are exploded across report dates.
    """
    active_alerts = filter_alerts_since(alerts, start).withColumn(
        "last_report", F.least("date", date_literal(end))
    )
    alert_counts = active_alerts.groupBy("last_report").agg(
        F.count("*").alias("alerts"),
        F.count_if("alert_extreme_heat").alias("heat_alerts"),
        F.count_if("alert_storm").alias("storm_alerts"),
    )
    last_alerts = active_alerts.groupBy("location_id").agg(
        F.max("last_report").alias("last_report")
    )
    location_counts = last_alerts.groupBy("last_report").agg(
        F.count("*").alias("locations")
    )
    date_spine_end = create_local_df(alerts.sparkSession, [(end,)], "last_report date")
    count_columns = ("alerts", "heat_alerts", "storm_alerts", "locations")
    return (
        union_by_name([alert_counts, location_counts, date_spine_end])
        .withColumn(
            "report_date", F.explode(F.sequence(date_literal(start), "last_report"))
        )
        .groupBy("report_date")
        .agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_columns))
        .withColumn("any_heat", F.col("heat_alerts") > 0)
    )

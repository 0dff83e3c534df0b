"""Date and timestamp helpers.

Timestamps are ``timestamp_ntz``. Spark's ``date_format``, ``date_trunc`` and ``timestampdiff`` convert such values
through the session time zone and shift those that fall in a daylight-saving gap, so they are avoided here.
"""

from collections.abc import Collection, Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.sql_text import identifier


def _date_sql(day: date | None) -> str:
    return f"DATE '{day.isoformat()}'" if day else "CAST(NULL AS DATE)"


def date_literal(day: date | None) -> Column:
    return F.expr(_date_sql(day))


def date_array(days: Iterable[date | None]) -> Column:
    return F.expr(f"CAST(array({', '.join(map(_date_sql, days))}) AS ARRAY<DATE>)")


def time_literal(time: datetime) -> Column:
    return F.expr(f"TIMESTAMP_NTZ '{time.isoformat()}'")


def is_in_dates(column: str, days: Collection[date | None]) -> Column:
    """Check whether ``column`` is in ``days``, where None matches a null date. The result is never null."""
    return F.expr(is_in_dates_sql(column, days))


def is_in_dates_sql(column: str, days: Collection[date | None]) -> str:
    column_sql = identifier(column)
    dates_sql = ", ".join(map(_date_sql, sorted(filter(None, days))))
    predicate = (
        f"{column_sql} IS NOT NULL AND {column_sql} IN ({dates_sql})"
        if dates_sql
        else "false"
    )
    return f"{column_sql} IS NULL OR {predicate}" if None in days else predicate


def date_range(start: date, end: date | None = None) -> list[date]:
    """Return the dates from ``start`` to ``end`` inclusive. ``end`` defaults to ``start``."""
    end = end or start
    if end < start:
        raise ValueError(f"the range ends on {end}, before its start on {start}")
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]


def seconds_between(start: Column, end: Column) -> Column:
    """Return the wall-clock difference in seconds, truncated toward zero."""
    return (end - start).cast("long")


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before ``day``."""
    return F.trunc(day, "week")


def floor_hours(time: Column, hours: int = 1) -> Column:
    """Round a timestamp down to a multiple of ``hours`` since midnight."""
    hour = F.hour(time)
    return time.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), hour - hour % hours
    )


def format_partition_label(table_name: Column, day: Column) -> Column:
    """Format the label of a table's daily partition for reports, e.g. ``current/2024/03/04``."""
    return F.concat(table_name, F.lit("/"), F.translate(day.cast("string"), "-", "/"))

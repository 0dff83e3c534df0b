"""Streaming aggregation jobs. Each pre-aggregates before the shuffle, so skew from a single city stays cheap."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.analytics.inputs import join_location
from skyledger.functions.clock import floor_hours
from skyledger.functions.numbers import round2
from skyledger.functions.weather import KNOWN_CODES, THRESHOLDS, Thresholds, is_true
from skyledger.operators.joins import union_by_name
from skyledger.schemas import BATCH_ORDER, CITY_DATE_KEY
from skyledger.sources.table import Table
from skyledger.streaming.live import LiveTable, StreamJob, make_merge_store


def alert_status(
    staged_forecast: DataFrame, thresholds: Thresholds = THRESHOLDS
) -> StreamJob:
    """Build a job that tracks whether each raised alert is still active in the latest batch for its date.

    Dates without an alert are stored too: a late-arriving older batch may raise one that is already withdrawn.
    """
    rules = {"heat": is_true(thresholds.heat()), "storm": is_true(thresholds.storm())}
    flagged_df = staged_forecast.filter(F.col("date").isNotNull()).select(
        *CITY_DATE_KEY,
        *(
            F.when(rule, F.col("load_dt")).alias(f"{kind}_raised_at")
            for kind, rule in rules.items()
        ),
        # True sorts after false, so the max struct shows whether any row in the latest batch raises the alert.
        *(
            F.struct(*BATCH_ORDER, rule.alias("raises")).alias(f"{kind}_standing")
            for kind, rule in rules.items()
        ),
    )

    def aggregate(df: DataFrame) -> DataFrame:
        return df.groupBy(*CITY_DATE_KEY).agg(
            *(F.min(f"{kind}_raised_at").alias(f"{kind}_raised_at") for kind in rules),
            *(F.max(f"{kind}_standing").alias(f"{kind}_standing") for kind in rules),
        )

    def finalise(df: DataFrame) -> DataFrame:
        statuses = (
            F.struct(
                F.lit(kind).alias("kind"),
                F.col(f"{kind}_raised_at").alias("first_raised_at"),
                F.col(f"{kind}_standing.batch_id").alias("standing_batch_id"),
                F.when(F.col(f"{kind}_standing.raises"), "active")
                .otherwise("withdrawn")
                .alias("status"),
            )
            for kind in rules
        )
        return df.select(*CITY_DATE_KEY, F.inline(F.array(*statuses))).filter(
            F.col("first_raised_at").isNotNull()
        )

    return StreamJob(
        flagged_df,
        (
            LiveTable(
                "alert_status", aggregate, make_merge_store(aggregate), "date", finalise
            ),
        ),
    )


def country_windows(
    staged_current: DataFrame, location: DataFrame, hours: int = 6
) -> StreamJob:
    """Build a job that aggregates temperatures per country over tumbling windows of local time."""
    temp = F.col("temp_c")
    readings_df = staged_current.filter(F.col("last_updated").isNotNull()).select(
        "location_id",
        floor_hours(F.col("last_updated"), hours).alias("window_start"),
        F.lit(1).alias("readings"),
        *(temp.alias(name) for name in ("min_temp_c", "max_temp_c", "temp_sum")),
        temp.isNotNull().cast("int").alias("temp_count"),
    )

    def aggregate_by(df: DataFrame, key: str) -> DataFrame:
        return df.groupBy(key, "window_start").agg(
            F.sum("readings").alias("readings"),
            F.min("min_temp_c").alias("min_temp_c"),
            F.max("max_temp_c").alias("max_temp_c"),
            F.sum("temp_sum").alias("temp_sum"),
            F.sum("temp_count").alias("temp_count"),
        )

    def roll_up(df: DataFrame) -> DataFrame:
        return aggregate_by(df, "country").withColumn(
            "day", F.col("window_start").cast("date")
        )

    def summarise(batch_df: DataFrame) -> DataFrame:
        return roll_up(
            join_location(aggregate_by(batch_df, "location_id"), location, ["country"])
        )

    def finalise(df: DataFrame) -> DataFrame:
        avg_temp = F.try_divide("temp_sum", "temp_count")
        return df.withColumn("avg_temp_c", avg_temp).drop(
            "temp_sum", "temp_count", "day"
        )

    return StreamJob(
        readings_df,
        (
            LiveTable(
                "country_windows", summarise, make_merge_store(roll_up), "day", finalise
            ),
        ),
    )


def observed_vs_forecast(
    staged_current: DataFrame, staged_forecast: DataFrame
) -> StreamJob:
    """Build a job that compares each day's observation with the latest forecast issued before that day.

    Both streams are aggregated into one row per city and date, so they can arrive in any order with any delay.
    """
    observed_df = staged_current.filter(F.col("date").isNotNull())
    forecast_df = staged_forecast.filter(F.col("load_day") < F.col("date"))
    union_df = union_by_name(
        [
            observed_df.select(
                *CITY_DATE_KEY, F.struct(*BATCH_ORDER, "temp_c").alias("observation")
            ),
            forecast_df.select(
                *CITY_DATE_KEY, F.struct(*BATCH_ORDER, "avgtemp_c").alias("forecast")
            ),
        ]
    )

    def aggregate(df: DataFrame) -> DataFrame:
        return df.groupBy(*CITY_DATE_KEY).agg(
            *(F.max(name).alias(name) for name in ("observation", "forecast"))
        )

    def finalise(df: DataFrame) -> DataFrame:
        return df.filter("observation IS NOT NULL AND forecast IS NOT NULL").select(
            *CITY_DATE_KEY,
            F.col("forecast.load_day").alias("issued_day"),
            F.col("observation.temp_c").alias("current_temp_c"),
            F.col("forecast.avgtemp_c").alias("forecast_temp_c"),
            round2(F.col("observation.temp_c") - F.col("forecast.avgtemp_c")).alias(
                "difference_temp_c"
            ),
        )

    return StreamJob(
        union_df,
        (
            LiveTable(
                "observed_vs_forecast",
                aggregate,
                make_merge_store(aggregate),
                "date",
                finalise,
            ),
        ),
    )


def reporting_sessions(
    staged_current: DataFrame, max_gap: timedelta = timedelta(hours=48)
) -> StreamJob:
    """Build a job that groups each city's deliveries into sessions. A late row bridging two sessions merges them."""
    gap = F.lit(max_gap)

    def aggregate_intervals(df: DataFrame, group_key) -> DataFrame:
        grouped = df.withColumn("_group", group_key).groupBy("location_id", "_group")
        return grouped.agg(
            F.min("first_load_dt").alias("first_load_dt"),
            F.max("last_load_dt").alias("last_load_dt"),
            F.sum("readings").alias("readings"),
        ).drop("_group")

    def pre_aggregate(batch_df: DataFrame) -> DataFrame:
        # Rows in one gap-sized time bucket always share a session. Aggregating them bounds the per-city window below.
        since_epoch = F.col("first_load_dt") - F.lit("1970-01-01").cast("timestamp_ntz")
        return aggregate_intervals(
            batch_df,
            F.floor(since_epoch.cast("decimal(24,6)") / gap.cast("decimal(24,6)")),
        )

    def merge_sessions(df: DataFrame) -> DataFrame:
        window = Window.partitionBy("location_id").orderBy(
            "first_load_dt", "last_load_dt"
        )
        previous_end = F.max("last_load_dt").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        flagged_df = df.withColumn(
            "_starts", F.col("first_load_dt") - previous_end > gap
        )
        return aggregate_intervals(flagged_df, F.count_if("_starts").over(window))

    def upsert(table: Table, new_df: DataFrame, notes: Mapping) -> None:
        """Upsert sessions, partitioned by end date. Partitions too old to merge with the new rows are skipped."""
        min_load_dt = (
            new_df.agg(F.min("first_load_dt")).first()[0] if table.exists() else None
        )
        days = [
            day
            for day in table.days()
            if min_load_dt and day >= (min_load_dt - max_gap).date()
        ]
        sessions_df = merge_sessions(
            union_by_name([new_df, table.read(days)]) if days else new_df
        )
        table.replace(
            sessions_df.withColumn("last_day", F.col("last_load_dt").cast("date")),
            days,
            notes,
        )

    events_df = staged_current.selectExpr(
        "location_id",
        "load_dt AS first_load_dt",
        "load_dt AS last_load_dt",
        "1L AS readings",
    )
    sessions_table = LiveTable(
        "reporting_sessions",
        pre_aggregate,
        upsert,
        "last_day",
        lambda df: df.drop("last_day"),
    )
    return StreamJob(events_df, (sessions_table,))


def build_quality_monitor_job(staged_current: DataFrame) -> StreamJob:
    """Build a job that counts incomplete, unknown-condition, stale and delayed observations per load hour."""
    checks = {
        "readings": F.lit(True),
        "incomplete": F.isnull("date") | F.isnull("last_updated") | F.isnull("temp_c"),
        "unknown_conditions": ~F.col("condition_code").isin(*KNOWN_CODES),
        "stale": F.col("date") < F.col("load_day"),
        "delayed": F.col("load_dt").cast("date") > F.col("load_day"),
    }
    flagged_df = staged_current.select(
        floor_hours(F.col("load_dt")).alias("hour_start"),
        *(
            is_true(condition).cast("long").alias(name)
            for name, condition in checks.items()
        ),
    )

    def aggregate(df: DataFrame) -> DataFrame:
        return df.groupBy("hour_start").agg(
            *(F.sum(name).alias(name) for name in checks)
        )

    return StreamJob(
        flagged_df,
        (LiveTable("quality_by_hour", aggregate, make_merge_store(aggregate)),),
    )

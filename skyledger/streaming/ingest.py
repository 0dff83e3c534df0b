"""Streaming jobs that ingest records into tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.config.layouts import Layouts, default_layouts
from skyledger.operators import flatten
from skyledger.operators.latest import get_latest_records, standing_rows
from skyledger.runtime import repartition_if_small
from skyledger.schemas import BATCH_ORDER, CITY_DATE_KEY, DELIVERY_ORDER
from skyledger.sources.table import Table, collect_distinct_days
from skyledger.streaming.live import LiveTable, StreamJob, make_merge_store

READING_COLUMNS = ("location_id", "last_updated", "temp_c", "condition_code")


def build_observations_job(
    documents: DataFrame, layouts: Layouts | None = None
) -> StreamJob:
    """Build a job that upserts the latest document's observation per city and date and quarantines rejects."""
    layouts = layouts or default_layouts()
    layout = layouts["current"]
    value_cols = [
        spec.column_name for spec in layout.columns if spec.column_name != "date"
    ]
    order_cols = ["exec_date", *DELIVERY_ORDER]
    lineage_cols = ["doc_id", "feed_id", "exec_date", "object_name"]

    def parse(batch_df: DataFrame) -> DataFrame:
        return flatten.parse_documents(repartition_if_small(batch_df, "doc_id"))

    def deduplicate(df: DataFrame) -> DataFrame:
        return get_latest_records(
            df, CITY_DATE_KEY, order_cols, [*value_cols, *order_cols]
        )

    def get_observations(df: DataFrame) -> DataFrame:
        return deduplicate(
            flatten.extract_valid_records(df, layout, order_cols).filter(
                F.col("date").isNotNull()
            )
        )

    def get_rejects(df: DataFrame) -> DataFrame:
        undated_df = flatten.extract_valid_records(
            df, layout, [*lineage_cols, "entry"]
        ).filter(F.col("date").isNull())
        return flatten.find_rejects(df, layouts.values()).union(
            undated_df.select(
                *lineage_cols, "location_id", F.lit("no_date"), F.to_json("entry")
            )
        )

    current = LiveTable(
        "current",
        get_observations,
        make_merge_store(deduplicate),
        "date",
        lambda df: df.drop("exec_date", "received_at"),
    )
    return StreamJob(
        documents,
        (current, LiveTable("current_rejects", get_rejects, Table.append, "exec_date")),
        parse,
    )


def build_forecast_upsert_job(staged_forecast: DataFrame) -> StreamJob:
    """Build a job that upserts the latest batch's rows per city and date, even if batches arrive out of order."""
    store = make_merge_store(lambda df: standing_rows(df, CITY_DATE_KEY, BATCH_ORDER))
    return StreamJob(staged_forecast, (LiveTable("forecast", None, store, "date"),))


def build_reading_dedup_job(staged_current: DataFrame) -> StreamJob:
    """Build a job that appends deduplicated readings. Duplicates share a date, so only that partition is checked."""

    def deduplicate(batch_df: DataFrame) -> DataFrame:
        return batch_df.distinct().withColumn("day", F.col("last_updated").cast("date"))

    def append_new(table: Table, df: DataFrame, notes: dict) -> None:
        existing_df = (
            table.read(collect_distinct_days(df, "day")) if table.exists() else None
        )
        table.append(df if existing_df is None else df.subtract(existing_df), notes)

    readings_df = staged_current.filter(F.col("last_updated").isNotNull()).select(
        *READING_COLUMNS
    )
    return StreamJob(
        readings_df,
        (
            LiveTable(
                "readings", deduplicate, append_new, "day", lambda df: df.drop("day")
            ),
        ),
    )

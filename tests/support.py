"""Helpers for building small test DataFrames and comparing results."""

import math
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skyledger import schemas
from skyledger.plans.warehouse import MODELS
from skyledger.runtime import create_local_df
from skyledger.sources.lake import Lake

DEFAULTS = {
    "location_id": "Avel",
    "batch_id": "b0",
    "load_dt": datetime(2024, 1, 1, 10),
    "load_day": date(2024, 1, 1),
    "feed_id": 1,
    "exec_date": date(2024, 1, 1),
    "object_name": "feed_1/daily.json",
    "received_at": datetime(2024, 1, 1, 10),
}


def day(day_number: int) -> date:
    """Return the date for ``day_number``, where day 1 is January 1, 2024."""
    return date(2023, 12, 31) + timedelta(days=day_number)


def make_df(
    spark: SparkSession, schema: StructType, rows: Iterable[Mapping]
) -> DataFrame:
    """Build a DataFrame from partial rows, filling missing required columns with defaults and the rest with null."""
    return create_local_df(
        spark,
        [[{**DEFAULTS, **row}.get(name) for name in schema.names] for row in rows],
        schema,
    )


def staged(spark: SparkSession, kind: str, *rows: Mapping) -> DataFrame:
    return make_df(spark, schemas.staged_schema(kind), rows)


def base(spark: SparkSession, kind: str, *rows: Mapping) -> DataFrame:
    return make_df(spark, schemas.history_schema(kind), rows)


def documents(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return make_df(
        spark,
        schemas.DOCUMENTS,
        [{"doc_id": n, **row} for n, row in enumerate(rows, 1)],
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect ``columns`` (default: all) as sorted tuples, or as scalars if exactly one column is given."""
    rows = _sort_rows(df.select(*columns or df.columns).collect())
    return [row[0] for row in rows] if len(columns) == 1 else rows


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (value is not None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right and type(left) is type(right)


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], in_order: bool = False
) -> None:
    actual, expected = (
        list(map(tuple, rows)) if in_order else _sort_rows(rows)
        for rows in (actual, expected)
    )
    for left, right in zip(actual, expected, strict=False):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(expected)


def assert_same_tables(
    actual: Lake, expected: Lake, kinds=schemas.RECORD_KINDS, models=MODELS
) -> None:
    base_pairs = [(actual.base(kind), expected.base(kind)) for kind in kinds]
    for pair in base_pairs + [
        (model.table(actual), model.table(expected)) for model in models
    ]:
        left, right = (
            table.read().drop("load_dt", "load_process_dt") for table in pair
        )
        assert left.columns == right.columns
        assert_same_rows(left.collect(), right.collect())


def connect_duckdb(data_dir: Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in data_dir.glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def collect_row_metrics(spark: SparkSession, job: Callable[[], object]) -> Counter:
    """Run ``job`` and return its input (``read``) and shuffle write (``shuffled``) row counts across all stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        job()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    for stage_id in {
        sid
        for job_id in tracker.getJobIdsForGroup(job_group)
        for sid in tracker.getJobInfo(job_id).stageIds
    }:
        # Spark evicts skipped stages from the status store early, so their info may be missing.
        if tracker.getStageInfo(stage_id):
            last_attempt = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
            metrics.update(
                read=last_attempt.inputRecords(),
                shuffled=last_attempt.shuffleWriteRecords(),
            )
    return metrics


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    try:
        for name, value in changes.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)

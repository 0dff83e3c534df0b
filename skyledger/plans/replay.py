"""Backfill many staged days at once, with the same result as one load and one warehouse run per day.

Incremental tables depend on run order, but no loop over days is needed. Each row gets a validity interval, from
the first run in which it is visible to the run that supersedes it. Each run's high watermark is derived from a
summary with a few rows per day. Each model then runs once, with the run day as an additional key, so the number
of Spark jobs is the same for a week as for a year.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.clock import date_array, date_literal, is_in_dates
from skyledger.models.marts import INITIAL_WATERMARK, filter_after_date
from skyledger.operators.joins import join_lookup, union_by_name
from skyledger.operators.latest import delete_insert, standing_rows
from skyledger.plans.load import load_batches, pending_batches, pending_days
from skyledger.plans.run import Run
from skyledger.plans.warehouse import (
    INCREMENTAL_MODELS,
    Model,
    has_run,
    build_commit_metadata,
    upsert,
)
from skyledger.runtime import run_in_parallel, materialize
from skyledger.schemas import AUDIT_COLUMNS, BATCH_ORDER, CITY_DATE_KEY
from skyledger.sources.lake import Lake
from skyledger.sources.table import Table

Watermarks = dict[date, date | None]


class _Backlog(NamedTuple):
    """A model's pending run days, and its expected input versions after the last run."""

    model: Model
    days: list[date]
    versions: dict[str, int]


def catch_up(
    lake: Lake,
    staged: Mapping[str, DataFrame],
    run: Run,
    days: Sequence[date] | None = None,
    models: Sequence[Model] = INCREMENTAL_MODELS,
    staged_days: Mapping[str, Sequence[date] | None] | None = None,
) -> None:
    """Load the ``staged`` rows of each kind and backfill ``models`` for ``days`` (default: all with pending batches).

    Model tables are written first, while the base tables still hold their pre-load state. Each model records the
    expected post-load base versions in its commit metadata, so a retry can tell that it has already run.

    Pass ``staged_days``, the subset of ``days`` with rows for each kind, to avoid scanning for them.
    """
    spark = lake.spark
    if days is not None:
        staged = {
            kind: df.filter(is_in_dates("load_day", days))
            for kind, df in staged.items()
        }
    known_days = {kind: (staged_days or {}).get(kind) for kind in staged}
    pending_dfs = {
        kind: pending_batches(lake.base(kind), df, known_days[kind])
        for kind, df in staged.items()
    }
    load_days = {
        kind: pending_days(lake.base(kind), df, known_days[kind])
        for kind, df in pending_dfs.items()
    }
    days = sorted(set().union(*load_days.values()) if days is None else days)
    backlogs = [
        backlog
        for model in models
        if (backlog := _get_backlog(lake, model, days, load_days)).days
    ]

    consumer_counts = Counter(
        (kind, backlog.days[0]) for backlog in backlogs for kind in backlog.model.inputs
    )
    # A model that joins its inputs reads each one several times, even if it is the only consumer.
    joined_kinds = {
        kind
        for backlog in backlogs
        if len(backlog.model.inputs) > 1
        for kind in backlog.model.inputs
    }
    timeline_jobs = [
        partial(
            _build_timeline,
            lake.base(kind),
            pending_dfs[kind],
            first_run,
            models,
            count > 1 or kind in joined_kinds,
        )
        for (kind, first_run), count in consumer_counts.items()
    ]
    timelines = dict(
        zip(consumer_counts, run_in_parallel(spark, timeline_jobs), strict=True)
    )

    run_in_parallel(
        spark,
        [partial(_replay_model, lake, backlog, timelines, run) for backlog in backlogs],
    )
    load_jobs = [
        partial(load_batches, lake.base(kind), df, run, days=known_days[kind])
        for kind, df in staged.items()
    ]
    run_in_parallel(spark, load_jobs)


def _get_backlog(
    lake: Lake, model: Model, days: list[date], load_days: Mapping[str, list[date]]
) -> _Backlog:
    current_versions = model.input_versions(lake)
    table = model.table(lake)
    expected_versions = {
        kind: version + 1 if load_days[kind] or not version else version
        for kind, version in current_versions.items()
    }
    return _Backlog(
        model,
        [day for day in days if not has_run(table, expected_versions, day)],
        expected_versions,
    )


def _prune_columns(models: Sequence[Model], df: DataFrame) -> DataFrame:
    """Drop the columns of ``df`` that none of ``models`` reads."""
    if any(model.measures is None for model in models):
        return df
    required_columns = {*CITY_DATE_KEY, "run_day"}.union(
        *(model.measures for model in models)
    )
    return df.drop(*(column for column in df.columns if column not in required_columns))


def _build_timeline(
    base: Table,
    staged: DataFrame,
    first_run: date,
    models: Sequence[Model],
    shared: bool,
) -> DataFrame:
    """Return the row versions of one record kind with their ``run_day``, assigning existing rows to the first run."""
    incoming_df = _prune_columns(models, _assign_run_day(staged, first_run))
    incoming_df = materialize(incoming_df) if shared else incoming_df
    if not base.exists():
        return incoming_df
    existing_df = _prune_columns(models, base.read().drop(*AUDIT_COLUMNS)).withColumn(
        "run_day", date_literal(first_run)
    )
    return delete_insert(existing_df, incoming_df, [*CITY_DATE_KEY, "run_day"])


def _replay_model(
    lake: Lake,
    backlog: _Backlog,
    timelines: Mapping[tuple[str, date], DataFrame],
    run: Run,
) -> None:
    model = backlog.model
    table = backlog.model.table(lake)
    inputs = [
        _prune_columns([model], timelines[kind, backlog.days[0]])
        for kind in model.inputs
    ]
    commit_metadata = build_commit_metadata(backlog.versions, backlog.days[-1])
    if model.mark_column:
        output_df = _appended_rows(
            model, inputs, backlog.days, table.high_water(), table.exists()
        )
        table.append(_with_run_timestamp(output_df, model, run), commit_metadata)
    else:
        output_df = _upserted_rows(model, *inputs, backlog.days)
        upsert(
            table,
            _with_run_timestamp(output_df, model, run),
            model.keys,
            commit_metadata,
        )


def _assign_run_day(staged: DataFrame, first_run: date) -> DataFrame:
    """Add ``run_day``, the first daily run in which each staged row is visible.

    Rows that are superseded before any run can read them are dropped.
    """
    df = staged.withColumn("run_day", F.greatest("load_day", date_literal(first_run)))
    return standing_rows(df, [*CITY_DATE_KEY, "run_day"], BATCH_ORDER).drop(
        *BATCH_ORDER
    )


def _with_expiry(timeline_df: DataFrame) -> DataFrame:
    """Add ``replaced_on``, the run day on which the row is superseded, or null if it remains current."""
    join_keys = [*CITY_DATE_KEY, "run_day"]
    versions_df = (
        timeline_df.filter(F.col("date").isNotNull()).select(*join_keys).distinct()
    )
    return join_lookup(
        timeline_df,
        versions_df.withColumn("replaced_on", _next_issue_run_day()).hint("merge"),
        join_keys,
        "left",
    )


def _next_issue_run_day() -> Column:
    """Return the next ``run_day`` for the same location and date. Rows must be unique by location, date and run."""
    return F.when(
        F.isnotnull("date"),
        F.lead("run_day").over(Window.partitionBy(*CITY_DATE_KEY).orderBy("run_day")),
    )


def _explode_by_run(df: DataFrame, watermarks: Watermarks) -> DataFrame:
    """Emit a copy of each row for every run in which it is visible and its date is after the watermark."""

    def is_read_by_run(run: Column) -> Column:
        is_visible = (run["day"] >= F.col("run_day")) & F.coalesce(
            run["day"] < F.col("replaced_on"), F.lit(True)
        )
        return is_visible & _is_after_watermark(run["mark"])

    runs = F.arrays_zip(
        date_array(watermarks.keys()).alias("day"),
        date_array(watermarks.values()).alias("mark"),
    )
    return df.withColumn(
        "run_day", F.explode(F.filter(runs, is_read_by_run)["day"])
    ).drop("replaced_on")


def _is_after_watermark(watermark: Column) -> Column:
    return watermark.isNull() | (F.col("date") > watermark)


def _appended_rows(
    model: Model,
    inputs: Sequence[DataFrame],
    days: Sequence[date],
    stored_mark: date | None,
    exists: bool,
) -> DataFrame:
    """Return the rows that daily runs of a high-watermark model would append, given each input's timeline."""
    if exists:
        inputs = [
            filter_after_date(df, stored_mark or INITIAL_WATERMARK) for df in inputs
        ]
    watermarks = _compute_watermarks(model, inputs, days, stored_mark, exists)
    # Watermarks never decrease, so a row that arrives at or behind the watermark is never read. With a single input,
    # each run advances the watermark to cover every row it could write, so a row only matters on its first run day.
    watermark = F.map_from_arrays(
        date_array(watermarks.keys()), date_array(watermarks.values())
    )[F.col("run_day")]
    incremental_dfs = [df.filter(_is_after_watermark(watermark)) for df in inputs]
    if len(inputs) > 1:
        # A row's match in the other input may arrive days later. Materialize, as the join reads each side repeatedly.
        incremental_dfs = [
            materialize(_explode_by_run(_with_expiry(df), watermarks))
            for df in incremental_dfs
        ]
    return model.build(*incremental_dfs, per=["run_day"])


def _compute_watermarks(
    model: Model,
    inputs: Sequence[DataFrame],
    days: Sequence[date],
    stored_mark: date | None,
    exists: bool,
) -> Watermarks:
    """Return the watermark at the start of each daily run, with None for the run that creates the table."""
    transitions: dict[date, list[tuple[date, date]]] = {}
    for run_day, threshold, next_watermark in (
        _watermark_transitions(model, inputs).dropna().collect()
    ):
        transitions.setdefault(run_day, []).append((threshold, next_watermark))

    watermarks: Watermarks = {}
    for day in days:
        watermark = watermarks[day] = (
            (stored_mark or INITIAL_WATERMARK) if exists or watermarks else None
        )
        candidates = [
            next_watermark
            for threshold, next_watermark in transitions.get(day, ())
            if watermark is None or threshold > watermark
        ]
        stored_mark = max(candidates, default=stored_mark)
    return watermarks


def _watermark_transitions(model: Model, inputs: Sequence[DataFrame]) -> DataFrame:
    """Return the possible transitions: on ``run_day``, a watermark before ``needs`` advances to ``reaches``.

    The result has at most one row per run day and date, regardless of input size.
    """
    if len(inputs) == 1:
        max_date = F.max(model.mark_column)
        candidates_df = model.build(*inputs, per=["run_day"])
        return candidates_df.groupBy("run_day").agg(
            max_date.alias("needs"), max_date.alias("reaches")
        )

    # A multi-input model joins its inputs on location and takes its watermark from the last input's date.
    date_columns = [f"input_{i}" for i in range(len(inputs))]
    dates_df = union_by_name(
        filter_after_date(df, INITIAL_WATERMARK).select(
            "location_id", "run_day", F.col("date").alias(column)
        )
        for column, df in zip(date_columns, inputs, strict=True)
    )
    cumulative_window = Window.partitionBy("location_id").orderBy("run_day")
    daily_max_df = dates_df.groupBy("location_id", "run_day").agg(
        *(F.max(column).alias(column) for column in date_columns)
    )
    max_date = daily_max_df.select(
        "run_day",
        *(
            F.max(column).over(cumulative_window).alias(column)
            for column in date_columns
        ),
    ).dropna()
    return max_date.groupBy("run_day", F.least(*date_columns).alias("needs")).agg(
        F.max(date_columns[-1]).alias("reaches")
    )


def _upserted_rows(
    model: Model, timeline_df: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Return the net upserts of a top-row-per-location model, taking each key from the last run that selected it."""
    # With one row per date and run, the calendar bounds the rows per location, and all later steps reuse one shuffle.
    versions_df = model.build(
        timeline_df.withColumn("_issue", F.col("date")), per=["run_day", "_issue"]
    ).drop("_issue")
    versions_df = versions_df.repartition("location_id").withColumn(
        "replaced_on", _next_issue_run_day()
    )
    # Only the top-ranked row per validity interval can be selected by a run, so explode only those rows.
    candidates_df = model.build(versions_df, per=["run_day", "replaced_on"])
    selected_df = model.build(
        _explode_by_run(candidates_df, dict.fromkeys(days)), per=["run_day"]
    )
    selected_df = selected_df.withColumn(
        "_last", F.max("run_day").over(Window.partitionBy(*model.keys))
    )
    has_null_key = F.array_contains(F.array(*map(F.isnull, model.keys)), True)
    return selected_df.filter(has_null_key | (F.col("run_day") == F.col("_last"))).drop(
        "_last"
    )


def _with_run_timestamp(df: DataFrame, model: Model, run: Run) -> DataFrame:
    data_columns = (column for column in df.columns if column != "run_day")
    return df.select(*data_columns, "run_day", run.stamp().alias(model.stamp_column))

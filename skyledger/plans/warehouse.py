"""Build and incrementally update the warehouse tables.

Each table's commit metadata records its last run date and the base table versions that run read. A run with
no later date and the same input versions is a no-op, which makes restarts idempotent.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime, time
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.config.layouts import Layouts
from skyledger.config.rules import Rule, load_rules
from skyledger.functions.clock import date_literal
from skyledger.models import marts
from skyledger.operators.evolve import conform_to_schema
from skyledger.operators.latest import delete_insert
from skyledger.plans.quality import check_layer
from skyledger.plans.run import Run
from skyledger.plans.typed import publish_views
from skyledger.runtime import run_in_parallel, materialize, is_small_input
from skyledger.schemas import RECORD_KINDS
from skyledger.sources.lake import Lake
from skyledger.sources.table import Table

LAYERS = ("typed", "warehouse")


@dataclass(frozen=True)
class Model:
    """A warehouse table definition: ``build`` computes its rows from the typed views named in ``inputs``.

    With a ``mark_column``, a run appends the rows dated after that column's high watermark. With ``keys``,
    a run upserts by key. With neither, it overwrites the table. In every case the table's schema follows
    the model's. ``measures`` lists the columns that ``build`` reads besides location and date, so that
    catch-up runs can prune the rest; if unset, no columns are pruned.
    """

    name: str
    build: Callable[..., DataFrame]
    inputs: tuple[str, ...] = ("forecast",)
    mark_column: str | None = None
    keys: tuple[str, ...] = ()
    day_column: str | None = None
    stamp_column: str = "load_process_dt"
    measures: tuple[str, ...] | None = None

    def table(self, lake: Lake) -> Table:
        return lake.table(
            "warehouse",
            self.name,
            self.day_column,
            self.mark_column or self.stamp_column,
        )

    def read(self, lake: Lake, days: Sequence[date] | None = None) -> DataFrame:
        """Read the table without its audit columns."""
        return self.table(lake).read(days).drop("run_day", self.stamp_column)

    def input_versions(self, lake: Lake) -> dict[str, int]:
        return {kind: lake.base(kind).head().version for kind in self.inputs}


ALERTS = Model(
    "weather_alerts",
    marts.weather_alerts,
    mark_column="date",
    day_column="date",
    measures=marts.ALERT_MEASURES,
)
HIGHEST = Model(
    "highest_temperature",
    marts.highest_temperature,
    keys=("location_id", "date"),
    measures=("maxtemp_c",),
)
COMPARISON = Model(
    "temperature_comparison",
    marts.temperature_comparison,
    ("current", "forecast"),
    mark_column="forecast_date",
    measures=("temp_c", "avgtemp_c"),
)
STATISTICS = Model(
    "temperature_statistics",
    marts.temperature_statistics,
    mark_column="date_range_end",
    measures=(
        "mintemp_c",
        "maxtemp_c",
        "avgtemp_c",
        "mintemp_f",
        "maxtemp_f",
        "avgtemp_f",
    ),
)
CITIES = Model(
    "city_temperature_comparison",
    marts.city_temperature_comparison,
    ("location", "current", "forecast"),
    stamp_column="load_dt",
)
INCREMENTAL_MODELS = (ALERTS, HIGHEST, COMPARISON, STATISTICS)
MODELS = (*INCREMENTAL_MODELS, CITIES)


def build_commit_metadata(versions: Mapping[str, int], day: date | None) -> dict:
    """Build the commit metadata that ``has_run`` uses to detect a completed run."""
    return {"built_from": versions, "run_day": day.isoformat() if day else ""}


def has_run(table: Table, versions: Mapping[str, int], day: date | None) -> bool:
    """Return whether the table was already built from these base table versions, for ``day`` or later."""
    committed = table.head().notes
    expected = build_commit_metadata(versions, day)
    return (
        committed.get("built_from") == expected["built_from"]
        and committed["run_day"] >= expected["run_day"]
    )


def upsert(
    table: Table,
    updates_df: DataFrame,
    keys: Sequence[str],
    metadata: Mapping | None = None,
) -> None:
    """Upsert ``updates_df`` by ``keys``, evolving the table's schema to match it."""
    if table.exists() and not is_small_input(updates_df):
        # The updates come from a full history scan and are read twice: for the keys to delete and the rows to insert.
        updates_df = materialize(updates_df)

    def merge_by_key(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
        return delete_insert(
            conform_to_schema(target_df, source_df.schema), source_df, keys
        )

    table.merge(updates_df, merge_by_key, metadata, by_day=table.day_column in keys)


def build_models(
    lake: Lake, run: Run, models: Sequence[Model] = MODELS, full_refresh: bool = False
) -> None:
    """Update the tables of ``models`` from the base tables, or rebuild them if ``full_refresh`` is set."""
    views = publish_views(
        lake, dict.fromkeys(kind for model in models for kind in model.inputs)
    )
    run_in_parallel(
        lake.spark,
        [partial(_build, lake, model, views, run, full_refresh) for model in models],
    )


def _build(
    lake: Lake,
    model: Model,
    views: Mapping[str, DataFrame],
    run: Run,
    full_refresh: bool,
) -> None:
    table = model.table(lake)
    versions = model.input_versions(lake)
    metadata = build_commit_metadata(versions, run.day)

    def build_rows(**build_kwargs: date) -> DataFrame:
        model_df = model.build(*(views[kind] for kind in model.inputs), **build_kwargs)
        return model_df.withColumns(
            {"run_day": date_literal(run.day), model.stamp_column: run.stamp()}
        )

    if full_refresh or not table.exists() or not (model.mark_column or model.keys):
        table.replace(build_rows(), notes=metadata)
    elif has_run(table, versions, run.day):
        table.publish()
    elif model.mark_column:
        # Passing the watermark as a literal lets Spark prune the input's earlier date partitions.
        table.append(
            build_rows(after=table.high_water() or marts.INITIAL_WATERMARK), metadata
        )
    else:
        upsert(table, build_rows(), model.keys, metadata)


def build_layers(
    lake: Lake,
    run: Run,
    layers: Sequence[str] = LAYERS,
    rules: Mapping[str, Sequence[Rule]] | None = None,
    stop_on_failure: bool = False,
    full_refresh: bool = False,
    layouts: Layouts | None = None,
) -> None:
    """Publish and validate the typed views, then build and validate the warehouse; ``layers`` may select just one.

    ``rules`` overrides the default data quality rules per layer.
    """

    def run_checks(layer: str, tables: Mapping[str, DataFrame]) -> None:
        check_layer(
            lake,
            layer,
            tables,
            (rules or {}).get(layer, load_rules(layer)),
            run,
            stop_on_failure,
        )

    def build_warehouse() -> None:
        run_in_parallel(
            lake.spark,
            [
                partial(_build, lake, model, views, run, full_refresh)
                for model in MODELS
            ],
        )
        run_checks(
            "warehouse",
            {model.name: lake.spark.table(model.table(lake).view) for model in MODELS},
        )

    views = publish_views(lake, RECORD_KINDS, layouts)
    steps = {"typed": partial(run_checks, "typed", views), "warehouse": build_warehouse}
    run_gated(
        lake, [steps[layer] for layer in LAYERS if layer in layers], stop_on_failure
    )


def run_gated(
    lake: Lake, steps: Sequence[Callable[[], object]], stop_on_failure: bool
) -> None:
    """Run the steps sequentially if a failed quality check must block later steps, otherwise in parallel."""
    if stop_on_failure:
        for step in steps:
            step()
    else:
        run_in_parallel(lake.spark, steps)


def partition_by_load_day(lake: Lake, forecast: DataFrame) -> Table:
    """Write the historical forecast highs to a table partitioned by load date, for backfill runs."""
    table = lake.table("arrivals", "forecast_highs", "load_day", "load_dt")
    table.replace(
        forecast.selectExpr(
            "location_id", "date", "maxtemp_c", "load_dt", "date(load_dt) AS load_day"
        )
    )
    return table


def read_loaded_between(forecast: Table, since: datetime, run: Run) -> DataFrame:
    """Read the rows loaded after ``since`` and up to the run timestamp, pruning partitions outside that range."""
    df = forecast.read_beyond(since).filter(F.col("load_dt") <= run.stamp())
    if forecast.day_column != "load_day":
        return df
    return df.filter(
        F.col("load_day").between(
            date_literal(since.date()), date_literal(run.started_at.date())
        )
    )


def update_highest_by_load_time(
    lake: Lake, run: Run, forecast: Table | None = None
) -> None:
    """Incrementally update the hottest-day table from the ``forecast`` rows loaded between the last run and this one.

    Reads the base table by default, because the typed view sets ``load_dt`` to the query time.
    """
    table = HIGHEST.table(lake)
    watermark = table.high_water() or datetime.combine(
        marts.INITIAL_WATERMARK, time.min
    )
    if watermark >= run.started_at:
        return
    incremental_df = read_loaded_between(
        forecast or lake.base("forecast"), watermark, run
    )
    audit_columns = {
        "run_day": date_literal(run.day),
        HIGHEST.stamp_column: run.stamp(),
    }
    upsert(
        table,
        marts.highest_temperature(incremental_df).withColumns(audit_columns),
        HIGHEST.keys,
    )

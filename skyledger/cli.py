"""The command line: one command per job, for any scheduler to call. It exits with 1 if a check fails."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.config.layouts import load_layouts
from skyledger.config.rules import load_freshness, load_rules
from skyledger.functions.clock import date_range
from skyledger.models import dashboards
from skyledger.plans.compact import FILE_BYTES, compact
from skyledger.plans.daily import JobSettings, run_day, run_range
from skyledger.plans.export import export_tables
from skyledger.plans.extract import check_clocks, stage_documents
from skyledger.plans.load import load_and_count, read_staged
from skyledger.plans.monitored import run_monitored
from skyledger.plans.quality import (
    QualityError,
    base_tables,
    check_freshness,
    check_layer,
)
from skyledger.plans.report import write_message
from skyledger.plans.run import Run, utc_now
from skyledger.plans.warehouse import LAYERS, MODELS, STATISTICS, build_layers
from skyledger.queries.catalog import QUERIES
from skyledger.runtime import build_session
from skyledger.schemas import RECORD_KINDS
from skyledger.sources.database import Database
from skyledger.sources.dataset import Dataset
from skyledger.sources.documents import LandingZone, read_dropped_files
from skyledger.sources.lake import Lake
from skyledger.streaming.catalog import STREAMS

log = logging.getLogger(__name__)

PANELS: dict[str, Callable[[DataFrame, date], DataFrame]] = {
    "trend": lambda statistics, _: dashboards.temperature_trend(statistics),
    "warmest": dashboards.warmest_recent,
    "fluctuation": lambda statistics, _: dashboards.fluctuation(statistics),
    "heat_days": lambda statistics, _: dashboards.heat_days(statistics),
    "week_over_week": lambda statistics, _: dashboards.week_over_week(statistics),
}

OPTIONS = {
    "--lake": {"required": True, "help": "root folder of the lake"},
    "--data": {
        "required": True,
        "help": "folder of delivered tables, each <table>.parquet",
    },
    "--documents": {
        "help": "folder of *<day>.json files (default: the files landed in the lake)"
    },
    "--date": {
        "type": date.fromisoformat,
        "help": "the day to work on, or the first one (default: today in UTC)",
    },
    "--through": {"type": date.fromisoformat, "help": "the last day of a range"},
    "--tables": {"nargs": "+", "choices": RECORD_KINDS, "default": RECORD_KINDS},
    "--layers": {"nargs": "+", "choices": LAYERS, "default": LAYERS},
    "--columns": {"help": "a column configuration in place of columns.toml"},
    "--rules": {"help": "declared tests and freshness limits in place of rules.toml"},
    "--batch-id": {
        "default": JobSettings.batch_id,
        "help": "give a new one to load the same deliveries again",
    },
    "--strict": {
        "action": "store_true",
        "help": "stage a document whole or not at all",
    },
    "--stop-on-failure": {
        "action": "store_true",
        "help": "stop at the first layer whose tests fail",
    },
    "--full-refresh": {
        "action": "store_true",
        "help": "rebuild the incremental tables from scratch",
    },
    "--file-mb": {
        "type": int,
        "default": FILE_BYTES >> 20,
        "help": "the size to merge files up to",
    },
    "--schema": {
        "default": "weather_base",
        "help": "the schema in the outside database",
    },
    "--every": {
        "help": "keep running at an interval such as '5 minutes' (default: stop when caught up)"
    },
    "--output": {
        "help": "a new folder to write the result to as Parquet (default: show its first rows)"
    },
    "panel": {"choices": PANELS},
    "stream": {"choices": STREAMS},
    "query": {"choices": QUERIES, "metavar": "query", "help": "one of: %(choices)s"},
}


class Commands:
    """CLI command handlers that share a Spark session and the parsed arguments."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace) -> None:
        self.spark = spark
        self.args = args
        self.lake = Lake(spark, args.lake, args.name) if args.lake else None
        self.days = date_range(args.date or utc_now().date(), args.through)
        self.layouts = load_layouts(args.columns)
        self.rules = {
            layer: load_rules(layer, args.rules) for layer in ("base", *LAYERS)
        }
        self.run = Run(self.days[-1], args.batch_id)

    def adopt(self) -> None:
        """Start the base tables from existing history, without copying it."""
        Dataset(self.spark, self.args.data).adopt_history(self.lake, *self.args.tables)

    def land(self) -> None:
        """Store the last delivery of each file in day_documents as a JSON file in the lake."""
        LandingZone(self.lake).land(
            Dataset(self.spark, self.args.data).documents(), self.days
        )

    def extract(self) -> None:
        """Stage the documents of a day or range, and quarantine what is faulty."""
        args = self.args
        stage_documents(
            self.lake,
            self._documents(),
            self.run,
            self.days,
            args.tables,
            self.layouts,
            args.strict,
        )
        check_clocks(self.lake, self.days, self.layouts)

    def load(self) -> None:
        """Merge the staged batches of a day or range into the base tables."""
        load_and_count(
            self.lake, self.days, self.run, self.args.tables, self.layouts
        ).show()

    def export(self) -> None:
        """Load the staged batches of a day or range into the database in spark.skyledger.jdbc.url."""
        database = Database.from_settings(self.spark)
        if database is None:
            raise SystemExit("set spark.skyledger.jdbc.url to the database to load")
        staged = {
            kind: read_staged(self.lake, kind, self.days, self.layouts)
            for kind in self.args.tables
        }
        for counts in export_tables(database, self.args.schema, staged, self.run):
            print(counts)

    def test(self) -> None:
        """Run the declared tests of the base tables."""
        check_layer(
            self.lake,
            "base",
            base_tables(self.lake),
            self.rules["base"],
            self.run,
            stop_on_failure=True,
        )

    def freshness(self) -> None:
        """Check each base table's last load against its declared limits, and store the verdicts."""
        results = check_freshness(self.lake, load_freshness(self.args.rules), self.run)
        results.show(truncate=False)
        if stale_tables := sorted(
            row.table_name for row in results.filter("status = 'error'").collect()
        ):
            raise QualityError(f"not loaded for too long: {', '.join(stale_tables)}")

    def build(self) -> None:
        """Publish and test the typed views, then update and test the warehouse tables."""
        flags = self.args.stop_on_failure, self.args.full_refresh
        build_layers(
            self.lake, self.run, self.args.layers, self.rules, *flags, self.layouts
        )

    def compact(self) -> None:
        """Merge the small files of the staging, base and warehouse tables, and file adopted history by day."""
        tables = [
            layer(kind)
            for layer in (self.lake.staging, self.lake.base)
            for kind in RECORD_KINDS
        ]
        for table in tables + [model.table(self.lake) for model in MODELS]:
            compact(table, self.args.file_mb << 20)

    def report(self) -> None:
        """Write the alert message of a day, and print its folder."""
        print(write_message(self.lake, self.days[0], self.run).folder)

    def dashboard(self) -> None:
        """Compute a dashboard panel from the stored statistics."""
        self._deliver(PANELS[self.args.panel](STATISTICS.read(self.lake), self.days[0]))

    def daily(self) -> None:
        """Run the whole job for one day."""
        self._deliver(
            run_day(self.lake, self._documents(), self.days[0], self._settings())
        )

    def backfill(self) -> None:
        """Run the whole job for a range of days at once."""
        run_range(
            self.lake, self._documents(), self.days[0], self.days[-1], self._settings()
        )

    def monitor(self) -> None:
        """Make the scheduled run of each day of a range, and show the log of freshness, clocks and tests."""
        runs = run_monitored(self.lake, self._documents(), self.days, self._settings())
        self._deliver(runs)
        if not runs.filter("NOT warehouse_built").isEmpty():
            raise QualityError("failed tests kept a run from building the warehouse")

    def stream(self) -> None:
        """Keep a live table up to date from the files that arrive in a folder of delivered tables."""
        job = STREAMS[self.args.stream](Dataset(self.spark, self.args.data))
        job.start(self.lake, self.args.every).awaitTermination()

    def query(self) -> None:
        """Run one query over a folder of delivered tables."""
        self._deliver(QUERIES[self.args.query](self.spark, self.args.data))

    def _documents(self) -> DataFrame:
        if self.args.documents is None:
            return LandingZone(self.lake).read(self.days)
        return read_dropped_files(self.spark, self.args.documents, self.days)

    def _settings(self) -> JobSettings:
        args = self.args
        freshness = load_freshness(self.args.rules)
        return JobSettings(
            self.layouts,
            self.rules,
            args.strict,
            args.stop_on_failure,
            args.batch_id,
            freshness,
        )

    def _deliver(self, df: DataFrame) -> None:
        if self.args.output:
            df.write.parquet(self.args.output)
        else:
            df.show(truncate=60)


_COMMON_JOB_OPTIONS = (
    "--lake --documents --date --columns --rules --batch-id --strict --stop-on-failure"
)

COMMAND_OPTIONS = {
    Commands.daily: f"{_COMMON_JOB_OPTIONS} --output",
    Commands.backfill: f"{_COMMON_JOB_OPTIONS} --through",
    Commands.monitor: "--lake --documents --date --through --columns --rules --batch-id --strict --output",
    Commands.adopt: "--lake --data --tables",
    Commands.land: "--lake --data --date --through",
    Commands.extract: "--lake --documents --date --through --tables --columns --batch-id --strict",
    Commands.load: "--lake --date --through --tables --columns",
    Commands.export: "--lake --date --through --tables --columns --schema",
    Commands.test: "--lake --date --rules",
    Commands.freshness: "--lake --rules",
    Commands.build: "--lake --date --layers --columns --rules --stop-on-failure --full-refresh",
    Commands.compact: "--lake --file-mb",
    Commands.report: "--lake --date",
    Commands.dashboard: "panel --lake --date --output",
    Commands.stream: "stream --lake --data --every",
    Commands.query: "query --data --output",
}


def parse_arguments(argv: Sequence[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser("skyledger", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, if not given to spark-submit"
    )
    parser.add_argument(
        "--name",
        default="weather",
        help="what the lake's catalog namespaces start with",
    )
    parser.set_defaults(lake=None, date=None, through=None, columns=None, rules=None)
    parser.set_defaults(batch_id=JobSettings.batch_id, stop_on_failure=False)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, options in COMMAND_OPTIONS.items():
        subparser = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options.split():
            subparser.add_argument(option, **OPTIONS[option])
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> int:
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)
    try:
        args.command(
            Commands(
                SparkSession.getActiveSession() or build_session(args.master), args
            )
        )
    except QualityError as exc:
        log.error("%s", exc)
        return 1
    return 0

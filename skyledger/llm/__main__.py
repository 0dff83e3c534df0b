"""Run one corpus report over a folder of tables."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from skyledger.llm import queries
from skyledger.runtime import build_session

REPORTS = (
    queries.source_mix,
    queries.language_id,
    queries.quality_scores,
    queries.benchmark_overlap,
    queries.repeated_passages,
    queries.document_fingerprints,
    queries.token_index,
    queries.secret_scan,
    queries.near_duplicates,
    queries.license_scan,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser("skyledger.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="report")
    for report in REPORTS:
        subparser = subparsers.add_parser(
            report.__name__, help=report.__doc__, description=report.__doc__
        )
        subparser.add_argument(
            "--data", required=True, help="folder of tables, each <table>.parquet"
        )
        subparser.add_argument(
            "--output",
            help="a new folder to write the report to (default: show its first rows)",
        )
        subparser.set_defaults(report=report)
    args = parser.parse_args(argv)

    report_df = args.report(
        SparkSession.getActiveSession() or build_session(), args.data
    )
    if args.output:
        report_df.write.parquet(args.output)
    else:
        report_df.show(truncate=60)


if __name__ == "__main__":
    main()

"""Check every query with an exact result against its reference SQL on the sample and edge-case tables."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from skyledger.queries.catalog import QUERIES
from tests.support import assert_same_rows, connect_duckdb

SQL_BY_QUERY = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            importlib.import_module(f"{query.__module__}_sql"),
            f"{name.upper()}_SQL",
            None,
        )
    )
}

FULLY_ORDERED_QUERIES = (
    "dashboard_temperature_trend",
    "dashboard_fluctuation",
    "dashboard_warmest_recent",
    "alert_message",
)

# Sort keys for queries whose ordering does not break ties.
SORT_KEYS = {
    "alerts_since": lambda row: (row.location_id, row.date),
    "dashboard_heat_days": lambda row: -row.heat_alert_days,
}

# Queries that must return rows, or take a different code path, on empty input.
EMPTY_INPUT_QUERIES = (
    "alert_message",
    "alert_summary_by_day",
    "backfill_run",
    "base_quality_suite",
    "extract_by_config",
    "layout_change_run",
    "replay_alerts_by_day",
    "source_freshness",
    "storm_systems",
    "stream_quality_monitor",
    "warehouse_build",
)

CASES = [(tables, name) for tables in ("sample", "odd") for name in SQL_BY_QUERY] + [
    ("empty", name) for name in EMPTY_INPUT_QUERIES
]


@pytest.fixture(scope="module")
def folders(data_root, odd_folder, empty_folder):
    return {"sample": data_root / "sf0.001", "odd": odd_folder, "empty": empty_folder}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected cases concurrently, since a single query on such small tables leaves most cores idle."""

    def run_query(tables, name):
        df = QUERIES[name](spark, str(folders[tables]))
        return df.columns, df.collect()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["tables"], case["name"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_query_matches_reference_sql(results, folders, tables, name):
    columns, rows = results[tables, name].result()
    expected = connect_duckdb(folders[tables]).execute(SQL_BY_QUERY[name])
    assert columns == [column[0] for column in expected.description]
    assert_same_rows(rows, expected.fetchall(), in_order=name in FULLY_ORDERED_QUERIES)
    assert name not in SORT_KEYS or rows == sorted(rows, key=SORT_KEYS[name])
    assert (
        rows or tables != "odd"
    ), "the awkward tables should give every query something to find"

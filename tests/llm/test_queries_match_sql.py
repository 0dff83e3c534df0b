"""Compare the exact reports with their reference SQL on a sample too large for brute force in Python."""

import pytest

from skyledger.llm import queries, queries_sql
from tests.support import assert_same_rows, connect_duckdb

SQL_BY_QUERY = {
    queries.benchmark_overlap: queries_sql.BENCHMARK_OVERLAP_SQL,
    queries.repeated_passages: queries_sql.REPEATED_PASSAGES_SQL,
    queries.near_duplicates: queries_sql.NEAR_DUPLICATES_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_report_matches_reference_sql(spark, data_root, query):
    folder = data_root / "sf0.01"
    expected = connect_duckdb(folder).execute(SQL_BY_QUERY[query])
    actual_df = query(spark, str(folder))
    assert actual_df.columns == [column[0] for column in expected.description]
    assert_same_rows(actual_df.collect(), expected.fetchall())

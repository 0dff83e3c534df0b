from pathlib import Path

import pytest

from skyledger.plans.compact import compact, count_files
from skyledger.runtime import create_local_df
from skyledger.schemas import RECORD_KINDS
from skyledger.sources.lake import Lake
from tests.stops import SimulatedCrash, stop_before_commit
from tests.support import day, values


def numbers(spark, *rows):
    return create_local_df(spark, rows, "date date, n int")


@pytest.fixture
def table(spark, lake):
    table = lake.base("current")
    table.replace(numbers(spark, (day(1), 0), (day(2), 0)))
    for n in (1, 1, 2):
        table.append(numbers(spark, (day(2), n), (None, n)))
    return table


def test_compaction_rewrites_only_fragmented_partitions_and_is_idempotent(spark, table):
    expected_rows = values(table.read())
    unfragmented_files = table.read([day(1)]).inputFiles()
    with pytest.raises(SimulatedCrash), stop_before_commit("base/current"):
        compact(table)
    assert values(table.read()) == expected_rows

    compact(table)
    version = table.head().version
    compact(table)
    assert (
        values(spark.table(table.view)) == expected_rows
        and table.head().version == version
    )
    assert (
        values(count_files(table), "files") == [1, 1, 1]
        and table.read([day(1)]).inputFiles() == unfragmented_files
    )
    assert (
        len(list(Path(str(table.path).removeprefix("file:")).rglob("*.parquet"))) == 3
    )


def test_unreferenced_files_from_previous_run_are_listed_but_not_deleted(
    spark, lake, table
):
    reopened_table = Lake(spark, lake.root, lake.name).base("current")
    compact(reopened_table)
    assert (
        len(reopened_table.read().inputFiles()) == 3
        and len(reopened_table.unused_folders()) == 7
    )


def test_unpartitioned_table_is_compacted_to_target_file_size(spark, lake):
    table = lake.table("warehouse", "digests")
    table.replace(
        spark.range(20_000, numPartitions=20).selectExpr("md5(string(id)) AS digest")
    )
    compact(table, file_bytes=200_000)
    assert (
        2 <= len(table.read().inputFiles()) <= 4
        and table.read().distinct().count() == 20_000
    )

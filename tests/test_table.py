from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from skyledger import runtime
from skyledger.runtime import create_local_df
from skyledger.sources.dataset import Dataset
from skyledger.sources.files import FilePath
from skyledger.sources.lake import Lake
from tests.support import day, values


@pytest.fixture
def table(spark, tmp_path):
    table = Lake(spark, tmp_path / "a lake", f"test_{abs(hash(tmp_path))}").table(
        "warehouse", "numbers", "date"
    )
    table.replace(numbers(spark, (day(1), 1), (day(2), 2), (None, 3)))
    return table


def numbers(spark, *rows, columns="date date, n int"):
    return create_local_df(spark, rows, columns)


def test_partition_overwrite_preserves_files_of_other_partitions(spark, table):
    original_files = table.read([day(1)]).inputFiles()
    table.replace(numbers(spark, (day(2), 20)), [day(2), None])
    assert values(table.read()) == [(day(1), 1), (day(2), 20)]
    assert table.read([day(1)]).inputFiles() == original_files
    unused_partitions = sorted(Path(folder).name for folder in table.unused_folders())
    assert unused_partitions == ["date=2024-01-02", "date=__HIVE_DEFAULT_PARTITION__"]


def test_failed_write_preserves_previous_version(spark, table):
    failing_df = spark.range(4).select(
        F.lit(day(1)).alias("date"), F.raise_error("stopped").cast("int").alias("n")
    )
    with pytest.raises(Exception, match="stopped"):
        table.replace(failing_df)
    assert (
        values(table.read(), "n") == values(spark.table(table.view), "n") == [1, 2, 3]
    )


def test_reader_keeps_snapshot_while_view_tracks_latest_commit(spark, table):
    snapshot_df = table.read()
    for n in (4, 5, 6):
        table.append(numbers(spark, (day(1), n)))
    assert values(snapshot_df, "n") == [1, 2, 3]
    assert values(spark.table(table.view), "n") == [1, 2, 3, 4, 5, 6]
    assert (
        len(spark.catalog.listTables(table.view.partition(".")[0])) == 2
    ), "the view and the files behind it"


def test_commit_registers_only_new_partitions(spark, table):
    with mock.patch.object(spark, "sql", wraps=spark.sql) as sql_spy:
        table.append(numbers(spark, (day(9), 9)))
    assert (
        sum(call.args[0].count("PARTITION (") for call in sql_spy.call_args_list) == 1
    )


def test_reusing_lake_name_repoints_view(spark, tmp_path):
    old_table, new_table = (
        Lake(spark, tmp_path / root, "moved").base("location")
        for root in ("old", "new")
    )
    old_table.replace(numbers(spark, (None, 1)))
    new_table.replace(numbers(spark, (None, 2)))
    assert values(spark.table("moved_base.location"), "n") == [2]
    old_table.publish()
    assert values(spark.table("moved_base.location"), "n") == [1]


def test_adding_columns_and_widening_types_does_not_rewrite_files(spark, table):
    original_files = set(table.read().inputFiles())
    table.append(
        numbers(spark, (day(3), 2**40, "new"), columns="date date, n long, note string")
    )
    assert original_files < set(table.read().inputFiles())
    assert values(spark.table(table.view), "n", "note") == [
        (1, None),
        (2, None),
        (3, None),
        (2**40, "new"),
    ]


def test_re_adding_dropped_column_does_not_restore_old_values(spark, table):
    table.append(numbers(spark, (day(3), "x"), columns="date date, note string"))
    assert table.read().columns == ["date", "note"]
    table.append(numbers(spark, (day(4), 9)))
    assert values(table.read(), "n") == [None, None, None, None, 9]


def test_commit_metadata_persists_across_runs_until_overwritten(spark, table):
    table.append(numbers(spark), {"a": 1, "b": 1})
    table.append(numbers(spark), {"b": 2})
    assert type(table)(table.path, "date").head().notes == {"a": 1, "b": 2}


def test_adopted_files_are_read_only_and_unchanged_partitions_are_not_copied(
    spark, lake, tmp_path
):
    source_df = numbers(spark, (day(1), 1), (day(2), 2), (None, 3))
    source_df.write.parquet(str(tmp_path / "history"))
    original_contents = {
        path: path.read_bytes() for path in (tmp_path / "history").iterdir()
    }

    table = lake.base("current")
    table.adopt(str(tmp_path / "history"), source_df.schema)
    assert values(table.read([day(2), None]), "n") == [2, 3]
    table.replace(numbers(spark, (day(2), 20)), [day(2)])

    assert (
        values(spark.table(table.view), "n") == values(table.read(), "n") == [1, 3, 20]
    )
    assert [Path(folder).name for folder in table.head().folders] == ["date=2024-01-02"]
    table.replace(numbers(spark), [None])
    table.append(numbers(spark, (day(1), 4)))
    assert (
        values(spark.table(table.view), "n") == values(table.read(), "n") == [1, 4, 20]
    )
    assert {
        path: path.read_bytes() for path in (tmp_path / "history").iterdir()
    } == original_contents


def test_missing_dataset_directory_raises(spark, tmp_path):
    dataset = Dataset(spark, tmp_path / "mistyped")
    for read in (dataset.scratch_lake, dataset.document_stream):
        with pytest.raises(FileNotFoundError):
            read()


def test_large_input_write_path_preserves_rows(spark, table, monkeypatch):
    monkeypatch.setattr(runtime, "SMALL_INPUT_BYTES", 0)
    table.replace(table.read())
    table.replace(table.read([day(1), None]), [day(1), None])
    assert values(table.read()) == [(None, 3), (day(1), 1), (day(2), 2)]


def test_second_commit_of_same_version_fails(spark, tmp_path):
    commit_path = FilePath(spark, tmp_path) / "0000000001.json"
    commit_path.create_text("first")
    with pytest.raises(FileExistsError):
        commit_path.create_text("second")
    assert commit_path.read_text() == "first"


def test_reading_missing_table_raises_unless_schema_is_given(spark, lake):
    with pytest.raises(FileNotFoundError):
        lake.staging("current").read()
    assert lake.staging("current").read(schema=numbers(spark).schema).count() == 0


def test_rejects_path_traversal_in_table_name(lake):
    with pytest.raises(ValueError):
        lake.staging("../elsewhere")


def test_materialize_writes_to_shared_directory(spark):
    shared_uri = Path(runtime.get_shared_dir(spark).removeprefix("file:")).as_uri()
    assert all(
        file.startswith(shared_uri)
        for file in runtime.materialize(spark.range(3)).inputFiles()
    )

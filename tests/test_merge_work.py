"""Tests for shuffle volume, skew handling and I/O in keyed merges, using synthetic data."""

import pytest
from pyspark.sql import functions as F

from skyledger.operators import latest
from skyledger.operators.evolve import conform_to_schema
from skyledger.plans.load import load_batches
from skyledger.plans.run import Run
from skyledger.queries.incremental import temperature_comparison_incremental
from skyledger.runtime import create_local_df
from skyledger.schemas import staged_schema
from tests.support import assert_same_rows, settings, collect_row_metrics
from tests.test_plans import LARGE_INPUT_CONF


def test_backlog_load_shuffles_once_and_writes_few_files(spark, lake):
    num_days, num_cities, num_batches = 20, 1000, 3
    columns = (
        f"id DIV {num_days} % {num_cities} AS location_id",
        f"date_add(DATE '2024-01-01', int(id % {num_days})) AS date",
        f"date_add(DATE '2024-01-01', int(id % {num_days})) AS load_day",
        f"id DIV {num_days * num_cities} AS batch_id",
    )
    df = conform_to_schema(
        spark.range(num_days * num_cities * num_batches, numPartitions=2).selectExpr(
            *columns
        ),
        staged_schema("current"),
    )
    table = lake.base("current")

    assert (
        collect_row_metrics(spark, lambda: load_batches(table, df, Run()))["shuffled"]
        < 1.25 * num_days * num_cities * num_batches
    )
    assert table.read().groupBy("batch_id").count().collect() == [
        ("2", num_days * num_cities)
    ]
    assert len(table.read().inputFiles()) < 2 * num_days


@pytest.mark.parametrize("crowd_rows", [0, 2, 1024])
def test_merge_result_is_independent_of_hot_key_threshold(
    spark, monkeypatch, crowd_rows
):
    monkeypatch.setattr(latest, "CROWD_ROWS", crowd_rows)
    schema = "city string, day int, batch int"
    upserted_rows = [
        ("a", 1, 2),
        ("a", 1, 2),
        ("b", 1, None),
        ("a", None, 1),
        ("a", None, 2),
        (None, 1, 1),
        (None, 1, 2),
    ]
    retained_rows = [("c", 1, 5), ("c", 1, 6), ("a", None, 9), (None, None, None)]
    batches_df = create_local_df(
        spark, [*upserted_rows, ("a", 1, 1), ("a", 1, None)], schema
    )
    target_df = create_local_df(
        spark, [*retained_rows, ("a", 1, 2), ("a", 1, 9), ("b", 1, None)], schema
    )

    def merge_and_collect(source_df):
        return latest.standing_rows_by_day(
            source_df, ["city", "day"], ["batch"], target_df, "day"
        ).collect()

    assert_same_rows(merge_and_collect(batches_df), upserted_rows + retained_rows)
    assert_same_rows(merge_and_collect(batches_df.limit(0)), target_df.collect())


@pytest.mark.parametrize("hot_day", ["0", "NULL"])
def test_partitioning_by_day_spreads_hot_key_duplicates_across_tasks(spark, hot_day):
    columns = (
        "if(id % 3 = 0, 0, id) AS city",
        f"if(id % 3 = 0, {hot_day}, id % 20) AS day",
        "1 AS batch",
    )
    df = spark.range(150_000, numPartitions=8).selectExpr(*columns)
    # Lower the minimum partition size, or AQE would coalesce this small input into a single task.
    with settings(
        spark,
        LARGE_INPUT_CONF
        | {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1KB"},
    ):
        merged_df = latest.standing_rows_by_day(
            df, ["city", "day"], ["batch"], df.limit(0), "day"
        )
        hot_key_counts_df = (
            merged_df.withColumn("task", F.spark_partition_id())
            .groupBy("task")
            .agg(F.count_if(F.col("city") == 0))
        )
        counts_per_task = [count for _, count in hot_key_counts_df.collect()]
    assert 2 * max(counts_per_task) < sum(counts_per_task) == 50_000


def test_incremental_comparison_scans_only_new_rows(spark, data_root):
    added_df = temperature_comparison_incremental(spark, str(data_root / "sf0.001"))
    assert collect_row_metrics(spark, added_df.collect)["read"] == added_df.count() > 0

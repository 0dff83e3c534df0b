"""Tests for the query plan properties that jobs need in order to scale to 1000x the data volume."""

import re
from datetime import datetime
from unittest import mock

import pytest
from pyspark.sql import functions as F

from skyledger.config.layouts import default_layouts
from skyledger.config.rules import Rule
from skyledger.models import marts
from skyledger.operators import flatten, numbering
from skyledger.operators.latest import standing_rows
from skyledger.operators.quality import run_rules
from skyledger.plans.run import Run
from skyledger.plans.typed import publish_views
from skyledger.plans.warehouse import partition_by_load_day, read_loaded_between
from skyledger.queries.catalog import QUERIES
from skyledger.runtime import materialize
from skyledger.sources.dataset import Dataset
from tests.support import base, day, get_executed_plan, settings, values

LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4KB",
}
UNTRUNCATED_PLAN_CONF = {"spark.sql.maxMetadataStringLength": "5000"}


def test_batch_merge_splits_skewed_key_across_tasks(spark):
    columns = (
        "if(id % 3 = 0, 0, id) AS key",
        "1 AS batch",
        "md5(string(id)) AS payload",
    )
    df = spark.range(30_000, numPartitions=8).selectExpr(*columns)
    with settings(spark, LARGE_INPUT_CONF):
        merged_df = standing_rows(df, ["key"], ["batch"]).withColumn(
            "task", F.spark_partition_id()
        )
        assert "skew=true" in get_executed_plan(merged_df)
        assert len({row.task for row in merged_df.collect() if row.key == 0}) > 1


def test_merges_and_relationship_checks_do_not_broadcast_keys(spark):
    df = spark.range(100).selectExpr("id % 50 AS key", "id AS batch")
    assert "Broadcast" not in get_executed_plan(
        standing_rows(df, ["key"], ["batch"], df)
    )
    rule = Rule(
        1, "child", "key", "relationships", parent_table="parent", parent_column="key"
    )
    plan = get_executed_plan(
        run_rules({"child": df, "parent": df.filter("key > 0")}, [rule])
    )
    assert re.findall(r"(\w+Join) .*_parent", plan) == ["SortMergeJoin"]


@pytest.mark.parametrize("kind", default_layouts())
def test_extraction_parses_json_once_without_shuffles_or_python_udfs(
    spark, odd_folder, kind
):
    parsed_df = flatten.parse_documents(Dataset(spark, odd_folder).documents())
    plan = get_executed_plan(
        flatten.extract_valid_records(parsed_df, default_layouts()[kind], ["doc_id"])
    )
    assert plan.count("parseJson") == 1
    assert not re.search("Exchange|Python|Arrow", plan)


def test_incremental_run_reads_only_partitions_after_watermark(spark, lake):
    lake.base("forecast").replace(
        base(spark, "forecast", *({"date": day(n)} for n in (1, 2, 3)))
    )
    plan = get_executed_plan(
        marts.weather_alerts(
            publish_views(lake, ["forecast"])["forecast"], after=day(2)
        )
    )
    assert "(1 paths)" in plan and "avgtemp_c" not in plan


def test_ranking_applies_window_group_limit_before_shuffle(spark, odd_folder):
    plan = get_executed_plan(QUERIES["hottest_locations_by_country"](spark, odd_folder))
    assert re.search(r"WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize(
    "name",
    [
        "alert_summary_by_day",
        "condition_outlook",
        "dashboard_warmest_recent",
        "missing_day_ranges",
        "source_freshness",
    ],
)
def test_date_spines_and_matrices_avoid_cross_joins_and_forced_broadcasts(
    spark, odd_folder, name
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert not re.search(
            "Cartesian|Broadcast", get_executed_plan(QUERIES[name](spark, odd_folder))
        )


@pytest.mark.parametrize(
    ("name", "bound"),
    [
        ("dashboard_warmest_recent", "GreaterThanOrEqual(date,2024-01-28)"),
        ("dashboard_heat_days", "GreaterThan(maxtemp_c,35.0)"),
    ],
)
def test_dashboard_query_pushes_down_filter(spark, odd_folder, name, bound):
    with settings(spark, UNTRUNCATED_PLAN_CONF):
        assert bound in get_executed_plan(QUERIES[name](spark, odd_folder))


def test_weekly_means_and_lag_share_one_shuffle(spark, odd_folder):
    plan = get_executed_plan(QUERIES["dashboard_week_over_week"](spark, odd_folder))
    assert plan.count("Exchange hashpartitioning") == 2 and "maxtemp_c" not in plan


def test_alert_message_pushes_down_date_filter(spark, odd_folder):
    with settings(spark, UNTRUNCATED_PLAN_CONF), mock.patch.object(
        numbering, "materialize", wraps=materialize
    ) as materialize_spy:
        QUERIES["alert_message"](spark, odd_folder)
        scans = re.findall(
            "FileScan.*", get_executed_plan(*materialize_spy.call_args.args)
        )
    assert (
        materialize_spy.call_count == 1
        and scans
        and all("GreaterThanOrEqual(date,2024-02-04)" in scan for scan in scans)
    )


def test_load_time_run_reads_only_files_loaded_since_last_run(spark, lake):
    loads = [
        {"date": day(1), "load_dt": datetime(2024, 1, n, 10)} for n in (1, 2, 9, 20)
    ]
    for row in loads[:3]:
        lake.base("forecast").append(base(spark, "forecast", row))
    for table in (
        lake.base("forecast"),
        partition_by_load_day(lake, base(spark, "forecast", *loads)),
    ):
        df = read_loaded_between(
            table, datetime(2024, 1, 8), Run(started_at=datetime(2024, 1, 15))
        )
        assert (
            values(df, "load_dt") == [datetime(2024, 1, 9, 10)]
            and count_files_read(df) == 1
        )


def count_files_read(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numFiles")
        .value()
    )

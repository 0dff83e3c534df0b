"""Tests for backfill partitioning, shuffles and scans, using synthetic rows."""

from unittest import mock

from pyspark.sql import functions as F

from skyledger import runtime
from skyledger.plans import extract, load, replay
from skyledger.plans.run import Run
from skyledger.plans.warehouse import COMPARISON, HIGHEST
from tests.support import (
    day,
    documents,
    get_executed_plan,
    staged,
    values,
    collect_row_metrics,
)


def test_upsert_replay_uses_two_shuffles_and_no_join(spark):
    forecasts = [
        ("Avel", day(3), max_temp, day(run))
        for run, max_temp in [(1, 40.0), (1, 35.0), (2, 20.0)]
    ]
    forecasts += [
        ("Avel", day(4), 30.0, day(2)),
        ("Brin", None, 9.0, day(1)),
        ("Brin", None, 8.0, day(2)),
    ]
    input_df = runtime.create_local_df(
        spark,
        forecasts,
        "location_id string, date date, maxtemp_c double, run_day date",
    )
    upserted_df = replay._upserted_rows(HIGHEST, input_df, [day(1), day(2), day(3)])

    null_date_rows = [("Brin", None, 9.0, day(run)) for run in (1, 2, 3)]
    assert values(upserted_df) == [
        ("Avel", day(3), 40.0, day(1)),
        ("Avel", day(4), 30.0, day(3)),
        *null_date_rows,
    ]
    plan = get_executed_plan(upserted_df)
    assert "Join" not in plan and plan.count("Exchange hashpartitioning") == 2


def test_staging_task_count_scales_with_input_size(spark, lake, tmp_path, monkeypatch):
    monkeypatch.setattr(runtime, "SMALL_INPUT_BYTES", -1)
    monkeypatch.setattr(extract, "DOCUMENT_BYTES_PER_TASK", 1 << 20)
    input_dir = str(tmp_path / "documents")
    original_max_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    documents(spark, *[{"body": '{"Avel": {}}'}] * 12).write.option(
        "maxRecordsPerFile", 1
    ).parquet(input_dir)

    extract.stage_documents(
        lake, spark.read.parquet(input_dir), Run(), [day(1)], ["location"]
    )
    assert (
        lake.staging("location").read().select(F.input_file_name()).distinct().count()
        == 12
    )
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == original_max_bytes


def test_load_discovers_staged_days_from_partition_paths(spark, lake):
    rows = [{"location_id": f"c{n}", "load_day": day(1 + n % 2)} for n in range(100)]
    lake.staging("location").replace(staged(spark, "location", *rows))

    def load_all():
        load.load_days(lake, [day(1), day(2), day(3)], Run(), ["location"])
        return lake.base("location").head().version

    assert collect_row_metrics(spark, load_all)["read"] == 3 * len(rows)
    assert load_all() == 1
    lake.staging("location").append(
        staged(spark, "location", *[{"location_id": None, "batch_id": "late"}] * 2)
    )
    assert load_all() == 2 and lake.base("location").read().count() == len(rows) + 2


def test_comparison_join_does_not_rescan_staging_files(spark, lake):
    days = [day(1), day(2)]
    rows = [{"date": day(1)}, {"date": day(1)}, {"date": None}, {"location_id": None}]
    for kind in COMPARISON.inputs:
        lake.staging(kind).replace(staged(spark, kind, *rows))
    backlog = {kind: load.read_staged(lake, kind, days) for kind in COMPARISON.inputs}

    with mock.patch.object(
        replay, "_appended_rows", wraps=replay._appended_rows
    ) as append_spy:
        replay.catch_up(lake, backlog, Run(), days, [COMPARISON])
    assert not any(
        "/staging/" in file
        for input_df in append_spy.call_args.args[1]
        for file in input_df.inputFiles()
    )
    assert values(COMPARISON.table(lake).read(), "run_day") == [day(1)] * 4

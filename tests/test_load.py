from datetime import datetime
from itertools import groupby
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from skyledger.plans.load import load_batches, pending_batches
from skyledger.plans.run import Run
from skyledger.schemas import BATCH_ORDER, get_business_key
from skyledger.sources.dataset import Dataset
from skyledger.sources.table import collect_distinct_days
from tests.stops import SimulatedCrash, stop_before_commit, inject_task_failures
from tests.support import assert_same_rows, base, day, staged, values


def apply_batches_sequentially(target_rows, staged_rows, key_columns):
    """Upsert each batch in order, as a pure-Python reference implementation of a load."""

    def get_batch_order(row):
        return [row[name] for name in BATCH_ORDER]

    def get_key(row):
        return tuple(row[name] for name in key_columns)

    for _, batch in groupby(
        sorted(staged_rows, key=get_batch_order), key=get_batch_order
    ):
        batch = list(batch)
        upsert_keys = {get_key(row) for row in batch if None not in get_key(row)}
        target_rows = [
            row for row in target_rows if get_key(row) not in upsert_keys
        ] + batch
    return target_rows


@pytest.mark.parametrize("kind", ["location", "current"])
def test_overlapping_loads_apply_each_batch_once(spark, odd_folder, kind):
    dataset = Dataset(spark, odd_folder)
    table = dataset.scratch_lake(kind).base(kind)
    batches_df = dataset.staged(kind)
    for last_day in collect_distinct_days(batches_df, "load_day")[::3]:
        load_batches(table, batches_df.filter(F.col("load_day") <= last_day), Run())

    actual_df = table.read().drop("load_dt")
    expected = apply_batches_sequentially(
        dataset.base(kind).collect(),
        batches_df.collect(),
        get_business_key(actual_df.columns),
    )
    assert_same_rows(
        actual_df.collect(),
        [[row[name] for name in actual_df.columns] for row in expected],
    )


def test_load_timestamps_only_inserted_rows_and_rewrites_only_affected_partitions(
    spark, lake
):
    table, run = lake.base("current"), Run()
    table.replace(
        base(
            spark,
            "current",
            {"date": day(1)},
            {"date": day(2)},
            {"date": day(2), "location_id": "Brin"},
        )
    )
    unaffected_files = table.read([day(1)]).inputFiles()
    load_batches(
        table, staged(spark, "current", {"date": day(2), "batch_id": "b1"}), run
    )

    original_load_dt = datetime(2024, 1, 1, 10)
    assert values(table.read(), "batch_id", "load_dt") == [
        ("b0", original_load_dt),
        ("b0", original_load_dt),
        ("b1", run.started_at),
    ]
    assert table.read([day(1)]).inputFiles() == unaffected_files


def test_load_is_atomic_on_crash_and_idempotent_on_retry(spark, lake):
    table = lake.base("current")
    old_df = staged(
        spark, "current", {"date": day(1), "temp_c": 1.0}, {"date": None, "temp_c": 2.0}
    )
    new_df = staged(
        spark,
        "current",
        *({"date": date, "temp_c": 3.0, "batch_id": "b1"} for date in (day(1), None)),
    )
    load_batches(table, old_df, Run())

    with pytest.raises(SimulatedCrash), stop_before_commit("base/current"):
        load_batches(table, new_df, Run())
    assert values(spark.table(table.view), "temp_c") == [1.0, 2.0]

    for batches_df in (new_df, new_df, old_df):
        load_batches(table, batches_df, Run())
    assert values(spark.table(table.view), "temp_c") == [2.0, 3.0, 3.0]
    assert table.head().version == 2


def test_pending_batches_prunes_load_history_by_day(spark, lake):
    table = lake.base("location")
    batches = [
        staged(spark, "location", {"load_day": day(n // 2), "batch_id": f"b{n}"})
        for n in range(4)
    ]
    for batch_df in batches:
        load_batches(table, batch_df, Run())
    pending_df = pending_batches(table, batches[0])
    assert (
        pending_df.isEmpty()
        and len({Path(file).parent for file in pending_df.inputFiles()}) == 1
    )


def test_old_schema_batches_load_after_schema_evolution(spark, lake):
    table = lake.base("current")
    evolved_df = staged(spark, "current", {"date": day(1)}).withColumns(
        {
            "condition_code": F.lit(2**40),
            "tags": F.create_map(F.lit("k"), F.lit(None).cast("int")),
        }
    )
    load_batches(table, evolved_df, Run())
    load_batches(
        table,
        staged(
            spark, "current", {"date": day(2), "condition_code": 7, "batch_id": "b1"}
        ),
        Run(),
    )
    assert values(table.read(), "condition_code", "tags") == [
        (7, None),
        (2**40, '{"k":null}'),
    ]


def test_rejects_lossy_type_change(spark, lake):
    table = lake.base("current")
    table.replace(base(spark, "current", {"date": day(1), "temp_c": 1.5}))
    with pytest.raises(ValueError, match="temp_c"):
        load_batches(
            table,
            staged(spark, "current", {"date": day(1)}).withColumn(
                "temp_c", F.lit("warm")
            ),
            Run(),
        )
    assert values(table.read(), "temp_c") == [1.5]


def test_upserts_across_partitions_when_key_excludes_date(spark, lake):
    table = lake.base("current")
    table.replace(
        base(
            spark, "current", {"date": day(1)}, {"date": day(1), "location_id": "Brin"}
        )
    )
    load_batches(
        table, staged(spark, "current", {"date": day(2)}), Run(), keys=["location_id"]
    )
    assert values(table.read(), "location_id", "date") == [
        ("Avel", day(2)),
        ("Brin", day(1)),
    ]


def test_task_failures_do_not_drop_or_duplicate_rows(spark, lake):
    batches_df = staged(
        spark,
        "location",
        *({"location_id": f"c{n % 4}", "batch_id": f"b{n % 3}"} for n in range(24)),
    )
    load_batches(
        lake.base("location"), inject_task_failures(batches_df.coalesce(2)), Run()
    )
    assert values(lake.base("location").read(), "location_id", "batch_id") == [
        (f"c{n // 2}", "b2") for n in range(8)
    ]

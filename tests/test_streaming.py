"""Check that streaming results are independent of arrival order, micro-batch boundaries and restarts."""

import random
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from skyledger.queries import streams_sql
from skyledger.runtime import create_empty_df
from skyledger.sources.dataset import Dataset
from skyledger.sources.lake import Lake
from skyledger.streaming import ingest, monitors
from skyledger.streaming.catalog import STREAMS
from tests.stops import stop_after_commit, stop_before_commit
from tests.support import assert_same_rows, documents, connect_duckdb, staged, values

EXPECTED_SQL = {
    "observations": streams_sql.STREAM_DOCUMENTS_TO_CURRENT_SQL,
    "forecasts": streams_sql.STREAM_FORECAST_UPSERT_SQL,
    "readings": streams_sql.STREAM_DISTINCT_OBSERVATIONS_SQL,
    "alert_status": streams_sql.STREAM_ALERT_STATUS_SQL,
    "country_windows": streams_sql.STREAM_COUNTRY_TEMPERATURE_WINDOWS_SQL,
    "observed_vs_forecast": streams_sql.STREAM_OBSERVED_VS_FORECAST_SQL,
    "sessions": streams_sql.STREAM_REPORTING_SESSIONS_SQL,
    "quality": streams_sql.STREAM_QUALITY_MONITOR_SQL,
}
NUM_CHUNKS = 3


def deliver_chunk(source_dir, landing_dir, chunk_index):
    """Write a random third of each streaming source table's rows to its landing directory."""
    for name in ("day_documents", "staged_current", "staged_forecast"):
        table = pq.read_table(source_dir / f"{name}.parquet")
        shuffled_indices = random.Random(name).sample(range(len(table)), len(table))
        (landing_dir / f"{name}.parquet").mkdir(exist_ok=True)
        pq.write_table(
            table.take(shuffled_indices[chunk_index::NUM_CHUNKS]), landing_dir / "draft"
        )
        (landing_dir / "draft").rename(
            landing_dir / f"{name}.parquet" / f"{chunk_index}.parquet"
        )


@pytest.fixture(scope="module")
def final_tables(spark, odd_folder, tmp_path_factory):
    """Run all streaming jobs chunk by chunk, simulating crashes both before and after a table commit."""
    landing_dir = tmp_path_factory.mktemp("inbox")
    lake = Lake.scratch(spark)
    (landing_dir / "base_location.parquet").write_bytes(
        (odd_folder / "base_location.parquet").read_bytes()
    )

    def run_all_streams():
        with ThreadPoolExecutor(len(STREAMS)) as pool:
            return {
                name: pool.submit(build_job(Dataset(spark, landing_dir)).catch_up, lake)
                for name, build_job in STREAMS.items()
            }

    for chunk_index, inject_crash in enumerate(
        [stop_after_commit, stop_before_commit, stop_after_commit]
    ):
        deliver_chunk(odd_folder, landing_dir, chunk_index)
        with inject_crash("live"):
            assert all(
                isinstance(future.exception(), StreamingQueryException)
                for future in run_all_streams().values()
            )
    return run_all_streams()


@pytest.mark.parametrize("name", STREAMS)
def test_out_of_order_stream_with_restarts_matches_batch_result(
    final_tables, odd_folder, name
):
    assert_same_rows(
        final_tables[name].result().collect(),
        connect_duckdb(odd_folder).execute(EXPECTED_SQL[name]).fetchall(),
    )


def test_running_stream_ingests_new_files(spark, lake, odd_folder, tmp_path):
    deliver_chunk(odd_folder, tmp_path, 0)
    job = STREAMS["quality"](Dataset(spark, tmp_path))
    query = job.start(lake, every="200 milliseconds")
    try:
        for chunk_index in range(1, NUM_CHUNKS):
            query.processAllAvailable()
            deliver_chunk(odd_folder, tmp_path, chunk_index)
        query.processAllAvailable()
    finally:
        query.stop()
    assert job.tables[0].table(lake).head().version > 1
    assert_same_rows(
        job.catch_up(lake).collect(),
        connect_duckdb(odd_folder).execute(EXPECTED_SQL["quality"]).fetchall(),
    )


def test_late_row_merges_two_sessions(spark, lake):
    start = datetime(2024, 3, 8, 2, 30)
    session_gap = timedelta(hours=48)
    initial_times = [
        start,
        start + 2 * session_gap,
        start + 3 * session_gap + timedelta(microseconds=1),
    ]
    for epoch, (times, expected_counts) in enumerate(
        [(initial_times, [1, 1, 1]), ([start + session_gap], [1, 3])]
    ):
        job = monitors.reporting_sessions(
            staged(spark, "current", *({"load_dt": time} for time in times))
        )
        job.apply(lake, job.stream, epoch)
        assert values(job.tables[0].read(lake), "readings") == expected_counts

    with pytest.raises(RuntimeError, match="ahead of its stream's checkpoint"):
        job.apply(lake, job.stream, 0)


def test_micro_batch_does_not_rewrite_old_sessions(spark, lake):
    def process_batch(epoch, *days):
        job = monitors.reporting_sessions(
            staged(spark, "current", *({"load_dt": datetime(2024, 3, n)} for n in days))
        )
        job.apply(lake, job.stream, epoch)
        return job.tables[0].table(lake)

    old_files = process_batch(0, 1, 10).read([date(2024, 3, 1)]).inputFiles()
    table = process_batch(1, 12)
    assert values(table.read(), "last_day", "readings") == [
        (date(2024, 3, 1), 1),
        (date(2024, 3, 12), 2),
    ]
    assert table.read([date(2024, 3, 1)]).inputFiles() == old_files


def test_start_fails_when_table_exists_without_checkpoint(spark, lake, odd_folder):
    job = STREAMS["sessions"](Dataset(spark, odd_folder))
    job.apply(lake, create_empty_df(spark, job.stream.schema), 0)
    with pytest.raises(RuntimeError, match="count rows twice"):
        job.start(lake)


def test_rejects_and_undated_observations_are_quarantined_once(spark, lake):
    # Synthetic invalid documents.
    job = ingest.build_observations_job(
        documents(spark, {"body": "<html>"}, {"body": '{"Avel": {}, "Brin": 1}'})
    )
    for _ in range(2):
        job.apply(lake, job.stream, 0)
    assert job.tables[0].read(lake).count() == 0
    assert values(job.tables[1].read(lake), "reason") == [
        "entry_not_object",
        "malformed",
        "no_date",
    ]

"""Tests for landing, extraction and staging. All documents and their defects are synthetic."""

import json
from datetime import datetime
from pathlib import Path

import pytest

from skyledger.config.layouts import ColumnSpec, group_specs
from skyledger.plans import extract
from skyledger.plans.run import Run
from skyledger.schemas import RECORD_KINDS
from skyledger.sources.dataset import Dataset
from skyledger.sources.documents import LandingZone, read_dropped_files
from tests.support import day, documents, settings, values


def body(**temperatures):
    return json.dumps(
        {city: {"current": {"temp_c": temp}} for city, temp in temperatures.items()}
    )


def test_rerun_overwrites_only_requested_partitions(spark, lake):
    initial_df = documents(
        spark,
        *({"exec_date": day(n), "body": body(Avel=n)} for n in (1, 2, 3)),
        {"body": "[]"},
    )
    extract.stage_documents(lake, initial_df, Run(), tables=["current"])

    texts = [body(Avel=10), "{", "{}"]
    rerun_df = documents(
        spark, *({"exec_date": day(n), "body": text} for n, text in enumerate(texts, 1))
    )
    extract.stage_documents(lake, rerun_df, Run(), [day(1), day(2)], ["current"])

    assert values(lake.staging("current").read(), "load_day", "temp_c") == [
        (day(1), 10.0),
        (day(3), 3.0),
    ]
    assert values(extract.quarantine_table(lake).read(), "exec_date", "reason") == [
        (day(2), "malformed")
    ]


def test_rows_include_run_metadata_and_batch_ids_sort_by_arrival(spark, lake):
    times = [datetime(2024, 1, 1, 10, 0, 0, micros) for micros in (0, 500_000, 550_000)]
    arrivals = [
        (time, doc_id + n)
        for n, time in enumerate(times)
        for doc_id in (-(2**63), -20, -10, 9, 100)
    ]
    deliveries = (
        {"received_at": time, "doc_id": doc_id, "body": body(Avel=1)}
        for time, doc_id in arrivals
    )
    run = Run(batch_id="night")
    extract.stage_documents(
        lake, documents(spark, *deliveries), run, tables=["current"]
    )

    staged_rows = values(
        lake.staging("current").read(), "batch_id", "doc_id", "load_dt"
    )
    assert [doc_id for _, doc_id, _ in staged_rows] == [
        doc_id for _, doc_id in arrivals
    ]
    assert all(
        batch_id.startswith("night#") and load_dt == run.started_at
        for batch_id, _, load_dt in staged_rows
    )


def test_quarantine_stores_rejected_text(spark, lake):
    texts = ['{"Avel": {"cur', '{"Avel": {"current": 5}, "Brin": {}, "api_error": 503}']
    invalid_df = documents(spark, *({"body": text} for text in texts))
    extract.stage_documents(lake, invalid_df, Run(), tables=[])
    assert values(
        extract.quarantine_table(lake).read(), "entry_key", "reason", "rejected_text"
    ) == [
        (None, "malformed", '{"Avel": {"cur'),
        ("Avel", "bad_current", '{"current":5}'),
        ("api_error", "entry_not_object", "503"),
    ]


def test_strict_staging_row_counts_match_report(spark, lake, odd_folder):
    extract.stage_documents(
        lake, Dataset(spark, odd_folder).documents(), Run(), strict=True
    )
    report_df = extract.staging_report_table(lake).read()
    for kind in RECORD_KINDS:
        reported_counts = values(
            report_df.filter(f"table_name = '{kind}' AND status = 'staged'"),
            "doc_id",
            "staged_rows",
        )
        assert reported_counts and reported_counts == values(
            lake.staging(kind).read().groupBy("doc_id").count()
        )


def test_writes_configured_tables_and_reports_unknown_validators(spark, lake):
    layouts = group_specs(
        [
            ColumnSpec(
                1, "air", "wind", "current.wind", "FLOAT", validation="wind_sped"
            ),
            ColumnSpec(
                2,
                "stations",
                "code",
                "current.stations[].code",
                "INTEGER",
                validation="humidity",
            ),
        ]
    )
    current = {"wind": "900", "stations": [{"code": 7}, {"code": 700}, None]}
    text = json.dumps({"Avel": {"current": current}, "Brin": {"current": 1}})
    metrics_df = extract.extract_tables(
        lake, documents(spark, {"body": text}), layouts, Run()
    )

    assert values(metrics_df, "spec_id", "records", "missing", "invalid", "kept") == [
        (1, 2, 1, 0, 1),
        (2, 2, 0, 1, 1),
    ]
    assert values(lake.table("extracted", "air").read(), "location_id", "wind") == [
        ("Avel", 900.0),
        ("Brin", None),
    ]
    assert values(lake.table("extracted", "stations").read(), "code") == [None, 7]
    assert values(lake.table("audit", "unknown_names").read()) == [
        (1, "validation", "wind_sped")
    ]


def test_landed_files_are_stored_by_object_name_and_round_trip(spark, lake):
    names = [
        "feed_1/daily.json",
        "../outside.json",
        "_hidden.json",
        "with space/ü[1].txt",
        "empty.json",
    ]
    bodies = ['{\n "São": 1\r\n}\n', "b", "c", "", None]
    deliveries = [
        {"object_name": name, "body": text}
        for name, text in zip(names, bodies, strict=True)
    ]
    landing = LandingZone(lake)
    days = landing.land(documents(spark, {"body": "superseded"}, *deliveries))

    actual = values(landing.read(days), "doc_id", "object_name", "body")
    assert actual == list(zip(range(2, 7), names, bodies, strict=True))
    folder = Path(str(landing.files).removeprefix("file:"))
    assert (folder / "2024-01-01" / names[0]).read_bytes().decode() == bodies[0]
    assert [path.name for path in folder.iterdir()] == ["2024-01-01"]
    assert landing.read([day(9)]).count() == 0


def test_filters_dropped_files_by_filename_date(spark, tmp_path):
    for name in (
        "a/weather_2024-01-01.json",
        "b/weather_2024-01-01.json",
        "a/weather_2024-01-02.json",
        "a/notes.txt",
    ):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(name)
    documents_df = read_dropped_files(spark, str(tmp_path), [day(1), day(3)])
    assert values(documents_df, "exec_date", "body") == [
        (day(1), f"{feed}/weather_2024-01-01.json") for feed in "ab"
    ]
    assert (
        len(set(values(documents_df, "feed_id")))
        == len(set(values(documents_df, "doc_id")))
        == 2
    )
    assert read_dropped_files(spark, str(tmp_path), [day(3)]).count() == 0


def test_empty_file_is_quarantined_as_malformed(spark, lake, tmp_path):
    for feed, text in (("full feed", '{"Avel": {}}'), ("empty feed", "")):
        (tmp_path / feed).mkdir()
        (tmp_path / feed / "2024-01-01.json").write_text(text)
    extract.stage_documents(
        lake,
        read_dropped_files(spark, str(tmp_path), [day(1)]),
        Run(),
        [day(1)],
        ["location"],
    )
    (rejected_row,) = extract.quarantine_table(lake).read().collect()
    assert rejected_row.reason == "malformed" and rejected_row.object_name.endswith(
        "/empty%20feed/2024-01-01.json"
    )
    assert values(lake.staging("location").read(), "location_id") == ["Avel"]


def test_landing_read_raises_on_truncated_file(spark, lake):
    landing = LandingZone(lake)
    days = landing.land(documents(spark, {"body": "{}"}))
    Path(
        str(landing.files).removeprefix("file:"), "2024-01-01", "feed_1", "daily.json"
    ).write_text("")
    with pytest.raises(Exception, match="missing or was altered"):
        landing.read(days)


def test_landing_read_does_not_launch_one_task_per_feed(spark, lake):
    feeds = [{"object_name": f"feed_{n}/daily.json", "body": str(n)} for n in range(40)]
    landing = LandingZone(lake)
    sc = spark.sparkContext
    days = landing.land(documents(spark, *feeds))
    conf_prefix = "spark.sql.sources.parallelPartitionDiscovery"
    with settings(
        spark, {f"{conf_prefix}.threshold": "32", f"{conf_prefix}.parallelism": "10000"}
    ):
        sc.setLocalProperty("spark.jobGroup.id", "landed")
        try:
            landed_df = landing.read(days)
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)

    sc._jsc.sc().listenerBus().waitUntilEmpty(30_000)
    tracker = sc.statusTracker()
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup("landed")
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    assert max(
        info.numTasks for info in map(tracker.getStageInfo, stage_ids) if info
    ) < len(feeds)
    assert values(landed_df, "doc_id", "body") == [(n + 1, str(n)) for n in range(40)]


def test_chunked_landing_read_returns_all_files_and_raises_on_missing_file(
    spark, lake, monkeypatch
):
    monkeypatch.setattr("skyledger.sources.documents.READ_BYTES_AT_ONCE", 3)
    landing = LandingZone(lake)
    days = landing.land(
        documents(
            spark, *({"object_name": f"{n}.json", "body": str(n)} for n in range(1, 21))
        )
    )
    assert values(landing.read(days), "doc_id", "body") == [
        (n, str(n)) for n in range(1, 21)
    ]
    Path(str(landing.files).removeprefix("file:"), "2024-01-01", "7.json").unlink()
    with pytest.raises(Exception, match="missing or was altered: 2024-01-01/7.json"):
        landing.read(days)

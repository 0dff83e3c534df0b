"""Tests for selecting the latest deliveries, using synthetic documents."""

from skyledger import runtime
from skyledger.sources.documents import get_latest_deliveries
from tests.support import day, documents, get_executed_plan, values


def test_get_latest_deliveries_avoids_shuffle_on_large_input(spark, monkeypatch):
    deliveries_df = documents(
        spark,
        {"body": "old"},
        {"body": "new"},
        {"object_name": "other.json", "body": "only"},
    )
    expected = values(get_latest_deliveries(deliveries_df, [day(1)]))
    monkeypatch.setattr(runtime, "SMALL_INPUT_BYTES", -1)
    latest_df = get_latest_deliveries(deliveries_df, [day(1)])
    assert values(latest_df) == expected and values(latest_df, "body") == [
        "new",
        "only",
    ]
    assert "Exchange hashpartitioning" not in get_executed_plan(latest_df)

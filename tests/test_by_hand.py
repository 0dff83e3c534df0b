"""Tests for audits and analytics on small synthetic inputs with hand-computed expected results."""

import json
from datetime import datetime

import pytest

from skyledger.analytics import audits, cities, events, repair, verification
from skyledger.analytics.documents import (
    build_feed_report,
    profile_json_paths,
    diff_redeliveries,
)
from skyledger.learning.conditions import condition_outlook
from tests.support import base, day, documents, staged, values


def make_daily_rows(column, readings, **extra_fields):
    """Return one row per reading, on consecutive dates starting from day 1."""
    return [
        {"date": day(n), column: value, **extra_fields}
        for n, value in enumerate(readings, 1)
    ]


def test_feed_report_counts_error_responses_as_unusable_and_inactive_days_as_missing(
    spark,
):
    def make_delivery(feed_id, day_number, body, days_late=0):
        received_at = datetime(2024, 1, day_number + days_late)
        return {
            "feed_id": feed_id,
            "exec_date": day(day_number),
            "body": body,
            "received_at": received_at,
        }

    valid_body = '{"Avel": {}}'
    deliveries = [
        make_delivery(1, 1, valid_body),
        make_delivery(1, 1, '{"api_error": 503}', 1),
        make_delivery(1, 2, '{"": {}}'),
        make_delivery(1, 4, valid_body, 3),
    ]
    deliveries += [
        make_delivery(2, 1, None),
        make_delivery(2, 1, valid_body, 1),
        make_delivery(3, 9, valid_body),
    ]
    expected = [(1, 1, 1, 2, 1, 3), (2, 3, 0, 0, 1, 0), (3, 4, 0, 0, 0, None)]
    assert (
        values(build_feed_report(documents(spark, *deliveries), day(1), day(4)))
        == expected
    )


def test_redelivery_diff_distinguishes_unusable_documents_from_dropped_cities(spark):
    full_body = '{"A": {"x": 1, "y": 2}, "B": {"x": 1}, "C": {}}'
    bodies_by_name = {
        "revised": [
            full_body,
            "<html>",
            '{"A": {"y": 2, "x": 1}, "B": {"x": 2}, "D": {}}',
        ],
        "broken": [full_body, '{"api_error": 404}'],
        "mended": ["", full_body],
        "once": ["<html>"],
    }
    deliveries = (
        {"object_name": name, "body": body}
        for name, bodies in bodies_by_name.items()
        for body in bodies
    )
    assert values(diff_redeliveries(documents(spark, *deliveries))) == [
        ("broken", None, "unusable"),
        ("revised", "B", "changed"),
        ("revised", "C", "dropped"),
        ("revised", "D", "added"),
    ]


def test_profiles_json_paths_at_any_depth(spark):
    nested_json = json.dumps(
        {
            "A": {"n": 1, "list": [None, "1", {}, True]},
            "B": {"n": 2.5},
            "": {"n": 3},
            "C": [4],
        }
    )
    df = documents(
        spark,
        {"body": nested_json},
        {"body": '{"A": {"n": 1e999, "d": ' + "[" * 12 + "]" * 12 + "}}"},
    )
    assert values(
        profile_json_paths(df), "path", "json_kind", "occurrences", "doc_count"
    ) == [
        *(("d" + "[]" * depth, "array", 1, 1) for depth in range(12)),
        ("list", "array", 1, 1),
        *(("list[]", kind, 1, 1) for kind in ("boolean", "null", "object", "string")),
        ("n", "number", 3, 2),
    ]


def test_finds_location_ids_differing_only_in_case_accents_or_whitespace(spark):
    location_df = base(
        spark,
        "location",
        *({"location_id": name} for name in ("São", "sao ", "SAO", "SAO", "Sau"))
    )
    assert values(audits.find_similar_location_ids(location_df)) == [
        ("SAO", "SAO", 3),
        ("São", "SAO", 3),
        ("sao ", "SAO", 3),
    ]


def test_flags_unit_mismatches_only_beyond_rounding_tolerance(spark):
    rows = [
        {"maxtemp_c": 10.0, "maxtemp_f": fahrenheit}
        for fahrenheit in (50.0, 50.01, 50.02, None)
    ]
    result_df = audits.find_unit_mismatches(base(spark, "forecast", *rows))
    assert values(result_df, "column_name", "stated", "expected") == [
        ("maxtemp_f", 50.02, 50.0)
    ]


def test_alert_reliability_counts_confirmed_withdrawn_and_missed_alerts(spark):
    # Forecast highs at lead times of one day and zero days. The last city has no same-day forecast.
    max_temps_by_city = {
        "a": (36.0, 37.0),
        "b": (36.0, 20.0),
        "c": (40.0, None),
        "d": (20.0, 36.0),
        "e": (36.0,),
    }
    forecasts = [
        {"location_id": city, "date": day(2), "load_day": day(n), "maxtemp_c": max_temp}
        for city, max_temps in max_temps_by_city.items()
        for n, max_temp in enumerate(max_temps, 1)
    ]
    result_df = verification.compute_alert_reliability(
        staged(spark, "forecast", *forecasts)
    )
    assert values(result_df) == [("heat", 1, 4, 1, 2, 1), ("storm", 1, 4, 0, 0, 0)]


def test_heat_wave_requires_three_consecutive_days_above_threshold(spark):
    forecasts = make_daily_rows(
        "maxtemp_c", [36.0, 36.0, 35.0, 36.0, 39.0, 39.0, 37.0, None, 40.0]
    )
    result_df = events.detect_heat_waves(
        base(spark, "forecast", *forecasts, *forecasts[:2])
    )
    assert values(result_df) == [("Avel", day(4), day(7), 4, 39.0, day(5))]


def test_alerts_roll_up_by_region_and_country(spark):
    location_df = base(
        spark,
        "location",
        {"country": "X", "region": "N"},
        {"location_id": "Brin", "country": "X"},
    )
    forecasts = make_daily_rows("maxtemp_c", [36.0, 37.0, 20.0]) * 2 + make_daily_rows(
        "maxwind_kph", [16.0], location_id="Brin"
    )
    forecasts += make_daily_rows("maxtemp_c", [20.0], location_id="Orphan")
    assert values(
        events.build_alert_rollup(base(spark, "forecast", *forecasts), location_df)
    ) == [
        (day(1), "all", None, None, 5, 2, 1, 2),
        (day(1), "country", None, None, 1, 0, 0, 0),
        (day(1), "country", "X", None, 4, 2, 1, 2),
        (day(1), "region", None, None, 1, 0, 0, 0),
        (day(1), "region", "X", None, 1, 0, 1, 1),
        (day(1), "region", "X", "N", 3, 2, 0, 1),
    ]


def test_temperature_grid_fills_three_neighbor_rings_and_wraps_at_antimeridian(spark):
    locations = (
        {"location_id": name, "latitude": 0.5, "longitude": lon}
        for name, lon in (("W", 179.5), ("E", -178.5))
    )
    readings = make_daily_rows("temp_c", [10.0], location_id="W") + make_daily_rows(
        "temp_c", [20.0], location_id="E"
    )
    result_df = cities.build_temperature_grid(
        base(spark, "current", *readings), base(spark, "location", *locations)
    )
    cells = {(lat, lon): (temp, ring) for _, lat, lon, temp, ring in values(result_df)}
    assert len(cells) == 7 * 9
    assert [cells[0, lon] for lon in (176, 179, -180, -179)] == [
        (10.0, 3),
        (10.0, 0),
        (15.0, 1),
        (20.0, 0),
    ]
    assert cells[2, 179] == (pytest.approx((10 + 10 + 15) / 3), 2)


def test_condition_outlook_uses_observed_transition_probabilities(spark):
    current_df = base(
        spark,
        "current",
        *make_daily_rows("condition_code", [1000, 1000, 1063, 0, 1063])
    )
    outlook_df = condition_outlook(
        current_df, base(spark, "location", {"country": "X"})
    )
    probabilities = {row[1:4]: row[4] for row in values(outlook_df)}
    assert len(probabilities) == 6 * 6 * 7
    assert [probabilities[1000, 1063, lead_days] for lead_days in (1, 2, 3)] == [
        0.5,
        0.75,
        0.875,
    ]
    assert probabilities[1063, 1063, 7] == probabilities[1150, 1150, 1] == 1


def test_location_history_adds_version_when_name_reverts(spark):
    names_by_day = {1: "Old", 2: "Old", 5: None, 6: None, 7: "Old"}
    snapshots_df = staged(
        spark,
        "location",
        *({"load_day": day(n), "name": name} for n, name in names_by_day.items())
    )
    assert values(
        cities.build_location_history(snapshots_df),
        "version_no",
        "name",
        "valid_from",
        "valid_to",
    ) == [
        (1, "Old", day(1), day(5)),
        (2, None, day(5), day(7)),
        (3, "Old", day(7), None),
    ]


def test_short_gaps_are_linearly_interpolated(spark):
    current_df = base(
        spark,
        "current",
        *make_daily_rows("temp_c", [1.0, None, None, 7.0, *[None] * 8, 0.0])
    )
    expected = [
        (day(1), 1.0, False),
        (day(2), 3.0, True),
        (day(3), 5.0, True),
        (day(4), 7.0, False),
    ]
    assert values(repair.interpolate_gaps(current_df), "date", "temp_c", "filled") == [
        *expected,
        (day(13), 0.0, False),
    ]

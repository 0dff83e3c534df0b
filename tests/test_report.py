from pathlib import Path

import pytest

from skyledger.models.marts import weather_alerts
from skyledger.plans.report import write_message
from skyledger.plans.run import Run
from skyledger.plans.warehouse import ALERTS
from tests.support import base, day

TITLE = ["🌦️ *Weather Alerts Summary for 2024-01-02* 🌦️", ""]
FOOTER = [
    "",
    "_Heat is a high above 35°C. A storm brings over 20 mm of rain or wind above 15 kph._",
]


@pytest.fixture
def written_text(spark, lake):
    def render_report(*forecasts):
        ALERTS.table(lake).replace(weather_alerts(base(spark, "forecast", *forecasts)))
        output_dir = Path(
            write_message(lake, day(2), Run()).folder.removeprefix("file:")
        )
        return "".join(
            part.read_text(encoding="utf-8")
            for part in sorted(output_dir.glob("part-*"))
        ).splitlines()

    return render_report


def test_report_groups_alerts_by_date_and_ends_with_thresholds(written_text):
    assert written_text(
        {
            "location_id": "Brin",
            "date": day(3),
            "maxtemp_c": 36.25,
            "totalprecip_mm": 21.0,
        },
        {"location_id": "Brin", "date": day(2), "maxtemp_c": 40.0},
        {
            "location_id": "Avel",
            "date": day(2),
            "totalprecip_mm": 0.0,
            "maxwind_kph": 15.5,
        },
    ) == [
        *TITLE,
        "📅 *2024-01-02*",
        "• *Avel* → 🌪️ Storm (🌧️ 0.00mm, 💨 15.50 kph)",
        "• *Brin* → 🔥 Heat (40.0°C)",
        "",
        "📅 *2024-01-03*",
        "• *Brin* → 🔥 Heat (36.3°C), 🌪️ Storm (🌧️ 21.00mm, 💨 n/a kph)",
        "",
        *FOOTER,
    ]


def test_storm_only_report_includes_no_heat_notice(written_text):
    lines = written_text({"date": day(2), "maxwind_kph": 16.0})
    assert lines[-len(FOOTER) - 1 :] == [
        "✅ No cities with 🔥 Extreme Heat today.",
        *FOOTER,
    ]


def test_report_omits_footer_without_current_or_upcoming_alerts(written_text):
    assert written_text({"date": day(1), "maxtemp_c": 40.0}) == [
        *TITLE,
        "✅ No weather alerts detected for today.",
    ]

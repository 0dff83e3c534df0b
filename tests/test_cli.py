import json
from datetime import date
from pathlib import Path

import pytest

from skyledger import cli
from tests.support import values


def write_document(output_dir, day, max_temp):
    entry = {
        "location": {"name": "Avel", "country": "Aland", "lat": 1, "lon": 2},
        "current": {"last_updated": f"{day} 09:15", "temp_c": 30},
        "forecast": {
            "forecastday": [
                {"date": day, "day": {"maxtemp_c": max_temp, "avgtemp_c": 31}}
            ]
        },
    }
    (output_dir / f"weather_{day}.json").write_text(json.dumps({"Avel, Aland": entry}))


def test_runs_individual_steps_then_daily_job(spark, tmp_path, capsys):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    write_document(input_dir, "2024-03-04", 36)
    write_document(input_dir, "2024-03-05", -60)

    def run_cli(command, *options):
        return cli.main(
            [
                "--name",
                "by_hand",
                command,
                *map(str, options),
                "--lake",
                str(tmp_path / "lake"),
            ]
        )

    assert run_cli("freshness") == 1
    assert run_cli("extract", "--documents", input_dir, "--date", "2024-03-04") == 0
    for command in ("load", "test", "build", "report"):
        assert run_cli(command, "--date", "2024-03-04") == 0
    report_dir = Path(capsys.readouterr().out.splitlines()[-1].removeprefix("file:"))
    assert "Heat (36.0°C)" in "".join(
        part.read_text(encoding="utf-8") for part in report_dir.glob("part-*")
    )
    assert run_cli("freshness") == 0

    assert (
        run_cli(
            "daily",
            "--documents",
            input_dir,
            "--date",
            "2024-03-05",
            "--stop-on-failure",
        )
        == 1
    )
    assert run_cli("monitor", "--documents", input_dir, "--date", "2024-03-06") == 1
    assert run_cli("compact") == 0
    assert run_cli("dashboard", "trend", "--output", tmp_path / "trend") == 0
    assert values(spark.read.parquet(str(tmp_path / "trend"))) == [
        ("Avel, Aland", 31.0, date(2024, 3, 4))
    ]
    assert values(spark.table("by_hand_typed.forecast"), "maxtemp_c") == [-60.0, 36.0]


def test_query_prints_result(spark, odd_folder, capsys):
    assert cli.main(["query", "source_freshness", "--data", str(odd_folder)]) == 0
    assert "base_forecast" in capsys.readouterr().out


@pytest.mark.parametrize(
    "command", cli.COMMAND_OPTIONS, ids=lambda command: command.__name__
)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.parse_arguments([command.__name__, "--help"])
    assert command.__doc__.split()[0] in capsys.readouterr().out

"""Small input tables covering edge cases. All locations and malformed text are synthetic test data."""

import json
import random
from dataclasses import asdict, replace
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StringType

from skyledger import schemas
from skyledger.config.layouts import ColumnSpec, default_layouts
from skyledger.config.rules import Rule, load_rules
from skyledger.functions.clock import date_range

HUB_CITY = "Hub, Aland"

# Covers IDs that differ only in case, whitespace or Unicode normalization form, and locations that share
# coordinates, lie at the pole or straddle the antimeridian.
CITIES = {
    HUB_CITY: (10.0, 20.0),
    "hub, aland": (10.0, 20.0),
    "Hub, Aland ": (10.2, 20.1),
    "São": (10.4, 20.3),
    "São": (10.7, 20.5),
    'St. "Quote"': (-16.5, 179.9),
    "O'Far\\East": (-16.6, -179.9),
    "Dateline": (-16.4, 180.0),
    "Ａwide": (90.0, 0.0),
    "\U0001f30danywhere": (89.8, 170.0),
    "Nowhere": (None, 5.0),
    "Offmap": (95.0, 200.0),
    "": (0.0, 0.0),
}
ORPHAN_CITY = "Orphan"

EDGE_CASE_NUMBERS = [
    "12.5",
    " 7 ",
    "+3",
    "-0",
    "1e1",
    ".5",
    "5.",
    "1.5f",
    "NaN",
    "1e999",
    "",
    "n/a",
]
EDGE_CASE_NUMBERS += [True, None, [], {}, 2**31, -99.9, 1e30]
EDGE_CASE_FLAGS = [
    0,
    1,
    0.0,
    -1,
    True,
    False,
    "",
    "00",
    "0.0",
    "false",
    " ",
    None,
    [],
    {},
]
EDGE_CASE_STRINGS = ["Sunny", "", "  ", "None", 12, -7, 1.5, True, None, ["x"]]
EDGE_CASE_TIMESTAMPS = [
    "2024-03-10 02:30",
    "2024-3-4 9:5",
    "2024-03-04 24:00",
    "2024-02-30 10:00",
    "2024-03-04T09:15",
    "2024-03-05",
    "2024-03-04 09:15:59",
    "2024-03-04 09:15:60",
    " 2024-03-04 09:15",
    "2024-03-04 09:15\n",
    "24-03-04 09:15",
    17,
    None,
]
EDGE_CASE_BODIES = [
    None,
    "",
    "  ",
    "{}",
    "[]",
    "null",
    '"text"',
    '{"api_error": 503}',
    "<html>",
]
EDGE_CASE_BODIES += ['{"Hub": {"loc', '{"A": {}} x']
EDGE_CASE_OBJECT_NAMES = [
    "../escape.json",
    "_hidden/.daily.json",
    "feed 7/däily[1].json",
    "plain",
]

_WIDE_SCHEMA = schemas.struct_of(
    **{
        f.name: f.dataType
        for f in schemas.staged_schema("current")
        if f.name not in ("temp_f", "condition_code")
    },
    condition_code=LongType(),
    wind_kph=DoubleType(),
    air_quality=schemas.struct_of(
        pm25=IntegerType(), ozone=IntegerType(), band=StringType()
    ),
    stations=ArrayType(StringType()),
)

SCHEMAS = {
    "day_documents": schemas.DOCUMENTS,
    "column_specs": schemas.COLUMN_SPECS,
    "quality_rules": schemas.QUALITY_RULES,
    "staged_current_wide": _WIDE_SCHEMA,
    **{f"staged_{kind}": schemas.staged_schema(kind) for kind in schemas.RECORD_KINDS},
    **{f"base_{kind}": schemas.history_schema(kind) for kind in schemas.RECORD_KINDS},
}


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> Path:
    for name, rows in tables.items():
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[name])),
            output_dir / f"{name}.parquet",
        )
    return output_dir


def make_empty_tables() -> dict[str, list[dict]]:
    return {**{name: [] for name in SCHEMAS}, **_make_config_tables()}


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    generator = _EdgeCaseGenerator(seed)
    history_days = date_range(date(2024, 1, 12), date(2024, 2, 4))
    backlog_days = [
        date(2024, 1, 30),
        *date_range(date(2024, 2, 5), date(2024, 2, 9)),
        date(2024, 2, 13),
    ]
    tables = {
        **_make_config_tables(),
        "day_documents": generator.documents(),
        "base_location": generator.batches(
            history_days[:3], generator.location, list(CITIES)
        ),
        "base_current": generator.batches(history_days, generator.current),
        "base_forecast": generator.batches(history_days, generator.forecast),
        "staged_location": generator.batches(backlog_days, generator.location),
        "staged_current": generator.batches(backlog_days, generator.current),
        "staged_forecast": generator.batches(backlog_days, generator.forecast),
        "staged_current_wide": generator.batches(
            history_days[-2:] + backlog_days[1:3], generator.wide_current
        ),
    }
    for rows in tables.values():
        generator.random.shuffle(rows)
    return tables


def _make_config_tables() -> dict[str, list[dict]]:
    specs = [
        spec for layout in default_layouts().values() for spec in layout.columns
    ] + [
        ColumnSpec(
            90,
            "extra",
            "seen",
            "current.last_updated",
            "TIMESTAMP",
            validation="misspelt",
        ),
        ColumnSpec(91, "extra", "blob", "location.name", "BLOB"),
        ColumnSpec(
            92,
            "extra",
            "word",
            "location.localtime",
            "STRING",
            "extract_date",
            "timezone",
        ),
        ColumnSpec(
            93,
            "extra",
            "uv",
            "forecast.forecastday[].day.uv",
            "INTEGER",
            validation="humidity",
        ),
    ]
    rules = load_rules("base") + [
        Rule(0, "base_nothing", "date", "not_null"),
        Rule(0, "base_current", "nothing", "not_null"),
        Rule(0, "base_current", "date", "nothing"),
        Rule(
            0,
            "base_current",
            "location_id",
            "relationships",
            parent_table="base_location",
            parent_column="nothing",
        ),
        Rule(0, "base_current", "temp_c", "between", min_value=0),
        Rule(0, "base_current", "temp_c", "between"),
        Rule(0, "base_current", "is_day", "accepted_values", accepted=["1", None]),
        Rule(0, "base_location", "country", "accepted_values", accepted=[]),
        Rule(0, "base_location", "latitude", "unique"),
        Rule(
            0,
            "base_forecast",
            "date",
            "relationships",
            parent_table="base_current",
            parent_column="date",
        ),
    ]
    return {
        "column_specs": [asdict(spec) for spec in specs],
        "quality_rules": [
            asdict(replace(rule, rule_id=2**33 - n)) for n, rule in enumerate(rules)
        ],
    }


class _EdgeCaseGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def pick(self, *choices):
        return self.random.choice(choices)

    def mostly(self, default, *edge_cases, share: float = 0.15):
        return self.pick(*edge_cases) if self.random.random() < share else default

    def batches(
        self, days: list[date], make_rows, cities: list[str] | None = None
    ) -> list[dict]:
        """Generate up to three batches per day, which may tie on ``load_dt``, omit cities and contain duplicates."""
        rows = []
        for day in days:
            for batch_index in range(self.pick(1, 2, 3)):
                load_delay = timedelta(
                    hours=self.pick(0, 0, 10, 10, 24, 48),
                    microseconds=self.mostly(0, 500_000),
                )
                audit_fields = {
                    "batch_id": f"{self.random.getrandbits(40):x}",
                    "load_day": day,
                }
                audit_fields["load_dt"] = datetime.combine(day, time.min) + load_delay
                for city in cities or [*CITIES, ORPHAN_CITY]:
                    if city == HUB_CITY or self.random.random() < (
                        0.2 if batch_index else 0.9
                    ):
                        for row in make_rows(city, day):
                            rows += [
                                {"location_id": city, **row, **audit_fields}
                            ] * self.mostly(1, 2, 3, share=0.05)
        return rows

    def date(self, day: date) -> date | None:
        return self.mostly(
            day,
            None,
            date(1970, 1, 1),
            date(2000, 1, 1),
            day - timedelta(days=1),
            share=0.08,
        )

    def clock(self, day: date) -> datetime | None:
        timestamp = datetime.combine(
            day, time(self.pick(0, 5, 6, 12, 23), self.pick(0, 59))
        )
        return self.mostly(timestamp, None, datetime(2024, 3, 10, 2, 30, 0, 250_000))

    def location(self, city: str, day: date) -> list[dict]:
        latitude, longitude = CITIES.get(city, (1.0, 1.0))
        country = self.mostly("Aland" if len(city) > 5 else "Bland", None, "", "aland")
        row = {
            "name": self.mostly(city[:1], None, "Twin"),
            "region": self.mostly("North", None),
            "country": country,
        }
        coordinates = {"latitude": latitude, "longitude": longitude}
        return [
            {**row, **coordinates, "timezone_id": "UTC", "localtime": self.clock(day)}
        ]

    def condition(self) -> dict:
        code = self.mostly(self.pick(1000, 1003, 1063, 1186), None, 0, 1150)
        return {
            "condition_code": code,
            "condition_text": self.mostly("Sunny", None, "sunny", "None"),
        }

    def current(self, city: str, day: date) -> list[dict]:
        default_temp = (
            4.2
            if len(city) % 4 == 0
            else round(self.random.uniform(-9, 30), self.pick(0, 1, 3))
        )
        temp = self.mostly(default_temp, None, 0.0, 150.0, share=0.08)
        row = {"date": self.date(day), "last_updated": self.clock(day)}
        row |= {"temp_c": temp, "temp_f": self.mostly(50.0, None)}
        return [{**row, "is_day": self.pick(True, False, None), **self.condition()}]

    def wide_current(self, city: str, day: date) -> list[dict]:
        air_quality = self.mostly(
            {
                "pm25": self.pick(3, None),
                "ozone": None,
                "band": self.pick('a "b"\n', None),
            },
            None,
        )
        extra_fields = {
            "wind_kph": 3.5,
            "air_quality": air_quality,
            "stations": self.pick(None, [], ["x", None]),
        }
        return [
            {
                **self.current(city, day)[0],
                **extra_fields,
                "condition_code": self.pick(1000, 2**40),
            }
        ]

    def forecast(self, city: str, day: date) -> list[dict]:
        rows = []
        for lead_days in self.mostly(
            (0, 1, 2), (0, 0, 1), (0, 1, 2, 3), (2,), share=0.1
        ):
            row = {
                name: round(self.random.uniform(-5, 30), 2)
                for name, dtype in _FORECAST_TYPES
                if dtype == "double"
            }
            row["maxtemp_c"] = (
                self.pick(20.0, 35.0, 35.25, 41.05)
                if len(city) % 2
                else self.mostly(10.0, 36.0, 61.0)
            )
            row["totalprecip_mm"] = self.mostly(
                self.pick(0.0, 20.0), 20.005, 600.0, share=0.05
            )
            row["maxwind_kph"] = self.mostly(self.pick(3.0, 15.0), 15.125, share=0.05)
            row |= {
                name: self.pick(0, 10, 55, 100, 120) for name in schemas.DRIFTED_COLUMNS
            }
            row |= {
                "daily_will_it_rain": self.pick(True, False),
                "daily_will_it_snow": False,
                "date_epoch": 1,
            }
            for name, value in row.items():
                row[name] = self.mostly(
                    value, None, share=0.02 if name == "maxtemp_c" else 0.15
                )
            rows.append(
                {
                    **row,
                    "date": self.date(day + timedelta(days=lead_days)),
                    **self.condition(),
                }
            )
        return rows

    def documents(self) -> list[dict]:
        rows = []
        doc_ids = self.random.sample(range(-500, 500), 1000)
        for day in (date(2024, 3, n) for n in (3, 4, 5, 7, 8, 10)):
            for feed_id, name in enumerate(
                [
                    f"feed_0/daily_{day}.json",
                    f"feed_1/daily_{day}.json",
                    *EDGE_CASE_OBJECT_NAMES,
                ]
            ):
                for _ in range(self.pick(1, 1, 2)):
                    cities = [
                        HUB_CITY,
                        *self.random.sample(list(CITIES), self.pick(0, 1, 4)),
                    ]
                    document = {
                        city: self.mostly(self.entry(day), None, 5, [], {}, share=0.06)
                        for city in cities
                    }
                    json_text = json.dumps(
                        document,
                        indent=self.pick(None, 2),
                        ensure_ascii=self.pick(True, False),
                    )
                    received_at = datetime.combine(
                        day, time(10, 0, self.pick(0, 1), self.pick(0, 0, 500_000))
                    )
                    delivery = {
                        "doc_id": doc_ids.pop(),
                        "feed_id": feed_id,
                        "exec_date": day,
                        "object_name": name,
                    }
                    body = self.mostly(json_text, *EDGE_CASE_BODIES, share=0.25)
                    rows.append({**delivery, "received_at": received_at, "body": body})
        return rows

    def section(self, fields: dict) -> object:
        sampled_fields = {
            name: value for name, value in fields.items() if self.random.random() > 0.03
        }
        return self.mostly(sampled_fields, None, "unavailable", [], 7, share=0.05)

    def leaf(self, data_type: str, day: date) -> object:
        default, edge_cases = {
            "double": (
                round(self.random.uniform(-5, 45), 2),
                EDGE_CASE_NUMBERS + [56.7, 56.71, -89.2],
            ),
            "int": (self.pick(0, 100, 101, 1000), EDGE_CASE_NUMBERS + [100.9, -0.9]),
            "boolean": (1, EDGE_CASE_FLAGS),
            "string": ("Cloudy", EDGE_CASE_STRINGS),
            "time": (f"{day} 09:{self.pick(0, 14, 15, 29):02}", EDGE_CASE_TIMESTAMPS),
            "date": (str(day), EDGE_CASE_TIMESTAMPS + ["1970-1-1"]),
        }[data_type]
        return self.mostly(default, *edge_cases, share=0.25)

    def entry(self, day: date) -> dict:
        def make_fields(**field_types: str) -> dict:
            return {
                name: self.leaf(data_type, day)
                for name, data_type in field_types.items()
            }

        def make_condition() -> object:
            return self.section(make_fields(text="string", code="int"))

        def make_forecast_day(lead_days: int) -> object:
            measures = make_fields(
                **{
                    name: dtype
                    for name, dtype in _FORECAST_TYPES
                    if name[:4] not in ("date", "cond")
                }
            )
            date_fields = {
                "date": self.leaf("date", day + timedelta(days=lead_days)),
                **make_fields(date_epoch="int"),
            }
            return self.section(
                {
                    **date_fields,
                    "day": self.section({**measures, "condition": make_condition()}),
                }
            )

        location = make_fields(
            name="string",
            region="string",
            country="string",
            lat="double",
            lon="double",
            tz_id="string",
        )
        current = make_fields(
            last_updated="time", temp_c="double", temp_f="double", is_day="boolean"
        )
        days = [
            make_forecast_day(lead_days)
            for lead_days in self.pick((0, 1, 2), (0, 1, 2), (1, 1), (0, 3), ())
        ]
        return {
            "location": self.section(
                {**location, **make_fields(localtime="time", localtime_epoch="int")}
            ),
            "current": self.section({**current, "condition": make_condition()}),
            "forecast": self.section(
                {"forecastday": self.mostly(days, None, {}, share=0.06)}
            ),
            **self.mostly({}, {"a.b": [[1, {"": None}]], "Current": True}),
        }


_FORECAST_TYPES = [
    (spec.column_name, spec.spark_type.simpleString())
    for spec in default_layouts()["forecast"].columns
]

import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from skyledger.functions import clock, convert, numbers, validate
from skyledger.functions.json_values import parse_with_end_marker, unwrap_parsed_value
from skyledger.runtime import create_local_df
from tests.support import settings

# JSON inputs and expected results for each target type. Many inputs are intentionally invalid.
CONVERSION_CASES = {
    "STRING": {
        '" a "': " a ",
        '""': "",
        "-12": "-12",
        "1" * 25: "1" * 25,
        "12.0": None,
        "true": None,
        "null": None,
        "[]": None,
    },
    "FLOAT": {
        "1.5": 1.5,
        "3": 3.0,
        "1e2": 100.0,
        '" -1.5e1 "': -15.0,
        '".5"': 0.5,
        '"1.5f"': None,
        '"1,5"': None,
        '"NaN"': None,
        '"1e999"': None,
        "1e999": None,
        '"0x1p3"': None,
        '"1\\n"': None,
        "true": None,
        "[1]": None,
    },
    "INTEGER": {
        "3.7": 3,
        "-3.7": -3,
        '" +3 "': 3,
        '"3.7"': None,
        '"3.0"': None,
        "2147483647.9": 2147483647,
        "2147483648": None,
        "1e2": 100,
        "1e30": None,
        "true": None,
        '""': None,
    },
    "BOOLEAN": {
        "false": False,
        "0": False,
        "0.0": False,
        '""': False,
        '"000"': False,
        "true": True,
        "-1": True,
        "0.5": True,
        '"false"': True,
        '"0.0"': True,
        '" "': True,
        "null": None,
        "[]": None,
        "{}": None,
    },
    "DATE": {
        '"2024-2-29"': date(2024, 2, 29),
        '"2023-02-29"': None,
        '"0000-01-01"': None,
        '"2024-03"': None,
        '"2024-03-04 09:15"': None,
        '"2024/03/04"': None,
        "20240304": None,
    },
    "DATETIME": {
        '"2024-03-10 2:30"': datetime(2024, 3, 10, 2, 30),
        '"2024-03-04 24:00"': None,
        '"2024-03-04T09:15"': None,
        '"2024-03-04 09:15:00"': None,
        '"2024-03-04"': None,
    },
    "TIMESTAMP": {
        '"2024-03-04 09:15:7"': datetime(2024, 3, 4, 9, 15, 7),
        '"2024-03-04 09:15:60"': None,
        '"2024-03-04 09:15"': None,
    },
}

VALIDATION_CASES = {
    "latitude": ("double", [-90.0, 90.0], [90.01, float("nan")]),
    "longitude": ("double", [-180.0, 180.0], [-180.01]),
    "celsius": ("double", [-89.2, 56.7], [-89.21, 56.71]),
    "fahrenheit": ("double", [-128.6, 134.0], [-128.61, 134.01]),
    "humidity": ("int", [0, 100], [-1, 101]),
    "timezone": ("string", [" UTC"], ["", " \t", " "]),
    "date": ("date", [date(2024, 2, 29)], []),
    "timestamp": ("timestamp_ntz", [datetime(2024, 2, 29, 10)], []),
    "boolean": ("boolean", [True, False], []),
    "date_text": ("string", ["2024-02-29"], ["2023-02-29", "2024-02"]),
    "timestamp_text": ("string", ["2024-02-29 10:00"], ["2024-02-29", "soon"]),
    "flag": ("int", [0, 1], [2, -1]),
}


def parse_json_value(text):
    return unwrap_parsed_value(parse_with_end_marker(text))


def apply(spark, column_fn, data_type, inputs):
    df = create_local_df(spark, [(value,) for value in inputs], f"value {data_type}")
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("data_type", convert.CONVERSIONS)
def test_conversion(spark, data_type, ansi):
    cases = CONVERSION_CASES[data_type]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        actual = apply(
            spark,
            lambda text: convert.CONVERSIONS[data_type].apply(
                parse_json_value(text).leaf()
            ),
            "string",
            cases,
        )
    assert dict(zip(cases, actual, strict=True)) == cases


@pytest.mark.parametrize("name", validate.VALIDATORS)
def test_validator(spark, name):
    data_type, valid_values, invalid_values = VALIDATION_CASES[name]
    actual = apply(
        spark,
        validate.VALIDATORS[name],
        data_type,
        [*valid_values, *invalid_values, None],
    )
    assert actual == valid_values + [None] * (len(invalid_values) + 1)


def test_parses_only_complete_valid_json(spark):
    # Intentionally malformed JSON inputs.
    malformed = [
        None,
        "",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        '{"a": NaN}',
        '{"a": 1,}',
        "{'a': 1}",
        '{"a": 1',
    ]
    texts = [' {"a": 1}\n', "null", *malformed]
    actual = apply(
        spark,
        lambda text: F.to_json(parse_json_value(text).as_type("variant")),
        "string",
        texts,
    )
    assert actual == ['{"a":1}', "null"] + [None] * len(malformed)


def test_json_paths_support_special_characters_in_keys(spark):
    text = '{"a b": {"say \\"c\\"": 1}}'
    assert apply(
        spark,
        lambda body: parse_json_value(body).at(["a b", 'say "c"']).as_type("int"),
        "string",
        [text],
    ) == [1]


def test_round2_matches_decimal_arithmetic(spark):
    rng = random.Random(3)
    inputs = [20.005 - 10, -2.675, 0.004999, -0.001, 1e15 + 0.125, 1e20]
    inputs += [
        round(rng.uniform(-60, 60), 3) - round(rng.uniform(-60, 60), 2)
        for _ in range(3000)
    ]
    expected = [
        float(
            Decimal(repr(value))
            .quantize(Decimal("1e-6"), ROUND_HALF_UP)
            .quantize(Decimal("0.01"), ROUND_HALF_UP)
        )
        for value in inputs
    ]
    assert apply(spark, numbers.round2, "double", [*inputs, None]) == [*expected, None]


def test_format_decimals_rounds_half_away_from_zero(spark):
    actual = apply(
        spark,
        lambda value: numbers.format_decimals(value, 1),
        "double",
        [35.25, 35.05, -0.04, 1234.0, None],
    )
    assert actual == ["35.3", "35.1", "0.0", "1234.0", "n/a"]


def test_timestamp_ntz_functions_ignore_session_dst_gap(spark):
    in_gap = datetime(2024, 3, 10, 2, 30)
    before_gap = clock.time_literal(datetime(2024, 3, 10, 1, 50))
    assert apply(spark, clock.floor_hours, "timestamp_ntz", [in_gap]) == [
        datetime(2024, 3, 10, 2)
    ]
    diff_minutes = apply(
        spark,
        lambda time: validate.clock_gap_minutes(time, before_gap),
        "timestamp_ntz",
        [in_gap, None],
    )
    assert diff_minutes == [40, None]


def test_date_range_is_inclusive():
    assert len(clock.date_range(date(2024, 2, 28), date(2024, 3, 1))) == 3
    with pytest.raises(ValueError):
        clock.date_range(date(2024, 3, 1), date(2024, 2, 28))

import math
import re
from datetime import date
from itertools import product

import pytest

from isotherm.functions import parsing
from tests.support import evaluate_column_function, parse_utc

# For each parser: valid inputs with their expected values, and invalid inputs that must yield null.
CASES = {
    parsing.parse_number: (
        {
            "12.5": 12.5,
            " -3 ": -3.0,
            "+1e2": 100.0,
            ".5": 0.5,
            "5.": 5.0,
            "1." + "0" * 400: 1.0,
        },
        [
            None,
            "",
            " ",
            ".",
            "NaN",
            "Infinity",
            "1e999",
            "12,5",
            "n/a",
            "1d",
            "0x10",
            "1 2",
            "١",
        ],
    ),
    parsing.parse_date: (
        {"2000-02-29": date(2000, 2, 29), "1780-01-01": date(1780, 1, 1)},
        [
            None,
            "",
            "1900-02-29",
            "2000-13-01",
            "2000-1-01",
            "2000-01",
            " 2000-01-01",
            "0000-01-01",
        ],
    ),
    parsing.parse_utc_time: (
        {"2025-04-28T23:59:59.25": parse_utc("2025-04-28T23:59:59.250")},
        [
            "2025-04-28T24:00:00",
            "2025-04-28 10:00:00",
            "2025-04-28T10:00",
            "2025-04-28T10:00:00Z",
        ],
    ),
    parsing.parse_zoned_time: (
        {
            "2025-04-28T01:00:00+02:00": parse_utc("2025-04-27T23:00:00"),
            "2025-04-28T01:00:00.123456789Z": parse_utc("2025-04-28T01:00:00.123456"),
        },
        [
            "2025-04-28T01:00:00",
            "2025-04-31T01:00:00Z",
            "2025-04-28T01:00:00Z\n",
            "now",
        ],
    ),
    parsing.parse_latitude: (
        {"57.05N": 57.05, "23.45S": -23.45, "95N": 95.0},
        [None, "N", "57.05", "57.05n", "-5.0N", "5.0 N", "5.0E", "1e1N"],
    ),
    parsing.parse_longitude: ({"10.33E": 10.33, "46.60W": -46.6}, ["10.33N", "1E1E"]),
}


@pytest.mark.parametrize("reader", CASES, ids=lambda reader: reader.__name__)
def test_parser_accepts_only_expected_format(spark, reader):
    valid, invalid = CASES[reader]
    actual = evaluate_column_function(spark, reader, "string", [*valid, *invalid])
    assert actual == [*valid.values(), *[None] * len(invalid)]


def test_parse_number_matches_decimal_regex_on_short_strings(spark):
    inputs = [
        "".join(parts) for parts in product(["", *"1.-+ \teEdp", "0x1", "P1"], repeat=4)
    ]
    decimal_pattern = re.compile(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *")
    expected = [
        float(text) if decimal_pattern.fullmatch(text) else None for text in inputs
    ]
    assert (
        evaluate_column_function(spark, parsing.parse_number, "string", inputs)
        == expected
    )


def test_parse_date_requires_four_digit_year(spark):
    years = ["".join(chars) for chars in product("019 -+T*é", repeat=4)]
    expected = [
        date(int(year), 3, 1) if year.isdigit() and int(year) else None
        for year in years
    ]
    assert (
        evaluate_column_function(
            spark, parsing.parse_date, "string", [f"{y}-03-01" for y in years]
        )
        == expected
    )


def test_zero_south_is_not_negative_zero(spark):
    [latitude] = evaluate_column_function(
        spark, parsing.parse_latitude, "string", ["0.00S"]
    )
    assert math.copysign(1, latitude) == 1


def test_finite_replaces_only_nan_and_infinity_with_null(spark):
    numbers = [1.7e308, -5e-324, math.nan, math.inf, -math.inf]
    assert evaluate_column_function(spark, parsing.finite, "double", numbers) == [
        *numbers[:2],
        None,
        None,
        None,
    ]


def test_out_of_range_epoch_millis_returns_null(spark):
    actual = evaluate_column_function(
        spark, parsing.from_epoch_millis, "long", [1_700_000_000_000, 2**62]
    )
    assert actual == [parse_utc("2023-11-14T22:13:20"), None]

"""Tests for column expressions against hand-computed values. Malformed inputs are synthetic."""

from __future__ import annotations

import math
import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from skyledger.functions import arithmetic, clocks, dates, text, weather
from skyledger.schemas import DATE, DOUBLE, INT, STRING, struct
from skyledger.sources.literals import literal_table


def evaluate_cases(spark, function, cases: dict, data_type=STRING) -> dict:
    """Map each key of ``cases`` to the result of ``function``. Tuple keys are unpacked as multiple arguments."""
    inputs = [case if isinstance(case, tuple) else (case,) for case in cases]
    df = literal_table(
        spark, struct(**{f"x{i}": data_type for i in range(len(inputs[0]))}), inputs
    )
    outputs = df.select(function(*map(col, df.columns))).collect()
    return {case: output for case, (output,) in zip(cases, outputs, strict=True)}


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (text.to_string, {" N1 ": "N1", " ": "", "\tx\xa0": "x", "é": "é"}),
        (text.to_string, {"": None, "NA": None, " NA": "NA", "na": "na"}),
        (
            text.to_number,
            {
                "123.0": 123,
                "-1.9": -1.9,
                "+4": 4,
                ".5": 0.5,
                "7.": 7,
                "1.2e1": 12,
                " 3\xa0": 3,
                "3\n": 3,
            },
        ),
        (text.to_number, dict.fromkeys([None, "", ".", "-", "1,204", "M"])),
        (
            text.to_number,
            dict.fromkeys(["NaN", "inf", "1e999", "1d", "0x1p3", "\x011"]),
        ),
        (
            text.to_integer,
            {
                "123.0": 123,
                "-1.9": -1,
                "2147483647.9": 2147483647,
                "2147483648": None,
                "abc": None,
            },
        ),
        (
            text.to_date,
            {
                " 2024-02-29\t": date(2024, 2, 29),
                "2025-02-29": None,
                "2025-1-6": None,
                "0000-01-01": None,
            },
        ),
        (
            text.to_minute,
            {
                "2024-03-10 02:30": datetime(2024, 3, 10, 2, 30),
                "2025-01-06 24:00": None,
            },
        ),
        (text.to_minute, dict.fromkeys(["2025-01-06 05:53:00", "2025-01-06 5:53"])),
        (text.to_minute, dict.fromkeys(["2025-01-06 05:53\n", "2025-02-30 10:53"])),
        (
            clocks.four_digit_clock,
            {
                "905.0": "0905",
                "5": "0005",
                "9999": "9999",
                "10000": "10000",
                "0905h": "0905h",
            },
        ),
        (clocks.clock_hour, {"0005": 0, "905.0": 9, "0975": 9, "2359": 23, "2400": 23}),
        (clocks.clock_hour, dict.fromkeys([None, "2375", "2500"])),
        (
            clocks.known_zone,
            {
                "Europe/Oslo": "Europe/Oslo",
                "\\N": None,
                "+05:00": None,
                "PST": None,
                "Factory": None,
            },
        ),
    ],
)
def test_strings_are_parsed_leniently(spark, function, cases):
    assert evaluate_cases(spark, function, cases) == cases


def test_parsing_and_trimming_match_python_on_random_strings(spark):
    def parse_finite_float(value: str) -> float | None:
        try:
            number = float(value)
        except ValueError:
            return None
        return number if math.isfinite(number) else None

    rng = random.Random(11)
    inputs = {
        "".join(rng.choices("0123456789..+-eEdfxp, \t\n\xa0é~", k=rng.randint(1, 6)))
        for _ in range(20_000)
    }
    expected_numbers = {s: parse_finite_float(s) for s in inputs}
    expected_trimmed = {s: s.strip() for s in inputs}
    assert evaluate_cases(spark, text.to_number, expected_numbers) == expected_numbers
    assert evaluate_cases(spark, text.trimmed, expected_trimmed) == expected_trimmed


def test_as_flag_never_returns_null(spark):
    cases = {
        "1.00": True,
        "0.00": False,
        "0.5": False,
        "-1": True,
        "true": False,
        None: False,
        "inf": False,
    }
    assert (
        evaluate_cases(spark, lambda value: text.as_flag(text.to_number(value)), cases)
        == cases
    )


def test_trimming_and_number_parsing_strip_same_whitespace(spark):
    cases = {f"{space}7{space}": 7 for space in text.WHITE_SPACE}
    assert len(cases) == 25
    assert evaluate_cases(spark, text.to_number, cases) == cases
    assert set(evaluate_cases(spark, text.trimmed, cases).values()) == {"7"}


def test_conditions_returns_first_matching_label(spark):
    cases = {
        (31.9, 10, 0.01): "Snow",
        (32, 10, 0.1): "Light Rain",
        (None, 10, 0.11): "Rain",
        (20, 2.9, 0): "Fog/Low Visibility",
        (20, 3, None): "Cold/Clear",
        (50, 0, 0): "Clear",
        (None, None, None): "Clear",
    }
    assert evaluate_cases(spark, weather.conditions, cases, DOUBLE) == cases


def test_zero_visibility_is_fog_when_trusted(spark):
    cases = {(50, 0, 0): "Fog/Low Visibility"}
    assert (
        evaluate_cases(
            spark,
            lambda *cols: weather.conditions(*cols, trust_zero_visibility=True),
            cases,
            DOUBLE,
        )
        == cases
    )


def test_band_lower_bounds_are_inclusive(spark):
    cases = {
        31.9: "Below Freezing (<32F)",
        32: "Cold (32-50F)",
        85: "Hot (>85F)",
        None: None,
    }
    assert (
        evaluate_cases(spark, weather.TEMPERATURE_BANDS.label, cases, DOUBLE) == cases
    )


def test_knots_to_mph_rounds_half_away_from_zero(spark):
    cases = {10: 11.5, 2500: 2877.0, -2500: -2877.0, None: None}
    assert evaluate_cases(spark, weather.knots_to_mph, cases, DOUBLE) == cases


def test_calendar_attributes(spark):
    cases = {
        date(2025, 1, 6): (2025, 1, 1, 6, 0, "Monday", "January", False, "Winter"),
        date(2025, 11, 30): (2025, 4, 11, 30, 6, "Sunday", "November", True, "Fall"),
        date(2024, 12, 7): (2024, 4, 12, 7, 5, "Saturday", "December", True, "Winter"),
    }
    assert (
        evaluate_cases(
            spark,
            lambda day: F.struct(*dates.calendar_attributes(day).values()),
            cases,
            DATE,
        )
        == cases
    )


def test_exact_mean_matches_decimal_arithmetic(spark):
    rng = random.Random(7)
    groups = [
        [Decimal(rng.randint(-700, 700)) / 20 for _ in range(rng.randint(1, 6))]
        for _ in range(3000)
    ]
    records = [(i, float(x)) for i, group in enumerate(groups) for x in group]
    df = literal_table(spark, struct(id=INT, x=DOUBLE), records)
    expected = {
        i: float((sum(group) / len(group)).quantize(Decimal("0.1"), ROUND_HALF_UP))
        for i, group in enumerate(groups)
    }
    assert (
        dict(
            df.repartition(5)
            .groupBy("id")
            .agg(arithmetic.exact_mean(col("x")))
            .collect()
        )
        == expected
    )


def test_percent_rounds_half_up_and_returns_null_for_zero_denominator(spark):
    cases = {(23, 4000): 0.58, (1, 3): 33.33, (0, 0): None}
    assert (
        evaluate_cases(
            spark, lambda count, total: arithmetic.percent(count, total, 2), cases, INT
        )
        == cases
    )

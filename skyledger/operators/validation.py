"""Advisory data quality checks for the three feeds. They report all invalid values in one scan and drop no rows."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    get,
    lit,
    posexplode,
    when,
)

from skyledger.functions import text
from skyledger.operators.airport_feed import clean_airports, split_airport_lines
from skyledger.operators.coercion import map_columns
from skyledger.operators.weather_feed import conform_weather
from skyledger.sources.landing import flight_file_rows
from skyledger.sources.warehouse import read_table, read_tables


@dataclass(frozen=True)
class Rule:
    """Constraints on a raw string field. A missing value can only violate ``required``."""

    required: bool = False
    length: tuple[int, int] | None = None
    between: tuple[float, float] | None = None
    strictly_between: tuple[float, float] | None = None
    one_of: tuple[float, ...] | None = None

    @property
    def is_numeric(self) -> bool:
        return bool(self.between or self.strictly_between or self.one_of)


# Plausible value ranges: delays and air time in minutes, weather in degrees Fahrenheit, mph, miles and inches.
DELAY_RANGE = (-150, 5000)
AIRPORT_CODE_LENGTH = (3, 5)
FLIGHT_RULES = {
    "flightdate": Rule(required=True),
    "reporting_airline": Rule(required=True, length=(2, 10)),
    "flight_number_reporting_airline": Rule(strictly_between=(0, math.inf)),
    "origin": Rule(required=True, length=AIRPORT_CODE_LENGTH),
    "dest": Rule(required=True, length=AIRPORT_CODE_LENGTH),
    "depdelay": Rule(between=DELAY_RANGE),
    "arrdelay": Rule(between=DELAY_RANGE),
    "cancelled": Rule(required=True, one_of=(0, 1)),
    "diverted": Rule(required=True, one_of=(0, 1)),
    "distance": Rule(strictly_between=(0, math.inf)),
    "airtime": Rule(strictly_between=(0, 1500)),
}
AIRPORT_RULES = {
    "airport_name": Rule(required=True),
    "country": Rule(required=True),
    "latitude": Rule(required=True, between=(-90, 90)),
    "longitude": Rule(required=True, between=(-180, 180)),
}
WEATHER_RANGES = {
    "avg_temperature": (-60, 130),
    "max_temperature": (-60, 135),
    "min_temperature": (-70, 125),
    "avg_wind_speed": (0, 200),
    "max_wind_speed": (0, 300),
    "avg_visibility": (0, 50),
    "precipitation": (0, math.inf),
    "snow_depth": (0, math.inf),
}


def rule_failures(
    raw_df: DataFrame, id_cols: Sequence[str], rules: Mapping[str, Rule]
) -> DataFrame:
    """Return one row per invalid value, with ``id_cols``, ``column_name``, ``check_name`` and ``failure_value``."""
    failed_checks = {
        name: _first_failed_check(name, rule) for name, rule in rules.items()
    }
    failures = _explode_failures(
        _with_numeric_columns(raw_df, rules), id_cols, failed_checks
    )
    return failures.withColumn(
        "failure_value", text.null_if_missing(col("failure_value"))
    )


def with_failures(raw_df: DataFrame, rules: Mapping[str, Rule]) -> DataFrame:
    """Add a ``failures`` column of space-separated ``column:check`` labels, empty for valid rows."""
    failure_labels = (
        concat(lit(f"{name}:"), _first_failed_check(name, rule))
        for name, rule in rules.items()
    )
    return (
        _with_numeric_columns(raw_df, rules)
        .withColumn("failures", concat_ws(" ", *failure_labels))
        .drop(*map(_numeric_column_name, rules))
    )


def _with_numeric_columns(raw_df: DataFrame, rules: Mapping[str, Rule]) -> DataFrame:
    numeric_cols = {
        _numeric_column_name(name): col(name)
        for name, rule in rules.items()
        if rule.is_numeric
    }
    return map_columns(
        raw_df.withColumns(numeric_cols), list(numeric_cols), text.to_number
    )


def _numeric_column_name(name: str) -> str:
    return f"_{name}_number"


@cache
def _first_failed_check(name: str, rule: Rule) -> Column:
    """Return the name of the first check that a value fails, or null if all checks pass."""
    numeric_value = col(_numeric_column_name(name))
    check = when(
        text.null_if_missing(col(name)).isNull(),
        lit("not_null" if rule.required else None).cast("string"),
    )
    if rule.length:
        check = check.when(~F.length(name).between(*rule.length), "length")
    if rule.is_numeric:
        check = check.when(numeric_value.isNull(), "not_number")
    if rule.between:
        check = check.when(~numeric_value.between(*rule.between), "range")
    if rule.strictly_between:
        low, high = rule.strictly_between
        check = check.when((numeric_value <= low) | (numeric_value >= high), "range")
    if rule.one_of:
        check = check.when(~numeric_value.isin(*rule.one_of), "membership")
    return check


def _explode_failures(
    df: DataFrame, id_cols: Sequence[str], failed_checks: Mapping[str, Column]
) -> DataFrame:
    check_results = df.select(
        "*", posexplode(array(*failed_checks.values())).alias("_column", "check_name")
    )
    return check_results.filter("check_name IS NOT NULL").select(
        *id_cols,
        get(lit(list(failed_checks)), "_column").alias("column_name"),
        "check_name",
        get(array(*failed_checks), "_column").alias("failure_value"),
    )


def validate_flights(feed: DataFrame) -> DataFrame:
    """Return the flight file values that violate :data:`FLIGHT_RULES`, with their file name and row number."""
    return rule_failures(flight_file_rows(feed), ["file_name", "row_num"], FLIGHT_RULES)


def validate_airports(cleaned_airports: DataFrame) -> DataFrame:
    """Return the string fields of cleaned airport records that violate :data:`AIRPORT_RULES`."""
    return rule_failures(cleaned_airports, ["line_num", "airport_code"], AIRPORT_RULES)


def weather_range_failures(readings: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Return the typed measurements outside :data:`WEATHER_RANGES`, skipping columns absent from ``readings``."""
    return _explode_failures(
        readings,
        id_cols,
        {
            name: _failed_range_check(name)
            for name in WEATHER_RANGES
            if name in readings.columns
        },
    )


@cache
def _failed_range_check(name: str) -> Column:
    return when(~col(name).between(*WEATHER_RANGES[name]), "range")


def validate_observations(observations: DataFrame) -> DataFrame:
    """Return ``column_name`` and ``check_name`` for each failure in the observations about to be loaded."""
    code_failures = rule_failures(
        observations, [], {"airport_code": Rule(length=AIRPORT_CODE_LENGTH)}
    )
    return (
        weather_range_failures(observations, [])
        .drop("failure_value")
        .union(code_failures.drop("failure_value"))
    )


def validate_weather(feed: DataFrame, stored_readings: DataFrame) -> DataFrame:
    """Return out-of-range weather values, identified by ``dataset`` ('feed' or 'stored') and ``record_id``."""
    failure_dfs = [
        weather_range_failures(readings, [id_col]).selectExpr(
            f"'{dataset}' AS dataset",
            f"{id_col} AS record_id",
            "column_name",
            "failure_value",
        )
        for dataset, readings, id_col in (
            ("feed", conform_weather(feed), "reading_num"),
            ("stored", stored_readings, "observation_id"),
        )
    ]
    return DataFrame.union(*failure_dfs)


def validate_weather_codes(stored_readings: DataFrame) -> DataFrame:
    """Return the stored readings whose airport code has an invalid length."""
    invalid_df = stored_readings.filter(
        ~F.length("airport_code").between(*AIRPORT_CODE_LENGTH)
    )
    return invalid_df.select("observation_id", "airport_code", "observation_time")


def query_validate_flights(spark: SparkSession, root: str) -> DataFrame:
    """Return all rule violations in the staged flight files."""
    return validate_flights(read_table(spark, root, "flight_feed"))


def query_validate_airports(spark: SparkSession, root: str) -> DataFrame:
    """Return all rule violations in the staged airport list after cleaning."""
    return validate_airports(
        clean_airports(split_airport_lines(read_table(spark, root, "airport_feed")))
    )


def query_validate_weather(spark: SparkSession, root: str) -> DataFrame:
    """Return all physically impossible values in the staged and stored readings."""
    return validate_weather(
        *read_tables(spark, root, "weather_feed", "weather_observations")
    )


def query_validate_weather_codes(spark: SparkSession, root: str) -> DataFrame:
    """Return all stored readings whose airport code is not 3 to 5 characters long."""
    return validate_weather_codes(read_table(spark, root, "weather_observations"))

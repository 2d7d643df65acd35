"""Per-airport linear regression of departure delay, in minutes, on weather measures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, var_pop

from skyledger.functions.arithmetic import exact_mean
from skyledger.operators.hourly_weather import (
    DEPARTURE_HOUR_KEY,
    HOURLY_MEASURES,
    hourly_weather,
    with_weather,
)
from skyledger.operators.least_squares import fit_per_group
from skyledger.sources.warehouse import read_tables

_COEFFICIENTS = {
    "origin_temperature": "per_degree",
    "origin_wind_speed": "per_mph",
    "origin_visibility": "per_mile",
    "origin_precipitation": "per_inch",
}


def weather_delay_regression(
    flights: DataFrame, readings: DataFrame, min_flights: int = 30
) -> DataFrame:
    """Regress ``dep_delay`` on unrounded departure-hour weather for each origin, using ordinary least squares.

    Flights in the same hour share their weather, so each hour is aggregated into one weighted point,
    which is equivalent to fitting individual flights. If the solution is not unique (for example, at an
    airport where it never rained), the coefficients and ``r_squared`` are null.
    """
    hourly_delays = (
        flights.filter("dep_delay IS NOT NULL")
        .groupBy(*DEPARTURE_HOUR_KEY)
        .agg(
            count("*").alias("weight"),
            exact_mean(col("dep_delay"), digits=None).alias("response"),
            (var_pop("dep_delay") * count("*")).alias("spread"),
        )
    )
    weather = hourly_weather(readings, digits=None).dropna(subset=HOURLY_MEASURES)
    fits = fit_per_group(
        with_weather(hourly_delays, weather, "origin", HOURLY_MEASURES),
        "origin_airport",
        list(_COEFFICIENTS),
    )
    renamed = fits.withColumnsRenamed({"observations": "flights_used", **_COEFFICIENTS})
    return renamed.filter(col("flights_used") >= min_flights)


def query_weather_delay_regression(spark: SparkSession, root: str) -> DataFrame:
    """Estimate each airport's minutes of departure delay per degree, mph, mile of visibility and inch of rain."""
    return weather_delay_regression(
        *read_tables(spark, root, "flights", "weather_observations")
    )

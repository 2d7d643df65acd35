"""Predict the probability that a scheduled flight arrives late or is cancelled due to weather.

To avoid target leakage, features come only from the schedule and from weather readings in the
scheduled departure hour, never from the flight's outcome.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, weekday

from skyledger.functions.weather import TEMPERATURE_BANDS, VISIBILITY_BANDS, WIND_BANDS
from skyledger.models.classifier import BacktestResult, backtest
from skyledger.operators.hourly_weather import read_flights_and_weather, with_weather
from skyledger.operators.tallies import is_weather_cancellation
from skyledger.schemas import HOUR_KEY
from skyledger.sources.scratch import materialize, new_folder, scratch_scope

TRAIN_BEFORE = date(2024, 11, 1)

_WEATHER_FEATURES = ["conditions", "temperature", "visibility", "wind"]
_ORIGIN_WEATHER_FEATURES = [f"origin_{name}" for name in _WEATHER_FEATURES]
_DEST_WEATHER_FEATURES = [f"dest_{name}" for name in _WEATHER_FEATURES]
LATE_ARRIVAL_FEATURES = [
    "carrier_code",
    "origin_airport",
    "dep_hour",
    "weekday",
    *_ORIGIN_WEATHER_FEATURES,
    "dest_conditions",
]
CANCELLATION_FEATURES = [*_ORIGIN_WEATHER_FEATURES, *_DEST_WEATHER_FEATURES]


def with_features(flights: DataFrame, hourly: DataFrame) -> DataFrame:
    """Add the weekday and the banded origin and destination weather, which is null where there is no reading."""
    bands = hourly.select(
        *HOUR_KEY,
        "conditions",
        TEMPERATURE_BANDS.label(col("temperature")).alias("temperature"),
        VISIBILITY_BANDS.label(col("visibility")).alias("visibility"),
        WIND_BANDS.label(col("wind_speed")).alias("wind"),
    )
    weather = materialize(bands)
    origin_joined = with_weather(flights, weather, "origin", _WEATHER_FEATURES, "left")
    return with_weather(
        origin_joined, weather, "dest", _WEATHER_FEATURES, "left"
    ).withColumn("weekday", weekday("flight_date"))


def predict_late_arrivals(
    flights: DataFrame, hourly: DataFrame, folder: str, cutoff: date = TRAIN_BEFORE
) -> BacktestResult:
    """Train an ``arr_delay_15`` classifier on completed flights before ``cutoff`` and score the later ones."""
    with scratch_scope(flights.sparkSession):
        examples = with_features(
            flights.filter("NOT cancelled AND NOT diverted"), hourly
        )
        return backtest(examples, "arr_delay_15", LATE_ARRIVAL_FEATURES, cutoff, folder)


def predict_weather_cancellations(
    flights: DataFrame, hourly: DataFrame, folder: str, cutoff: date = TRAIN_BEFORE
) -> BacktestResult:
    """Train a ``weather_cancelled`` classifier on flights with origin weather before ``cutoff`` and score the later ones."""
    with scratch_scope(flights.sparkSession):
        examples = with_features(flights, hourly).filter(
            "origin_conditions IS NOT NULL"
        )
        labelled = examples.withColumn("weather_cancelled", is_weather_cancellation())
        return backtest(
            labelled, "weather_cancelled", CANCELLATION_FEATURES, cutoff, folder
        )


def query_predict_late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Predict each recent flight's probability of arriving at least 15 minutes late, training on earlier flights."""
    return predict_late_arrivals(
        *read_flights_and_weather(spark, root), new_folder(spark)
    ).scores


def query_predict_weather_cancellations(spark: SparkSession, root: str) -> DataFrame:
    """Predict each recent flight's probability of a weather cancellation, training on earlier flights."""
    return predict_weather_cancellations(
        *read_flights_and_weather(spark, root), new_folder(spark)
    ).scores

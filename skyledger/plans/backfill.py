"""Backfill missing weather observations for stored flights."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from skyledger.operators.dimensions import flown_dates
from skyledger.operators.hourly_weather import DEPARTURE_HOUR_KEY
from skyledger.operators.keys import keep_first
from skyledger.operators.weather_feed import (
    on_flight_dates,
    stations_of,
    to_observations,
)
from skyledger.plans.weather import refresh_weather_hourly, store_observations
from skyledger.schemas import HOUR_KEY
from skyledger.sources.landing import Landing
from skyledger.sources.scratch import materialize
from skyledger.sources.warehouse import Warehouse


def _hours_with_readings(readings: DataFrame) -> DataFrame:
    hours = readings.selectExpr(
        "airport_code", "date(observation_time)", "hour(observation_time)"
    )
    return hours.toDF(*HOUR_KEY).distinct()


def weather_gaps(
    flights: DataFrame, readings: DataFrame, stations: DataFrame
) -> DataFrame:
    """Return the hours with departures but no reading, and their departure ``count``, per airport with a station."""
    hourly_departures = (
        flights.select(*DEPARTURE_HOUR_KEY)
        .toDF(*HOUR_KEY)
        .dropna()
        .groupBy(*HOUR_KEY)
        .count()
    )
    return hourly_departures.join(
        _hours_with_readings(readings), HOUR_KEY, "left_anti"
    ).join(stations, "airport_code", "left_semi")


def load_station_date_ranges(
    warehouse: Warehouse,
    landing: Landing,
    stations: DataFrame,
    start_date: date | Column,
    end_date: date | Column,
) -> tuple[DataFrame, DataFrame]:
    """Load readings from the landing zone for the given stations and date ranges, only on dates with flights.

    ``stations`` must contain ``airport_code`` and ``station_id``. Each date bound may be a literal or a column
    of ``stations``. Returns the fetched readings and the inserted readings.
    """
    date_bounds = lit(start_date).alias("first"), lit(end_date).alias("last")
    station_ranges = stations.select("airport_code", "station_id", *date_bounds)
    feed = landing.weather_feed(station_ranges, col("first"), col("last"))
    # Airports that share a station may need different date ranges.
    fetched_df = to_observations(
        feed, station_ranges, keep=("reading_num", "first", "last")
    )
    fetched_df = fetched_df.filter(
        col("observation_date").between(col("first"), col("last"))
    ).drop("first", "last")
    load_result = store_observations(
        warehouse, on_flight_dates(fetched_df, flown_dates(warehouse.read("flights")))
    )
    if warehouse.table("weather_hourly").exists():
        refresh_weather_hourly(warehouse)
    return fetched_df, load_result.added


def backfill_weather_gaps(warehouse: Warehouse, landing: Landing) -> DataFrame:
    """Backfill each station from its first to its last gap date and return a summary per airport.

    An airport with multiple station IDs is loaded from all of them and reported under the first in sort order.
    """
    stations = stations_of(warehouse)
    gaps = materialize(
        weather_gaps(
            warehouse.read("flights"), warehouse.read("weather_observations"), stations
        )
    )
    gap_ranges = materialize(
        gaps.groupBy("airport_code").agg(
            F.min("observation_date").alias("start_date"),
            F.max("observation_date").alias("end_date"),
            count("*").alias("gap_hours"),
            F.sum("count").alias("gap_flights"),
        )
    )
    station_ranges = stations.join(gap_ranges, "airport_code")
    fetched_df, inserted_df = load_station_date_ranges(
        warehouse, landing, station_ranges, col("start_date"), col("end_date")
    )
    report = keep_first(station_ranges, ["airport_code"], ["station_id"])
    filled_gaps = gaps.join(_hours_with_readings(inserted_df), HOUR_KEY, "left_semi")
    for df, *agg_exprs in (
        (fetched_df, "count(*) AS readings_fetched"),
        (inserted_df, "count(*) AS readings_added"),
        (filled_gaps, "count(*) AS hours_filled", "sum(count) AS flights_recovered"),
    ):
        report = report.join(
            df.groupBy("airport_code").agg(*map(expr, agg_exprs)),
            "airport_code",
            "left",
        )
    return report.fillna(0)

"""Fill in missing origin weather for flights from the nearest airport that has an observation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, struct

from skyledger.operators.hourly_weather import (
    DEPARTURE_HOUR_KEY,
    HOURLY_MEASURES,
    read_flights_and_weather,
)
from skyledger.schemas import HOUR_KEY
from skyledger.sources.scratch import materialize
from skyledger.sources.warehouse import read_table

EARTH_RADIUS_MILES = 3959

_WEATHER_COLUMNS = [*HOURLY_MEASURES, "conditions"]
# Convert latitude and longitude to Cartesian coordinates on the unit sphere.
_CARTESIAN_EXPRS = {
    "x": "cos(lat) * cos(lon)",
    "y": "cos(lat) * sin(lon)",
    "z": "sin(lat)",
}


def neighbouring_airports(airports: DataFrame, radius_miles: float) -> DataFrame:
    """Return ``origin_airport``/``weather_airport`` pairs whose great-circle ``distance_miles`` is within the radius.

    Airports are bucketed into a 3D grid with cells as wide as the radius, and compared only within the same or
    adjacent cells. Unlike a latitude/longitude grid, this needs no special handling at the poles or the date line.
    """
    valid_airports = airports.filter("abs(latitude) <= 90 AND abs(longitude) <= 180")
    points = valid_airports.selectExpr(
        "airport_code", "radians(latitude) AS lat", "radians(longitude) AS lon"
    )
    grid_scale = EARTH_RADIUS_MILES / max(radius_miles, 1)
    airport_cells = points.withColumns(
        {
            axis: floor(F.expr(expr) * grid_scale)
            for axis, expr in _CARTESIAN_EXPRS.items()
        }
    )
    search_cells = airport_cells.toDF(
        "origin_airport", "own_lat", "own_lon", *_CARTESIAN_EXPRS
    )
    for axis in _CARTESIAN_EXPRS:
        search_cells = search_cells.withColumn(
            axis, F.expr(f"explode(sequence({axis} - 1, {axis} + 1))")
        )
    haversine = "pow(sin((lat - own_lat) / 2), 2) + cos(lat) * cos(own_lat) * pow(sin((lon - own_lon) / 2), 2)"
    distance = f"2 * {EARTH_RADIUS_MILES} * asin(sqrt(least({haversine}, 1))) AS distance_miles"
    pairs = search_cells.join(airport_cells, list(_CARTESIAN_EXPRS)).withColumnRenamed(
        "airport_code", "weather_airport"
    )
    pair_distances = pairs.selectExpr("origin_airport", "weather_airport", distance)
    return pair_distances.filter(col("distance_miles") <= radius_miles)


def borrow_nearby_weather(
    flights: DataFrame,
    hourly: DataFrame,
    airports: DataFrame,
    radius_miles: float = 100,
) -> DataFrame:
    """Return each flight's departure-hour weather, falling back from its origin to the nearest reporting airport.

    The weather is null if no airport within the radius has an observation. Distance ties are broken by airport
    code. The fallback is resolved once per origin and hour, not per flight.
    """
    _, *time_keys = DEPARTURE_HOUR_KEY
    observations = materialize(
        hourly.select(*HOUR_KEY, *_WEATHER_COLUMNS).toDF(
            "weather_airport", *time_keys, *_WEATHER_COLUMNS
        )
    )
    origin_weather = observations.selectExpr(
        "weather_airport AS origin_airport", "0D AS distance_miles", "*"
    )
    missing_hours = (
        flights.select(*DEPARTURE_HOUR_KEY)
        .distinct()
        .join(origin_weather, DEPARTURE_HOUR_KEY, "left_anti")
    )

    stations = observations.select("weather_airport").distinct()
    nearby_stations = materialize(
        neighbouring_airports(airports, radius_miles).join(stations, "weather_airport")
    )
    candidates = missing_hours.join(nearby_stations, "origin_airport").join(
        observations, ["weather_airport", *time_keys]
    )
    nearest = F.min(
        struct("distance_miles", "weather_airport", *_WEATHER_COLUMNS)
    ).alias("nearest")
    fallback_weather = (
        candidates.groupBy(*DEPARTURE_HOUR_KEY)
        .agg(nearest)
        .select(*DEPARTURE_HOUR_KEY, "nearest.*")
    )
    joined = flights.join(
        materialize(origin_weather.unionByName(fallback_weather)),
        DEPARTURE_HOUR_KEY,
        "left",
    )
    return joined.select(
        "flight_id", "weather_airport", "distance_miles", *_WEATHER_COLUMNS
    )


def query_borrow_nearby_weather(
    spark: SparkSession, root: str, radius_miles: float = 100
) -> DataFrame:
    """Return each flight's departure weather, falling back from its origin to the nearest reporting airport."""
    flights, hourly = read_flights_and_weather(spark, root)
    return borrow_nearby_weather(
        flights, hourly, read_table(spark, root, "airports"), radius_miles
    )

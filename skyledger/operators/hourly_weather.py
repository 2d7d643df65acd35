"""Aggregate weather readings by hour and join them to flights.

Stations can report many times an hour, so joining flights to raw readings would duplicate flights.
Flights are joined to one row per airport and hour instead. Readings are in UTC and flight times are
local; by default they are compared without time zone conversion. Use :func:`local_hourly_weather`
for a rollup aligned with local time.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    convert_timezone,
    count,
    expr,
    hour,
    lit,
    timestamp_add,
)

from skyledger.functions.arithmetic import exact_mean
from skyledger.functions.clocks import known_zone
from skyledger.functions.weather import conditions
from skyledger.schemas import HOUR_KEY, WEATHER_HOURLY
from skyledger.sources.tables import is_on_dates
from skyledger.sources.warehouse import Warehouse, read_table, read_tables

HOURLY_MEASURES = ["temperature", "wind_speed", "visibility", "precipitation"]
DEPARTURE_HOUR_KEY = ["origin_airport", "flight_date", "dep_hour"]
# Each write to the hourly table is labelled with this prefix and the version of the source readings.
SOURCE_VERSION_LABEL = "covers"


@cache
def _aggregates(digits: int | None) -> tuple[Column, ...]:
    return (
        count("*").alias("readings"),
        exact_mean(col("avg_temperature"), digits).alias("temperature"),
        exact_mean(col("avg_wind_speed"), digits).alias("wind_speed"),
        exact_mean(col("avg_visibility"), digits).alias("visibility"),
        F.max("precipitation").alias("precipitation"),
    )


@cache
def _derived_columns() -> dict[str, Column]:
    return {
        "observation_hour": timestamp_add(
            "HOUR", "hour", col("observation_date").cast("timestamp_ntz")
        ),
        "conditions": conditions(
            col("temperature"), col("visibility"), col("precipitation")
        ),
    }


def with_hour(readings: DataFrame) -> DataFrame:
    """Add the ``hour`` of each reading, which completes its hourly key."""
    return readings.withColumn("hour", hour("observation_time"))


def hourly_weather(
    readings: DataFrame, digits: int | None = 1, keep: Sequence[str] = ()
) -> DataFrame:
    """Aggregate readings to one row per airport and hour, omitting hours with no readings.

    Temperature, wind and visibility are means rounded to ``digits``. Precipitation is the maximum,
    because stations report a running total for the hour. ``conditions`` is derived from these hourly values.
    ``keep`` lists additional columns to retain, which must be constant per airport.
    """
    hourly = with_hour(readings).groupBy(*HOUR_KEY, *keep).agg(*_aggregates(digits))
    return hourly.withColumns(_derived_columns()).select(*WEATHER_HOURLY.names, *keep)


def airport_zones(airports: DataFrame) -> DataFrame:
    """Return ``airport_code`` and ``zone``, which is null unless the stored time zone is valid."""
    return airports.select("airport_code", known_zone(col("timezone")).alias("zone"))


def local_hourly_weather(readings: DataFrame, airports: DataFrame) -> DataFrame:
    """Compute :func:`hourly_weather` in each airport's local time, as a drop-in replacement for the UTC rollup.

    Airports without a valid time zone stay in UTC, with ``shifted`` set to false. The repeated hour
    at the end of daylight saving time is aggregated into one row.
    """
    joined = readings.join(airport_zones(airports), "airport_code", "left")
    local_time = coalesce(
        convert_timezone(lit("UTC"), col("zone"), "observation_time"),
        "observation_time",
    )
    local_readings = joined.withColumns(
        {"observation_time": local_time, "shifted": col("zone").isNotNull()}
    )
    return hourly_weather(
        local_readings.withColumn("observation_date", expr("date(observation_time)")),
        keep=["shifted"],
    )


def last_processed_version(warehouse: Warehouse) -> int | None:
    """Return the last readings version processed into the hourly table, or None if that table does not exist."""
    hourly = warehouse.table("weather_hourly")
    if label := hourly.latest_label():
        return int(label.removeprefix(SOURCE_VERSION_LABEL))
    return 0 if hourly.exists() else None


def current_hourly_weather(warehouse: Warehouse) -> DataFrame:
    """Read the hourly table maintained by the load jobs, or aggregate the readings if it does not exist.

    Dates whose readings have changed since the table was written are recomputed, for example after a
    load that was interrupted between writing the readings and the hourly table.
    """
    readings = warehouse.table("weather_observations")
    processed_version = last_processed_version(warehouse)
    if processed_version is None:
        return hourly_weather(readings.read())
    stored, (_, stale_dates) = warehouse.read("weather_hourly"), readings.changes_since(
        processed_version
    )
    if not stale_dates:
        return stored
    return stored.filter(~is_on_dates("observation_date", stale_dates)).unionByName(
        hourly_weather(readings.read_dates(stale_dates))
    )


def read_flights_and_weather(
    spark: SparkSession, root: str
) -> tuple[DataFrame, DataFrame]:
    """Read the flights and hourly weather from the warehouse at ``root``."""
    warehouse = Warehouse.open(spark, root)
    return warehouse.read("flights"), current_hourly_weather(warehouse)


def with_weather(
    df: DataFrame,
    hourly: DataFrame,
    endpoint: str,
    columns: Sequence[str],
    how: str = "inner",
    within: Sequence[str] = (),
) -> DataFrame:
    """Join hourly ``columns`` for the flight's ``endpoint`` ('origin' or 'dest') as ``<endpoint>_<column>``.

    Both endpoints are looked up at the date and hour of scheduled *departure*. The join never duplicates rows.
    ``within`` lists additional join keys, such as a column by which both sides are already partitioned.
    """
    join_keys = [f"{endpoint}_airport", "flight_date", "dep_hour", *within]
    weather = hourly.select(*HOUR_KEY, *within, *columns).toDF(
        *join_keys, *(f"{endpoint}_{name}" for name in columns)
    )
    return df.join(weather, join_keys, how)


def query_weather_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Aggregate the stored readings by airport and UTC hour, without writing anything."""
    return hourly_weather(read_table(spark, root, "weather_observations"))


def query_weather_hourly_local_time(spark: SparkSession, root: str) -> DataFrame:
    """Aggregate the stored readings by airport and local hour."""
    hourly = local_hourly_weather(
        *read_tables(spark, root, "weather_observations", "airports")
    )
    return hourly.selectExpr(
        "airport_code",
        "observation_date AS local_date",
        "hour AS local_hour",
        "shifted",
        "readings",
        *HOURLY_MEASURES,
    )

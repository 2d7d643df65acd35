"""Join a flight stream with a weather reading stream, regardless of which side arrives first.

A stream-stream join without a watermark would keep both tables in state and pair every flight with
every reading in its hour. Instead, each micro-batch is appended to an arrivals table, with its readings
pre-aggregated to one row per airport and hour, and the join is computed incrementally: new flights with
all readings so far, and earlier flights with new readings. Unaffected hours are filtered out as they are scanned.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit
from pyspark.sql.streaming import StreamingQuery

from skyledger.operators.flight_feed import with_departure_hour
from skyledger.operators.hourly_weather import DEPARTURE_HOUR_KEY, with_hour
from skyledger.schemas import BIGINT, DATE, DOUBLE, HOUR_KEY, INT, STRING, struct
from skyledger.sources.scratch import materialize
from skyledger.sources.tables import TableSpec, distinct_dates
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.runner import start

_WEATHER_AGGREGATE_TYPES = {
    "readings": BIGINT,
    "min_visibility": DOUBLE,
    "max_wind": DOUBLE,
    "max_precipitation": DOUBLE,
}

# Rows with a flight_id are flights; the others are hourly weather aggregates from a single batch.
MATCH_ARRIVALS = TableSpec(
    "match_arrivals",
    struct(
        airport_code=STRING,
        observation_date=DATE,
        hour=INT,
        batch_id=BIGINT,
        flight_id=BIGINT,
        **_WEATHER_AGGREGATE_TYPES,
    ),
    "observation_date",
)
# One partial aggregate per flight and batch in which it matched readings; flight_weather_matches merges them.
MATCHES = TableSpec(
    "flight_weather_matches", struct(flight_id=BIGINT, **_WEATHER_AGGREGATE_TYPES)
)


def _merge_aggregates() -> list[Column]:
    return [
        F.sum("readings").alias("readings"),
        F.min("min_visibility").alias("min_visibility"),
        F.max("max_wind").alias("max_wind"),
        F.max("max_precipitation").alias("max_precipitation"),
    ]


def match_flights_to_weather(
    flights: DataFrame,
    readings: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Match each flight to the weather readings at its origin airport in its scheduled departure hour."""
    departures = (
        with_departure_hour(flights)
        .select(*DEPARTURE_HOUR_KEY, "flight_id")
        .toDF(*HOUR_KEY, "flight_id")
    )
    weather = with_hour(readings).selectExpr(
        *HOUR_KEY, "1L", "avg_visibility", "avg_wind_speed", "precipitation"
    )
    arrivals = departures.unionByName(
        weather.toDF(*HOUR_KEY, *_WEATHER_AGGREGATE_TYPES), allowMissingColumns=True
    )
    return start(
        arrivals, partial(match_batch, warehouse), warehouse, MATCHES.name, interval
    )


def match_batch(warehouse: Warehouse, batch: DataFrame, batch_id: int) -> None:
    """Store a micro-batch of flights and readings, and append the new matches it produces."""
    arrivals_table = warehouse.table(MATCH_ARRIVALS)
    batch_label = f"batch{batch_id}"
    is_flight = col("flight_id").isNotNull()
    hourly_weather = (
        batch.filter(~is_flight).groupBy(*HOUR_KEY).agg(*_merge_aggregates())
    )
    new_arrivals = batch.filter(is_flight).unionByName(
        hourly_weather, allowMissingColumns=True
    )
    appended = arrivals_table.append(
        new_arrivals.withColumn("batch_id", lit(batch_id)), batch_label
    )

    batch_keys = materialize(appended.select(*HOUR_KEY).distinct())
    arrivals = arrivals_table.read_dates(
        distinct_dates(batch_keys, "observation_date")
    ).join(batch_keys, HOUR_KEY, "left_semi")
    arrivals = arrivals.withColumn("is_new", col("batch_id") == batch_id)
    # New flights join with all readings so far; earlier flights join only with new readings.
    is_new_join_key = explode(expr("if(is_new, array(true, false), array(true))"))
    exploded_readings = arrivals.filter(~is_flight).withColumn(
        "is_new", is_new_join_key
    )
    weather = exploded_readings.groupBy(*HOUR_KEY, "is_new").agg(*_merge_aggregates())
    flights = arrivals.filter(is_flight).select(*HOUR_KEY, "is_new", "flight_id")
    warehouse.table(MATCHES).append(
        flights.join(materialize(weather), [*HOUR_KEY, "is_new"]), batch_label
    )


def flight_weather_matches(warehouse: Warehouse) -> DataFrame:
    """Return each matched flight's reading count, minimum visibility, and maximum wind and precipitation."""
    return warehouse.read(MATCHES).groupBy("flight_id").agg(*_merge_aggregates())

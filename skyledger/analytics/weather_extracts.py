"""Row-level weather extracts: flights enriched with weather, and labelled weather readings."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    convert_timezone,
    expr,
    isnull,
    lit,
    pmod,
)

from skyledger.functions.clocks import wall_clock_time
from skyledger.functions.dates import hour_number
from skyledger.functions.text import to_integer
from skyledger.functions.weather import (
    TEMPERATURE_BANDS,
    VISIBILITY_BANDS,
    WIND_BANDS,
    classify_reading_conditions,
)
from skyledger.operators.hourly_weather import (
    HOURLY_MEASURES,
    airport_zones,
    current_hourly_weather,
    read_flights_and_weather,
    with_weather,
)
from skyledger.operators.ordered_groups import MAX_GROUP_ROWS, OrderedGroups
from skyledger.schemas import HOUR_KEY
from skyledger.sources.scratch import fits_broadcast, materialize
from skyledger.sources.warehouse import Warehouse, read_table, read_tables

_LEG_COLUMNS = [
    "flight_id",
    "flight_date",
    "origin_airport",
    "dest_airport",
    "dep_hour",
]
_READING_COLUMNS = [
    "observation_time",
    "avg_temperature",
    "avg_wind_speed",
    "avg_visibility",
    "precipitation",
]
_BANDS = {
    "temp_range": TEMPERATURE_BANDS,
    "visibility_range": VISIBILITY_BANDS,
    "wind_range": WIND_BANDS,
}
_PERIOD_DAYS = 16
# Each task holds its weather rows in memory, about 10 MB each for origin and destination. Flights are streamed.
_WEATHER_ROWS_PER_TASK = 50_000
_FLIGHTS_PER_TASK = 500_000


def _materialize_hourly_lookup(hourly: DataFrame) -> DataFrame:
    """Materialize the weather lookup so it is computed once and a hub's skewed hours can be split."""
    return materialize(hourly.select(*HOUR_KEY, *HOURLY_MEASURES))


def _prefixed_measure_names(prefix: str) -> list[str]:
    return [f"{prefix}_{name}" for name in HOURLY_MEASURES]


def flights_with_origin_weather(flights: DataFrame, hourly: DataFrame) -> DataFrame:
    """Inner join flights to the weather at their origin in the departure hour."""
    return with_weather(
        flights, _materialize_hourly_lookup(hourly), "origin", HOURLY_MEASURES
    ).select(*_LEG_COLUMNS, *_prefixed_measure_names("origin"))


def flights_with_weather(flights: DataFrame, hourly: DataFrame) -> DataFrame:
    """Extend :func:`flights_with_origin_weather` with destination weather for the same hour, where available.

    Both joins use the departure hour, so they share one shuffle by hour. Skewed hours, with too many flights
    for one task, are joined by airport and hour instead, so adaptive query execution can split them.
    """
    lookup = _materialize_hourly_lookup(hourly)
    if fits_broadcast(lookup):
        return _join_origin_and_dest_weather(flights, lookup)

    legs = flights.select(
        *_LEG_COLUMNS, hour_number("flight_date", col("dep_hour")).alias("hour_number")
    )
    lookup = lookup.withColumn(
        "hour_number", hour_number("observation_date", col("hour"))
    )
    num_partitions, skewed_hours = _plan_skew_join(legs, lookup)
    is_skewed = col("hour_number").isin(skewed_hours)

    def repartition_unskewed(df: DataFrame) -> DataFrame:
        # Make the key non-nullable, or the joins would add a null filter that recomputes the hour.
        partition_id = coalesce(pmod(F.hash("hour_number"), num_partitions), lit(0))
        # A join reuses partitioning by id on one of its keys, whereas hash partitioning would be reshuffled.
        return (
            df.filter(~is_skewed)
            .withColumn("task", partition_id)
            .repartitionById(num_partitions, "task")
        )

    joined = _join_origin_and_dest_weather(
        repartition_unskewed(legs),
        repartition_unskewed(lookup).hint("shuffle_hash"),
        within=["task"],
    )
    if skewed_hours:
        joined = joined.union(
            _join_origin_and_dest_weather(
                legs.filter(is_skewed), lookup.filter(is_skewed)
            )
        )
    return joined


def _plan_skew_join(legs: DataFrame, lookup: DataFrame) -> tuple[int, list[int]]:
    """Return the join's partition count and the skewed hours, which exceed one partition's share of flights.

    There are always fewer skewed hours than partitions.
    """
    hourly_counts = materialize(legs.groupBy("hour_number").count()).dropna()
    flight_count = hourly_counts.agg(F.sum("count")).first()[0] or 0
    full_partitions = max(
        flight_count // _FLIGHTS_PER_TASK, lookup.count() // _WEATHER_ROWS_PER_TASK
    )
    num_partitions = max(
        full_partitions + 1, legs.sparkSession.sparkContext.defaultParallelism
    )
    return num_partitions, [
        row.hour_number
        for row in hourly_counts.filter(
            col("count") > flight_count / num_partitions
        ).collect()
    ]


def _join_origin_and_dest_weather(
    legs: DataFrame, lookup: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Join origin and destination weather, reading the same lookup columns to reuse one shuffle or broadcast."""
    with_origin = with_weather(legs, lookup, "origin", HOURLY_MEASURES, within=within)
    flagged_lookup = lookup.withColumn("found", lit(True))
    return with_weather(
        with_origin, flagged_lookup, "dest", [*HOURLY_MEASURES, "found"], "left", within
    ).selectExpr(
        *_LEG_COLUMNS,
        *_prefixed_measure_names("origin"),
        "dest_found IS NOT NULL AS has_dest_weather",
        *_prefixed_measure_names("dest"),
    )


def weather_at_departure(
    flights: DataFrame,
    airports: DataFrame,
    readings: DataFrame,
    max_age_minutes: int = 90,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """As-of join each flight's scheduled UTC departure to the latest origin reading within ``max_age_minutes``.

    Departures and readings are unioned into one timeline per airport and period of flight dates. The latest
    reading is forward-filled along it, so each flight matches at most one reading. Readings near a period
    boundary are replicated into the adjacent period.
    """
    max_age = f"INTERVAL {max_age_minutes} MINUTES"

    def build_period_expr(date_expr: str) -> str:
        return f"floor(unix_date({date_expr}) / {_PERIOD_DAYS})"

    local_time = wall_clock_time(col("flight_date"), col("hhmm"))
    departure_events = (
        flights.select(
            "flight_id",
            "flight_date",
            "origin_airport",
            to_integer(col("scheduled_dep")).alias("hhmm"),
        )
        .withColumnRenamed("origin_airport", "airport_code")
        .join(airport_zones(airports), "airport_code", "left")
        .withColumn("moment", convert_timezone(col("zone"), lit("UTC"), local_time))
        .selectExpr(
            "airport_code",
            f"{build_period_expr('flight_date')} AS period",
            "moment",
            "flight_id AS id",
        )
    )
    # In any time zone, the local date is within one day of the UTC date.
    first_period = build_period_expr("date(observation_time) - 1")
    last_period = build_period_expr(
        f"date(observation_time) + {1 + math.ceil(max_age_minutes / (24 * 60))}"
    )
    reading_events = readings.selectExpr(
        "airport_code",
        f"explode(sequence({first_period}, {last_period})) AS period",
        "observation_time AS moment",
        "observation_id AS id",
        f"struct({', '.join(_READING_COLUMNS)}) AS reading",
    )
    events = reading_events.unionByName(
        departure_events, allowMissingColumns=True
    ).withColumn("is_flight", isnull("reading"))

    timelines = OrderedGroups.of(
        events,
        ["airport_code", "period"],
        ["moment", "is_flight", "id"],
        max_group_rows,
    )
    return (
        timelines.with_previous("latest", col("reading"))
        .rows.filter("is_flight")
        .withColumn(
            "recent",
            expr(f"if(latest.observation_time >= moment - {max_age}, latest, NULL)"),
        )
        .selectExpr("id AS flight_id", "moment AS departure_utc", "recent.*")
    )


def with_weather_bands(
    weather: DataFrame, temperature: str, visibility: str, wind_speed: str
) -> DataFrame:
    """Add a band label for each of the three named columns; null values get a null band."""
    band_columns = zip(
        _BANDS.items(), (temperature, visibility, wind_speed), strict=True
    )
    return weather.withColumns(
        {name: bands.label(col(column)) for (name, bands), column in band_columns}
    )


def label_weather_readings(readings: DataFrame) -> DataFrame:
    """Label each reading with its condition and its temperature, visibility and wind bands."""
    banded = with_weather_bands(
        readings, "avg_temperature", "avg_visibility", "avg_wind_speed"
    )
    return banded.select(
        "observation_id", classify_reading_conditions().alias("conditions"), *_BANDS
    )


def query_join_origin_weather(spark: SparkSession, root: str) -> DataFrame:
    """Return flights joined to origin weather, dropping unmatched flights."""
    return flights_with_origin_weather(*read_flights_and_weather(spark, root))


def query_flights_with_weather(spark: SparkSession, root: str) -> DataFrame:
    """Return flights inner joined to origin weather and left joined to destination weather."""
    return flights_with_weather(*read_flights_and_weather(spark, root))


def query_join_both_weather(spark: SparkSession, root: str) -> DataFrame:
    """Return flights joined to origin and destination weather, dropping flights that lack either."""
    return (
        query_flights_with_weather(spark, root)
        .filter("has_dest_weather")
        .drop("has_dest_weather")
    )


def query_weather_at_departure(spark: SparkSession, root: str) -> DataFrame:
    """Return the latest origin reading as of each flight's scheduled departure time in UTC."""
    return weather_at_departure(
        *read_tables(spark, root, "flights", "airports", "weather_observations")
    )


def query_classify_conditions(spark: SparkSession, root: str) -> DataFrame:
    """Classify each stored reading's conditions, both by default and with zero visibility treated as fog."""
    return read_table(spark, root, "weather_observations").select(
        "observation_id",
        classify_reading_conditions().alias("conditions"),
        classify_reading_conditions(trust_zero_visibility=True).alias(
            "conditions_trusting_zero"
        ),
    )


def query_band_weather(spark: SparkSession, root: str) -> DataFrame:
    """Return the temperature, visibility and wind bands used in reports for each airport and hour."""
    hourly = current_hourly_weather(Warehouse.open(spark, root))
    return with_weather_bands(hourly, "temperature", "visibility", "wind_speed").select(
        *HOUR_KEY, *_BANDS
    )


def query_label_weather_readings(spark: SparkSession, root: str) -> DataFrame:
    """Label each stored reading with its condition and its temperature, visibility and wind bands."""
    return label_weather_readings(read_table(spark, root, "weather_observations"))

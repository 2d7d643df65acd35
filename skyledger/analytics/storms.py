"""Storm detection from flight cancellations: the worst days, disrupted airports and storm clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    datediff,
    desc,
    struct,
    unix_date,
)

from skyledger.operators.graph import connected_components
from skyledger.operators.hourly_weather import HOURLY_MEASURES, hourly_weather
from skyledger.operators.ordered_groups import run_id
from skyledger.operators.ranking import top_n, top_n_per_group
from skyledger.operators.tallies import is_weather_cancellation, summarize
from skyledger.sources.scratch import materialize
from skyledger.sources.tables import distinct_dates, is_on_dates
from skyledger.sources.warehouse import read_table, read_tables

# An airport-day is disrupted when at least this many of its departures are cancelled for weather.
DISRUPTION_MIN_CANCELLATIONS = 5

AIRPORT_DAY_KEY = ["flight_date", "airport_code"]
STORM_KEY = ["storm_date", "storm_airport"]


def departures(flights: DataFrame) -> DataFrame:
    """Rename ``origin_airport`` to ``airport_code``."""
    return flights.withColumnRenamed("origin_airport", "airport_code")


def worst_weather_days(flights: DataFrame, limit: int = 15) -> DataFrame:
    """Return the days with the most weather cancellations, excluding days with none."""
    daily_stats = summarize(
        flights, ["flight_date"], "weather_cancelled", "total_flights", "avg_delay"
    )
    return top_n(
        daily_stats.filter("weather_cancelled > 0"),
        [desc("weather_cancelled"), "flight_date"],
        limit,
    ).selectExpr(
        "rank_no",
        "string(flight_date) AS flight_date",
        "weather_cancelled AS weather_cancellations",
        "total_flights",
        "avg_delay",
    )


def cascade_airports(
    flights: DataFrame, limit: int = 15, threshold: int = DISRUPTION_MIN_CANCELLATIONS
) -> DataFrame:
    """Return each day's most disrupted airports, ranked by weather cancellations."""
    metrics = (
        "total_flights",
        "cancelled",
        "weather_cancelled",
        "cancel_pct",
        "avg_delay",
    )
    disruptions = summarize(departures(flights), AIRPORT_DAY_KEY, *metrics).filter(
        col("weather_cancelled") >= threshold
    )
    ranked = top_n_per_group(
        disruptions, ["flight_date"], [desc("weather_cancelled"), "airport_code"], limit
    )
    return ranked.select("flight_date", "rank_no", "airport_code", *metrics)


def cascade_hourly_weather(
    flights: DataFrame, readings: DataFrame, limit: int = 15
) -> DataFrame:
    """Return hourly weather for each day's :func:`cascade_airports`, filtering out other readings in the scan stage."""
    # The ranking depends only on weather cancellations, so the scan can skip all other flights.
    top_airports = cascade_airports(flights.filter(is_weather_cancellation()), limit)
    airport_days = materialize(
        top_airports.selectExpr("flight_date AS observation_date", "airport_code")
    )
    storm_readings = readings.filter(
        is_on_dates(
            "observation_date", distinct_dates(airport_days, "observation_date")
        )
    )
    # Safe to broadcast: there are at most `limit` rows per date.
    return hourly_weather(
        storm_readings.join(broadcast(airport_days), airport_days.columns, "left_semi")
    ).selectExpr(
        *airport_days.columns,
        "string(observation_hour) AS hour",
        *HOURLY_MEASURES,
        "conditions",
    )


def storm_clusters(
    flights: DataFrame, threshold: int = DISRUPTION_MIN_CANCELLATIONS
) -> DataFrame:
    """Return each disrupted airport-day with its storm and that storm's size.

    Two disruptions belong to the same storm if they are at the same airport on consecutive days, or if a flight
    between their airports was cancelled for weather that day. A storm is keyed by its first disruption.
    """
    cancelled = departures(flights.filter(is_weather_cancellation()))
    route_cancellations = materialize(
        cancelled.groupBy(*AIRPORT_DAY_KEY, "dest_airport").count()
    )
    airport_days = route_cancellations.groupBy(*AIRPORT_DAY_KEY).agg(
        F.sum("count").alias("weather_cancelled")
    )
    return group_into_storms(
        airport_days.filter(col("weather_cancelled") >= threshold), route_cancellations
    )


def group_into_storms(
    disruptions: DataFrame, route_cancellations: DataFrame
) -> DataFrame:
    """Cluster any set of disruptions as in :func:`storm_clusters`, given daily routes with weather cancellations."""
    # Collapse consecutive days at an airport into one node up front, so the graph needs only route edges.
    disruptions = disruptions.withColumn(
        "run", run_id(["airport_code"], unix_date("flight_date"))
    )
    run_start_date = F.min("flight_date").over(
        Window.partitionBy("airport_code", "run")
    )
    node_id = struct(
        run_start_date.alias("storm_date"), col("airport_code").alias("storm_airport")
    )
    disruptions = materialize(
        disruptions.select(*AIRPORT_DAY_KEY, "weather_cancelled", node_id.alias("node"))
    )
    edges = route_cancellations.join(
        disruptions.selectExpr(*AIRPORT_DAY_KEY, "node AS src"), AIRPORT_DAY_KEY
    ).join(
        disruptions.selectExpr(
            "flight_date", "airport_code AS dest_airport", "node AS dst"
        ),
        ["flight_date", "dest_airport"],
    )

    members = disruptions.join(connected_components(edges), "node", "left")
    members = members.select(
        *AIRPORT_DAY_KEY,
        "weather_cancelled",
        coalesce("component", "node").alias("storm"),
    )
    storms = members.groupBy("storm").agg(
        count("*").alias("storm_hits"),
        # A storm's date range has no gaps, since only consecutive days are linked.
        (datediff(F.max("flight_date"), F.min("flight_date")) + 1)
        .cast("long")
        .alias("storm_days"),
        F.sum("weather_cancelled").alias("storm_cancellations"),
    )
    return members.join(storms, "storm").select(
        *AIRPORT_DAY_KEY, "weather_cancelled", "storm.*", *storms.columns[1:]
    )


def query_worst_weather_days(spark: SparkSession, root: str) -> DataFrame:
    """Return the 15 days with the most weather cancellations."""
    return worst_weather_days(read_table(spark, root, "flights"))


def query_cascade_airports(spark: SparkSession, root: str) -> DataFrame:
    """Return each day's top 15 disrupted airports by weather cancellations."""
    return cascade_airports(read_table(spark, root, "flights"))


def query_cascade_hourly_weather(spark: SparkSession, root: str) -> DataFrame:
    """Return hourly weather at the most disrupted airports on each storm day."""
    return cascade_hourly_weather(
        *read_tables(spark, root, "flights", "weather_observations")
    )


def query_storm_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Return weather-disrupted airport-days, clustered into storms."""
    return storm_clusters(read_table(spark, root, "flights"))

"""Row-level extracts of flights for dashboards and further analysis."""

from __future__ import annotations

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, explode, lit, when

from skyledger.analytics.filters import FlightFilter
from skyledger.operators.dimensions import (
    with_calendar,
    with_carrier_name,
    with_route_airports,
)
from skyledger.operators.ranking import SortKey, page_by_cursor
from skyledger.schemas import DATE_DIM
from skyledger.sources.warehouse import read_table, read_tables

_FLIGHT_COLUMNS = ["flight_id", "flight_date", "carrier_code"]
_AIRPORT_COLUMNS = [
    "origin_airport",
    "origin_name",
    "origin_city",
    "dest_airport",
    "dest_name",
    "dest_city",
]


def filter_flights(
    flights: DataFrame, requests: Mapping[int, FlightFilter]
) -> DataFrame:
    """Return one row per request and matching flight, using a single scan with predicate pushdown."""
    predicates = {
        request_id: request.matches() for request_id, request in requests.items()
    }
    matched_request_ids = array_compact(
        array(
            *(
                when(predicate, request_id)
                for request_id, predicate in predicates.items()
            )
        )
    )
    return flights.filter(reduce(operator.or_, predicates.values(), lit(False))).select(
        explode(matched_request_ids).alias("request_id"),
        *_FLIGHT_COLUMNS,
        "flight_number",
        "origin_airport",
        "dest_airport",
        "scheduled_dep",
        "arr_delay",
        "cancelled",
    )


def flights_with_dimensions(
    flights: DataFrame, carriers: DataFrame, airports: DataFrame
) -> DataFrame:
    """Enrich flights with carrier, airport and calendar attributes, dropping those with an unknown carrier or airport."""
    enriched = with_calendar(
        with_route_airports(with_carrier_name(flights, carriers), airports),
        "flight_date",
    )
    calendar_columns = ["quarter", "month_name", "day_name", "is_weekend", "season"]
    return enriched.select(
        *_FLIGHT_COLUMNS,
        "carrier_name",
        *_AIRPORT_COLUMNS,
        *calendar_columns,
        "arr_delay",
        "cancelled",
    )


def page_delayed_flights(
    flights: DataFrame, after: tuple[float, int] | None, limit: int
) -> DataFrame:
    """Return the next page of flights, most delayed first. The ``after`` cursor is the last ``(arr_delay, flight_id)``."""
    with_known_delay = flights.filter("arr_delay IS NOT NULL").select(
        *_FLIGHT_COLUMNS, "origin_airport", "dest_airport", "arr_delay"
    )
    return page_by_cursor(
        with_known_delay,
        [SortKey("arr_delay", descending=True), SortKey("flight_id")],
        after,
        limit,
    )


def query_join_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Return every flight of a known carrier, with the carrier name and all date dimension attributes."""
    with_carriers = with_carrier_name(*read_tables(spark, root, "flights", "carriers"))
    return with_calendar(with_carriers, "flight_date").select(
        *_FLIGHT_COLUMNS, "carrier_name", *DATE_DIM.names[1:]
    )


def query_join_route_airports(spark: SparkSession, root: str) -> DataFrame:
    """Return every flight between known airports, with the name and city of its origin and destination."""
    return with_route_airports(*read_tables(spark, root, "flights", "airports")).select(
        *_FLIGHT_COLUMNS, *_AIRPORT_COLUMNS
    )


def query_flights_with_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Return the denormalized flight table with carrier name, both airports and calendar attributes."""
    return flights_with_dimensions(
        *read_tables(spark, root, "flights", "carriers", "airports")
    )


def query_page_flights_by_cursor(
    spark: SparkSession,
    root: str,
    after: tuple[float, int] | None = (120, 1000),
    limit: int = 100,
) -> DataFrame:
    """Return the page of most-delayed flights after the given ``(arr_delay, flight_id)`` cursor."""
    return page_delayed_flights(read_table(spark, root, "flights"), after, limit)

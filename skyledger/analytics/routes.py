"""Traffic summaries, carrier breakdowns and rankings for directed routes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, row_number, when

from skyledger.analytics.filters import FlightFilter
from skyledger.operators.dimensions import with_carrier_name, with_route_airports
from skyledger.operators.ranking import page_by_offset, top_n, top_n_per_group
from skyledger.operators.tallies import (
    merge_partial_aggregates,
    measures,
    summarize,
    compute_partial_aggregates,
)
from skyledger.sources.warehouse import read_table, read_tables

ROUTE_KEY = ["origin", "destination"]
_TRAFFIC_METRICS = ("total_flights", "avg_delay")


def rename_route_columns(df: DataFrame) -> DataFrame:
    """Rename the airport code columns to ``origin`` and ``destination``, as used in route reports."""
    return df.withColumnsRenamed(
        {"origin_airport": "origin", "dest_airport": "destination"}
    )


def route_ranking_order() -> list[Column | str]:
    """Return the sort order for route rankings: flight count descending, then route key."""
    return [desc("total_flights"), *ROUTE_KEY]


def route_summary(flights: DataFrame) -> DataFrame:
    """Compute flight count, mean delay and cancellation rate per route, including routes with unknown airports."""
    return summarize(
        rename_route_columns(flights), ROUTE_KEY, *_TRAFFIC_METRICS, "cancel_rate"
    )


def route_carriers(flights: DataFrame, carriers: DataFrame) -> DataFrame:
    """Compute the flight count (``flights``) and mean delay of each known carrier on each route."""
    carrier_stats = with_carrier_name(
        summarize(
            rename_route_columns(flights),
            [*ROUTE_KEY, "carrier_code"],
            *_TRAFFIC_METRICS,
        ),
        carriers,
    )
    return carrier_stats.selectExpr(
        *ROUTE_KEY,
        "carrier_code",
        "carrier_name",
        "total_flights AS flights",
        "avg_delay",
    )


def route_detail_report(flights: DataFrame, carriers: DataFrame) -> DataFrame:
    """Build each route's ``summary`` row (rank 0) and rows for its known ``carriers``, busiest first, in one scan."""
    route_carrier_key = [*ROUTE_KEY, "carrier_code"]
    aggregates = merge_partial_aggregates(
        compute_partial_aggregates(
            rename_route_columns(flights), *route_carrier_key
        ).groupingSets([ROUTE_KEY, route_carrier_key], *route_carrier_key)
    )
    is_summary = col("carrier_code").isNull()
    enriched = aggregates.join(
        carriers.select("carrier_code", "carrier_name"), "carrier_code", "left"
    )
    route_window = Window.partitionBy(*ROUTE_KEY).orderBy(
        is_summary.desc(), desc("total_flights"), "carrier_code"
    )
    return enriched.filter(is_summary | col("carrier_name").isNotNull()).select(
        *ROUTE_KEY,
        when(is_summary, "summary").otherwise("carriers").alias("section"),
        (row_number().over(route_window) - 1).alias("rank_no"),
        "carrier_code",
        "carrier_name",
        *measures(*_TRAFFIC_METRICS),
        when(is_summary, *measures("cancel_rate")).alias("cancel_rate"),
    )


def _routes_with_cities(flights: DataFrame, airports: DataFrame) -> DataFrame:
    routes = with_route_airports(
        summarize(flights, ["origin_airport", "dest_airport"], *_TRAFFIC_METRICS),
        airports,
    )
    return rename_route_columns(routes).select(
        "origin", "origin_city", "destination", "dest_city", *_TRAFFIC_METRICS
    )


def busiest_routes(
    flights: DataFrame, airports: DataFrame, origin: str | None = None, limit: int = 15
) -> DataFrame:
    """Return the busiest routes between known airports, optionally filtered to one ``origin``."""
    filtered_flights = flights.filter(FlightFilter(origin=origin).matches())
    return top_n(
        _routes_with_cities(filtered_flights, airports), route_ranking_order(), limit
    )


def busiest_routes_report(
    flights: DataFrame, airports: DataFrame, limit: int = 15
) -> DataFrame:
    """Return the busiest routes network-wide (``scope`` 'overall') and per airport ('origin')."""
    routes = _routes_with_cities(flights, airports)
    overall = top_n(routes, route_ranking_order(), limit).selectExpr(
        "'overall' AS scope", "*"
    )
    return overall.union(
        top_n_per_group(routes, ["origin"], route_ranking_order(), limit).selectExpr(
            "'origin'", "*"
        )
    )


def page_routes(flights: DataFrame, offset: int, limit: int) -> DataFrame:
    """Return one page of the route ranking, with the overall route count as ``total_routes``."""
    routes = summarize(rename_route_columns(flights), ROUTE_KEY, *_TRAFFIC_METRICS)
    return page_by_offset(
        routes, route_ranking_order(), offset, limit, total="total_routes"
    )


def query_route_summary(spark: SparkSession, root: str) -> DataFrame:
    """Return flight count, mean delay and cancellation rate per route."""
    return route_summary(read_table(spark, root, "flights"))


def query_route_carriers(spark: SparkSession, root: str) -> DataFrame:
    """Return flight count and mean delay per route and carrier."""
    return route_carriers(*read_tables(spark, root, "flights", "carriers"))


def query_route_detail_report(spark: SparkSession, root: str) -> DataFrame:
    """Return each route's summary and carrier breakdown."""
    return route_detail_report(*read_tables(spark, root, "flights", "carriers"))


def query_busiest_routes(spark: SparkSession, root: str) -> DataFrame:
    """Return the 15 busiest routes network-wide and per origin, with city names."""
    return busiest_routes_report(*read_tables(spark, root, "flights", "airports"))


def query_page_routes_by_offset(
    spark: SparkSession, root: str, offset: int = 200, limit: int = 100
) -> DataFrame:
    """Return one page of the full route ranking using offset pagination."""
    return page_routes(read_table(spark, root, "flights"), offset, limit)

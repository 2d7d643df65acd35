"""Graph analytics on the route network. Flights are aggregated to routes first, so iterations never rescan them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.operators.dimensions import with_route_airports
from skyledger.operators.graph import hop_counts, page_rank
from skyledger.sources.scratch import materialize
from skyledger.sources.warehouse import read_tables


def build_route_edges(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Build ``src``-``dst`` edges between known airports, without self-loops; ``weight`` counts completed flights."""
    completed = flights.filter(
        "NOT cancelled AND NOT diverted AND origin_airport != dest_airport"
    )
    routes = with_route_airports(
        completed.groupBy("origin_airport", "dest_airport").count(), airports
    )
    return routes.selectExpr(
        "origin_airport AS src", "dest_airport AS dst", "count AS weight"
    )


def route_network_hops(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Count the airports reachable from each origin at each number of ``hops``, with a running total."""
    cumulative_reached = F.sum("reached").over(
        Window.partitionBy("node").orderBy("hops")
    )
    return (
        hop_counts(build_route_edges(flights, airports))
        .select("node", "hops", "reached", cumulative_reached, "first_reached")
        .toDF("origin", "hops", "airports_reached", "reached_so_far", "first_airport")
    )


def airport_network_rank(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Compute each airport's completed departures and arrivals, and its PageRank weighted by flight count."""
    edges = materialize(build_route_edges(flights, airports))
    endpoints = edges.selectExpr(
        "stack(2, src, weight, 0L, dst, 0L, weight) AS (node, departures, arrivals)"
    )
    traffic = endpoints.groupBy("node").agg(
        F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals")
    )
    return traffic.join(page_rank(edges), "node").withColumnRenamed(
        "node", "airport_code"
    )


def query_route_network_hops(spark: SparkSession, root: str) -> DataFrame:
    """Count the airports reachable from each airport nonstop, with one stop, with two, and so on."""
    return route_network_hops(*read_tables(spark, root, "flights", "airports"))


def query_airport_network_rank(spark: SparkSession, root: str) -> DataFrame:
    """Return each airport's network centrality, an indicator of how far a disruption there would spread."""
    return airport_network_rank(*read_tables(spark, root, "flights", "airports"))

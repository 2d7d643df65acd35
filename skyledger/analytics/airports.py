"""Airport lookup, search, rankings and traffic profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    desc,
    explode,
    expr,
    grouping,
    isnull,
    row_number,
    when,
    zeroifnull,
)

from skyledger.functions.arithmetic import mean_of_millionths, percent
from skyledger.operators.dimensions import with_carrier_name
from skyledger.operators.ranking import top_n, top_n_per_group
from skyledger.operators.tallies import measures, compute_partial_aggregates
from skyledger.sources.warehouse import read_table, read_tables

_AIRPORT_LIST_COLUMNS = [
    "airport_code",
    "airport_name",
    "city",
    "state",
    "flight_count",
]


def lookup_airport(airports: DataFrame, airport_code: str) -> DataFrame:
    """Return the airport matching the upper-cased code, or an empty DataFrame if there is none."""
    return airports.filter(col("airport_code") == airport_code.upper())


def _with_flight_count(airports: DataFrame, flights: DataFrame) -> DataFrame:
    departure_counts = flights.groupBy(
        col("origin_airport").alias("airport_code")
    ).count()
    return airports.join(departure_counts, "airport_code", "left").withColumn(
        "flight_count", zeroifnull("count")
    )


def airport_ranking(
    flights: DataFrame, airports: DataFrame, limit: int = 15
) -> DataFrame:
    """Return the known airports with the most departures."""
    airport_counts = _with_flight_count(airports, flights).select(
        *_AIRPORT_LIST_COLUMNS
    )
    return top_n(airport_counts, [desc("flight_count"), "airport_code"], limit)


def _matches_search_term(term: str) -> Column:
    pattern = term.replace("\\", "\\\\")
    substring_pattern = f"%{pattern}%"
    return (
        col("airport_code").ilike(pattern)
        | col("airport_name").ilike(substring_pattern)
        | col("city").ilike(substring_pattern)
    )


def search_airports(
    flights: DataFrame, airports: DataFrame, terms: Sequence[str], limit: int = 15
) -> DataFrame:
    """Return the busiest airports matching each term on the full code or a substring of the name or city.

    Matching is case-insensitive. In a term, ``_`` matches one character and ``%`` matches zero or more.
    """
    matched_terms = array_compact(
        array(
            *(when(_matches_search_term(term), term) for term in dict.fromkeys(terms))
        )
    )
    matches = _with_flight_count(airports, flights).withColumn(
        "search_term", explode(matched_terms)
    )
    ranked = top_n_per_group(
        matches, ["search_term"], [desc("flight_count"), "airport_code"], limit
    )
    return ranked.select("search_term", "rank_no", *_AIRPORT_LIST_COLUMNS)


def _aggregate_route_endpoints(flights: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute partial aggregates per route, exploded to one row per distinct endpoint (``airport_code``)."""
    routes = compute_partial_aggregates(
        flights, "origin_airport", "dest_airport", *extra_keys
    )
    return routes.withColumn(
        "airport_code", explode(array_distinct(array("origin_airport", "dest_airport")))
    )


def _aggregate_airport_traffic(
    grouped_endpoints: GroupedData, *extra_aggregates: Column
) -> DataFrame:
    def sum_for_endpoint(endpoint: str, column: str) -> Column:
        return expr(f"sum(if({endpoint}_airport = airport_code, {column}, 0))")

    return grouped_endpoints.agg(
        sum_for_endpoint("origin", "total_flights").alias("departures"),
        sum_for_endpoint("dest", "total_flights").alias("arrivals"),
        mean_of_millionths(
            sum_for_endpoint("origin", "dep_delay_total"),
            sum_for_endpoint("origin", "dep_delay_count"),
        ).alias("avg_dep_delay"),
        mean_of_millionths(
            sum_for_endpoint("dest", "arr_delay_total"),
            sum_for_endpoint("dest", "arr_delay_count"),
        ).alias("avg_arr_delay"),
        percent(F.sum("cancelled"), F.sum("total_flights"), digits=2).alias(
            "cancel_rate"
        ),
        *extra_aggregates,
    )


def airport_stats(flights: DataFrame) -> DataFrame:
    """Compute departure and arrival counts, their mean delays, and the combined cancellation rate per airport.

    A flight with the same origin and destination is both a departure and an arrival, but counts once in the rate.
    """
    return _aggregate_airport_traffic(
        _aggregate_route_endpoints(flights).groupBy("airport_code")
    )


def airport_top_carriers(
    flights: DataFrame, carriers: DataFrame, limit: int = 5
) -> DataFrame:
    """Return the known carriers with the most departures (``flights``) from each airport."""
    departure_counts = flights.groupBy(
        col("origin_airport").alias("airport_code"), "carrier_code"
    ).count()
    with_carriers = with_carrier_name(departure_counts, carriers)
    ranked = top_n_per_group(
        with_carriers, ["airport_code"], [desc("count"), "carrier_code"], limit
    )
    return ranked.selectExpr(
        "airport_code", "rank_no", "carrier_code", "carrier_name", "count AS flights"
    )


def airport_profile_report(
    flights: DataFrame, airports: DataFrame, carriers: DataFrame, limit: int = 5
) -> DataFrame:
    """Report each known airport's attributes and statistics (``profile``, rank 0) and its ``top_carriers``.

    Two grouping sets compute both sections in a single scan of the flights.
    """
    group_keys = ["airport_code", "carrier_code"]
    is_airport_total = (grouping("carrier_code") == 1).alias("overall")
    traffic = _aggregate_airport_traffic(
        _aggregate_route_endpoints(flights, "carrier_code").groupingSets(
            [group_keys[:1], group_keys], *group_keys
        ),
        is_airport_total,
    )
    with_carriers = traffic.join(
        carriers.selectExpr("carrier_code", "carrier_name", "true AS known"),
        "carrier_code",
        "left",
    )
    candidates = with_carriers.filter("overall OR (known AND departures > 0)")
    ranked = top_n_per_group(
        candidates,
        ["airport_code", "overall"],
        [desc("departures"), "carrier_code"],
        limit,
    )

    is_profile = isnull("carrier_code")
    profile_columns = [
        *airports.drop("airport_code", "created_at").columns,
        *traffic.drop(*group_keys, "overall").columns,
    ]
    return airports.join(ranked, "airport_code", "left").select(
        "airport_code",
        when(is_profile, "profile").otherwise("top_carriers").alias("section"),
        when(is_profile, 0).otherwise(col("rank_no")).alias("rank_no"),
        *(when(is_profile, col(name)).alias(name) for name in profile_columns),
        "carrier_code",
        "carrier_name",
        when(~is_profile, col("departures")).alias("carrier_flights"),
    )


def airport_hourly_delays(flights: DataFrame) -> DataFrame:
    """Aggregate departures and delays by airport and scheduled hour. The peak is the busiest hour, earliest on ties."""
    hourly = compute_partial_aggregates(flights, "origin_airport", "dep_hour").filter(
        "dep_hour IS NOT NULL"
    )
    airport_window = Window.partitionBy("origin_airport")
    return hourly.select(
        "origin_airport",
        "dep_hour",
        col("total_flights").alias("departures"),
        percent(
            col("total_flights"), F.sum("total_flights").over(airport_window)
        ).alias("share_pct"),
        *measures("avg_dep_delay", "dep_delayed_pct"),
        (
            row_number().over(airport_window.orderBy(desc("total_flights"), "dep_hour"))
            == 1
        ).alias("is_peak"),
    )


def query_airport_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Return the 15 airports with the most departures."""
    return airport_ranking(*read_tables(spark, root, "flights", "airports"))


def query_airport_stats(spark: SparkSession, root: str) -> DataFrame:
    """Return inbound and outbound traffic and delays for every airport with flights."""
    return airport_stats(read_table(spark, root, "flights"))


def query_airport_top_carriers(spark: SparkSession, root: str) -> DataFrame:
    """Return the top five carriers at every airport with departures."""
    return airport_top_carriers(*read_tables(spark, root, "flights", "carriers"))


def query_airport_profile_report(spark: SparkSession, root: str) -> DataFrame:
    """Return each airport's profile: attributes, traffic, delays and top five carriers."""
    return airport_profile_report(
        *read_tables(spark, root, "flights", "airports", "carriers")
    )


def query_airport_hourly_delays(spark: SparkSession, root: str) -> DataFrame:
    """Return traffic and departure delays by airport and hour of day."""
    return airport_hourly_delays(read_table(spark, root, "flights"))

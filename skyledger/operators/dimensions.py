"""Derive the carrier and date dimensions from flight files, and join facts to dimensions.

These joins use no broadcast hints. Spark broadcasts a dimension if its file size is under the session's
broadcast threshold and uses a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, struct

from skyledger.functions.dates import calendar_attributes
from skyledger.functions.text import (
    prevent_filter_pushdown,
    to_date,
    to_integer,
    to_string,
)
from skyledger.sources.landing import flight_file_rows
from skyledger.sources.warehouse import read_table, read_tables

# Flight file fields used to build the carrier dimension.
CARRIER_FIELDS = ["reporting_airline", "dot_id_reporting_airline"]


def new_carriers(
    feed: DataFrame, existing_carriers: DataFrame, carrier_names: DataFrame
) -> DataFrame:
    """Return the carriers that appear in the flight files but not in ``existing_carriers``.

    ``dot_id`` comes from a carrier's first row, even if that value is unparseable. For carriers missing
    from ``carrier_names``, the name defaults to ``Carrier <code>``.
    """
    carrier_rows = flight_file_rows(feed).select(
        to_string(col("reporting_airline")).alias("carrier_code"),
        struct("file_name", "row_num", "dot_id_reporting_airline").alias("mention"),
    )
    new_rows = carrier_rows.filter("carrier_code != ''").join(
        existing_carriers, "carrier_code", "left_anti"
    )
    first_rows = new_rows.groupBy("carrier_code").agg(F.min("mention").alias("mention"))
    return first_rows.join(carrier_names, "carrier_code", "left").select(
        "carrier_code",
        coalesce("carrier_name", concat(lit("Carrier "), "carrier_code")).alias(
            "carrier_name"
        ),
        to_integer(col("mention.dot_id_reporting_airline"))
        .cast("long")
        .alias("dot_id"),
    )


def feed_dates(feed: DataFrame) -> DataFrame:
    """Return the distinct valid dates in all flight files as ``date_id``. Each distinct string is parsed once."""
    date_strings = flight_file_rows(feed).select("flightdate").distinct()
    return (
        date_strings.select(
            prevent_filter_pushdown(to_date(col("flightdate"))).alias("date_id")
        )
        .dropna()
        .distinct()
    )


def flown_dates(flights: DataFrame) -> DataFrame:
    """Return the distinct dates of stored flights as ``date_id``."""
    return flights.selectExpr("flight_date AS date_id").distinct()


def known_dates(flights: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the distinct dates of stored or staged flights as ``date_id``."""
    return flown_dates(flights).union(feed_dates(feed)).distinct()


def missing_dates(dates: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Return the rows whose ``date_id`` is missing from the date dimension."""
    return dates.join(date_dim, "date_id", "left_anti")


def with_calendar(df: DataFrame, date_column: str = "date_id") -> DataFrame:
    """Add the date dimension's attributes. Computing them is cheaper than joining to the dimension."""
    return df.withColumns(calendar_attributes(col(date_column)))


def with_carrier_name(df: DataFrame, carriers: DataFrame) -> DataFrame:
    """Add ``carrier_name``, dropping rows with no matching carrier."""
    return df.join(carriers.select("carrier_code", "carrier_name"), "carrier_code")


def with_route_airports(df: DataFrame, airports: DataFrame) -> DataFrame:
    """Add ``origin_name``, ``origin_city``, ``dest_name`` and ``dest_city``, dropping rows with an unknown airport.

    Cities from the airport dimension replace those reported on the flight.
    """
    df = df.drop("origin_city", "dest_city")
    for endpoint in ("origin", "dest"):
        lookup = airports.select("airport_code", "airport_name", "city")
        df = df.join(
            lookup.toDF(f"{endpoint}_airport", f"{endpoint}_name", f"{endpoint}_city"),
            f"{endpoint}_airport",
        )
    return df


def query_distinct_flight_dates(spark: SparkSession, root: str) -> DataFrame:
    """Return the distinct valid dates in the staged flight files."""
    return feed_dates(read_table(spark, root, "flight_feed"))


def query_missing_dates(spark: SparkSession, root: str) -> DataFrame:
    """Return the dates in the staged flight files that have no stored flights yet."""
    feed, flights = read_tables(spark, root, "flight_feed", "flights")
    return missing_dates(feed_dates(feed), flown_dates(flights))


def query_calendar_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Return each stored flight date with its year, quarter, month, weekday and season."""
    return with_calendar(flown_dates(read_table(spark, root, "flights")))

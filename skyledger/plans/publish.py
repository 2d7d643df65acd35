"""Exports for downstream systems: the flight table partitioned by month, and route lists as JSON."""

from __future__ import annotations

from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    sort_array,
    to_json,
)
from pyspark.sql.types import StructType

from skyledger.analytics.routes import (
    ROUTE_KEY,
    route_ranking_order,
    rename_route_columns,
)
from skyledger.functions.arithmetic import exact_mean
from skyledger.functions.dates import year_month
from skyledger.operators.flight_feed import with_uniform_clocks
from skyledger.operators.ranking import top_n_per_group
from skyledger.schemas import FLIGHTS, STRING, struct
from skyledger.sources.tables import TableSpec
from skyledger.sources.warehouse import Warehouse

PUBLISHED_FLIGHTS = TableSpec(
    "published_flights",
    StructType([*FLIGHTS, *struct(flight_month=STRING)]),
    "flight_month",
)

# Write nulls explicitly so that consumers can distinguish a null value from a missing field.
JSON_OPTIONS = {"ignoreNullFields": "false"}

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
# By default Spark assigns up to 32 small files to a task, so its input may span up to 32 months.
_MAX_OPEN_FILES = 32


def publish_flights(
    warehouse: Warehouse, months: Collection[str] | None = None
) -> DataFrame:
    """Publish and return all flights, or those in the given ``yyyy-MM`` months, with times normalized to four digits.

    Republishing a month overwrites its entire partition. Other partitions are left unchanged.
    """
    flights = (
        warehouse.table("flights")
        .read(months)
        .withColumn("flight_month", year_month("flight_date"))
    )
    with _concurrent_output_writers(warehouse.spark):
        return warehouse.table(PUBLISHED_FLIGHTS).replace(
            with_uniform_clocks(flights), rebalance=False
        )


@contextmanager
def _concurrent_output_writers(spark: SparkSession) -> Iterator[None]:
    """Temporarily let each task keep one file open per output partition and write rows without sorting.

    Otherwise Spark first sorts the rows by partition, buffering them all at many times their on-disk size. A task
    that reaches the open file limit (the session's own, if set) falls back to sorting its remaining rows.
    """
    previous_limit = spark.conf.get(_OPEN_FILES_SETTING)
    spark.conf.set(_OPEN_FILES_SETTING, int(previous_limit) or _MAX_OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.set(_OPEN_FILES_SETTING, previous_limit)


def monthly_totals(published_df: DataFrame) -> DataFrame:
    """Compute monthly control totals for reconciling the published data with its source."""
    departure_counts = published_df.groupBy("flight_date", "scheduled_dep").agg(
        count("*").alias("flights"), count("dep_hour").alias("timed")
    )
    return departure_counts.groupBy(
        year_month("flight_date").alias("flight_month")
    ).agg(
        F.sum("flights").alias("total_flights"),
        count_distinct("flight_date").alias("flight_days"),
        F.min("flight_date").alias("first_date"),
        F.max("flight_date").alias("last_date"),
        F.sum("timed").alias("with_dep_hour"),
        count_distinct("scheduled_dep").alias("distinct_scheduled_deps"),
    )


def route_documents(flights: DataFrame, limit: int = 20) -> DataFrame:
    """Build one document per origin with its ``limit`` busiest ``routes`` in rank order and its total route count."""
    routes = rename_route_columns(flights).groupBy(*ROUTE_KEY)
    routes = routes.agg(
        F.min("flight_date").alias("first_date"),
        count("*").alias("total_flights"),
        exact_mean(col("arr_delay")).alias("avg_delay"),
    )
    routes_with_total = routes.withColumn(
        "routes_total", count("*").over(Window.partitionBy("origin"))
    )
    ranked_route = F.struct(
        "rank_no",
        F.struct("destination", "first_date", "total_flights", "avg_delay").alias(
            "route"
        ),
    )
    return (
        top_n_per_group(routes_with_total, ["origin"], route_ranking_order(), limit)
        .groupBy("origin", "routes_total")
        .agg(
            count("*").alias("routes_listed"),
            F.sum("total_flights").alias("flights_listed"),
            sort_array(collect_list(ranked_route)).getField("route").alias("routes"),
        )
    )


def export_json(df: DataFrame, output_dir: str) -> DataFrame:
    """Write ``df`` as JSON Lines to a new directory, then read it back and return the result."""
    df.write.options(**JSON_OPTIONS).json(output_dir)
    return df.sparkSession.read.schema(df.schema).json(output_dir, mode="FAILFAST")


def query_publish_flights_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Publish all stored flights partitioned by month and return the control totals."""
    return monthly_totals(publish_flights(Warehouse.trial(spark, root)))


def query_export_report_json(spark: SparkSession, root: str) -> DataFrame:
    """Export each airport's route list as JSON and read it back, serializing the list into ``report_json``."""
    warehouse = Warehouse.trial(spark, root)
    exported_df = export_json(
        route_documents(warehouse.read("flights")), warehouse.path("exports", "routes")
    )
    return exported_df.withColumn("report_json", to_json("routes", JSON_OPTIONS)).drop(
        "routes"
    )

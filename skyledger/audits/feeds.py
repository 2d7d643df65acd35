"""Pre-load audits of the staged flight and weather feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    isnull,
    lit,
    row_number,
    when,
)

from skyledger.functions.text import null_if_missing, to_minute, to_number, trimmed
from skyledger.operators.dimensions import known_dates
from skyledger.operators.flight_feed import FILE_ORDER
from skyledger.operators.keys import keep_first, with_membership
from skyledger.operators.ledger import flight_runs, latest_runs, pending
from skyledger.schemas import READING_KEY
from skyledger.sources import lookups
from skyledger.sources.warehouse import Warehouse, read_table, read_tables


def pending_files(
    landed_files: DataFrame, runs: DataFrame, feed: DataFrame
) -> DataFrame:
    """Return the pending flight files with their latest load status, if any, and row count."""
    latest_attempts = latest_runs(flight_runs(runs)).selectExpr(
        "file_name", "status AS last_status"
    )
    row_counts = feed.groupBy("file_name").count()
    files = (
        pending(landed_files, runs)
        .join(latest_attempts, "file_name", "left")
        .join(row_counts, "file_name", "left")
    )
    return files.selectExpr(
        "file_name", "landed_at", "last_status", "zeroifnull(count) AS row_count"
    )


def feed_column_profile(feed: DataFrame) -> DataFrame:
    """Profile each file's columns: missing, distinct, padded and numeric counts, max length and numeric range.

    Cells are pre-aggregated by value, so each distinct value in a file's column is trimmed and parsed once.
    """
    data_columns = [name for name in feed.columns if name not in FILE_ORDER]
    cells = feed.unpivot("file_name", data_columns, "column_name", "text")
    value_counts = (
        cells.groupBy(cells.columns)
        .count()
        .withColumn("value", null_if_missing(col("text")))
    )
    value = col("value")
    parsed_values = value_counts.withColumns(
        {"padded": trimmed(value) != value, "number": to_number(value)}
    )
    return parsed_values.groupBy("file_name", "column_name").agg(
        expr("sum(count) AS row_count"),
        expr("sum(if(value IS NULL, count, 0)) AS missing_count"),
        expr("count(value) AS distinct_count"),
        expr("sum(if(padded, count, 0)) AS padded_count"),
        expr("max(length(value)) AS max_length"),
        expr("sum(if(number IS NULL, 0, count)) AS number_count"),
        expr("min(number) AS min_number"),
        expr("max(number) AS max_number"),
    )


def weather_load_accounting(
    feed: DataFrame,
    station_map: DataFrame,
    airports: DataFrame,
    flight_dates: DataFrame,
    stored_readings: DataFrame,
) -> DataFrame:
    """Count each station's readings by expected load outcome. Every reading has exactly one ``outcome``."""
    minute_counts = feed.groupBy(
        "station", to_minute(col("valid")).alias("observation_time")
    )
    minute_counts = minute_counts.agg(
        count("*").alias("count"), F.min("reading_num").alias("first")
    )
    stations = with_membership(
        station_map,
        "known_airport",
        col("airport_code"),
        airports.select("airport_code"),
    )
    stations = keep_first(
        stations, ["station_id"], [desc("known_airport"), "airport_code"]
    )
    with_airport = minute_counts.join(
        stations.withColumnRenamed("station_id", "station"), "station", "left"
    )
    with_date_flag = with_membership(
        with_airport, "has_flights", expr("date(observation_time)"), flight_dates
    )
    existing_keys = (
        stored_readings.select(*READING_KEY)
        .distinct()
        .withColumn("is_stored", lit(True))
    )
    drop_reason = (
        when(isnull("airport_code"), "unmapped_station")
        .when(~col("known_airport"), "unknown_airport")
        .when(isnull("observation_time"), "bad_time")
        .when(~col("has_flights"), "no_flight_date")
        .when(col("is_stored"), "already_stored")
    )
    # Deduplicate by airport and observation time, across all of the airport's stations. Unless a drop
    # reason applies, the first reading counts as loaded and the rest as duplicates.
    dedup_window = Window.partitionBy(
        *READING_KEY, when(isnull("airport_code"), col("station"))
    ).orderBy("first")
    outcomes = (
        with_date_flag.join(existing_keys, READING_KEY, "left")
        .withColumns(
            {
                "dropped_as": drop_reason,
                "won": (row_number().over(dedup_window) == 1).cast("long"),
            }
        )
        .selectExpr(
            "station",
            "dropped_as",
            "stack(2, 'loaded', won, 'repeated', count - won) AS (kept_as, readings)",
        )
        .filter("readings > 0")
    )
    outcome = coalesce("dropped_as", "kept_as").alias("outcome")
    return outcomes.groupBy("station", outcome).agg(F.sum("readings").alias("readings"))


def query_pending_files(spark: SparkSession, root: str) -> DataFrame:
    """List the staged flight files that have not been loaded yet."""
    return pending_files(
        *read_tables(spark, root, "landed_files", "load_runs", "flight_feed")
    )


def query_feed_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Profile every column of every staged flight file to detect schema drift and malformed values."""
    return feed_column_profile(read_table(spark, root, "flight_feed"))


def query_weather_load_accounting(spark: SparkSession, root: str) -> DataFrame:
    """Count staged readings by expected load outcome: loaded, already stored, duplicate or a drop reason."""
    warehouse = Warehouse.open(spark, root)
    return weather_load_accounting(
        warehouse.read("weather_feed"),
        lookups.station_map(warehouse),
        warehouse.read("airports"),
        known_dates(warehouse.read("flights"), warehouse.read("flight_feed")),
        warehouse.read("weather_observations"),
    )

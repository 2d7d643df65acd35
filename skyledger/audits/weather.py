"""Audits of gaps in weather observations and their effect on flight-to-weather join coverage."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, lead, least, lit, sequence

from skyledger.functions.arithmetic import percent
from skyledger.functions.dates import hour_number, hour_start
from skyledger.operators.hourly_weather import (
    DEPARTURE_HOUR_KEY,
    read_flights_and_weather,
    with_hour,
    with_weather,
)
from skyledger.schemas import DATE, INT, struct
from skyledger.sources.literals import literal_table
from skyledger.sources.scratch import materialize
from skyledger.sources.tables import distinct_dates
from skyledger.sources.warehouse import read_table

_COVERED_DAYS_SCHEMA = struct(day=DATE, stretch=INT, first_day=DATE, last_day=DATE)


def weather_join_coverage(flights: DataFrame, hourly_weather: DataFrame) -> DataFrame:
    """Count each origin's flights as ``matched`` to weather, or unmatched by the first applicable reason."""
    hourly_counts = with_weather(
        flights.groupBy(*DEPARTURE_HOUR_KEY).count(),
        hourly_weather,
        "origin",
        ["readings"],
        "full_outer",
    )
    airport_counts = (
        hourly_counts.fillna({"count": 0})
        .groupBy("origin_airport")
        .agg(
            F.expr("sum(count) AS total_flights"),
            F.expr("count(origin_readings) > 0 AS has_station"),
            F.expr("sum(if(dep_hour IS NULL, count, 0)) AS untimed"),
            F.expr("sum(if(origin_readings IS NULL, 0, count)) AS matched"),
        )
    )
    coverage = airport_counts.filter("total_flights > 0").selectExpr(
        "origin_airport",
        "total_flights",
        "if(has_station, 0, total_flights) AS no_station",
        "if(has_station, untimed, 0) AS no_dep_hour",
        "if(has_station, total_flights - untimed - matched, 0) AS no_reading",
        "matched",
    )
    return coverage.withColumn(
        "coverage_pct", percent(col("matched"), col("total_flights"))
    )


def station_outages(readings: DataFrame) -> DataFrame:
    """Find each airport's intervals of consecutive hours without readings on covered days.

    A day is covered if any airport reported on it. Gaps between an airport's reports are clipped to the
    ranges of consecutive covered days that they overlap, which avoids building a grid of all expected hours.
    """
    reported_hours = materialize(
        with_hour(readings)
        .selectExpr("airport_code", "date(observation_time) AS day", "hour")
        .distinct()
    )
    covered_day_rows = list(
        _group_consecutive_days(distinct_dates(reported_hours, "day"))
    )
    covered_days = literal_table(
        readings.sparkSession, _COVERED_DAYS_SCHEMA, covered_day_rows
    )
    last_range_id = max((range_id for _, range_id, _, _ in covered_day_rows), default=0)

    reports = reported_hours.join(covered_days, "day").select(
        "airport_code", "stretch", hour_number("day", col("hour")).alias("at")
    )
    # A gap runs from one report to the next. It is unbounded (null) after the last report and, via a sentinel
    # row that sorts first, before the first. Each window partition is limited to one report per calendar hour.
    sentinels = reported_hours.selectExpr(
        "airport_code", "0 AS stretch", "NULL AS at"
    ).distinct()
    airport_window = Window.partitionBy("airport_code").orderBy("at")
    lead_exprs = {
        "next_at": lead("at"),
        "next_stretch": lead("stretch", default=last_range_id),
    }
    gaps = reports.union(sentinels).withColumns(
        {name: expr.over(airport_window) for name, expr in lead_exprs.items()}
    )
    gap_segments = gaps.filter("coalesce(next_at > at + 1, true)").withColumn(
        "stretch", explode(sequence("stretch", "next_stretch"))
    )
    start = greatest(col("at") + 1, hour_number("first_day", lit(0)))
    end = least("next_at", hour_number("last_day", lit(24)))
    return (
        gap_segments.join(covered_days.filter("day = first_day"), "stretch")
        .filter(end > start)
        .select("airport_code", hour_start(start), hour_start(end), end - start)
        .toDF("airport_code", "outage_start", "outage_end", "silent_hours")
    )


def _group_consecutive_days(days: list[date]) -> Iterator[tuple[date, int, date, date]]:
    """Yield each day with the ID, first day and last day of its range of consecutive days."""
    date_ranges = groupby(
        enumerate(sorted(days)),
        key=lambda indexed_day: indexed_day[1].toordinal() - indexed_day[0],
    )
    for range_id, (_, group) in enumerate(date_ranges):
        range_days = [day for _, day in group]
        yield from (
            (day, range_id, range_days[0], range_days[-1]) for day in range_days
        )


def query_weather_join_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Report weather join coverage per airport, with unmatched flights counted by reason."""
    return weather_join_coverage(*read_flights_and_weather(spark, root))


def query_station_outages(spark: SparkSession, root: str) -> DataFrame:
    """List the intervals of consecutive hours in which an airport had no weather readings."""
    return station_outages(read_table(spark, root, "weather_observations"))

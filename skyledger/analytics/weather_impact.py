"""Impact of departure-hour weather on delays and cancellations.

Flights are pre-aggregated by airport and hour, so the weather join is one-to-one
however many flights a hub has. Flights without a reading in their hour are dropped;
:func:`skyledger.audits.weather.weather_join_coverage` reports how many.
"""

from __future__ import annotations

from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, create_map, explode, lit, lower, when

from skyledger.functions.dates import hour_number
from skyledger.functions.weather import (
    LOW_VISIBILITY_MILES,
    TEMPERATURE_BANDS,
    VISIBILITY_BANDS,
    WIND_BANDS,
)
from skyledger.operators.hourly_weather import (
    DEPARTURE_HOUR_KEY,
    local_hourly_weather,
    read_flights_and_weather,
    with_weather,
)
from skyledger.operators.ordered_groups import run_id
from skyledger.operators.tallies import (
    merge_partial_aggregates,
    measures,
    compute_partial_aggregates,
)
from skyledger.schemas import HOUR_KEY
from skyledger.sources.warehouse import read_tables


class Section(NamedTuple):
    """A report section: the name and expression of its weather grouping label, and the measures to compute."""

    label_name: str
    label: Column
    measures: tuple[str, ...]


@cache
def sections() -> dict[str, Section]:
    """Return the four sections of the weather impact report."""
    condition_metrics = ("total_flights", "cancelled", "cancel_pct", "avg_delay")
    band_metrics = ("total_flights", "avg_delay", "cancel_rate")
    return {
        "by_condition": Section("conditions", col("conditions"), condition_metrics),
        "by_temperature": Section(
            "temp_range", TEMPERATURE_BANDS.label(col("temperature")), band_metrics
        ),
        "by_visibility": Section(
            "visibility_range", VISIBILITY_BANDS.label(col("visibility")), band_metrics
        ),
        "by_wind": Section(
            "wind_range", WIND_BANDS.label(col("wind_speed")), band_metrics
        ),
    }


def _aggregate_by_departure_hour(flights: DataFrame) -> DataFrame:
    # The -1 sentinel matches no reading. With a nullable key, the join would add a filter that reparses every time.
    partial_aggregates = compute_partial_aggregates(
        flights.fillna({"dep_hour": -1}), *DEPARTURE_HOUR_KEY
    )
    return partial_aggregates.withColumnsRenamed(
        dict(zip(DEPARTURE_HOUR_KEY, HOUR_KEY, strict=True))
    )


def weather_impact(flights: DataFrame, hourly: DataFrame, section: str) -> DataFrame:
    """Compute one of the :func:`sections` over all flights, excluding hours where its weather label is null."""
    label_name, label, metrics = sections()[section]
    labelled = hourly.select(*HOUR_KEY, label.alias(label_name)).dropna(
        subset=label_name
    )
    joined = _aggregate_by_departure_hour(flights).join(labelled, HOUR_KEY)
    return merge_partial_aggregates(joined.groupBy(label_name)).select(
        label_name, *measures(*metrics)
    )


def weather_impact_report(
    flights: DataFrame,
    hourly: DataFrame,
    condition: str | None = None,
    per_airport: bool = True,
) -> DataFrame:
    """Compute all four :func:`sections` with a single join, in long format by ``section`` and ``label``.

    ``condition`` filters the ``by_condition`` labels by case-insensitive substring match and does not affect
    the other sections. Measures that do not apply to a row's section are null.
    """
    labels = create_map(
        *(
            column
            for name, section in sections().items()
            for column in (lit(name), section.label)
        )
    )
    joined = _aggregate_by_departure_hour(flights).join(hourly, HOUR_KEY)
    labelled = joined.select("*", explode(labels).alias("section", "label")).dropna(
        subset="label"
    )
    if condition:
        labelled = labelled.filter(
            (col("section") != "by_condition")
            | lower("label").contains(condition.lower())
        )

    def build_metric_column(metric: str) -> Column:
        applicable_sections = [
            name for name, section in sections().items() if metric in section.measures
        ]
        return when(col("section").isin(applicable_sections), *measures(metric)).alias(
            metric
        )

    group_keys = (
        ["airport_code", "section", "label"] if per_airport else ["section", "label"]
    )
    metrics = ("total_flights", "cancelled", "cancel_pct", "cancel_rate", "avg_delay")
    return merge_partial_aggregates(labelled.groupBy(*group_keys)).select(
        *group_keys, *map(build_metric_column, metrics)
    )


def impact_origin_vs_dest(flights: DataFrame, hourly: DataFrame) -> DataFrame:
    """Aggregate flights by which endpoints had low visibility in the departure hour. Null visibility counts as good."""
    flagged_weather = hourly.withColumn(
        "poor", col("visibility") < LOW_VISIBILITY_MILES
    )
    route_hours = compute_partial_aggregates(
        flights, *DEPARTURE_HOUR_KEY, "dest_airport"
    )
    joined = with_weather(
        with_weather(route_hours, flagged_weather, "origin", ["poor"]),
        flagged_weather,
        "dest",
        ["poor"],
    )
    situation = (
        when(col("origin_poor") & col("dest_poor"), "Bad at BOTH")
        .when(col("origin_poor"), "Bad at ORIGIN only")
        .when(col("dest_poor"), "Bad at DESTINATION only")
        .otherwise("Good at BOTH")
    )
    aggregates = merge_partial_aggregates(joined.groupBy(situation.alias("situation")))
    return aggregates.select(
        "situation", *measures("total_flights", "cancelled", "avg_delay")
    )


def low_visibility_episodes(flights: DataFrame, hourly: DataFrame) -> DataFrame:
    """Group each airport's consecutive low-visibility hours into episodes and compute their departure metrics."""
    low_visibility_hours = hourly.filter(col("visibility") < LOW_VISIBILITY_MILES).join(
        _aggregate_by_departure_hour(flights), HOUR_KEY, "left"
    )
    episode_id = run_id(["airport_code"], hour_number("observation_date", col("hour")))
    episodes = merge_partial_aggregates(
        low_visibility_hours.withColumn("spell", episode_id).groupBy(
            "airport_code", "spell"
        ),
        F.min("observation_hour").alias("episode_start"),
        count("*").alias("bad_hours"),
        F.min("visibility").alias("min_visibility"),
    )
    count_columns = ["total_flights", "weather_cancelled"]
    return episodes.fillna(0, count_columns).select(
        "airport_code",
        "episode_start",
        "bad_hours",
        "min_visibility",
        *measures(*count_columns, "avg_delay"),
    )


def query_impact_by_condition(spark: SparkSession, root: str) -> DataFrame:
    """Return delays and cancellations by weather condition at the origin."""
    return weather_impact(*read_flights_and_weather(spark, root), "by_condition")


def query_impact_by_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Return delays and cancellations by temperature band at the origin."""
    return weather_impact(*read_flights_and_weather(spark, root), "by_temperature")


def query_impact_by_visibility(spark: SparkSession, root: str) -> DataFrame:
    """Return delays and cancellations by visibility band at the origin."""
    return weather_impact(*read_flights_and_weather(spark, root), "by_visibility")


def query_impact_by_wind(spark: SparkSession, root: str) -> DataFrame:
    """Return delays and cancellations by wind band at the origin."""
    return weather_impact(*read_flights_and_weather(spark, root), "by_wind")


def query_weather_impact_report(
    spark: SparkSession, root: str, condition: str | None = "rain"
) -> DataFrame:
    """Return the four-section weather impact report per airport, with conditions filtered to rain by default."""
    return weather_impact_report(*read_flights_and_weather(spark, root), condition)


def query_weather_impact_local_time(spark: SparkSession, root: str) -> DataFrame:
    """Return the four weather impact sections for the whole network, with readings converted to local time."""
    flights, readings, airports = read_tables(
        spark, root, "flights", "weather_observations", "airports"
    )
    return weather_impact_report(
        flights, local_hourly_weather(readings, airports), per_airport=False
    )


def query_impact_origin_vs_dest(spark: SparkSession, root: str) -> DataFrame:
    """Return flight metrics by whether visibility was low at the origin, the destination, both or neither."""
    return impact_origin_vs_dest(*read_flights_and_weather(spark, root))


def query_low_visibility_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Return each low-visibility episode and its impact on departures."""
    return low_visibility_episodes(*read_flights_and_weather(spark, root))

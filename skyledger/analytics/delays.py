"""Flight delay analytics by calendar period and cause."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    expr,
    get,
    grouping_id,
    inline,
    lit,
    lpad,
    month,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    weekday,
    when,
    year,
)

from skyledger.functions.arithmetic import mean_of_millionths, sum_millionths
from skyledger.functions.dates import day_name, is_weekend, month_name, season
from skyledger.operators.tallies import (
    merge_partial_aggregates,
    measures,
    compute_partial_aggregates,
)
from skyledger.schemas import DELAY_CAUSES
from skyledger.sources.warehouse import read_table

ALL = "*"
_DELAY_PATTERN_METRICS = ("total_flights", "avg_delay", "delayed_pct")


def delays_by_weekday(flights: DataFrame) -> DataFrame:
    """Compute flight count, mean delay and late arrival percentage by weekday (Monday = 0)."""
    by_weekday = compute_partial_aggregates(
        flights, weekday("flight_date").alias("day_of_week")
    )
    return by_weekday.select(
        "day_of_week",
        day_name(col("day_of_week")).alias("day_name"),
        *measures(*_DELAY_PATTERN_METRICS),
    )


def delays_by_month(flights: DataFrame) -> DataFrame:
    """Compute flight count, mean delay and late arrival percentage by calendar month across all years."""
    by_month = compute_partial_aggregates(flights, month("flight_date").alias("month"))
    return by_month.select(
        "month",
        month_name(col("month")).alias("month_name"),
        *measures(*_DELAY_PATTERN_METRICS),
    )


@cache
def _cause_aggregates() -> tuple[Column, ...]:
    is_late = col("arr_delay_15")
    positive_delays = {
        cause: when(is_late & (col(cause) > 0), col(cause))
        for cause in DELAY_CAUSES.values()
    }
    return (
        count_if(is_late).alias("delayed_flights"),
        *(
            count(minutes).alias(f"{cause}_count")
            for cause, minutes in positive_delays.items()
        ),
        *(
            sum_millionths(minutes).alias(f"{cause}_total")
            for cause, minutes in positive_delays.items()
        ),
    )


def _cause_sums() -> list[Column]:
    column_names = [
        "delayed_flights",
        *(
            f"{cause}_{suffix}"
            for cause in DELAY_CAUSES.values()
            for suffix in ("count", "total")
        ),
    ]
    return [expr(f"sum({name}) AS {name}") for name in column_names]


@cache
def _cause_breakdown_array() -> Column:
    cause_structs = [
        struct(
            lit(label).alias("delay_type"),
            when(col("delayed_flights") > 0, col(f"{cause}_count")).alias(
                "flights_affected"
            ),
            mean_of_millionths(col(f"{cause}_total"), col(f"{cause}_count")).alias(
                "avg_minutes"
            ),
        )
        for label, cause in DELAY_CAUSES.items()
    ]
    return array(*cause_structs)


def delay_type_breakdown(flights: DataFrame) -> DataFrame:
    """Compute the number of late arrivals each cause contributed to, and its mean delay minutes on those flights.

    Always returns five rows, one per cause. Both metrics are null if there are no late arrivals.
    """
    return (
        flights.filter("arr_delay_15")
        .agg(*_cause_aggregates())
        .select(inline(_cause_breakdown_array()))
    )


def delay_patterns_report(flights: DataFrame) -> DataFrame:
    """Combine the weekday, month and cause sections into one table, each row with a ``label`` and ``sort_order``.

    Three grouping sets over daily partial aggregates compute all sections in a single scan.
    """
    # An all-null placeholder row ensures the five cause rows are emitted even for empty input.
    placeholder_row = flights.sparkSession.range(0, 1, numPartitions=1).select()
    daily = compute_partial_aggregates(
        flights, "flight_date", also=_cause_aggregates()
    ).unionByName(placeholder_row, allowMissingColumns=True)
    date_parts = {"day_of_week": weekday("flight_date"), "month": month("flight_date")}
    grouped = daily.withColumns(date_parts).groupingSets(
        [["day_of_week"], ["month"], []], *date_parts
    )
    section = element_at(
        lit(["by_day_of_week", "by_month", "delay_type_breakdown"]),
        grouping_id().cast("int"),
    )
    is_cause_section = col("section") == "delay_type_breakdown"
    aggregated = merge_partial_aggregates(
        grouped, section.alias("section"), *_cause_sums()
    ).filter(is_cause_section | (col("total_flights") > 0))

    ranked_causes = sort_array(
        transform(
            _cause_breakdown_array(),
            lambda cause: struct(-cause["flights_affected"], cause.alias("cause")),
        )
    )
    return aggregated.select(
        "*",
        posexplode_outer(when(is_cause_section, ranked_causes["cause"])).alias(
            "place", "cause"
        ),
    ).select(
        "section",
        coalesce(
            "cause.delay_type", day_name(col("day_of_week")), month_name(col("month"))
        ).alias("label"),
        coalesce(col("place") + 1, *date_parts).alias("sort_order"),
        *(
            when(~is_cause_section, metric).alias(name)
            for name, metric in zip(
                _DELAY_PATTERN_METRICS, measures(*_DELAY_PATTERN_METRICS), strict=True
            )
        ),
        "cause.flights_affected",
        "cause.avg_minutes",
    )


def delay_causes_cube(flights: DataFrame) -> DataFrame:
    """Compute the cause breakdown overall, by carrier, by origin and by both; ``*`` marks a rolled-up dimension."""
    dimensions = ["carrier_code", "origin_airport"]
    partial_aggregates = (
        flights.filter("arr_delay_15").groupBy(*dimensions).agg(*_cause_aggregates())
    )
    scope = get(
        lit(["carrier_origin", "carrier", "origin", "all"]), grouping_id().cast("int")
    )
    cube = (
        partial_aggregates.cube(*dimensions)
        .agg(scope.alias("scope"), *_cause_sums())
        .fillna(ALL, dimensions)
    )
    return cube.select("*", inline(_cause_breakdown_array())).select(
        "scope",
        *dimensions,
        "delay_type",
        "delayed_flights",
        "flights_affected",
        "avg_minutes",
    )


def calendar_performance_rollup(flights: DataFrame) -> DataFrame:
    """Roll up on-time performance by year, season and weekday/weekend; ``*`` marks a rolled-up level."""
    flight_date = col("flight_date")
    levels = {
        "year": lpad(year(flight_date), 4, "0"),
        "season": season(flight_date),
        "day_type": when(is_weekend(flight_date), "weekend").otherwise("weekday"),
    }
    rollup = merge_partial_aggregates(
        compute_partial_aggregates(flights, "flight_date")
        .withColumns(levels)
        .rollup(*levels)
    ).fillna(ALL, list(levels))
    return rollup.select(
        *levels,
        *measures(
            "total_flights", "avg_delay", "cancel_rate", "delayed_pct", "on_time_pct"
        ),
    )


def query_delays_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Return delay metrics for all flights by weekday."""
    return delays_by_weekday(read_table(spark, root, "flights"))


def query_delays_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Return delay metrics for all flights by calendar month."""
    return delays_by_month(read_table(spark, root, "flights"))


def query_delay_type_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Return the late arrival count and mean delay minutes for each cause."""
    return delay_type_breakdown(read_table(spark, root, "flights"))


def query_delay_patterns_report(spark: SparkSession, root: str) -> DataFrame:
    """Return the combined delay report by weekday, month and cause."""
    return delay_patterns_report(read_table(spark, root, "flights"))


def query_delay_causes_cube(spark: SparkSession, root: str) -> DataFrame:
    """Return the cause breakdown for every combination of the carrier and origin dimensions."""
    return delay_causes_cube(read_table(spark, root, "flights"))


def query_calendar_performance_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Return on-time performance rolled up by day type, season and year."""
    return calendar_performance_rollup(read_table(spark, root, "flights"))

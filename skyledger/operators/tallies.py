"""Shared definitions of the on-time performance measures.

*Partial aggregates* are counts and sums for a group of flights. They are additive, so a report first
pre-aggregates the fact table, joins or regroups the result, and only then derives its *measures*.
Spark prunes the aggregates and source columns that the selected measures do not use.

All percentages are relative to total flights, including cancelled and diverted ones. Mean delays
include early flights and ignore null delays.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import col, count, count_if, expr

from skyledger.functions.arithmetic import mean_of_millionths, percent, sum_millionths

# Cancellation codes used in the on-time performance files.
CANCELLATION_CODES = {"carrier": "A", "weather": "B", "nas": "C", "security": "D"}
LATE_MINUTES = 15


def is_weather_cancellation() -> Column:
    """Return whether a flight was cancelled due to weather; never null."""
    return col("cancelled") & col("cancellation_code").eqNullSafe(
        CANCELLATION_CODES["weather"]
    )


@cache
def _partial_aggregates() -> dict[str, Column]:
    is_cancelled = col("cancelled")
    agg_exprs = {
        "total_flights": count("*"),
        "cancelled": count_if(is_cancelled),
        "weather_cancelled": count_if(is_weather_cancellation()),
        "on_time": count_if(~is_cancelled & (col("arr_delay") <= 0)),
        "late_arrivals": count_if("arr_delay_15"),
        "arr_delay_total": sum_millionths(col("arr_delay")),
        "arr_delay_count": count("arr_delay"),
        "late_departures": count_if("dep_delay_15"),
        "dep_delay_total": sum_millionths(col("dep_delay")),
        "dep_delay_count": count("dep_delay"),
    }
    return {name: column.alias(name) for name, column in agg_exprs.items()}


@cache
def _measures() -> dict[str, Column]:
    flight_count = col("total_flights")
    cancelled_count = col("cancelled")
    measure_exprs = {
        "total_flights": flight_count,
        "cancelled": cancelled_count,
        "weather_cancelled": col("weather_cancelled"),
        "avg_delay": mean_of_millionths(col("arr_delay_total"), col("arr_delay_count")),
        "avg_dep_delay": mean_of_millionths(
            col("dep_delay_total"), col("dep_delay_count")
        ),
        "cancel_rate": percent(cancelled_count, flight_count, digits=2),
        "cancel_pct": percent(cancelled_count, flight_count),
        "on_time_pct": percent(col("on_time"), flight_count),
        "delayed_pct": percent(col("late_arrivals"), flight_count),
        "dep_delayed_pct": percent(col("late_departures"), flight_count),
    }
    return {name: column.alias(name) for name, column in measure_exprs.items()}


def partial_aggregate_names() -> list[str]:
    """Return the names of the partial aggregate columns."""
    return list(_partial_aggregates())


def compute_partial_aggregates(
    flights: DataFrame, *group_cols: Column | str, also: Sequence[Column] = ()
) -> DataFrame:
    """Compute the partial aggregates for each group of flights, plus any extra aggregates in ``also``."""
    return flights.groupBy(*group_cols).agg(*_partial_aggregates().values(), *also)


def merge_partial_aggregates(
    grouped_partials: GroupedData, *extra_aggs: Column
) -> DataFrame:
    """Sum the partial aggregates within each group and compute any ``extra_aggs``."""
    return grouped_partials.agg(
        *(expr(f"sum({name}) AS {name}") for name in _partial_aggregates()), *extra_aggs
    )


def measures(*names: str) -> list[Column]:
    """Return the named measures as expressions over the partial aggregate columns."""
    return [_measures()[name] for name in names]


def summarize(
    flights: DataFrame, group_cols: Sequence[str], *measure_names: str
) -> DataFrame:
    """Return the grouping columns and the named measures for each group of flights."""
    return compute_partial_aggregates(flights, *group_cols).select(
        *group_cols, *measures(*measure_names)
    )

"""Estimate each storm's cost, both at the airports it disrupted and at those affected only through late aircraft.

An airport-day is *disrupted* (the ``hit`` column) when a large share of its departures is cancelled for weather.
It is *affected* if it is disrupted, if any of its scheduled arrivals come from a disrupted airport, or if either
was true the day before. An airport's *unaffected* days form its baseline. The cost of an affected day is its
departures' arrival delay and cancellations above that baseline, attributed to storms in proportion to exposure.
These rules use only ratios, so scaling traffic by k gives the same storms at k times the cost.

This is a baseline comparison, not a causal model: noise can make the cost of a small storm negative.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    trunc,
    try_divide,
    zeroifnull,
)

from skyledger.analytics.storms import (
    AIRPORT_DAY_KEY,
    STORM_KEY,
    departures,
    group_into_storms,
)
from skyledger.operators.hourly_weather import local_hourly_weather
from skyledger.operators.tallies import is_weather_cancellation
from skyledger.sources.scratch import materialize
from skyledger.sources.tables import distinct_dates, is_on_dates
from skyledger.sources.warehouse import read_tables

DISRUPTION_THRESHOLD_PERCENT = 20

# A day has good weather if it has readings and fewer adverse hours than this.
ADVERSE_HOURS_THRESHOLD = 3
ADVERSE_CONDITIONS = ("Snow", "Rain", "Fog/Low Visibility")
ADVERSE_WIND_MPH = 25


def storm_knock_on_cost(
    flights: DataFrame,
    readings: DataFrame,
    airports: DataFrame,
    threshold_percent: float = DISRUPTION_THRESHOLD_PERCENT,
) -> DataFrame:
    """Compute excess delay minutes and cancellations per storm; null if no unaffected day provides a baseline.

    ``extra_`` columns hold the total cost, ``knock_on_`` the portion on airport-days that were not disrupted,
    and ``good_weather_`` the portion of the knock-on cost at airports that had good weather that day.
    """
    daily_routes = materialize(
        departures(flights)
        .groupBy(*AIRPORT_DAY_KEY, "dest_airport")
        .agg(
            count("*").alias("flights"),
            count_if("cancelled").alias("cancellations"),
            count_if(is_weather_cancellation()).alias("weather_cancelled"),
            count("arr_delay").alias("arrivals"),
            F.sum("arr_delay").alias("delay_minutes"),
        )
    )
    airport_days = daily_routes.groupBy(*AIRPORT_DAY_KEY).agg(
        *(F.sum(name).alias(name) for name in ("flights", "weather_cancelled"))
    )
    is_disrupted = 100 * col("weather_cancelled") >= threshold_percent * col("flights")
    storms = group_into_storms(
        airport_days.filter(is_disrupted), daily_routes.filter("weather_cancelled > 0")
    )
    shares = materialize(
        _storm_attribution_shares(
            daily_routes, materialize(storms.select(*AIRPORT_DAY_KEY, *STORM_KEY))
        )
    )
    weather_flags = _flag_good_weather_days(
        readings, airports, distinct_dates(shares, "flight_date")
    )
    costs = shares.join(
        _excess_over_baseline(daily_routes, shares), AIRPORT_DAY_KEY
    ).join(weather_flags, AIRPORT_DAY_KEY, "left")

    predicates_by_prefix = {
        "extra": "true",
        "knock_on": "NOT hit",
        "good_weather": "NOT hit AND good_weather",
    }
    return costs.groupBy(*STORM_KEY).agg(
        expr("max(if(hit, flight_date, NULL)) AS last_date"),
        count_if("hit").alias("hit_airport_days"),
        count_if(~col("hit")).alias("reached_airport_days"),
        *(
            expr(f"sum(if({predicate}, share, 0) * {metric}) AS {prefix}_{metric}")
            for prefix, predicate in predicates_by_prefix.items()
            for metric in ("delay_minutes", "cancellations")
        ),
    )


def _storm_attribution_shares(
    daily_routes: DataFrame, disruptions: DataFrame
) -> DataFrame:
    """Compute each storm's ``share`` of each affected airport-day. Shares sum to one per airport-day.

    A disrupted airport-day is attributed entirely to its own storm. Others are split by exposure: the fraction
    of arrivals from the storm's airports, summed over that day and the previous one, plus one if the storm
    disrupted the airport itself on the previous day.
    """
    inbound = daily_routes.join(disruptions, AIRPORT_DAY_KEY, "left").groupBy(
        "flight_date", "dest_airport", *STORM_KEY
    )
    inbound = inbound.agg(F.sum("flights").alias("flights")).withColumnRenamed(
        "dest_airport", "airport_code"
    )
    airport_day_window = Window.partitionBy(*AIRPORT_DAY_KEY)
    arrival_shares = inbound.select(
        *AIRPORT_DAY_KEY,
        *STORM_KEY,
        (col("flights") / F.sum("flights").over(airport_day_window)).alias("part"),
    )
    same_day = arrival_shares.dropna(subset="storm_date").union(
        disruptions.selectExpr(*AIRPORT_DAY_KEY, *STORM_KEY, "1D")
    )
    with_next_day = same_day.withColumn(
        "flight_date", expr("explode(array(flight_date, flight_date + 1))")
    )
    exposures = with_next_day.groupBy(*AIRPORT_DAY_KEY, *STORM_KEY).agg(
        F.sum("part").alias("exposure")
    )

    share = col("exposure") / F.sum("exposure").over(airport_day_window)
    knock_on_shares = exposures.join(disruptions, AIRPORT_DAY_KEY, "left_anti").select(
        *AIRPORT_DAY_KEY, *STORM_KEY, share.alias("share")
    )
    return knock_on_shares.withColumn("hit", lit(False)).union(
        disruptions.selectExpr(*AIRPORT_DAY_KEY, *STORM_KEY, "1D", "true")
    )


def _excess_over_baseline(daily_routes: DataFrame, shares: DataFrame) -> DataFrame:
    """Compute each airport-day's delay minutes and cancellations above the baseline.

    The baseline uses the airport's unaffected days in that month, falling back to all its unaffected days,
    then to those of all airports. The excess is null if there are no unaffected days.
    """
    totals = (
        F.sum(name).alias(name)
        for name in ("flights", "cancellations", "arrivals", "delay_minutes")
    )
    affected = (
        shares.select(*AIRPORT_DAY_KEY).distinct().withColumn("affected", lit(True))
    )
    airport_days = materialize(
        daily_routes.groupBy(*AIRPORT_DAY_KEY)
        .agg(*totals)
        .join(affected, AIRPORT_DAY_KEY, "left")
    )
    airport_window = Window.partitionBy("airport_code")
    airport_month_window = Window.partitionBy(
        "airport_code", trunc("flight_date", "month")
    )

    def compute_excess(cost_col: str, count_col: str) -> Column:
        baseline_cost, baseline_count = (
            expr(f"sum(if(affected IS NULL, {name}, NULL))")
            for name in (cost_col, count_col)
        )
        rates = [
            try_divide(baseline_cost.over(window), baseline_count.over(window))
            for window in (airport_month_window, airport_window)
        ]
        network_rate = airport_days.agg(
            try_divide(baseline_cost, baseline_count)
        ).scalar()
        return (
            zeroifnull(cost_col) - col(count_col) * coalesce(*rates, network_rate)
        ).alias(cost_col)

    return airport_days.select(
        *AIRPORT_DAY_KEY,
        compute_excess("delay_minutes", "arrivals"),
        compute_excess("cancellations", "flights"),
    )


def _flag_good_weather_days(
    readings: DataFrame, airports: DataFrame, local_dates: list[date]
) -> DataFrame:
    """Flag ``good_weather`` per airport-day, reading the adjacent UTC dates too since ``local_dates`` overlap them."""
    utc_dates = {
        day + timedelta(days=offset) for day in local_dates for offset in (-1, 0, 1)
    }
    local_hourly = local_hourly_weather(
        readings.filter(is_on_dates("observation_time", utc_dates)), airports
    )
    is_adverse = col("conditions").isin(*ADVERSE_CONDITIONS) | (
        col("wind_speed") >= ADVERSE_WIND_MPH
    )
    by_airport_day = local_hourly.groupBy(
        col("observation_date").alias("flight_date"), "airport_code"
    )
    return by_airport_day.agg(
        (count_if(is_adverse) < ADVERSE_HOURS_THRESHOLD).alias("good_weather")
    )


def query_storm_knock_on_cost(
    spark: SparkSession,
    root: str,
    threshold_percent: float = DISRUPTION_THRESHOLD_PERCENT,
) -> DataFrame:
    """Return excess delay minutes and cancellations per storm, including at airports with good weather."""
    return storm_knock_on_cost(
        *read_tables(spark, root, "flights", "weather_observations", "airports"),
        threshold_percent,
    )

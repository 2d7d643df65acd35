"""Carrier performance: scorecards, rankings, delay and cancellation causes, and trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    create_map,
    desc_nulls_first,
    explode,
    grouping,
    lit,
    month,
    struct,
    trunc,
    unix_date,
    when,
)

from skyledger.functions.arithmetic import (
    exact_mean,
    mean_of_millionths,
    percent,
    sum_millionths,
)
from skyledger.functions.dates import month_name, year_month
from skyledger.operators.dimensions import with_carrier_name
from skyledger.operators.ranking import top_n_per_group
from skyledger.operators.tallies import (
    CANCELLATION_CODES,
    merge_partial_aggregates,
    measures,
    summarize,
    compute_partial_aggregates,
    partial_aggregate_names,
)
from skyledger.schemas import DELAY_CAUSES
from skyledger.sources.warehouse import read_table, read_tables

SCORECARD_METRICS = ("total_flights", "avg_delay", "cancel_rate", "on_time_pct")

# Maps each carrier ranking sort option to the metric it sorts by, descending.
ORDERINGS = {
    "flights": "total_flights",
    "delay": "avg_delay",
    "cancel_rate": "cancel_rate",
    "on_time": "on_time_pct",
}

_CARRIER_COLUMNS = ["carrier_code", "carrier_name"]
_TREND_METRICS = ("total_flights", "avg_delay", "cancel_rate")


def lookup_carrier(carriers: DataFrame, carrier_code: str) -> DataFrame:
    """Return the code and name of the carrier matching the upper-cased code, or an empty DataFrame if there is none."""
    return carriers.filter(col("carrier_code") == carrier_code.upper()).select(
        *_CARRIER_COLUMNS
    )


def carrier_performance(flights: DataFrame, carriers: DataFrame) -> DataFrame:
    """Compute flight count, mean arrival delay, cancellation rate and on-time rate per known carrier with flights."""
    return with_carrier_name(
        summarize(flights, ["carrier_code"], *SCORECARD_METRICS), carriers
    ).select(*_CARRIER_COLUMNS, *SCORECARD_METRICS)


def rank_carriers(
    performance: DataFrame, *orderings: str, limit: int = 20
) -> DataFrame:
    """Return the top carriers from :func:`carrier_performance` for each given ordering (all orderings by default).

    An unknown ordering falls back to ``flights``. A carrier whose mean delay is null because all of its
    flights were cancelled ranks first by delay.
    """
    selected_orderings = dict.fromkeys(
        name if name in ORDERINGS else "flights" for name in orderings or ORDERINGS
    )
    scores = create_map(
        *(
            expr
            for name in selected_orderings
            for expr in (lit(name), col(ORDERINGS[name]).cast("double"))
        )
    )
    scored = performance.select(explode(scores).alias("sort_by", "score"), "*")
    ranked = top_n_per_group(
        scored, ["sort_by"], [desc_nulls_first("score"), "carrier_code"], limit
    )
    return ranked.select("sort_by", "rank_no", *performance.columns)


def carrier_delay_breakdown(flights: DataFrame, carriers: DataFrame) -> DataFrame:
    """Compute mean delay minutes per cause over each carrier's late arrivals, including zero values."""
    cause_means = {
        f"avg_{cause}": exact_mean(col(cause)) for cause in DELAY_CAUSES.values()
    }
    late_by_carrier = flights.filter("arr_delay_15").groupBy("carrier_code")
    breakdown = late_by_carrier.agg(
        *(mean.alias(name) for name, mean in cause_means.items())
    )
    return with_carrier_name(breakdown, carriers).select(
        *_CARRIER_COLUMNS, *cause_means
    )


def carrier_monthly_trend(flights: DataFrame) -> DataFrame:
    """Aggregate each carrier's traffic, delay and cancellations by calendar month across all years."""
    return compute_partial_aggregates(
        flights, "carrier_code", month("flight_date").alias("month")
    ).select(
        "carrier_code",
        "month",
        month_name(col("month")).alias("month_name"),
        *measures(*_TREND_METRICS),
    )


def carrier_details_report(flights: DataFrame, carriers: DataFrame) -> DataFrame:
    """Build each carrier's ``delay_breakdown`` row (month 0) and ``monthly_trend`` rows in a single scan."""
    minutes_by_cause = {
        cause: when(col("arr_delay_15"), col(cause)) for cause in DELAY_CAUSES.values()
    }
    cause_aggregates = {
        f"{cause}_total": sum_millionths(minutes)
        for cause, minutes in minutes_by_cause.items()
    }
    cause_aggregates |= {
        f"{cause}_count": count(minutes) for cause, minutes in minutes_by_cause.items()
    }
    extra_aggregates = [
        aggregate.alias(name) for name, aggregate in cause_aggregates.items()
    ]
    monthly = compute_partial_aggregates(
        flights,
        "carrier_code",
        month("flight_date").alias("month"),
        also=extra_aggregates,
    )

    carrier_months = carriers.select(*_CARRIER_COLUMNS).join(
        monthly, "carrier_code", "left"
    )
    sections = merge_partial_aggregates(
        carrier_months.groupingSets(
            [[*_CARRIER_COLUMNS, "month"], _CARRIER_COLUMNS], *_CARRIER_COLUMNS, "month"
        ),
        (grouping("month") == 0).alias("is_trend"),
        *(
            mean_of_millionths(F.sum(f"{cause}_total"), F.sum(f"{cause}_count")).alias(
                cause
            )
            for cause in minutes_by_cause
        ),
    )
    is_trend = col("is_trend")
    trend = when(
        is_trend,
        struct(
            month_name(col("month")).alias("month_name"), *measures(*_TREND_METRICS)
        ),
    )
    return (
        sections.filter("NOT is_trend OR total_flights > 0")
        .withColumn("trend", trend)
        .selectExpr(
            *_CARRIER_COLUMNS,
            "if(is_trend, 'monthly_trend', 'delay_breakdown') AS section",
            "if(is_trend, month, 0) AS month",
            "trend.*",
            *(
                f"if(is_trend, NULL, {cause}) AS avg_{cause}"
                for cause in minutes_by_cause
            ),
        )
    )


def carrier_rolling_performance(flights: DataFrame, window_days: int = 7) -> DataFrame:
    """Compute each carrier's daily traffic and delay, plus its scorecard over the last ``window_days`` calendar days."""
    daily = compute_partial_aggregates(flights, "carrier_code", "flight_date")
    trailing_window = (
        Window.partitionBy("carrier_code")
        .orderBy(unix_date("flight_date"))
        .rangeBetween(1 - window_days, 0)
    )
    rolling_totals = daily.select(
        struct(
            "carrier_code", "flight_date", *measures("total_flights", "avg_delay")
        ).alias("day"),
        *(
            F.sum(name).over(trailing_window).alias(name)
            for name in partial_aggregate_names()
        ),
    )
    rolling_columns = [
        f"{name.removeprefix('total_')}_{window_days}d" for name in SCORECARD_METRICS
    ]
    return rolling_totals.select(
        "day.*",
        *(
            metric.alias(name)
            for name, metric in zip(
                rolling_columns, measures(*SCORECARD_METRICS), strict=True
            )
        ),
    )


def cancellation_causes(flights: DataFrame) -> DataFrame:
    """Count each carrier's cancellations by month and cause; ``by_other`` covers null and unknown codes."""
    cancelled = col("cancelled")
    code = col("cancellation_code")
    cause_predicates = {
        f"by_{cause}": code == cause_code
        for cause, cause_code in CANCELLATION_CODES.items()
    }
    cause_predicates["by_other"] = code.isNull() | ~code.isin(
        *CANCELLATION_CODES.values()
    )
    monthly = flights.groupBy(
        "carrier_code", trunc("flight_date", "month").alias("month")
    ).agg(
        count("*").alias("total_flights"),
        count_if(cancelled).alias("cancelled"),
        *(
            count_if(cancelled & predicate).alias(name)
            for name, predicate in cause_predicates.items()
        ),
    )
    return monthly.select(
        "carrier_code",
        year_month("month").alias("flight_month"),
        *measures("total_flights", "cancelled", "cancel_rate"),
        *cause_predicates,
        percent(col("by_weather"), cancelled).alias("weather_share_pct"),
    )


def query_carrier_performance(spark: SparkSession, root: str) -> DataFrame:
    """All carriers compared by traffic, mean arrival delay, cancellation rate and punctuality."""
    return carrier_performance(*read_tables(spark, root, "flights", "carriers"))


def query_rank_carriers(spark: SparkSession, root: str) -> DataFrame:
    """Return the top 20 carriers for each of the four orderings."""
    return rank_carriers(query_carrier_performance(spark, root))


def query_carrier_delay_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Return each carrier's mean delay minutes per cause for late arrivals."""
    return carrier_delay_breakdown(*read_tables(spark, root, "flights", "carriers"))


def query_carrier_monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Return each carrier's traffic, delay and cancellations by calendar month."""
    return carrier_monthly_trend(read_table(spark, root, "flights"))


def query_carrier_details_report(spark: SparkSession, root: str) -> DataFrame:
    """Return each carrier's detail report: delay minutes by cause and monthly trend."""
    return carrier_details_report(*read_tables(spark, root, "flights", "carriers"))


def query_carrier_rolling_performance(spark: SparkSession, root: str) -> DataFrame:
    """Return each carrier's daily performance with rolling seven-day metrics."""
    return carrier_rolling_performance(read_table(spark, root, "flights"))


def query_cancellation_causes(spark: SparkSession, root: str) -> DataFrame:
    """Return each carrier's monthly cancellations by cause."""
    return cancellation_causes(read_table(spark, root, "flights"))

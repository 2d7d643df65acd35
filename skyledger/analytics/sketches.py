"""Approximate reports built on mergeable, bounded-size sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    trunc,
    when,
    xxhash64,
)
from pyspark.sql.types import BinaryType

from skyledger.functions.dates import year_month
from skyledger.schemas import BIGINT, STRING, struct
from skyledger.sources.tables import TableSpec
from skyledger.sources.warehouse import Warehouse, read_table

TRAFFIC_SKETCHES = TableSpec(
    "traffic_sketches",
    struct(
        carrier_code=STRING,
        flight_month=STRING,
        total_flights=BIGINT,
        aircraft=BinaryType(),
        routes=BinaryType(),
    ),
)

# 2**14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8 percent.
_REGISTER_BITS = 14
_MERGE_GROUPS = 64


def approx_delay_percentiles(
    flights: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of arrival delay overall, per carrier and per origin.

    Each estimate is an observed value whose normalized rank error is at most ``rank_error``, with 99 percent
    confidence. Within that bound, results for large groups may vary between runs. Per-task KLL sketches are
    merged in two stages, so no single task merges all the sketches for the network or for a hub.
    """
    capacity = math.ceil(3 / rank_error)
    delays_by_scope = flights.filter("arr_delay IS NOT NULL").selectExpr(
        "stack(3, 'all', '*', 'carrier', carrier_code, 'origin', origin_airport) AS (scope, code)",
        "arr_delay",
        f"spark_partition_id() % {_MERGE_GROUPS} AS merge_group",
    )
    partial = delays_by_scope.groupBy("scope", "code", "merge_group").agg(
        count("*").alias("flights"),
        kll_sketch_agg_double("arr_delay", capacity).alias("sketch"),
    )
    merged = partial.groupBy("scope", "code").agg(
        F.sum("flights").alias("measured_flights"),
        kll_merge_agg_double("sketch", capacity).alias("sketch"),
    )
    # Sketches ignore NaN, and an empty sketch has no quantiles.
    quantiles = kll_sketch_get_quantile_double("sketch", lit([0.5, 0.9, 0.99]))
    summaries = merged.withColumn(
        "delays", when(kll_sketch_get_n_double("sketch") > 0, quantiles)
    )
    return summaries.selectExpr(
        "* EXCEPT (sketch, delays)",
        "delays[0] AS p50",
        "delays[1] AS p90",
        "delays[2] AS p99",
    )


def traffic_sketches(flights: DataFrame) -> DataFrame:
    """Compute the flight count and HLL sketches of distinct ``aircraft`` and ``routes`` per carrier and month."""
    monthly = flights.groupBy(
        "carrier_code", trunc("flight_date", "month").alias("flight_month")
    ).agg(
        count("*").alias("total_flights"),
        hll_sketch_agg(expr("nullif(tail_number, '')"), _REGISTER_BITS).alias(
            "aircraft"
        ),
        hll_sketch_agg(
            xxhash64("origin_airport", "dest_airport"), _REGISTER_BITS
        ).alias("routes"),
    )
    return monthly.withColumn("flight_month", year_month("flight_month"))


def estimate_distinct_traffic(sketches: DataFrame) -> DataFrame:
    """Estimate each carrier's distinct counts from :func:`traffic_sketches`, per month and for all months (``*``)."""
    group_keys = ["carrier_code", "flight_month"]
    estimates = (
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in ("aircraft", "routes")
    )
    merged = sketches.groupingSets([group_keys, group_keys[:1]], *group_keys).agg(
        F.sum("total_flights").alias("total_flights"), *estimates
    )
    return merged.fillna({"flight_month": "*"})


def approx_busiest_routes(
    flights: DataFrame, min_share: float = 0.002, error: float = 0.0005
) -> DataFrame:
    """Return every route with at least ``min_share`` of all flights, and none with less than ``min_share - error``.

    A frequent-items sketch overestimates a count by at most ``3.5 / capacity`` of the total, regardless of
    row order. Per-task sketches are merged in two stages, so no single task merges all of them.
    """
    capacity = math.ceil(8 / error)
    max_candidates = math.ceil(1 / (min_share - error))
    # The length prefix prevents route key collisions, whatever characters the airport codes contain.
    routes = flights.selectExpr(
        "concat(length(origin_airport), ':', origin_airport, dest_airport) AS route",
        f"spark_partition_id() % {_MERGE_GROUPS} AS merge_group",
    )
    partial = routes.groupBy("merge_group").agg(
        expr(f"approx_top_k_accumulate(route, {capacity}) AS sketch"),
        count("*").alias("flights"),
    )
    # Group by a constant so empty input yields no rows; a global merge of zero sketches would fail.
    merged = partial.groupBy(lit("network")).agg(
        expr(f"approx_top_k_combine(sketch, {capacity}) AS sketch"),
        F.sum("flights").alias("network_flights"),
    )
    estimated_counts = merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {max_candidates}))", "network_flights"
    )
    heavy_hitters = estimated_counts.filter(
        col("count") >= col("network_flights") * (min_share - error / 2)
    )
    return heavy_hitters.selectExpr(
        "int(substring_index(item, ':', 1)) AS origin_length",
        "substr(item, instr(item, ':') + 1, origin_length) AS origin",
        "substr(item, instr(item, ':') + 1 + origin_length) AS destination",
        "count AS estimated_flights",
        "network_flights",
    ).drop("origin_length")


def query_approx_delay_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimate median and tail arrival delays per carrier and per airport, which averages do not show."""
    return approx_delay_percentiles(read_table(spark, root, "flights"))


def query_approx_distinct_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Estimate distinct aircraft and routes per carrier from sketches written to a sandbox."""
    warehouse = Warehouse.trial(spark, root)
    return estimate_distinct_traffic(
        warehouse.table(TRAFFIC_SKETCHES).replace(
            traffic_sketches(warehouse.read("flights"))
        )
    )


def query_approx_busiest_routes(spark: SparkSession, root: str) -> DataFrame:
    """Estimate which routes account for at least 0.2 percent of all flights."""
    return approx_busiest_routes(read_table(spark, root, "flights"))

"""Tests for query plan properties that determine scalability on a large cluster."""

from __future__ import annotations

import re
from datetime import date

import pytest
from pyspark.sql.functions import col

from skyledger.analytics import (
    aircraft,
    airports,
    carriers,
    delays,
    extracts,
    routes,
    sketches,
    storms,
    weather_extracts,
    weather_impact,
)
from skyledger.analytics.filters import FlightFilter
from skyledger.operators.keys import keep_first
from skyledger.sources.warehouse import read_table, read_tables
from tests.hostile import generate_adversarial_tables
from tests.support import executed_plan, rows, settings, write_export

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
TINY_PARTITIONS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def sample(data_dir) -> str:
    return str(data_dir / "sf0.001")


def make_duplicate_flights(spark, num_rows: int):
    return spark.range(0, num_rows, 1, 8).selectExpr(
        "id AS source_row",
        "DATE '2025-01-06' AS flight_date",
        "'AAA' AS origin_airport",
        "'BBB' AS dest_airport",
        "9 AS dep_hour",
    )


def test_report_prunes_unused_columns(spark, sample):
    plan = executed_plan(carriers.query_carrier_performance(spark, sample))
    assert "struct<flight_date:date" not in plan
    assert (
        "ReadSchema: struct<carrier_code:string,arr_delay:double,cancelled:boolean>"
        in plan
    )


@pytest.mark.parametrize(
    ("query", "scans"),
    [
        (delays.query_delay_type_breakdown, 1),
        (delays.query_delay_causes_cube, 1),
        (delays.query_delay_patterns_report, 1),
        (airports.query_airport_profile_report, 3),
        (carriers.query_rank_carriers, 2),
        (carriers.query_carrier_details_report, 2),
        (routes.query_route_detail_report, 2),
        (weather_impact.query_weather_impact_report, 2),
    ],
)
def test_multi_section_report_scans_each_table_once(spark, sample, query, scans):
    assert executed_plan(query(spark, sample)).count("FileScan") == scans


def test_storm_weather_is_filtered_before_shuffle(spark, data_dir):
    plan = executed_plan(
        storms.query_cascade_hourly_weather(spark, str(data_dir / "sf0.01"))
    )
    assert re.search(
        r"Exchange hashpartitioning.*LeftSemi.*PushedFilters: [^\n]*observation_date",
        plan,
        re.DOTALL,
    )


def test_percentile_sketches_are_merged_in_two_stages(spark, sample):
    plan = executed_plan(sketches.query_approx_delay_percentiles(spark, sample))
    assert [
        "merge_group" in keys
        for keys in re.findall(r"Exchange hashpartitioning\((.*?)\)", plan)
    ] == [False, True]


def test_merged_percentile_sketches_stay_within_rank_error_bound(spark):
    num_rows = 1_000_000
    flights_df = spark.range(0, num_rows, numPartitions=100).selectExpr(
        "'C1' AS carrier_code",
        "if(id = 0, 'NAN', 'AAA') AS origin_airport",
        "if(id = 0, 'NaN'::double, id) arr_delay",
    )
    rows_by_code = {
        row.code: row for row in sketches.approx_delay_percentiles(flights_df).collect()
    }
    assert (
        rows_by_code["*"].measured_flights == num_rows
        and rows_by_code["NAN"].p50 is None
    )
    assert rows_by_code["*"][3:] == pytest.approx(
        (0.5 * num_rows, 0.9 * num_rows, 0.99 * num_rows), abs=0.002 * num_rows
    )


def test_request_filters_are_pushed_down_to_scan(spark, sample):
    requests = {
        1: FlightFilter(origin="aaa"),
        2: FlightFilter(event_date=date(2024, 1, 16)),
    }
    plan = executed_plan(
        extracts.filter_flights(read_table(spark, sample, "flights"), requests)
    )
    assert (
        "PushedFilters: [Or(EqualTo(origin_airport,AAA),EqualTo(flight_date,2024-01-16))]"
        in plan
    )


def test_dimension_joins_do_not_force_broadcast(spark, sample):
    with settings(spark, NO_BROADCASTS):
        assert "Broadcast" not in executed_plan(
            extracts.query_flights_with_dimensions(spark, sample)
        )


def test_keep_first_deduplicates_before_shuffle(spark):
    plan = executed_plan(
        keep_first(spark.range(1000).withColumn("key", col("id") % 2), ["key"], ["id"])
    )
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .*Partial", plan)


def test_skewed_date_is_written_by_multiple_tasks(spark, warehouse):
    with settings(spark, TINY_PARTITIONS):
        assert (
            len(
                warehouse.table("flights")
                .append(make_duplicate_flights(spark, 40_000))
                .inputFiles()
            )
            == 8
        )


@pytest.mark.parametrize(
    ("analysis", "inputs"),
    [
        (aircraft.aircraft_turnarounds, ["flights"]),
        (aircraft.late_aircraft_chains, ["flights"]),
        (
            weather_extracts.weather_at_departure,
            ["flights", "airports", "weather_observations"],
        ),
    ],
)
def test_splitting_skewed_groups_preserves_results(spark, tmp_path, analysis, inputs):
    write_export(tmp_path, generate_adversarial_tables())
    tables = read_tables(spark, str(tmp_path), *inputs)
    assert rows(analysis(*tables, max_group_rows=30)) == rows(analysis(*tables)) != []

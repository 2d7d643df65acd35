"""Tests for joining flights to origin and destination weather with one shuffle per side. All data is synthetic."""

from __future__ import annotations

import re
from datetime import datetime, timedelta

import pytest

from skyledger.analytics import weather_extracts
from tests.support import DAY, executed_plan, rows, settings, write_export

BROADCAST_LIMIT = "spark.sql.autoBroadcastJoinThreshold"
HOURS = [datetime(2024, 1, 1) + timedelta(hours=hour) for hour in range(1000)]
HOURLY_FLIGHTS = [
    {"flight_date": hour.date(), "scheduled_dep": f"{hour:%H%M}"} for hour in HOURS
]
HOURLY_READINGS = [
    {"airport_code": code, "observation_time": hour, "avg_temperature": sign * index}
    for index, hour in enumerate(HOURS)
    for code, sign in (("AAA", 1), ("BBB", -1))
]


def matched(spark, export_dir, flights: list[dict], observations: list[dict]):
    write_export(export_dir, {"flights": flights, "weather_observations": observations})
    return weather_extracts.query_flights_with_weather(spark, str(export_dir))


def find_shuffles(plan: str) -> list[str]:
    return re.findall(r"- Exchange .*", plan)


@pytest.mark.parametrize(("limit", "expected"), [("-1", 2), ("1k", 2), ("10m", 0)])
def test_join_shuffles_each_side_once_unless_weather_is_broadcast(
    spark, tmp_path, limit, expected
):
    with settings(spark, {BROADCAST_LIMIT: limit}):
        result_df = matched(spark, tmp_path, HOURLY_FLIGHTS, HOURLY_READINGS)
        plan = executed_plan(result_df)
        actual = rows(result_df, "flight_id", "origin_temperature", "dest_temperature")
    assert len(find_shuffles(plan)) == expected and "Sort" not in plan
    assert actual == [(index, index, -index) for index in range(len(HOURS))]


@pytest.mark.parametrize(
    ("limit", "tasks"), [("_FLIGHTS_PER_TASK", 101), ("_WEATHER_ROWS_PER_TASK", 201)]
)
def test_partition_count_scales_with_input_row_counts(
    spark, tmp_path, monkeypatch, limit, tasks
):
    monkeypatch.setattr(weather_extracts, limit, 10)
    with settings(spark, {BROADCAST_LIMIT: "-1"}):
        plan = executed_plan(matched(spark, tmp_path, HOURLY_FLIGHTS, HOURLY_READINGS))
    assert (
        f", {max(tasks, spark.sparkContext.defaultParallelism)}), REPARTITION_BY_NUM"
        in plan
    )


@pytest.mark.parametrize("limit", ["-1", "10m"])
@pytest.mark.parametrize("copies", [2, 2000], ids=["quiet hour", "crowded hour"])
def test_join_handles_invalid_unmatched_and_duplicate_keys(
    spark, tmp_path, limit, copies
):
    flights = [
        *[{"flight_id": -1}] * copies,
        {"flight_id": -2, "dest_airport": None},
        {"flight_id": -3, "dest_airport": "CCC"},
        {"flight_id": -4, "dest_airport": "AAA"},
        *(
            {column: None}
            for column in ("origin_airport", "flight_date", "scheduled_dep")
        ),
        {"origin_airport": "CCC"},
        {"scheduled_dep": "0905h"},
    ]
    observations = [
        {"avg_temperature": 5},
        {"airport_code": "BBB"},
        {"airport_code": None},
        {"observation_date": None},
    ]
    with settings(spark, {BROADCAST_LIMIT: limit}):
        result_df = matched(
            spark,
            tmp_path,
            HOURLY_FLIGHTS + flights,
            HOURLY_READINGS + 2 * observations,
        )
        actual = rows(
            result_df,
            "flight_id",
            "flight_date",
            "origin_temperature",
            "has_dest_weather",
            "dest_temperature",
        )
    assert actual == [
        (-4, DAY, 5, True, 5),
        (-3, DAY, 5, False, None),
        (-2, DAY, 5, False, None),
        *[(-1, DAY, 5, True, None)] * copies,
        *(
            (index, hour.date(), index, True, -index)
            for index, hour in enumerate(HOURS)
        ),
    ]


@pytest.mark.parametrize(
    ("flights", "readings"), [([], HOURLY_READINGS), (HOURLY_FLIGHTS, [])]
)
def test_join_returns_no_rows_when_either_side_is_empty(
    spark, tmp_path, flights, readings
):
    with settings(spark, {BROADCAST_LIMIT: "-1"}):
        assert rows(matched(spark, tmp_path, flights, readings)) == []

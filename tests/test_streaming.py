"""Tests for streaming queries across micro-batches, restarts and mid-batch failures. All data is synthetic."""

from __future__ import annotations

import os
import uuid
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from skyledger.sources.warehouse import TABLES
from skyledger.streaming import matching, monitors
from skyledger.streaming.runner import stream_folder
from tests.support import (
    DAY,
    WEATHER_CANCELLED,
    arrow_table,
    write_landing_files,
    rows,
    stopping_at_write,
    values,
)

HEADER = "FlightDate,Reporting_Airline,Flight_Number_Reporting_Airline,Origin,Dest,CRSDepTime\n"


class DropFolder:
    def __init__(self, spark, tmp_path, name: str) -> None:
        self.name = name
        self.folder = tmp_path / f"incoming_{name}"
        self.folder.mkdir()
        self.stream = stream_folder(spark, str(self.folder), TABLES[name].schema)

    def drop(self, *records: dict) -> None:
        pq.write_table(
            arrow_table(self.name, records), self.folder / f"{uuid.uuid4()}.parquet"
        )


def fail_and_restart_stream(start_query, table_name: str) -> None:
    """Fail the next micro-batch when it writes to ``table_name``, then restart the query."""
    with stopping_at_write(table_name), pytest.raises(StreamingQueryException):
        start_query().awaitTermination()
    start_query().awaitTermination()


def write_files_newest_first(landing_dir, files: dict[str, str]) -> None:
    write_landing_files(landing_dir, files)
    for age_days, name in enumerate(files):
        os.utime(
            landing_dir / name, (datetime(2025, 1, 30 - age_days).timestamp(),) * 2
        )


def test_storm_alert_is_raised_once_at_fifth_weather_cancellation(
    spark, warehouse, tmp_path
):
    flight_source = DropFolder(spark, tmp_path, "flights")
    flight_source.drop(*[WEATHER_CANCELLED] * 4, {"cancellation_code": "B"})
    monitors.raise_storm_alerts(flight_source.stream, warehouse).awaitTermination()
    assert warehouse.read(monitors.STORM_ALERTS).isEmpty()

    flight_source.drop(WEATHER_CANCELLED)
    fail_and_restart_stream(
        lambda: monitors.raise_storm_alerts(flight_source.stream, warehouse),
        "storm_status",
    )
    flight_source.drop(WEATHER_CANCELLED | {"carrier_code": "BB"})
    monitors.raise_storm_alerts(flight_source.stream, warehouse).awaitTermination()

    assert values(warehouse.read(monitors.STORM_ALERTS), "weather_cancelled") == [5]
    assert rows(monitors.storm_alert_summary(warehouse)) == [(DAY, "AAA", 6, 2, 1)]


def test_flight_weather_join_is_independent_of_arrival_order(
    spark, warehouse, tmp_path
):
    flight_source = DropFolder(spark, tmp_path, "flights")
    weather_source = DropFolder(spark, tmp_path, "weather_observations")

    def start_query():
        return matching.match_flights_to_weather(
            flight_source.stream, weather_source.stream, warehouse
        )

    flight_source.drop(
        {"flight_id": 1},
        {"flight_id": 2, "scheduled_dep": "1000"},
        {"flight_id": 3, "scheduled_dep": None},
    )
    weather_source.drop({"avg_visibility": 9})
    start_query().awaitTermination()
    flight_source.drop({"flight_id": 4})
    weather_source.drop(
        {"avg_visibility": 2}, {}, {"observation_time": datetime(2025, 1, 6, 10, 59)}
    )
    fail_and_restart_stream(start_query, "flight_weather_matches")

    matches_df = matching.flight_weather_matches(warehouse)
    assert rows(matches_df, "flight_id", "readings", "min_visibility") == [
        (1, 3, 2),
        (2, 1, None),
        (4, 3, 2),
    ]

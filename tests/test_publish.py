"""Tests for publishing flights to monthly partitions without a sort. All data is synthetic."""

from __future__ import annotations

from datetime import date

import pytest

from skyledger.plans.publish import PUBLISHED_FLIGHTS, monthly_totals, publish_flights
from skyledger.sources.tables import Table
from skyledger.sources.warehouse import Warehouse
from tests.support import (
    DAY,
    SimulatedCrash,
    rows,
    settings,
    stopping_at_write,
    write_export,
)

OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def run_publish(spark, warehouse_dir, flights: list[dict]):
    write_export(warehouse_dir, {"flights": flights})
    return publish_flights(Warehouse(spark, str(warehouse_dir)))


@pytest.fixture
def write_plan(spark):
    """Yield a function that returns the plan for a month-partitioned write under the current session config."""
    spark.sql(
        f"CREATE TABLE by_month ({PUBLISHED_FLIGHTS.schema.toDDL()}) USING parquet PARTITIONED BY (flight_month)"
    )
    yield lambda df: spark.sql(
        "EXPLAIN INSERT INTO by_month SELECT * FROM {flights}", flights=df
    ).first()[0]
    spark.sql("DROP TABLE by_month")


def test_flights_are_not_sorted_before_write(spark, tmp_path, monkeypatch, write_plan):
    plans, original_write = [], Table._write

    def capture_plan_and_write(self, df, *args):
        plans.append(write_plan(df))
        return original_write(self, df, *args)

    monkeypatch.setattr(Table, "_write", capture_plan_and_write)
    published_df = run_publish(spark, tmp_path, [{}])
    (plan,) = plans
    assert "WriteFiles" in plan and "Sort" not in plan
    assert "Sort" in write_plan(published_df)


@pytest.mark.parametrize("months", [3, 50])
def test_interleaved_months_produce_one_file_per_partition(spark, tmp_path, months):
    flight_dates = [
        date(2020 + month // 12, month % 12 + 1, day)
        for day in (1, 2, 3)
        for month in range(months)
    ]
    published_df = run_publish(
        spark, tmp_path, [{"flight_date": day} for day in flight_dates]
    )
    assert rows(published_df, "flight_date", "flight_month") == [
        (day, f"{day:%Y-%m}") for day in sorted(flight_dates)
    ]
    assert len(published_df.inputFiles()) == months


def test_incomplete_and_duplicate_flights_are_published(spark, tmp_path):
    duplicate = {"flight_id": 7, "scheduled_dep": "905.0"}
    flights = [
        duplicate,
        {"flight_date": None},
        duplicate,
        {"scheduled_dep": None},
        {"scheduled_dep": ""},
    ]
    assert rows(monthly_totals(run_publish(spark, tmp_path, flights))) == [
        (None, 1, 0, None, None, 1, 1),
        ("2025-01", 4, 1, DAY, DAY, 2, 2),
    ]


def test_monthly_totals_are_empty_for_empty_input(spark, tmp_path):
    assert rows(monthly_totals(run_publish(spark, tmp_path, []))) == []


@pytest.mark.parametrize("limit", ["0", "5"])
def test_failed_publish_restores_session_config(spark, tmp_path, limit):
    with settings(spark, {OPEN_FILES_SETTING: limit}):
        with stopping_at_write(PUBLISHED_FLIGHTS.name), pytest.raises(SimulatedCrash):
            run_publish(spark, tmp_path, [{}])
        assert spark.conf.get(OPEN_FILES_SETTING) == limit

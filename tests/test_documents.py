"""Tests for the JSON reports and CLI, using a warehouse small enough to verify by hand."""

from __future__ import annotations

import json
from datetime import date

import pytest

from skyledger import documents
from skyledger.analytics.extracts import filter_flights
from skyledger.analytics.filters import FlightFilter
from skyledger.cli import main
from skyledger.sources.warehouse import Warehouse
from tests.support import WEATHER_CANCELLED, write_landing_files, rows, write_export

LATE = {"arr_delay_15": True, "flight_date": date(2024, 1, 9)}


@pytest.fixture(scope="module")
def root(tmp_path_factory) -> str:
    export_dir = tmp_path_factory.mktemp("small")
    write_export(
        export_dir,
        {
            "flights": [
                {"arr_delay": -5, "dep_delay": 1},
                LATE | {"arr_delay": 20, "carrier_delay": 0, "nas_delay": 20},
                LATE
                | {
                    "arr_delay": 30,
                    "carrier_delay": 30,
                    "origin_airport": "BBB",
                    "dest_airport": "AAA",
                },
                *[WEATHER_CANCELLED | {"carrier_code": "CC"}] * 5,
            ],
            "carriers": [
                {"carrier_code": code, "carrier_name": f"{code} Air"}
                for code in ("AA", "CC")
            ],
            "airports": [
                {"airport_code": code, "city": f"{code} City"}
                for code in ("AAA", "BBB", "JFK")
            ],
            "weather_observations": [
                {"avg_temperature": 40, "avg_visibility": 2, "precipitation": 0.05},
                {"airport_code": "BBB"},
            ],
        },
    )
    return str(export_dir)


@pytest.fixture
def ask(spark, root):
    return lambda report_fn, *args, **kwargs: json.loads(
        report_fn(Warehouse.open(spark, root), *args, **kwargs)
    )


def test_carrier_with_null_avg_delay_sorts_first_by_delay(ask):
    columns = (
        "carrier_code",
        "carrier_name",
        "total_flights",
        "avg_delay",
        "cancel_rate",
        "on_time_pct",
    )
    assert ask(documents.carrier_performance, "delay") == [
        dict(zip(columns, ("CC", "CC Air", 5, None, 100, 0), strict=True)),
        dict(zip(columns, ("AA", "AA Air", 3, 15, 0, 33.3), strict=True)),
    ]
    assert ask(documents.carrier_performance, "on_time")[0]["carrier_code"] == "AA"
    assert ask(documents.carrier_performance, "nonsense") == ask(
        documents.carrier_performance, "flights"
    )


def test_unknown_codes_return_error(ask):
    assert ask(documents.carrier_details, "zz") == {"error": "Carrier 'ZZ' not found"}
    assert ask(documents.airport_info, "zzz", search="a") == {
        "error": "Airport 'ZZZ' not found"
    }


def test_zero_delays_count_in_carrier_average_but_not_in_cause_breakdown(ask):
    details = ask(documents.carrier_details, "aa")
    assert details["delay_breakdown"]["avg_carrier_delay"] == 15
    assert details["monthly_trend"] == [
        {
            "month": 1,
            "month_name": "January",
            "total_flights": 3,
            "avg_delay": 15,
            "cancel_rate": 0,
        }
    ]
    assert ask(documents.carrier_details, "cc")["delay_breakdown"] is None

    patterns = ask(documents.delay_patterns, carrier="aa", origin="")
    assert [day["day_name"] for day in patterns["by_day_of_week"]] == [
        "Monday",
        "Tuesday",
    ]
    assert patterns["delay_type_breakdown"][0] == {
        "delay_type": "Carrier",
        "flights_affected": 1,
        "avg_minutes": 30,
    }


def test_delay_patterns_list_all_causes_when_no_flights_match(ask):
    patterns = ask(documents.delay_patterns, origin="jfk")
    assert patterns["by_month"] == []
    assert [
        cause["flights_affected"] for cause in patterns["delay_type_breakdown"]
    ] == [None] * 5


def test_routes(ask):
    route = ask(documents.route_info, "aaa", "bbb")
    assert route["summary"] == {
        "total_flights": 7,
        "avg_delay": 7.5,
        "cancel_rate": 71.43,
    }
    assert [
        (carrier["carrier_code"], carrier["flights"]) for carrier in route["carriers"]
    ] == [("CC", 5), ("AA", 2)]
    assert ask(documents.route_info, "aaa", "jfk") == {
        "origin": "AAA",
        "destination": "JFK",
        "summary": {"total_flights": 0, "avg_delay": None, "cancel_rate": None},
        "carriers": [],
    }
    assert [route["dest_city"] for route in ask(documents.route_info, "bbb")] == [
        "AAA City"
    ]
    assert [route["origin"] for route in ask(documents.route_info, dest="aaa")] == [
        "AAA",
        "BBB",
    ]


def test_condition_filter_applies_only_to_condition_section(ask):
    rain_report = ask(documents.weather_effects, "RAIN", "aaa")
    snow_report = ask(documents.weather_effects, "snow")
    assert rain_report["by_condition"] == [
        {
            "conditions": "Light Rain",
            "total_flights": 6,
            "cancelled": 5,
            "cancel_pct": 83.3,
            "avg_delay": -5,
        }
    ]
    assert snow_report == {
        "by_condition": [],
        "by_temperature": [
            {
                "temp_range": "Cold (32-50F)",
                "total_flights": 6,
                "avg_delay": -5,
                "cancel_rate": 83.33,
            }
        ],
        "by_visibility": rain_report["by_visibility"],
        "by_wind": [],
    }


def test_null_visibility_is_treated_as_good(ask):
    assert [row["situation"] for row in ask(documents.weather_origin_vs_dest)] == [
        "Bad at ORIGIN only"
    ]


def test_cascade_events(ask):
    assert ask(documents.cascade_events) == [
        {
            "flight_date": "2025-01-06",
            "weather_cancellations": 5,
            "total_flights": 6,
            "avg_delay": -5,
        }
    ]
    event = ask(documents.cascade_events, "2025-01-06")
    assert [airport["airport_code"] for airport in event["airports"]] == ["AAA"]
    assert [(row["airport_code"], row["hour"]) for row in event["hourly_weather"]] == [
        ("AAA", "2025-01-06 09:00:00")
    ]
    no_event_report = ask(documents.cascade_events, "2024-01-09")
    assert no_event_report == {
        "flight_date": "2024-01-09",
        "airports": [],
        "hourly_weather": [],
    }


def test_airports(ask):
    profile = ask(documents.airport_info, "aaa")
    assert profile["stats"] == {
        "departures": 7,
        "arrivals": 1,
        "avg_dep_delay": 1,
        "avg_arr_delay": 30,
        "cancel_rate": 62.5,
    }
    assert profile["top_carriers"][0] == {
        "carrier_code": "CC",
        "carrier_name": "CC Air",
        "flights": 5,
    }
    assert set(ask(documents.airport_info, "jfk")["stats"].values()) == {None}
    assert [airport["flight_count"] for airport in ask(documents.airport_info)] == [
        7,
        1,
        0,
    ]
    assert [
        airport["airport_code"] for airport in ask(documents.airport_info, search="j_k")
    ] == ["JFK"]
    assert ask(documents.airport_info, search="\\") == []


def test_system_health(ask):
    assert ask(documents.system_health) == {
        "tables": {
            "flights": 8,
            "carriers": 2,
            "airports": 3,
            "date_dim": 2,
            "weather_observations": 2,
            "weather_hourly": 2,
        },
        "date_range": {"min_date": "2024-01-09", "max_date": "2025-01-06"},
    }


def test_flight_can_match_multiple_requests(spark, root):
    requests = {
        1: FlightFilter(carrier="aa", airport="aaa"),
        2: FlightFilter(carrier="", event_date=date(2024, 1, 9)),
    }
    extract_df = filter_flights(Warehouse.open(spark, root).read("flights"), requests)
    assert rows(extract_df, "request_id", "flight_id") == [
        (1, 0),
        (1, 1),
        (2, 1),
        (2, 2),
    ]
    assert filter_flights(Warehouse.open(spark, root).read("flights"), {}).isEmpty()


@pytest.mark.usefixtures("spark")
class TestCommandLine:
    def test_report_prints_json(self, root, capsys):
        assert (
            main(
                [
                    "report",
                    "carrier-details",
                    "--warehouse",
                    root,
                    "--carrier-code",
                    "aa",
                ]
            )
            == 0
        )
        assert (
            json.loads(capsys.readouterr().out)["carrier"]["carrier_name"] == "AA Air"
        )

    def test_staged_files_can_be_audited_before_loading(self, spark, tmp_path):
        write_landing_files(tmp_path / "landing", {"a.csv": "Origin,Remarks\nAAA,x\n"})
        common_args = ["--warehouse", str(tmp_path / "warehouse")]
        assert (
            main(["stage", "--landing", str(tmp_path / "landing"), *common_args]) == 0
        )
        assert (
            main(
                [
                    "query",
                    "pending_files",
                    "--output",
                    str(tmp_path / "out"),
                    *common_args,
                ]
            )
            == 0
        )
        assert rows(
            spark.read.parquet(str(tmp_path / "out")), "file_name", "row_count"
        ) == [("a.csv", 1)]

    def test_query_accepts_parameters_and_extract_accepts_filters(
        self, spark, root, tmp_path
    ):
        page_path = str(tmp_path / "page")
        extract_path = str(tmp_path / "extract")
        cursor_args = ["--set", "after=[30, 2]", "--set", "limit=1"]
        assert (
            main(
                [
                    "query",
                    "page_flights_by_cursor",
                    *cursor_args,
                    "--warehouse",
                    root,
                    "--output",
                    page_path,
                ]
            )
            == 0
        )
        filter_args = ["--origin", "aaa", "--date", "2024-01-09"]
        assert (
            main(
                [
                    "extract",
                    *filter_args,
                    "--warehouse",
                    root,
                    "--output",
                    extract_path,
                    "--format",
                    "json",
                ]
            )
            == 0
        )
        assert (
            rows(spark.read.parquet(page_path), "flight_id")
            == rows(spark.read.json(extract_path), "flight_id")
            == [(1,)]
        )

    def test_exit_code_distinguishes_failed_check_from_invalid_path(
        self, root, tmp_path
    ):
        assert main(["check", "--warehouse", root]) == 0
        assert main(["check", "--warehouse", str(tmp_path)]) == 1
        assert main(["check", "--warehouse", f"{root}/nowhere"]) == 2

    def test_list_prints_queries_with_descriptions(self, capsys):
        assert main(["list"]) == 0
        assert (
            "carrier_performance             All carriers compared"
            in capsys.readouterr().out
        )

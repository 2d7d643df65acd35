"""Small test cases with expected results computed by hand from each query's rules. All data is synthetic."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from skyledger.catalog import named_queries
from tests.support import DAY, WEATHER_CANCELLED, rows, write_export

NEW_YORK = {"airport_code": "AAA", "timezone": "America/New_York"}


@pytest.fixture
def ask(spark, tmp_path):
    def run_query(query_name: str, *columns: str, **tables: list[dict]) -> list[tuple]:
        write_export(tmp_path, tables)
        return rows(named_queries()[query_name](spark, str(tmp_path)), *columns)

    return run_query


def january(day: int, hour: int = 0, minute: int = 0) -> datetime:
    return datetime(2025, 1, day, hour, minute)


def reading(moment: datetime, **values) -> dict:
    return {"observation_time": moment, **values}


def test_outage_spans_midnight_but_not_days_without_data(ask):
    # Only January 6, 7 and 9 have observations.
    observations = [
        reading(ts)
        for ts in (january(6), january(6, 21, 59), january(7, 2), january(9, 1))
    ]
    assert ask(
        "station_outages",
        weather_observations=[
            *observations,
            reading(january(9, 23), airport_code="BBB"),
        ],
    ) == [
        ("AAA", january(6, 1), january(6, 21), 20),
        ("AAA", january(6, 22), january(7, 2), 4),
        ("AAA", january(7, 3), january(8), 21),
        ("AAA", january(9), january(9, 1), 1),
        ("AAA", january(9, 2), january(10), 22),
        ("BBB", january(6), january(8), 48),
        ("BBB", january(9), january(9, 23), 23),
    ]


def test_low_visibility_episode_spans_midnight_and_ends_at_null_visibility(ask):
    # The mean at 22:00 is 2.95, which rounds to 3.0 and does not count as low visibility.
    visibility = {
        january(6, 22): 2.9,
        january(6, 22, 30): 3.0,
        january(6, 23): 0.0,
        january(7): 2.9,
    }
    visibility |= {january(7, 1): None, january(7, 2): 1.0}
    flights = [
        {"scheduled_dep": "2259", "arr_delay": 99},
        {"scheduled_dep": "2400", "arr_delay": 10},
        {"scheduled_dep": "5", "flight_date": date(2025, 1, 7), "arr_delay": 15},
        {"scheduled_dep": "0059", "flight_date": date(2025, 1, 7), **WEATHER_CANCELLED},
    ]
    observations = [
        reading(ts, avg_visibility=miles) for ts, miles in visibility.items()
    ]
    assert ask(
        "low_visibility_episodes", flights=flights, weather_observations=observations
    ) == [
        ("AAA", january(6, 23), 2, 0.0, 3, 1, 12.5),
        ("AAA", january(7, 2), 1, 1.0, 0, 0, None),
    ]


def test_rolling_window_covers_seven_calendar_days(ask):
    outcomes = [
        (1, {"arr_delay": 30}),
        (1, {"arr_delay": 0}),
        (7, {"cancelled": True}),
        (8, {"arr_delay": -4}),
    ]
    flights = [
        {"flight_date": date(2025, 1, day), **outcome}
        for day, outcome in [*outcomes, (20, {"arr_delay": 1})]
    ]
    assert ask("carrier_rolling_performance", flights=flights) == [
        ("AA", date(2025, 1, 1), 2, 15.0, 2, 15.0, 0.0, 50.0),
        ("AA", date(2025, 1, 7), 1, None, 3, 15.0, 33.33, 33.3),
        ("AA", date(2025, 1, 8), 1, -4.0, 2, -4.0, 50.0, 50.0),
        ("AA", date(2025, 1, 20), 1, 1.0, 1, 1.0, 0.0, 0.0),
    ]


def test_local_hours_skip_dst_gap_and_merge_dst_overlap(ask):
    timestamps = [
        datetime(2024, *parts)
        for parts in ((3, 10, 6, 59), (3, 10, 7), (11, 3, 5), (11, 3, 6))
    ]
    observations = [
        reading(ts, avg_temperature=10 * index) for index, ts in enumerate(timestamps)
    ]
    observations += [reading(january(6, 3)), reading(january(6, 3), airport_code="BBB")]
    airports = [NEW_YORK, {"airport_code": "BBB", "timezone": "\\N"}]
    assert [
        row[:6]
        for row in ask(
            "weather_hourly_local_time",
            weather_observations=observations,
            airports=airports,
        )
    ] == [
        ("AAA", date(2024, 3, 10), 1, True, 1, 0.0),
        ("AAA", date(2024, 3, 10), 3, True, 1, 10.0),
        ("AAA", date(2024, 11, 3), 1, True, 2, 25.0),
        ("AAA", date(2025, 1, 5), 22, True, 1, None),
        ("BBB", DAY, 3, False, 1, None),
    ]


def test_departures_during_dst_transition_use_earlier_offset(ask):
    departures = [
        (date(2024, 3, 10), "0230"),
        (date(2024, 11, 3), "130.0"),
        (DAY, "2400"),
        (DAY, "0960"),
        (DAY, "0900"),
    ]
    timestamps = [
        datetime(2024, 3, 10, 6),
        datetime(2024, 11, 3, 3, 59),
        january(7, 4),
        january(7, 5),
        january(6, 14, 1),
    ]
    assert ask(
        "weather_at_departure",
        *("flight_id", "departure_utc", "observation_time"),
        flights=[
            {"flight_date": day, "scheduled_dep": dep_time}
            for day, dep_time in departures
        ],
        weather_observations=list(map(reading, timestamps)),
        airports=[NEW_YORK],
    ) == [
        (0, datetime(2024, 3, 10, 7, 30), datetime(2024, 3, 10, 6)),
        (1, datetime(2024, 11, 3, 5, 30), None),
        (2, january(7, 5), january(7, 5)),
        (3, None, None),
        (4, january(6, 14), None),
    ]


def make_flight_leg(dep_time: str, route: str, **values) -> dict:
    origin, dest = route.split()
    return {
        "tail_number": "N1",
        "scheduled_dep": dep_time,
        "origin_airport": origin,
        "dest_airport": dest,
        **values,
    }


def test_turnarounds_skip_cancelled_legs_and_round_half_away_from_zero(ask):
    flights = [
        make_flight_leg("905.0", "AAA BBB", arr_delay=0.1),
        make_flight_leg("1000", "BBB ZZZ", cancelled=True),
        make_flight_leg("1100", "BBB CCC", dep_delay=0.35, arr_delay=15),
        make_flight_leg(
            "1300",
            "CCC DDD",
            dep_delay=14,
            arr_delay=50,
            diverted=True,
            carrier_code="BB",
        ),
        make_flight_leg("1500", "DDD AAA", dep_delay=60, arr_delay=60),
        make_flight_leg("1700", "EEE AAA", dep_delay=60),
    ]
    assert ask("aircraft_turnarounds", flights=flights) == [
        ("BBB", "AA", 1, 0, 0, 0.3),
        ("CCC", "BB", 1, 1, 1, -1.0),
    ]


def test_late_aircraft_chain_ends_at_on_time_arrival(ask):
    flights = [
        make_flight_leg("0600", "AAA BBB", arr_delay=40, weather_delay=40),
        make_flight_leg("0800", "BBB CCC", arr_delay=30, late_aircraft_delay=30),
        make_flight_leg("1000", "CCC DDD", arr_delay=0, late_aircraft_delay=5),
        make_flight_leg("1200", "DDD EEE", arr_delay=20, late_aircraft_delay=20),
        make_flight_leg("1400", "EEE AAA", arr_delay=25, late_aircraft_delay=15),
        make_flight_leg(
            "0600", "AAA BBB", late_aircraft_delay=9, flight_date=date(2025, 1, 7)
        ),
    ]
    assert ask("late_aircraft_chains", flights=flights) == [
        (1, 0, "AAA", 1, 30, True),
        (2, 0, "AAA", 2, 5, True),
        (4, 3, "DDD", 1, 15, False),
    ]


def test_feed_column_profile_statistics(ask):
    raw_values = [
        None,
        "",
        "NA",
        " NA",
        "na",
        "12",
        "12",
        "\N{NO-BREAK SPACE}-1.5e1",
        "inf",
        "1,204",
    ]
    profile = {
        row[1]: row[2:]
        for row in ask(
            "feed_column_profile",
            flight_feed=[{"arrdelay": value} for value in raw_values],
        )
    }
    assert len(profile) == 34
    assert profile["arrdelay"] == (10, 3, 6, 2, 7, 3, -15, 12)
    assert profile["remarks"] == (10, 10, 0, 0, None, 0, None, None)


def test_weather_load_assigns_one_outcome_per_row_and_deduplicates_station_aliases(ask):
    # The built-in station mapping has two station IDs for ATL and also includes DEN.
    feed = [
        ("KATL", "2025-01-06 09:00"),
        ("ATL", "2025-01-06 09:00"),
        ("KATL", "2025-01-06 09:00"),
        ("KATL", "2025-01-06 10:00"),
        ("KATL", "2025-01-07 09:00"),
        ("KATL", "2025-01-06 9:00"),
        ("KDEN", None),
        ("katl", "2025-01-06 09:00"),
    ]
    assert ask(
        "weather_load_accounting",
        weather_feed=[
            {"station": station, "valid": valid_time} for station, valid_time in feed
        ],
        weather_observations=[reading(january(6, 10), airport_code="ATL")],
        airports=[{"airport_code": "ATL"}],
        flights=[{}],
    ) == [
        ("ATL", "repeated", 1),
        *(
            ("KATL", outcome, 1)
            for outcome in (
                "already_stored",
                "bad_time",
                "loaded",
                "no_flight_date",
                "repeated",
            )
        ),
        ("KDEN", "unknown_airport", 1),
        ("katl", "unmapped_station", 1),
    ]


def test_consistency_rules_at_boundary_values(ask):
    flights = [
        {
            "dep_delay": 15,
            "dep_delay_minutes": 15,
            "arr_delay": -3,
            "arr_delay_minutes": -3,
        },
        {
            "dep_delay": -2,
            "dep_delay_minutes": 2,
            "arr_delay": 14,
            "arr_delay_15": True,
            "nas_delay": 14.5,
        },
        {
            "arr_delay": 20,
            "arr_delay_15": True,
            "nas_delay": 10,
            "carrier_delay": 9,
            "cancellation_code": "",
        },
        {"cancelled": True, "cancellation_code": "b"},
        {"cancellation_code": "A"},
        {"diverted": True, "dep_delay_15": True},
    ]
    assert ask(
        "flight_consistency_audit", "flight_id", "rule_name", flights=flights
    ) == [
        *((0, "arr_floor"), (0, "dep_flag"), (1, "arr_flag"), (1, "dep_floor")),
        *(
            (2, "cause_sum"),
            (3, "cancel_code"),
            (4, "cancel_code"),
            (4, "missing_arrival"),
        ),
    ]


def test_key_conflicts_report_legs_sharing_a_partial_key(ask):
    same_number_legs = [
        {"flight_number": 7, "scheduled_dep": dep_time}
        for dep_time in ("905.0", "0905", "1800", None)
    ]
    flights = [{"flight_number": 8}, *same_number_legs, {}, {"dest_airport": "CCC"}]
    assert ask("flight_key_conflicts", flights=flights) == [
        (1, DAY, "AA", 7, "AAA", 4, 2, 1, 3),
        (5, DAY, "AA", None, "AAA", 2, 1, 2, 0),
    ]


def test_load_runs_are_reconciled_with_rejected_records(ask):
    runs = [
        {"rows_processed": 9, "rows_loaded": 5, "rows_rejected": 3},
        {"file_name": "b.csv", "status": "running"},
    ]
    rejects = [{"row_num": 1}, {"row_num": 1}, {}, {}, {"file_name": "c.csv"}]
    assert ask("ledger_reconciliation", load_runs=runs, rejected_records=rejects) == [
        ("flights", "a.csv", "completed", 3, 4, 3, True, False),
        ("flights", "b.csv", "running", None, 0, 0, None, None),
        ("flights", "c.csv", None, None, 1, 1, None, None),
    ]


def test_reasons_are_counted_once_per_rejected_row(ask):
    rejects = [
        {
            "row_num": 1,
            "rejection_reason": "Bad: x: y; Bad: x: y; ; Odd",
            "rejected_at": january(2),
        },
        {"row_num": 1, "rejection_reason": "A retry: z", "rejected_at": january(1)},
        {
            "file_name": "b.csv",
            "rejection_reason": "Bad: x: y",
            "rejected_at": january(3),
        },
        {"file_name": "b.csv", "rejection_reason": "Bad: x: y"},
    ]
    assert ask("reject_reason_summary", rejected_records=rejects) == [
        ("Bad", "x: y", 3, 2, january(2), january(3)),
        ("Odd", "", 1, 1, january(2), january(2)),
    ]


def test_recoverable_rejects_are_identified_from_updated_airport_feed(ask):
    reasons = [
        (1, "Unknown origin airport: NEW; Unknown dest airport: AAA"),
        (1, "Unknown carrier: ZZ"),
        (2, "Unknown dest airport: NEW; Unknown carrier: ZZ"),
        (None, "Unknown dest airport: new"),
        (None, "Unknown dest airport: LONG"),
    ]
    assert ask(
        "recoverable_rejects",
        rejected_records=[
            {"row_num": row_num, "rejection_reason": reason}
            for row_num, reason in reasons
        ],
        airport_feed=[
            {"line": '1,"New, Field","Town","Land","NEW"'},
            {"line": "2,Long,Town,Land,LONG"},
        ],
        airports=[NEW_YORK],
    ) == [("a.csv", 4, 1, 1, 2)]


def test_connection_window_boundaries_across_midnight_and_time_zones(ask):
    # The inbound flight leaves Chicago at 21:00, is due in New York at 23:00 local time and arrives 10 minutes late.
    def make_outbound_leg(
        dep_time: str, day: int = 7, route: str = "AAA CCC", **values
    ) -> dict:
        return make_flight_leg(
            dep_time,
            route,
            flight_date=date(2025, 1, day),
            **{"dep_delay": 0, **values},
        )

    flights = [
        make_flight_leg("2100", "BBB AAA", scheduled_elapsed=60, arr_delay=10),
        *(
            make_outbound_leg("2329", 6),
            make_outbound_leg("0201"),
            make_outbound_leg("0100", route="AAA BBB"),
            make_outbound_leg("0100", carrier_code="BB"),
        ),
        make_outbound_leg("0100", cancelled=True),
        make_outbound_leg("0100", dep_delay=None),
        *(make_outbound_leg("2330", 6), make_outbound_leg("2339", 6)),
        *(
            make_outbound_leg("2330", 6, dep_delay=10),
            make_outbound_leg("2400", 6),
            make_outbound_leg("0200"),
            make_outbound_leg("0100", diverted=True),
        ),
    ]
    airports = [NEW_YORK, {"airport_code": "BBB", "timezone": "America/Chicago"}]
    assert ask("connection_reliability", flights=flights, airports=airports) == [
        ("AAA", "AA", 8, 1, 1, 2, 4, 50.0)
    ]


def test_weather_falls_back_to_nearest_airport_reporting_in_same_hour(ask):
    # One degree of longitude is 69.098 miles at the equator. BBB and CCC are co-located across the date line.
    longitudes = {
        "AAA": 179.5,
        "BBB": -179.5,
        "CCC": -179.5,
        "DDD": 179.0,
        "FAR": 178.0,
        "BAD": 180.1,
    }
    hours = {
        "AAA": [8],
        "BBB": [9, 10],
        "CCC": [10],
        "DDD": [8, 9],
        "FAR": [11],
        "BAD": [11],
    }
    assert ask(
        "borrow_nearby_weather",
        *("flight_id", "weather_airport", "distance_miles", "temperature"),
        airports=[
            {"airport_code": code, "latitude": 0, "longitude": lon}
            for code, lon in longitudes.items()
        ],
        weather_observations=[
            reading(january(6, hour), airport_code=code, avg_temperature=hour)
            for code in hours
            for hour in hours[code]
        ],
        flights=[
            *(
                {"scheduled_dep": dep_time}
                for dep_time in ("0800", "0900", "1000", "1100", None)
            ),
            *(
                {"scheduled_dep": dep_time, "origin_airport": "BAD"}
                for dep_time in ("1000", "1100")
            ),
        ],
    ) == [
        (0, "AAA", 0, 8),
        (1, "DDD", pytest.approx(34.549, abs=1e-3), 9),
        (2, "BBB", pytest.approx(69.098, abs=1e-3), 10),
        *((flight_id, None, None, None) for flight_id in (3, 4, 5)),
        (6, "BAD", 0, 11),
    ]

"""A small adversarial warehouse dataset full of edge cases. All data, including corrupted text, is synthetic.

Columns have low cardinality to force key collisions, rank ties and means that land exactly on rounding midpoints.
"""

from __future__ import annotations

import random
from datetime import date, datetime, time, timedelta

from skyledger.schemas import DELAY_CAUSES, FLIGHT_FIELDS, WEATHER_FIELDS

NBSP = "\N{NO-BREAK SPACE}"

# Consecutive days, a leap day, both US daylight saving transitions, and a year boundary.
DATES = [
    *(date(2024, 1, day) for day in (15, 16, 17)),
    date(2024, 2, 29),
    date(2024, 3, 10),
    date(2024, 11, 3),
    date(2024, 12, 31),
    date(2025, 1, 1),
]
ZONES = {
    "ZQH": "America/New_York",
    "XKV": "America/Chicago",
    "KÖR": "Asia/Kolkata",
    "1 2": "\\N",
    "zqh": None,
    "FAR": "+05:00",
    "IDL": "Europe/Oslo",
}
AIRPORTS = [*["ZQH"] * 4, "XKV", "XKV", "KÖR", "1 2", "zqh", "FAR", "UNK", "", "Z:Q,H2"]
CARRIERS = ["Q0", "Q0", "Q1", "q0", "ZZ", ""]
CLOCKS = [
    None,
    "",
    "0905",
    "905",
    "905.0",
    f" 905{NBSP}",
    "9.05e2",
    "0130",
    "0230",
    "0975",
    "2359",
    "2375",
    "2400",
]
CLOCKS += ["2401", "-0.5", "-5", "0905h", "10000", "0000"]
DELAYS = [
    None,
    -151.0,
    -150.0,
    -3.0,
    -0.0,
    0.1,
    0.25,
    14.0,
    15.0,
    120.0,
    5000.0,
    5001.0,
]
NUMBERS = [
    None,
    "",
    " ",
    "NA",
    "NaN",
    "0",
    "1",
    "1.00",
    "-1",
    "0.5",
    "+4",
    ".5",
    "7.",
    "1.2e1",
    f"\t3{NBSP}",
    "-151",
]
NUMBERS += [
    "1500",
    "2500",
    "5001",
    "99999999999",
    "1e999",
    "inf",
    "1d",
    "0x1p3",
    "1,204",
    "true",
    "M",
    "T",
    "٣",
]
TEXTS = [
    None,
    "",
    " ",
    "NULL",
    " NA",
    "B",
    "b",
    ' "Two", words ',
    "back\\slash\\",
    "#1",
    "Ærø 🛫",
    "\N{EM SPACE}x",
]
FILES = [
    *(
        "a.csv",
        "b+c 100%[1].csv",
        "done.csv",
        "failed.csv",
        "unlisted.csv",
        "UP.CSV",
        "AirPorts.csv",
    ),
    *("_late.csv", ".x.csv", "ontime_2025-02-01T10:00.csv", "%5Flate.csv"),
]
AIRPORT_LINES = [
    '1,"New ""North"", Side",\\N,"Land","NEW","KNEW",90,-180.5,12.9,-5,"A",\\N,"field","list",surplus',
    '2,"Second","Town","Land","NEW",,1,2,3',
    "",
    "   ",
    '3,"","NA",,"ZQH","KZQH",abc, 7 ,1e10,5.5',
    '4.7,"Padded","Town","Land"," AB",,91,N/A',
    '5,"Long code","Town","Land","ABCD"',
    '#6,"No code","Town","Land",\\N',
    "7,Short",
]


def generate_adversarial_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every exported table, keyed by table name."""
    rng = random.Random(seed)

    def generate_rows(count: int, **choices: list) -> list[dict]:
        return [
            {name: rng.choice(options) for name, options in choices.items()}
            for _ in range(count)
        ]

    def number_and_shuffle(records: list[dict], sequence_col: str) -> list[dict]:
        """Assign non-consecutive sequence numbers to the records, then shuffle them."""
        return rng.sample(
            [record | {sequence_col: 2 * i} for i, record in enumerate(records)],
            len(records),
        )

    flags = [False, False, False, True]
    times_of_day = [
        time(hour, minute)
        for hour in (0, 1, 2, 5, 6, 7, 9, 14, 23)
        for minute in (0, 5, 53)
    ]
    timestamps = [
        datetime.combine(day, time_of_day)
        for day in DATES
        for time_of_day in times_of_day
    ]
    raw_timestamps = [
        None,
        "",
        "M",
        "2025-02-30 10:53",
        "2024-01-16 24:00",
        "2024-01-16 9:53",
        " 2024-01-16 09:53",
    ]
    raw_timestamps += [f"{ts:%Y-%m-%d %H:%M}" for ts in timestamps[::7]]
    raw_timestamps += [
        "2025-01-31 23:59",
        "2025-02-01 00:00",
        "2025-02-01 00:30",
        "2025-04-30 23:59",
        "2025-05-01 00:00",
    ]

    flights = generate_rows(
        1500,
        flight_date=DATES,
        carrier_code=CARRIERS,
        tail_number=[None, "", "N1", "n1", "N2"],
        flight_number=[None, 1, 12],
        origin_airport=AIRPORTS,
        dest_airport=AIRPORTS,
        scheduled_dep=CLOCKS,
        actual_arr=CLOCKS,
        scheduled_elapsed=[None, -20.0, 0.0, 25.0, 60.5, 235.0, 1e300],
        cancellation_code=[None, "", "A", "b", "C", "D", *["B"] * 8],
        **dict.fromkeys(
            ["dep_delay", "arr_delay", "dep_delay_minutes", "arr_delay_minutes"], DELAYS
        ),
        **dict.fromkeys(DELAY_CAUSES.values(), [None, -1.0, 0.0, 0.5, 7.0, 15.0]),
        **dict.fromkeys(
            ["dep_delay_15", "arr_delay_15", "cancelled", "diverted"], flags
        ),
    )
    airport_codes = [*AIRPORTS, *["ZQH", "XKV"] * 6, None, f" ZQH{NBSP}", "N/A", "NEW"]
    raw_flights = generate_rows(
        900,
        **dict.fromkeys(FLIGHT_FIELDS, NUMBERS)
        | dict.fromkeys(
            [
                "tail_number",
                "origincityname",
                "deststate",
                "cancellationcode",
                "remarks",
            ],
            TEXTS,
        )
        | dict.fromkeys(["crsdeptime", "arrtime"], [*CLOCKS, *["0905"] * 8])
        | dict.fromkeys(["origin", "dest"], airport_codes)
        | {
            "file_name": FILES,
            "flightdate": [None, "2025-02-30", "2025-2-1", "4/7/2025", " 2025-02-01\t"]
            + ["2024-01-16", "2025-02-01"] * 6,
            "reporting_airline": [
                None,
                " ",
                "NA",
                " Q0",
                "N7",
                "N8",
                *CARRIERS,
                *["Q0"] * 8,
            ],
            "flight_number_reporting_airline": [
                None,
                "1",
                "1.9",
                "12",
                "1.2e1",
                "0",
                "50A",
                "99999999999",
            ],
        },
    )
    readings = generate_rows(
        700,
        airport_code=AIRPORTS[:-1],
        observation_time=[
            *timestamps,
            *(ts + timedelta(seconds=30) for ts in timestamps[::5]),
        ],
        avg_temperature=[None, -61.0, -0.05, 0.0, 31.9, 32.0, 49.95, 70.0, 85.0, 131.0],
        max_temperature=[None, 136.0],
        avg_wind_speed=[None, 0.0, 4.9, 5.0, 25.0, 35.0, 201.0],
        avg_visibility=[None, 0.0, 0.25, 2.9, 3.0, 10.0, -1.0],
        precipitation=[None, None, 0.0, 0.0, 0.01, 0.1, 0.11, -0.01],
        snow_depth=[None, 0.0, 2.0],
    )
    stations = ["KZQH", "KXKV", "KNEW", "kzqh", " KZQH"]
    raw_readings = generate_rows(
        600,
        **dict.fromkeys(WEATHER_FIELDS, NUMBERS)
        | {"station": stations, "valid": raw_timestamps},
    )
    reasons = [
        "Unknown origin airport: NEW",
        "Unknown dest airport: ZQH",
        "Unknown dest airport: NEW ",
    ]
    reasons += [
        "Unknown date: a: b",
        "",
        "no separator",
        "Unknown carrier: ",
        "Unknown carrier: NEW",
    ]
    reversed_header = [name.upper() for name in reversed([*FLIGHT_FIELDS, "remarks"])]
    headers = [list(FLIGHT_FIELDS), reversed_header, ["Origin", "Dest"]]
    completed = {"completed_at": datetime(2025, 1, 2)}

    return {
        "flights": flights,
        "flight_feed": number_and_shuffle(raw_flights, "row_num"),
        "landed_files": [
            {
                "file_name": name,
                "landed_at": datetime(2025, 5, 1),
                "header_names": headers[i % 3],
            }
            for i, name in enumerate([*FILES[:4], *FILES[5:], "no rows.csv"])
        ]
        + [{"file_name": "headerless.csv", "landed_at": datetime(2025, 5, 2)}],
        "weather_observations": readings,
        "weather_feed": number_and_shuffle(raw_readings, "reading_num"),
        "airports": [
            {"airport_code": code, "airport_name": name, "city": city, "timezone": zone}
            for (code, zone), name, city in zip(
                ZONES.items(),
                [
                    "Marsh Field",
                    "Åström",
                    "Silvervale",
                    "Mar\nfield",
                    "k_r",
                    "Strom",
                    "Idle",
                ],
                ["Vale", None, "", "Kar", None, "Far", "Idle"],
                strict=True,
            )
        ],
        "airport_feed": number_and_shuffle(
            [{"line": line} for line in AIRPORT_LINES], "line_num"
        ),
        "carriers": [
            {"carrier_code": code, "carrier_name": f"Air {code}"}
            for code in ("Q0", "Q1", "q0", "Q9")
        ],
        "carrier_names": [
            {"carrier_code": code, "carrier_name": "Renamed"} for code in ("Q0", "N7")
        ],
        "station_map": [
            {"airport_code": code, "station_id": f"K{code}"}
            for code in ("ZQH", "XKV", "NEW", "IDL")
        ],
        "load_runs": [
            {
                "file_name": "done.csv",
                "rows_processed": 9,
                "rows_loaded": 0,
                "rows_rejected": 9,
                **completed,
            },
            {
                "file_name": "also.csv",
                "rows_processed": 9,
                "rows_loaded": 8,
                "rows_rejected": 0,
                **completed,
            },
            {"file_name": "failed.csv", "status": "failed", "error_message": "lost"},
            {
                "file_name": "a.csv",
                "source": "weather",
                "completed_at": datetime(2025, 3, 1),
            },
        ],
        "rejected_records": generate_rows(
            150,
            source=["flights", "flights", "weather"],
            file_name=FILES[:4],
            row_num=[None, *range(12)],
            rejection_reason=[
                *reasons,
                *(
                    f"{first}; {second}"
                    for first in reasons[:5]
                    for second in reasons[:5]
                ),
            ],
            rejected_at=[None, datetime(2025, 1, 1), datetime(2025, 1, 2)],
        ),
    }

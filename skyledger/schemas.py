"""Schemas and keys for the raw feeds and warehouse tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()


def struct(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def string_struct(*names: str) -> StructType:
    """Build a schema with a string field for each name."""
    return struct(**dict.fromkeys(names, STRING))


# Maps each flight column to its data type and its lowercased source header in the on-time performance files.
FLIGHT_COLUMNS: dict[str, tuple[DataType, str]] = {
    "flight_date": (DATE, "flightdate"),
    "carrier_code": (STRING, "reporting_airline"),
    "tail_number": (STRING, "tail_number"),
    "flight_number": (INT, "flight_number_reporting_airline"),
    "origin_airport": (STRING, "origin"),
    "origin_city": (STRING, "origincityname"),
    "origin_state": (STRING, "originstate"),
    "dest_airport": (STRING, "dest"),
    "dest_city": (STRING, "destcityname"),
    "dest_state": (STRING, "deststate"),
    "scheduled_dep": (STRING, "crsdeptime"),
    "actual_dep": (STRING, "deptime"),
    "dep_delay": (DOUBLE, "depdelay"),
    "dep_delay_minutes": (DOUBLE, "depdelayminutes"),
    "dep_delay_15": (BOOLEAN, "depdel15"),
    "scheduled_arr": (STRING, "crsarrtime"),
    "actual_arr": (STRING, "arrtime"),
    "arr_delay": (DOUBLE, "arrdelay"),
    "arr_delay_minutes": (DOUBLE, "arrdelayminutes"),
    "arr_delay_15": (BOOLEAN, "arrdel15"),
    "cancelled": (BOOLEAN, "cancelled"),
    "cancellation_code": (STRING, "cancellationcode"),
    "diverted": (BOOLEAN, "diverted"),
    "distance": (DOUBLE, "distance"),
    "air_time": (DOUBLE, "airtime"),
    "scheduled_elapsed": (DOUBLE, "crselapsedtime"),
    "actual_elapsed": (DOUBLE, "actualelapsedtime"),
    "carrier_delay": (DOUBLE, "carrierdelay"),
    "weather_delay": (DOUBLE, "weatherdelay"),
    "nas_delay": (DOUBLE, "nasdelay"),
    "security_delay": (DOUBLE, "securitydelay"),
    "late_aircraft_delay": (DOUBLE, "lateaircraftdelay"),
}
CLOCK_COLUMNS = ("scheduled_dep", "actual_dep", "scheduled_arr", "actual_arr")

# Maps each reported cause of arrival delay to the column holding that delay in minutes.
DELAY_CAUSES = {
    "Carrier": "carrier_delay",
    "Weather": "weather_delay",
    "NAS": "nas_delay",
    "Security": "security_delay",
    "Late Aircraft": "late_aircraft_delay",
}

# The scheduled time is part of the key because the same flight number can depart from an airport twice a day.
FLIGHT_KEY = [
    "flight_date",
    "carrier_code",
    "flight_number",
    "origin_airport",
    "scheduled_dep",
]
READING_KEY = ["airport_code", "observation_time"]
HOUR_KEY = ["airport_code", "observation_date", "hour"]
RUN_KEY = ["file_name", "source"]
REJECT_KEY = ["source", "file_name", "row_num"]
# Columns that trace a stored row back to its source.
LINEAGE = ["source_file", "source_row"]

# Fields of the three raw feeds. Only the airport list is mapped by column position.
FLIGHT_FIELDS = (
    *(field for _, field in FLIGHT_COLUMNS.values()),
    "dot_id_reporting_airline",
)
WEATHER_FIELDS = ("station", "valid", "tmpf", "dwpf", "relh", "sknt", "vsby", "p01i")
AIRPORT_LIST = struct(
    id=INT,
    airport_name=STRING,
    city=STRING,
    country=STRING,
    airport_code=STRING,
    icao=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
    altitude=INT,
    tz_offset=DOUBLE,
    dst=STRING,
    timezone=STRING,
    type=STRING,
    source=STRING,
)

LANDED_FILES = struct(
    file_name=STRING, landed_at=TIMESTAMP, header_names=ArrayType(STRING)
)
AIRPORT_FEED = struct(line_num=BIGINT, line=STRING)
FLIGHT_FEED = struct(
    file_name=STRING,
    row_num=BIGINT,
    **dict.fromkeys(FLIGHT_FIELDS, STRING),
    remarks=STRING,
)
WEATHER_FEED = struct(reading_num=BIGINT, **dict.fromkeys(WEATHER_FIELDS, STRING))

CARRIER_NAMES = struct(carrier_code=STRING, carrier_name=STRING)
STATION_MAP = struct(airport_code=STRING, station_id=STRING)

CARRIERS = struct(
    carrier_code=STRING, carrier_name=STRING, dot_id=BIGINT, created_at=TIMESTAMP
)
AIRPORTS = struct(
    airport_code=STRING,
    airport_name=STRING,
    city=STRING,
    state=STRING,
    country=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
    altitude=INT,
    timezone=STRING,
    created_at=TIMESTAMP,
)
DATE_DIM = struct(
    date_id=DATE,
    year=INT,
    quarter=INT,
    month=INT,
    day_of_month=INT,
    day_of_week=INT,
    day_name=STRING,
    month_name=STRING,
    is_weekend=BOOLEAN,
    season=STRING,
)

FLIGHTS = struct(
    flight_id=BIGINT,
    source_file=STRING,
    source_row=BIGINT,
    **{column: data_type for column, (data_type, _) in FLIGHT_COLUMNS.items()},
    dep_hour=INT,
)
WEATHER_OBSERVATIONS = struct(
    observation_id=BIGINT,
    airport_code=STRING,
    observation_date=DATE,
    observation_time=TIMESTAMP,
    avg_temperature=DOUBLE,
    max_temperature=DOUBLE,
    min_temperature=DOUBLE,
    avg_wind_speed=DOUBLE,
    max_wind_speed=DOUBLE,
    avg_visibility=DOUBLE,
    precipitation=DOUBLE,
    snow_depth=DOUBLE,
    conditions=STRING,
    source_file=STRING,
    source_row=BIGINT,
)
WEATHER_HOURLY = struct(
    airport_code=STRING,
    observation_date=DATE,
    hour=INT,
    observation_hour=TIMESTAMP,
    readings=BIGINT,
    temperature=DOUBLE,
    wind_speed=DOUBLE,
    visibility=DOUBLE,
    precipitation=DOUBLE,
    conditions=STRING,
)

LOAD_RUNS = struct(
    run_id=BIGINT,
    file_name=STRING,
    source=STRING,
    rows_processed=BIGINT,
    rows_loaded=BIGINT,
    rows_rejected=BIGINT,
    status=STRING,
    started_at=TIMESTAMP,
    completed_at=TIMESTAMP,
    error_message=STRING,
)
REJECTED_RECORDS = struct(
    reject_id=BIGINT,
    source=STRING,
    file_name=STRING,
    row_num=BIGINT,
    raw_data=STRING,
    rejection_reason=STRING,
    rejected_at=TIMESTAMP,
)

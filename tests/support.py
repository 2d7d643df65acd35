"""Helpers for building small test tables and comparing query results with their SQL specifications."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from skyledger.sources.tables import Table
from skyledger.sources.warehouse import TABLES
from skyledger.specs import load_specification

DAY = date(2025, 1, 6)

# Default column values for each table. All codes and values in the tests are synthetic.
_DEFAULTS = {
    "flights": {
        "flight_date": DAY,
        "carrier_code": "AA",
        "origin_airport": "AAA",
        "dest_airport": "BBB",
        "scheduled_dep": "0900",
        "dep_delay_15": False,
        "arr_delay_15": False,
        "cancelled": False,
        "diverted": False,
    },
    "flight_feed": {
        "file_name": "a.csv",
        "flightdate": "2025-01-06",
        "reporting_airline": "AA",
        "flight_number_reporting_airline": "1",
        "origin": "AAA",
        "dest": "BBB",
        "crsdeptime": "0900",
        "cancelled": "0",
        "diverted": "0",
    },
    "weather_observations": {
        "airport_code": "AAA",
        "observation_time": datetime(2025, 1, 6, 9, 0),
    },
    "weather_feed": {"station": "KAAA", "valid": "2025-01-06 09:00"},
    "airports": {"airport_name": "Field"},
    "carriers": {"carrier_name": "Air"},
    "load_runs": {
        "file_name": "a.csv",
        "source": "flights",
        "status": "completed",
        "started_at": datetime(2025, 1, 1),
    },
    "rejected_records": {
        "source": "flights",
        "file_name": "a.csv",
        "rejection_reason": "Unknown carrier: ZZ",
    },
}
_ID_COLUMNS = {
    "flight_feed": "row_num",
    "weather_feed": "reading_num",
    "airport_feed": "line_num",
}
_NOT_EXPORTED = ("source_file", "source_row", "dep_hour", "conditions")

WEATHER_CANCELLED = {"cancelled": True, "cancellation_code": "B"}


def arrow_table(name: str, rows) -> pa.Table:
    """Build a warehouse table in Arrow from dicts that override the default row. IDs start at 0."""
    id_column = TABLES[name].serial or _ID_COLUMNS.get(name)
    records = [
        {id_column: index, **_DEFAULTS.get(name, {}), **row}
        for index, row in enumerate(rows)
    ]
    if name == "weather_observations":
        records = [
            {"observation_date": record["observation_time"].date(), **record}
            for record in records
        ]
    return pa.Table.from_pylist(records, to_arrow_schema(TABLES[name].schema))


def write_export(export_dir: Path, tables: dict[str, list[dict]]) -> None:
    """Write tables as an external Parquet export, omitting columns that only this library's loaders store."""
    for name, records in tables.items():
        table = arrow_table(name, records)
        export_columns = [
            column for column in table.column_names if column not in _NOT_EXPORTED
        ]
        pq.write_table(table.select(export_columns), export_dir / f"{name}.parquet")


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the selected columns as sorted tuples, nulls first."""
    records = [tuple(row) for row in df.select(*columns or "*").collect()]
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def values(df: DataFrame, column: str) -> list:
    return [value for (value,) in rows(df, column)]


def executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def connect(export_dir: Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each warehouse table in the export directory."""
    connection = duckdb.connect()
    for name in TABLES:
        if (path := export_dir / f"{name}.parquet").exists():
            connection.read_parquet(str(path)).create_view(name)
    return connection


def assert_meets_specification(
    result_df: DataFrame, sql_file: Path, export_dir: Path
) -> None:
    """Assert that the result matches the SQL specification's columns and rows, ignoring row order."""
    with connect(export_dir) as connection:
        relation = connection.sql(load_specification(sql_file))
        assert result_df.columns == relation.columns
        expected = Counter(map(_normalize_row, relation.fetchall()))
    actual = Counter(map(_normalize_row, result_df.collect()))
    unexpected = actual - expected
    missing = expected - actual
    assert not unexpected and not missing, (
        f"{unexpected.total()} unexpected rows such as {list(unexpected)[:2]}, "
        f"{missing.total()} missing rows such as {list(missing)[:2]}"
    )


def _normalize_row(row) -> tuple:
    return tuple(
        float(f"{value:.14g}") if isinstance(value, float) else value for value in row
    )


@contextmanager
def settings(spark, changes: dict[str, str]) -> Iterator[None]:
    """Override Spark session settings and restore them on exit."""
    original_conf = {name: spark.conf.get(name) for name in changes}
    try:
        for name, value in changes.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def write_landing_files(landing_dir: Path, files: dict[str, str]) -> None:
    """Write text files, keyed by their path relative to the landing directory."""
    for name, text in files.items():
        (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / name).write_bytes(text.encode())


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at_write(table_name: str) -> Iterator[None]:
    """Raise SimulatedCrash on any write to the named table within the context."""
    original_write = Table._write

    def failing_write(self, *args):
        if self.spec.name == table_name:
            raise SimulatedCrash(table_name)
        return original_write(self, *args)

    with mock.patch.object(Table, "_write", failing_write):
        yield

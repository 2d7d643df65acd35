"""The warehouse: a folder that holds the star schema, its audit tables and the raw feeds."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from skyledger import schemas
from skyledger.functions.clocks import clock_hour
from skyledger.functions.weather import classify_reading_conditions
from skyledger.sources import files
from skyledger.sources.scratch import new_folder
from skyledger.sources.tables import Table, TableSpec


@cache
def _departure_hour() -> dict[str, Column]:
    return {"dep_hour": clock_hour(col("scheduled_dep"))}


@cache
def _conditions() -> dict[str, Column]:
    return {"conditions": classify_reading_conditions()}


_SPECS = (
    TableSpec("airports", schemas.AIRPORTS),
    TableSpec("carriers", schemas.CARRIERS),
    TableSpec("date_dim", schemas.DATE_DIM),
    TableSpec(
        "flights",
        schemas.FLIGHTS,
        "flight_date",
        serial="flight_id",
        backfill=_departure_hour,
    ),
    TableSpec(
        "weather_observations",
        schemas.WEATHER_OBSERVATIONS,
        "observation_date",
        serial="observation_id",
        backfill=_conditions,
    ),
    TableSpec("weather_hourly", schemas.WEATHER_HOURLY, "observation_date"),
    TableSpec("load_runs", schemas.LOAD_RUNS, serial="run_id"),
    TableSpec("rejected_records", schemas.REJECTED_RECORDS, serial="reject_id"),
    TableSpec("carrier_names", schemas.CARRIER_NAMES),
    TableSpec("station_map", schemas.STATION_MAP),
    TableSpec("landed_files", schemas.LANDED_FILES),
    TableSpec("airport_feed", schemas.AIRPORT_FEED),
    TableSpec("flight_feed", schemas.FLIGHT_FEED),
    TableSpec("weather_feed", schemas.WEATHER_FEED),
)
TABLES = {spec.name: spec for spec in _SPECS}


class Warehouse:
    """Provides access to the tables under ``root``. With a ``sandbox``, writes go there and ``root`` is read-only."""

    def __init__(
        self, spark: SparkSession, root: str, sandbox: str | None = None
    ) -> None:
        self.spark = spark
        self._roots = [root] if sandbox is None else [root, sandbox]

    @classmethod
    def open(
        cls, spark: SparkSession, root: str, sandbox: str | None = None
    ) -> Warehouse:
        """Open an existing warehouse. Raises if ``root`` is missing, so a mistyped path is not read as empty."""
        if not files.exists(spark, root):
            raise FileNotFoundError(f"No warehouse at {root}")
        return cls(spark, root, sandbox)

    @classmethod
    def trial(cls, spark: SparkSession, root: str) -> Warehouse:
        """Open the warehouse with a new sandbox for a dry run. No data is copied."""
        return cls.open(spark, root, sandbox=new_folder(spark))

    def original(self) -> Warehouse:
        """Return the base warehouse, excluding sandbox writes."""
        return Warehouse(self.spark, self._roots[0])

    def sandbox(self) -> Warehouse:
        """Return a warehouse containing only the sandbox writes."""
        return Warehouse(self.spark, self._roots[-1])

    def table(self, table: str | TableSpec) -> Table:
        """Return a core table by name, or a job-specific table by its spec."""
        return Table(
            self.spark, TABLES[table] if isinstance(table, str) else table, self._roots
        )

    def read(self, table: str | TableSpec) -> DataFrame:
        """Read the current snapshot of a table."""
        return self.table(table).read()

    def path(self, *segments: str) -> str:
        """Return a writable path for non-table artifacts, such as models and streaming checkpoints."""
        return "/".join([self._roots[-1], *segments])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the current snapshot of a table from the warehouse at ``root``."""
    return Warehouse.open(spark, root).read(name)


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    """Read the current snapshots of several tables from the warehouse at ``root``, in the order given."""
    warehouse = Warehouse.open(spark, root)
    return [warehouse.read(name) for name in names]

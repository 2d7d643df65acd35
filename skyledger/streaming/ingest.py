"""Loading flight files and station readings as they arrive, with the same steps as the batch loads.

Which rows end up in the tables, and how they are numbered and counted, does not depend on the batches.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from skyledger.functions.dates import utc_now
from skyledger.operators.ledger import REFRESHED_COLUMNS
from skyledger.operators.screening import FLIGHTS_SOURCE
from skyledger.operators.weather_feed import stations_of, to_observations
from skyledger.plans.dimensions import load_carriers
from skyledger.plans.flights import loaded_file_names, read_prepared, store_flights
from skyledger.plans.steps import log_runs
from skyledger.plans.weather import refresh_weather_hourly, store_observations
from skyledger.schemas import BIGINT, LINEAGE, STRING, struct
from skyledger.sources.landing import WEATHER_FOLDER, FlightFile, Landing
from skyledger.sources.literals import literal_table
from skyledger.sources.tables import TableSpec
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.runner import start

# Tracks which part files each delivery contained when a micro-batch picked it up.
INGEST_PROGRESS = TableSpec(
    "flight_ingest_parts",
    struct(file_name=STRING, parts=ArrayType(STRING), batch_id=BIGINT),
)


def ingest_flight_files(
    landing: Landing,
    warehouse: Warehouse,
    interval: str | None = None,
    files_per_batch: int = 100,
) -> StreamingQuery:
    """Ingest flight files of any layout as they arrive. Unknown carriers are inserted rather than rejected.

    A multi-part delivery is loaded in full by the first micro-batch that sees any of its parts. Row numbers
    therefore match a batch load, and the ledger never marks a partially loaded delivery as completed.
    """
    # Spark's file source skips hidden files, so list the deliveries up front to log warnings for them.
    landing.flight_deliveries(skip=loaded_file_names(warehouse))
    arrivals = landing.stream_arrivals(files_per_batch)
    return start(
        arrivals,
        partial(load_flight_batch, landing, warehouse),
        warehouse,
        "flight_ingest",
        interval,
    )


def load_flight_batch(
    landing: Landing, warehouse: Warehouse, arrivals: DataFrame, batch_id: int
) -> None:
    """Load a micro-batch's deliveries, writing carriers and dates, then flights and rejects, then the ledger."""
    started_at = utc_now()
    progress = warehouse.table(INGEST_PROGRESS)
    names = landing.delivery_names(row.path for row in arrivals.collect())
    history = sorted(
        progress.read().filter(col("file_name").isin(names)).collect(),
        key=lambda row: row.batch_id,
    )
    loaded_parts = {
        row.file_name: row.parts for row in history if row.batch_id < batch_id
    }

    # Deliveries started by this stream remain eligible; skip only those completed by other jobs.
    loaded_elsewhere = loaded_file_names(warehouse, among=names) - {
        row.file_name for row in history
    }
    candidates = landing.flight_deliveries(skip=loaded_elsewhere, only=names)
    deliveries = [
        delivery
        for delivery in candidates
        if _has_new_parts(delivery, loaded_parts.get(delivery.name, []))
    ]
    if not deliveries:
        return
    progress_rows = [
        (delivery.name, _part_names(delivery), batch_id) for delivery in deliveries
    ]
    progress.append(
        literal_table(warehouse.spark, INGEST_PROGRESS.schema, progress_rows),
        label=f"batch{batch_id}",
    )

    prepared_df = read_prepared(warehouse, landing, deliveries, admit_carriers=True)
    load_carriers(warehouse, prepared_df)
    file_counts = store_flights(warehouse, prepared_df, deliveries).files
    reloaded_counts = [
        count for count in file_counts if count.file_name in loaded_parts
    ]
    log_runs(
        warehouse,
        FLIGHTS_SOURCE,
        reloaded_counts,
        started_at,
        refreshed=("rows_processed", *REFRESHED_COLUMNS),
    )
    log_runs(
        warehouse,
        FLIGHTS_SOURCE,
        [count for count in file_counts if count not in reloaded_counts],
        started_at,
    )


def _part_names(delivery: FlightFile) -> list[str]:
    return [path.rpartition("/")[2] for path in delivery.headers]


def _has_new_parts(delivery: FlightFile, loaded_parts: list[str]) -> bool:
    """Return whether the delivery has part files that are not yet loaded.

    Raises ``ValueError`` unless they sort after the loaded parts, since stored rows would be renumbered.
    """
    parts = _part_names(delivery)
    if set(parts) <= set(loaded_parts):
        return False
    if parts[: len(loaded_parts)] != loaded_parts:
        raise ValueError(
            f"{delivery.name} is loaded up to {loaded_parts[-1]}; name its new parts so that they come last"
        )
    return True


def ingest_weather(
    feed: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    stations: DataFrame | None = None,
    hourly: bool = False,
) -> StreamingQuery:
    """Append a stream of raw readings to the weather table, deduplicated by airport and observation time.

    Among streamed duplicates, the lowest ``reading_num`` is kept regardless of arrival order. Dates without
    flights are kept, since weather arrives before flight reports. ``stations`` defaults to the stations of
    the warehouse's airports. The hourly table is refreshed after each micro-batch if it exists; set
    ``hourly`` to create it if it does not.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        ranked_df = batch_df.selectExpr(
            "*", "string(NULL) AS source_file", "reading_num AS source_row"
        )
        _load_weather_batch(warehouse, ranked_df, stations, hourly)

    return start(feed, process_batch, warehouse, "weather_ingest", interval)


def ingest_weather_files(
    landing: Landing,
    warehouse: Warehouse,
    interval: str | None = None,
    files_per_batch: int = 1000,
) -> StreamingQuery:
    """Ingest station files from the landing zone, as in :func:`ingest_weather`.

    For duplicates without a ``reading_num``, the first in file and row order is kept.
    """

    def process_batch(arrivals: DataFrame, _batch_id: int) -> None:
        paths = {row.path for row in arrivals.collect()}
        new_files = [file for file in landing.station_files() if file.path in paths]
        _load_weather_batch(warehouse, landing.ranked_readings(new_files))

    arrivals = landing.stream_arrivals(files_per_batch, WEATHER_FOLDER)
    return start(arrivals, process_batch, warehouse, "weather_file_ingest", interval)


def _load_weather_batch(
    warehouse: Warehouse,
    feed: DataFrame,
    stations: DataFrame | None = None,
    hourly: bool = False,
) -> None:
    observations_df = to_observations(
        feed, stations_of(warehouse) if stations is None else stations, keep=LINEAGE
    )
    store_observations(warehouse, observations_df, ranked=True)
    if hourly or warehouse.table("weather_hourly").exists():
        refresh_weather_hourly(warehouse)

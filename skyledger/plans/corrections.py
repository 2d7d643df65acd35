"""Update stored flights from re-sent records, which the insert-only load ignores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, xxhash64

from skyledger.functions.dates import timestamp, utc_now
from skyledger.functions.text import to_date
from skyledger.operators.dimensions import feed_dates, flown_dates
from skyledger.operators.flight_feed import FILE_ORDER, conform_flights, uniform_key
from skyledger.operators.keys import keep_first, prefilter_by_key_hash
from skyledger.schemas import (
    BIGINT,
    FLIGHT_COLUMNS,
    FLIGHT_KEY,
    FLIGHTS,
    TIMESTAMP,
    struct,
)
from skyledger.sources.landing import flight_file_rows
from skyledger.sources.scratch import materialize, scratch_scope
from skyledger.sources.tables import TableSpec, distinct_dates
from skyledger.sources.warehouse import Warehouse

OUTCOMES = ("dep_delay", "arr_delay", "cancelled", "diverted")
CHANGE_LOG = TableSpec(
    "flight_changes",
    struct(
        flight_id=BIGINT,
        **{
            f"{prefix}_{name}": FLIGHTS[name].dataType
            for name in OUTCOMES
            for prefix in ("old", "new")
        },
        corrected_at=TIMESTAMP,
    ),
)

_CORRECTABLE_COLUMNS = [name for name in FLIGHT_COLUMNS if name not in FLIGHT_KEY]


def latest_flight_records(feed: DataFrame) -> DataFrame:
    """Conform the feed and return the latest record for each flight key, based on file order."""
    conformed_df = conform_flights(flight_file_rows(feed))
    return keep_first(
        conformed_df, FLIGHT_KEY, [desc(name) for name in FILE_ORDER]
    ).select(*FLIGHT_COLUMNS)


def corrected_flights(flights: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return the changed flights with corrections applied and their previous outcomes in ``old_`` columns.

    Corrections overwrite all non-key columns, even with nulls. Keys containing a null never match.
    """
    candidates = prefilter_by_key_hash(
        flights, xxhash64(*uniform_key()), corrections.select(xxhash64(*FLIGHT_KEY))
    )
    updates = corrections.toDF(*(f"new_{name}" for name in corrections.columns))
    join_conditions = [
        key_col == col(f"new_{name}")
        for name, key_col in zip(FLIGHT_KEY, uniform_key(), strict=True)
    ]
    changed_df = candidates.join(updates, join_conditions).filter(
        " OR ".join(f"NOT {name} <=> new_{name}" for name in _CORRECTABLE_COLUMNS)
    )
    return changed_df.selectExpr(
        *(
            f"new_{name} AS {name}" if name in _CORRECTABLE_COLUMNS else name
            for name in flights.columns
        ),
        *(f"{name} AS old_{name}" for name in OUTCOMES),
    )


def outcome_changes(corrected_df: DataFrame) -> DataFrame:
    """Return the old and new outcomes of corrected flights whose delays, cancellation or diversion changed."""
    changed_df = corrected_df.filter(
        " OR ".join(f"NOT old_{name} <=> {name}" for name in OUTCOMES)
    )
    renamed_df = changed_df.withColumnsRenamed(
        {name: f"new_{name}" for name in OUTCOMES}
    )
    return renamed_df.select(*CHANGE_LOG.schema.names[:-1])


def apply_flight_corrections(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Correct stored flights, rewriting only the affected date partitions, and return the new change log entries."""
    flights_table = warehouse.table("flights")
    change_log = warehouse.table(CHANGE_LOG)
    with scratch_scope(warehouse.spark):
        existing_df = flights_table.read_dates(
            distinct_dates(feed_dates(feed), "date_id")
        )
        # Most feed rows are new flights on new dates, so filter them out before casting and sorting.
        join_condition = to_date(col("flightdate")) == col("date_id")
        resent_df = feed.join(
            materialize(flown_dates(existing_df)), join_condition, "left_semi"
        )
        corrected_df = materialize(
            corrected_flights(
                existing_df, materialize(latest_flight_records(resent_df))
            )
        )

        # Write the change log first. An entry matching a flight's latest one was already logged by an interrupted run.
        latest_entries = keep_first(
            change_log.read(), ["flight_id"], [desc("corrected_at")]
        ).drop("corrected_at")
        new_entries = (
            outcome_changes(corrected_df)
            .subtract(latest_entries)
            .withColumn("corrected_at", timestamp(utc_now()))
        )
        appended_entries = change_log.append(new_entries)
        if affected_dates := distinct_dates(corrected_df, "flight_date"):
            flights_table.upsert(
                corrected_df.select(*FLIGHTS.names), ["flight_id"], affected_dates
            )
    return appended_entries


def query_apply_flight_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Return the stored flights whose outcome changes when the staged files are applied as corrections."""
    warehouse = Warehouse.trial(spark, root)
    return apply_flight_corrections(warehouse, warehouse.read("flight_feed")).drop(
        "corrected_at"
    )

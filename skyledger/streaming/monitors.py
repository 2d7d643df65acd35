"""Streaming aggregations for carrier metrics, storm alerts and reject rates."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, count, expr, size, trunc
from pyspark.sql.streaming import StreamingQuery

from skyledger.analytics.carriers import SCORECARD_METRICS
from skyledger.analytics.storms import (
    AIRPORT_DAY_KEY,
    DISRUPTION_MIN_CANCELLATIONS,
    departures,
)
from skyledger.audits.quality import MAX_REJECT_PERCENT
from skyledger.functions.dates import timestamp, utc_now, year_month
from skyledger.operators.dimensions import with_carrier_name
from skyledger.operators.screening import count_by_file, screen_flights
from skyledger.operators.tallies import is_weather_cancellation, summarize
from skyledger.schemas import BIGINT, BOOLEAN, DATE, DOUBLE, STRING, TIMESTAMP, struct
from skyledger.sources.landing import flight_file_rows
from skyledger.sources.scratch import materialize
from skyledger.sources.tables import TableSpec
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.runner import start

CARRIER_METRICS = TableSpec(
    "carrier_scoreboard",
    struct(
        carrier_code=STRING,
        carrier_name=STRING,
        flight_month=STRING,
        total_flights=BIGINT,
        avg_delay=DOUBLE,
        cancel_rate=DOUBLE,
        on_time_pct=DOUBLE,
    ),
)
STORM_STATUS = TableSpec(
    "storm_status",
    struct(
        flight_date=DATE,
        airport_code=STRING,
        weather_cancelled=BIGINT,
        carriers_hit=BIGINT,
    ),
)
STORM_ALERTS = TableSpec(
    "storm_alerts",
    struct(
        flight_date=DATE,
        airport_code=STRING,
        weather_cancelled=BIGINT,
        raised_at=TIMESTAMP,
    ),
)
REJECT_RATES = TableSpec(
    "reject_rates",
    struct(
        file_name=STRING,
        rows_processed=BIGINT,
        rows_rejected=BIGINT,
        rows_new_carrier=BIGINT,
        reject_rate=DOUBLE,
        passed=BOOLEAN,
    ),
)
WATCHED_CARRIERS = TableSpec("reject_rate_carriers", struct(carrier_code=STRING))

# State holds one row per carrier-month, airport-day or file, so it stays small regardless of flight volume.
STATE_PARTITIONS = 4


def keep_carrier_scoreboard(
    flights: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    state_partitions: int = STATE_PARTITIONS,
) -> StreamingQuery:
    """Overwrite the monthly metrics for every known carrier after each micro-batch of flights."""
    flights_with_month = flights.withColumn("month", trunc("flight_date", "month"))
    metrics = summarize(
        flights_with_month, ["carrier_code", "month"], *SCORECARD_METRICS
    ).withColumn("flight_month", year_month("month"))

    def write_batch(batch: DataFrame, _batch_id: int) -> None:
        warehouse.table(CARRIER_METRICS).replace(
            with_carrier_name(batch, warehouse.read("carriers"))
        )

    return start(
        metrics,
        write_batch,
        warehouse,
        CARRIER_METRICS.name,
        interval,
        "complete",
        state_partitions,
    )


def raise_storm_alerts(
    flights: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    threshold: int = DISRUPTION_MIN_CANCELLATIONS,
    state_partitions: int = STATE_PARTITIONS,
) -> StreamingQuery:
    """Log one alert per airport and day, in the batch where its weather cancellations reach ``threshold``."""
    by_airport_day = departures(flights.filter(is_weather_cancellation())).groupBy(
        *AIRPORT_DAY_KEY
    )
    # Streaming does not support exact distinct counts; the set's size is bounded by the number of carriers.
    counts = by_airport_day.agg(
        count("*").alias("weather_cancelled"),
        collect_set("carrier_code").alias("carriers"),
    )
    disruptions = counts.filter(col("weather_cancelled") >= threshold).withColumn(
        "carriers_hit", size("carriers")
    )
    on_batch = partial(record_hits, warehouse)
    return start(
        disruptions,
        on_batch,
        warehouse,
        STORM_ALERTS.name,
        interval,
        "update",
        state_partitions,
    )


def record_hits(warehouse: Warehouse, changed_hits: DataFrame, _batch_id: int) -> None:
    """Append an alert for each disrupted airport-day that has none yet, and upsert all changed counts."""
    disruptions = materialize(changed_hits)
    if disruptions.isEmpty():
        return
    alerts = warehouse.table(STORM_ALERTS)
    alerts.append(
        disruptions.join(alerts.read(), AIRPORT_DAY_KEY, "left_anti").withColumn(
            "raised_at", timestamp(utc_now())
        )
    )
    warehouse.table(STORM_STATUS).upsert(disruptions, AIRPORT_DAY_KEY)


def storm_alert_summary(warehouse: Warehouse) -> DataFrame:
    """Return the current counts and the number of alerts sent for each disrupted airport-day."""
    alert_counts = (
        warehouse.read(STORM_ALERTS)
        .groupBy(*AIRPORT_DAY_KEY)
        .agg(count("*").alias("alerts_sent"))
    )
    return (
        warehouse.read(STORM_STATUS)
        .join(alert_counts, AIRPORT_DAY_KEY, "left")
        .fillna({"alerts_sent": 0})
    )


def watch_reject_rates(
    feed: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    state_partitions: int = STATE_PARTITIONS,
) -> StreamingQuery:
    """Track each flight file's reject rate from its raw rows, and flag whether it is below the threshold.

    Unknown carriers are not rejected, since loads insert them. ``rows_new_carrier`` counts accepted rows whose
    carrier was not in the carriers table when the monitor first started.
    """
    carrier_snapshot = warehouse.table(WATCHED_CARRIERS)
    if not carrier_snapshot.exists():
        carrier_snapshot.replace(
            warehouse.read("carriers").filter("carrier_code != ''")
        )
    validated = screen_flights(
        flight_file_rows(feed),
        warehouse.read("airports"),
        carrier_snapshot.read(),
        admit_carriers=True,
    )
    counts = count_by_file(
        validated, expr("count_if(accepted AND NOT known_carrier) AS rows_new_carrier")
    )
    reject_rate = expr("100 * rows_rejected / rows_processed")
    rates = counts.withColumns(
        {"reject_rate": reject_rate, "passed": reject_rate < MAX_REJECT_PERCENT}
    )

    def write_batch(batch: DataFrame, _batch_id: int) -> None:
        warehouse.table(REJECT_RATES).replace(batch)

    return start(
        rates,
        write_batch,
        warehouse,
        REJECT_RATES.name,
        interval,
        "complete",
        state_partitions,
    )

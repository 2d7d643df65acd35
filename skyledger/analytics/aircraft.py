"""Aircraft rotation analytics: how delays propagate between an aircraft's consecutive legs within a day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, struct, when

from skyledger.functions.arithmetic import mean_of_millionths, sum_millionths
from skyledger.functions.clocks import END_OF_DAY
from skyledger.functions.text import prevent_filter_pushdown, to_integer
from skyledger.operators.ordered_groups import MAX_GROUP_ROWS, OrderedGroups
from skyledger.operators.tallies import LATE_MINUTES
from skyledger.sources.warehouse import read_table


def _aircraft_rotations(
    flights: DataFrame, extra_columns: list[str], max_group_rows: int
) -> OrderedGroups:
    """Group operated legs by aircraft and day in schedule order, adding the previous leg as ``inbound``.

    Groups can be skewed: a real aircraft flies a few legs, but a whole fleet may share a placeholder tail number.
    """
    group_keys = ["tail_number", "flight_date"]
    sort_keys = ["hhmm", "flight_id"]
    inbound_columns = ["dest_airport", "arr_delay", "diverted"]
    operated_flights = flights.filter("NOT cancelled AND tail_number != ''")
    with_dep_time = operated_flights.withColumn(
        "hhmm", prevent_filter_pushdown(to_integer(col("scheduled_dep")))
    )
    legs = with_dep_time.filter(col("hhmm").between(0, END_OF_DAY)).select(
        *group_keys, *sort_keys, *inbound_columns, "origin_airport", *extra_columns
    )
    rotations = OrderedGroups.of(
        legs, group_keys, sort_keys, max_group_rows, sized_by=operated_flights
    )
    return rotations.with_previous("inbound", struct(*inbound_columns))


def aircraft_turnarounds(
    flights: DataFrame, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Count turnarounds per airport and carrier: total, late inbound, and recovered (arrived late, departed on time).

    A turnaround is an arrival followed by the same aircraft's next departure from the same airport.
    """
    legs = _aircraft_rotations(
        flights, ["carrier_code", "dep_delay"], max_group_rows
    ).rows
    inbound_delay = col("inbound.arr_delay")
    outbound_delay = col("dep_delay")
    turnarounds = legs.filter(
        "NOT inbound.diverted AND inbound.dest_airport = origin_airport"
    )
    turnarounds = turnarounds.filter(
        inbound_delay.isNotNull() & outbound_delay.isNotNull()
    )
    is_late_inbound = inbound_delay >= LATE_MINUTES
    return turnarounds.groupBy(
        col("origin_airport").alias("airport_code"), "carrier_code"
    ).agg(
        count("*").alias("turns"),
        count_if(is_late_inbound).alias("late_inbound"),
        count_if(is_late_inbound & (outbound_delay < LATE_MINUTES)).alias("recovered"),
        mean_of_millionths(
            sum_millionths(outbound_delay) - sum_millionths(inbound_delay), count("*")
        ).alias("avg_delay_added"),
    )


def late_aircraft_chains(
    flights: DataFrame, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Return each leg that inherited delay from a late inbound aircraft, with the root flight of its delay chain.

    The root is the most recent preceding leg with no inherited delay, so a single ordered pass finds it
    regardless of chain length.
    """
    inherits_delay = expr(
        "coalesce(late_aircraft_delay > 0 AND inbound.arr_delay > 0 AND inbound.dest_airport = origin_airport, false)"
    )
    root_candidate = when(
        ~col("inherits"),
        struct("flight_id", "origin_airport", "weather_delay", "position"),
    )
    legs = (
        _aircraft_rotations(
            flights, ["late_aircraft_delay", "weather_delay"], max_group_rows
        )
        .with_position("position")
        .with_column("inherits", inherits_delay)
        .with_previous("root", root_candidate)
    )
    return legs.rows.filter("inherits").selectExpr(
        "flight_id",
        "root.flight_id AS root_flight_id",
        "root.origin_airport AS root_airport",
        "int(position - root.position) AS chain_depth",
        "late_aircraft_delay",
        "coalesce(root.weather_delay > 0, false) AS weather_rooted",
    )


def query_aircraft_turnarounds(spark: SparkSession, root: str) -> DataFrame:
    """Return turnaround delay recovery metrics per airport and carrier."""
    return aircraft_turnarounds(read_table(spark, root, "flights"))


def query_late_aircraft_chains(spark: SparkSession, root: str) -> DataFrame:
    """Trace every late-aircraft delay back to its root flight."""
    return late_aircraft_chains(read_table(spark, root, "flights"))

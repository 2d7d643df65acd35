"""Connection reliability, computed with a sweep line instead of joining arrivals to departures.

At a hub every arrival has hundreds of onward flights. To avoid that fan-out, arrivals and departures are
grouped by airport, carrier and time slice. Within a slice, prefix sums count the departures scheduled
up to each minute, and an arrival's connection count is the sum at the end of its connection window minus
the sum before its start. Return flights to the passenger's origin are counted the same way
and subtracted.

Each task covers consecutive days of a carrier, so most flights are shuffled as one row for both departure and arrival.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    broadcast,
    coalesce,
    col,
    convert_timezone,
    count,
    count_if,
    explode,
    expr,
    floor,
    lit,
    sequence,
    shiftleft,
    shiftright,
    when,
)

from skyledger.functions.clocks import wall_clock_time
from skyledger.functions.text import prevent_filter_pushdown, to_integer
from skyledger.operators.hourly_weather import airport_zones
from skyledger.sources.scratch import materialize
from skyledger.sources.warehouse import read_tables

_AIRPORT_CARRIER_KEY = ["airport_code", "carrier_code"]
_LEG_COLUMNS = "cancelled diverted minute elapsed dep_delay arr_delay carrier_code origin_airport dest_airport".split()
# Window functions partition sweep points by these columns and a time block. Including ``task`` avoids an extra shuffle.
_WINDOW_PARTITION_KEY = [*_AIRPORT_CARRIER_KEY, "only_via", "task"]
# Bits per radix digit when comparing minutes. Each digit costs a sort, and each digit value a running sum.
_DIGIT_BITS = 4
# Sorting the events for this many flights takes a few hundred MB per task.
_FLIGHTS_PER_TASK = 50_000
# Actual times are fixed-point (millionths of a minute) so that fractional delays compare exactly.
_TICKS_PER_MINUTE = 1_000_000
# Exceeds any valid date's distance from the Unix epoch, in minutes.
_SENTINEL_TIME = 10**10


def connection_reliability(
    flights: DataFrame,
    airports: DataFrame,
    min_minutes: int = 30,
    max_minutes: int = 180,
) -> DataFrame:
    """Count scheduled ``connections`` by outcome per airport and carrier, with the percentage made.

    A connection is a same-carrier arrival and departure scheduled ``min_minutes`` to ``max_minutes`` apart
    in UTC, excluding returns to the origin. It is ``broken`` by a cancellation or a diverted arrival, ``undecided``
    if a delay is unknown, ``missed`` if the actual layover was under ``min_minutes``, and otherwise ``made``.
    """
    # A slice is at least as long as a connection window, so each arrival overlaps at most two slices.
    digit_shifts = range(0, max(max_minutes - min_minutes, 1).bit_length(), _DIGIT_BITS)
    slice_bits = len(digit_shifts) * _DIGIT_BITS
    # Set the task count explicitly: AQE would size tasks by shuffle bytes, a small fraction of the bytes sorted.
    num_tasks = max(
        flights.count() // _FLIGHTS_PER_TASK + 1,
        flights.sparkSession.sparkContext.defaultParallelism,
    )
    events = _partition_events_by_task(
        _legs_with_utc_departure(flights, airports),
        num_tasks,
        min_minutes,
        max_minutes,
        slice_bits,
    )
    sweep_points = _with_departed_count(
        _build_sweep_points(events, slice_bits), digit_shifts
    ).withColumn("block", _block_id(slice_bits))

    cumulative_window = Window.partitionBy("block", *_WINDOW_PARTITION_KEY).orderBy(
        "minute"
    )
    predicates = {
        "connections": lit(True),
        "operated": col("flown"),
        "timed": col("actual").isNotNull(),
    }
    running_counts = {
        name: when(
            predicate, count_if(col("departs") & predicate).over(cumulative_window)
        ).otherwise(0)
        for name, predicate in predicates.items()
    } | {"missed": col("gone")}
    by_airport_carrier = sweep_points.withColumns(running_counts).groupBy(
        *_AIRPORT_CARRIER_KEY
    )
    totals = by_airport_carrier.agg(
        *(expr(f"sum(sign * {name}) AS {name}") for name in running_counts)
    )
    return totals.filter("connections > 0").selectExpr(
        *_AIRPORT_CARRIER_KEY,
        "connections",
        "connections - operated AS broken",
        "operated - timed AS undecided",
        "missed",
        "timed - missed AS made",
        "100 * (timed - missed) / connections AS made_pct",
    )


def _legs_with_utc_departure(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Add the scheduled departure as a UTC epoch ``minute``, dropping flights where it cannot be resolved."""
    with_timezone = flights.join(
        airport_zones(airports).toDF("origin_airport", "zone"), "origin_airport"
    )
    with_local_time = with_timezone.withColumn("hhmm", to_integer(col("scheduled_dep")))
    departure_utc = convert_timezone(
        col("zone"), lit("UTC"), wall_clock_time(col("flight_date"), col("hhmm"))
    )
    with_utc_time = with_local_time.withColumn(
        "moment", prevent_filter_pushdown(departure_utc)
    ).filter("moment IS NOT NULL")
    return with_utc_time.withColumn(
        "minute",
        expr("(unix_date(date(moment)) * 24L + hour(moment)) * 60 + minute(moment)"),
    )


def _connection_window_sql(min_minutes: int, max_minutes: int) -> tuple[str, str]:
    """Return SQL expressions for the first and last minute at which a leg's onward flights may be scheduled."""
    return (
        f"minute + ceil(elapsed) + {min_minutes}",
        f"minute + floor(elapsed) + {max_minutes}",
    )


def _partition_events_by_task(
    legs: DataFrame, num_tasks: int, min_minutes: int, max_minutes: int, slice_bits: int
) -> DataFrame:
    """Return :func:`_explode_events_by_slice` rows, co-locating each airport, carrier and slice in one ``task``.

    A leg is needed by the tasks for its departure and for the start and end of its connection window. These are
    usually the same task. The leg is shuffled once per distinct task, and each task filters to its own events.
    """
    legs = legs.withColumn(
        "elapsed",
        when(F.abs("scheduled_elapsed") < _SENTINEL_TIME, col("scheduled_elapsed")),
    )
    day = floor(shiftleft("slice", slice_bits) / (24 * 60))
    allocations = _allocate_days_to_tasks(
        _explode_events_by_slice(legs, min_minutes, max_minutes, slice_bits).withColumn(
            "day", day
        ),
        num_tasks,
    )
    # Hash-distribute each day across its allocated task range, or across all tasks if it has no allocation.
    hash_fraction = F.hash("slice", *_AIRPORT_CARRIER_KEY) / 2**32 + 0.5
    task_id = coalesce(
        col("start") + hash_fraction * col("share"), hash_fraction * num_tasks
    ).cast("int")

    window_start, window_end = _connection_window_sql(min_minutes, max_minutes)
    routing_keys = {
        "leaves": ("origin_airport", "minute"),
        "opens": ("dest_airport", window_start),
        "closes": ("dest_airport", window_end),
    }
    for task_column, (airport_column, minute_sql) in routing_keys.items():
        legs = legs.withColumns(
            {
                "airport_code": col(airport_column),
                "slice": shiftright(expr(minute_sql), slice_bits),
            }
        )
        legs = legs.withColumn("day", day).join(
            broadcast(allocations), ["carrier_code", "day"], "left"
        )
        legs = legs.withColumn(
            task_column, when(col("slice").isNotNull(), task_id)
        ).drop("start", "share")

    replicated_legs = legs.withColumn(
        "task", explode(array_distinct(array(*routing_keys)))
    ).filter("task IS NOT NULL")
    ownership_flags = [
        f"{task_column} = task AS {task_column}_here" for task_column in routing_keys
    ]
    partitioned_legs = replicated_legs.selectExpr(
        "task", *ownership_flags, *_LEG_COLUMNS
    ).repartitionById(num_tasks, "task")
    belongs_to_task = f"if(departs, leaves_here, if(slice = shiftright(first, {slice_bits}), opens_here, closes_here))"
    return _explode_events_by_slice(
        partitioned_legs, min_minutes, max_minutes, slice_bits
    ).filter(belongs_to_task)


def _allocate_days_to_tasks(events: DataFrame, num_tasks: int) -> DataFrame:
    """Assign carrier-days consecutive task ranges sized by event count, with offset ``start`` and width ``share``.

    Only days with departures are included, so the row count is bounded by carriers times days, not by flight volume.
    """
    daily_counts = events.groupBy("carrier_code", "day").agg(
        count("*").alias("events"), bool_or("departs").alias("flies")
    )
    allocations = daily_counts.filter("flies").selectExpr(
        "carrier_code", "day", f"{num_tasks} * events / sum(events) OVER () AS share"
    )
    start_offset = F.sum("share").over(Window.orderBy("carrier_code", "day")) - col(
        "share"
    )
    return materialize(allocations.withColumn("start", start_offset))


def _explode_events_by_slice(
    legs: DataFrame, min_minutes: int, max_minutes: int, slice_bits: int
) -> DataFrame:
    """Explode legs into arrival and departure events, one row per overlapping ``slice`` of ``2 ** slice_bits`` minutes.

    An event covers the departure minutes in ``[first, end)``. ``actual`` is the actual departure time or, for an
    arrival, the earliest time its passengers could depart.
    """
    window_start, window_end = _connection_window_sql(min_minutes, max_minutes)
    events_sql = f"""
        stack(2,
            true, origin_airport, dest_airport, minute, minute + 1, NOT cancelled,
            minute * {_TICKS_PER_MINUTE} + rint(dep_delay * {_TICKS_PER_MINUTE}),
            false, dest_airport, origin_airport, {window_start}, {window_end} + 1, NOT (cancelled OR diverted),
            (minute + {min_minutes}) * {_TICKS_PER_MINUTE} + rint(elapsed * {_TICKS_PER_MINUTE}) + rint(arr_delay * {_TICKS_PER_MINUTE})
        ) AS (departs, airport_code, via, first, end, flown, actual)
    """
    events = legs.selectExpr("*", events_sql).filter("first < end")
    slices = sequence(
        shiftright("first", slice_bits), shiftright(col("end") - 1, slice_bits)
    )
    return events.withColumn("actual", when(col("flown"), col("actual"))).withColumn(
        "slice", explode(slices)
    )


def _build_sweep_points(events: DataFrame, slice_bits: int) -> DataFrame:
    """Emit sweep points for departures and connection window bounds, once overall and once per ``only_via`` airport.

    Each point contributes its slice's departure count up to and including its ``minute``, weighted by its ``sign``.
    """
    bounds_sql = f"""
        stack(2,
            least(end, shiftleft(slice + 1, {slice_bits})) - 1, if(departs, 0, 1),
            if(NOT departs AND first > shiftleft(slice, {slice_bits}), first - 1, NULL), -1
        ) AS (minute, sign)
    """
    passthrough_columns = ["task", *_AIRPORT_CARRIER_KEY, "departs", "flown", "actual"]
    sweep_points = events.selectExpr(*passthrough_columns, "via", bounds_sql).filter(
        "minute IS NOT NULL"
    )
    return sweep_points.selectExpr(
        *passthrough_columns,
        "minute",
        "stack(2, NULL, sign, via, -sign) AS (only_via, sign)",
    )


def _block_id(block_bits: int) -> Column:
    """Return the id of a row's time block of ``2 ** block_bits`` minutes within its window partition key.

    A task holds few blocks and ties on the leading sort key are slow, so ids are offset by a hash of the partition key.
    """
    return F.hash(*_WINDOW_PARTITION_KEY) + shiftright("minute", block_bits)


def _with_departed_count(sweep_points: DataFrame, digit_shifts: range) -> DataFrame:
    """Add ``gone``, the number of departures scheduled up to a sweep point's minute that left before its actual time.

    An earlier minute shares a radix prefix with the point's minute and is lower in the next digit. So for each digit,
    points are partitioned by the higher digits and ordered by actual time, with one running count per digit value.
    """
    digit_values = range(2**_DIGIT_BITS)
    sweep_points = sweep_points.withColumn("gone", lit(0))
    for shift in digit_shifts:
        digit = shiftright("minute", shift).bitwiseAND(digit_values[-1]).cast("int")
        departure_digit = when(col("departs") & col("actual").isNotNull(), digit)
        sweep_points = sweep_points.withColumns(
            {"block": _block_id(shift + _DIGIT_BITS), "left": departure_digit}
        )
        # Arrivals sort first on ties, since a passenger ready exactly at departure time still makes the connection.
        actual_time_window = Window.partitionBy(
            "block", *_WINDOW_PARTITION_KEY
        ).orderBy("actual", "departs")
        cumulative_window = actual_time_window.rowsBetween(Window.unboundedPreceding, 0)
        # Compare the least significant digit inclusively to count departures in the point's own minute.
        digit_predicates = [
            col("left") < value if shift else col("left") <= value
            for value in digit_values
        ]
        departed_count = array(
            *(
                count_if(predicate).over(cumulative_window)
                for predicate in digit_predicates
            )
        )[digit]
        sweep_points = sweep_points.withColumn("gone", col("gone") + departed_count)
    return sweep_points.drop("block", "left")


def query_connection_reliability(
    spark: SparkSession, root: str, min_minutes: int = 30, max_minutes: int = 180
) -> DataFrame:
    """Return scheduled connection counts by outcome per airport and carrier."""
    return connection_reliability(
        *read_tables(spark, root, "flights", "airports"), min_minutes, max_minutes
    )

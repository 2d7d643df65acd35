"""Parse local ``hhmm`` times (``0905``, ``905`` or ``905.0`` in the feeds) and validate time zones."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array_contains,
    lit,
    lpad,
    split,
    substring,
    timestamp_add,
    when,
)

from skyledger.functions.text import to_integer

END_OF_DAY = 2400


def four_digit_clock(clock: Column) -> Column:
    """Zero-pad a time to four digits if it parses as an integer from 0 to 9999; otherwise return it unchanged."""
    hhmm = to_integer(clock)
    return (
        when(clock.rlike(r"\A[0-9]{4}\z"), clock)
        .when(hhmm.between(0, 9999), lpad(hhmm.cast("string"), 4, "0"))
        .otherwise(clock)
    )


def clock_hour(clock: Column) -> Column:
    """Return the hour (0-23) of a time, or null if out of range. ``2400`` maps to 23 to preserve the flight date."""
    hhmm = to_integer(clock)
    fast_path = when(
        clock.rlike(r"\A(?:[01][0-9]|2[0-3])[0-5][0-9]\z"),
        substring(clock, 1, 2).try_cast("int"),
    )
    return fast_path.when(hhmm.between(0, 2359), (hhmm / 100).cast("int")).when(
        hhmm == END_OF_DAY, 23
    )


def wall_clock_time(day: Column, hhmm: Column) -> Column:
    """Combine a date and an integer ``hhmm`` time into a local timestamp. 2400 maps to 00:00 on the next day."""
    minutes = (hhmm / 100).cast("int") * 60 + hhmm % 100
    is_valid = hhmm.between(0, END_OF_DAY) & (hhmm % 100 < 60)
    return when(is_valid, timestamp_add("MINUTE", minutes, day.cast("timestamp_ntz")))


def known_zone(name: Column) -> Column:
    """Return ``name`` if it is an IANA time zone, otherwise null. Spark raises an error on unknown zones."""
    return when(array_contains(split(lit(_zone_names()), " "), name), name)


@cache
def _zone_names() -> str:
    """Return the JVM's zone IDs, excluding Java-only ones and adding three IANA names that it treats as offsets."""
    java = SparkSession.active()._jvm.java
    zone_ids = java.lang.String.join(
        " ", java.time.ZoneId.getAvailableZoneIds()
    ).split()
    return " ".join(
        [
            "EST",
            "HST",
            "MST",
            *sorted(name for name in zone_ids if not name.startswith("SystemV/")),
        ]
    )

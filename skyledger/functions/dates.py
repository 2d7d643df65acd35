"""Calendar attributes and ``timestamp_ntz`` helpers, all independent of the session time zone."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dayofmonth,
    get,
    lit,
    quarter,
    substring,
    timestamp_add,
    unix_date,
    weekday,
    year,
)

DAY_NAMES = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()
MONTH_NAMES = "January February March April May June July August September October November December".split()
# Meteorological seasons of three months each, the first starting in December.
SEASONS = "Winter Spring Summer Fall".split()


def _name_at_index(names: Sequence[str], index: Column) -> Column:
    return get(lit(list(names)), index)


def day_name(day_of_week: Column) -> Column:
    """Return the English name of a weekday (Monday = 0)."""
    return _name_at_index(DAY_NAMES, day_of_week)


def month_name(month: Column) -> Column:
    """Return the English name of a month (January = 1)."""
    return _name_at_index(MONTH_NAMES, month - 1)


def season(day: Column) -> Column:
    """Return the meteorological season of a date."""
    return _name_at_index(SEASONS, (F.month(day) % 12 / 3).cast("int"))


def is_weekend(day: Column) -> Column:
    """Return whether a date is a Saturday or a Sunday."""
    return weekday(day) >= 5


def year_month(date_column: str) -> Column:
    """Format a date column as ``yyyy-MM``."""
    return substring(col(date_column).cast("string"), 1, 7)


def calendar_attributes(day: Column) -> dict[str, Column]:
    """Return the date dimension expressions for a date, keyed by column name."""
    return {
        "year": year(day),
        "quarter": quarter(day),
        "month": F.month(day),
        "day_of_month": dayofmonth(day),
        "day_of_week": weekday(day),
        "day_name": day_name(weekday(day)),
        "month_name": month_name(F.month(day)),
        "is_weekend": is_weekend(day),
        "season": season(day),
    }


def hour_number(day: Column | str, hour: Column) -> Column:
    """Return hours since the Unix epoch, so consecutive hours differ by one even across midnight."""
    return unix_date(day).cast("long") * 24 + hour


def hour_start(epoch_hour: Column) -> Column:
    """Convert an :func:`hour_number` value to the timestamp at the start of that hour."""
    return timestamp_add("HOUR", epoch_hour, timestamp(datetime(1970, 1, 1)))


def timestamp(dt: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal; ``lit`` alone would shift a ``datetime`` by the system time zone."""
    return lit(dt.isoformat(sep=" ")).cast("timestamp_ntz")


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, as stored in audit columns."""
    return datetime.now(UTC).replace(tzinfo=None)

"""Lenient parsing of feed text: unparseable values become null instead of failing the job."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, btrim, coalesce, explode, lit, substring, when

# Null tokens used by the feeds. Matching is exact: padded or lowercase variants are treated as text.
MISSING_TOKENS = ("", "NA", "N/A", "NULL", "NaN")

# Every code point with the Unicode White_Space property. Spark's own trim removes only U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_PLAIN_NUMBER_PATTERN = r"\A-?[0-9]{1,15}+(?:\.[0-9]*+)?\z"
_PADDING_PATTERN = r"\p{IsWhite_Space}*+"
_NUMBER_PATTERN = rf"\A{_PADDING_PATTERN}[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?{_PADDING_PATTERN}\z"
_ISO_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def trimmed(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace.

    Checking for 25 whitespace characters is slow, so text that starts and ends in visible ASCII skips the trim.
    """
    is_trimmed = text.between("!", "~") & substring(text, -1, 1).between("!", "~")
    return when(is_trimmed, text).otherwise(_strip_whitespace(text))


def _strip_whitespace(text: Column) -> Column:
    return btrim(text, lit(WHITE_SPACE))


def null_if_missing(text: Column, missing: Sequence[str] = MISSING_TOKENS) -> Column:
    """Replace ``missing`` tokens with null and leave other values unchanged."""
    return when(~text.isin(*missing), text)


def to_string(text: Column, missing: Sequence[str] = MISSING_TOKENS) -> Column:
    """Replace ``missing`` tokens with null and trim other values. Whitespace-only text becomes an empty string."""
    return when(~text.isin(*missing), trimmed(text))


def to_number(text: Column) -> Column:
    """Parse decimal text as a finite double, returning null if invalid.

    A plain cast would also accept ``inf``, ``NaN``, ``1d`` and hexadecimal. Nearly every value is a
    short unpadded number, which the fast path casts without trimming or an overflow check.
    """
    value = _strip_whitespace(text).try_cast("double")
    fast_path = when(text.rlike(_PLAIN_NUMBER_PATTERN), text.try_cast("double"))
    return fast_path.when(
        text.rlike(_NUMBER_PATTERN), when(F.abs(value) < math.inf, value)
    )


def as_integer(number: Column) -> Column:
    """Truncate a number toward zero, returning null on 32-bit overflow."""
    return number.try_cast("int")


def as_flag(number: Column) -> Column:
    """Return true if the absolute value is at least one, and false otherwise, including for null."""
    return coalesce(F.abs(number) >= 1, lit(False))


def to_integer(text: Column) -> Column:
    """Parse text as a number and truncate toward zero, so ``123.0`` becomes 123."""
    return as_integer(to_number(text))


def to_date(text: Column) -> Column:
    """Parse trimmed text as a ``yyyy-MM-dd`` date, returning null if invalid."""
    return when(
        text.rlike(rf"\A{_PADDING_PATTERN}{_ISO_DATE_PATTERN}{_PADDING_PATTERN}\z"),
        trimmed(text).try_cast("date"),
    )


def to_minute(text: Column) -> Column:
    """Parse text in the exact format ``yyyy-MM-dd HH:mm`` as ``timestamp_ntz``, returning null if invalid."""
    return when(
        text.rlike(rf"\A{_ISO_DATE_PATTERN} [0-9]{{2}}:[0-9]{{2}}\z"),
        text.try_cast("timestamp_ntz"),
    )


def prevent_filter_pushdown(value: Column) -> Column:
    """Block predicate pushdown for a derived column used in a filter or join, leaving its value unchanged.

    Spark pushes a filter below the projection that defines its column, repeating the parsing for each
    reference. It cannot push the filter below a generator, so the value is wrapped in a single-row explode.
    """
    return explode(array(value))

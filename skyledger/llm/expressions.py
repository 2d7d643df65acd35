"""Shared column expressions, implemented with built-in Spark functions only."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    shiftrightunsigned,
    transform,
    translate,
    xxhash64,
)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark re-evaluates an expression inside an array lambda for every element.
    Binding it to the lambda variable of a single-element array avoids this.
    """
    return transform(array(value), lambda bound_value: func(bound_value))[0]


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def unit_hash(*cols: Column | str) -> Column:
    """Hash the columns to a value uniformly distributed over (0, 1]."""
    return (shiftrightunsigned(xxhash64(*cols), 11) + 1) / float(2**53)

"""Means and percentages that round half away from zero and do not depend on row order.

Summing decimal fractions as doubles introduces order-dependent floating-point error that can make a mean
such as 31.95 round the wrong way. Decimal columns avoid that, but take more than twice as long to aggregate.
Values are instead summed as integer millionths, which doubles represent exactly, and divided once at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import rint, try_divide, when

_MILLION = 1e6


def sum_millionths(value: Column) -> Column:
    """Sum the values in millionths. Values with more than six decimal places are not rounded."""
    scaled = value * _MILLION
    rounded = rint(scaled)
    return F.sum(when(rounded / _MILLION == value, rounded).otherwise(scaled))


def mean_of_millionths(total: Column, count: Column, digits: int | None = 1) -> Column:
    """Return the mean from a :func:`sum_millionths` total, or null with no values. ``digits=None`` skips rounding."""
    mean = try_divide(total, count * _MILLION)
    return mean if digits is None else F.round(mean, digits)


def exact_mean(value: Column, digits: int | None = 1) -> Column:
    """Average the non-null values using fixed-point summation."""
    return mean_of_millionths(sum_millionths(value), F.count(value), digits)


def percent(part: Column, total: Column, digits: int = 1) -> Column:
    """Return ``part`` as a rounded percentage of ``total``, or null if ``total`` is zero."""
    return F.round(try_divide(part * 100, total), digits)

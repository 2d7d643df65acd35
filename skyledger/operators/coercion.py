"""Type coercion for wide tables of raw string columns."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, transform
from pyspark.sql.types import DataType

from skyledger.functions import text
from skyledger.schemas import BOOLEAN, DATE, DOUBLE, INT, STRING

_NUMBER_CONVERTERS = {INT: text.as_integer, BOOLEAN: text.as_flag}


def map_columns(
    df: DataFrame, columns: Sequence[str], convert: Callable[[Column], Column]
) -> DataFrame:
    """Apply ``convert`` to several columns of the same type, replacing their values.

    The conversion runs over an array of the columns. Repeating the expression per column would generate
    a method too large for the JVM to compile, which runs slower and takes longer to plan.
    """
    if not columns:
        return df
    converted = df.withColumn("_converted", transform(array(*columns), convert))
    return converted.withColumns(
        {name: expr(f"_converted[{i}]") for i, name in enumerate(columns)}
    ).drop("_converted")


def coerce_columns(
    raw: DataFrame,
    types: Mapping[str, DataType],
    missing: Sequence[str] = text.MISSING_TOKENS,
) -> DataFrame:
    """Coerce raw text columns to string, double, int, boolean or date. Columns not in ``types`` pass through.

    Unparseable values become null, or false for booleans; see :mod:`skyledger.functions.text`.
    """
    numeric_columns = [
        name for name, dtype in types.items() if dtype in (DOUBLE, INT, BOOLEAN)
    ]
    string_exprs = {
        name: _coerce_string(name, tuple(missing))
        for name, dtype in types.items()
        if dtype == STRING
    }
    date_exprs = {
        name: text.to_date(col(name)) for name, dtype in types.items() if dtype == DATE
    }
    downcasts = {
        name: _NUMBER_CONVERTERS[dtype](col(name))
        for name, dtype in types.items()
        if dtype in _NUMBER_CONVERTERS
    }
    return map_columns(
        raw.withColumns(string_exprs | date_exprs), numeric_columns, text.to_number
    ).withColumns(downcasts)


@cache
def _coerce_string(name: str, missing: tuple[str, ...]) -> Column:
    return text.to_string(col(name), missing)

"""Small DataFrames built from in-memory values on the driver."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def literal_table(
    spark: SparkSession, schema: StructType, rows: Iterable[Sequence[object]] = ()
) -> DataFrame:
    """Create a DataFrame whose size is known to the optimizer. Using Arrow avoids starting Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )

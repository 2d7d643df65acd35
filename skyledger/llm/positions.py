"""Consecutive row numbering within groups that may be too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    xxhash64,
)

from skyledger.sources.scratch import materialize


def with_positions(
    df: DataFrame, group_col: str, key_cols: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add ``output_col``, a consecutive zero-based row number within each non-null ``group_col`` value.

    Rows are ordered by the hash of ``key_cols``, giving a deterministic pseudorandom order. They are range
    partitioned into roughly equal partitions, numbered locally, and offset by the group's row count in the
    preceding partitions. The input partition ID breaks ties, so duplicate keys are also spread across tasks.
    The result does not depend on the range boundaries.
    """
    keyed_df = df.select(
        struct("*").alias("row"),
        col(group_col).alias("group"),
        struct(xxhash64(*key_cols), *key_cols, spark_partition_id()).alias("order"),
    )
    sorted_df = (
        keyed_df.repartitionByRange("group", "order")
        .sortWithinPartitions("group", "order")
        .drop("order")
    )
    # Range boundaries are sampled, so materialize the partitions before counting their rows.
    id_cols = {"slice": spark_partition_id(), "serial": monotonically_increasing_id()}
    partitioned_df = materialize(sorted_df.withColumns(id_cols))

    sizes_df = partitioned_df.groupBy("group", "slice").agg(
        count("*").alias("size"), F.min("serial").alias("first")
    )
    preceding_count = F.sum("size").over(
        Window.partitionBy("group").orderBy("slice")
    ) - col("size")
    offsets_df = materialize(
        sizes_df.select(
            "group", "slice", (preceding_count - col("first")).alias("shift")
        )
    )
    row = col("row").withField(output_col, col("serial") + col("shift"))
    return (
        partitioned_df.join(offsets_df, ["group", "slice"])
        .select(row.alias("row"))
        .select("row.*")
    )

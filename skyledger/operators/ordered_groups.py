"""Window operations over ordered groups, including skewed groups too large for a single task."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    last,
    lit,
    max_by,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from skyledger.sources.scratch import materialize

MAX_GROUP_ROWS = 1_000_000
_PROBES_PER_FULL_GROUP = 200


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by non-null ``keys`` and sorted ascending by ``order``, with no ties within a group.

    A normal group is a single window partition. A skewed group is range-partitioned into slices that
    are processed in parallel. A one-row summary per slice carries values across slice boundaries, so
    the result is identical to that of a regular window.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    sliced: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        max_group_rows: int = MAX_GROUP_ROWS,
        sized_by: DataFrame | None = None,
    ) -> OrderedGroups:
        """Detect groups whose size approaches ``max_group_rows`` and split them into slices.

        This scans the keys of ``df``, or of ``sized_by``, an optional superset that is cheaper to compute.
        """
        # Group sizes are estimated from a sample. They affect only the partitioning, not the result.
        sample_fraction = min(1.0, _PROBES_PER_FULL_GROUP / max_group_rows)
        sampled_keys = (
            (df if sized_by is None else sized_by)
            .select(*keys)
            .sample(sample_fraction, seed=0)
        )
        group_sizes = sampled_keys.groupBy(*keys).agg(
            (count("*") / sample_fraction).alias("_size")
        )
        skewed_groups = group_sizes.filter(col("_size") > max_group_rows / 2)
        skewed_row_count = skewed_groups.agg(F.sum("_size")).first()[0]
        # Sorting by a hash first distinguishes groups by one number instead of by all their key columns.
        df = df.withColumn("_group", xxhash64(*keys))
        if not skewed_row_count:
            return cls(df, keys, order)

        skewed_keys = materialize(skewed_groups.select(*keys))
        num_slices = math.ceil(4 * skewed_row_count / max_group_rows)
        repartitioned_df = df.join(
            skewed_keys, list(keys), "left_semi"
        ).repartitionByRange(num_slices, *keys, *order)
        sliced_df = materialize(
            repartitioned_df.withColumn("_slice", spark_partition_id())
        )
        unsliced_df = df.join(skewed_keys, list(keys), "left_anti").withColumn(
            "_slice", lit(-1)
        )
        return cls(unsliced_df.unionByName(sliced_df), keys, order, sliced=True)

    def with_column(self, name: str, value: Column) -> OrderedGroups:
        """Add a column that depends only on the current row."""
        return replace(self, rows=self.rows.withColumn(name, value))

    def with_previous(self, name: str, value: Column) -> OrderedGroups:
        """Add the last non-null ``value`` from the preceding rows in the same group."""
        preceding_rows = self._in_slice().rowsBetween(Window.unboundedPreceding, -1)
        df = self.rows.withColumn(
            name, last(value, ignorenulls=True).over(preceding_rows)
        )
        if self.sliced:
            last_in_slice = max_by(value, when(value.isNotNull(), struct(*self.order)))
            df = self._with_carry(df, last_in_slice, last("_summary", ignorenulls=True))
            df = df.withColumn(name, coalesce(name, "_carry")).drop("_carry")
        return replace(self, rows=df)

    def with_position(self, name: str) -> OrderedGroups:
        """Add a 1-based row number within each group."""
        df = self.rows.withColumn(
            name, row_number().over(self._in_slice()).cast("long")
        )
        if self.sliced:
            df = self._with_carry(df, count("*"), F.sum("_summary"))
            df = df.withColumn(name, col(name) + zeroifnull("_carry")).drop("_carry")
        return replace(self, rows=df)

    def _in_slice(self) -> WindowSpec:
        group_cols = ["_group", *self.keys]
        return Window.partitionBy(
            [*group_cols, "_slice"] if self.sliced else group_cols
        ).orderBy(*self.order)

    def _with_carry(
        self, df: DataFrame, summary_expr: Column, carry_expr: Column
    ) -> DataFrame:
        """Add ``_carry`` by applying ``carry_expr`` to the ``_summary`` values of the group's preceding slices."""
        slice_key = [*self.keys, "_slice"]
        summaries = (
            self.rows.filter("_slice >= 0")
            .groupBy(*slice_key)
            .agg(summary_expr.alias("_summary"))
        )
        preceding_slices = (
            Window.partitionBy(*self.keys)
            .orderBy("_slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carry_df = materialize(
            summaries.select(
                *slice_key, carry_expr.over(preceding_slices).alias("_carry")
            )
        )
        return df.join(carry_df, slice_key, "left")


def run_id(keys: Sequence[str], sequence_col: Column) -> Column:
    """Return an ID for each run of consecutive integers in ``sequence_col`` per key (gaps and islands).

    Intended for tables with one row per key and hour or day, where the date range bounds the group size.
    """
    return sequence_col - row_number().over(
        Window.partitionBy(*keys).orderBy(sequence_col)
    )

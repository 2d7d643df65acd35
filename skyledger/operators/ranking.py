"""Top-N ranking and pagination. Every sort order must break all ties so that results are deterministic."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc, col, desc, lit, row_number

Order = Sequence[Column | str]


class SortKey(NamedTuple):
    """A sort column for cursor pagination. Its values must not be null."""

    column: str
    descending: bool = False


def top_n(df: DataFrame, order_by: Order, limit: int, offset: int = 0) -> DataFrame:
    """Skip ``offset`` rows and return the next ``limit``, with a leading ``rank_no`` column starting at 1.

    Each task keeps only its top rows, so at most ``limit`` rows are numbered in a single partition.
    """
    if limit < 0 or offset < 0:
        raise ValueError("limit and offset cannot be negative")
    top_df = df.orderBy(*order_by).offset(offset).limit(limit)
    return top_df.select(
        row_number().over(Window.orderBy(*order_by)).alias("rank_no"), "*"
    )


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a leading per-group ``rank_no`` column."""
    rank_no = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.select(rank_no.alias("rank_no"), "*").filter(col("rank_no") <= limit)


def page_by_offset(
    df: DataFrame, order_by: Order, offset: int, limit: int, total: str
) -> DataFrame:
    """Return one page, with the overall ``rank_no`` and the total row count in the column named by ``total``.

    The cost grows with the offset; use :func:`page_by_cursor` for deep pagination of a fact table.
    """
    overall_rank = col("rank_no").cast("long") + offset
    return top_n(df, order_by, limit, offset).withColumns(
        {"rank_no": overall_rank, total: df.groupBy().count().scalar()}
    )


def page_by_cursor(
    df: DataFrame,
    sort_keys: Sequence[SortKey],
    cursor: Sequence[object] | None,
    limit: int,
) -> DataFrame:
    """Return the page strictly after the key values in ``cursor``, with a leading ``page_position`` column.

    If ``cursor`` is None, return the first page.
    """
    if cursor is not None:
        is_after_cursor = lit(False)
        for key, value in reversed(list(zip(sort_keys, cursor, strict=True))):
            column = col(key.column)
            is_after_cursor = (column < value if key.descending else column > value) | (
                (column == value) & is_after_cursor
            )
        df = df.filter(is_after_cursor)
    order_by = [
        desc(key.column) if key.descending else asc(key.column) for key in sort_keys
    ]
    return top_n(df, order_by, limit).withColumnRenamed("rank_no", "page_position")

"""Deduplication, insert-if-absent and upsert operators, since Parquet does not enforce unique keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, xxhash64

from skyledger.sources.scratch import materialize

# The hash comes first so that sorting by identity usually compares one number instead of the full key.
IDENTITY = ["_identity_hash", "_identity"]


def keep_first(
    df: DataFrame, key_cols: Sequence[Column | str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate on ``key_cols``, keeping the first row according to ``order_by``.

    Spark applies the one-row-per-key limit within each input partition before the shuffle, so a
    key with millions of duplicates shuffles only one row per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def with_identity(
    df: DataFrame, key_cols: Sequence[str], lineage_cols: Sequence[str] = ()
) -> DataFrame:
    """Add the :data:`IDENTITY` columns, which match if and only if two rows represent the same record.

    As with a SQL unique constraint, a key containing a null never equals another key. Such a row is
    identified by ``lineage_cols``, which record its source, so it still matches itself.
    """
    has_null_key = " OR ".join(f"{column} IS NULL" for column in key_cols)
    identity = struct(
        *key_cols,
        *(
            expr(f"if({has_null_key}, {column}, NULL) AS {column}")
            for column in lineage_cols
        ),
    )
    return df.withColumns(
        dict(zip(IDENTITY, (xxhash64(identity), identity), strict=True))
    )


def rows_to_insert(
    batch_df: DataFrame,
    existing_df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[Column | str],
    lineage_cols: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate ``batch_df`` and return the rows whose keys are not in ``existing_df``.

    The first row per key according to ``order_by`` is kept. Once the result is appended, repeating
    the call returns no rows. Nullable keys require ``lineage_cols``.
    """
    deduplicated_df = keep_first(
        with_identity(batch_df, key_cols, lineage_cols), IDENTITY, order_by
    )
    existing_keys = (
        with_identity(existing_df, key_cols, lineage_cols).select(*IDENTITY).distinct()
    )
    return deduplicated_df.join(existing_keys, IDENTITY, "left_anti").drop(*IDENTITY)


def prefilter_by_key_hash(
    df: DataFrame, key_hash: Column, lookup_hashes: DataFrame
) -> DataFrame:
    """Keep rows whose ``key_hash`` is in ``lookup_hashes``, to reduce a wide table before exact matching.

    If the distinct ``lookup_hashes`` are small enough to broadcast, the table is filtered during
    the scan. Hash collisions only add a few false positives.
    """
    return df.join(
        materialize(lookup_hashes.toDF("_wanted")),
        key_hash == col("_wanted"),
        "left_semi",
    )


def upsert(
    existing_df: DataFrame,
    changes_df: DataFrame,
    key_cols: Sequence[str],
    update_cols: Sequence[str],
) -> DataFrame:
    """Return ``existing_df`` with ``changes_df`` upserted, updating only ``update_cols`` in matched rows.

    Other columns keep their existing values, including nulls. Both inputs must be unique on ``key_cols``.
    """
    old_df = existing_df.withColumn("_stored", lit(True)).alias("old")
    new_df = (
        changes_df.to(existing_df.schema).withColumn("_changed", lit(True)).alias("new")
    )
    merge_exprs = [
        f"if({'_changed' if column in update_cols else '_stored IS NULL'}, new.{column}, old.{column}) AS {column}"
        for column in existing_df.columns
        if column not in key_cols
    ]
    return (
        old_df.join(new_df, list(key_cols), "full_outer")
        .selectExpr(*key_cols, *merge_exprs)
        .select(existing_df.columns)
    )


def with_membership(
    df: DataFrame, name: str, value: Column, lookup_df: DataFrame
) -> DataFrame:
    """Add a boolean column ``name`` indicating whether ``value`` is in ``lookup_df``.

    ``lookup_df`` must have a single column of distinct values.
    """
    joined_df = df.join(lookup_df.toDF("_member"), value == col("_member"), "left")
    return joined_df.withColumn(name, expr("_member IS NOT NULL")).drop("_member")

"""Helpers for reading a corpus, building row keys, and selecting and sampling rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from skyledger.llm.expressions import unit_hash
from skyledger.sources.literals import literal_table
from skyledger.sources.scratch import materialize


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    """Read the documents table under ``root``: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{root}/documents.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column, replacing nulls with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8("text"), lit("")).alias("text")


def fold_id(n_folds: int) -> Column:
    """Return a zero-based fold id: the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``. Null for a null id."""
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds


def row_key() -> Column:
    """Build a compact, non-null key whose text hash distinguishes rows with duplicate or null ids."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("row_key")


def select_one_row_per_key(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one full row for each :func:`row_key` in ``keys_df``, breaking ties on the non-text columns."""
    tiebreaker = to_json(col("doc").dropFields("text"))
    # The join keys must have identical types, or the join casts this one and shuffles the texts a second time.
    join_key = row_key().cast(keys_df.schema["row_key"].dataType).alias("row_key")
    deduped_df = (
        docs.select(join_key, struct("*").alias("doc"))
        .groupBy("row_key")
        .agg(min_by("doc", tiebreaker))
    )
    return (
        deduped_df.toDF("row_key", "doc")
        .join(keys_df, "row_key", "left_semi")
        .select("doc.*")
    )


def training_sample(docs: DataFrame, labels_df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` distinct (``label``, ``text``) pairs, joining labels to documents on ``doc_id``.

    The sample is roughly balanced by label, with rare labels contributing all their rows. Sampling is based
    on ids only and is independent of partitioning. Rows with a null id, label or text are excluded.
    """
    valid_labels_df = labels_df.select("doc_id", "label").dropna().distinct()
    counts_df = valid_labels_df.groupBy("label").count()
    label_counts = counts_df.take(max_rows + 1)
    if len(label_counts) > max_rows:
        raise ValueError(f"A sample of {max_rows} rows cannot hold every label")
    sampled_ids_df = (
        valid_labels_df.join(
            broadcast(literal_table(docs.sparkSession, counts_df.schema, label_counts)),
            "label",
        )
        .orderBy(unit_hash("doc_id") * col("count"), "doc_id", "label")
        .limit(max_rows)
    )
    texts_df = (
        docs.select("doc_id", "text").dropna().join(broadcast(sampled_ids_df), "doc_id")
    )
    return materialize(
        texts_df.groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .drop("doc_id")
        .distinct()
    )

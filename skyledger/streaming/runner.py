"""Helpers for streaming files from a landing directory and starting queries that write to a warehouse."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from skyledger.sources.files import stream_reader
from skyledger.sources.scratch import scratch_scope
from skyledger.sources.warehouse import Warehouse


def stream_folder(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int = 1000
) -> DataFrame:
    """Recursively read the Parquet files under ``path`` as a stream with the given schema."""
    return stream_reader(spark, schema, files_per_batch).parquet(
        path, recursiveFileLookup=True
    )


def start(
    stream_df: DataFrame,
    on_batch: Callable[[DataFrame, int], object],
    warehouse: Warehouse,
    checkpoint_name: str,
    interval: str | None,
    output_mode: str = "append",
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Call ``on_batch`` for each micro-batch, every ``interval`` or, if unset, until all available input is processed.

    ``state_partitions`` sets an aggregation's state store partition count on its first run. Rows are partially
    aggregated before they reach the store, so it needs far fewer partitions than the session's other shuffles.
    When it is set, the query runs in a cloned session and is not listed in the original's ``spark.streams``.
    """
    spark = stream_df.sparkSession

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            on_batch(batch, batch_id)

    return (
        (
            stream_df
            if state_partitions is None
            else _with_shuffle_partitions(stream_df, state_partitions)
        )
        .writeStream.outputMode(output_mode)
        .foreachBatch(run_batch)
        .option("checkpointLocation", warehouse.path("_checkpoints", checkpoint_name))
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
        .start()
    )


def _with_shuffle_partitions(stream_df: DataFrame, num_partitions: int) -> DataFrame:
    """Return the stream in a cloned session with the given number of shuffle partitions.

    Spark has no per-query option for this setting, and it must not affect other jobs.
    """
    spark = stream_df.sparkSession
    view_name = f"stream_{uuid.uuid4().hex}"
    stream_df.createTempView(view_name)
    try:
        cloned_session = SparkSession(
            spark.sparkContext, spark._jsparkSession.cloneSession()
        )
        cloned_session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        return cloned_session.readStream.table(view_name)
    finally:
        spark.catalog.dropTempView(view_name)

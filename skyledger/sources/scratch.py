"""Scratch space for intermediate results, kept on shared storage to survive executor loss."""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from skyledger.sources import files

_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "made_in_scope", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``).

    If none is set, a local session falls back to a temporary directory that is removed on exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="skyledger-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession) -> str:
    """Return a unique scratch path, which is deleted when the enclosing :func:`scratch_scope` exits."""
    folder = f"{shared_folder(spark)}/skyledger-{spark.sparkContext.applicationId}/{uuid.uuid4().hex}"
    tracked_folders = _scoped_folders.get()
    if tracked_folders is not None:
        tracked_folders.append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Track the folders allocated by :func:`new_folder` within the block and delete them on exit.

    Folders allocated outside any scope are kept, because a DataFrame returned to the caller may read them.
    """
    tracked_folders: list[str] = []
    token = _scoped_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in tracked_folders:
            file_system, path = files.resolve(spark, folder)
            file_system.delete(path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to scratch space as Parquet and read it back, so it is computed only once.

    This truncates the lineage and gives the optimizer accurate size statistics. A join broadcasts the
    result only if it is within the broadcast threshold; otherwise both sides are reshuffled, which
    allows adaptive query execution (AQE) to split skewed partitions.
    """
    spark = df.sparkSession
    folder = new_folder(spark)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def fits_broadcast(materialized_df: DataFrame) -> bool:
    """Return whether the DataFrame's size is within the session's auto-broadcast join threshold."""
    size_bytes = (
        materialized_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return (
        size_bytes <= materialized_df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )

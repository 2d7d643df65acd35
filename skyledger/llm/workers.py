"""Helpers for running Python UDFs on executors over Arrow batches with bounded memory."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

import skyledger
from skyledger.sources import files
from skyledger.sources.scratch import shared_folder

# Size limit for the input converted to Python objects at a time.
_BLOCK_BYTES = 1 << 20

_applications_with_library: set[str] = set()


def apply_batch_udf(
    function: Callable[..., Iterable], result_type: str, *inputs: Column | str
) -> Column:
    """Apply ``function`` as an Arrow UDF. It takes one list of values per input column and returns one result per row."""
    _distribute_library(SparkSession.active())
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for block in _split_batch(batch):
                yield pa.array(
                    list(function(*(column.to_pylist() for column in block.flatten()))),
                    arrow_type,
                )

    # The UDF is deterministic. It is marked otherwise only to stop Spark re-evaluating it for a downstream filter.
    return arrow_udf(process_batches, spark_type).asNondeterministic()(struct(*inputs))


def apply_row_udf(
    function: Callable, result_type: str, *inputs: Column | str
) -> Column:
    """Apply ``function`` row by row as an Arrow UDF, passing one value per input column."""
    return apply_batch_udf(
        lambda *columns: map(function, *columns), result_type, *inputs
    )


def _split_batch(batch: pa.Array) -> Iterator[pa.Array]:
    if len(batch) <= 1 or batch.nbytes <= _BLOCK_BYTES:
        yield batch
    else:
        yield from _split_batch(batch[: len(batch) // 2])
        yield from _split_batch(batch[len(batch) // 2 :])


def _distribute_library(spark: SparkSession) -> None:
    """Make this library importable on all executors, including those that join later."""
    sc = spark.sparkContext
    if sc.applicationId in _applications_with_library:
        return
    package_path = Path(skyledger.__file__).parent
    # If the package is not a directory, it was imported from an archive that Spark has already distributed.
    if package_path.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in package_path.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package_path.parent).as_posix(),
                    source.read_bytes(),
                )
        folder = files.qualify_path(
            spark, f"{shared_folder(spark)}/skyledger-{sc.applicationId}"
        )
        archive_path = f"{folder}/skyledger-{uuid.uuid4().hex}.zip"
        files.create(spark, archive_path, buffer.getvalue())
        sc.addPyFile(archive_path)
    _applications_with_library.add(sc.applicationId)

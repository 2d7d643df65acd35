"""File utilities built on the Hadoop FileSystem API, so they support any path Spark can read."""

from __future__ import annotations

import re
from datetime import UTC, datetime
from typing import Any, NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType


class FolderEntry(NamedTuple):
    """Metadata for a file or subfolder in a folder listing."""

    name: str
    path: str
    is_folder: bool
    size: int
    modified_at: datetime


def resolve(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` JVM objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = resolve(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its URI scheme."""
    file_system, hadoop_path = resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def is_hidden(name: str) -> bool:
    """Return whether Spark treats the file name as hidden and silently skips it."""
    return name.startswith(("_", "."))


def is_readable_name(name: str) -> bool:
    """Return whether Spark can read a file with this name. A colon is parsed as a URI scheme separator."""
    return not is_hidden(name) and ":" not in name


def list_folder(
    spark: SparkSession, folder: str, hidden: bool = False
) -> list[FolderEntry]:
    """List a folder's entries, sorted by name. Set ``hidden`` to include hidden entries."""
    file_system, hadoop_path = resolve(spark, folder)
    if not file_system.exists(hadoop_path):
        raise FileNotFoundError(f"No such folder: {folder}")
    entries = []
    for status in file_system.listStatus(hadoop_path):
        path = status.getPath().toString()
        name = path.rpartition("/")[2]
        if hidden or not is_hidden(name):
            modified_at = datetime.fromtimestamp(
                status.getModificationTime() / 1000, UTC
            ).replace(tzinfo=None)
            entries.append(
                FolderEntry(
                    name, path, status.isDirectory(), status.getLen(), modified_at
                )
            )
    return sorted(entries)


def glob(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths under a folder that match a glob pattern, fetched from the JVM in a single transfer."""
    file_system, hadoop_path = resolve(spark, f"{escape_glob(folder)}/{pattern}")
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        file_system.globStatus(hadoop_path)
    )
    return (
        getattr(spark._jvm, "scala.Predef")
        .genericWrapArray(paths)
        .mkString("\0")
        .split("\0")
        if paths
        else []
    )


def create(spark: SparkSession, path: str, content: bytes = b"") -> None:
    """Create a small file, failing if it already exists."""
    file_system, hadoop_path = resolve(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def first_line(spark: SparkSession, path: str) -> str:
    """Return the first non-blank line of a UTF-8 file without the BOM, or an empty string if there is none."""
    file_system, hadoop_path = resolve(spark, path)
    java_io = spark._jvm.java.io
    reader = java_io.BufferedReader(
        java_io.InputStreamReader(file_system.open(hadoop_path), "UTF-8")
    )
    try:
        line = next((line for line in iter(reader.readLine, None) if line.strip()), "")
    finally:
        reader.close()
    return line.removeprefix("\N{BYTE ORDER MARK}")


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark treats the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def stream_reader(
    spark: SparkSession, schema: StructType, files_per_batch: int
) -> DataStreamReader:
    """Return a stream reader that picks up new files regardless of their age.

    By default, Spark skips files more than a week older than the newest file it has seen.
    """
    return spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )

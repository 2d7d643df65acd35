"""Parquet tables with atomic writes.

Each write goes to a new numbered folder and is committed by creating its ``_SUCCESS`` marker::

    flights.parquet                                       base export with the initial rows (optional)
    flights/write=000001-append/flight_date=2025-02-03/
    flights/write=000002-replace/flight_date=2024-01-16/  supersedes all earlier rows for that date

Committed writes are never overwritten or deleted. A job that fails mid-write leaves the table unchanged,
and a DataFrame is a snapshot of the table at read time. Concurrent writers are not supported.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, monotonically_increasing_id
from pyspark.sql.types import StructType

from skyledger.sources import files
from skyledger.sources.literals import literal_table

_WRITE_NAME = re.compile(
    r".*/write=(?P<number>\d+)-(?P<kind>append|replace)(?:-(?P<label>[^/]+))?"
)
_MARKER = "_SUCCESS"
_MONTH = re.compile(r"\d{4}-(0[1-9]|1[0-2])")
_GREGORIAN_START = date(1582, 10, 15)
# The sentinel partition value for unpartitioned tables, and Spark's partition value for nulls.
_WHOLE_TABLE = ""
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and storage layout."""

    name: str
    schema: StructType
    partitioned_by: str | None = None
    """The date or ``yyyy-MM`` partition column. Filtering on it enables partition pruning."""
    serial: str | None = None
    """The surrogate key column. New rows get unique IDs above all existing ones, possibly with gaps."""
    backfill: Callable[[], dict[str, Column]] | None = None
    """Columns that loads write but the base export lacks; they are derived when the export is read."""


class _TableWrite(NamedTuple):
    number: int
    path: str
    replaces: bool
    label: str | None
    folders: dict[str, str]
    """Folder paths keyed by partition value."""


class Table:
    """A table that reads from all ``roots`` (ordered oldest first) and writes to the last one."""

    def __init__(
        self, spark: SparkSession, spec: TableSpec, roots: Sequence[str]
    ) -> None:
        self.spark = spark
        self.spec = spec
        self._export = f"{roots[0]}/{spec.name}.parquet"
        self._folders = [f"{root}/{spec.name}" for root in roots]

    def exists(self) -> bool:
        """Return whether the table has a base export or any committed write."""
        return files.exists(self.spark, self._export) or bool(self._newest_writes())

    def version(self) -> int:
        """Return the number of the latest committed write, or 0 if there is none."""
        return next((write.number for write in self._newest_writes()), 0)

    def latest_label(self) -> str | None:
        """Return the label of the most recent labeled write, if any."""
        return next(
            (write.label for write in self._newest_writes() if write.label), None
        )

    def read(self, months: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally filtered to ``yyyy-MM`` months. A missing table reads as empty."""
        if months is None:
            return self._open(lambda partition: True, lit(True))
        if malformed := [month for month in months if not _MONTH.fullmatch(month)]:
            raise ValueError(f"Months must be written yyyy-MM: {malformed}")
        return self._open(
            lambda partition: partition[:7] in months,
            _is_in_months(self.spec.partitioned_by, months),
        )

    def read_dates(
        self, dates: Collection[date], column: str | None = None
    ) -> DataFrame:
        """Read the current rows for ``dates``. The base export is filtered on the timestamp ``column``, if given."""
        iso_dates = {day.isoformat() for day in dates}
        return self._open(
            lambda value: value in iso_dates,
            is_on_dates(column or self.spec.partitioned_by, dates),
        )

    def changes_since(self, version: int) -> tuple[DataFrame, list[date]]:
        """Return the current rows written after the given :meth:`version`, and their partition dates."""
        changed, _ = _current_folders(
            write for write in self._newest_writes() if write.number > version
        )
        return self._scan(changed), sorted(
            map(date.fromisoformat, set(changed.values()) - {_NULL_PARTITION})
        )

    def append(self, rows: DataFrame, label: str | None = None) -> DataFrame:
        """Append the rows with new IDs and return them as written. Missing columns are filled with nulls.

        Empty input is a no-op. A ``label`` makes the call idempotent: if a write with that label is
        already committed, its rows are returned and nothing is appended.
        """
        if label and (
            committed := [
                write for write in self._newest_writes() if write.label == label
            ]
        ):
            return self._scan(committed[0].folders.values())
        return self._write(
            rows.drop(self.spec.serial) if self.spec.serial else rows, "append", label
        )

    def replace(
        self, rows: DataFrame, label: str | None = None, rebalance: bool = True
    ) -> DataFrame:
        """Replace the partitions present in ``rows``, or the whole table if unpartitioned; return the written rows.

        The ``rebalance`` shuffle can be skipped for rows read directly from a table in date order.
        """
        return self._write(rows, "replace", label, rebalance)

    def upsert(
        self,
        rows: DataFrame,
        key_columns: Sequence[str],
        dates: Collection[date] | None = None,
    ) -> DataFrame:
        """Replace existing rows that match ``rows`` on ``key_columns`` and insert the rest.

        ``dates`` must cover all input rows. Only those partitions are rewritten, and they are returned in full.
        """
        existing_df = self.read() if dates is None else self.read_dates(dates)
        unchanged_df = existing_df.join(
            rows.select(*key_columns), list(key_columns), "left_anti"
        )
        return self.replace(unchanged_df.unionByName(rows.to(self.spec.schema)))

    def compact(self, months: Collection[str] | None = None) -> None:
        """Compact the table, or the given months, into a single write so that reads open fewer files."""
        previous_label = next(
            (write.label for write in self._newest_writes() if write.replaces), None
        )
        self.replace(
            self.read(months if self.spec.partitioned_by else None), previous_label
        )

    def superseded_folders(self) -> list[str]:
        """List the folders superseded by later writes. They can be deleted once no running job reads them."""
        writes, superseded = self._newest_writes(), []
        active_folders = _current_folders(writes)[0].keys()
        for write in writes[1:]:
            folders = set(write.folders.values())
            superseded += (
                sorted(folders - active_folders)
                if folders & active_folders
                else [write.path]
            )
        return superseded

    def _newest_writes(self) -> list[_TableWrite]:
        """List the committed writes across all roots, newest first."""
        return [
            write
            for folder in reversed(self._folders)
            for write in self._complete_writes(folder)
        ]

    def _complete_writes(self, folder: str) -> list[_TableWrite]:
        """List a folder's committed writes and their partitions with a single glob."""
        children_by_write = defaultdict(list)
        for path in files.glob(self.spark, folder, f"write=*/{{{_MARKER},*=*}}"):
            write_path, _, child = path.rpartition("/")
            children_by_write[write_path].append(child)
        writes = [
            _TableWrite(
                int(m["number"]),
                path,
                m["kind"] == "replace",
                m["label"],
                self._partitions(path, children),
            )
            for path, children in children_by_write.items()
            if _MARKER in children and (m := _WRITE_NAME.fullmatch(path))
        ]
        return sorted(writes, key=lambda write: -write.number)

    def _partitions(self, write_folder: str, children: Iterable[str]) -> dict[str, str]:
        if not self.spec.partitioned_by:
            return {_WHOLE_TABLE: write_folder}
        prefix = f"{self.spec.partitioned_by}="
        names = sorted(set(children) - {_MARKER})
        if not all(name.startswith(prefix) for name in names):
            raise ValueError(
                f"{write_folder} is not partitioned by {self.spec.partitioned_by}"
            )
        return {name.removeprefix(prefix): f"{write_folder}/{name}" for name in names}

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        """Read the folders, using the table folder as ``basePath`` to enable partition discovery and pruning."""
        depth = 2 if self.spec.partitioned_by else 1
        paths_by_base = defaultdict(list)
        for folder in folders:
            paths_by_base[folder.rsplit("/", depth)[0]].append(
                files.escape_glob(folder)
            )
        dfs = [
            self.spark.read.schema(self.spec.schema)
            .option("basePath", base_path)
            .parquet(*paths)
            for base_path, paths in paths_by_base.items()
        ]
        if not dfs:
            return literal_table(self.spark, self.spec.schema)
        return reduce(DataFrame.union, dfs).selectExpr(*self.spec.schema.names)

    def _open(
        self, partition_filter: Callable[[str], bool], export_filter: Column
    ) -> DataFrame:
        active_folders, replaced_partitions = _current_folders(self._newest_writes())
        folders = [
            folder
            for folder, partition in active_folders.items()
            if partition_filter(partition)
        ]
        if _WHOLE_TABLE in replaced_partitions or not files.exists(
            self.spark, self._export
        ):
            return self._scan(folders)
        export_df = self.spark.read.schema(self.spec.schema).parquet(
            files.escape_glob(self._export)
        )
        export_df = export_df.filter(export_filter)
        if replaced_partitions:
            export_df = export_df.filter(
                ~_is_in_partitions(self.spec.partitioned_by, replaced_partitions)
            )
        if self.spec.backfill:
            export_df = export_df.withColumns(self.spec.backfill())
        return export_df.unionByName(self._scan(folders)) if folders else export_df

    def _write(
        self, rows: DataFrame, mode: str, label: str | None, rebalance: bool = True
    ) -> DataFrame:
        write_paths = (
            path
            for folder in self._folders
            for path in files.glob(self.spark, folder, "write=*")
        )
        next_version = 1 + max(
            (int(m["number"]) for m in map(_WRITE_NAME.fullmatch, write_paths) if m),
            default=0,
        )
        folder = f"{self._folders[-1]}/write={next_version:06d}-{mode}" + (
            f"-{label}" if label else ""
        )
        rows = rows.to(self.spec.schema)
        partition_cols = [self.spec.partitioned_by] if self.spec.partitioned_by else []
        if rebalance:
            # Coalesce small partitions and split large ones, so a skewed date is not written by a single task.
            rows = rows.hint("rebalance", *partition_cols)
        if id_col := self.spec.serial:
            new_id = monotonically_increasing_id() + (self._highest_serial() + 1)
            rows = rows.withColumn(id_col, coalesce(id_col, new_id))
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )
        writer.parquet(folder, partitionBy=partition_cols)

        folders = files.glob(self.spark, folder, "*=*") if partition_cols else [folder]
        written_df = self._scan(folders)
        if mode == "append" and (
            not folders if partition_cols else written_df.isEmpty()
        ):
            # Safe to delete: the folder was just created and has no commit marker, so no reader has seen it.
            file_system, path = files.resolve(self.spark, folder)
            file_system.delete(path, True)
            return self._scan([])
        files.create(self.spark, f"{folder}/{_MARKER}")
        return written_df

    def _highest_serial(self) -> int:
        """Return the maximum ID. IDs only increase, so data before the latest append can usually be skipped."""
        max_id_expr = F.max(self.spec.serial)
        recent_folders: list[str] = []
        for write in self._newest_writes():
            recent_folders += write.folders.values()
            if write.folders and not write.replaces:
                if (
                    max_id := self._scan(recent_folders).agg(max_id_expr).first()[0]
                ) is not None:
                    return max_id
                break
        return self.read().agg(max_id_expr).first()[0] or 0


def _current_folders(
    writes_newest_first: Iterable[_TableWrite],
) -> tuple[dict[str, str], set[str]]:
    """Return the partition value of each non-superseded folder, and the set of partitions ever replaced."""
    active, replaced = {}, set()
    for write in writes_newest_first:
        active |= {
            folder: partition
            for partition, folder in write.folders.items()
            if partition not in replaced
        }
        if write.replaces:
            replaced |= write.folders.keys()
    return active, replaced


def distinct_dates(rows: DataFrame, column: str) -> list[date]:
    """Collect the distinct non-null dates in a column. The result is bounded by the date range, not the row count."""
    return [
        row[0] for row in rows.select(column).distinct().collect() if row[0] is not None
    ]


def rows_per_date(rows: DataFrame, column: str) -> dict[date, int]:
    """Count the rows for each of the :func:`distinct_dates` in a column."""
    return {
        day: count
        for day, count in rows.groupBy(column).count().collect()
        if day is not None
    }


def is_on_dates(column: str, dates: Collection[date]) -> Column:
    """Build a filter matching a date or timestamp column to ``dates``, in a form that allows predicate pushdown."""
    if not dates:
        return lit(False)
    if min(dates) < _GREGORIAN_START:
        # Avoid pushdown: it rebases dates to the hybrid Julian/Gregorian calendar, which skips ten days.
        return (
            col(column)
            .cast("date")
            .cast("string")
            .isin([day.isoformat() for day in dates])
        )
    date_literals = [f"DATE '{day}'" for day in sorted(dates)]
    range_predicate = (
        f"{column} >= {date_literals[0]} AND {column} < {date_literals[-1]} + 1"
    )
    return expr(f"{range_predicate} AND date({column}) IN ({', '.join(date_literals)})")


def _is_in_months(column: str, months: Collection[str]) -> Column:
    """Build a month filter from date ranges, so it can be checked against Parquet min/max statistics."""
    ranges = [
        f"({column} >= DATE '{month}' AND {column} <= last_day(DATE '{month}'))"
        for month in sorted(months)
    ]
    return expr(" OR ".join(ranges) or "false")


def _is_in_partitions(column: str, partitions: Collection[str]) -> Column:
    date_literals = (
        ", ".join(
            f"DATE '{day}'" for day in sorted(partitions) if day != _NULL_PARTITION
        )
        or "NULL"
    )
    return expr(
        f"if({column} IS NULL, {_NULL_PARTITION in partitions}, ({column} IN ({date_literals})) IS TRUE)"
    )

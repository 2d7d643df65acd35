"""Readers for the three raw feeds in the landing folder::

    airports.dat      the airport list: headerless, 14 quoted fields
    *.csv             on-time flight files, each with its own header
    weather/*.csv     station readings, each with its own header

Anything else is ignored. A *delivery* is a single file, or a folder of part files read in name order as
one file. Each delivery is loaded once, so give it its final name only after it is fully written.

Spark cannot read files whose names start with ``_`` or ``.`` or contain a colon. Land these under the name
returned by :func:`encode_file_name`; the pipeline still identifies them by their original name. Without
encoding, a flight file is reported as unreadable and stays pending, and a station file raises an error.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, lower, substring, when
from pyspark.sql.types import BinaryType, TimestampType

from skyledger.schemas import (
    BIGINT,
    FLIGHT_FIELDS,
    LANDED_FILES,
    LINEAGE,
    STRING,
    WEATHER_FIELDS,
    struct,
)
from skyledger.sources import files, text_files
from skyledger.sources.literals import literal_table

log = logging.getLogger(__name__)

AIRPORT_FILE = "airports.dat"
WEATHER_FOLDER = "weather"
_CSV_SUFFIX = ".csv"
_NON_FLIGHT_SUBSTRING = "airport"
_ESCAPED_CODES = "5F|2E|3A|2F|25"
_BINARY_FILE_SCHEMA = struct(
    path=STRING, modificationTime=TimestampType(), length=BIGINT, content=BinaryType()
)

Transform = Callable[[DataFrame], DataFrame]


def is_flight_file(file_name: Column) -> Column:
    """Match flight file names: those that end in lowercase ``.csv`` and do not contain "airport" in any case."""
    return file_name.endswith(_CSV_SUFFIX) & ~lower(file_name).contains(
        _NON_FLIGHT_SUBSTRING
    )


def flight_file_rows(df: DataFrame) -> DataFrame:
    """Filter to rows whose ``file_name`` identifies a flight file."""
    return df.filter(is_flight_file(col("file_name")))


def encode_file_name(file_name: str) -> str:
    """Percent-encode characters that make a name unreadable to Spark: ``_late.csv`` becomes ``%5Flate.csv``."""
    return re.sub(
        rf"^[_.]|[:/]|%(?={_ESCAPED_CODES})",
        lambda match: f"%{ord(match[0]):02X}",
        file_name,
    )


def _decode_file_name(encoded_name: str) -> str:
    decoded = re.sub(
        f"%({_ESCAPED_CODES})", lambda match: chr(int(match[1], 16)), encoded_name
    )
    return decoded if encode_file_name(decoded) == encoded_name else encoded_name


class FlightFile(NamedTuple):
    """A flight file. ``headers`` is empty if the file is empty or Spark cannot read its name."""

    name: str
    headers: text_files.Headers
    """The header of each part file, keyed by path and ordered by name."""

    @property
    def absent_fields(self) -> list[str]:
        """The fields missing from at least one part file, sorted alphabetically."""
        missing_per_part = (
            text_files.absent_fields(header, FLIGHT_FIELDS)
            for header in self.headers.values()
        )
        return sorted(set().union(*missing_per_part))


@dataclass(frozen=True)
class Landing:
    """Reads a landing folder into the raw feed tables. All values are kept as unmodified strings."""

    spark: SparkSession
    folder: str
    row_number_field: str | None = None
    """The lowercase name of a source column that holds unique row numbers within each flight file."""
    multiline: bool = False
    """Allow line breaks in quoted values. Such files are not splittable, so deliver large ones as part files."""

    def has(self, name: str) -> bool:
        """Return whether the landing folder contains a file or folder with this name."""
        return files.exists(self.spark, f"{self.folder}/{name}")

    def listing(self) -> DataFrame:
        """Return one row per delivery: ``file_name``, ``landed_at`` and, for readable CSV files, ``header_names``."""
        entries = {
            name: e
            for name, e in self._entries().items()
            if not (name == WEATHER_FOLDER and e.is_folder)
        }
        csv_files = self._deliveries(
            {
                name: entry
                for name, entry in entries.items()
                if _CSV_SUFFIX in name.lower()
            }
        )
        first_headers = {
            name: next(iter(headers.values()), None) for name, headers in csv_files
        }
        rows = [
            (name, entry.modified_at, first_headers.get(name))
            for name, entry in entries.items()
        ]
        return literal_table(self.spark, LANDED_FILES, rows)

    def airport_feed(self) -> DataFrame:
        """Read the airport list as a zero-based ``line_num`` and ``line``, including blank lines."""
        path = files.qualify_path(self.spark, f"{self.folder}/{AIRPORT_FILE}")
        numbered_df = text_files.number_rows(
            text_files.scan_lines(self.spark, path), {path: AIRPORT_FILE}
        )
        return numbered_df.selectExpr("row_position AS line_num", "line")

    def flight_deliveries(
        self, skip: Collection[str] = (), only: Collection[str] | None = None
    ) -> list[FlightFile]:
        """List the flight files not in ``skip``, restricted to ``only`` if given.

        Logs a warning for each file that is empty, has an unreadable name or is missing columns.
        """
        entries = self._entries()
        names = (entries.keys() if only is None else entries.keys() & only) - set(skip)
        flight_names = sorted(
            name
            for name in names
            if name.endswith(_CSV_SUFFIX) and _NON_FLIGHT_SUBSTRING not in name.lower()
        )
        deliveries = self._deliveries({name: entries[name] for name in flight_names})
        for delivery in deliveries:
            if not delivery.headers:
                log.warning(
                    "%s is empty or has a name that Spark cannot read; it stays pending",
                    delivery.name,
                )
            elif missing_fields := delivery.absent_fields:
                log.warning(
                    "Columns missing from %s: %s",
                    delivery.name,
                    ", ".join(missing_fields),
                )
        return deliveries

    def flight_feed(
        self, skip: Collection[str] = (), fields: Sequence[str] = FLIGHT_FIELDS
    ) -> DataFrame:
        """Read the flight files not in ``skip`` as ``file_name``, ``row_num`` and ``fields``."""
        return self.read_flights(self.flight_deliveries(skip), fields)

    def read_flights(
        self,
        deliveries: Sequence[FlightFile],
        fields: Sequence[str] = FLIGHT_FIELDS,
        prepare: Transform | None = None,
    ) -> DataFrame:
        """Read deliveries as ``file_name``, ``row_num`` and ``fields``, optionally transformed by ``prepare``.

        Row numbering requires materializing the data. ``prepare`` runs before that, during the single scan
        of the source files, and must pass through every column that is not in ``fields``.
        """
        raw_df = self._scan_flights(deliveries, fields)
        return self._numbered(prepare(raw_df) if prepare else raw_df, deliveries)

    def first_flights_with(
        self, deliveries: Sequence[FlightFile], fields: Sequence[str]
    ) -> DataFrame:
        """Like :meth:`read_flights`, but deduplicate each file split on ``fields``, keeping the first row.

        Very little data is materialized. ``row_num`` preserves order but does not count the dropped rows.
        """
        grouped = self._scan_flights(deliveries, fields).groupBy(
            *text_files.SPLIT, *fields
        )
        return self._numbered(
            grouped.agg(*(F.min(name).alias(name) for name in ("_id", "_declared"))),
            deliveries,
        )

    def station_files(self) -> list[files.FolderEntry]:
        """The files and parts of station readings, named by their path in the weather folder. An unreadable raises."""
        folder = f"{self.folder}/{WEATHER_FOLDER}"
        entries = []
        for entry in files.list_folder(self.spark, folder, hidden=True):
            if entry.name.endswith(_CSV_SUFFIX):
                if not files.is_readable_name(entry.name):
                    raise ValueError(
                        f"Spark cannot read {entry.path}; land it as {encode_file_name(entry.name)}"
                    )
                parts = (
                    files.list_folder(self.spark, entry.path)
                    if entry.is_folder
                    else None
                )
                entries += (
                    [entry]
                    if parts is None
                    else [p._replace(name=f"{entry.name}/{p.name}") for p in parts]
                )
        return entries

    def weather_feed(
        self,
        stations: DataFrame | None = None,
        start_date: date | Column | None = None,
        end_date: date | Column | None = None,
        station_files: Sequence[files.FolderEntry] | None = None,
    ) -> DataFrame:
        """The station readings. ``reading_num`` is the files' own, or else follows the order of files and rows.

        Given ``stations`` (rows with a ``station_id``) or a span of days, only those readings leave the scan. A day
        may also be a column of ``stations``, which gives every station its own span. A file without the
        ``station`` and ``valid`` columns, such as a saved error page, raises.
        """
        entries = self.station_files() if station_files is None else station_files
        reading_date = substring("valid", 1, len("yyyy-MM-dd"))
        in_range = lit(True)
        if start_date is not None:
            in_range &= reading_date >= _date_to_string(start_date)
        if end_date is not None:
            in_range &= reading_date <= _date_to_string(end_date)
        df = self._scan_readings(entries)
        if stations is not None:
            df = df.join(
                stations, (col("station") == col("station_id")) & in_range, "left_semi"
            )
        return _with_reading_numbers(
            df.filter(in_range) if stations is None else df, entries
        ).drop(*LINEAGE)

    def ranked_readings(self, station_files: Sequence[files.FolderEntry]) -> DataFrame:
        """Read files like :meth:`weather_feed`, keeping ``source_file`` and ``source_row`` for global ordering."""
        return _with_reading_numbers(self._scan_readings(station_files), station_files)

    def station_days(self, station_files: Sequence[files.FolderEntry]) -> DataFrame:
        """Return the distinct ``file_name``, ``station`` and unparsed ``day`` combinations in the station files."""
        days_df = (
            self._scan_readings(station_files)
            .selectExpr("_path", "station", "left(valid, 10) AS day")
            .distinct()
        )
        return text_files.with_file_name(days_df, _names_by_path(station_files)).select(
            "file_name", "station", "day"
        )

    def stream_arrivals(self, files_per_batch: int, subfolder: str = "") -> DataFrame:
        """Stream the ``path`` of each new file without reading its contents."""
        reader = files.stream_reader(
            self.spark, _BINARY_FILE_SCHEMA, files_per_batch
        ).format("binaryFile")
        folder = files.escape_glob(f"{self.folder}/{subfolder}")
        return reader.load(
            folder, recursiveFileLookup=True, ignoreMissingFiles=True
        ).select("path")

    def delivery_names(self, paths: Iterable[str]) -> set[str]:
        """Return the delivery names for paths from :meth:`stream_arrivals`."""
        prefix = files.qualify_path(self.spark, self.folder).rstrip("/") + "/"
        return {
            _decode_file_name(path.removeprefix(prefix).partition("/")[0])
            for path in paths
        }

    def _entries(self) -> dict[str, files.FolderEntry]:
        """Return the landing folder's entries keyed by decoded name, excluding hidden non-CSV entries.

        If two entries decode to the same name, the readable one takes precedence.
        """
        all_entries = files.list_folder(self.spark, self.folder, hidden=True)
        entries = [
            e
            for e in all_entries
            if e.name.endswith(_CSV_SUFFIX) or not files.is_hidden(e.name)
        ]
        return {
            _decode_file_name(e.name): e
            for e in sorted(entries, key=lambda e: files.is_readable_name(e.name))
        }

    def _deliveries(self, entries: dict[str, files.FolderEntry]) -> list[FlightFile]:
        paths = {name: self._readable_parts(entry) for name, entry in entries.items()}
        headers = text_files.read_headers(
            self.spark, [path for parts in paths.values() for path in parts]
        )
        return [
            FlightFile(name, {p: headers[p] for p in parts if headers[p]})
            for name, parts in paths.items()
        ]

    def _readable_parts(self, entry: files.FolderEntry) -> list[str]:
        """Return all part paths, or none if any is unreadable, so a partial load is never marked complete."""
        parts = (
            files.list_folder(self.spark, entry.path) if entry.is_folder else [entry]
        )
        return (
            [part.path for part in parts]
            if all(files.is_readable_name(e.name) for e in (entry, *parts))
            else []
        )

    def _scan_flights(
        self, deliveries: Sequence[FlightFile], fields: Sequence[str]
    ) -> DataFrame:
        headers = {
            path: header
            for delivery in deliveries
            for path, header in delivery.headers.items()
        }
        row_number_fields = [self.row_number_field] if self.row_number_field else []
        raw_df = text_files.scan_csv(
            self.spark, headers, [*fields, *row_number_fields], self.multiline
        )
        source_row_num = (
            col(f"`{self.row_number_field}`") if row_number_fields else lit(None)
        )
        return raw_df.withColumn("_declared", source_row_num.try_cast("long")).drop(
            *row_number_fields
        )

    def _numbered(self, df: DataFrame, deliveries: Sequence[FlightFile]) -> DataFrame:
        numbered_df = text_files.number_rows(
            df, {path: name for name, headers in deliveries for path in headers}
        )
        data_columns = df.drop(*text_files.ORIGIN, "_declared").columns
        return numbered_df.selectExpr(
            "file_name", "coalesce(_declared, row_position) AS row_num", *data_columns
        )

    def _scan_readings(self, station_files: Sequence[files.FolderEntry]) -> DataFrame:
        headers = text_files.read_headers(
            self.spark, [file.path for file in station_files]
        )
        for path, header in headers.items():
            missing_fields = text_files.absent_fields(header, WEATHER_FIELDS)
            if "station" in missing_fields or "valid" in missing_fields:
                raise ValueError(f"Not a file of station readings: {path}")
            if missing_fields:
                log.warning(
                    "Columns missing from %s: %s", path, ", ".join(missing_fields)
                )
        return text_files.scan_csv(
            self.spark, headers, ("reading_num", *WEATHER_FIELDS), self.multiline
        )


def _date_to_string(day: date | Column) -> Column:
    return day.cast("string") if isinstance(day, Column) else lit(day.isoformat())


def _names_by_path(station_files: Sequence[files.FolderEntry]) -> dict[str, str]:
    return {file.path: file.name for file in station_files}


def _with_reading_numbers(
    df: DataFrame, station_files: Sequence[files.FolderEntry]
) -> DataFrame:
    source_reading_num = col("reading_num").try_cast("long")
    return text_files.number_rows(df, _names_by_path(station_files)).select(
        coalesce(source_reading_num, "scan_position").alias("reading_num"),
        *WEATHER_FIELDS,
        when(source_reading_num.isNull(), col("file_name")).alias("source_file"),
        coalesce(source_reading_num, "row_position").alias("source_row"),
    )

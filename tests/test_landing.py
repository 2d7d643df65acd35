"""Tests for reading the landing zone. All file contents, including malformed ones, are synthetic."""

from __future__ import annotations

import re
from datetime import date

import pytest
from skyledger.sources.landing import Landing, encode_file_name
from tests.support import write_landing_files, rows, settings, values


@pytest.fixture
def landing(spark, tmp_path) -> Landing:
    return Landing(spark, str(tmp_path))


def test_only_flight_files_are_read(landing, tmp_path):
    file_names = [
        "a.csv",
        "b.CSV",
        "Airport_x.csv",
        "a.csv.bak",
        "_partial.csv",
        "done.csv",
        "odd +%20[1].csv",
    ]
    write_landing_files(
        tmp_path,
        dict.fromkeys(file_names, "Origin\nAAA\n")
        | {"empty.csv": "", "header.csv": "Origin\n"},
    )
    assert values(landing.flight_feed(skip={"done.csv"}), "file_name") == [
        "a.csv",
        "odd +%20[1].csv",
    ]


def test_columns_are_mapped_by_header_and_raw_values_are_preserved(
    landing, tmp_path, caplog
):
    write_landing_files(
        tmp_path,
        {
            "a.csv": 'Origin,Dest,OriginCityName,Extra\n AAA ,NA,"Say ""hi"", Zoë",x\n"",,back\\,x\n',
            "b.csv": '\N{BYTE ORDER MARK}"DEST",CRSDepTime,origin,\r\nBBB,0005,CCC,\r\nDDD\r\n',
        },
    )
    assert rows(
        landing.flight_feed(),
        "file_name",
        "row_num",
        "origin",
        "dest",
        "origincityname",
        "crsdeptime",
    ) == [
        ("a.csv", 0, " AAA ", "NA", 'Say "hi", Zoë', None),
        ("a.csv", 1, None, None, "back\\", None),
        ("b.csv", 0, "CCC", "BBB", None, "0005"),
        ("b.csv", 1, None, "DDD", None, None),
    ]
    assert re.search("b.csv: .*flightdate", caplog.text)


def test_row_numbers_are_sequential_across_splits_and_part_files(
    spark, landing, tmp_path
):
    def make_numbered_csv(start: int, stop: int) -> str:
        return "Origin\n" + "".join(f"{number}\n" for number in range(start, stop))

    write_landing_files(
        tmp_path,
        {
            "a.csv": make_numbered_csv(0, 3000),
            "b.csv/part-1": make_numbered_csv(0, 900),
            "b.csv/part-2": make_numbered_csv(900, 2000),
        },
    )
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        feed_df = landing.flight_feed()
    assert feed_df.count() == 5000
    assert feed_df.filter("row_num != origin").isEmpty()


def test_row_number_field_is_used_when_present(spark, tmp_path):
    write_landing_files(
        tmp_path, {"a.csv": "Seq,Origin\n7,AAA\n9,BBB\n", "b.csv": "Origin\nCCC\n"}
    )
    feed_df = Landing(spark, str(tmp_path), row_number_field="seq").flight_feed()
    assert rows(feed_df, "origin", "row_num") == [("AAA", 7), ("BBB", 9), ("CCC", 0)]


def test_multiline_option_preserves_quoted_newlines(spark, tmp_path):
    write_landing_files(tmp_path, {"a.csv": 'Origin,Dest\n"A\nA",BBB\nCCC,DDD\n'})
    feed_df = Landing(spark, str(tmp_path), multiline=True).flight_feed()
    assert rows(feed_df, "row_num", "origin") == [(0, "A\nA"), (1, "CCC")]


def test_empty_directory_returns_no_rows_and_missing_directory_raises(
    spark, landing, tmp_path
):
    assert landing.flight_feed().count() == 0
    with pytest.raises(FileNotFoundError):
        Landing(spark, str(tmp_path / "nowhere")).flight_feed()


def test_observations_are_numbered_in_file_order(landing, tmp_path):
    write_landing_files(tmp_path / "weather", {"b.csv": "valid,station\nt3,KBBB\n"})
    write_landing_files(
        tmp_path / "weather", {"a.csv": "station,valid,tmpf\nKAAA,t1,M\nKAAA,t2, 5\n"}
    )
    assert rows(landing.weather_feed(), "reading_num", "station", "valid", "tmpf") == [
        (0, "KAAA", "t1", "M"),
        (1, "KAAA", "t2", " 5"),
        (2, "KBBB", "t3", None),
    ]


def test_malformed_station_file_raises(landing, tmp_path):
    write_landing_files(
        tmp_path / "weather", {"a.csv": "<html>Service unavailable</html>\n"}
    )
    with pytest.raises(ValueError, match="station readings"):
        landing.weather_feed()


def test_listing_returns_header_names_per_file(landing, tmp_path):
    write_landing_files(
        tmp_path,
        {
            "a.csv": 'Origin,"Dest"\n',
            "b.csv/part-0": "Dest\n",
            "readme.txt": "hello",
            "weather/a.csv": "",
        },
    )
    assert rows(landing.listing(), "file_name", "header_names") == [
        ("a.csv", ["Origin", "Dest"]),
        ("b.csv", ["Dest"]),
        ("readme.txt", None),
    ]


def test_file_names_unsupported_by_spark_round_trip_through_encoding(landing, tmp_path):
    file_names = [
        "%5Flate.csv",
        ".x.csv",
        "_late.csv",
        "a/b.csv",
        "ontime_10:00.csv",
        "é 100%.csv",
    ]
    write_landing_files(
        tmp_path, {encode_file_name(name): f"Origin\n{name}\n" for name in file_names}
    )
    assert rows(landing.flight_feed(), "file_name", "origin") == [
        (name, name) for name in file_names
    ]
    assert values(landing.listing(), "file_name") == file_names

"""Tests for validating raw folders and ingesting them into an archive. All data is synthetic."""

import os
from datetime import UTC, date, datetime

import pytest

from crivo.catalog import queries
from crivo.cli import main
from crivo.errors import DataQualityError, SetupError
from crivo.plans.quality.screening import validate_folder
from crivo.plans.zone.archiving import load_archive
from crivo.sources.archive import read_table
from crivo.sources.stored import read_published
from tests.support.files import STATION_HEADER, station_line, write_file
from tests.support.stops import SimulatedCrash, stop_at
from tests.support.tables import assert_same_rows, rows

PREAMBLE = [
    "REGIÃO:;SUL",
    "",
    "ESTAÇÃO:;Praça",
    "",
    "LATITUDE:;-23,5",
    "LONGITUDE:;-46,6",
    "",
    "",
]
SERVICES_HEADER = "Code,IsActive,Desc,Cate,Price,Cost\n"


def test_ingested_raw_files_are_queryable(spark, tmp_path):
    lines = [
        station_line("2024-02-29", "1,5", "20"),
        "2024-02-29;cut",
        station_line("2024/2/29", ",5", "23"),
    ]
    station_file = tmp_path / "weather/raw/M1_2024_02.csv.tmp"
    write_file(
        station_file, "\r\n".join([*PREAMBLE, STATION_HEADER, *lines]), "latin-1"
    )
    os.utime(station_file, (0, datetime(2024, 3, 10, 2, 30, tzinfo=UTC).timestamp()))
    write_file(
        tmp_path / "services/raw/a.csv",
        SERVICES_HEADER + 'côr,TRUE," a\r\nb",N/A,40,\nb,TRUE,,,muito,\n',
    )
    archive = str(tmp_path / "archive")
    assert (
        main(["ingest", str(tmp_path), archive, "--datasets", "weather", "services"])
        == 0
    )

    daily_df = queries()["weather_station_daily"](spark, archive)
    assert rows(daily_df)[0][:4] == ("M1", date(2024, 2, 29), 2.0, 21.5)
    catalog_df = queries()["station_catalog"](spark, archive)
    assert rows(catalog_df.select("station", "latitude", "longitude")) == [
        ("M1", -23.5, -46.6)
    ]
    assert rows(read_table(spark, archive, "weather_files").drop("file_id")) == [
        (
            "M1_2024_02.csv.tmp",
            "M1",
            datetime(2024, 3, 10, 2, 30),
            PREAMBLE,
            STATION_HEADER,
        )
    ]
    assert_same_rows(
        read_table(spark, archive, "weather_readings").select("line_no"), [(10,), (12,)]
    )
    assert rows(read_table(spark, archive, "salon_services")) == [
        ("côr", True, " a\r\nb", "N/A", 40, None),
    ]
    assert_same_rows(
        spark.read.parquet(f"{archive}/quarantine").select(
            "dataset", "reason", "content"
        ),
        [
            ("weather", "OTHER_WIDTH", "2024-02-29;cut"),
            ("services", "BAD_VALUE", "b,TRUE,,,muito,"),
        ],
    )


def test_empty_station_file_gets_metadata_row(spark, tmp_path):
    write_file(tmp_path / "weather/raw/M7_2024.csv", "")
    archive = str(tmp_path / "archive")
    load_archive(spark, str(tmp_path), archive, ["weather"], strict=True)
    files_df = read_table(spark, archive, "weather_files").drop(
        "file_id", "received_at"
    )
    assert rows(files_df) == [("M7_2024.csv", "M7", [""] * 8, "")]
    assert read_table(spark, archive, "weather_readings").isEmpty()


def test_interrupted_load_is_atomic_across_tables(spark, tmp_path):
    def load(code: str, **options) -> None:
        write_file(tmp_path / "services/raw/a.csv", f"{SERVICES_HEADER}{code},,,,,\n")
        write_file(
            tmp_path / "no-shows/raw/a.csv",
            f"Salon,Date,Code,Service,Staff\n1,,{code[0]},,\n",
        )
        load_archive(
            spark,
            str(tmp_path),
            str(tmp_path / "archive"),
            ["no-shows", "services"],
            **options,
        )

    def read_state() -> list:
        tables = (
            read_table(spark, archive, name)
            for name in ("salon_services", "salon_no_shows")
        )
        codes = [code for df in tables for (code,) in rows(df.select("code"))]
        return [*codes, read_published(spark, f"{archive}/quarantine").count()]

    archive = str(tmp_path / "archive")
    load("A")
    with pytest.raises(DataQualityError):
        load("B,surplus", strict=True)
    assert read_state() == ["A", "A", 0]
    assert read_published(spark, f"{archive}/refused").count() == 1

    # Step order: two moves into staging, three marker writes, then two moves per output.
    with pytest.raises(OSError), stop_at(8, OSError, for_good=False):
        load("C,surplus\nC")
    assert read_state() == ["A", "A", 0]
    with pytest.raises(SimulatedCrash), stop_at(6):
        load("D,surplus\nD")
    assert read_state() == ["D", "D", 1]
    load("E")
    assert read_state() == ["E", "E", 0]
    with pytest.raises(SetupError):
        load_archive(spark, str(tmp_path), str(tmp_path / "archive"), ["tides"])


def test_failed_strict_validation_does_not_publish_valid_rows(spark, tmp_path):
    write_file(tmp_path / "raw/a.csv", 'x,y\n1,"open\n2, NA\n')
    raw_dir, valid_dir, quarantine_dir = (
        str(tmp_path / name) for name in ("raw", "sound", "quarantine")
    )
    with pytest.raises(DataQualityError):
        validate_folder(
            spark, raw_dir, "export", valid_dir, quarantine_dir, strict=True
        )
    assert not os.path.exists(valid_dir)
    valid_df, invalid_df = validate_folder(
        spark, raw_dir, "export", valid_dir, quarantine_dir
    )
    assert rows(valid_df) == [("a.csv", 2, "2", " NA")]
    assert rows(invalid_df) == [("a.csv", 1, "OPEN_QUOTE", '1,"open')]

"""Tests that archive loading and profiling scan each table once. All files and errors are synthetic."""

from pathlib import Path

from crivo.plans.zone.archiving import profile_archive, load_archive
from crivo.sources.archive import SCHEMAS, read_table, table_path
from tests.support.files import (
    STATION_PREAMBLE,
    station_line,
    write_file,
    write_station_file,
)
from tests.support.scans import measured
from tests.support.tables import assert_same_rows, make_df, rows

CANCELLATIONS_HEADER = (
    "Salon,Cancel Date,Code,Service,Staff,Booking Date,Canceled By,Days\n"
)
SERVICES_HEADER = "Code,IsActive,Desc,Cate,Price,Cost\n"
NUM_ROWS = 1000


def test_load_does_not_rescan_valid_rows(spark, tmp_path):
    lines = [station_line("2024-02-29", "1,5")] * NUM_ROWS
    write_station_file(tmp_path / "weather/raw/M1_2024.csv", *lines, "2024-02-29;cut")
    write_file(
        tmp_path / "services/raw/a.csv",
        SERVICES_HEADER + "a,TRUE,,,40,\n" * NUM_ROWS + "b,cut\n",
    )
    archive_path = str(tmp_path / "archive")
    with measured(spark) as metrics:
        load_archive(spark, str(tmp_path), archive_path, ["weather", "services"])
    assert 0 < metrics.rows_read < NUM_ROWS / 10
    assert read_table(spark, archive_path, "weather_readings").count() == NUM_ROWS
    assert read_table(spark, archive_path, "salon_services").count() == NUM_ROWS
    assert spark.read.parquet(f"{archive_path}/quarantine").count() == 2


def test_profile_scans_table_once(spark, tmp_path):
    services_df = make_df(
        spark, SCHEMAS["salon_services"], [("", None, None, "é", 4, None)] * NUM_ROWS
    )
    services_df.write.parquet(table_path(str(tmp_path), "salon_services"))
    with measured(spark) as metrics:
        profile_rows = rows(profile_archive(spark, str(tmp_path), ["salon_services"]))
    assert NUM_ROWS <= metrics.rows_read < 2 * NUM_ROWS
    assert {row[1]: row[2:] for row in profile_rows} == {
        "code": (NUM_ROWS, NUM_ROWS, 1, 0),
        "is_active": (NUM_ROWS, 0, 0, None),
        "description": (NUM_ROWS, 0, 0, 0),
        "category": (NUM_ROWS, NUM_ROWS, 1, NUM_ROWS),
        "price": (NUM_ROWS, NUM_ROWS, 1, None),
        "cost": (NUM_ROWS, 0, 0, None),
    }


def test_edge_case_records_are_stored_or_quarantined_verbatim(
    spark, tmp_path, any_plan
):
    special_chars = '{"a":\\u00e9\x00\t\\n'
    duplicate_lines = [station_line("2024-02-29", special_chars)] * 2
    write_station_file(
        tmp_path / "weather/raw/M1.csv",
        *duplicate_lines,
        special_chars,
        station_line(""),
        header=special_chars,
    )
    records = f"1,,a,,,,,2\n1,,a,,,,,2\n{special_chars}😀\n,,,,,,,\n1,,,,,,,muito\n"
    write_file(tmp_path / "cancellations/raw/a.csv", CANCELLATIONS_HEADER + records)
    archive_path = str(tmp_path / "archive")
    load_archive(spark, str(tmp_path), archive_path, ["weather", "cancellations"])

    files_df = read_table(spark, archive_path, "weather_files")
    assert rows(files_df.select("preamble", "header_line")) == [
        (STATION_PREAMBLE, special_chars)
    ]
    readings_df = read_table(spark, archive_path, "weather_readings")
    assert_same_rows(
        readings_df.select("line_no", "station", "precipitacao_mm"),
        [
            (10, "M1.csv", special_chars),
            (11, "M1.csv", special_chars),
            (13, "M1.csv", None),
        ],
    )
    assert_same_rows(
        read_table(spark, archive_path, "salon_cancellations").select(
            "row_no", "code", "days"
        ),
        [(0, "a", 2), (1, "a", 2), (3, None, None)],
    )
    assert_same_rows(
        spark.read.parquet(f"{archive_path}/quarantine"),
        [
            ("weather", "OTHER_WIDTH", None, special_chars, "M1.csv", 3),
            ("cancellations", "OTHER_WIDTH", None, f"{special_chars}😀", "a.csv", 3),
            ("cancellations", "BAD_VALUE", "Days", "1,,,,,,,muito", None, None),
        ],
    )


def test_empty_and_non_empty_tables_match_declared_schema(spark, tmp_path):
    write_station_file(tmp_path / "weather/raw/M1_2024.csv", station_line("2024-02-29"))
    write_file(tmp_path / "services/raw/a.csv", SERVICES_HEADER + "b,cut\n")
    write_file(tmp_path / "cancellations/raw/a.csv", CANCELLATIONS_HEADER)
    archive_path = str(tmp_path / "archive")
    datasets = ["weather", "services", "cancellations"]
    for table_name in load_archive(spark, str(tmp_path), archive_path, datasets):
        stored_df = spark.read.parquet(table_path(archive_path, table_name))
        assert stored_df.dtypes == read_table(spark, archive_path, table_name).dtypes
        assert stored_df.count() == table_name.startswith("weather")
        assert Path(table_path(archive_path, table_name), "_SUCCESS").exists()

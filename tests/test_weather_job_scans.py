"""Tests that the daily weather job counts rows during writes. Files and errors are synthetic."""

import ast
import re
from datetime import date, timedelta

import pytest

from crivo.errors import DataQualityError
from crivo.plans.csv_job import JobCounts
from crivo.plans.weather import daily_job
from tests.support.files import read_csv_lines, station_line, write_station_file
from tests.support.scans import measured

DAYS = [date(2023, 1, 1) + timedelta(offset) for offset in range(400)]


def clean(spark, base_dir, *lines: str, **options: bool) -> JobCounts:
    write_station_file(base_dir / "raw/M1.csv", *lines)
    return daily_job.clean_weather(
        spark, str(base_dir / "raw"), str(base_dir / "trusted"), **options
    )


def test_daily_aggregates_are_scanned_once(spark, tmp_path):
    with measured(spark) as metrics:
        counts = clean(
            spark, tmp_path, *(station_line(str(day), "1,5") for day in DAYS)
        )
    assert counts == JobCounts(len(DAYS), 0, len(DAYS))
    # The intermediate table is scanned for the header, validation errors and daily aggregates.
    assert 0 < metrics.rows_read < 5 * len(DAYS)


def test_quarantine_output_is_not_rescanned(spark, tmp_path):
    with measured(spark) as metrics:
        counts = clean(spark, tmp_path, *[station_line("ontem")] * 400)
    assert counts == JobCounts(400, 400, 0)
    # With no valid dates, the intermediate table is scanned only for the header and errors.
    assert 0 < metrics.rows_read < 3 * 400
    assert len(read_csv_lines(tmp_path / "trusted")) == 1


@pytest.mark.parametrize("rows_per_task", [100, 1000])
def test_output_is_sorted_by_date_regardless_of_task_count(
    split_spark, tmp_path, monkeypatch, rows_per_task
):
    monkeypatch.setattr(daily_job, "ROWS_PER_TASK", rows_per_task)
    clean(split_spark, tmp_path, *(station_line(str(day)) for day in reversed(DAYS)))
    output_dates = [line[:10] for line in read_csv_lines(tmp_path / "trusted")[1:]]
    assert output_dates == [f"{day:%d/%m/%Y}" for day in DAYS]


def test_counts_include_empty_duplicate_and_malformed_lines(spark, tmp_path):
    assert clean(spark, tmp_path, strict=True) == JobCounts(0, 0, 0)

    write_station_file(tmp_path / "raw/M2.csv")
    write_station_file(tmp_path / "raw/M3.csv", header="other;" * 19)
    invalid_lines = (
        station_line(""),
        station_line("2024-02-29", "muito"),
        "2024-02-29;cut",
        '"open',
    )
    lines = [station_line("2024-02-29"), *invalid_lines] * 2
    assert clean(spark, tmp_path, *lines) == JobCounts(10, 6, 1)
    with pytest.raises(DataQualityError) as exc_info:
        clean(spark, tmp_path, *lines, strict=True)
    assert ast.literal_eval(re.search(r"\{.*\}", str(exc_info.value))[0]) == {
        "OTHER_WIDTH": 2,
        "OPEN_QUOTE": 2,
        "OTHER_HEADER": 1,
        "BAD_DATE": 2,
        "BAD_NUMBER": 2,
    }

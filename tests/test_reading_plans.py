"""Tests for sorts and shuffles in weather reading query plans. All readings are synthetic."""

import re

import pytest
from pyspark.sql import DataFrame, SparkSession

from crivo.operators import salting, tables
from crivo.plans.weather import series, versions
from tests.support.shuffles import count_shuffled_rows
from tests.support.tables import make_df, get_physical_plan, rows

NUM_LINES = 600


def make_readings_with_corrections(
    spark: SparkSession, *corrections: tuple[int, str]
) -> DataFrame:
    """Build ten hours of constant-temperature readings, plus corrections from a later file."""

    def make_reading(file_id: int, minute: int, temperature: str) -> dict:
        time_fields = {
            "data": "2024-01-01",
            "hora_utc": f"{minute // 60}:{minute % 60}",
        }
        source_fields = {"file_id": file_id, "line_no": minute, "station": "A"}
        return {**source_fields, **time_fields, "temp_ar_c": temperature}

    readings = [make_reading(1, minute, "20") for minute in range(NUM_LINES)]
    readings += [make_reading(2, *correction) for correction in corrections]
    files_df = make_df(spark, "weather_files", [{"file_id": 1}, {"file_id": 2}])
    return versions.with_arrival_time(
        make_df(spark, "weather_readings", readings), files_df
    )


@pytest.mark.parametrize("rows_per_task", [12, 30])
def test_shuffle_partition_count_scales_with_input_size(
    spark, monkeypatch, rows_per_task
):
    monkeypatch.setattr(tables, "ROWS_PER_TASK", rows_per_task)
    current_df = versions.get_current_readings(
        make_readings_with_corrections(spark, (100, "40")), ["temp_ar_c"]
    )
    faults_df = series.find_thermometer_faults(current_df)
    shuffle_pattern = (
        r"hashpartitioning\(station#\d+, (observed_at|_?block)#\w+, (\d+)\)"
    )
    num_tasks = str(
        max(NUM_LINES // rows_per_task, spark.sparkContext.defaultParallelism)
    )
    partitions = dict(re.findall(shuffle_pattern, get_physical_plan(faults_df)))
    assert partitions["block"] == partitions["_block"] == num_tasks and int(
        partitions["observed_at"]
    ) >= int(num_tasks)
    counts = sorted(rows(faults_df.select("fault", "reading_count")))
    assert counts == [("SPIKE", 1), ("STUCK", 100), ("STUCK", 499)]


def test_shuffles_full_rows_only_for_redelivered_readings(spark, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    readings_df = make_readings_with_corrections(
        session, (0, "21"), (63, "22"), (64, "23"), (300, "20,0")
    )
    changes_df = versions.find_redelivery_changes(readings_df)
    assert 0 < count_shuffled_rows(changes_df) <= 40
    assert sorted(rows(changes_df.select("old_value", "new_value"))) == [
        (20, 21),
        (20, 22),
        (20, 23),
    ]
    monkeypatch.setattr(salting, "MAX_BROADCAST_BYTES", 0)
    assert sorted(rows(versions.find_redelivery_changes(readings_df))) == sorted(
        rows(changes_df)
    )


def test_batches_are_merged_with_single_sort(spark, tmp_path):
    readings_df = make_readings_with_corrections(
        spark, *((minute, None) for minute in range(NUM_LINES))
    )
    for file_id in (2, 1, 2):
        versions.upsert_deliveries(
            readings_df.where(f"file_id = {file_id}"), str(tmp_path)
        )
    stored_df = versions.read_current_readings(spark, str(tmp_path))
    assert get_physical_plan(stored_df).count("Sort [") == 1
    assert (
        rows(stored_df.select("file_id", "versions", "TEMP_AR_C"))
        == [(2, 2, None)] * NUM_LINES
    )

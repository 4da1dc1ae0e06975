"""When reading many small files, the task count scales with data size rather than file count."""

import pytest

from crivo.plans.quality.screening import validate_folder
from crivo.sources.layouts import STATION_DIALECT
from crivo.sources.records import read_records
from tests.support.files import station_line, write_station_file

FILE_NAMES = [f"{number}.csv" for number in range(240)]


@pytest.fixture
def raw(tmp_path) -> str:
    (tmp_path / "raw").mkdir()
    for name in FILE_NAMES:
        write_station_file(tmp_path / "raw" / name, station_line("2024-01-01"))
    return str(tmp_path / "raw")


def test_small_files_are_coalesced_into_few_tasks_and_output_files(
    spark, raw, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "16m")
    session.conf.set("spark.sql.files.minPartitionNum", "2")
    valid_df, rejected_df = validate_folder(
        session, raw, "station", f"{tmp_path}/ok", f"{tmp_path}/bad"
    )
    assert (valid_df.count(), rejected_df.count()) == (len(FILE_NAMES), 0)
    assert len(valid_df.inputFiles()) <= 3
    assert read_records(session, raw, STATION_DIALECT).sparkSession is session


def test_listing_selected_files_avoids_one_task_per_file(spark, raw):
    spark_context = spark.sparkContext
    selected_files = FILE_NAMES[::2]
    spark_context.setLocalProperty("spark.jobGroup.id", raw)
    try:
        records_df = read_records(spark, raw, STATION_DIALECT, only=selected_files)
    finally:
        spark_context.setLocalProperty("spark.jobGroup.id", None)
    assert {name for (name,) in records_df.select("file_name").collect()} == set(
        selected_files
    )
    tracker = spark_context.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(raw))
    num_tasks = sum(
        tracker.getStageInfo(stage).numTasks for job in jobs for stage in job.stageIds
    )
    assert num_tasks <= spark_context.defaultParallelism

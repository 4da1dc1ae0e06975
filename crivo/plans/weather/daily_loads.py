"""Incrementally update the pooled daily aggregates from new and late-arriving station files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from crivo.operators.rollup import (
    COUNT,
    Measure,
    finalize_aggregates,
    merge_partial_aggregates,
)
from crivo.plans.weather import daily_job
from crivo.plans.weather.days import DAILY_MEASURES_WITH_COUNT, round_and_label
from crivo.plans.weather.readings import PUBLISHED_SENTINEL_REPLACEMENT
from crivo.publication import Publication
from crivo.scratch import Workspace
from crivo.sources.folders import list_csv_files
from crivo.sources.incremental import IncrementalTable, by_period
from crivo.sources.layouts import STATION_DIALECT
from crivo.sources.records import read_records

FILES_PER_LOAD = 50_000

_STORED_MEASURES = (*DAILY_MEASURES_WITH_COUNT, Measure("file_count", COUNT))


def load_new_files(
    spark: SparkSession,
    raw_path: str,
    table_path: str,
    strict: bool = False,
    files_per_load: int = FILES_PER_LOAD,
) -> int:
    """Merge new station files from ``raw_path`` into the daily table at ``table_path``.

    The table stores exact partial aggregates, so a late-arriving file updates its dates without
    rereading older files. Files are identified by name and loaded exactly once. A backlog is split
    into multiple loads, each of which is atomic. Returns the number of files loaded.

    Each load quarantines invalid records as the daily job does, under the table's ``quarantine``
    folder. If a ``strict`` load fails on them, nothing is merged and its files remain pending.
    Zero-byte files also remain pending, since their upload may still be in progress.
    """
    table = IncrementalTable(spark, table_path, _merge_daily_aggregates)
    source_files = (
        list_csv_files(spark, raw_path).where(col("size") > 0).select("file_name")
    )
    loaded_count = 0
    while True:
        with Workspace() as workspace:
            pending_files = table.not_yet_loaded(source_files, "file_name")
            new_files = workspace.stage(pending_files.limit(files_per_load))
            file_names, load_id = [
                name for (name,) in new_files.collect()
            ], table.next_load_id()
            if file_names or load_id == 0:
                records = read_records(
                    spark, raw_path, STATION_DIALECT, only=file_names
                )
                summary = daily_job.summarise_records(
                    records, PUBLISHED_SENTINEL_REPLACEMENT, ["file_name"]
                )
                summary, quarantine_path = (
                    workspace.stage(summary),
                    f"{table_path}/quarantine/load={load_id}",
                )
                expected_header = daily_job.get_most_common_header(summary)
                with Publication(spark) as publication:
                    daily_job.quarantine_problems(
                        summary, expected_header, publication, quarantine_path, strict
                    )
                table.merge(
                    _aggregate_per_file(summary),
                    by_period("DATA", "year"),
                    receipts=new_files,
                )
        loaded_count += len(file_names)
        if len(file_names) < files_per_load:
            return loaded_count


def read_loaded_days(spark: SparkSession, table_path: str) -> DataFrame:
    """Read labelled daily aggregates of all loaded files, with ``line_count`` and ``file_count``."""
    partial_aggregates = IncrementalTable(
        spark, table_path, _merge_daily_aggregates
    ).read()
    return round_and_label(finalize_aggregates(partial_aggregates, _STORED_MEASURES))


def _merge_daily_aggregates(parts: DataFrame) -> DataFrame:
    return merge_partial_aggregates(parts, ["DATA"], _STORED_MEASURES)


def _aggregate_per_file(summary: DataFrame) -> DataFrame:
    partial_aggregates = daily_job.filter_daily_aggregates(summary)
    per_file = merge_partial_aggregates(
        partial_aggregates, ["file_name", "DATA"], DAILY_MEASURES_WITH_COUNT
    )
    return per_file.withColumn("file_count", lit(1))

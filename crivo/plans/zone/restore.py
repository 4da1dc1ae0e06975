"""Restore the zone's raw folders from the archive."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from crivo.concurrency import run_concurrent_jobs
from crivo.plans.zone.archiving import EXPORTS
from crivo.plans.zone.datasets import DATASETS
from crivo.sources.archive import read_table
from crivo.sources.restore import restore_export, restore_station_files


def restore_raw_zone(
    spark: SparkSession,
    archive: str,
    root: str,
    datasets: Sequence[str] = tuple(DATASETS),
    prefix_ids: bool = True,
) -> None:
    """Write the raw files of the given datasets under ``root`` in their original format."""

    def restore_dataset(dataset: str) -> None:
        raw_path = f"{root}/{dataset}/raw"
        if export := EXPORTS.get(dataset):
            restore_export(read_table(spark, archive, export.table), export, raw_path)
        else:
            files_df = read_table(spark, archive, f"{dataset}_files")
            readings_df = read_table(spark, archive, f"{dataset}_readings")
            restore_station_files(files_df, readings_df, raw_path, prefix_ids)

    run_concurrent_jobs(spark, restore_dataset, datasets)

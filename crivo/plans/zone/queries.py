"""Zone-wide jobs that run against an archive folder."""

from dataclasses import asdict

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from crivo.plans.zone.archiving import RAW_DATASETS, profile_archive, load_archive
from crivo.plans.zone.datasets import DATASETS
from crivo.plans.zone.refined import publish_daily_summary
from crivo.plans.zone.refresh import refresh_zone
from crivo.plans.zone.restore import restore_raw_zone
from crivo.plans.zone.tables import load_tables
from crivo.scratch import create_scratch_folder


def _restore_to_temp_zone(spark: SparkSession, archive: str) -> str:
    root = create_scratch_folder(spark, "zone")
    restore_raw_zone(spark, archive, root)
    return root


def trusted_zone_refresh(spark: SparkSession, archive: str) -> DataFrame:
    """Refresh the three trusted datasets from restored raw files and return their row counts."""
    results = refresh_zone(spark, _restore_to_temp_zone(spark, archive))
    results_table = pa.Table.from_pylist(list(map(asdict, results)))
    row_counts = results_table.select(
        ["dataset", "rows_read", "rows_dropped", "rows_written"]
    )
    return spark.createDataFrame(row_counts)


def trusted_tables_load(spark: SparkSession, archive: str) -> DataFrame:
    """Publish the refreshed trusted files as typed tables and return monthly partition stats."""
    root = _restore_to_temp_zone(spark, archive)
    refresh_zone(spark, root)
    return load_tables(spark, root)


def refined_daily_table(spark: SparkSession, archive: str) -> DataFrame:
    """Join the refreshed trusted weather, medical no-show and cancellation data by date."""
    root = _restore_to_temp_zone(spark, archive)
    refresh_zone(spark, root)
    trusted_paths = (dataset.folder(root, "trusted") for dataset in DATASETS.values())
    return publish_daily_summary(spark, *trusted_paths, f"{root}/refined")


def raw_archive_load(spark: SparkSession, archive: str) -> DataFrame:
    """Load the restored raw files of all datasets into a new archive and profile its columns."""
    root = create_scratch_folder(spark, "zone")
    restore_raw_zone(spark, archive, root, RAW_DATASETS, prefix_ids=False)
    return profile_archive(
        spark, f"{root}/archive", load_archive(spark, root, f"{root}/archive")
    )

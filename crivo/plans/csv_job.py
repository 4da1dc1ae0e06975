"""Shared pipeline for CSV cleaning jobs: validate, quarantine, publish and count rows."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession

from crivo.errors import DataQualityError
from crivo.operators.cleaning import Step, clean_and_validate
from crivo.publication import Publication
from crivo.scratch import create_scratch_folder
from crivo.sources.archive import read_table
from crivo.sources.csv_files import write_validated_csv_draft
from crivo.sources.layouts import Export
from crivo.sources.pieces import CHUNK_ID
from crivo.sources.restore import restore_export

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobCounts:
    """Number of rows read, dropped and written by a job."""

    rows_read: int
    rows_dropped: int
    rows_written: int


def default_quarantine_path(trusted: str) -> str:
    """Return the default path for rejected rows, derived from the trusted output path."""
    return f"{str(trusted).rstrip('/').removesuffix('.csv')}_quarantine"


def clean_and_publish(
    raw_df: DataFrame,
    steps: Sequence[Step],
    trusted: str,
    quarantine: str | None = None,
    strict: bool = False,
    single_file: bool = False,
) -> JobCounts:
    """Apply the cleaning steps and overwrite the trusted CSV with the valid rows.

    Malformed records and rows with an unparseable number, date or timestamp are written to a
    Parquet quarantine with their original values and their ``FAULT``. Both outputs are written in
    a single pass and committed together. If a ``strict`` job rejects any row, it publishes only
    the quarantine and raises ``DataQualityError``. A ``ROW_INDEX`` column is written first, with
    an empty header.
    """
    validated_df = clean_and_validate(
        raw_df, steps, carry=[CHUNK_ID] if CHUNK_ID in raw_df.columns else []
    )
    quarantine = quarantine or default_quarantine_path(trusted)
    observation = Observation()
    with Publication(raw_df.sparkSession) as publication:
        trusted_draft = publication.draft(trusted, single_file)
        quarantine_draft = publication.draft(quarantine)
        write_validated_csv_draft(
            validated_df, trusted_draft, observation
        ).write.parquet(str(quarantine_draft.folder))
        rows_read = observation.get["rows"]
        rows_dropped = observation.get["rejected"]
        if rows_dropped:
            message = f"{rows_dropped} rows are broken or have unreadable values; see {quarantine}"
            if strict:
                publication.commit(quarantine_draft)
                raise DataQualityError(message)
            log.warning(message)
    return JobCounts(rows_read, rows_dropped, rows_read - rows_dropped)


def restore_dataset(
    spark: SparkSession, archive: str, export: Export
) -> tuple[str, str]:
    """Restore an archived export to a scratch folder and return its raw and trusted paths."""
    scratch_dir = create_scratch_folder(spark, export.table)
    restore_export(
        read_table(spark, archive, export.table), export, f"{scratch_dir}/raw"
    )
    return f"{scratch_dir}/raw", f"{scratch_dir}/trusted"

"""Validate a raw folder, routing every record to either a valid table or a quarantine."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from crivo.errors import DataQualityError
from crivo.functions.checks import FAULT
from crivo.publication import Publication
from crivo.scratch import Workspace
from crivo.sources.csv_files import FILE_NAME, RECORD_NO, read_csv_records
from crivo.sources.folders import ALL_FILES_GLOB
from crivo.sources.layouts import STATION_DIALECT, STATION_FIELDS
from crivo.sources.records import read_records, record_fault, with_fields
from crivo.sources.stored import write_table_draft, read_published


def _read_station_records(spark: SparkSession, raw: str) -> DataFrame:
    """Read station records by field position, regardless of file extension or header."""
    records_df = read_records(
        spark, raw, STATION_DIALECT, pattern=ALL_FILES_GLOB
    ).where("record_no > 0")
    parsed_df = with_fields(records_df, STATION_FIELDS, STATION_DIALECT)
    lineage_cols = col("file_name").alias(FILE_NAME), col("record_no").alias(RECORD_NO)
    return parsed_df.select(*lineage_cols, *STATION_FIELDS, record_fault())


LAYOUT_READERS = {"station": _read_station_records, "export": read_csv_records}


def validate_folder(
    spark: SparkSession,
    raw: str,
    layout: str,
    valid_path: str,
    quarantine: str,
    strict: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Split a folder's records into a valid table and a quarantine table, and return both.

    ``layout`` is a key of ``LAYOUT_READERS``. ``valid_path`` receives ``FILE_NAME`` and
    ``RECORD_NO``, followed by the unchanged values. ``quarantine`` receives the file name, record
    number, reason and content of each record with an unclosed quote, an undecodable byte or the
    wrong number of fields. Both tables are committed together, but a ``strict`` run that finds a
    malformed record publishes only the quarantine and raises ``DataQualityError``.
    """
    with Workspace() as workspace, Publication(spark) as publication:
        records_df = workspace.stage(LAYOUT_READERS[layout](spark, raw))
        errors_df = records_df.where(col(FAULT).isNotNull()).select(f"{FAULT}.*")
        quarantine_draft = publication.draft(quarantine)
        malformed_df = write_table_draft(
            errors_df.select("file_name", "record_no", "reason", "content"),
            quarantine_draft,
        )
        if strict and not malformed_df.isEmpty():
            publication.commit(quarantine_draft)
            raise DataQualityError(f"{raw} has broken records; see {quarantine}")
        write_table_draft(
            records_df.where(col(FAULT).isNull()).drop(FAULT),
            publication.draft(valid_path),
        )
    return read_published(spark, valid_path), read_published(spark, quarantine)

"""Entry points that run the raw data quality audits against an archive folder."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from crivo.functions.dates import iso_timestamp, month_first_date
from crivo.functions.text import name_key
from crivo.operators.cleaning import null_missing_marks
from crivo.operators.sketches import profile_columns
from crivo.operators.tables import union_by_name
from crivo.plans.quality import audits
from crivo.plans.salon.cleaning import salon_key
from crivo.scratch import create_scratch_folder
from crivo.sources.archive import read_table
from crivo.sources.layouts import STATION_FIELDS
from crivo.sources.stored import publish_table

DATE_COLUMNS = {
    "weather_readings": ["data"],
    "appointments": ["scheduled_day", "appointment_day"],
    "salon_cancellations": ["cancel_date", "booking_date"],
    "salon_no_shows": ["no_show_date"],
}
STRICT_PARSERS = {
    "appointments": iso_timestamp,
    "salon_cancellations": month_first_date,
}
TEXT_TABLES = (
    "appointments",
    "salon_cancellations",
    "salon_no_shows",
    "salon_services",
    "salon_products",
)
# Maps each foreign key (table, column) to the (table, column) it references.
FOREIGN_KEYS = {
    ("weather_readings", "file_id"): ("weather_files", "file_id"),
    ("observer_readings", "file_id"): ("observer_files", "file_id"),
    ("neighbourhoods", "station"): ("weather_files", "station"),
    ("salons", "station"): ("weather_files", "station"),
    ("salon_cancellations", "salon_id"): ("salons", "salon_id"),
    ("salon_no_shows", "salon_id"): ("salons", "salon_id"),
    ("salon_products", "salon_id"): ("salons", "salon_id"),
    ("salon_cancellations", "service"): ("salon_services", "code"),
    ("salon_no_shows", "service"): ("salon_services", "code"),
    ("appointments", "neighbourhood"): ("neighbourhoods", "neighbourhood"),
}
# Normalization applied to both sides of a join key; other keys are compared as is.
JOIN_KEYS = {"service": salon_key, "neighbourhood": name_key}


def _union_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union per-table reports, adding ``table_name`` as the first column."""
    return union_by_name(
        *(
            report.select(lit(name).alias("table_name"), "*")
            for name, report in reports.items()
        )
    )


def booking_date_rejects(spark: SparkSession, archive: str) -> DataFrame:
    """Quarantine every date that would fail the strict appointment and cancellation jobs."""
    rejects = {
        name: audits.find_invalid_dates(
            read_table(spark, archive, name), DATE_COLUMNS[name], parse
        )
        for name, parse in STRICT_PARSERS.items()
    }
    return publish_table(
        _union_reports(rejects), f"{create_scratch_folder(spark, 'quality')}/quarantine"
    )


def date_format_census(spark: SparkSession, archive: str) -> DataFrame:
    """Count the values in each raw date column by date format."""
    return _union_reports(
        {
            name: audits.profile_date_formats(read_table(spark, archive, name), columns)
            for name, columns in DATE_COLUMNS.items()
        }
    )


def convention_audit(spark: SparkSession, archive: str) -> DataFrame:
    """Count violations of the case, accent and whitespace conventions per raw text column."""
    return _union_reports(
        {
            name: audits.count_convention_violations(read_table(spark, archive, name))
            for name in TEXT_TABLES
        }
    )


def ascii_fold_loss(spark: SparkSession, archive: str) -> DataFrame:
    """Report the characters that accent stripping drops from the appointment text columns."""
    appointments_df = read_table(spark, archive, "appointments")
    return audits.find_ascii_fold_losses(
        appointments_df, ["gender", "neighbourhood", "notes", "no_show"]
    )


def approx_column_profile(spark: SparkSession, archive: str) -> DataFrame:
    """Profile the raw weather columns, whose most frequent values can reveal unknown sentinels."""
    readings_df = null_missing_marks(
        read_table(spark, archive, "weather_readings"), STATION_FIELDS
    )
    return profile_columns(readings_df, STATION_FIELDS)


def orphan_key_audit(spark: SparkSession, archive: str) -> DataFrame:
    """List file, station, salon, service and neighbourhood keys missing from their parent table."""

    def find_orphans(table: str, foreign_key: str) -> DataFrame:
        parent_table, parent_key = FOREIGN_KEYS[table, foreign_key]
        orphans_df = audits.find_orphan_values(
            read_table(spark, archive, table).select(foreign_key),
            read_table(spark, archive, parent_table).select(parent_key),
            JOIN_KEYS.get(foreign_key, lambda value: value),
        )
        return orphans_df.select(
            lit(table).alias("table_name"), lit(foreign_key).alias("column_name"), "*"
        )

    return union_by_name(
        *(find_orphans(*table_and_column) for table_and_column in FOREIGN_KEYS)
    )

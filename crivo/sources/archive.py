"""The archive: the raw zone stored as Parquet tables, with all source values unmodified."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from crivo.publication import resolve_committed_location
from crivo.sources.layouts import STATION_FIELDS, Export

SCHEMAS = {
    "weather_files": """
        file_id bigint, file_name string, station string, received_at timestamp_ntz,
        preamble array<string>, header_line string""",
    "weather_readings": "file_id bigint, line_no bigint, station string, "
    + ", ".join(f"{name} string" for name in STATION_FIELDS),
    "appointments": """
        row_no bigint, patient_id bigint, appointment_id bigint, gender string,
        scheduled_day string, appointment_day string, age int, neighbourhood string,
        scholarship int, hypertension int, diabetes int, sms_received int, notes string,
        no_show string""",
    "neighbourhoods": "neighbourhood_id bigint, neighbourhood string, station string",
    "salons": "salon_id bigint, salon_name string, station string",
    "salon_cancellations": """
        row_no bigint, salon_id bigint, cancel_date string, code string, service string,
        staff string, booking_date string, canceled_by string, days int""",
    "salon_no_shows": """
        salon_id bigint, no_show_date string, code string, service string, staff string""",
    "salon_services": """
        code string, is_active boolean, description string, category string, price int,
        cost int""",
    "salon_products": """
        salon_id bigint, is_active boolean, code string, description string, supplier string,
        brand string, category string, price double, on_hand int, minimum int, maximum int,
        cost double, cog double, ytd double, is_package boolean""",
}
# Manually read (observer) stations use the same file layout.
SCHEMAS["observer_files"] = SCHEMAS["weather_files"]
SCHEMAS["observer_readings"] = SCHEMAS["weather_readings"]


def table_path(archive: str, table_name: str) -> str:
    """Return the path of an archive table, which may be a file or a folder."""
    return f"{archive}/{table_name}.parquet"


def read_table(spark: SparkSession, archive: str, table_name: str) -> DataFrame:
    """Read the last committed version of a table with its declared schema."""
    location = resolve_committed_location(spark, table_path(archive, table_name))
    return spark.read.schema(SCHEMAS[table_name]).parquet(location.literal)


def export_schema(export: Export) -> StructType:
    """Build a CSV export's schema from its headers and its archive table's column types."""
    archive_schema = StructType.fromDDL(SCHEMAS[export.table])
    return StructType(
        [
            StructField(header, archive_schema[name].dataType)
            for name, header in export.headers.items()
        ]
    )

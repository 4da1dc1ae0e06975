"""Typed, deduplicated appointments: the base table for all no-show analyses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit, max_by, to_date

from crivo.functions.codes import SEX_CODES, standardize_code, yes_no_to_binary
from crivo.functions.dates import iso_timestamp
from crivo.functions.text import name_key
from crivo.operators.columns import with_required_column
from crivo.scratch import Workspace
from crivo.sources.incremental import IncrementalTable, by_id_range
from crivo.sources.stored import write_table


def parse_appointment_versions(raw_df: DataFrame) -> DataFrame:
    """Parse and standardize exported rows, dropping those without two valid timestamps."""
    parsed_df = with_required_column(
        raw_df, "scheduled_at", iso_timestamp(col("scheduled_day"))
    )
    appointment_date = to_date(iso_timestamp(col("appointment_day")))
    return with_required_column(parsed_df, "appointment_date", appointment_date).select(
        "appointment_id",
        "row_no",
        lit(1).cast("bigint").alias("versions"),
        "patient_id",
        "scheduled_at",
        "appointment_date",
        datediff("appointment_date", "scheduled_at").alias("lead_days"),
        standardize_code(col("gender"), SEX_CODES).alias("sex"),
        "age",
        name_key(col("neighbourhood")).alias("place"),
        "scholarship",
        "hypertension",
        "diabetes",
        "sms_received",
        yes_no_to_binary(col("no_show"), unmapped="null").alias("no_show"),
    )


def latest_versions(versions: DataFrame) -> DataFrame:
    """Deduplicate by appointment, keeping the highest ``row_no`` and counting the versions.

    ``row_no`` is unique, so each column can be aggregated independently. That lets Spark
    prune the columns an analysis does not use all the way down to the scan.
    """
    agg_exprs = (
        (F.sum(name) if name == "versions" else max_by(name, "row_no")).alias(name)
        for name in versions.columns
        if name != "appointment_id"
    )
    return versions.groupBy("appointment_id").agg(*agg_exprs)


def get_current_appointments(raw_df: DataFrame) -> DataFrame:
    """Parse an export and return the latest version of each appointment."""
    return latest_versions(parse_appointment_versions(raw_df))


def upsert_export(raw_df: DataFrame, path: str) -> None:
    """Upsert exported rows into the current appointments table at ``path``.

    Exports may overlap and arrive out of order; each ``row_no`` is loaded only once. Rows without
    two valid timestamps go to the table's ``quarantine`` folder. Load receipts are partitioned
    by ``row_no`` range, so a load is checked only against the partitions it overlaps.
    """
    table = _open_appointments_table(raw_df.sparkSession, path)
    scheduled_ts, appointment_ts = (
        iso_timestamp(col(name)) for name in ("scheduled_day", "appointment_day")
    )
    with Workspace() as workspace:
        new_df = workspace.stage(table.not_yet_loaded(raw_df, "row_no"))
        rejected_df = new_df.where(scheduled_ts.isNull() | appointment_ts.isNull())
        write_table(rejected_df, f"{path}/quarantine/load={table.next_load_id()}")
        receipts = new_df.select("row_no")
        table.merge(
            parse_appointment_versions(new_df),
            by_id_range("appointment_id"),
            receipts=receipts,
        )


def read_current_appointments(spark: SparkSession, path: str) -> DataFrame:
    """Read the appointments table as of the last completed load."""
    return _open_appointments_table(spark, path).read()


def _open_appointments_table(spark: SparkSession, path: str) -> IncrementalTable:
    return IncrementalTable(
        spark,
        path,
        latest_versions,
        receipts_by=by_id_range("row_no"),
        keys=["appointment_id"],
    )

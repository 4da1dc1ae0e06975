"""Batch job that cleans the clinics' raw appointment export and writes it to the trusted zone."""

from pyspark.sql import SparkSession

from crivo.functions.codes import SEX_CODES
from crivo.operators.cleaning import Step
from crivo.plans.csv_job import JobCounts, clean_and_publish
from crivo.sources.csv_files import ROW_INDEX, read_export

_COMMON_STEPS = (
    Step("null_missing_marks"),
    Step("standardize_timestamps", ["ScheduledDay", "AppointmentDay"]),
    Step("uppercase_headers"),
)

TRUSTED_STEPS = (
    *_COMMON_STEPS,
    Step("binary_flags", ["NO-SHOW"]),
    Step("strip_accents"),
    Step("uppercase_text"),
    Step("null_empty_text"),
)
"""Cleaning steps for the published file. Accents are stripped before text is upper-cased."""

CONVENTION_STEPS = (
    *_COMMON_STEPS,
    Step("binary_flags", ["NO-SHOW"], {"unmapped": "null"}),
    Step("standardize_codes", ["GENDER"], {"mapping": SEX_CODES}),
    Step("uppercase_text"),
    Step("collapse_spaces"),
    Step("null_empty_text"),
)
"""Steps for all trusted-zone conventions: keep accents, collapse spaces, and code sex as M or F."""

TRUSTED_SCHEMA = f"""
    {ROW_INDEX} bigint, PATIENTID bigint, APPOINTMENTID bigint, GENDER string,
    SCHEDULEDDAY timestamp_ntz, APPOINTMENTDAY timestamp_ntz, AGE int, NEIGHBOURHOOD string,
    SCHOLARSHIP int, HYPERTENSION int, DIABETES int, SMS_RECEIVED int, NOTES string,
    `NO-SHOW` string"""


def clean_appointments(
    spark: SparkSession,
    raw: str,
    trusted: str,
    quarantine: str | None = None,
    **options: bool,
) -> JobCounts:
    """Clean the appointment CSV at ``raw`` and overwrite the CSV at ``trusted``.

    ``ScheduledDay``, ``AppointmentDay`` and ``No-show`` are required; other columns are allowed.
    Row order is preserved, and gaps in the row index mark rejected rows. The ``options``
    (``strict`` and ``single_file``) are passed to ``clean_and_publish``.
    """
    raw_df = read_export(spark, raw)
    return clean_and_publish(raw_df, TRUSTED_STEPS, trusted, quarantine, **options)

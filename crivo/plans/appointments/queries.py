"""Entry points that run the appointment jobs and analyses on an archive folder."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from crivo.operators.cleaning import Step, apply_steps
from crivo.operators.columns import underscore_headers
from crivo.plans.appointments import (
    cleaning,
    current,
    patients,
    places,
    rates,
    reach,
    reminders,
    risk,
)
from crivo.plans.csv_job import clean_and_publish, restore_dataset
from crivo.plans.weather.days import aggregate_station_days
from crivo.scratch import create_scratch_folder, stage
from crivo.sources.archive import read_table
from crivo.sources.csv_files import read_csv
from crivo.sources.layouts import APPOINTMENTS
from crivo.sources.replay import build_batch_filters
from crivo.sources.stored import publish_table

SCORE_FROM = date(2024, 7, 1)


def _read_raw_appointments(spark: SparkSession, archive: str) -> DataFrame:
    return read_table(spark, archive, "appointments")


def _load_current_appointments(spark: SparkSession, archive: str) -> DataFrame:
    return current.get_current_appointments(_read_raw_appointments(spark, archive))


def _stage_appointments(spark: SparkSession, archive: str, *details: str) -> DataFrame:
    """Materialize the current appointments for analyses that read them more than once."""
    return stage(
        _load_current_appointments(spark, archive).select(
            *patients.VISIT_COLUMNS, *details
        )
    )


def _load_weather_tables(
    spark: SparkSession, archive: str
) -> tuple[DataFrame, DataFrame]:
    """Return the neighbourhood-to-station reference table and the daily weather per station."""
    readings = read_table(spark, archive, "weather_readings")
    return read_table(spark, archive, "neighbourhoods"), aggregate_station_days(
        readings
    )


def _load_appointments_with_weather(
    spark: SparkSession, archive: str, columns: Sequence[str] = ("*",)
) -> DataFrame:
    appointments = _load_current_appointments(spark, archive).select(*columns)
    return places.with_weather(appointments, *_load_weather_tables(spark, archive))


def appointments_clean(spark: SparkSession, archive: str) -> DataFrame:
    """Run the cleaning job on the restored export and return the rows of the trusted CSV."""
    raw_path, trusted_path = restore_dataset(spark, archive, APPOINTMENTS)
    cleaning.clean_appointments(spark, raw_path, trusted_path)
    return underscore_headers(
        read_csv(spark, trusted_path, cleaning.TRUSTED_SCHEMA, parse_dates=False)
    )


def appointments_declared_style(
    spark: SparkSession, archive: str, steps: Sequence[Step] = cleaning.CONVENTION_STEPS
) -> DataFrame:
    """Write the appointments as CSV following all trusted-zone conventions, keeping accents."""
    trusted_path = f"{create_scratch_folder(spark, 'appointments')}/trusted"
    raw_df = APPOINTMENTS.with_headers(_read_raw_appointments(spark, archive))
    clean_and_publish(raw_df, steps, trusted_path)
    return underscore_headers(
        read_csv(spark, trusted_path, apply_steps(raw_df, steps).schema)
    )


def appointments_upsert(spark: SparkSession, archive: str) -> DataFrame:
    """Upsert the export in batches into a table with the latest version of each appointment."""
    table_path = f"{create_scratch_folder(spark, 'appointments')}/current"
    raw_df = _read_raw_appointments(spark, archive)
    for batch_filter in build_batch_filters(raw_df, col("row_no")):
        current.upsert_export(raw_df.where(batch_filter), table_path)
    return current.read_current_appointments(spark, table_path)


def appointment_consistency_checks(spark: SparkSession, archive: str) -> DataFrame:
    """Flag appointments that are invalid or conflict with the patient's other appointments."""
    return patients.check_consistency(
        _stage_appointments(spark, archive, "lead_days", "sex", "age")
    )


def appointments_with_weather(spark: SparkSession, archive: str) -> DataFrame:
    """Publish appointments enriched with the daily weather at their neighbourhood's station."""
    columns = ["appointment_id", "appointment_date", "place", "no_show"]
    enriched_df = _load_appointments_with_weather(spark, archive, columns)
    return publish_table(
        enriched_df, f"{create_scratch_folder(spark, 'appointments')}/with_weather"
    )


def no_show_by_weather(spark: SparkSession, archive: str) -> DataFrame:
    """Compare no-show rates across seasons, temperature bands and rainy or dry days."""
    return rates.rates_by_weather(_load_appointments_with_weather(spark, archive))


def no_show_rates_cube(spark: SparkSession, archive: str) -> DataFrame:
    """Compute no-show rates by sex, age group, welfare status and weekday, with all subtotals."""
    return rates.cube(_load_current_appointments(spark, archive))


def no_show_by_lead_time(spark: SparkSession, archive: str) -> DataFrame:
    """Compute no-show rates by lead time, with and without a reminder."""
    return rates.rates_by_lead_time(_load_current_appointments(spark, archive))


def neighbourhood_no_show_ranking(spark: SparkSession, archive: str) -> DataFrame:
    """Rank the neighbourhoods by their no-show rate in each year."""
    return rates.rank_neighbourhoods(_load_current_appointments(spark, archive))


def patient_history(spark: SparkSession, archive: str) -> DataFrame:
    """Return the patient's attendance history as of each appointment's booking day."""
    history_df = patients.with_attendance_history(_stage_appointments(spark, archive))
    return history_df.drop("scheduled_at", "appointment_date", "no_show")


def no_show_rebooking(spark: SparkSession, archive: str) -> DataFrame:
    """Return each no-show with the patient's next booking, the days to rebook and its outcome."""
    return patients.find_rebookings(_stage_appointments(spark, archive))


def appointment_backlog(spark: SparkSession, archive: str) -> DataFrame:
    """Compute the daily appointment backlog for each neighbourhood."""
    return places.compute_backlog(_load_current_appointments(spark, archive))


def neighbourhood_name_repair(spark: SparkSession, archive: str) -> DataFrame:
    """Fuzzy-match misspelt neighbourhood names to the closest registered name."""
    neighbourhoods = read_table(spark, archive, "neighbourhoods")
    return places.suggest_name_corrections(
        _read_raw_appointments(spark, archive), neighbourhoods
    )


def approx_distinct_patients(spark: SparkSession, archive: str) -> DataFrame:
    """Estimate distinct patients per neighbourhood and month, and totals, from stored sketches."""
    sketches = reach.build_patient_sketches(_load_current_appointments(spark, archive))
    table_path = f"{create_scratch_folder(spark, 'appointments')}/patient_summaries"
    return reach.estimate_distinct_patients(publish_table(sketches, table_path))


def no_show_model(
    spark: SparkSession,
    archive: str,
    score_from: date = SCORE_FROM,
    model_path: str | None = None,
) -> DataFrame:
    """Train and save a no-show model, then score the appointments on or after ``score_from``."""
    examples = risk.build_risk_examples(
        _load_current_appointments(spark, archive),
        *_load_weather_tables(spark, archive),
    )
    resolved_model_path = (
        model_path or f"{create_scratch_folder(spark, 'appointments')}/model"
    )
    risk.train_risk_model(examples, score_from, resolved_model_path)
    predictions = risk.score_risk(examples, score_from, resolved_model_path)
    risk.evaluate_risk(predictions)
    return predictions


def no_show_odds_ratios(spark: SparkSession, archive: str) -> DataFrame:
    """Estimate no-show odds ratios for rain, temperature, lead time, age and reminders."""
    return risk.compute_odds_ratios(_load_appointments_with_weather(spark, archive))


def sms_reminder_effect(spark: SparkSession, archive: str) -> DataFrame:
    """Estimate the no-shows prevented by reminders, overall and by segment, using stratification."""
    return reminders.estimate_reminder_effect(
        _load_current_appointments(spark, archive)
    )

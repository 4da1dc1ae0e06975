"""Daily summary table for dashboards: weather, medical no-shows and salon cancellations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    max_by,
    struct,
    to_date,
    try_divide,
)

from crivo.functions import labels
from crivo.operators.tables import union_by_name
from crivo.plans.weather.days import MEASURE_NAMES
from crivo.plans.zone.datasets import APPOINTMENTS, CANCELLATIONS, WEATHER
from crivo.sources.csv_files import ROW_INDEX, read_csv
from crivo.sources.stored import publish_table


def publish_daily_summary(
    spark: SparkSession,
    weather_path: str,
    appointments_path: str,
    cancellations_path: str,
    refined_path: str,
) -> DataFrame:
    """Summarize three trusted CSV outputs by day, overwrite ``refined_path``, return the table."""
    summary_df = build_daily_summary(
        read_csv(spark, weather_path, WEATHER.trusted_schema),
        read_csv(spark, appointments_path, APPOINTMENTS.trusted_schema),
        read_csv(spark, cancellations_path, CANCELLATIONS.trusted_schema),
    )
    return publish_table(summary_df, refined_path)


def build_daily_summary(
    weather_df: DataFrame, appointments_df: DataFrame, cancellations_df: DataFrame
) -> DataFrame:
    """Return one row per date in any dataset, using each appointment's last exported record.

    Visits and cancellations are aggregated by day together, so only one small join, with one row
    per date, is needed.
    """
    visit = struct(
        to_date("APPOINTMENTDAY").alias("DATA"), col("NO-SHOW").alias("outcome")
    )
    latest_df = appointments_df.groupBy("APPOINTMENTID").agg(
        max_by(visit, ROW_INDEX).alias("visit")
    )
    visits_df = latest_df.select("visit.*").withColumn("is_visit", lit(True))
    bookings_df = cancellations_df.select(col("BOOKING DATE").alias("DATA"))
    events_df = union_by_name(visits_df, bookings_df.withColumn("is_visit", lit(False)))
    daily_counts_df = events_df.groupBy("DATA").agg(
        count_if("is_visit").alias("appointment_count"),
        count_if(col("outcome") == "1").alias("no_shows"),
        count_if(col("outcome") == "0").alias("attended"),
        count_if(~col("is_visit")).alias("cancellations"),
    )

    day = col("DATA")
    count_columns = ["appointment_count", "no_shows", "attended"]
    daily_df = weather_df.join(daily_counts_df, "DATA", "full")
    return (
        daily_df.where(day.isNotNull())
        .fillna(0, [*count_columns, "cancellations"])
        .select(
            day,
            *MEASURE_NAMES,
            labels.season(day).alias("CLASSIFICACAO_ESTACAO"),
            "CLASSIFICACAO_TEMP_MEDIA",
            labels.weekday(day).alias("DIA_SEMANA"),
            *count_columns,
            try_divide("no_shows", col("no_shows") + col("attended")).alias(
                "no_show_rate"
            ),
            "cancellations",
        )
    )

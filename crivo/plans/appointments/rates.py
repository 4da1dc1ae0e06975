"""No-show rates for current appointments, excluding those with an unknown outcome."""

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, percentile, try_divide, when, year

from crivo.functions.codes import flag_label, or_unknown
from crivo.functions.labels import RAIN_BANDS, Bands, weekday
from crivo.operators.ordering import with_descending_rank
from crivo.plans.appointments.patients import MAX_AGE
from crivo.scratch import stage

AGE_GROUPS = Bands(("0-17", "18-39", "40-59", "60+"), (18, 40, 60))
LEAD_TIME_BANDS = Bands(("0", "1-7", "8-30", "31+"), (1, 8, 31))


def filter_known_outcomes(appointments: DataFrame) -> DataFrame:
    """Keep the appointments whose ``no_show`` outcome is not null."""
    return appointments.where(col("no_show").isNotNull())


def patient_segment_columns() -> dict[str, Column]:
    """Return ``sex``, ``age_group`` and ``welfare`` columns, ``UNKNOWN`` if missing or invalid."""
    age = col("age")
    return {
        "sex": or_unknown(col("sex")),
        "age_group": or_unknown(when(age.between(0, MAX_AGE), AGE_GROUPS.label(age))),
        "welfare": flag_label(col("scholarship")),
    }


def rates_by_weather(appointments: DataFrame) -> DataFrame:
    """Compute rates by season, temperature band and rain, with ``lift`` over the season's rate."""
    grouped = filter_known_outcomes(appointments).groupBy(
        col("CLASSIFICACAO_ESTACAO").alias("season"),
        or_unknown(col("CLASSIFICACAO_TEMP_MEDIA")).alias("band"),
        or_unknown(RAIN_BANDS.label(col("PRECIPITACAO_TOTAL_MM"))).alias("rain"),
    )
    season_window = Window.partitionBy("season")
    season_rate = F.sum("no_shows").over(season_window) / F.sum(
        "appointment_count"
    ).over(season_window)
    return _with_no_show_rate(_count_outcomes(grouped)).withColumn(
        "lift", try_divide("no_show_rate", season_rate)
    )


def cube(appointments: DataFrame) -> DataFrame:
    """Compute a cube of rates by sex, age group, welfare and weekday; ``ALL`` marks a total.

    Appointments are pre-aggregated, so the cube expands only the counts into subtotals.
    """
    dimensions = {
        **patient_segment_columns(),
        "week_day": weekday(col("appointment_date")),
    }
    counts = _count_outcomes(
        filter_known_outcomes(appointments).withColumns(dimensions).groupBy(*dimensions)
    )
    return _with_no_show_rate(
        _sum_counts(counts.cube(*dimensions)).fillna("ALL", list(dimensions))
    )


def rates_by_lead_time(appointments: DataFrame) -> DataFrame:
    """Compute rates by lead time band (days from booking to visit) and reminder status."""
    lead_time_counts = _count_outcomes(
        filter_known_outcomes(appointments)
        .where(col("lead_days") >= 0)
        .groupBy("lead_days", flag_label(col("sms_received")).alias("reminded"))
    )
    grouped = lead_time_counts.groupBy(
        LEAD_TIME_BANDS.label(col("lead_days")).alias("lead_band"), "reminded"
    )
    median = percentile("lead_days", 0.5, col("appointment_count")).alias(
        "median_lead_days"
    )
    return _with_no_show_rate(_sum_counts(grouped, median)).select(
        "lead_band",
        "reminded",
        "appointment_count",
        "no_shows",
        "no_show_rate",
        "median_lead_days",
    )


def rank_neighbourhoods(
    appointments: DataFrame, min_appointments: int = 30
) -> DataFrame:
    """Rank neighbourhoods with at least ``min_appointments`` in a year by descending rate."""
    valid_df = filter_known_outcomes(appointments).where(col("place").isNotNull())
    counts = _count_outcomes(
        valid_df.groupBy(year("appointment_date").alias("visit_year"), "place")
    )
    rates = stage(
        _with_no_show_rate(counts.where(col("appointment_count") >= min_appointments))
    )
    rate_bucket = floor(col("no_show_rate") * 1000)
    return with_descending_rank(
        rates, ["visit_year"], "no_show_rate", rate_bucket, "rate_rank"
    )


def _count_outcomes(grouped: GroupedData) -> DataFrame:
    return grouped.agg(
        count("*").alias("appointment_count"), F.sum("no_show").alias("no_shows")
    )


def _sum_counts(grouped: GroupedData, *extra_aggs: Column) -> DataFrame:
    return grouped.agg(
        *(F.sum(name).alias(name) for name in ("appointment_count", "no_shows")),
        *extra_aggs
    )


def _with_no_show_rate(counts: DataFrame) -> DataFrame:
    return counts.withColumn("no_show_rate", col("no_shows") / col("appointment_count"))

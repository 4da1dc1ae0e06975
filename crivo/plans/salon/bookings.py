"""Build and analyse missed bookings from the cancellation and no-show exports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, lit, percentile, when

from crivo.functions.codes import UNKNOWN, or_unknown
from crivo.functions.dates import month_first_date
from crivo.operators.cleaning import parse_or_drop
from crivo.operators.columns import map_text_columns
from crivo.operators.tables import union_by_name
from crivo.plans.salon.cleaning import salon_key

WALK_IN = "AVULSO"
"""Placeholder client code for clients who have no code of their own."""

BOOKING_KEY = ("salon_id", "code", "service", "booking_date")


def parse_cancellations(raw_df: DataFrame) -> DataFrame:
    """Return the rows the cancellation job accepts, with parsed dates and normalized text."""
    parsed_df = parse_or_drop(raw_df, ["cancel_date", "booking_date"], month_first_date)
    return map_text_columns(parsed_df, salon_key)


def parse_no_shows(raw_df: DataFrame) -> DataFrame:
    """Return the rows the no-show job accepts, with parsed ``booking_date`` and normalized text."""
    parsed_df = parse_or_drop(raw_df, ["no_show_date"], month_first_date)
    return map_text_columns(parsed_df, salon_key).withColumnRenamed(
        "no_show_date", "booking_date"
    )


def build_missed_bookings(
    cancellations_df: DataFrame, no_shows_df: DataFrame
) -> DataFrame:
    """Return one row per booking in either parsed source, with its ``outcome`` and days of notice.

    Notice is computed from the earliest cancellation date, ignoring the value the salon recorded.
    """
    events_df = union_by_name(
        cancellations_df.select(
            *BOOKING_KEY, "cancel_date", lit(True).alias("is_cancellation")
        ),
        no_shows_df.select(*BOOKING_KEY, lit(False).alias("is_cancellation")),
    )
    cancel_count = count_if("is_cancellation")
    no_show_count = count_if(~col("is_cancellation"))
    outcome = (
        when(no_show_count == 0, "CANCELLED")
        .when(cancel_count == 0, "NO_SHOW")
        .otherwise("BOTH")
    )
    return (
        events_df.where(col("booking_date").isNotNull())
        .fillna(UNKNOWN, ["code", "service"])
        .groupBy(*BOOKING_KEY)
        .agg(
            cancel_count.alias("cancellations"),
            no_show_count.alias("no_shows"),
            outcome.alias("outcome"),
            datediff("booking_date", F.min("cancel_date")).alias("notice_days"),
        )
    )


def audit_cancellation_notice(cancellations_df: DataFrame) -> DataFrame:
    """Return parsed cancellations whose recorded days of notice are missing, wrong or negative."""
    recorded_days = col("days")
    computed_days = datediff("booking_date", "cancel_date")
    finding = (
        when(recorded_days.isNull(), "MISSING")
        .when(recorded_days != computed_days, "MISMATCH")
        .when(recorded_days < 0, "NEGATIVE")
    )
    return cancellations_df.where(
        computed_days.isNotNull() & finding.isNotNull()
    ).select(
        "row_no",
        "salon_id",
        recorded_days.alias("recorded_days"),
        computed_days.alias("computed_days"),
        finding.alias("finding"),
    )


def summarise_notice_by_staff(cancellations_df: DataFrame) -> DataFrame:
    """Aggregate parsed cancellations and their recorded notice by salon and staff member.

    The exact median is computed from a histogram of notice days, so it scales to large groups.
    """
    histogram_df = cancellations_df.groupBy(
        "salon_id", or_unknown(col("staff")).alias("booked_staff"), "days"
    ).agg(
        count("*").alias("rows"),
        count_if(col("staff") == col("canceled_by")).alias("by_self"),
    )
    notice_days = col("days")
    row_count = col("rows")
    return histogram_df.groupBy("salon_id", col("booked_staff").alias("staff")).agg(
        F.sum(row_count).alias("cancellations"),
        F.sum(when(notice_days == 0, row_count).otherwise(0)).alias("same_day"),
        F.sum(when(notice_days < 0, row_count).otherwise(0)).alias("after_the_day"),
        percentile(notice_days, 0.5, row_count).alias("median_days"),
        F.sum("by_self").alias("entered_by_self"),
    )

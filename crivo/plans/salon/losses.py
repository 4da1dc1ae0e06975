"""Missed-booking reports: lost revenue, client reliability and breakdown by weather."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc_nulls_last,
    lit,
    row_number,
    trunc,
    unix_date,
)

from crivo.functions.codes import UNKNOWN, or_unknown
from crivo.functions.labels import RAIN_BANDS
from crivo.plans.salon.bookings import WALK_IN
from crivo.plans.salon.cleaning import salon_key


def compute_lost_revenue(missed_df: DataFrame, services_df: DataFrame) -> DataFrame:
    """Sum revenue lost to no-shows and late cancellations by salon, month and category.

    A cancellation is late if it gives less than a day's notice. Services that normalize to the
    same code are deduplicated, keeping the highest price.
    """
    price_window = Window.partitionBy("service").orderBy(
        desc_nulls_last("price"), "code"
    )
    prices_df = (
        services_df.withColumn("service", salon_key(col("code")))
        .withColumn("place", row_number().over(price_window))
        .where(col("place") == 1)
        .select("service", salon_key(col("category")).alias("category"), "price")
    )
    price = coalesce("price", lit(0))
    return (
        missed_df.where((col("outcome") != "CANCELLED") | (col("notice_days") <= 0))
        .join(prices_df, "service", "left")
        .groupBy(
            "salon_id",
            trunc("booking_date", "month").alias("month_start"),
            or_unknown(col("category")).alias("category"),
        )
        .agg(
            count("*").alias("lost_bookings"),
            count_if(price == 0).alias("unpriced"),
            F.sum(price).alias("lost_revenue"),
        )
    )


def summarise_client_reliability(missed_df: DataFrame, min_days: int = 2) -> DataFrame:
    """Summarise known clients with at least ``min_days`` missed days, with their 90-day peak."""
    client_key = ["salon_id", "code"]
    client_days_df = (
        missed_df.where(~col("code").isin(UNKNOWN, WALK_IN))
        .groupBy(*client_key, "booking_date")
        .agg(F.max(col("outcome") != "CANCELLED").alias("stayed_away"))
    )
    window_90d = (
        Window.partitionBy(*client_key)
        .orderBy(unix_date("booking_date"))
        .rangeBetween(-89, 0)
    )
    return (
        client_days_df.withColumn("in_90_days", count("*").over(window_90d))
        .groupBy(*client_key)
        .agg(
            count("*").alias("missed_days"),
            count_if("stayed_away").alias("no_show_days"),
            F.min("booking_date").alias("first_date"),
            F.max("booking_date").alias("last_date"),
            F.max("in_90_days").alias("most_in_90_days"),
        )
        .where(col("missed_days") >= min_days)
    )


def missed_bookings_by_weather(
    missed_df: DataFrame, salons_df: DataFrame, station_days_df: DataFrame
) -> DataFrame:
    """Compute missed bookings per salon-day by weekday and weather, including days with none.

    Salons at the same station share its daily weather. They are counted per station rather than
    joined to each day, which avoids fan-out and skew for stations with many salons.
    """
    salon_counts_df = salons_df.groupBy("station").agg(count("*").alias("salons"))
    is_cancelled = col("outcome") == "CANCELLED"
    daily_misses_df = (
        missed_df.groupBy("salon_id", col("booking_date").alias("DATA"))
        .agg(
            count_if(is_cancelled).alias("cancelled"),
            count_if(~is_cancelled).alias("absent"),
        )
        .join(salons_df, "salon_id")
        .groupBy("station", "DATA")
        .agg(F.sum("cancelled").alias("cancelled"), F.sum("absent").alias("no_shows"))
    )
    misses_per_day = (col("cancelled") + col("no_shows")) / col("salon_days")
    return (
        station_days_df.join(daily_misses_df, ["station", "DATA"], "left")
        .fillna(0, ["cancelled", "no_shows"])
        .join(salon_counts_df, "station")
        .groupBy(
            col("DIA_SEMANA").alias("week_day"),
            or_unknown(col("CLASSIFICACAO_TEMP_MEDIA")).alias("band"),
            RAIN_BANDS.label(col("PRECIPITACAO_TOTAL_MM")).alias("rain"),
        )
        .agg(
            F.sum("salons").alias("salon_days"),
            F.sum("cancelled").alias("cancelled"),
            F.sum("no_shows").alias("no_shows"),
        )
        .withColumn("misses_per_day", misses_per_day)
    )

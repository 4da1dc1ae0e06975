"""Neighbourhood-level analyses: weather enrichment, backlog and fuzzy name matching."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, min_by, posexplode, to_date

from crivo.functions import labels
from crivo.functions.text import name_key
from crivo.operators.columns import with_required_column
from crivo.operators.fuzzy import find_closest_matches
from crivo.operators.salting import lookup_join
from crivo.scratch import stage

_DAILY_WEATHER_COLUMNS = (
    "PRECIPITACAO_TOTAL_MM",
    "TEMP_MEDIA_C",
    "CLASSIFICACAO_TEMP_MEDIA",
)


def build_neighbourhood_lookup(neighbourhoods: DataFrame) -> DataFrame:
    """Deduplicate neighbourhoods by normalized name, keeping the lowest id and its station."""
    normalized_df = with_required_column(
        neighbourhoods, "place", name_key(col("neighbourhood"))
    )
    return normalized_df.groupBy("place").agg(
        F.min("neighbourhood_id").alias("neighbourhood_id"),
        min_by("station", "neighbourhood_id").alias("station"),
    )


def with_weather(
    appointments: DataFrame, neighbourhoods: DataFrame, station_days: DataFrame
) -> DataFrame:
    """Enrich each appointment with its neighbourhood's station, daily weather and date labels.

    Both lookups grow with the data and are broadcast only while they are small. Otherwise, the
    date spreads out skewed neighbourhoods: as a salt in the first join and a join key in the second.
    """
    stations = build_neighbourhood_lookup(neighbourhoods).select("place", "station")
    weather = stage(
        station_days.select(
            "station", col("DATA").alias("appointment_date"), *_DAILY_WEATHER_COLUMNS
        )
    )
    appointment_date = col("appointment_date")
    return (
        lookup_join(appointments, stations, ["place"], spread_by="appointment_date")
        .join(weather, ["station", "appointment_date"], "left")
        .select(
            *appointments.columns,
            "station",
            "PRECIPITACAO_TOTAL_MM",
            "TEMP_MEDIA_C",
            labels.season(appointment_date).alias("CLASSIFICACAO_ESTACAO"),
            "CLASSIFICACAO_TEMP_MEDIA",
            labels.weekday(appointment_date).alias("DIA_SEMANA"),
        )
    )


def compute_backlog(appointments: DataFrame) -> DataFrame:
    """Count the appointments booked, due and pending at end of day, per neighbourhood and day."""
    valid_df = appointments.where(col("place").isNotNull() & (col("lead_days") >= 0))
    event_dates = array(to_date("scheduled_at"), "appointment_date")
    daily_counts = (
        valid_df.select(
            "place", posexplode(event_dates).alias("is_due", "calendar_date")
        )
        .groupBy("place", "calendar_date")
        .agg(F.sum(1 - col("is_due")).alias("booked"), F.sum("is_due").alias("due"))
    )
    cumulative_window = Window.partitionBy("place").orderBy("calendar_date")
    return daily_counts.withColumn(
        "waiting", F.sum(col("booked") - col("due")).over(cumulative_window)
    )


def suggest_name_corrections(
    raw_df: DataFrame, neighbourhoods: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Return each unregistered normalized name with its best match within ``max_edits``, if any."""
    lookup_df = stage(build_neighbourhood_lookup(neighbourhoods).drop("station"))
    name_counts = raw_df.groupBy("neighbourhood").count()
    unmatched_df = stage(
        with_required_column(name_counts, "place", name_key(col("neighbourhood")))
        .groupBy("place")
        .agg(F.sum("count").alias("row_count"))
        .join(lookup_df, "place", "anti")
    )
    candidates = lookup_df.select(
        "neighbourhood_id", col("place").alias("matched_place")
    )
    best_matches = find_closest_matches(
        unmatched_df, "place", candidates, "matched_place", max_edits
    )
    return unmatched_df.join(best_matches, "place", "left").select(
        "place", "row_count", "neighbourhood_id", "matched_place", "edit_distance"
    )

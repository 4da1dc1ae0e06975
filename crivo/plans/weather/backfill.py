"""Imputation of station-day values that are missing because of sensor outages."""

from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit, when

from crivo.functions.labels import temperature_band
from crivo.operators.tables import PRIOR_YEAR_SUFFIX, with_prior_year
from crivo.plans.weather.climate import filter_days_with_temperature
from crivo.plans.weather.days import PRIOR_YEAR_MEASURES


def backfill_from_prior_year(days: DataFrame) -> DataFrame:
    """Fill missing station-day measures from the same date in the prior year.

    Only observed values are used, so a backfilled value never propagates to a second year.
    """
    column_pairs = {
        name: (col(name), col(name + PRIOR_YEAR_SUFFIX)) for name in PRIOR_YEAR_MEASURES
    }
    fill_flags = (
        (current.isNull() & prior.isNotNull()).cast("int")
        for current, prior in column_pairs.values()
    )
    filled = with_prior_year(days, "DATA", PRIOR_YEAR_MEASURES, ["station"]).select(
        "station",
        "DATA",
        *(coalesce(*pair).alias(name) for name, pair in column_pairs.items()),
        reduce(add, fill_flags).alias("filled_count"),
    )
    return filled.withColumn(
        "CLASSIFICACAO_TEMP_MEDIA", temperature_band(col("TEMP_MEDIA_C"))
    )


def backfill_from_neighbours(days: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Estimate missing daily mean temperatures from neighbours by inverse distance weighting.

    Many stations can share one neighbour. The donor join key includes the date as well as the
    station, which spreads that neighbour's rows across partitions and limits skew.
    """
    gaps = days.where(col("TEMP_MEDIA_C").isNull()).select("station", "DATA")
    donors = filter_days_with_temperature(days).withColumnRenamed(
        "station", "neighbour"
    )
    temperature = col("TEMP_MEDIA_C")
    weight = when(temperature.isNotNull(), 1 / greatest("distance_m", lit(1)))
    weighted_mean = F.sum(weight * temperature) / F.sum(weight)
    clamped_mean = least(
        greatest(weighted_mean, F.min(temperature)), F.max(temperature)
    )
    return (
        gaps.join(neighbours, "station", "left")
        .join(donors, ["neighbour", "DATA"], "left")
        .groupBy("station", "DATA")
        .agg(
            count(temperature).cast("int").alias("donor_count"),
            clamped_mean.alias("estimated_temp_c"),
        )
    )

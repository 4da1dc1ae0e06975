"""Fit seasonal temperature curves per station and cluster stations by climate."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    cos,
    count,
    covar_pop,
    lit,
    rint,
    sin,
    sqrt,
    try_divide,
    unix_date,
    var_pop,
    when,
)

from crivo.errors import ConvergenceError
from crivo.functions.labels import SEASONS
from crivo.plans.weather.climate import filter_days_with_temperature
from crivo.scratch import stage

DAYS_PER_YEAR = 365.25

_CLUSTER_SEEDS = range(10)


def fit_seasonal_curves(days: DataFrame, min_days: int = 90) -> DataFrame:
    """Fit ``level_c + sine_c * sin(w) + cosine_c * cos(w)`` per station by least squares.

    ``w`` is the date's phase angle in the annual cycle, measured from 1970. Both slopes have a
    closed-form solution from means and covariances, so one aggregation fits all stations.
    """
    angle = 2 * math.pi * unix_date("DATA") / DAYS_PER_YEAR
    features = filter_days_with_temperature(days).withColumns(
        {"sine": sin(angle), "cosine": cos(angle)}
    )
    moments = features.groupBy("station").agg(
        count("*").alias("day_count"),
        *(avg(name).alias(name) for name in ("TEMP_MEDIA_C", "sine", "cosine")),
        var_pop("sine").alias("ss"),
        var_pop("cosine").alias("cc"),
        var_pop("TEMP_MEDIA_C").alias("tt"),
        covar_pop("sine", "cosine").alias("sc"),
        covar_pop("sine", "TEMP_MEDIA_C").alias("st"),
        covar_pop("cosine", "TEMP_MEDIA_C").alias("ct"),
    )
    ss, cc, tt, sc, st, ct = map(col, ("ss", "cc", "tt", "sc", "st", "ct"))
    determinant = ss * cc - sc * sc
    sine_c = try_divide(st * cc - ct * sc, determinant)
    cosine_c = try_divide(ct * ss - st * sc, determinant)
    level_c = col("TEMP_MEDIA_C") - sine_c * col("sine") - cosine_c * col("cosine")
    return moments.where(col("day_count") >= min_days).select(
        "station",
        "day_count",
        level_c.alias("level_c"),
        sine_c.alias("sine_c"),
        cosine_c.alias("cosine_c"),
        sqrt(F.abs(tt - sine_c * st - cosine_c * ct)).alias("rmse_c"),
    )


def compute_season_profiles(days: DataFrame) -> DataFrame:
    """Compute the mean temperature per season for stations with data in all four seasons.

    Daily means have two decimals. Averaging them as whole hundredths prevents floating-point error
    from making identical profiles differ.
    """
    hundredths = rint(col("TEMP_MEDIA_C") * 100)
    season = col("CLASSIFICACAO_ESTACAO")
    season_means = (
        (avg(when(season == name, hundredths)) / 100).alias(f"{name.lower()}_c")
        for name in dict.fromkeys(SEASONS.labels)
    )
    return days.groupBy("station").agg(*season_means).dropna()


def cluster_by_climate(days: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Return season profiles with a ``cluster_id`` assigned by k-means. No cluster is empty."""
    profiles = stage(compute_season_profiles(days))
    profile = array(*profiles.columns[1:])
    distinct_profiles = sorted(
        row[0] for row in profiles.select(profile).distinct().take(num_clusters + 1)
    )
    if len(distinct_profiles) <= num_clusters:
        position = array_position(
            lit(distinct_profiles).cast("array<array<double>>"), profile
        )
        return profiles.withColumn("cluster_id", (position - 1).cast("int"))

    points = profiles.withColumn("features", array_to_vector(profile))
    for seed in _CLUSTER_SEEDS:
        kmeans = KMeans(
            k=num_clusters, seed=seed, maxIter=500, tol=1e-4, predictionCol="cluster_id"
        )
        model = kmeans.fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return model.transform(points).drop("features")
    raise ConvergenceError(
        f"k-means did not find {num_clusters} clusters that all have a station"
    )

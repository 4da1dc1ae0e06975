"""Climate summaries of station days.

The input has one row per station and day, so window partition sizes are bounded by the date
range, regardless of how many readings a station sends.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    first,
    month,
    stddev_samp,
    trunc,
    try_divide,
    unix_date,
    when,
    year,
)

from crivo.functions.labels import RAINY_DAY_MM, TEMPERATURE_BANDS, season_year
from crivo.functions.sums import exact_mean, exact_sum
from crivo.operators.columns import with_required_column
from crivo.operators.tables import collect_check_results

HOT_BANDS = ("QUENTE", "MUITO_QUENTE")
COLD_BANDS = ("FRIO", "MUITO_FRIO")


def filter_days_with_temperature(days: DataFrame) -> DataFrame:
    """Select ``station``, ``DATA`` and ``TEMP_MEDIA_C`` for days with a mean temperature."""
    return days.select("station", "DATA", "TEMP_MEDIA_C").where(
        col("TEMP_MEDIA_C").isNotNull()
    )


def compute_monthly_year_over_year(days: DataFrame) -> DataFrame:
    """Aggregate by station and month, adding metrics from the same month of the prior year."""
    rain = col("PRECIPITACAO_TOTAL_MM")
    monthly_stats = days.groupBy(
        "station", trunc("DATA", "month").alias("month_start")
    ).agg(
        _day_count(),
        exact_sum(rain).alias("rain_mm"),
        count_if(rain >= RAINY_DAY_MM).cast("int").alias("rainy_days"),
        exact_mean(col("TEMP_MEDIA_C")).alias("mean_temp_c"),
        F.max("TEMP_MAXIMA_C").alias("max_temp_c"),
        F.min("TEMP_MINIMA_C").alias("min_temp_c"),
    )
    month_index = year("month_start") * 12 + month("month_start")
    prior_year_window = (
        Window.partitionBy("station").orderBy(month_index).rangeBetween(-12, -12)
    )
    return monthly_stats.withColumns(
        {
            f"prior_{name}": first(name).over(prior_year_window)
            for name in ("day_count", "rain_mm", "mean_temp_c")
        }
    )


def count_bands_by_season(days: DataFrame) -> DataFrame:
    """Count days per temperature band by station and season; summers are not split at year end."""
    band = col("CLASSIFICACAO_TEMP_MEDIA")
    band_conditions = {
        label.lower(): band == label for label in TEMPERATURE_BANDS.labels
    }
    band_conditions["no_band"] = band.isNull()
    return days.groupBy(
        "station",
        season_year(col("DATA")).alias("season_year"),
        col("CLASSIFICACAO_ESTACAO").alias("season"),
    ).agg(
        _day_count(),
        *(
            count_if(condition).cast("int").alias(name)
            for name, condition in band_conditions.items()
        ),
        exact_sum(col("PRECIPITACAO_TOTAL_MM")).alias("rain_mm"),
    )


def compute_rolling_metrics(days: DataFrame) -> DataFrame:
    """Compute rolling rainfall over 7 and 30 calendar days, and mean temperature over 7."""

    def trailing_window(num_days: int) -> WindowSpec:
        return (
            Window.partitionBy("station")
            .orderBy("day_no")
            .rangeBetween(1 - num_days, 0)
        )

    return days.withColumn("day_no", unix_date("DATA")).select(
        "station",
        "DATA",
        F.sum("PRECIPITACAO_TOTAL_MM").over(trailing_window(7)).alias("rain_7d_mm"),
        F.sum("PRECIPITACAO_TOTAL_MM").over(trailing_window(30)).alias("rain_30d_mm"),
        avg("TEMP_MEDIA_C").over(trailing_window(7)).alias("mean_temp_7d_c"),
        count("*").over(trailing_window(30)).cast("int").alias("days_in_30d"),
    )


def compute_temperature_anomalies(days: DataFrame) -> DataFrame:
    """Compute daily anomalies and z-scores against each station's all-years monthly mean."""
    temperature = col("TEMP_MEDIA_C")
    month_window = Window.partitionBy("station", "month")
    has_variance = F.min(temperature).over(month_window) < F.max(temperature).over(
        month_window
    )
    return (
        filter_days_with_temperature(days)
        .withColumn("month", month("DATA"))
        .withColumns(
            {
                "normal_c": avg(temperature).over(month_window),
                "spread": when(
                    has_variance, stddev_samp(temperature).over(month_window)
                ),
            }
        )
        .withColumn("anomaly_c", temperature - col("normal_c"))
        .withColumn("z_score", try_divide("anomaly_c", "spread"))
        .drop("month", "spread")
    )


def find_temperature_spells(days: DataFrame, min_days: int = 3) -> DataFrame:
    """Find heat waves and cold spells: runs of at least ``min_days`` hot or cold calendar days."""
    band = col("CLASSIFICACAO_TEMP_MEDIA")
    spell_kind = when(band.isin(*HOT_BANDS), "HOT").when(band.isin(*COLD_BANDS), "COLD")
    extreme_days = with_required_column(days, "spell_kind", spell_kind)

    # Gaps and islands: date minus row number is constant within a run of consecutive days.
    row_number = F.row_number().over(
        Window.partitionBy("station", "spell_kind").orderBy("DATA")
    )
    hot_peak = when(col("spell_kind") == "HOT", F.max("TEMP_MEDIA_C"))
    return (
        extreme_days.withColumn("spell", unix_date("DATA") - row_number)
        .groupBy("station", "spell_kind", "spell")
        .agg(
            F.min("DATA").alias("first_date"),
            F.max("DATA").alias("last_date"),
            _day_count(),
            hot_peak.otherwise(F.min("TEMP_MEDIA_C")).alias("peak_temp_c"),
        )
        .where(col("day_count") >= min_days)
        .select(
            "station",
            "first_date",
            "last_date",
            "spell_kind",
            "day_count",
            "peak_temp_c",
        )
    )


def find_station_extremes(days: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` wettest, hottest and coldest days per station and year.

    Ties are broken by earliest date.
    """
    rain = col("PRECIPITACAO_TOTAL_MM")
    metrics = {
        "WETTEST": when(rain > 0, rain),
        "HOTTEST": col("TEMP_MAXIMA_C"),
        "COLDEST": col("TEMP_MINIMA_C"),
    }
    candidates = collect_check_results(
        days, ["station", "DATA"], metrics, "record_kind", "record_value"
    )
    value = col("record_value")
    sort_key = when(col("record_kind") == "COLDEST", value).otherwise(-value)
    partition_columns = ["station", "record_year", "record_kind"]
    rank_window = Window.partitionBy(*partition_columns).orderBy(sort_key, "DATA")
    return (
        candidates.withColumn("record_year", year("DATA"))
        .select(
            *partition_columns,
            F.row_number().over(rank_window).alias("record_rank"),
            "DATA",
            value,
        )
        .where(col("record_rank") <= top_n)
    )


def _day_count() -> Column:
    return count("*").cast("int").alias("day_count")

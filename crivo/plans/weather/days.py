"""Aggregate weather readings into labelled daily rows."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from crivo.functions import labels
from crivo.operators.cleaning import round_numbers
from crivo.operators.rollup import (
    COUNT,
    MAX,
    MEAN,
    MIN,
    SUM,
    Measure,
    aggregate_measures,
)
from crivo.operators.tables import with_prior_year
from crivo.plans.weather.readings import (
    MAIN_MEASURES,
    PUBLISHED_SENTINEL_REPLACEMENT,
    parse_dated_readings,
)
from crivo.scratch import stage
from crivo.sources.stored import replace_partitions, write_table

# The daily min and max come from the air temperature, not from the loggers' hourly min and max.
DAILY_MEASURES = (
    Measure("PRECIPITACAO_TOTAL_MM", SUM, "PRECIPITACAO_MM"),
    Measure("TEMP_MEDIA_C", MEAN, "TEMP_AR_C"),
    Measure("TEMP_MAXIMA_C", MAX, "TEMP_AR_C"),
    Measure("TEMP_MINIMA_C", MIN, "TEMP_AR_C"),
    Measure("UMIDADE_MEDIA", MEAN, "UMIDADE_RELATIVA"),
    Measure("VENTO_VELOCIDADE_MEDIA_MS", MEAN, "VENTO_VELOCIDADE_MS"),
)
LINE_COUNT = Measure("line_count", COUNT)
DAILY_MEASURES_WITH_COUNT = (*DAILY_MEASURES, LINE_COUNT)

MEASURE_NAMES = tuple(measure.name for measure in DAILY_MEASURES)
LABEL_NAMES = ("CLASSIFICACAO_ESTACAO", "CLASSIFICACAO_TEMP_MEDIA", "DIA_SEMANA")

PRIOR_YEAR_MEASURES = MEASURE_NAMES[1:]
"""All measures except precipitation, whose prior-year value is not informative."""

STATION_DAY_SCHEMA = ", ".join(
    [
        "station string, DATA date",
        *(f"{name} double" for name in MEASURE_NAMES),
        *(f"{name} string" for name in LABEL_NAMES),
        "line_count bigint",
    ]
)


def round_and_label(days: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Round the measures to two decimals and add season, temperature band and weekday after them.

    The band is derived from the rounded mean so that it is consistent with the published value.
    """
    date_col = col("DATA")
    label_cols = (
        labels.season(date_col),
        labels.temperature_band(col("TEMP_MEDIA_C")),
        labels.weekday(date_col),
    )
    leading_cols = [*keys, "DATA", *MEASURE_NAMES]
    return round_numbers(days, MEASURE_NAMES).select(
        *leading_cols,
        *(label.alias(name) for name, label in zip(LABEL_NAMES, label_cols)),
        *(name for name in days.columns if name not in leading_cols),
    )


def aggregate_daily(
    lines: DataFrame, keys: Sequence[str], sentinel_as: float | None
) -> DataFrame:
    """Aggregate raw lines by ``keys`` and date into measures, labels and ``line_count``."""
    readings = parse_dated_readings(lines, MAIN_MEASURES, sentinel_as)
    return round_and_label(
        aggregate_measures(readings, [*keys, "DATA"], DAILY_MEASURES_WITH_COUNT), keys
    )


def aggregate_pooled_days(lines: DataFrame) -> DataFrame:
    """Aggregate by date across all stations, treating the sentinel as 0 as the trusted file does."""
    return aggregate_daily(lines, [], PUBLISHED_SENTINEL_REPLACEMENT)


def aggregate_station_days(lines: DataFrame) -> DataFrame:
    """Aggregate by station and date for downstream analyses, treating the sentinel as null."""
    return aggregate_daily(lines, ["station"], None)


def join_prior_year(days: DataFrame) -> DataFrame:
    """Join each pooled day's measures with the prior year's temperatures, humidity and wind."""
    return with_prior_year(
        days.select("DATA", *MEASURE_NAMES), "DATA", PRIOR_YEAR_MEASURES
    )


def write_station_days(
    lines: DataFrame, path: str, years: Collection[int] | None = None
) -> None:
    """Overwrite the station-day partitions for ``years``, by default every year in ``lines``."""
    days = aggregate_station_days(lines).withColumn("year", F.year("DATA"))
    if years is None:
        replace_partitions(days, path, "year")
        return
    selected_days = stage(days.where(col("year").isin(*years)))
    for year in years:
        write_table(
            selected_days.where(col("year") == year).drop("year"), f"{path}/year={year}"
        )


def read_station_days(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored station days, including the ``year`` column for partition pruning."""
    return spark.read.schema(f"{STATION_DAY_SCHEMA}, year int").parquet(path)

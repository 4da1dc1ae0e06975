"""Per-station profiles: diurnal cycle, wind rose and measure quantiles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, hour, to_date, when

from crivo.functions.labels import Bands, season
from crivo.operators.columns import with_required_column
from crivo.operators.sketches import quantiles_with_total
from crivo.plans.weather.readings import (
    HUMIDITY,
    TEMPERATURE,
    WIND_SPEED,
    parse_dated_readings,
    parse_timestamped_readings,
)
from crivo.sources.layouts import STATION_MEASURES

COMPASS_SECTORS = Bands(
    ("N", "NE", "E", "SE", "S", "SW", "W", "NW", "N"),
    tuple(22.5 + 45 * step for step in range(8)),
)


def compute_diurnal_cycle(lines: DataFrame) -> DataFrame:
    """Compute mean temperature, humidity and radiation per station, season and hour."""
    readings = parse_timestamped_readings(
        lines, [TEMPERATURE, HUMIDITY, "radiacao_kj_m2"]
    )
    return readings.groupBy(
        "station",
        season(to_date("observed_at")).alias("season"),
        hour("observed_at").alias("hour_utc"),
    ).agg(
        count("*").alias("line_count"),
        avg("TEMP_AR_C").alias("mean_temp_c"),
        avg("UMIDADE_RELATIVA").alias("mean_humidity"),
        avg("RADIACAO_KJ_M2").alias("mean_radiation"),
    )


def compute_wind_rose(lines: DataFrame) -> DataFrame:
    """Compute wind frequency and mean speed per station for eight compass sectors plus calm."""
    speed = col("VENTO_VELOCIDADE_MS")
    direction = col("VENTO_DIRECAO_GRAUS")
    sector = when(speed == 0, "CALM").otherwise(COMPASS_SECTORS.label(direction))
    readings = parse_dated_readings(lines, [WIND_SPEED, "vento_direcao_graus"])
    valid_sector = when((speed >= 0) & direction.between(0, 360), sector)
    sector_stats = (
        with_required_column(readings, "sector", valid_sector)
        .groupBy("station", "sector")
        .agg(count("*").alias("line_count"), avg(speed).alias("mean_speed_ms"))
    )
    share = col("line_count") / F.sum("line_count").over(Window.partitionBy("station"))
    return sector_stats.select(
        "station", "sector", "line_count", share.alias("share"), "mean_speed_ms"
    )


def estimate_measure_quantiles(lines: DataFrame) -> DataFrame:
    """Estimate the 1st, 50th and 99th percentiles of every measure, per station and overall."""
    readings = parse_dated_readings(lines).select("station", *STATION_MEASURES)
    quantiles = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
    return quantiles_with_total(
        readings, "station", STATION_MEASURES, quantiles, label="measure"
    )

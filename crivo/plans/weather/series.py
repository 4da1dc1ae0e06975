"""Time series analyses of station readings: outages, faults, rain events and gap interpolation.

All functions expect current readings, at most one per station and minute. Series are partitioned
into 30-day blocks, which bounds a window to about 45,000 readings regardless of skew. The input
is counted to choose the number of partitions, so it should be materialised first.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    get,
    isnull,
    lag,
    lit,
    posexplode,
    sequence,
    struct,
    try_divide,
    when,
)

from crivo.functions.dates import DAY, HOUR, from_epoch_seconds, to_epoch_seconds
from crivo.functions.sums import exact_difference
from crivo.operators.rollup import MAX, SUM, Measure
from crivo.operators.sequences import find_runs, with_adjacent_rows
from crivo.operators.tables import estimate_num_partitions
from crivo.plans.weather.readings import MAIN_MEASURES

BLOCK_SECONDS = 30 * DAY


def find_sensor_outages(readings: DataFrame, min_readings: int = 3) -> DataFrame:
    """Find runs of consecutive null values for each main sensor, with the recovery time."""
    block_window = Window.partitionBy("station", "block").orderBy("at")
    null_flags = array(*map(isnull, MAIN_MEASURES))
    flagged = _repartition_by_block(_with_time_block(readings)).withColumn(
        "now", null_flags
    )
    flagged = flagged.withColumn("before", lag("now").over(block_window))

    # Keep only the first reading of each non-null run, since only that one can end an outage.
    sensor_states = (
        flagged.select(
            "station", "block", "at", "before", posexplode("now").alias("no", "silent")
        )
        .where(col("silent") | coalesce(get("before", "no"), lit(True)))
        .withColumn("measure", get(lit(list(MAIN_MEASURES)), "no"))
    )
    runs = find_runs(
        sensor_states,
        ["station", "measure"],
        "at",
        "block",
        alike=["silent"],
        min_rows=min_readings,
    )
    recovered_at = from_epoch_seconds(col("next_at")).alias("recovered_at")
    return runs.where("silent").select(
        "station", "measure", *_run_summary_columns(), recovered_at
    )


def find_stuck_thermometers(readings: DataFrame, min_readings: int = 6) -> DataFrame:
    """Find runs of consecutive readings with the same temperature, regardless of time gaps."""
    temperatures = _repartition_by_block(_select_temperatures(readings))
    runs = find_runs(
        temperatures,
        ["station"],
        "at",
        "block",
        alike=["temp_c"],
        min_rows=min_readings,
    )
    return runs.select(
        "station", lit("STUCK").alias("fault"), *_run_summary_columns(), "temp_c"
    )


def find_temperature_spikes(
    readings: DataFrame, threshold_c: float = 10, max_gap_hours: int = 12
) -> DataFrame:
    """Find readings over ``threshold_c`` above or below both adjacent ones within ``max_gap_hours``."""
    temperatures = _temperatures_with_neighbours(readings, max_gap_hours)
    diff_from_previous, diff_from_next = (
        exact_difference(col("temp_c"), col(neighbour)["temp_c"])
        for neighbour in ("previous", "next")
    )
    is_peak = (diff_from_previous > threshold_c) & (diff_from_next > threshold_c)
    is_dip = (diff_from_previous < -threshold_c) & (diff_from_next < -threshold_c)
    observed_at = from_epoch_seconds(col("at"))
    return temperatures.where(is_peak | is_dip).select(
        "station",
        lit("SPIKE").alias("fault"),
        observed_at.alias("first_at"),
        observed_at.alias("last_at"),
        lit(1).cast("bigint").alias("reading_count"),
        "temp_c",
    )


def find_thermometer_faults(readings: DataFrame) -> DataFrame:
    """Return the union of stuck-thermometer runs and temperature spikes."""
    return find_stuck_thermometers(readings).unionByName(
        find_temperature_spikes(readings)
    )


def find_rain_events(readings: DataFrame, max_dry_hours: int = 6) -> DataFrame:
    """Group rainy readings into events, separated by more than ``max_dry_hours`` without rain."""
    rain_mm = col("PRECIPITACAO_MM")
    peak_sort_key = struct(rain_mm.alias("mm"), (-col("at")).alias("earliness"))
    rainy_readings = _repartition_by_block(
        _with_time_block(readings.where(rain_mm > 0))
    ).withColumn("peak", peak_sort_key)
    measures = [
        Measure("rain_mm", SUM, "PRECIPITACAO_MM"),
        Measure("peak", MAX, "peak"),
    ]
    events = find_runs(
        rainy_readings,
        ["station"],
        "at",
        "block",
        max_gap=max_dry_hours * HOUR,
        measures=measures,
    )
    return events.select(
        "station",
        *_run_summary_columns(),
        "rain_mm",
        col("peak.mm").alias("peak_mm"),
        from_epoch_seconds(-col("peak.earliness")).alias("peak_at"),
    )


def resample_hourly_temperatures(
    readings: DataFrame, max_gap_hours: int = 6
) -> DataFrame:
    """Resample each station's temperature to whole hours, linearly interpolating short gaps."""
    temperatures = _temperatures_with_neighbours(readings, max_gap_hours)
    reading_at = col("at")
    temp_c = col("temp_c")
    next_reading = col("next")

    # Each reading covers the whole hours from its own time (inclusive) to the next one's (exclusive).
    first_hour = ceil(reading_at / HOUR)
    last_hour = floor(coalesce(next_reading["at"] - 1, reading_at) / HOUR)
    hours = when(first_hour <= last_hour, sequence(first_hour, last_hour))
    hour_at = col("hour") * HOUR
    gap_fraction = try_divide(hour_at - reading_at, next_reading["at"] - reading_at)
    interpolated_temp_c = temp_c + (next_reading["temp_c"] - temp_c) * gap_fraction
    return temperatures.withColumn("hour", explode(hours)).select(
        "station",
        from_epoch_seconds(hour_at).alias("hour_at"),
        when(hour_at == reading_at, temp_c)
        .otherwise(interpolated_temp_c)
        .alias("temp_c"),
        (hour_at != reading_at).alias("interpolated"),
    )


def _with_time_block(readings: DataFrame) -> DataFrame:
    epoch_readings = readings.withColumn("at", to_epoch_seconds(col("observed_at")))
    return epoch_readings.withColumn("block", floor(col("at") / BLOCK_SECONDS))


def _repartition_by_block(df: DataFrame) -> DataFrame:
    return df.repartition(estimate_num_partitions(df), "station", "block")


def _select_temperatures(readings: DataFrame) -> DataFrame:
    non_null_readings = readings.where(col("TEMP_AR_C").isNotNull())
    return _with_time_block(non_null_readings).withColumnRenamed("TEMP_AR_C", "temp_c")


def _temperatures_with_neighbours(readings: DataFrame, max_gap_hours: int) -> DataFrame:
    return with_adjacent_rows(
        _select_temperatures(readings),
        ["station"],
        "at",
        "temp_c",
        reach=max_gap_hours * HOUR,
        span=BLOCK_SECONDS,
    )


def _run_summary_columns() -> list[Column]:
    return [
        from_epoch_seconds(col("first_at")).alias("first_at"),
        from_epoch_seconds(col("last_at")).alias("last_at"),
        col("row_count").alias("reading_count"),
    ]

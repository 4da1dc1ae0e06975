"""Entry points for the weather jobs and analyses, which read from an archive folder."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from crivo.functions.dates import to_epoch_seconds
from crivo.operators.cleaning import Step
from crivo.operators.nearest import find_nearest_neighbours
from crivo.plans.stations import queries as stations
from crivo.plans.stations.catalog import build_station_catalog
from crivo.plans.weather import (
    audits,
    backfill,
    climate,
    daily_job,
    daily_loads,
    days,
    forecast,
    line_job,
    network,
    normals,
    profiles,
    readings,
    series,
    versions,
)
from crivo.scratch import Workspace, create_scratch_folder, stage
from crivo.sources.archive import read_table
from crivo.sources.csv_files import read_csv
from crivo.sources.replay import build_batch_filters
from crivo.sources.restore import restore_station_files
from crivo.sources.stored import publish_table

FORECAST_FROM = date(2024, 7, 1)


def _files(spark: SparkSession, archive: str) -> DataFrame:
    return read_table(spark, archive, "weather_files")


def _read_weather_lines(spark: SparkSession, archive: str) -> DataFrame:
    return read_table(spark, archive, "weather_readings")


def _read_lines_with_arrival_time(spark: SparkSession, archive: str) -> DataFrame:
    return versions.with_arrival_time(
        _read_weather_lines(spark, archive), _files(spark, archive)
    )


def _stage_current_readings(
    spark: SparkSession, archive: str, measures: Sequence[str]
) -> DataFrame:
    current_readings = versions.get_current_readings(
        _read_lines_with_arrival_time(spark, archive), measures
    )
    return stage(
        current_readings.select(*versions.READING_KEY, *map(str.upper, measures))
    )


def _days(spark: SparkSession, archive: str) -> DataFrame:
    return days.aggregate_station_days(_read_weather_lines(spark, archive))


def _stage_station_days(spark: SparkSession, archive: str, *measures: str) -> DataFrame:
    """Materialise station days so that an analysis reading them twice parses the lines only once."""
    return stage(_days(spark, archive).select("station", "DATA", *measures))


def _run_daily_job(spark: SparkSession, archive: str) -> tuple[str, str]:
    """Run the daily job on the restored station files and return the trusted and quarantine paths."""
    scratch_dir = create_scratch_folder(spark, "weather")
    raw_path, trusted_path, quarantine_path = (
        f"{scratch_dir}/{subdir}" for subdir in ("raw", "trusted", "quarantine")
    )
    restore_station_files(
        _files(spark, archive), _read_weather_lines(spark, archive), raw_path
    )
    daily_job.clean_weather(spark, raw_path, trusted_path, quarantine_path)
    return trusted_path, quarantine_path


def weather_daily(spark: SparkSession, archive: str) -> DataFrame:
    """Run the daily job on the restored station files, and return the trusted CSV's rows."""
    trusted_path, _ = _run_daily_job(spark, archive)
    return read_csv(spark, trusted_path, daily_job.TRUSTED_SCHEMA, parse_dates=False)


def weather_daily_problems(spark: SparkSession, archive: str) -> DataFrame:
    """Count quarantined records per station file and problem, and locate the first occurrence."""
    _, quarantine_path = _run_daily_job(spark, archive)
    return daily_job.count_problems_per_file(spark.read.parquet(quarantine_path))


def weather_daily_incremental(spark: SparkSession, archive: str) -> DataFrame:
    """Replay the station files in arrival order, loading each batch into the daily table."""
    scratch_dir = create_scratch_folder(spark, "weather")
    raw_path = f"{scratch_dir}/raw"
    table_path = f"{scratch_dir}/days"
    files = _files(spark, archive)
    lines = _read_weather_lines(spark, archive)
    for batch_filter in build_batch_filters(
        files, to_epoch_seconds(col("received_at"))
    ):
        restore_station_files(files.where(batch_filter), lines, raw_path)
        daily_loads.load_new_files(spark, raw_path, table_path)
    return daily_loads.read_loaded_days(spark, table_path)


def weather_readings_typed(spark: SparkSession, archive: str) -> DataFrame:
    """Publish every dated line with a parsed date, a normalised time and 17 numeric measures."""
    typed_readings = readings.parse_dated_readings(
        _read_weather_lines(spark, archive),
        sentinel_as=readings.PUBLISHED_SENTINEL_REPLACEMENT,
    )
    return publish_table(
        typed_readings, f"{create_scratch_folder(spark, 'weather')}/readings"
    )


def strict_number_chain(
    spark: SparkSession,
    archive: str,
    steps: Sequence[Step] = line_job.STRICT_NUMBER_STEPS,
) -> DataFrame:
    """Publish lines as CSV, quarantining the entire line if any measure fails to parse."""
    scratch_dir = create_scratch_folder(spark, "weather")
    output_paths = f"{scratch_dir}/published", f"{scratch_dir}/quarantine"
    return line_job.publish_lines(
        _read_weather_lines(spark, archive), *output_paths, steps
    )


def weather_readings_upsert(spark: SparkSession, archive: str) -> DataFrame:
    """Upsert the deliveries in batches, keeping the latest reading per station and timestamp."""
    table_path = f"{create_scratch_folder(spark, 'weather')}/current"
    delivered_lines = _read_lines_with_arrival_time(spark, archive)
    for batch_filter in build_batch_filters(_files(spark, archive), col("file_id")):
        versions.upsert_deliveries(delivered_lines.where(batch_filter), table_path)
    return versions.read_current_readings(spark, table_path)


def weather_station_daily(spark: SparkSession, archive: str) -> DataFrame:
    """Write labelled station days partitioned by year, treating the sentinel as null."""
    table_path = f"{create_scratch_folder(spark, 'weather')}/station_days"
    days.write_station_days(_read_weather_lines(spark, archive), table_path)
    return days.read_station_days(spark, table_path).drop("year")


def prior_year_join(spark: SparkSession, archive: str) -> DataFrame:
    """Join each trusted day to the temperatures, humidity and wind of one year earlier."""
    accepted_lines = audits.filter_accepted_lines(
        _read_weather_lines(spark, archive), _files(spark, archive)
    )
    return days.join_prior_year(stage(days.aggregate_pooled_days(accepted_lines)))


def weather_file_audit(spark: SparkSession, archive: str) -> DataFrame:
    """Report the status, date range and arrival delay of each delivered file."""
    return audits.audit_files(
        _files(spark, archive), _read_weather_lines(spark, archive)
    )


def weather_value_rejects(spark: SparkSession, archive: str) -> DataFrame:
    """Quarantine each unparseable date, time and measure, with its file and line number."""
    rejects = audits.find_invalid_values(_read_weather_lines(spark, archive))
    return publish_table(
        rejects, f"{create_scratch_folder(spark, 'weather')}/quarantine"
    )


def weather_plausibility_checks(spark: SparkSession, archive: str) -> DataFrame:
    """Flag values that are physically impossible or inconsistent with others on the same line."""
    return audits.check_plausibility(_read_weather_lines(spark, archive))


def weather_sentinel_impact(spark: SparkSession, archive: str) -> DataFrame:
    """Show where treating the sentinel as 0 distorts a station day's mean temperature and band."""
    return audits.measure_sentinel_impact(_read_weather_lines(spark, archive))


def weather_completeness(spark: SparkSession, archive: str) -> DataFrame:
    """Count the days with data per station and month, including months with no data."""
    return audits.compute_monthly_completeness(_read_weather_lines(spark, archive))


def weather_redelivery_changes(spark: SparkSession, archive: str) -> DataFrame:
    """List the values that differ between the first and the current version of a reading."""
    return versions.find_redelivery_changes(
        _read_lines_with_arrival_time(spark, archive)
    )


def weather_sensor_outages(spark: SparkSession, archive: str) -> DataFrame:
    """List the periods in which a station reported but a main sensor's values were missing."""
    return series.find_sensor_outages(
        _stage_current_readings(spark, archive, readings.MAIN_MEASURES)
    )


def weather_thermometer_faults(spark: SparkSession, archive: str) -> DataFrame:
    """Detect stuck thermometers and temperature spikes."""
    return series.find_thermometer_faults(
        _stage_current_readings(spark, archive, [readings.TEMPERATURE])
    )


def weather_hourly_interpolation(spark: SparkSession, archive: str) -> DataFrame:
    """Resample each station's temperature to hourly, interpolating gaps of up to six hours."""
    return series.resample_hourly_temperatures(
        _stage_current_readings(spark, archive, [readings.TEMPERATURE])
    )


def weather_rain_events(spark: SparkSession, archive: str) -> DataFrame:
    """Group rainy readings into events, with their total and peak rainfall."""
    return series.find_rain_events(
        _stage_current_readings(spark, archive, [readings.RAIN])
    )


def weather_backfill_prior_year(spark: SparkSession, archive: str) -> DataFrame:
    """Backfill the missing measures of station days from the same date one year earlier."""
    return backfill.backfill_from_prior_year(
        _stage_station_days(spark, archive, *days.PRIOR_YEAR_MEASURES)
    )


def weather_backfill_neighbours(spark: SparkSession, archive: str) -> DataFrame:
    """Estimate missing daily mean temperatures from the three nearest stations."""
    neighbours = stations.station_nearest_neighbours(spark, archive)
    return backfill.backfill_from_neighbours(
        _stage_station_days(spark, archive, "TEMP_MEDIA_C"), neighbours
    )


def weather_monthly_year_over_year(spark: SparkSession, archive: str) -> DataFrame:
    """Compute monthly aggregates per station, with a year-over-year comparison."""
    return climate.compute_monthly_year_over_year(_days(spark, archive))


def weather_season_bands(spark: SparkSession, archive: str) -> DataFrame:
    """Count each station's days per temperature band in every season."""
    return climate.count_bands_by_season(_days(spark, archive))


def weather_rolling_windows(spark: SparkSession, archive: str) -> DataFrame:
    """Compute rolling 7-day and 30-day rainfall and 7-day mean temperature per station day."""
    return climate.compute_rolling_metrics(_days(spark, archive))


def weather_temperature_anomalies(spark: SparkSession, archive: str) -> DataFrame:
    """Compute each day's temperature anomaly and z-score for its station and calendar month."""
    return climate.compute_temperature_anomalies(_days(spark, archive))


def weather_spells(spark: SparkSession, archive: str) -> DataFrame:
    """Find each station's heat waves and cold spells of three days or more."""
    return climate.find_temperature_spells(_days(spark, archive))


def weather_station_records(spark: SparkSession, archive: str) -> DataFrame:
    """List each station's three wettest, hottest and coldest days of each year."""
    return climate.find_station_extremes(_days(spark, archive))


def weather_diurnal_cycle(spark: SparkSession, archive: str) -> DataFrame:
    """Average each station's readings by season and hour of day."""
    return profiles.compute_diurnal_cycle(_read_weather_lines(spark, archive))


def weather_wind_rose(spark: SparkSession, archive: str) -> DataFrame:
    """Compute wind frequency and mean speed per station and direction."""
    return profiles.compute_wind_rose(_read_weather_lines(spark, archive))


def approx_weather_quantiles(spark: SparkSession, archive: str) -> DataFrame:
    """Estimate the median and tail quantiles of every measure, as data quality thresholds."""
    return profiles.estimate_measure_quantiles(_read_weather_lines(spark, archive))


def weather_network_temperature(spark: SparkSession, archive: str) -> DataFrame:
    """Compute a network-wide daily temperature that is robust to station dropouts."""
    return network.compute_network_temperature(_days(spark, archive))


def weather_series_homogenisation(spark: SparkSession, archive: str) -> DataFrame:
    """Correct each station's daily means for persistent level shifts relative to its neighbours."""
    daily_means = _stage_station_days(spark, archive, "TEMP_MEDIA_C")
    neighbours = stations.station_nearest_neighbours(spark, archive)
    return network.homogenise(daily_means, stage(neighbours))


def observer_series_homogenisation(spark: SparkSession, archive: str) -> DataFrame:
    """Correct manual stations for level shifts, including those that revert or affect neighbours."""
    observer_stations = build_station_catalog(
        read_table(spark, archive, "observer_files")
    )
    observer_days = days.aggregate_station_days(
        read_table(spark, archive, "observer_readings")
    )
    with Workspace() as workspace:
        daily_means = workspace.stage(
            observer_days.select("station", "DATA", "TEMP_MEDIA_C")
        )
        neighbours = workspace.stage(
            find_nearest_neighbours(observer_stations, "station", stations.NEIGHBOURS)
        )
        homogenised = network.homogenise(daily_means, neighbours, revisions=3)
    result_columns = (
        "examined",
        "segment_no",
        "adjustment_c",
        col("homogenised_c").alias("corrected_c"),
    )
    return homogenised.select(*daily_means.columns, *result_columns)


def station_seasonal_curve(spark: SparkSession, archive: str) -> DataFrame:
    """Fit an annual temperature curve per station, giving a smooth climate normal for any date."""
    return normals.fit_seasonal_curves(_days(spark, archive))


def station_climate_clusters(spark: SparkSession, archive: str) -> DataFrame:
    """Cluster the stations into four climate types by their seasonal temperatures."""
    return normals.cluster_by_climate(_days(spark, archive))


def temperature_next_day_forecast(
    spark: SparkSession, archive: str, forecast_from: date = FORECAST_FROM
) -> DataFrame:
    """Train a model of each station's next-day mean temperature, and test it on later days."""
    daily_temperatures = _stage_station_days(
        spark, archive, "TEMP_MEDIA_C", "TEMP_MAXIMA_C", "TEMP_MINIMA_C"
    )
    return forecast.forecast_next_day(daily_temperatures, forecast_from).days

"""Queries that run each streaming job to completion on a replay of an archive directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from crivo.scratch import create_scratch_folder
from crivo.sources.replay import replay_to_inbox
from crivo.streaming import (
    appointments,
    board,
    rain_alerts,
    salon_matches,
    station_days,
)
from crivo.streaming.running import await_all


def _replay_as_stream(
    spark: SparkSession, archive: str, table: str, columns: Sequence[str] = ("*",)
) -> DataFrame:
    return replay_to_inbox(spark, archive, table, columns).stream(spark)


def stream_weather_daily(spark: SparkSession, archive: str) -> DataFrame:
    """Maintain labelled daily aggregates per station from a stream of raw lines."""
    path = create_scratch_folder(spark, "station-days")
    lines = _replay_as_stream(
        spark, archive, "weather_readings", station_days.INPUT_COLUMNS
    )
    await_all(station_days.start_station_days(lines, path))
    return station_days.read_streamed_days(spark, path)


def stream_station_latest(spark: SparkSession, archive: str) -> DataFrame:
    """Track each station's latest temperature and flag stations that have stopped reporting."""
    path = create_scratch_folder(spark, "board")
    lines = _replay_as_stream(spark, archive, "weather_readings", board.INPUT_COLUMNS)
    await_all(board.start_board(lines, path))
    return board.read_station_status(spark, path)


def stream_rain_alerts(spark: SparkSession, archive: str) -> DataFrame:
    """Raise an alert when a station records at least 50 mm of rain in a 24-hour sliding window."""
    path = create_scratch_folder(spark, "rain-alerts")
    lines = _replay_as_stream(
        spark, archive, "weather_readings", rain_alerts.INPUT_COLUMNS
    )
    await_all(rain_alerts.start_rain_alerts(lines, path))
    return rain_alerts.read_rain_alerts(spark, path)


def stream_appointments_clean(spark: SparkSession, archive: str) -> DataFrame:
    """Clean appointment rows as they arrive and append them to the trusted zone exactly once."""
    path = create_scratch_folder(spark, "appointments")
    raw_df = _replay_as_stream(spark, archive, "appointments")
    await_all(appointments.start_appointment_cleaning(raw_df, path))
    return appointments.read_cleaned_appointments(spark, path)


def stream_cancel_no_show_match(spark: SparkSession, archive: str) -> DataFrame:
    """Match no-shows against cancellations to find clients incorrectly marked as no-shows."""
    path = create_scratch_folder(spark, "matches")
    cancellations = _replay_as_stream(spark, archive, "salon_cancellations")
    no_shows = _replay_as_stream(spark, archive, "salon_no_shows")
    await_all(salon_matches.start_matching(cancellations, no_shows, path))
    return salon_matches.read_matches(spark, path)

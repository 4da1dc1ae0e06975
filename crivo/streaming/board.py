"""Streaming job that maintains a status board of each station's latest temperature."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from crivo.functions.dates import HOUR, to_epoch_seconds
from crivo.plans.weather.readings import TEMPERATURE, parse_timestamped_readings
from crivo.sources.incremental import IncrementalTable, by_hash
from crivo.streaming.running import start_foreach_batch

INPUT_COLUMNS = ("file_id", "line_no", "station", "data", "hora_utc", TEMPERATURE)
NUM_PARTITIONS = 8


def start_board(
    lines: DataFrame, path: str, every: str | None = None
) -> StreamingQuery:
    """Update the board at ``path`` after each batch. Late readings never overwrite newer ones."""
    table = IncrementalTable(lines.sparkSession, path, _aggregate_latest_per_station)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(batch_df, by_hash("station", NUM_PARTITIONS), load_id=batch_id)

    readings_df = parse_timestamped_readings(lines, [TEMPERATURE]).where(
        col("TEMP_AR_C").isNotNull()
    )
    updates_df = readings_df.select(
        "station",
        struct("observed_at", "file_id", "line_no", "TEMP_AR_C").alias("latest"),
        lit(1).alias("line_count"),
    )
    return start_foreach_batch(updates_df, process_batch, path, every)


def read_station_status(
    spark: SparkSession, path: str, silent_after_hours: int = 24
) -> DataFrame:
    """Read the latest temperature and status of each station.

    A station is ``silent`` if its last reading is more than ``silent_after_hours`` older than the
    latest reading across all stations.
    """
    board_df = IncrementalTable(spark, path, _aggregate_latest_per_station).read()
    last_at = col("latest.observed_at")
    max_epoch_seconds = board_df.select(F.max(to_epoch_seconds(last_at))).scalar()
    return board_df.select(
        "station",
        last_at.alias("last_at"),
        col("latest.TEMP_AR_C").alias("temp_c"),
        "line_count",
        (
            max_epoch_seconds - to_epoch_seconds(last_at) > silent_after_hours * HOUR
        ).alias("silent"),
    )


def _aggregate_latest_per_station(entries: DataFrame) -> DataFrame:
    return entries.groupBy("station").agg(
        F.max("latest").alias("latest"), F.sum("line_count").alias("line_count")
    )

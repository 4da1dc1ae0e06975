"""Streaming job that raises heavy rain alerts over a 24-hour sliding window."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, to_date
from pyspark.sql.streaming import StreamingQuery

from crivo.functions.sums import exact_sum
from crivo.plans.weather.readings import RAIN, parse_timestamped_readings
from crivo.scratch import held
from crivo.sources.incremental import IncrementalTable, Period, by_period
from crivo.streaming.running import start_foreach_batch

INPUT_COLUMNS = ("station", "data", "hora_utc", RAIN)
ALERT_MM = 50.0
WINDOW_HOURS = 24
SLIDE_HOURS = 6

_WINDOW_KEY = ["station", "window_start", "window_end"]


def start_rain_alerts(
    lines: DataFrame,
    path: str,
    every: str | None = None,
    period: Period = "month",
    alert_mm: float = ALERT_MM,
) -> StreamingQuery:
    """Maintain a table at ``path`` of the windows where a station's rainfall reached ``alert_mm``.

    Deduplicated readings with rainfall are also stored, so a resent line is counted once no matter
    how late it arrives. After each batch, the affected windows are recomputed from the stored
    readings for the same stations on the days those windows cover.
    """
    partitioning = by_period("observed_at", period)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        readings_table = IncrementalTable(batch_df.sparkSession, f"{path}/readings")
        alerts_table = IncrementalTable(
            batch_df.sparkSession, f"{path}/alerts", _get_latest_alerts
        )
        with held(batch_df) as new_df:
            readings_table.merge(new_df, partitioning, load_id=batch_id)
            affected_windows_df = (
                _assign_sliding_windows(new_df).select(*_WINDOW_KEY).distinct()
            )
            window_bound = explode(array("window_start", "window_end"))
            bounds_df = affected_windows_df.select(
                "station", window_bound.alias("observed_at")
            )
            stored_df = readings_table.read(
                partitioning.numbers_in(bounds_df),
                lambda df: _filter_to_affected_days(bounds_df, df),
            )
            alerts_df = _compute_alerts(
                _assign_sliding_windows(stored_df).join(
                    affected_windows_df, _WINDOW_KEY, "semi"
                ),
                alert_mm,
            )
            alerts_table.merge(
                alerts_df, by_period("window_start", period), load_id=batch_id
            )

    rainfall_df = parse_timestamped_readings(lines, [RAIN]).where(
        col("PRECIPITACAO_MM") > 0
    )
    return start_foreach_batch(
        rainfall_df.select("station", "observed_at", "PRECIPITACAO_MM"),
        process_batch,
        path,
        every,
    )


def read_rain_alerts(spark: SparkSession, path: str) -> DataFrame:
    """Read the alerts as of the latest batch."""
    return IncrementalTable(spark, f"{path}/alerts", _get_latest_alerts).read()


def _filter_to_affected_days(bounds_df: DataFrame, readings_df: DataFrame) -> DataFrame:
    day = to_date("observed_at").alias("day")
    affected_days_df = bounds_df.select("station", day).distinct()
    return (
        readings_df.select("*", day)
        .join(affected_days_df, ["station", "day"], "semi")
        .drop("day")
    )


def _assign_sliding_windows(readings_df: DataFrame) -> DataFrame:
    window = F.window("observed_at", f"{WINDOW_HOURS} hours", f"{SLIDE_HOURS} hours")
    return readings_df.select("station", window, "PRECIPITACAO_MM").withColumns(
        {"window_start": col("window.start"), "window_end": col("window.end")}
    )


def _compute_alerts(windowed_df: DataFrame, alert_mm: float) -> DataFrame:
    totals_df = windowed_df.groupBy(*_WINDOW_KEY).agg(
        exact_sum(col("PRECIPITACAO_MM")).alias("rain_mm"),
        count("*").alias("reading_count"),
    )
    return totals_df.where(col("rain_mm") >= alert_mm)


def _get_latest_alerts(versions: DataFrame) -> DataFrame:
    """Return the latest alert per window. Totals only increase, so the maximum is the latest."""
    max_exprs = (F.max(name).alias(name) for name in ("rain_mm", "reading_count"))
    return versions.groupBy(*_WINDOW_KEY).agg(*max_exprs)

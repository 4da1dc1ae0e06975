"""Streaming job that incrementally updates labelled daily aggregates per station."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from crivo.operators.rollup import (
    finalize_aggregates,
    merge_partial_aggregates,
    compute_partial_aggregates,
)
from crivo.plans.weather.days import DAILY_MEASURES_WITH_COUNT, round_and_label
from crivo.plans.weather.readings import MAIN_MEASURES, parse_dated_readings
from crivo.sources.incremental import IncrementalTable, Period, by_period
from crivo.streaming.running import start_foreach_batch

INPUT_COLUMNS = ("station", "data", *MAIN_MEASURES)

_KEYS = ["station", "DATA"]


def start_station_days(
    lines: DataFrame, path: str, every: str | None = None, period: Period = "month"
) -> StreamingQuery:
    """Merge each batch's partial aggregates into the daily table at ``path``."""
    table = IncrementalTable(lines.sparkSession, path, _merge_daily_subtotals)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        partials_df = compute_partial_aggregates(
            batch_df, _KEYS, DAILY_MEASURES_WITH_COUNT
        )
        table.merge(partials_df, by_period("DATA", period), load_id=batch_id)

    readings_df = parse_dated_readings(lines, MAIN_MEASURES).select(
        *_KEYS, *map(str.upper, MAIN_MEASURES)
    )
    return start_foreach_batch(readings_df, process_batch, path, every)


def read_streamed_days(spark: SparkSession, path: str) -> DataFrame:
    """Read the labelled daily aggregates per station for all lines processed so far."""
    partials_df = IncrementalTable(
        spark, path, _merge_daily_subtotals, keys=_KEYS
    ).read()
    return round_and_label(
        finalize_aggregates(partials_df, DAILY_MEASURES_WITH_COUNT), ["station"]
    )


def _merge_daily_subtotals(parts: DataFrame) -> DataFrame:
    return merge_partial_aggregates(parts, _KEYS, DAILY_MEASURES_WITH_COUNT)

"""Deduplicate redelivered readings and report the changes between their versions.

Stations resend periods with corrections. Versions are ordered by their file's arrival time, then
by ``file_id`` and ``line_no``. Lines with no matching file record are treated as the oldest.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    col,
    desc,
    expr,
    first,
    lit,
    row_number,
    shiftright,
    struct,
    when,
)

from crivo.operators.salting import fits_broadcast
from crivo.operators.tables import collect_check_results, estimate_num_partitions
from crivo.plans.weather.readings import parse_timestamped_readings, with_typed_measures
from crivo.scratch import stage
from crivo.sources.incremental import IncrementalTable, Period, by_period
from crivo.sources.layouts import STATION_MEASURES

READING_KEY = ("station", "observed_at")
_LINE_KEY = ("file_id", "line_no")
_VERSION_ORDER = ("received_at", *_LINE_KEY)


def with_arrival_time(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Add each line's ``received_at`` from its file, or null if there is no matching file."""
    arrival_times = files.select("file_id", "received_at")
    if fits_broadcast(arrival_times):
        arrival_times = broadcast(arrival_times)
    return lines.join(arrival_times, "file_id", "left")


def get_current_readings(
    delivered_lines: DataFrame, measures: Sequence[str] = STATION_MEASURES
) -> DataFrame:
    """Return the latest typed reading per station and timestamp from ``with_arrival_time`` output."""
    repartitioned = _parse_reading_versions(delivered_lines, measures).repartition(
        estimate_num_partitions(delivered_lines), *READING_KEY
    )
    return _get_latest_versions(repartitioned).drop("received_at")


def upsert_deliveries(
    delivered_lines: DataFrame, path: str, period: Period = "month"
) -> None:
    """Upsert complete files, as ``with_arrival_time`` output, into the readings table at ``path``.

    Files may arrive in any order, and already loaded files are skipped. The lines are parsed once,
    and only compaction reads stored readings. The table is partitioned by ``period``.
    """
    table = IncrementalTable(delivered_lines.sparkSession, path, _get_latest_versions)
    new_lines = table.not_yet_loaded(delivered_lines, "file_id")
    readings = _parse_reading_versions(new_lines, STATION_MEASURES)
    new_file_ids = new_lines.select("file_id").distinct()
    table.merge(readings, by_period("observed_at", period), receipts=new_file_ids)


def read_current_readings(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest stored version of each reading, with its version count in ``versions``."""
    table = IncrementalTable(spark, path, _get_latest_versions, keys=READING_KEY)
    return table.read().drop("received_at")


def find_redelivery_changes(delivered_lines: DataFrame) -> DataFrame:
    """Return one row per measure that differs between a reading's oldest and current version.

    Duplicate readings are rare, so they are identified from their keys alone. Only their oldest
    and latest lines are then fetched and parsed.
    """
    version_sort_key = struct(*_VERSION_ORDER)
    oldest_and_latest_keys = stage(
        parse_timestamped_readings(delivered_lines, measures=())
        .repartition(estimate_num_partitions(delivered_lines), *READING_KEY)
        .groupBy(*READING_KEY)
        .agg(F.min(version_sort_key).alias("old"), F.max(version_sort_key).alias("new"))
        .where(col("old") != col("new"))
        .unpivot("observed_at", ["old", "new"], "end", "line")
        .select("observed_at", "end", "line.file_id", "line.line_no")
    )
    matched_lines = _prefilter_lines(delivered_lines, oldest_and_latest_keys).join(
        oldest_and_latest_keys, list(_LINE_KEY)
    )
    measures_struct = struct(*STATION_MEASURES)
    version_pairs = (
        with_typed_measures(matched_lines, STATION_MEASURES, sentinel_as=None)
        .groupBy(*READING_KEY)
        .pivot("end", ["old", "new"])
        .agg(first(measures_struct))
    )

    def diff_measure(measure: str) -> Column:
        old_value = col("old")[measure]
        new_value = col("new")[measure]
        return when(~old_value.eqNullSafe(new_value), array(old_value, new_value))

    changes = {measure: diff_measure(measure) for measure in STATION_MEASURES}
    old_value = col("change")[0]
    new_value = col("change")[1]
    change_kind = (
        when(old_value.isNull(), "FILLED")
        .when(new_value.isNull(), "LOST")
        .otherwise("CORRECTED")
    )
    return collect_check_results(
        version_pairs, READING_KEY, changes, "measure", "change"
    ).select(
        *READING_KEY,
        "measure",
        old_value.alias("old_value"),
        new_value.alias("new_value"),
        change_kind.alias("change_kind"),
    )


def _prefilter_lines(lines: DataFrame, line_keys: DataFrame) -> DataFrame:
    """Drop lines not in ``line_keys`` with a broadcast bitmap, so a later join does not shuffle them.

    The bitmap has one bit per line, in 64-bit words. If it is too large to broadcast, return all lines.
    """
    word_index = shiftright("line_no", 6)
    bit_mask = expr("shiftleft(1L, int(line_no & 63))")
    bitmap = line_keys.groupBy("file_id", word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_marks")
    )
    if not fits_broadcast(bitmap):
        return lines
    lines_with_bitmap = lines.withColumn("_word", word_index).join(
        broadcast(bitmap), ["file_id", "_word"]
    )
    return lines_with_bitmap.where(col("_marks").bitwiseAND(bit_mask) != 0).drop(
        "_word", "_marks"
    )


def _parse_reading_versions(
    delivered_lines: DataFrame, measures: Sequence[str]
) -> DataFrame:
    return parse_timestamped_readings(delivered_lines, measures).select(
        *READING_KEY,
        *_VERSION_ORDER,
        lit(1).cast("bigint").alias("versions"),
        *map(str.upper, measures),
    )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the entire latest row for each reading, including its null values.

    Duplicates are rare, so a map-side sort would barely reduce the shuffle. The single sort orders
    by timestamp first, because it has a higher cardinality than the station.
    """
    non_measure_columns = {*READING_KEY, *_VERSION_ORDER, "versions"}
    measures = [name for name in versions.columns if name not in non_measure_columns]
    latest_first_window = Window.partitionBy(*READING_KEY[::-1]).orderBy(
        *map(desc, [*_VERSION_ORDER, *measures])
    )
    unbounded_window = latest_first_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = versions.withColumns(
        {
            "_place": row_number().over(latest_first_window),
            "versions": F.sum("versions").over(unbounded_window),
        }
    )
    return ranked.where(col("_place") == 1).drop("_place")

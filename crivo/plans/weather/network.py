"""Adjust temperatures for changes in network coverage and for station-level breakpoints."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    datediff,
    lag,
    lit,
    median,
    size,
    unix_date,
)
from pyspark.sql.types import StructType

from crivo.operators.effects import fit_date_effects
from crivo.operators.shifts import (
    Series,
    ChangePointCriteria,
    collect_series,
    detect_level_shifts,
    iter_series,
    series_to_arrow,
)
from crivo.operators.tables import spread
from crivo.plans.weather.climate import filter_days_with_temperature
from crivo.scratch import Workspace, stage

# Pickle this module by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_NEIGHBOUR_DISTANCE_M = 100_000
"""Beyond this distance, weather differs too much for a neighbour to reveal sensor changes."""

SHIFT_TOLERANCE_DAYS = 30
"""Maximum gap in days for shifts against different neighbours to be grouped into one event."""

MIN_SUPPORTING_NEIGHBOURS = 2
"""Minimum number of neighbours needed to attribute a shift to a station, not its neighbour."""

_PAIR_KEY = ["station", "neighbour"]
_EVENT_KEY = ["station", "is_rise", "event"]


def compute_network_temperature(days: DataFrame) -> DataFrame:
    """Compute the daily network mean temperature, both raw and adjusted for station coverage."""
    date_effects = fit_date_effects(
        filter_days_with_temperature(days), "station", "DATA", "TEMP_MEDIA_C"
    )
    return date_effects.toDF("DATA", "station_count", "plain_mean_c", "adjusted_mean_c")


def homogenise(
    days: DataFrame,
    neighbours: DataFrame,
    criteria: ChangePointCriteria = ChangePointCriteria(),
    revisions: int = 0,
) -> DataFrame:
    """Adjust each station's daily temperatures to the level of its most recent segment.

    ``segment_no`` numbers the segments between breakpoints, and ``adjustment_c`` is the sum of all
    later shifts. A station's *reference stations* are the close neighbours with enough overlapping
    days. If it has too few, ``examined`` is false and its days are unadjusted, but not known to be
    homogeneous. If neighbours also shift, two or three ``revisions`` separate the breakpoints.
    """
    with Workspace() as workspace:
        differences = workspace.stage(compute_neighbour_differences(days, neighbours))
        reference_pairs = workspace.stage(
            differences.where(size("DATA") >= 2 * criteria.min_rows)[_PAIR_KEY]
        )
        breakpoints = workspace.stage(detect_breakpoints(differences, criteria))
        for _ in range(revisions):
            refined = refine_breakpoints(
                differences, reference_pairs, breakpoints, criteria
            )
            breakpoints = workspace.stage(refined, replacing=breakpoints)
        is_examined = (count("*") >= MIN_SUPPORTING_NEIGHBOURS).alias("examined")
        examined_flags = reference_pairs.groupBy("station").agg(is_examined)
        adjusted = _apply_adjustments(days, breakpoints).join(
            examined_flags, "station", "left"
        )
        return workspace.keep(adjusted.fillna({"examined": False}))


def compute_neighbour_differences(days: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Compute station minus neighbour temperature for each close pair, on overlapping dates.

    Returns one row per pair, where ``DATA`` and ``difference`` are arrays with one element per date.
    """

    def subtract_series(left: Series, right: Series) -> Series:
        common_dates, left_idx, right_idx = np.intersect1d(
            left[0], right[0], True, return_indices=True
        )
        return common_dates, left[1][left_idx] - right[1][right_idx]

    def compute_differences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            station_series = iter_series(batch, "DATA", "TEMP_MEDIA_C")
            differences = list(
                map(
                    subtract_series,
                    station_series,
                    iter_series(batch, "their_days", "their_temp_c"),
                )
            )
            yield pa.record_batch(
                batch.select(_PAIR_KEY).columns + series_to_arrow(differences),
                schema.names,
            )

    valid_days = spread(filter_days_with_temperature(days), "station")
    series = collect_series(valid_days, ["station"], "DATA", "TEMP_MEDIA_C")
    close_pairs = neighbours.where(
        col("distance_m") <= MAX_NEIGHBOUR_DISTANCE_M
    ).select(_PAIR_KEY)
    neighbour_series = close_pairs.join(
        series.toDF("neighbour", "their_days", "their_temp_c"), "neighbour"
    )
    schema = _series_schema(close_pairs, "difference")
    return (
        spread(neighbour_series, "station")
        .join(series, "station")
        .mapInArrow(compute_differences, schema)
    )


def detect_breakpoints(
    differences: DataFrame, criteria: ChangePointCriteria = ChangePointCriteria()
) -> DataFrame:
    """Detect the date and size (``shift_c``) of persistent shifts in each station's temperature.

    Weather cancels out in the difference series of two close stations, so a relocation or sensor
    change appears as a level shift. Either station could be the cause, so the shift is attributed
    to the one that shifts in the same direction against at least two neighbours, counted in
    ``witnesses``. A neighbour is excluded if its own concurrent shift has more supporting
    neighbours. See Menne and Williams, "Homogenization of Temperature Series via Pairwise
    Comparisons" (2009).
    """
    shifts = detect_level_shifts(differences, _PAIR_KEY, "DATA", "difference", criteria)
    date_window = Window.partitionBy("station", "is_rise").orderBy("DATA")
    is_new_event = (
        datediff("DATA", lag("DATA").over(date_window)) > SHIFT_TOLERANCE_DAYS
    )
    candidates = stage(
        shifts.withColumn("is_rise", col("shift") > 0)
        .withColumn("is_new_event", is_new_event)
        .withColumn("event", count_if("is_new_event").over(date_window))
        .withColumn(
            "witnesses", collect_set("neighbour").over(Window.partitionBy(_EVENT_KEY))
        )
    )
    is_caused_by_neighbour = [
        col("other.station") == col("own.neighbour"),
        col("other.is_rise") != col("own.is_rise"),
        F.abs(datediff("other.DATA", "own.DATA")) <= SHIFT_TOLERANCE_DAYS,
        size("other.witnesses") > size("own.witnesses"),
    ]
    return (
        candidates.alias("own")
        .join(candidates.alias("other"), is_caused_by_neighbour, "anti")
        .groupBy(_EVENT_KEY)
        .agg(
            date_from_unix_date(median(unix_date("DATA")).cast("int")).alias("DATA"),
            median("shift").alias("shift_c"),
            count_distinct("neighbour").alias("witnesses"),
        )
        .where(col("witnesses") >= MIN_SUPPORTING_NEIGHBOURS)
        .select("station", "DATA", "shift_c", "witnesses")
    )


def refine_breakpoints(
    differences: DataFrame,
    reference_pairs: DataFrame,
    breakpoints: DataFrame,
    criteria: ChangePointCriteria,
) -> DataFrame:
    """Re-detect breakpoints after correcting reference stations for their known ``breakpoints``.

    When two stations shift within weeks of each other, pairwise detection can miss or misdate a
    breakpoint. Here each reference station gives a daily estimate of the residual error in the
    station's level, and taking the median makes this robust to a faulty reference. If there are
    only two references, they must agree on the sign.
    """

    def estimate_levels(group: pa.Table) -> pa.Table:
        return pa.table(
            [group["station"][:1], *series_to_arrow([_estimate_station_level(group)])],
            schema.names,
        )

    shift_series = collect_series(breakpoints, ["station"], "DATA", "shift_c")
    known_shifts = (
        reference_pairs.select(_PAIR_KEY)
        .join(
            shift_series.toDF("neighbour", "their_breaks", "their_shifts"),
            "neighbour",
            "left",
        )
        .join(
            shift_series.toDF("station", "own_breaks", "own_shifts"), "station", "left"
        )
    )
    pairs = collect_series(differences, _PAIR_KEY, "DATA", "difference").join(
        known_shifts, _PAIR_KEY
    )
    schema = _series_schema(pairs.select("station"), "level")
    levels = (
        spread(pairs, "station")
        .groupBy("station")
        .applyInArrow(estimate_levels, schema)
    )
    shifts = detect_level_shifts(levels, ["station"], "DATA", "level", criteria)
    return shifts.withColumnRenamed("shift", "shift_c")


def _series_schema(keys: DataFrame, value_col: str) -> StructType:
    array_fields = StructType.fromDDL(f"DATA array<date>, {value_col} array<double>")
    return StructType([*keys.schema.toNullable(), *array_fields])


def _estimate_station_level(pairs: pa.Table) -> Series:
    """Estimate a station's level on dates covered by enough reference stations (one per row)."""

    def compute_cumulative_shift(shifts: Series, dates: np.ndarray) -> np.ndarray:
        return np.append(0.0, shifts[1].cumsum())[
            shifts[0].searchsorted(dates, "right")
        ]

    differences = list(iter_series(pairs, "DATA", "difference"))
    dates = np.unique(np.concatenate([common_dates for common_dates, _ in differences]))
    station_level = compute_cumulative_shift(
        next(iter_series(pairs, "own_breaks", "own_shifts")), dates
    )
    residuals = np.full((len(dates), len(pairs)), np.nan)
    for pair_idx, neighbour_shifts in enumerate(
        iter_series(pairs, "their_breaks", "their_shifts")
    ):
        common_dates, difference = differences[pair_idx]
        date_idx = dates.searchsorted(common_dates)
        corrected = (
            difference
            - station_level[date_idx]
            + compute_cumulative_shift(neighbour_shifts, common_dates)
        )
        residuals[date_idx, pair_idx] = corrected - np.median(corrected)

    residuals.sort(axis=1)
    counts = (~np.isnan(residuals)).sum(axis=1)
    row_idx = np.arange(len(dates))
    if len(pairs) == MIN_SUPPORTING_NEIGHBOURS:
        residual = np.minimum(residuals[:, -1], np.maximum(residuals[:, 0], 0.0))
    else:
        residual = (
            residuals[row_idx, (counts - 1) // 2] + residuals[row_idx, counts // 2]
        ) / 2
    has_enough_references = counts >= MIN_SUPPORTING_NEIGHBOURS
    return (
        dates[has_enough_references],
        (station_level + residual)[has_enough_references],
    )


def _apply_adjustments(days: DataFrame, breakpoints: DataFrame) -> DataFrame:
    timeline = filter_days_with_temperature(days).unionByName(
        breakpoints.select("station", "DATA", "shift_c"), allowMissingColumns=True
    )
    running_window = Window.partitionBy("station").orderBy("DATA")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    shift = coalesce("shift_c", lit(0.0))
    return (
        timeline.select(
            "station",
            "DATA",
            "TEMP_MEDIA_C",
            (count("shift_c").over(running_window) + 1).cast("int").alias("segment_no"),
            (F.sum(shift).over(full_window) - F.sum(shift).over(running_window)).alias(
                "adjustment_c"
            ),
        )
        .where(col("TEMP_MEDIA_C").isNotNull())
        .withColumn("homogenised_c", col("TEMP_MEDIA_C") + col("adjustment_c"))
    )

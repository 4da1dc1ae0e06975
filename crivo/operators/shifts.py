"""Change point detection for sustained level shifts in daily series, by optimal partitioning.

Each series gets the best piecewise-constant fit, with a penalty per change point (Killick et al.,
"Optimal Detection of Changepoints with a Linear Computational Cost", 2012). Change points are
optimised jointly, so there may be any number of them, and a shift that later reverts is detected
like any other. A series has one row per day, so its date range bounds the memory a task needs.
"""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, collect_list, inline, struct
from pyspark.sql.types import ArrayType

# Pickle this module by value, so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The median absolute deviation (MAD) of the standard normal distribution.
_NORMAL_MAD_SCALE = 0.6745
# Daily values are autocorrelated, so noise is estimated from the means of blocks of this size.
_BLOCK_ROWS = 10

Series = tuple[np.ndarray, np.ndarray]
"""Days since the Unix epoch in ascending order, and the corresponding values."""


@dataclass(frozen=True)
class ChangePointCriteria:
    """Thresholds that a level change must meet to be reported as a shift.

    Attributes:
        min_rows: the minimum segment length, in rows.
        min_size: the minimum difference between adjacent segment means.
        min_score: the minimum squared t-statistic of that difference. The default is high because
            the search tests every possible split.
    """

    min_rows: int = 30
    min_size: float = 0.5
    min_score: float = 25.0


def collect_series(
    df: DataFrame, keys: Sequence[str], date_col: str, value_col: str
) -> DataFrame:
    """Collect each series into one row of date and value arrays, unless already in that form.

    Such rows are much cheaper to join, shuffle and serialize than one row per day.
    """
    if isinstance(df.schema[date_col].dataType, ArrayType):
        return df.select(*keys, date_col, value_col)
    observation = struct(date_col, col(value_col).cast("double").alias(value_col))
    collected_df = df.groupBy(*keys).agg(collect_list(observation).alias("_days"))
    return collected_df.select(
        *keys, *(col("_days")[name].alias(name) for name in (date_col, value_col))
    )


def iter_series(
    batch: pa.RecordBatch | pa.Table, date_col: str, value_col: str
) -> Iterator[Series]:
    """Yield each series in a ``collect_series`` batch, sorted by date. Nulls yield empty series."""
    for dates, values in zip(batch[date_col], batch[value_col]):
        if dates.is_valid:
            days = dates.values.view(pa.int32()).to_numpy()
            order = days.argsort(kind="stable")
            yield days[order], values.values.to_numpy(zero_copy_only=False)[order]
        else:
            yield np.empty(0, np.int32), np.empty(0)


def series_to_arrow(series: Sequence[Series]) -> list[pa.ListArray]:
    """Convert one or more series to Arrow date and value columns in ``collect_series`` format."""
    days, values = zip(*series)
    offsets = pa.array(np.cumsum([0, *map(len, days)]), pa.int32())
    flat_arrays = pa.array(np.concatenate(days), pa.date32()), pa.array(
        np.concatenate(values)
    )
    return [pa.ListArray.from_arrays(offsets, items) for items in flat_arrays]


def detect_level_shifts(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    value_col: str,
    criteria: ChangePointCriteria,
) -> DataFrame:
    """Return ``keys``, the first date of each new level, and its ``shift`` from the prior level."""

    def detect_in_series(days: np.ndarray, values: np.ndarray) -> Series:
        change_points, shifts = find_change_points(values, criteria)
        return days[change_points], shifts

    def detect_in_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            shift_arrays = series_to_arrow(
                [
                    detect_in_series(*series)
                    for series in iter_series(batch, date_col, value_col)
                ]
            )
            yield pa.record_batch(
                [*batch.columns[:-2], *shift_arrays], batch.schema.names
            )

    series_df = collect_series(df, keys, date_col, value_col)
    shifts_df = series_df.mapInArrow(detect_in_batches, series_df.schema.toNullable())
    return shifts_df.select(*keys, inline(arrays_zip(date_col, value_col))).toDF(
        *keys, date_col, "shift"
    )


def find_change_points(
    values: np.ndarray, criteria: ChangePointCriteria
) -> tuple[list[int], np.ndarray]:
    """Return the start index of each new level and the signed size of each shift."""
    if len(values) < 2 * max(criteria.min_rows, _BLOCK_ROWS):
        return [], np.empty(0)
    values = _clip_outliers(values)
    block_sums = np.convolve(values, np.ones(_BLOCK_ROWS), "valid")
    variance = _robust_std(
        block_sums[_BLOCK_ROWS:] - block_sums[:-_BLOCK_ROWS]
    ) ** 2 / (2 * _BLOCK_ROWS)
    change_points = _find_optimal_splits(
        values, criteria.min_score * variance + 1e-6, criteria.min_rows
    )
    while True:
        shifts = np.diff(
            [segment.mean() for segment in np.split(values, change_points)]
        )
        if not change_points or np.abs(shifts).min() >= criteria.min_size:
            return change_points, shifts
        del change_points[np.abs(shifts).argmin()]


def _robust_std(differences: np.ndarray) -> float:
    """Estimate the standard deviation from the MAD, so a few shifts or spikes do not inflate it."""
    return np.median(np.abs(differences)) / _NORMAL_MAD_SCALE


def _clip_outliers(values: np.ndarray) -> np.ndarray:
    """Clip isolated outliers, such as a missing decimal comma, to a band around the rolling median."""
    rolling_median = (
        pd.Series(values).rolling(11, center=True, min_periods=1).median().to_numpy()
    )
    tolerance = 2 * _robust_std(np.diff(values))
    return values.clip(rolling_median - tolerance, rolling_median + tolerance)


def _find_optimal_splits(
    values: np.ndarray, penalty: float, min_rows: int
) -> list[int]:
    """Return the change points that minimise the squared error plus a ``penalty`` for each.

    Segments span at least ``min_rows``, so that many consecutive end positions are independent
    and can be evaluated in one vectorized step.
    """
    prefix_sums = np.concatenate([[0], np.cumsum(values - values.mean())])
    costs = np.full(len(prefix_sums), np.inf)
    starts = np.zeros(len(prefix_sums), int)
    costs[0], indices = 0, np.arange(len(prefix_sums), dtype=float)
    for first_end in range(min_rows, len(prefix_sums), min_rows):
        ends = slice(first_end, first_end + min_rows)
        lengths = indices[ends, None] - indices[:first_end]
        candidate_costs = prefix_sums[ends, None] - prefix_sums[:first_end]
        candidate_costs *= candidate_costs
        candidate_costs /= lengths
        np.subtract(costs[:first_end], candidate_costs, out=candidate_costs)
        candidate_costs[:, -min_rows:][lengths[:, -min_rows:] < min_rows] = np.inf
        starts[ends] = candidate_costs.argmin(axis=1)
        costs[ends] = (
            candidate_costs[np.arange(len(candidate_costs)), starts[ends]] + penalty
        )
    change_points = [len(values)]
    while starts[change_points[0]]:
        change_points.insert(0, int(starts[change_points[0]]))
    return change_points[:-1]

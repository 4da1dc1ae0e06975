"""Least-squares fit of a two-way fixed effects model: value = date level + unit offset.

Unit offsets can be derived from the date levels, so the levels are the only unknowns. The system
size is therefore bounded by the number of dates, regardless of the number of units. It is solved
with the conjugate gradient method, where each iteration is one Spark pass over the units.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    date_from_unix_date,
    inline,
    size,
    struct,
    unix_date,
)

from crivo.errors import ConvergenceError
from crivo.operators.components import connected_components
from crivo.scratch import stage

TOLERANCE = 1e-9
"""Relative convergence tolerance on the largest absolute mean residual of any date."""


def fit_date_effects(
    observations: DataFrame, unit: str, date: str, value: str
) -> DataFrame:
    """Return the ``unit_count``, unadjusted ``plain_mean`` and fitted ``level`` of each date.

    The input must have one non-null value per unit and date. To make the fit unique, offsets
    average to zero within each connected component of units linked by shared dates.
    """
    unit_series = stage(
        observations.groupBy(unit).agg(
            collect_list(struct(unix_date(date).alias("day"), value)).alias("entries"),
            avg(value).alias("unit_mean"),
            F.min(unix_date(date)).alias("first_day"),
        )
    )
    entries = unit_series.withColumn("share", 1 / size("entries")).select(
        "unit_mean", "first_day", "share", inline("entries")
    )
    daily_stats = stage(
        entries.groupBy("day").agg(
            count("*").alias("unit_count"),
            avg(value).alias("plain_mean"),
            F.sum(col(value) - col("unit_mean")).alias("departure"),
            F.sum("share").alias("share"),
            F.sum(col("share") * col(value)).alias("shared_value"),
            F.min("first_day").alias("node"),
        )
    )
    fitted = daily_stats.join(_solve_date_effects(unit_series, daily_stats), "day")

    # For each of a unit's dates, link its first day to the earliest first day of that date's units.
    edges = entries.join(daily_stats.select("day", "node"), "day").select(
        "first_day", "node"
    )
    with_components = fitted.join(connected_components(edges), "node", "left")
    component_window = Window.partitionBy(coalesce("component", "node"))
    offsets = col("shared_value") - col("share") * col("level")
    mean_offset = F.sum(offsets).over(component_window) / F.sum("share").over(
        component_window
    )
    return with_components.select(
        date_from_unix_date("day").alias(date),
        "unit_count",
        "plain_mean",
        (col("level") + mean_offset).alias("level"),
    )


def _solve_date_effects(unit_series: DataFrame, daily_stats: DataFrame) -> DataFrame:
    """Solve for the ``level`` of each ``day``, unique up to a constant per connected component."""
    totals = (
        daily_stats.select("day", "unit_count", "departure").toArrow().sort_by("day")
    )
    sorted_days, unit_counts, demeaned_sums = (
        column.to_numpy() for column in totals.columns
    )
    unit_days = unit_series.select(col("entries.day").alias("days"))

    def apply_normal_matrix(levels: np.ndarray) -> np.ndarray:
        return unit_counts * levels - _sum_of_unit_means(unit_days, sorted_days, levels)

    levels = _conjugate_gradients(apply_normal_matrix, demeaned_sums, unit_counts)
    return unit_series.sparkSession.createDataFrame(
        pa.table({"day": sorted_days, "level": levels})
    )


def _sum_of_unit_means(
    unit_days: DataFrame, sorted_days: np.ndarray, levels: np.ndarray
) -> np.ndarray:
    """Average ``levels`` over each unit's dates, then sum those means over each date's units."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(sorted_days))
        for batch in batches:
            day_indices = np.searchsorted(
                sorted_days, batch["days"].flatten().to_numpy()
            )
            unit_indices = batch["days"].value_parent_indices().to_numpy()
            unit_means = np.bincount(unit_indices, levels[day_indices]) / np.bincount(
                unit_indices
            )
            sums += np.bincount(
                day_indices, unit_means[unit_indices], minlength=len(sorted_days)
            )
        yield pa.record_batch({"place": np.arange(len(sorted_days)), "total": sums})

    partial_sums = unit_days.mapInArrow(sum_partition, "place bigint, total double")
    totals = partial_sums.groupBy("place").agg(F.sum("total").alias("total"))
    return totals.toArrow().sort_by("place")["total"].to_numpy()


def _conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, diagonal: np.ndarray
) -> np.ndarray:
    solution = np.zeros(len(rhs))
    residual = rhs.copy()
    direction, previous_rho = np.zeros(len(rhs)), 1.0
    abs_tolerance = TOLERANCE * np.abs(rhs / diagonal).max(initial=1)
    for _ in range(2 * len(rhs) + 1):
        preconditioned_residual = residual / diagonal
        if np.abs(preconditioned_residual).max(initial=0) <= abs_tolerance:
            return solution
        rho = residual @ preconditioned_residual
        if not np.isfinite(rho):
            break
        direction = preconditioned_residual + rho / previous_rho * direction
        product = matvec(direction)
        step_size = rho / (direction @ product)
        solution += step_size * direction
        residual -= step_size * product
        previous_rho = rho
    raise ConvergenceError("the levels of the dates did not settle")

"""Forecast daily missed bookings for each salon.

A single salon has too little data to estimate seasonality, so it is pooled across the
chain: the daily forecast is the salon's own mean multiplied by a weekday factor and a
month factor. The full history is used, with exponentially decaying weights.
"""

import logging
from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    least,
    lit,
    posexplode,
    sequence,
    when,
)

from crivo.scratch import stage

log = logging.getLogger(__name__)

BASELINE_DAYS = 365

HALF_LIFE_DAYS = 365
"""Number of days over which an observation's weight halves."""

MIN_DAYS_OPEN = 28
"""Minimum number of days over which a new salon's missed bookings are averaged."""

PRIOR_MISSES = 20.0
"""Pseudo-count that shrinks a seasonal factor towards 1 unless observed counts far exceed it."""


@dataclass(frozen=True)
class MissedBookingForecast:
    """Daily forecast and actual counts, with the MSE of the model and of a flat-mean baseline."""

    days: DataFrame
    mse: float | None
    baseline_mse: float | None


def forecast_missed_bookings(
    missed_df: DataFrame, start: date, horizon_days: int = 28
) -> MissedBookingForecast:
    """Forecast ``horizon_days`` from ``start`` for each salon with an earlier missed booking."""
    day_offset = datediff("booking_date", lit(start)).alias("day")
    counts_df = stage(
        missed_df.groupBy("salon_id", day_offset).agg(count("*").alias("actual"))
    )
    history_df = counts_df.where(col("day") < 0)
    baselines_df = stage(_compute_salon_baselines(history_df))
    factors = _compute_seasonal_factors(history_df, baselines_df, start, horizon_days)

    forecast_df = (
        baselines_df.select("*", posexplode(lit(factors)).alias("day", "factor"))
        .join(
            counts_df.where(col("day").between(0, horizon_days - 1)),
            ["salon_id", "day"],
            "left",
        )
        .select(
            "salon_id",
            date_add(lit(start), "day").alias("booking_date"),
            coalesce("actual", lit(0)).alias("actual"),
            (col("level") * col("factor")).alias("expected"),
            "baseline",
        )
    )
    metrics = forecast_df.agg(_mse("expected"), _mse("baseline")).first()
    log.info("missed bookings: MSE %s, against %s for each salon's flat mean", *metrics)
    return MissedBookingForecast(forecast_df.drop("baseline"), *metrics)


def _recency_weight(day_offset: Column) -> Column:
    return F.pow(2, day_offset / HALF_LIFE_DAYS)


def _compute_salon_baselines(history_df: DataFrame) -> DataFrame:
    """Compute each salon's weighted mean of daily misses since ``opened`` and its flat baseline."""
    day_offset, actual = col("day"), col("actual")
    opened_offset = least(F.min(day_offset), lit(-MIN_DAYS_OPEN))
    total_weight = (1 - _recency_weight(opened_offset)) / (_recency_weight(lit(1)) - 1)
    last_year_total = F.sum(when(day_offset >= -BASELINE_DAYS, actual).otherwise(0))
    return history_df.groupBy("salon_id").agg(
        opened_offset.alias("opened"),
        (F.sum(actual * _recency_weight(day_offset)) / total_weight).alias("level"),
        (last_year_total / BASELINE_DAYS).alias("baseline"),
    )


def _compute_seasonal_factors(
    history_df: DataFrame, baselines_df: DataFrame, start: date, horizon_days: int
) -> list[float]:
    """Return the combined weekday and month factor for each day of the forecast horizon.

    Factors compare actual counts with the mean levels of the salons open at the time. The history
    is aggregated by weekday and month in Spark, so at most 84 rows are collected to the driver.
    """
    openings_df = baselines_df.groupBy("opened").agg(F.sum("level").alias("usual"))
    open_days_df = openings_df.select(
        explode(sequence("opened", lit(-1))).alias("day"), "usual"
    )
    combined_df = open_days_df.unionByName(
        history_df.select("day", "actual"), allowMissingColumns=True
    )
    calendar_date = date_add(lit(start), "day")
    weighted_sums = (
        F.sum(col(name) * _recency_weight(col("day"))) for name in ("actual", "usual")
    )
    actual, expected = np.zeros((2, 7, 12))
    totals_df = (
        combined_df.fillna(0)
        .groupBy(F.weekday(calendar_date), F.month(calendar_date) - 1)
        .agg(*weighted_sums)
    )
    for weekday, month, *totals in totals_df.collect():
        actual[weekday, month], expected[weekday, month] = totals

    factors = np.ones_like(expected)
    for sum_axis in (1, 0):
        observed, fitted = (
            totals.sum(sum_axis, keepdims=True) + PRIOR_MISSES
            for totals in (actual, expected * factors)
        )
        factors *= observed / fitted
    forecast_dates = map(
        date.fromordinal, range(start.toordinal(), start.toordinal() + horizon_days)
    )
    return [float(factors[day.weekday(), day.month - 1]) for day in forecast_dates]


def _mse(prediction_col: str) -> Column:
    return avg(F.pow(col(prediction_col) - col("actual"), 2))

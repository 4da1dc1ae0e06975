"""Forecast each station's mean temperature one day ahead.

The persistence baseline (the previous day's value) is hard to beat, so a single linear model for
all stations predicts the change from it. The model relies on mean reversion: a day that deviates
from the station's recent days, or from other stations, tends to be followed by a more typical one.
"""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, date_add, first, lit, sqrt, unix_date

from crivo.scratch import stage

log = logging.getLogger(__name__)

PRIOR_DAYS = 20
"""Extra regularisation strength, expressed as a number of pseudo-observations with no signal."""


@dataclass(frozen=True)
class TemperatureForecast:
    """Forecasts for the test period, with the RMSE of the model and of the persistence baseline."""

    days: DataFrame
    rmse: float | None
    persistence_rmse: float | None


def forecast_next_day(days: DataFrame, train_before: date) -> TemperatureForecast:
    """Train on station days before ``train_before`` and forecast the days from that date onward.

    Falls back to the previous day's value only if the training set is empty.
    """
    examples = stage(_build_examples(days.where(col("TEMP_MEDIA_C").isNotNull())))
    examples = examples.withColumn("features", array_to_vector(col("features")))
    is_training = col("DATA") < lit(train_before)
    train_set = examples.where(is_training)
    test_set = examples.where(~is_training)

    if train_count := train_set.count():
        reg_param = 0.02 + PRIOR_DAYS / train_count
        regression = LinearRegression(
            labelCol="change", regParam=reg_param, solver="normal"
        )
        test_set = regression.fit(train_set).transform(test_set)
    else:
        test_set = test_set.withColumn("prediction", lit(0.0))
    forecast = (col("previous_c") + col("prediction")).alias("forecast_c")
    result = test_set.select("station", "DATA", "actual_c", "previous_c", forecast)

    metrics = result.agg(_rmse("forecast_c"), _rmse("previous_c")).first()
    log.info(
        "next-day temperature: RMSE %s, against %s for repeating yesterday", *metrics
    )
    return TemperatureForecast(result, *metrics)


def _build_examples(days: DataFrame) -> DataFrame:
    """Build one example per pair of consecutive days, with ``features`` as of the earlier day."""
    mean_temp = col("TEMP_MEDIA_C")
    station_window = Window.partitionBy("station").orderBy("day_no")

    def subtract_rolling_mean(col_name: str, window_days: int) -> Column:
        return col(col_name) - avg(col_name).over(
            station_window.rangeBetween(1 - window_days, 0)
        )

    # An outlier reading shifts the daily midrange more than the daily mean, so a large gap
    # between the two indicates an unreliable mean.
    network_means = days.groupBy("DATA").agg(avg(mean_temp).alias("network_c"))
    enriched = days.join(network_means, "DATA").withColumns(
        {
            "day_no": unix_date("DATA"),
            "above_network": mean_temp - col("network_c"),
            "lopsidedness": (col("TEMP_MAXIMA_C") + col("TEMP_MINIMA_C")) / 2
            - mean_temp,
        }
    )
    features = array(
        subtract_rolling_mean("TEMP_MEDIA_C", 2),
        subtract_rolling_mean("TEMP_MEDIA_C", 30),
        subtract_rolling_mean("above_network", 30),
        subtract_rolling_mean("lopsidedness", 30),
    )
    return (
        enriched.select(
            "station",
            date_add("DATA", 1).alias("DATA"),
            first(mean_temp).over(station_window.rangeBetween(1, 1)).alias("actual_c"),
            mean_temp.alias("previous_c"),
            features.alias("features"),
        )
        .withColumn("change", col("actual_c") - col("previous_c"))
        .where(col("actual_c").isNotNull())
    )


def _rmse(prediction_col: str) -> Column:
    return sqrt(avg(F.pow(col(prediction_col) - col("actual_c"), 2)))

"""Logistic regression models of no-shows: one for risk scoring and one for odds ratios."""

import logging
from dataclasses import dataclass
from datetime import date

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    greatest,
    least,
    lit,
    log1p,
    when,
)

from crivo.errors import MissingInputError
from crivo.functions.labels import RAINY_DAY_MM
from crivo.plans.appointments.patients import (
    MAX_AGE,
    VISIT_COLUMNS,
    with_attendance_history,
)
from crivo.plans.appointments.places import with_weather
from crivo.plans.appointments.rates import filter_known_outcomes
from crivo.publication import Publication, resolve_committed_location
from crivo.scratch import stage

log = logging.getLogger(__name__)

# Imputation defaults for missing or invalid values.
TYPICAL_AGE = 37
TYPICAL_LEAD_DAYS = 5
TYPICAL_TEMP_C = 22.0
TYPICAL_NO_SHOW_RATE = 0.2

PRIOR_APPOINTMENTS = 5
"""Smoothing weight: at this many appointments, the patient's rate and the prior count equally."""

_MIN_PROBABILITY = 1e-6


@dataclass(frozen=True)
class RiskMetrics:
    """Evaluation metrics over labelled rows. Log loss and AUC are None if there are no labels."""

    outcomes: int
    log_loss: float | None
    area_under_roc: float | None


def build_risk_examples(
    appointments: DataFrame, neighbourhoods: DataFrame, station_days: DataFrame
) -> DataFrame:
    """Build the training and scoring dataset: appointment id, date, label and ``features``."""
    feature_input_cols = ["lead_days", "age", "place", "scholarship", "sms_received"]
    staged_df = stage(appointments.select(*VISIT_COLUMNS, *feature_input_cols))
    examples = with_risk_features(
        with_weather(with_attendance_history(staged_df), neighbourhoods, station_days)
    )
    return stage(
        examples.select("appointment_id", "appointment_date", "no_show", "features")
    )


def with_risk_features(appointments: DataFrame) -> DataFrame:
    """Add a non-null ``features`` array to appointments enriched with history and weather.

    History is ignored for an appointment booked after its visit date, because it would leak
    future outcomes into the training data.
    """
    has_valid_lead_time = col("lead_days") >= 0
    lead_days = when(has_valid_lead_time, col("lead_days")).otherwise(TYPICAL_LEAD_DAYS)
    prior_count, prior_no_shows = (
        when(has_valid_lead_time, col(name)).otherwise(0)
        for name in ("prior_appointments", "prior_no_shows")
    )
    features = [
        col("lead_days") == 0,
        log1p(lead_days),
        when(col("age").between(0, MAX_AGE), col("age")).otherwise(TYPICAL_AGE),
        col("sms_received") == 1,
        col("scholarship") == 1,
        (prior_no_shows + TYPICAL_NO_SHOW_RATE * PRIOR_APPOINTMENTS)
        / (prior_count + PRIOR_APPOINTMENTS),
        col("PRECIPITACAO_TOTAL_MM") >= RAINY_DAY_MM,
        coalesce("TEMP_MEDIA_C", lit(TYPICAL_TEMP_C)),
    ]
    numeric_features = (
        coalesce(feature.cast("double"), lit(0.0)) for feature in features
    )
    return appointments.withColumn("features", array(*numeric_features))


def train_risk_model(examples: DataFrame, cutoff_date: date, model_path: str) -> None:
    """Train on the labelled examples dated before ``cutoff_date`` and save the model."""
    train_df = filter_known_outcomes(examples).where(
        col("appointment_date") < lit(cutoff_date)
    )
    if train_df.isEmpty():
        raise MissingInputError(
            f"no appointment before {cutoff_date} has a known outcome"
        )
    estimator = LogisticRegression(
        labelCol="no_show", family="binomial", regParam=0.002, tol=1e-5
    )
    with Publication(examples.sparkSession) as publication:
        estimator.fit(_vectorise_features(train_df)).save(
            str(publication.draft(model_path).folder)
        )


def score_risk(examples: DataFrame, cutoff_date: date, model_path: str) -> DataFrame:
    """Score the examples dated on or after ``cutoff_date`` with a saved model.

    The no-show ``probability`` is clipped so that it is never exactly 0 or 1.
    """
    scoring_df = examples.where(col("appointment_date") >= lit(cutoff_date))
    model = LogisticRegressionModel.load(
        str(resolve_committed_location(examples.sparkSession, model_path))
    )
    predictions = model.transform(_vectorise_features(scoring_df))
    probability = vector_to_array(col("probability"))[1]
    clipped = least(
        greatest(probability, lit(_MIN_PROBABILITY)), lit(1 - _MIN_PROBABILITY)
    )
    return predictions.select("appointment_id", "no_show", clipped.alias("probability"))


def evaluate_risk(predictions: DataFrame) -> RiskMetrics:
    """Compute and log the log loss and ROC AUC of the labelled predictions."""
    labelled_df = filter_known_outcomes(predictions)
    probability = col("probability")
    loss = -F.log(when(col("no_show") == 1, probability).otherwise(1 - probability))
    label_count, log_loss = labelled_df.agg(count("*"), avg(loss)).first()
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probability", labelCol="no_show"
    )
    metrics = RiskMetrics(
        label_count, log_loss, evaluator.evaluate(labelled_df) if label_count else None
    )
    log.info("no-show model: %s", metrics)
    return metrics


def compute_odds_ratios(appointments: DataFrame) -> DataFrame:
    """Estimate the no-show odds ratio of each term, holding the others constant.

    Fits an unregularized model on the complete cases among the weather-enriched appointments.
    """
    terms = {
        "same_day": col("lead_days") == 0,
        "lead_weeks": col("lead_days") / 7,
        "age_decades": col("age") / 10,
        "reminded": col("sms_received"),
        "rainy": col("PRECIPITACAO_TOTAL_MM") >= RAINY_DAY_MM,
        "temp_tens": col("TEMP_MEDIA_C") / 10,
    }
    complete_cases = filter_known_outcomes(appointments).where(
        col("TEMP_MEDIA_C").isNotNull()
        & col("age").between(0, MAX_AGE)
        & (col("lead_days") >= 0)
        & col("sms_received").isin(0, 1)
    )
    features = array(*(term.cast("double") for term in terms.values()))
    examples = stage(complete_cases.select("no_show", features.alias("features")))
    row_count, no_show_count = examples.agg(
        count("*"), count_if(col("no_show") == 1)
    ).first()

    coefficients = [None] * (len(terms) + 1)
    if 0 < no_show_count < row_count:
        estimator = GeneralizedLinearRegression(labelCol="no_show", family="binomial")
        model = estimator.fit(_vectorise_features(examples))
        coefficients = [model.intercept, *model.coefficients.toArray().tolist()]
    coefficient_table = pa.table(
        {
            "term": ["intercept", *terms],
            "coefficient": pa.array(coefficients, pa.float64()),
        }
    )
    return appointments.sparkSession.createDataFrame(coefficient_table).select(
        "term",
        exp("coefficient").alias("odds_ratio"),
        lit(row_count).cast("bigint").alias("row_count"),
    )


def _vectorise_features(examples: DataFrame) -> DataFrame:
    return examples.withColumn("features", array_to_vector(col("features")))

"""Stratified estimate of the effect of SMS reminders on no-shows.

Lead time is a confounder: reminders go mostly to patients with long lead times, who miss more
appointments anyway, so a naive comparison makes reminders look harmful. Reminded (treated)
appointments are therefore compared only with unreminded (control) ones in the same stratum of
lead time, age, sex and welfare status. The estimate assumes there are no other confounders.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, sqrt, try_divide, when

from crivo.functions.codes import TOTAL
from crivo.functions.labels import Bands
from crivo.operators.tables import collect_check_results
from crivo.plans.appointments.rates import (
    LEAD_TIME_BANDS,
    patient_segment_columns,
    filter_known_outcomes,
)

# Strata are narrowest where risk rises fastest with lead time, and labelled by their lower bound.
_LEAD_TIME_BOUNDARIES = (1, 2, 3, 5, 8, 12, 18, 31, 50, 90)
LEAD_TIME_STRATA = Bands(
    tuple(map(str, (0, *_LEAD_TIME_BOUNDARIES))), _LEAD_TIME_BOUNDARIES
)

_Z_95 = 1.96


def estimate_reminder_effect(appointments: DataFrame) -> DataFrame:
    """Estimate the average treatment effect on the treated (ATT), overall and per segment.

    Returns, for each ``dimension`` and ``segment``:

    - ``reminded``: the number of treated appointments.
    - ``compared``: the number of treated appointments with controls in their stratum.
    - ``plain_difference``: the unadjusted no-show rate difference, treated minus control.
    - ``effect``: the stratified difference, with its 95% confidence interval. A negative value
      means that reminders reduce no-shows.
    - ``prevented_no_shows``: the estimated no-shows prevented among the compared appointments.
    """
    dimensions = {
        **patient_segment_columns(),
        "lead_band": LEAD_TIME_BANDS.label(col("lead_days")),
    }
    is_treated = col("sms_received") == 1
    is_no_show = col("no_show") == 1
    strata = (
        filter_known_outcomes(appointments)
        .where(col("sms_received").isin(0, 1) & (col("lead_days") >= 0))
        .withColumns({**dimensions, "wait": LEAD_TIME_STRATA.label(col("lead_days"))})
        .groupBy(*dimensions, "wait")
        .agg(
            count_if(is_treated).alias("reminded"),
            count_if(is_treated & is_no_show).alias("reminded_missed"),
            count_if(~is_treated).alias("others"),
            count_if(~is_treated & is_no_show).alias("others_missed"),
        )
    )
    count_cols = ["reminded", "reminded_missed", "others", "others_missed"]
    segments = {TOTAL: lit(TOTAL), **{name: col(name) for name in dimensions}}
    return _aggregate_strata(
        collect_check_results(strata, count_cols, segments, "dimension", "segment")
    )


def _aggregate_strata(strata: DataFrame) -> DataFrame:
    n_treated = col("reminded")
    n_control = col("others")
    treated_no_shows = col("reminded_missed")
    control_no_shows = col("others_missed")

    # A stratum without controls yields nulls here, which excludes it from the effect estimate.
    n_compared = when(n_control > 0, n_treated)
    prevented = n_treated * try_divide(control_no_shows, n_control) - treated_no_shows
    smoothed_rate = (treated_no_shows + control_no_shows + 1) / (
        n_treated + n_control + 2
    )
    variance = (
        smoothed_rate
        * (1 - smoothed_rate)
        * n_treated
        * (1 + try_divide(n_treated, n_control))
    )

    effect = -try_divide(F.sum(prevented), F.sum(n_compared))
    margin_of_error = _Z_95 * try_divide(sqrt(F.sum(variance)), F.sum(n_compared))
    treated_rate = try_divide(F.sum(treated_no_shows), F.sum(n_treated))
    control_rate = try_divide(F.sum(control_no_shows), F.sum(n_control))
    return strata.groupBy("dimension", "segment").agg(
        F.sum(n_treated + n_control).alias("appointment_count"),
        F.sum(n_treated).alias("reminded"),
        coalesce(F.sum(n_compared), lit(0)).alias("compared"),
        (treated_rate - control_rate).alias("plain_difference"),
        effect.alias("effect"),
        (effect - margin_of_error).alias("effect_low"),
        (effect + margin_of_error).alias("effect_high"),
        F.sum(prevented).alias("prevented_no_shows"),
    )

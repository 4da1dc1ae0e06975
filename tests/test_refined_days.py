"""Tests for joining the trusted datasets by date. All rows are synthetic."""

from datetime import date

from pyspark.sql import DataFrame

from crivo.plans.weather.days import MEASURE_NAMES
from crivo.plans.zone.refined import build_daily_summary
from tests.support.tables import assert_same_rows, make_df

MON, TUE, WED, THU = (date(2024, 4, day) for day in (1, 2, 3, 4))
WEATHER_SCHEMA = ", ".join(f"{name} double" for name in MEASURE_NAMES)
COUNT_COLUMNS = [
    "appointment_count",
    "no_shows",
    "attended",
    "no_show_rate",
    "cancellations",
]


def refined(spark, weather: list, appointments: list, cancellations: list) -> DataFrame:
    weather_rows = [
        (day, *[value] * len(MEASURE_NAMES), None) for day, value in weather
    ]
    appointment_schema = (
        "ROW_INDEX bigint, APPOINTMENTID bigint, APPOINTMENTDAY date, `NO-SHOW` string"
    )
    return build_daily_summary(
        make_df(
            spark,
            f"DATA date, {WEATHER_SCHEMA}, CLASSIFICACAO_TEMP_MEDIA string",
            weather_rows,
        ),
        make_df(spark, appointment_schema, appointments),
        make_df(spark, "`BOOKING DATE` date", [(day,) for day in cancellations]),
    )


def test_daily_summary_uses_one_join_and_three_shuffles(spark):
    summary_df = refined(spark, [(MON, 1.0)], [(0, 1, MON, "1")], [MON])
    plan = summary_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Join") == 1
    assert plan.count("Exchange") == 3


def test_daily_summary_handles_nulls_and_duplicates(spark):
    weather = [(MON, 1.0), (THU, 2.0), (THU, 3.0), (None, 4.0)]
    appointments = [
        (0, 1, TUE, "0"),
        (1, 1, MON, "1"),
        (2, 2, MON, "0"),
        (3, 3, MON, "1"),
        (4, 3, None, "1"),
        (5, 4, TUE, "1"),
        (6, 4, TUE, None),
        (7, None, WED, "1"),
        (8, None, TUE, "MAYBE"),
        (None, 5, WED, "1"),
    ]
    summary_df = refined(spark, weather, appointments, [MON, WED, WED, None])
    assert_same_rows(
        summary_df.select("DATA", "TEMP_MEDIA_C", *COUNT_COLUMNS),
        [
            (MON, 1.0, 2, 1, 1, 0.5, 1),
            (TUE, None, 2, 0, 0, None, 0),
            (WED, None, 0, 0, 0, None, 2),
            (THU, 2.0, 0, 0, 0, None, 0),
            (THU, 3.0, 0, 0, 0, None, 0),
        ],
    )


def test_daily_summary_handles_empty_datasets(spark):
    assert refined(spark, [], [], []).isEmpty()
    cancellations_only_df = refined(spark, [], [], [MON]).select("DATA", *COUNT_COLUMNS)
    assert_same_rows(cancellations_only_df, [(MON, 0, 0, 0, None, 1)])

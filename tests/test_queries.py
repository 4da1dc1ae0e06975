"""Compare every query expressible in SQL with its reference SQL on two archives."""

import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from crivo.catalog import queries
from crivo.plans.appointments import sql as appointments
from crivo.plans.quality import sql as quality
from crivo.plans.salon import sql as salon
from crivo.plans.stations import sql as stations
from crivo.plans.toolkit import sql as toolkit
from crivo.plans.weather import sql as weather
from crivo.plans.zone import sql as zone
from crivo.streaming import sql as streaming
from tests.support.tables import assert_same_rows, run_sql

QUERIES = queries()

STATEMENTS = {
    name: getattr(module, name.upper())
    for name in QUERIES
    for module in (
        zone,
        weather,
        stations,
        appointments,
        salon,
        quality,
        streaming,
        toolkit,
    )
    if hasattr(module, name.upper())
} | {
    "weather_daily_incremental": weather.POOLED_DAYS,
    "weather_readings_upsert": weather.CURRENT_READINGS,
    "weather_station_daily": weather.STATION_DAYS,
    "stream_weather_daily": weather.STATION_DAYS,
    "appointments_upsert": appointments.CURRENT_APPOINTMENTS,
    "stream_appointments_clean": appointments.CLEANED_ROWS,
}

ESTIMATES_AND_MODELS = {
    "approx_column_profile",
    "approx_distinct_patients",
    "approx_weather_quantiles",
    "no_show_model",
    "no_show_odds_ratios",
    "observer_series_homogenisation",
    "salon_miss_forecast",
    "sms_reminder_effect",
    "station_climate_clusters",
    "station_seasonal_curve",
    "temperature_next_day_forecast",
    "weather_network_temperature",
    "weather_series_homogenisation",
}


@pytest.fixture(scope="module")
def runs(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected comparisons concurrently, since one small query leaves most cores idle."""

    def run_query_and_sql(archive: str, name: str) -> tuple[pa.Table, pa.Table]:
        return QUERIES[name](spark, archive).toArrow(), run_sql(
            archive, STATEMENTS[name]
        )

    selected = [
        (item.callspec.params["archive"], item.callspec.params["name"])
        for item in request.session.items
        if item.originalname == "test_query_matches_its_sql"
        and (
            item.callspec.params["archive"] == "odd_archive"
            or "TEST_DATA_DIR" in os.environ
        )
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            (archive, name): pool.submit(
                run_query_and_sql, request.getfixturevalue(archive), name
            )
            for archive, name in selected
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("archive", ["sample_archive", "odd_archive"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_its_sql(request, runs, archive, name):
    request.getfixturevalue(archive)
    actual, expected = runs.pop((archive, name)).result()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert expected.num_rows > 0
    assert_same_rows(actual, expected)


def test_only_estimates_and_models_lack_sql():
    assert QUERIES.keys() - STATEMENTS.keys() == ESTIMATES_AND_MODELS

"""Validate sketches against exact counts, fits against NumPy, and models on held-out data."""

import math
import random
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, rand, when

from crivo.functions.text import MISSING_MARKS
from crivo.operators.nearest import find_nearest_neighbours
from crivo.operators.shifts import ChangePointCriteria, find_change_points
from crivo.operators.sketches import profile_columns
from crivo.plans.appointments import patients, reminders, risk
from crivo.plans.appointments import queries as appointments
from crivo.plans.appointments.sql import APPOINTMENTS_WITH_WEATHER, CURRENT_APPOINTMENTS
from crivo.plans.quality import queries as quality
from crivo.plans.salon import queries as salon
from crivo.plans.salon.forecast import forecast_missed_bookings
from crivo.plans.salon.sql import SALON_MISSED_BOOKINGS
from crivo.plans.stations.catalog import build_station_catalog
from crivo.plans.weather import network, normals
from crivo.plans.weather import queries as weather
from crivo.plans.weather.forecast import forecast_next_day
from crivo.plans.weather.sql import READINGS_WITHOUT_SENTINELS, STATION_DAYS
from crivo.sources.archive import read_table
from crivo.sources.layouts import STATION_FIELDS, STATION_MEASURES
from tests.support.tables import assert_same_rows, make_df, rows, run_sql

START = date(2023, 1, 1)
JULY = date(2024, 7, 1)


@pytest.fixture(params=["sample_archive", "odd_archive"])
def archive(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def sample_days(sample_archive) -> pd.DataFrame:
    return (
        run_sql(sample_archive, STATION_DAYS).to_pandas().dropna(subset="TEMP_MEDIA_C")
    )


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positive_count = labels.sum()
    u_statistic = (
        scores.rank()[labels == 1].sum() - positive_count * (positive_count + 1) / 2
    )
    return u_statistic / (positive_count * (len(labels) - positive_count))


def log_loss(labels: pd.Series, probabilities: pd.Series | float) -> float:
    return -np.log(np.where(labels == 1, probabilities, 1 - probabilities)).mean()


class TestSketches:
    def test_approx_quantiles_are_within_rank_error(self, spark, archive):
        readings = run_sql(archive, READINGS_WITHOUT_SENTINELS).to_pandas()
        groups = {
            (station, measure): np.sort(group[measure.upper()].dropna())
            for station, group in [*readings.groupby("station"), ("(all)", readings)]
            for measure in STATION_MEASURES
        }
        result = rows(weather.approx_weather_quantiles(spark, archive))
        counts = [(*key, len(values)) for key, values in groups.items() if len(values)]
        assert_same_rows([row[:3] for row in result], counts)
        for station, measure, count, *estimates in result:
            assert estimates == sorted(estimates)
            for quantile, value in zip((0.01, 0.5, 0.99), estimates):
                ranks = np.flatnonzero(groups[station, measure] == value) + 1
                assert np.abs(ranks - quantile * count).min() <= 0.005 * count + 1

    def test_column_profile_finds_all_frequent_values(self, spark, archive):
        readings = run_sql(archive, "FROM weather_readings").to_pandas()
        result = rows(quality.approx_column_profile(spark, archive))
        assert sorted(row[0] for row in result) == sorted(STATION_FIELDS)
        for column, missing, present, distinct, frequent in result:
            counts = readings[column][
                ~readings[column].isin(MISSING_MARKS)
            ].value_counts()
            assert (missing, present) == (len(readings) - counts.sum(), counts.sum())
            assert abs(distinct - len(counts)) <= max(0.1 * len(counts), 3)
            assert len(frequent) == len(set(frequent))
            assert set(counts.index[counts > 0.01 * present]) <= set(frequent)
            assert set(frequent) <= set(counts.index[counts >= 0.005 * present])

    def test_finds_frequent_value_in_high_cardinality_column(self, spark):
        value = when(col("id") % 90 == 0, "-999").otherwise(col("id").cast("string"))
        df = spark.range(90_000).select(
            value.alias("a"), lit(None).cast("string").alias("b")
        )
        populated_profile, null_profile = sorted(rows(profile_columns(df, ["a", "b"])))
        assert populated_profile == (
            "a",
            0,
            90_000,
            pytest.approx(89_001, rel=0.05),
            ["-999"],
        )
        assert null_profile == ("b", 90_000, 0, 0, [])

    def test_approx_distinct_patients_match_exact_cube(self, spark, archive):
        exact_sql = f"""
            SELECT coalesce(place, '(all)'), coalesce(month, '(all)'), count(*),
                count(DISTINCT patient_id)
            FROM (SELECT *, strftime(appointment_date, '%Y-%m') AS month
                FROM ({CURRENT_APPOINTMENTS}) WHERE place IS NOT NULL AND patient_id IS NOT NULL)
            GROUP BY CUBE (place, month)"""
        expected = sorted(rows(run_sql(archive, exact_sql)))
        result = sorted(rows(appointments.approx_distinct_patients(spark, archive)))
        assert [row[:3] for row in result] == [row[:3] for row in expected]
        assert [row[3] for row in result] == pytest.approx(
            [row[3] for row in expected], 0.05, 1
        )


class TestWeatherFits:
    def test_seasonal_curves_match_least_squares(
        self, spark, sample_archive, sample_days
    ):
        expected = []
        for station, days in sample_days.groupby("station"):
            angle = (
                2
                * np.pi
                * days["DATA"].map(lambda day: (day - date(1970, 1, 1)).days)
                / 365.25
            )
            design = np.column_stack([np.ones(len(days)), np.sin(angle), np.cos(angle)])
            coefs, (rss,), *_ = np.linalg.lstsq(design, days["TEMP_MEDIA_C"])
            expected.append(
                (station, len(days), *coefs.tolist(), math.sqrt(rss / len(days)))
            )
        result = weather.station_seasonal_curve(spark, sample_archive)
        assert_same_rows(
            result, [row for row in expected if row[1] >= 90], tolerance=1e-7
        )

    def test_network_temperature_solves_normal_equations(
        self, spark, sample_archive, sample_days
    ):
        result = weather.weather_network_temperature(spark, sample_archive).toPandas()
        days = sample_days.merge(result, on="DATA")
        deviations = days["TEMP_MEDIA_C"] - days["adjusted_mean_c"]
        offsets = deviations.groupby(days["station"])
        assert offsets.mean().mean() == pytest.approx(0, abs=1e-6)
        residuals = deviations - offsets.transform("mean")
        assert residuals.groupby(days["DATA"]).mean().abs().max() < 1e-6
        temps_by_date = days.groupby("DATA")["TEMP_MEDIA_C"]
        assert np.allclose(days["plain_mean_c"], temps_by_date.transform("mean"))
        assert (days["station_count"] == temps_by_date.transform("size")).all()

    def test_stations_are_assigned_to_nearest_centroid(
        self, spark, sample_archive, sample_days
    ):
        result = weather.station_climate_clusters(spark, sample_archive).toPandas()
        profiles = result.set_index("station").sort_index()
        clusters = profiles.pop("cluster_id")
        means = sample_days.pivot_table(
            "TEMP_MEDIA_C", "station", "CLASSIFICACAO_ESTACAO"
        ).dropna()
        assert np.allclose(profiles, means[["VERAO", "OUTONO", "INVERNO", "PRIMAVERA"]])
        assert set(clusters) == {0, 1, 2, 3}
        centroids = profiles.groupby(clusters).mean().to_numpy()
        distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
        assert (distances.argmin(axis=1) == clusters).all()

    def test_one_cluster_per_distinct_profile_when_fewer_than_k(self, spark):
        seasons = ["VERAO", "OUTONO", "INVERNO", "PRIMAVERA"]
        temps = {"A": 10.0, "B": 20.0, "C": 10.0}
        days = [
            (station, season, value)
            for station, value in temps.items()
            for season in seasons
        ]
        schema = "station string, CLASSIFICACAO_ESTACAO string, TEMP_MEDIA_C double"
        result = normals.cluster_by_climate(
            make_df(spark, schema, [*days, ("D", "VERAO", 5.0)])
        )
        assert_same_rows(
            result.select("station", "cluster_id"), [("A", 0), ("B", 1), ("C", 0)]
        )

    def test_level_shifts_are_attributed_to_correct_station(self, spark):
        """A has two permanent shifts, E has a +3 degree bias for eight months, and I is isolated."""
        rng, days = random.Random(12), []
        for offset in range(730):
            regional_temp = 20 + 5 * math.sin(offset / 58) + rng.gauss(0, 3)
            shifts = {
                "A": 1.5 * (offset >= 200) - 2.5 * (offset >= 420),
                "E": 3 * (240 <= offset < 480),
            }
            for station in "ABCDEFGHI":
                value = regional_temp + shifts.get(station, 0) + rng.gauss(0, 0.4)
                is_gap = offset % 53 == 7
                days.append(
                    (station, START + timedelta(offset), None if is_gap else value)
                )
        daily_df = make_df(
            spark, "station string, DATA date, TEMP_MEDIA_C double", days
        )
        pairs = [
            (a, b, 5000)
            for group in ("ABCD", "EFGH")
            for a in group
            for b in group
            if a != b
        ]
        pairs += [("I", "A", 90_000), ("I", "B", 200_000)]
        neighbours_df = make_df(
            spark, "station string, neighbour string, distance_m bigint", pairs
        )

        result = network.homogenise(daily_df, neighbours_df).toPandas()
        assert len(result) == sum(value is not None for *_, value in days)
        assert set(result["station"][result["adjustment_c"] != 0]) == {"A", "E"}
        assert set(result["station"][~result["examined"]]) == {"I"}
        shifts = {"A": ([0, 200, 420], [-1, -2.5, 0]), "E": ([0, 240, 480], [0, -3, 0])}
        for station, (expected_starts, adjustments) in shifts.items():
            segments = result[result["station"] == station].groupby("segment_no")
            actual_starts = [(day - START).days for day in segments["DATA"].min()]
            assert actual_starts == pytest.approx(expected_starts, abs=3)
            assert list(segments["adjustment_c"].mean()) == pytest.approx(
                adjustments, abs=0.15
            )

    def test_simultaneous_neighbour_shifts_do_not_flag_stable_station(self, spark):
        shifts = {"A": 0.0, "B": 0.0, "C": 0.0, "D": 2.0, "E": 3.0}
        pairs = ["AB", "AD", "AE", "DA", "DB", "DC", "EA", "EB", "EC"]
        series = [
            (
                station,
                neighbour,
                START + timedelta(n),
                (shifts[station] - shifts[neighbour]) * (n >= 50),
            )
            for station, neighbour in pairs
            for n in range(100)
        ]
        differences_df = make_df(
            spark,
            "station string, neighbour string, DATA date, difference double",
            series,
        )
        expected = [
            (station, START + timedelta(50), shifts[station], 3) for station in "DE"
        ]
        assert_same_rows(network.detect_breakpoints(differences_df), expected)

    @pytest.mark.parametrize(
        "levels, length", [([0, 3] * 3 + [0], 365), (range(0, 24, 2), 90), ([0], 3000)]
    )
    def test_finds_all_change_points_despite_outliers(self, levels, length):
        rng = np.random.default_rng(3)
        values = np.repeat(levels, length) + rng.normal(0, 0.57, len(levels) * length)
        values[17::101] += 200
        change_points, shifts = find_change_points(values, ChangePointCriteria())
        assert change_points == pytest.approx(
            list(range(length, len(values), length)), abs=2
        )
        assert shifts == pytest.approx(np.diff(levels), abs=0.3)

    def test_refinement_corrects_missed_misdated_and_spurious_breakpoints(self, spark):
        """A and B shift nine days apart, C has no shift, and E has only two neighbours."""
        rng = random.Random(3)
        shifts = {"A": (100, 2.0), "B": (109, 3.0), "E": (50, -1.5)}
        pairs = ["AB", "AC", "AD", "BA", "BC", "BD", "CB", "CD", "CF", "ED", "EF"]

        def simulate_temp(station: str, day: int) -> float:
            start, shift = shifts.get(station, (0, 0))
            return ord(station) + shift * (day >= start) + rng.gauss(0, 0.1)

        series = [
            (
                station,
                neighbour,
                START + timedelta(n),
                simulate_temp(station, n) - simulate_temp(neighbour, n),
            )
            for station, neighbour in pairs
            for n in range(200)
        ]
        candidates = [
            ("B", START + timedelta(120), 2.0),
            ("C", START + timedelta(60), 1.0),
        ]
        result = network.refine_breakpoints(
            make_df(
                spark,
                "station string, neighbour string, DATA date, difference double",
                series,
            ),
            make_df(spark, "station string, neighbour string", map(tuple, pairs)),
            make_df(spark, "station string, DATA date, shift_c double", candidates),
            ChangePointCriteria(),
        )
        expected = [
            (name, START + timedelta(day), shift)
            for name, (day, shift) in shifts.items()
        ]
        assert_same_rows(result, expected, tolerance=0.2)

    def test_homogenisation_reduces_drift_between_manual_stations(
        self, spark, sample_archive
    ):
        result = weather.observer_series_homogenisation(
            spark, sample_archive
        ).toPandas()
        stations_df = build_station_catalog(
            read_table(spark, sample_archive, "observer_files")
        )
        pairs = (
            find_nearest_neighbours(stations_df, "station", 3)
            .where("distance_m <= 100000")
            .toPandas()
        )
        neighbours = result.rename(columns={"station": "neighbour"})
        joined = pairs.merge(result).merge(
            neighbours, on=["neighbour", "DATA"], suffixes=("", "_2")
        )
        joined["month"] = [(day.year, day.month) for day in joined["DATA"]]

        def compute_drift(column: str):
            monthly_diffs = (joined[column] - joined[f"{column}_2"]).groupby(
                [joined["station"], joined["neighbour"], joined["month"]]
            )
            return (
                monthly_diffs.median()[monthly_diffs.size() >= 20]
                .groupby(level=[0, 1])
                .agg(np.ptp)
            )

        raw_drift = compute_drift("TEMP_MEDIA_C")
        corrected_drift = compute_drift("corrected_c")
        assert (raw_drift > 1.5).sum() >= 50 and (
            corrected_drift[raw_drift > 1.5] <= 1
        ).mean() > 0.95
        stable_pairs = (raw_drift < 0.8).groupby(level=0).sum()
        segment_counts = result.groupby("station")["segment_no"].max()[
            stable_pairs.index[stable_pairs >= 2]
        ]
        assert len(segment_counts) >= 15 and (segment_counts == 1).mean() > 0.95

    def test_stable_stations_are_rarely_adjusted(
        self, spark, sample_archive, sample_days
    ):
        result = weather.weather_series_homogenisation(spark, sample_archive).toPandas()
        assert len(result) == len(sample_days)
        assert (result["adjustment_c"] == 0).mean() > 0.9


class TestForecasts:
    def test_next_day_forecast_beats_persistence_baseline(
        self, spark, sample_archive, sample_days
    ):
        result = weather.temperature_next_day_forecast(spark, sample_archive).toPandas()
        observed = {
            (s, day): value
            for s, day, value in sample_days.iloc[:, [0, 1, 3]].to_numpy()
        }
        expected = [
            (station, day, value, observed[previous_key])
            for (station, day), value in observed.items()
            if day >= JULY
            and (previous_key := (station, day - timedelta(1))) in observed
        ]
        assert_same_rows(list(map(tuple, result.iloc[:, :4].to_numpy())), expected)
        squared_errors = (
            result[["forecast_c", "previous_c"]].sub(result["actual_c"], axis=0) ** 2
        )
        assert (
            squared_errors["forecast_c"].mean(skipna=False)
            < squared_errors["previous_c"].mean()
        )

    def test_next_day_forecast_does_not_leak_same_day_or_future_data(self, spark):
        def run_forecast(from_day: int, shift: float) -> list[tuple]:
            rng, days = random.Random(13), []
            for offset, station in ((n, s) for n in range(90) for s in "AB"):
                value = rng.gauss(20, 3) + shift * (offset >= from_day)
                days.append(
                    (station, START + timedelta(offset), value, value + 4, value - 3)
                )
            measures = "TEMP_MEDIA_C double, TEMP_MAXIMA_C double, TEMP_MINIMA_C double"
            daily_df = make_df(spark, f"station string, DATA date, {measures}", days)
            result = forecast_next_day(daily_df, START + timedelta(70)).days
            cutoff_filter = col("DATA") <= lit(START + timedelta(from_day))
            return rows(
                result.where(cutoff_filter).select("station", "DATA", "forecast_c")
            )

        assert_same_rows(run_forecast(80, 15), run_forecast(80, 0))

    @pytest.mark.parametrize("training_days", [0, 1, 50])
    def test_forecast_handles_small_and_empty_training_sets(self, spark, training_days):
        rng = random.Random(14)
        days = [
            ("A", START + timedelta(n), rng.gauss(20, 3), 30.0, 10.0)
            for n in range(200)
        ]
        measures = "TEMP_MEDIA_C double, TEMP_MAXIMA_C double, TEMP_MINIMA_C double"
        daily_df = make_df(spark, f"station string, DATA date, {measures}", days)
        result = forecast_next_day(daily_df, START + timedelta(training_days + 1))
        assert (result.rmse == result.persistence_rmse) == (training_days == 0)
        assert training_days < 50 or result.rmse < 0.85 * result.persistence_rmse

    def test_three_year_old_booking_affects_forecast(self, spark):
        baseline = [
            (salon_id, START - timedelta(days))
            for salon_id in (1, 2)
            for days in (1, 1200)
        ]
        old_bookings = [(salon_id, START - timedelta(1095)) for salon_id in (2, 3)]
        missed_df = make_df(
            spark, "salon_id bigint, booking_date date", baseline + old_bookings
        )
        totals = dict(
            rows(
                forecast_missed_bookings(missed_df, START)
                .days.groupBy("salon_id")
                .sum("expected")
            )
        )
        assert totals[2] > totals[1] and totals[3] > 0

    def test_missed_booking_forecast_beats_mean_baseline(self, spark, sample_archive):
        result = salon.salon_miss_forecast(spark, sample_archive).toPandas()
        missed = run_sql(sample_archive, SALON_MISSED_BOOKINGS).to_pandas()
        cutoff = date(2024, 12, 1)
        history = missed[missed["booking_date"] < cutoff]
        assert len(result) == 28 * history["salon_id"].nunique()
        counts = missed.value_counts(["salon_id", "booking_date"])
        keys = zip(result["salon_id"], result["booking_date"])
        assert list(result["actual"]) == [counts.get(key, 0) for key in keys]

        last_year = history[history["booking_date"] >= cutoff - timedelta(365)]
        baseline = (
            result["salon_id"].map(last_year["salon_id"].value_counts()).fillna(0) / 365
        )
        assert (result["expected"] >= 0).all()
        mse = [
            ((pred - result["actual"]) ** 2).mean()
            for pred in (result["expected"], baseline)
        ]
        assert mse[0] < mse[1]

    def test_future_bookings_do_not_leak_into_forecast(self, spark):
        history = [(1, START - timedelta(7 * week + 1)) for week in range(10)] + [
            (2, date(24, 1, 1))
        ]
        future = [(1, START), (3, START)] * 50
        schema = "salon_id bigint, booking_date date"
        history_only_df, with_future_df = (
            forecast_missed_bookings(make_df(spark, schema, missed), START).days.drop(
                "actual"
            )
            for missed in (history, history + future)
        )
        assert_same_rows(with_future_df, history_only_df)


class TestNoShowModels:
    @pytest.fixture
    def visits(self, sample_archive) -> pd.DataFrame:
        join_sql = f"""
            SELECT a.*, PRECIPITACAO_TOTAL_MM, TEMP_MEDIA_C FROM ({CURRENT_APPOINTMENTS}) a
            JOIN ({APPOINTMENTS_WITH_WEATHER}) USING (appointment_id)"""
        return run_sql(sample_archive, join_sql).to_pandas()

    def test_model_beats_base_rate_and_lead_time_baselines(
        self, spark, sample_archive, visits
    ):
        scored_df = appointments.no_show_model(spark, sample_archive)
        result = scored_df.toPandas()
        is_holdout = visits["appointment_date"] >= JULY
        assert sorted(result["appointment_id"]) == sorted(
            visits["appointment_id"][is_holdout]
        )
        assert result["probability"].between(0, 1, inclusive="neither").all()

        labelled = result.dropna().merge(visits[["appointment_id", "lead_days"]])
        labels = labelled["no_show"]
        scores = labelled["probability"]
        assert log_loss(labels, scores) < log_loss(
            labels, visits["no_show"][~is_holdout].mean()
        )
        assert area_under_roc(labels, scores) > area_under_roc(
            labels, labelled["lead_days"]
        )
        report = risk.evaluate_risk(scored_df)
        assert report.log_loss == pytest.approx(log_loss(labels, scores))
        assert report.area_under_roc == pytest.approx(
            area_under_roc(labels, scores), abs=0.002
        )

    def test_features_do_not_leak_future_outcomes(self, spark):
        """Both records were entered after both visits, so each is in the other's naive history."""
        schema = """appointment_id bigint, patient_id bigint, scheduled_at timestamp_ntz,
            appointment_date date, lead_days int, no_show int, age int, scholarship int,
            sms_received int, PRECIPITACAO_TOTAL_MM double, TEMP_MEDIA_C double"""
        scheduled_at = datetime(2024, 8, 1)

        def build_features(label: int) -> list[tuple]:
            records = [
                (1, 7, scheduled_at, date(2024, 6, 1), -61, 0),
                (2, 7, scheduled_at, JULY, -31, label),
            ]
            features_df = risk.with_risk_features(
                patients.with_attendance_history(make_df(spark, schema, records))
            )
            return sorted(rows(features_df.select("appointment_id", "features")))

        assert build_features(0) == build_features(1)

    def test_odds_ratios_match_newtons_method(self, spark, sample_archive, visits):
        valid_visits = visits.dropna(subset=["no_show", "TEMP_MEDIA_C"]).query(
            "0 <= age <= 120 and lead_days >= 0 and sms_received in (0, 1)"
        )
        terms = {
            "intercept": np.ones(len(valid_visits)),
            "same_day": valid_visits["lead_days"] == 0,
            "lead_weeks": valid_visits["lead_days"] / 7,
            "age_decades": valid_visits["age"] / 10,
            "reminded": valid_visits["sms_received"],
            "rainy": valid_visits["PRECIPITACAO_TOTAL_MM"] >= 1,
            "temp_tens": valid_visits["TEMP_MEDIA_C"] / 10,
        }
        design, coefs = np.column_stack(list(terms.values())).astype(float), np.zeros(
            len(terms)
        )
        for _ in range(20):
            probabilities = 1 / (1 + np.exp(-design @ coefs))
            hessian = design.T * (probabilities * (1 - probabilities)) @ design
            coefs += np.linalg.solve(
                hessian, design.T @ (valid_visits["no_show"] - probabilities)
            )
        expected = [
            (term, math.exp(coef), len(valid_visits))
            for term, coef in zip(terms, coefs)
        ]
        result = appointments.no_show_odds_ratios(spark, sample_archive)
        assert_same_rows(result, expected, tolerance=1e-8)

    def test_reminder_effect_adjusts_for_lead_time_confounding(self, spark):
        """Reminders cut risk by 10 points for young patients only and mostly go to long lead times."""
        lead_days = when(rand(1) < 0.5, 1).otherwise(40)
        no_show_probability = when(col("lead_days") > 1, 0.5).otherwise(0.15) - when(
            col("age") == 20, 0.1
        ).otherwise(0) * col("sms_received")
        appointments_df = (
            spark.range(0, 60_000, numPartitions=4)
            .withColumns(
                {"lead_days": lead_days, "age": when(rand(20) < 0.5, 20).otherwise(70)}
            )
            .withColumns({"sex": lit("F"), "scholarship": lit(None).cast("int")})
            .withColumn(
                "sms_received", (rand(40) < 0.1 + col("lead_days") / 60).cast("int")
            )
            .withColumn("no_show", (rand(60) < no_show_probability).cast("int"))
        )
        result = (
            reminders.estimate_reminder_effect(appointments_df)
            .toPandas()
            .set_index("segment")
        )
        overall, young, old = (result.loc[name] for name in ("(all)", "18-39", "60+"))
        assert overall["plain_difference"] > 0.1
        for segment, true_effect in ((overall, -0.05), (young, -0.1), (old, 0)):
            assert segment["effect_low"] < true_effect < segment["effect_high"]
            assert segment["effect_high"] - segment["effect_low"] < 0.05
        expected_prevented = -overall["effect"] * overall["compared"]
        assert overall["prevented_no_shows"] == pytest.approx(expected_prevented)

    def test_dimension_totals_match_overall_effect(self, spark, archive):
        result = appointments.sms_reminder_effect(spark, archive).toPandas()
        totals = result.groupby("dimension")[["reminded", "prevented_no_shows"]].sum()
        assert len(totals) == 5 and np.allclose(totals, totals.loc["(all)"])

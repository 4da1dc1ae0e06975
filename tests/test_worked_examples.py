"""Edge-case tests for catalog queries, using small synthetic inputs and hand-computed results."""

from datetime import date, datetime, timedelta

import pytest

from crivo.catalog import queries
from tests.support.odd_archive import write_archive
from tests.support.tables import assert_same_rows

NEW_YEAR = datetime(2024, 1, 1)


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that runs a query and compares selected columns with the expected rows."""

    def assert_query_result(
        query: str, tables: dict, columns: str, expected: list[tuple]
    ) -> None:
        archive = write_archive(tmp_path / query, tables)
        assert_same_rows(
            queries()[query](spark, archive).select(*columns.split()), expected
        )

    return assert_query_result


def hour(offset: float) -> datetime:
    return NEW_YEAR + timedelta(hours=offset)


def day(offset: int) -> date:
    return NEW_YEAR.date() + timedelta(offset)


def make_reading_tables(measures: str, *readings: tuple) -> dict:
    """Build one station's readings table from (timestamp, *raw measure values) tuples."""
    rows = [
        {
            "file_id": 1,
            "line_no": line_no,
            "station": "S",
            "data": f"{timestamp:%Y-%m-%d}",
        }
        | {"hora_utc": f"{timestamp:%H:%M}", **dict(zip(measures.split(), values))}
        for line_no, (timestamp, *values) in enumerate(readings)
    ]
    return {"weather_readings": rows}


def make_appointment_tables(*rows: tuple) -> dict:
    """Build the appointments table with IDs starting at 1.

    Each row is (patient ID, booked day offset, due day offset, no-show flag, neighbourhood).
    """
    return {
        "appointments": [
            {
                "row_no": row_no,
                "appointment_id": row_no,
                "patient_id": patient,
                "no_show": no_show,
            }
            | {
                "scheduled_day": f"{day(booked_day)}T00:00:00Z",
                "neighbourhood": neighbourhood,
            }
            | {"appointment_day": f"{day(due_day)}T00:00:00Z", "sms_received": 1}
            for row_no, (
                patient,
                booked_day,
                due_day,
                no_show,
                neighbourhood,
            ) in enumerate(rows, 1)
        ]
    }


def salon_day(offset: int) -> str:
    return f"{day(offset):%m/%d/%Y}"


def make_booking_tables(cancellations: list[tuple], no_shows: list[tuple]) -> dict:
    """Build the cancellation and no-show tables from (client, service, due day offset) tuples.

    Cancellation tuples also include the actual and recorded days of notice.
    """
    return {
        "salon_cancellations": [
            (
                row_no,
                1,
                salon_day(due_day - notice),
                client,
                service,
                None,
                salon_day(due_day),
                None,
                recorded,
            )
            for row_no, (client, service, due_day, notice, recorded) in enumerate(
                cancellations, 1
            )
        ],
        "salon_no_shows": [
            (1, salon_day(due_day), client, service, None)
            for client, service, due_day in no_shows
        ],
    }


class TestReadings:
    def test_gap_of_exactly_six_hours_does_not_split_rain_event(self, check):
        readings = zip(map(hour, (0, 3, 6, 7, 13.5)), ("0,1", "0", "0,2", ",2", "5"))
        expected = [
            (hour(0), hour(7), 3, 0.5, hour(6)),
            (hour(13.5), hour(13.5), 1, 5.0, hour(13.5)),
        ]
        columns = "first_at last_at reading_count rain_mm peak_at"
        check(
            "weather_rain_events",
            make_reading_tables("precipitacao_mm", *readings),
            columns,
            expected,
        )

    def test_flags_spikes_over_ten_degrees_and_runs_of_six_equal_readings(self, check):
        values = ["10,1", "20,1", "10,1", "20,2", "10,1", *["9"] * 5, *["8", "8,0"] * 3]
        readings = [(hour(i), value) for i, value in enumerate(values)]
        readings += [(hour(28), "30"), (hour(29), "7")]
        expected = [("SPIKE", hour(3), 1, 20.2), ("STUCK", hour(10), 6, 8.0)]
        columns = "fault first_at reading_count temp_c"
        check(
            "weather_thermometer_faults",
            make_reading_tables("temp_ar_c", *readings),
            columns,
            expected,
        )

    def test_interpolates_gaps_of_up_to_six_hours(self, check):
        tables = make_reading_tables(
            "temp_ar_c", (hour(0.5), "10"), (hour(6.5), "22"), (hour(13), "5")
        )
        expected = [
            *((hour(n), 9.0 + 2 * n, True) for n in range(1, 7)),
            (hour(13), 5.0, False),
        ]
        check(
            "weather_hourly_interpolation",
            tables,
            "hour_at temp_c interpolated",
            expected,
        )

    def test_north_sector_starts_at_337_5_degrees(self, check):
        winds = zip(
            ("337,4", "337,5", "360", "22,5", "90", "361"),
            ("1", "2", "4", "5", "0", "9"),
        )
        tables = make_reading_tables(
            "vento_direcao_graus vento_velocidade_ms", *((NEW_YEAR, *w) for w in winds)
        )
        expected = [
            ("NW", 0.2, 1.0),
            ("N", 0.4, 3.0),
            ("NE", 0.2, 5.0),
            ("CALM", 0.2, 0.0),
        ]
        check("weather_wind_rose", tables, "sector share mean_speed_ms", expected)

    def test_boundary_and_sentinel_values_pass_plausibility_checks(self, check):
        values = ("100", "20", "20"), ("100,1", "20,1", "20"), ("-9999", "20", "-9999")
        tables = make_reading_tables(
            "umidade_relativa temp_ar_c temp_max_c", *((NEW_YEAR, *v) for v in values)
        )
        expected = [(1, "HUMIDITY_RANGE", 100.1), (1, "TEMP_ABOVE_MAX", 20.1)]
        check(
            "weather_plausibility_checks",
            tables,
            "line_no rule_name observed",
            expected,
        )

    def test_missing_leap_year_february_reports_29_absent_days(self, check):
        tables = make_reading_tables(
            "temp_ar_c", (day(30), "1"), (day(30), "2"), (day(60), "-9999")
        )
        expected = [(day(0), 1, 30, 1), (day(31), 0, 29, 0), (day(60), 1, 30, 0)]
        columns = "month_start days_reported days_absent days_with_temp"
        check("weather_completeness", tables, columns, expected)


class TestStationDays:
    def test_backfill_uses_february_28_for_leap_day_and_does_not_cascade(self, check):
        days = (
            date(2023, 2, 28),
            date(2024, 2, 28),
            date(2024, 2, 29),
            date(2025, 2, 28),
        )
        tables = make_reading_tables(
            "temp_ar_c", *zip(days, ["17", None, "-9999", None])
        )
        expected = list(zip(days, [17.0, 17.0, 17.0, None], [0, 3, 3, 0]))
        check(
            "weather_backfill_prior_year",
            tables,
            "DATA TEMP_MEDIA_C filled_count",
            expected,
        )

    def test_december_21_starts_summer_of_next_season_year(self, check):
        tables = make_reading_tables(
            "temp_ar_c", (day(-12), "24"), (day(-11), "24"), (day(0), None)
        )
        expected = [(2023, "PRIMAVERA", 1, 1, 0), (2024, "VERAO", 2, 1, 1)]
        check(
            "weather_season_bands",
            tables,
            "season_year season day_count quente no_band",
            expected,
        )

    def test_record_ranking_breaks_ties_by_earliest_date(self, check):
        tables = make_reading_tables(
            "precipitacao_mm", *zip(map(day, range(-1, 4)), "05755")
        )
        expected = [
            ("WETTEST", 1, day(1)),
            ("WETTEST", 2, day(0)),
            ("WETTEST", 3, day(2)),
        ]
        check(
            "weather_station_records", tables, "record_kind record_rank DATA", expected
        )

    def test_missing_day_ends_spell(self, check):
        days = map(day, (58, 59, 60, 62, 63, 64))
        tables = make_reading_tables(
            "temp_ar_c", *zip(days, ["24", "31", "25", "25", "25", "23,99"])
        )
        check(
            "weather_spells",
            tables,
            "first_date day_count peak_temp_c",
            [(day(58), 3, 31.0)],
        )

    def test_seven_day_window_includes_six_preceding_days(self, check):
        tables = make_reading_tables(
            "precipitacao_mm", *zip(map(day, (0, 6, 7, 30)), "1248")
        )
        expected = [(1.0, 1.0, 1), (3.0, 3.0, 2), (6.0, 7.0, 3), (8.0, 14.0, 3)]
        check(
            "weather_rolling_windows",
            tables,
            "rain_7d_mm rain_30d_mm days_in_30d",
            expected,
        )


class TestAppointments:
    def test_rebooking_allows_same_day_and_breaks_ties_by_lowest_id(self, check):
        rows = [(7, 5, 5, "Yes"), (7, 4, 9, "No"), (7, 5, 20, "Yes"), (7, 5, 8, "No")]
        rows += [(None, 0, 1, "Yes")]
        expected = [(1, 3, 0, 1), (3, None, None, None)]
        columns = "appointment_id next_appointment_id days_to_rebook next_no_show"
        check(
            "no_show_rebooking",
            make_appointment_tables(*((*row, None) for row in rows)),
            columns,
            expected,
        )

    def test_equal_rates_share_rank_and_ranking_requires_30_appointments(self, check):
        counts = {"Sé": (3, 30), "Vila": (6, 60), "Centro": (1, 30), "Alto": (29, 29)}
        rows = [
            (1, 0, 1, "Yes" if i < no_show_count else "No", neighbourhood)
            for neighbourhood, (no_show_count, total) in counts.items()
            for i in range(total)
        ]
        expected = [("SE", 1), ("VILA", 1), ("CENTRO", 3)]
        check(
            "neighbourhood_no_show_ranking",
            make_appointment_tables(*rows),
            "place rate_rank",
            expected,
        )

    def test_lead_time_bands_and_backlog(self, check):
        tables = make_appointment_tables(
            *(
                (1, 0, due_day, "Yes" if due_day == 7 else "No", "Sé")
                for due_day in (-1, 0, 7, 8, 30, 31)
            )
        )
        expected = [
            ("0", 0.0, 0.0),
            ("1-7", 1.0, 7.0),
            ("8-30", 0.0, 19.0),
            ("31+", 0.0, 31.0),
        ]
        check(
            "no_show_by_lead_time",
            tables,
            "lead_band no_show_rate median_lead_days",
            expected,
        )
        expected = list(
            zip(map(day, (0, 7, 8, 30, 31)), (5, 0, 0, 0, 0), (4, 3, 2, 1, 0))
        )
        check("appointment_backlog", tables, "calendar_date booked waiting", expected)


class TestSalons:
    def test_90_day_window_ends_89_days_after_start(self, check):
        no_shows = [
            ("A", "COR", 0),
            ("A", "COR", 89),
            ("B", "COR", 0),
            ("B", "TES", 0),
            ("B", "COR", 90),
        ]
        tables = make_booking_tables(
            [], [*no_shows, ("AVULSO", "COR", 0), ("AVULSO", "COR", 1)]
        )
        expected = [("A", 2, 2), ("B", 2, 1)]
        check(
            "salon_client_reliability",
            tables,
            "code missed_days most_in_90_days",
            expected,
        )

    def test_deduplicates_bookings_and_breaks_price_ties_by_lowest_code(self, check):
        cancellations = [
            ("a ", "COR", 3, 2, 2),
            ("A", "cor", 3, 5, 4),
            ("B", "COR", 3, 1, None),
        ]
        tables = make_booking_tables(
            [*cancellations, ("C", "XYZ", 3, -1, -1)], [("Á", "COR", 3)]
        )
        expected = [
            ("A", 2, "BOTH", 5),
            ("B", 1, "CANCELLED", 1),
            ("C", 1, "CANCELLED", -1),
        ]
        check(
            "salon_missed_bookings",
            tables,
            "code cancellations outcome notice_days",
            expected,
        )
        expected = [(2, "MISMATCH"), (3, "MISSING"), (4, "NEGATIVE")]
        check("cancellation_days_audit", tables, "row_no finding", expected)

        services = ("cor", "Later", 40), ("COR", "First", 40), ("COR ", "Cheap", 10)
        tables["salon_services"] = [
            (code, True, None, category, price, 0) for code, category, price in services
        ]
        expected = [("FIRST", 1, 0, 40), ("UNKNOWN", 1, 1, 0)]
        check(
            "salon_lost_revenue",
            tables,
            "category lost_bookings unpriced lost_revenue",
            expected,
        )

    def test_stock_at_minimum_is_not_reordered(self, check):
        defaults = {
            "salon_id": 1,
            "is_active": True,
            "code": "P",
            "minimum": 2,
            "maximum": 5,
        }
        inventory = (2, 9.0), (1, 1.5), (1, 1.5), (-1, None)
        products = [
            defaults | {"on_hand": units, "cost": cost} for units, cost in inventory
        ]
        columns = "supplier product_count units order_cost"
        check(
            "product_reorder_list",
            {"salon_products": products},
            columns,
            [("UNKNOWN", 2, 10, 6.0)],
        )

    def test_reports_ambiguous_dates_and_orphan_keys(self, check):
        dates = "12/12/2024", "12/13/2024", "29/2/2024", "29/2/2023", "NA"
        services = "côr ", "COR", "xyz", "XYZ", "N/A"
        tables = {
            "salon_no_shows": [
                (n // 4, dates[n], "A", services[n], None) for n in range(5)
            ],
            "salon_services": [{"code": "Cor"}],
            "salons": [(0, "Um", None)],
        }
        expected = list(
            zip(["EITHER", "MONTH_FIRST", "DAY_FIRST", "OTHER", "MISSING"], dates)
        )
        check("date_format_census", tables, "form example", expected)
        expected = [("salon_id", "1", 1), ("service", "XYZ", 2)]
        check(
            "orphan_key_audit", tables, "column_name orphan_value row_count", expected
        )

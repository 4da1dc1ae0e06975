"""Tests for the raw-to-trusted cleaning jobs. All rows, notes and data errors are synthetic."""

import json

import pytest

from crivo.errors import DataQualityError, LayoutError, MissingInputError, SetupError
from crivo.plans.appointments.cleaning import clean_appointments
from crivo.plans.csv_job import JobCounts
from crivo.plans.salon.cleaning import (
    clean_cancellations,
    clean_no_shows,
    clean_services,
)
from crivo.plans.weather.daily_job import clean_weather
from crivo.plans.zone.refresh import RefreshError, refresh_zone
from crivo.plans.zone.tables import load_tables
from tests.support.files import (
    STATION_HEADER,
    read_csv_lines,
    read_csv_parts,
    station_line,
    write_file,
    write_station_file,
)
from tests.support.tables import assert_same_rows, rows

CANCELLATIONS_CSV = (
    "Salon,Cancel Date,Code,Service,Staff,Booking Date,Canceled By,Days\n"
    "1,5/2/2024,a*1,1º,maßa,05/02/2024,N/A,-3\n"
    "1,13/2/2024,b,c,d,05/02/2024,e,0\n"
    "1,5/2/2024,a*1,1º,maßa,,中,"
)


class TestWeatherJob:
    def test_days_are_written_in_calendar_order(self, spark, tmp_path):
        raw = tmp_path / "raw"
        trusted = tmp_path / "trusted"
        write_station_file(
            raw / "a.csv",
            station_line("2024-09-22", "1", "30", "50", "2"),
            station_line("2024-02-29", ",2", "20,5", "80", "1,5"),
            station_line("n/d", "99", "99", "99", "99"),
        )
        write_station_file(
            raw / "b.CSV",
            station_line("2024/2/29", "1,4", "-9999", "82,25"),
            station_line("2024-03-21"),
            station_line("2024-09-21", "0", "9,996", "70", "3"),
            line_end="\r\n",
        )
        write_station_file(raw / "c.csv.tmp", station_line("2024-01-01"))

        assert clean_weather(spark, str(raw), str(trusted), strict=True) == JobCounts(
            6, 1, 4
        )
        assert read_csv_lines(trusted) == [
            "\ufeffDATA,PRECIPITACAO_TOTAL_MM,TEMP_MEDIA_C,TEMP_MAXIMA_C,TEMP_MINIMA_C,"
            "UMIDADE_MEDIA,VENTO_VELOCIDADE_MEDIA_MS,CLASSIFICACAO_ESTACAO,"
            "CLASSIFICACAO_TEMP_MEDIA,DIA_SEMANA",
            "29/02/2024,1.6,10.25,20.5,0.0,81.12,1.5,VERAO,FRIO,QUINTA-FEIRA",
            "21/03/2024,0.0,,,,,,OUTONO,,QUINTA-FEIRA",
            "21/09/2024,0.0,10.0,10.0,10.0,70.0,3.0,INVERNO,FRIO,SÁBADO",
            "22/09/2024,1.0,30.0,30.0,30.0,50.0,2.0,PRIMAVERA,MUITO_QUENTE,DOMINGO",
        ]

    def test_quality_issues_are_quarantined_and_fail_in_strict_mode(
        self, spark, tmp_path
    ):
        raw, trusted, quarantine = (
            tmp_path / name for name in ("raw", "trusted", "problems")
        )
        valid = station_line("2024-01-01", "1", " +20", radiacao_kj_m2="NA")
        write_station_file(
            raw / "a.csv", valid, station_line("2024-01-01", pressao_max_mb="erro")
        )
        write_station_file(raw / "empty.csv")
        write_station_file(raw / "renamed.csv", valid, header=STATION_HEADER.upper())
        write_station_file(
            raw / "wide.csv", valid + ";", header=STATION_HEADER + "Extra;"
        )
        write_file(raw / "cut.csv", "REGIAO:;SUL\n")
        paths = str(raw), str(trusted), str(quarantine)

        with pytest.raises(DataQualityError):
            clean_weather(spark, *paths, strict=True)
        assert not trusted.exists()
        assert_same_rows(
            spark.read.parquet(str(quarantine)).drop("record"),
            [
                ("a.csv", 2, "BAD_NUMBER"),
                ("renamed.csv", 0, "OTHER_HEADER"),
                ("wide.csv", 0, "OTHER_WIDTH"),
                ("cut.csv", 0, "OTHER_WIDTH"),
            ],
        )
        assert clean_weather(spark, *paths) == JobCounts(3, 0, 1)
        assert read_csv_lines(trusted)[1].startswith("01/01/2024,2.0,20.0,")

    def test_drops_lines_with_wrong_field_count_or_unclosed_quote(
        self, spark, tmp_path
    ):
        valid = station_line("2024-01-01", temperature="25,4", radiacao_kj_m2="1500")
        truncated = valid[: valid.index("5,4")]
        malformed = valid.replace(";", ";;", 1), truncated, valid.replace("7:", '"7:')
        write_station_file(tmp_path / "raw/a.csv", *malformed, valid)
        paths = [str(tmp_path / name) for name in ("raw", "trusted", "problems")]
        with pytest.raises(DataQualityError):
            clean_weather(spark, *paths, strict=True)
        assert clean_weather(spark, *paths) == JobCounts(4, 3, 1)
        assert read_csv_lines(tmp_path / "trusted")[1].startswith(
            "01/01/2024,0.0,25.4,25.4,25.4,"
        )
        quarantine_df = spark.read.parquet(paths[2]).select("record_no", "problem")
        assert_same_rows(
            quarantine_df, [(1, "OTHER_WIDTH"), (2, "OTHER_WIDTH"), (3, "OPEN_QUOTE")]
        )

    def test_directory_without_csv_files_raises(self, spark, tmp_path):
        write_station_file(tmp_path / "raw" / "a.csv.tmp", station_line("2024-01-01"))
        with pytest.raises(MissingInputError):
            clean_weather(spark, str(tmp_path / "raw"), str(tmp_path / "trusted"))


class TestExportJobs:
    @staticmethod
    def run(job, spark, tmp_path, content: str, **options) -> JobCounts:
        write_file(tmp_path / "raw.csv", content)
        return job(
            spark, str(tmp_path / "raw.csv"), str(tmp_path / "trusted"), **options
        )

    def test_appointments_preserve_extra_columns_and_column_order(
        self, spark, tmp_path
    ):
        content = (
            "Sala nº,ScheduledDay,AppointmentDay,No-show,Peso\n"
            '"maßa, ""1º""\nandar",2020-03-04T18:38:08.9-03:00,NA,Yes,70.50\n'
            "b,logo,2020-03-05T00:00:00Z,No,1\n"
            "中,,2020-03-05T00:00:00Z,yes,\n"
        )
        assert self.run(clean_appointments, spark, tmp_path, content) == JobCounts(
            3, 1, 2
        )
        assert read_csv_parts(tmp_path / "trusted") == [
            ",SALA Nº,SCHEDULEDDAY,APPOINTMENTDAY,NO-SHOW,PESO\n"
            '0,"MAA, ""1O""\nANDAR",04/03/2020 18:38:08,,1,70.50\n'
            "2,,,05/03/2020 00:00:00,YES,\n"
        ]
        quarantine_df = spark.read.parquet(str(tmp_path / "trusted_quarantine"))
        ((*raw_values, rejection),) = rows(quarantine_df)
        assert raw_values == [1, "b", "logo", "2020-03-05T00:00:00Z", "No", "1"]
        assert (rejection["reason"], rejection["column"]) == (
            "standardize_timestamps",
            "ScheduledDay",
        )

    def test_unclosed_quote_drops_and_counts_only_one_row(self, spark, tmp_path):
        content = 'Cancel Date,Booking Date,Note\r\n,,"open\r\n,,"a\r\nb"\r\n,,c\r\n'
        with pytest.raises(DataQualityError):
            self.run(clean_cancellations, spark, tmp_path, content, strict=True)
        assert self.run(clean_cancellations, spark, tmp_path, content) == JobCounts(
            3, 1, 2
        )
        expected = ',CANCEL DATE,BOOKING DATE,NOTE\n1,,,"A\r\nB"\n2,,,C\n'
        assert read_csv_parts(tmp_path / "trusted") == [expected]

    def test_cleans_cancellations_and_preserves_output_on_strict_failure(
        self, spark, tmp_path
    ):
        expected = [
            ",SALON,CANCEL DATE,CODE,SERVICE,STAFF,BOOKING DATE,CANCELED BY,DAYS",
            "0,1,02/05/2024,A*1,1o,MASSA,02/05/2024,,-3",
            "2,1,02/05/2024,A*1,1o,MASSA,,,",
        ]
        assert self.run(
            clean_cancellations, spark, tmp_path, CANCELLATIONS_CSV
        ) == JobCounts(3, 1, 2)
        assert read_csv_lines(tmp_path / "trusted") == expected
        with pytest.raises(DataQualityError):
            self.run(
                clean_cancellations,
                spark,
                tmp_path,
                CANCELLATIONS_CSV + "9",
                strict=True,
            )
        assert read_csv_lines(tmp_path / "trusted") == expected

    def test_services_preserve_all_columns(self, spark, tmp_path):
        content = (
            'Code,IsActive,Desc,Cate,Price,Cost\ncôr,TRUE,"1ª, à  vista",NA,40,N/A\n'
        )
        assert self.run(clean_services, spark, tmp_path, content) == JobCounts(1, 0, 1)
        expected = [
            "CODE,ISACTIVE,DESC,CATE,PRICE,COST",
            'COR,TRUE,"1a, A  VISTA",,40,',
        ]
        assert read_csv_lines(tmp_path / "trusted") == expected

    def test_empty_export_writes_header_only(self, spark, tmp_path):
        header = "Cancel Date,Booking Date\n"
        assert self.run(clean_cancellations, spark, tmp_path, header) == JobCounts(
            0, 0, 0
        )
        assert read_csv_lines(tmp_path / "trusted") == [",CANCEL DATE,BOOKING DATE"]

    @pytest.mark.parametrize(
        "job, header",
        [
            (clean_appointments, "ScheduledDay,AppointmentDay"),
            (clean_appointments, "ScheduledDay,No-show"),
            (clean_appointments, "ScheduledDay,AppointmentDay,No-show,Age,AGE"),
            (clean_cancellations, "Cancel Date,Code"),
            (clean_no_shows, "Salon,Code,Date,Service,Staff"),
        ],
    )
    def test_invalid_header_raises(self, spark, tmp_path, job, header):
        with pytest.raises(LayoutError):
            self.run(job, spark, tmp_path, header)


class TestZone:
    DATASETS = ["weather", "cancellations"]

    def test_refresh_resumes_from_failed_dataset(self, spark, tmp_path):
        def read_runs(dataset: str) -> list[dict]:
            run_paths = sorted((tmp_path / dataset / "runs").glob("*.json"))
            return [json.loads(path.read_text()) for path in run_paths]

        root = str(tmp_path)
        write_file(tmp_path / "cancellations/raw/a.csv", CANCELLATIONS_CSV)
        with pytest.raises(RefreshError, match="weather: MissingInputError"):
            refresh_zone(spark, root, self.DATASETS)
        published = read_csv_parts(tmp_path / "cancellations/trusted")

        write_station_file(tmp_path / "weather/raw/a.csv", station_line("2024-01-01"))
        results = refresh_zone(spark, root, self.DATASETS)
        assert [(result.rows_read, result.rows_written) for result in results] == [
            (1, 1),
            (3, 2),
        ]
        assert [run["error"] is None for run in read_runs("weather")] == [False, True]
        assert len(read_runs("cancellations")) == 1

        write_file(tmp_path / "cancellations/raw/a.csv", "Not,The,Header\n")
        with pytest.raises(RefreshError, match="cancellations: LayoutError"):
            refresh_zone(spark, root, self.DATASETS)
        assert read_csv_parts(tmp_path / "cancellations/trusted") == published
        assert len(read_runs("weather")) == 2

    def test_unknown_dataset_raises(self, spark, tmp_path):
        with pytest.raises(SetupError):
            refresh_zone(spark, str(tmp_path), ["tides"])

    def test_reload_overwrites_table(self, spark, tmp_path):
        trusted = tmp_path / "cancellations/trusted/part.csv"
        header = ",SALON,CANCEL DATE,CODE,SERVICE,STAFF,BOOKING DATE,CANCELED BY,DAYS\n"

        def load_monthly_counts(content: str) -> list[tuple]:
            write_file(trusted, content)
            summary_df = load_tables(spark, str(tmp_path), ["cancellations"])
            return sorted(rows(summary_df.select("year_month", "row_count")))

        assert load_monthly_counts(header + "0,1,,,,,02/05/2024,,\n") == [
            ("2024-05", 1)
        ]
        updated_content = header + '0,1,,"A\nB",,,05/02/2024,,\n1,1,,,,,,,\n'
        assert load_monthly_counts(updated_content) == [("2024-02", 1), ("UNKNOWN", 1)]
        with pytest.raises(LayoutError):
            load_monthly_counts(header.replace("DAYS", "DIAS"))

"""Incremental jobs neither lose nor duplicate data after a failure or repeated input.

All rows and failures in these tests are synthetic.
"""

import shutil
from contextlib import contextmanager
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from crivo.errors import DataQualityError, MissingInputError, SetupError
from crivo.plans.appointments import current
from crivo.plans.weather import daily_loads, days, versions
from crivo.sources import incremental
from crivo.sources.incremental import (
    PERIODS,
    IncrementalTable,
    Partitioning,
    by_hash,
    by_id_range,
    by_period,
)
from crivo.sources.replay import Inbox, build_batch_filters, replay_to_inbox
from crivo.storage import Journal
from crivo.streaming import (
    appointments,
    board,
    rain_alerts,
    salon_matches,
    station_days,
)
from crivo.streaming.running import await_all
from tests.support.files import station_line, write_station_file
from tests.support.tables import assert_same_rows, make_df, rows


@contextmanager
def stop_before_commit(after: int = 0):
    """Allow `after` commits, then fail the next one once its data has been written."""
    original_append = Journal.append
    allowed_commits = iter(range(after))

    def failing_append(journal, record):
        if next(allowed_commits, None) is None:
            raise OSError("power cut")
        original_append(journal, record)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="power cut"
    ):
        patch.setattr(Journal, "append", failing_append)
        yield


def make_reading(file_id: int, day: str, hour: str = "7:00", **measures: str) -> dict:
    key = {"file_id": file_id, "line_no": 10, "station": "S"}
    return {**key, "data": day, "hora_utc": hour, **measures}


def appointment(
    row_no: int, scheduled_day: str = "2024-01-01T08:00:00Z", **overrides
) -> dict:
    timestamps = {
        "scheduled_day": scheduled_day,
        "appointment_day": "2024-01-02T00:00:00Z",
    }
    return {"row_no": row_no, "appointment_id": 1, **timestamps, **overrides}


def test_journal_returns_last_record(spark, tmp_path):
    journal = Journal(spark, str(tmp_path / "journal"))
    assert journal.last() is None
    for number in range(9):
        journal.append({"number": number})
        assert journal.last() == {"number": number}


class TestIncrementalTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        def sum_by_key(df):
            return df.groupBy("key").agg(F.sum("n").alias("n"))

        return IncrementalTable(
            spark, str(tmp_path), sum_by_key, receipts_by=self.by_tens()
        )

    @staticmethod
    def by_tens() -> Partitioning:
        return Partitioning("tens", floor(col("key") / 10))

    @pytest.fixture
    def count(self, spark, table):
        """Add 1 to the stored counts of some keys, which are divided by tens."""

        def increment(*keys: int, load_id: int | None = None, receipted: bool = False):
            increments_df = make_df(
                spark, "key int, n bigint", [(key, 1) for key in keys]
            )
            receipts_df = increments_df.select("key") if receipted else None
            table.merge(
                increments_df, self.by_tens(), load_id=load_id, receipts=receipts_df
            )

        return increment

    def test_merge_is_append_only_and_idempotent(self, table, count):
        with pytest.raises(MissingInputError):
            table.read()
        count(1, 11, load_id=0)
        initial_files = table.read().inputFiles()
        untouched_files = table.read([1]).inputFiles()
        count(1, 2, load_id=1)
        count(1, 2, load_id=1)
        count()
        assert_same_rows(table.read(), [(1, 2), (2, 1), (11, 1)])
        assert table.read([1]).inputFiles() == untouched_files
        assert set(initial_files) < set(table.read().inputFiles())
        with pytest.raises(SetupError, match="divided by tens"):
            table.merge(table.read(), by_hash("key", 4))

    def test_uncommitted_load_stays_invisible_after_next_commit(
        self, spark, table, count
    ):
        count(1, receipted=True)
        with stop_before_commit():
            count(1, 21, receipted=True)
        assert_same_rows(table.read(), [(1, 1)])
        count(22)
        assert_same_rows(table.read(), [(1, 1), (22, 1)])
        incoming_df = make_df(spark, "key int", [(1,), (21,)])
        assert rows(table.not_yet_loaded(incoming_df, "key")) == [(21,)]

    def test_compaction_preserves_snapshots_and_large_segments(
        self, table, count, monkeypatch
    ):
        monkeypatch.setattr(incremental, "MAX_SEGMENTS", 2)
        count(1, 11)
        snapshot_df = table.read()
        for _ in range(4):
            count(1)
        assert_same_rows(snapshot_df, [(1, 1), (11, 1)])
        assert len(table.read([0]).inputFiles()) == 1

        assert rows(table.retired_folders(timedelta(hours=1))) == []
        retired_folders = rows(table.retired_folders(timedelta(0)))
        for (folder,) in retired_folders:
            shutil.rmtree(folder)
        assert len(retired_folders) == 6
        assert_same_rows(table.read(), [(1, 5), (11, 1)])
        segments = incremental._select_segments_to_compact(
            {"base": 900, "a": 30, "b": 10, "c": 10}
        )
        assert list(segments) == ["c", "b", "a"]

    def test_receipt_lookup_prunes_partitions(self, spark, table, count):
        count(1, 11, 21, receipted=True)
        new_keys_df = table.not_yet_loaded(
            make_df(spark, "key int", [(11,), (12,)]), "key"
        )
        assert rows(new_keys_df) == [(12,)] and len(new_keys_df.inputFiles()) == 1

    def test_partition_count_is_bounded(self, spark):
        ids_df = make_df(
            spark,
            "id bigint",
            [(n,) for n in (0, 99_999, 150_000, -(2**63), 2**63 - 1)],
        )
        first, second, last = sorted(by_id_range("id").numbers_in(ids_df))
        assert (first, second) == (0, 1) and last < 3000
        timestamp_df = make_df(
            spark, "at timestamp_ntz", [(datetime(2024, 3, 10, 2, 30),)]
        )
        period_starts = [
            by_period("at", period).numbers_in(timestamp_df) for period in PERIODS
        ]
        assert period_starts == [[20240101], [20240301], [20240304], [20240310]]


class TestLoads:
    def test_late_files_update_days_and_loaded_files_are_skipped(self, spark, tmp_path):
        raw_dir = tmp_path / "raw"
        table_path = str(tmp_path / "days")
        write_station_file(
            raw_dir / "a.csv", *[station_line("2024-01-01", "1", "10")] * 2
        )
        assert daily_loads.load_new_files(spark, str(raw_dir), table_path) == 1

        write_station_file(raw_dir / "a.csv", station_line("2024-01-01", "999", "999"))
        write_station_file(
            raw_dir / "late.csv", station_line("2024-01-01", "0,5", "40")
        )
        write_station_file(
            raw_dir / "later.csv", station_line("2023-12-31", "3", "-9999")
        )
        with stop_before_commit(after=1):
            daily_loads.load_new_files(
                spark, str(raw_dir), table_path, files_per_load=1
            )
        assert daily_loads.load_new_files(spark, str(raw_dir), table_path) == 1
        assert daily_loads.load_new_files(spark, str(raw_dir), table_path) == 0

        columns = [
            "DATA",
            "PRECIPITACAO_TOTAL_MM",
            "TEMP_MEDIA_C",
            "line_count",
            "file_count",
        ]
        assert_same_rows(
            daily_loads.read_loaded_days(spark, table_path).select(*columns),
            [(date(2023, 12, 31), 3.0, 0.0, 1, 1), (date(2024, 1, 1), 2.5, 20.0, 3, 2)],
        )

    def test_malformed_lines_are_quarantined_or_abort_strict_load(
        self, spark, tmp_path
    ):
        raw_dir = str(tmp_path / "raw")
        table_path = str(tmp_path / "days")
        write_station_file(
            tmp_path / "raw/a.csv", "2024-01-01;cut", station_line("2024-01-01")
        )
        with pytest.raises(DataQualityError):
            daily_loads.load_new_files(spark, raw_dir, table_path, strict=True)
        assert daily_loads.load_new_files(spark, raw_dir, table_path) == 1
        assert rows(
            daily_loads.read_loaded_days(spark, table_path).select("line_count")
        ) == [(1,)]
        quarantine_df = spark.read.parquet(f"{table_path}/quarantine")
        assert rows(quarantine_df) == [("a.csv", 1, "OTHER_WIDTH", "2024-01-01;cut", 0)]

    def test_older_delivery_does_not_overwrite_newer(self, spark, tmp_path):
        def make_delivery(file_id: int, received_at: datetime | None, **measures: str):
            readings_df = make_df(
                spark,
                "weather_readings",
                [make_reading(file_id, "2024-01-01", **measures)],
            )
            file_row = {"file_id": file_id, "received_at": received_at}
            return versions.with_arrival_time(
                readings_df, make_df(spark, "weather_files", [file_row])
            )

        latest_df = make_delivery(1, datetime(2024, 5, 1), precipitacao_mm="2")
        undated_df = make_delivery(3, None, precipitacao_mm="7", temp_ar_c="20")
        for delivery_df in (latest_df, undated_df, latest_df):
            versions.upsert_deliveries(delivery_df, str(tmp_path))
        stored_df = versions.read_current_readings(spark, str(tmp_path))
        actual_df = stored_df.select(
            "file_id", "versions", "PRECIPITACAO_MM", "TEMP_AR_C"
        )
        assert rows(actual_df) == [(1, 2, 2.0, None)]

    def test_overlapping_exports_count_each_row_once(self, spark, tmp_path):
        first_rows = [appointment(5, no_show="Yes"), appointment(9, "logo")]
        second_df = make_df(
            spark, "appointments", [*first_rows, appointment(2, no_show="No", age=30)]
        )
        current.upsert_export(make_df(spark, "appointments", first_rows), str(tmp_path))
        with stop_before_commit():
            current.upsert_export(second_df, str(tmp_path))
        current.upsert_export(second_df, str(tmp_path))
        stored_df = current.read_current_appointments(spark, str(tmp_path))
        assert rows(stored_df.select("row_no", "versions", "no_show", "age")) == [
            (5, 2, 1, None)
        ]
        assert rows(
            spark.read.parquet(str(tmp_path / "quarantine")).select("row_no")
        ) == [(9,)]

    def test_rerun_overwrites_only_selected_years(self, spark, tmp_path):
        def make_readings(rain_mm: str, *years: int):
            records = [
                make_reading(year, f"{year}-06-01", precipitacao_mm=rain_mm)
                for year in years
            ]
            return make_df(spark, "weather_readings", records)

        days.write_station_days(make_readings("1", 2022, 2023, 2024), str(tmp_path))
        days.write_station_days(
            make_readings("5", 2023, 2024), str(tmp_path), years=[2022, 2024]
        )
        stored_df = days.read_station_days(spark, str(tmp_path))
        assert_same_rows(
            stored_df.select("year", "PRECIPITACAO_TOTAL_MM"),
            [(2023, 1.0), (2024, 5.0)],
        )

    def test_batch_filters_select_each_row_exactly_once(self, spark):
        df = make_df(spark, "n bigint", [(n,) for n in [None, *range(30)]])
        batches = [
            rows(df.where(condition)) for condition in build_batch_filters(df, col("n"))
        ]
        assert len(batches) == 3 and all(batches)
        assert_same_rows([row for batch in batches for row in batch], df)


class TestStreams:
    @pytest.fixture
    def arrive(self, spark, tmp_path):
        """Return a function that appends rows to a table's inbox and reads it as a stream."""

        def append_to_inbox(table_name: str, *records):
            path = str(tmp_path / table_name)
            make_df(spark, table_name, records).coalesce(1).write.parquet(
                path, mode="append"
            )
            return Inbox(table_name, path).stream(spark)

        return append_to_inbox

    @pytest.fixture
    def out(self, tmp_path):
        return str(tmp_path / "out")

    def test_replay_produces_multiple_micro_batches(self, spark, odd_archive, out):
        stream_df = replay_to_inbox(spark, odd_archive, "appointments").stream(spark)
        writer = stream_df.writeStream.format("noop").option("checkpointLocation", out)
        query = writer.trigger(availableNow=True).start()
        await_all(query)
        batch_sizes = [progress.numInputRows for progress in query.recentProgress]
        assert len(batch_sizes) >= 3 and sum(batch_sizes) == 900

    def test_late_reading_updates_daily_aggregate_exactly_once(
        self, spark, arrive, out
    ):
        readings_df = arrive(
            "weather_readings", make_reading(1, "2024-01-01", temp_ar_c="9")
        )
        await_all(station_days.start_station_days(readings_df, out))
        readings_df = arrive(
            "weather_readings", make_reading(2, "2024-01-01", temp_ar_c="12")
        )
        with stop_before_commit():
            await_all(station_days.start_station_days(readings_df, out))
        await_all(station_days.start_station_days(readings_df, out))
        stored_df = station_days.read_streamed_days(spark, out)
        assert rows(stored_df.select("CLASSIFICACAO_TEMP_MEDIA", "line_count")) == [
            ("FRIO", 2)
        ]

    def test_micro_batch_retry_is_idempotent(self, spark, arrive, out, tmp_path):
        readings_df = arrive(
            "weather_readings", make_reading(1, "2024-01-02", temp_ar_c="9")
        )
        await_all(board.start_board(readings_df, out))
        for commit_file in (tmp_path / "out/checkpoint/commits").iterdir():
            commit_file.unlink()
        readings_df = arrive(
            "weather_readings", make_reading(2, "2024-01-01", temp_ar_c="30")
        )
        await_all(board.start_board(readings_df, out))
        assert rows(board.read_station_status(spark, out)) == [
            ("S", datetime(2024, 1, 2, 7), 9, 2, False)
        ]

    def test_rainfall_accumulates_across_months_batches_and_restarts(
        self, spark, arrive, out
    ):
        jan_reading = make_reading(1, "2024-01-31", "6:00", precipitacao_mm="49,9")
        await_all(
            rain_alerts.start_rain_alerts(arrive("weather_readings", jan_reading), out)
        )
        feb_reading = make_reading(2, "2024-02-01", "5:59", precipitacao_mm=",1")
        readings_df = arrive(
            "weather_readings", feb_reading, {**feb_reading, "file_id": 3}
        )
        with stop_before_commit(after=1):
            await_all(rain_alerts.start_rain_alerts(readings_df, out))
        await_all(rain_alerts.start_rain_alerts(readings_df, out))
        expected = ("S", datetime(2024, 1, 31, 6), datetime(2024, 2, 1, 6), 50, 2)
        assert rows(rain_alerts.read_rain_alerts(spark, out)) == [expected]

    def test_matching_is_independent_of_arrival_order(self, spark, arrive, out):
        def add_cancellation(row_no: int, code: str):
            row = (row_no, 1, "1/3/2024", code, "COR", None, "1/5/2024", None, None)
            return arrive("salon_cancellations", row)

        def add_no_shows(*codes: str):
            return arrive(
                "salon_no_shows", *((1, "01/05/2024", c, "cor ", None) for c in codes)
            )

        await_all(
            salon_matches.start_matching(
                add_cancellation(1, "A"), add_no_shows("b", "b"), out
            )
        )
        await_all(
            salon_matches.start_matching(
                add_cancellation(2, "B"), add_no_shows("á", "b"), out
            )
        )
        matches_df = salon_matches.read_matches(spark, out).select(
            "row_no", "code", "notice_days"
        )
        assert_same_rows(matches_df, [(1, "A", 2), (2, "B", 2)])

    def test_appointments_are_appended_or_quarantined_once(self, spark, arrive, out):
        for batch in ([appointment(1), appointment(2, "logo")], [appointment(3)]):
            appointments_df = arrive("appointments", *batch)
            await_all(appointments.start_appointment_cleaning(appointments_df, out))
        cleaned_df = appointments.read_cleaned_appointments(spark, out)
        assert_same_rows(cleaned_df.select("ROW_NO"), [(1,), (3,)])
        assert rows(spark.read.parquet(f"{out}/quarantine").select("row_no")) == [(2,)]

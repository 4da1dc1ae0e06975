"""Cluster performance and safety tests: physical plans and shared scratch storage."""

import re
from collections import Counter
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    expr,
    format_string,
    lit,
    spark_partition_id,
    when,
)

from crivo import scratch
from crivo.catalog import queries
from crivo.errors import SetupError
from crivo.operators import salting
from crivo.operators.cleaning import clean_and_validate, split_valid_rejected
from crivo.plans.appointments.cleaning import TRUSTED_STEPS
from crivo.plans.appointments.places import with_weather
from crivo.plans.csv_job import clean_and_publish
from crivo.plans.salon.cleaning import CANCELLATION_STEPS
from crivo.plans.weather.daily_job import read_station_lines
from crivo.plans.weather.days import aggregate_pooled_days
from crivo.session import default_settings
from crivo.sources.archive import read_table
from crivo.sources.layouts import APPOINTMENTS, CANCELLATIONS
from crivo.storage import Location
from tests.support.files import station_line, write_station_file
from tests.support.tables import make_df, get_physical_plan, rows


@pytest.fixture
def plan(spark, odd_archive):
    return lambda query_name: get_physical_plan(
        queries()[query_name](spark, odd_archive)
    )


@pytest.mark.parametrize(
    "export, steps",
    [(APPOINTMENTS, TRUSTED_STEPS), (CANCELLATIONS, CANCELLATION_STEPS)],
)
def test_cleaning_has_no_shuffle_or_python_udf(spark, odd_archive, export, steps):
    raw_df = export.with_headers(read_table(spark, odd_archive, export.table))
    assert not re.search(
        "Exchange|Python", get_physical_plan(split_valid_rejected(raw_df, steps).clean)
    )


def test_timestamps_are_validated_once_for_both_outputs(spark, odd_archive, tmp_path):
    raw_df = APPOINTMENTS.with_headers(read_table(spark, odd_archive, "appointments"))
    for df in (
        clean_and_validate(raw_df, TRUSTED_STEPS),
        *split_valid_rejected(raw_df, TRUSTED_STEPS),
    ):
        assert get_physical_plan(df).count("RLIKE") == 2

    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    instrumented_df = raw_df.mapInArrow(count_rows, raw_df.schema)
    counts = clean_and_publish(
        instrumented_df, TRUSTED_STEPS, str(tmp_path / "trusted")
    )
    assert (
        counts.rows_dropped and rows_scanned.value == counts.rows_read == raw_df.count()
    )
    quarantined_df = spark.read.parquet(str(tmp_path / "trusted_quarantine")).orderBy(
        "row_no"
    )
    assert rows(quarantined_df) == rows(
        split_valid_rejected(raw_df, TRUSTED_STEPS).rejected.orderBy("row_no")
    )


def test_default_settings_are_temporary_and_do_not_override_session_config(spark):
    session = spark.newSession()
    explicit_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.cbo.enabled"
    first, second = (
        default_settings(session, {explicit_key: "3", unset_key: "true"})
        for _ in range(2)
    )
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert (session.conf.get(explicit_key), session.conf.get(unset_key)) == (
            "8",
            "true",
        )
    assert session.conf.get(unset_key, None) is None


def test_daily_aggregation_shuffles_partial_aggregates_once(spark, tmp_path):
    write_station_file(tmp_path / "a.csv", station_line("2024-01-01"))
    physical_plan = get_physical_plan(
        aggregate_pooled_days(read_station_lines(spark, str(tmp_path)))
    )
    assert physical_plan.count("Exchange") == 1 and "partial_sum" in physical_plan
    assert physical_plan.count("from_csv") == 1
    assert not re.search("Join|Window|Python", physical_plan)


@pytest.mark.parametrize(
    "name, needed",
    [
        ("weather_spells", "station data temp_ar_c"),
        ("weather_wind_rose", "station data vento_direcao_graus vento_velocidade_ms"),
        (
            "appointment_backlog",
            "row_no appointment_id scheduled_day appointment_day neighbourhood",
        ),
        ("cancellation_days_audit", "row_no salon_id cancel_date booking_date days"),
    ],
)
def test_query_uses_single_scan_with_column_pruning(plan, name, needed):
    (scanned_columns,) = re.findall(r"FileScan parquet \[(.*?)\]", plan(name))
    assert re.findall(r"(\w+)#", scanned_columns) == needed.split()


def test_date_filter_does_not_duplicate_parsing(plan):
    assert plan("weather_spells").count("RLIKE") == 1


@pytest.mark.parametrize(
    "name",
    [
        "weather_sensor_outages",
        "weather_thermometer_faults",
        "weather_hourly_interpolation",
        "weather_rain_events",
    ],
)
def test_station_readings_are_not_shuffled_to_one_partition(plan, name):
    assert not re.search(
        r"hashpartitioning\(station#\d+, \d+\)|SinglePartition", plan(name)
    )


@pytest.fixture
def shuffling_spark(spark):
    """Return a session with auto-broadcast disabled and 2 KB AQE partition size thresholds."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "2k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "2k"
    )
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    return session


def test_salted_join_distributes_hot_key_and_preserves_rows(
    shuffling_spark, monkeypatch
):
    monkeypatch.setattr(salting, "ROWS_PER_SALT", 50)
    shuffling_spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "false")
    skewed_df = shuffling_spark.range(6000).withColumn(
        "key", when(col("id") % 3 > 0, col("id") % 500)
    )
    key_counts_df = skewed_df.groupBy("key").agg(count("*").alias("n_rows"))
    joined_df = salting.salted_join(skewed_df, key_counts_df, ["key"], "id")
    actual = rows(joined_df.select("id", "key", "n_rows", spark_partition_id()))
    assert sorted(row[0] for row in actual) == list(range(6000))
    assert {row[2] for row in actual if row[1] is None} == {2000}
    assert max(Counter(row[3] for row in actual).values()) < 1300


@pytest.mark.parametrize("limit", [0, 10**6], ids=["salted", "broadcast"])
def test_lookup_join_avoids_skew_without_aqe(spark, monkeypatch, limit):
    monkeypatch.setattr(salting, "MAX_BROADCAST_BYTES", limit)
    monkeypatch.setattr(salting, "ROWS_PER_SALT", 20)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    join_key = expr("CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id) END")
    skewed_df = session.range(0, 6000, numPartitions=8).withColumn("key", join_key)
    lookup_df = make_df(
        session, "key string, found int", [("hot", 1), ("4", 2), (None, 3), ("x", 4)]
    )
    joined_df = salting.lookup_join(skewed_df, lookup_df, ["key"], "id")
    ids, values, partition_ids = zip(
        *rows(joined_df.select("id", "found", spark_partition_id()))
    )
    expected = [(id_, 2 if id_ == 4 else None if id_ % 3 else 1) for id_ in range(6000)]
    assert sorted(zip(ids, values)) == expected
    assert max(map(partition_ids.count, range(8))) < 1200


def test_aqe_splits_skewed_neighbourhood_join(shuffling_spark, monkeypatch):
    monkeypatch.setattr(salting, "MAX_BROADCAST_BYTES", 0)
    place = when(col("id") % 3 == 0, "SE").otherwise(
        format_string("%d", col("id") % 99)
    )
    appointments_df = shuffling_spark.range(0, 30_000, numPartitions=4).withColumns(
        {
            "place": place,
            "appointment_date": date_add(lit(date(2024, 1, 1)), F.hash("id") % 99),
        }
    )
    daily_schema = (
        "station string, DATA date, PRECIPITACAO_TOTAL_MM double, TEMP_MEDIA_C double"
    )
    joined_df = with_weather(
        appointments_df,
        make_df(shuffling_spark, "neighbourhoods", [(1, "Sé", "S")]),
        make_df(
            shuffling_spark,
            f"{daily_schema}, CLASSIFICACAO_TEMP_MEDIA string",
            [("S", date(2024, 1, 1))],
        ),
    )
    assert len(joined_df.collect()) == 30_000
    assert re.search(
        r"Join\(skew=true\) \[coalesce\(place", get_physical_plan(joined_df)
    )


def test_workspace_deletes_only_its_intermediate_tables(spark, tmp_path):
    with scratch.Workspace() as workspace:
        first_df = workspace.stage(spark.range(3))
        second_df = workspace.stage(first_df.where("id > 0"), replacing=first_df)
        result_df = workspace.keep(second_df.where("id > 1"))
    assert not any(
        Location(spark, path).exists()
        for path in first_df.inputFiles() + second_df.inputFiles()
    )
    assert rows(result_df) == [(2,)]
    Location(spark, str(tmp_path)).discard_scratch()
    assert tmp_path.exists()


def test_preview_avoids_global_sort(plan):
    assert plan("ordered_preview").startswith("TakeOrderedAndProject")


def test_intermediate_tables_are_staged_in_shared_folder(spark):
    shared_dir = Location(spark, scratch.get_shared_folder(spark))
    assert all(
        shared_dir.url_path in path
        for path in scratch.stage(spark.range(3)).inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_shared_folder(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(SetupError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))

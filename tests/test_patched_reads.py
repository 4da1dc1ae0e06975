"""Tests that incremental table reads shuffle only late corrections. Corrections are synthetic."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from crivo.operators import salting
from crivo.plans.appointments import current
from crivo.plans.weather import versions
from crivo.sources import incremental
from crivo.sources.archive import read_table
from crivo.sources.incremental import IncrementalTable, Partitioning
from tests.support.shuffles import count_shuffled_rows
from tests.support.tables import assert_same_rows, make_df, get_physical_plan, rows

KEYS = ["month", "key"]
BASE_ROWS = [
    (month, key, 1) for month in (1, 2) for key in [None, *map(str, range(5000))]
]
LATE_ROWS = [(1, "7", 10), (1, None, 20), (1, "new", 30), (2, "7", 40)]


@pytest.fixture
def loaded(spark, tmp_path):
    """Provide a function that merges batches and returns the table and its expected totals."""

    def sum_by_key(df):
        return df.groupBy(KEYS).agg(F.sum("n").alias("n"))

    def merge_batches(*batches):
        table = IncrementalTable(spark, str(tmp_path), sum_by_key, keys=KEYS)
        totals = {}
        for batch in batches:
            batch_df = make_df(spark, "month int, key string, n bigint", batch)
            table.merge(batch_df, Partitioning("month", col("month")))
            for month, key, amount in batch:
                totals[month, key] = totals.get((month, key), 0) + amount
        return table, [(*key, total) for key, total in totals.items()]

    return merge_batches


@pytest.mark.parametrize(
    "loads",
    [(BASE_ROWS, LATE_ROWS, LATE_ROWS), (LATE_ROWS, BASE_ROWS)],
    ids=["late", "early"],
)
def test_shuffles_only_patches_and_matching_rows(loaded, loads):
    table, expected = loaded(*loads)
    assert_same_rows(table.read(), expected)
    assert count_shuffled_rows(table.read()) <= 3 * len(LATE_ROWS)
    filtered_df = table.read([2], lambda df: df.where("key IN ('7', '77')"))
    assert_same_rows(
        filtered_df, [row for row in expected if row[:2] in [(2, "7"), (2, "77")]]
    )


def test_redelivered_partition_is_merged_without_broadcast(loaded):
    table, expected = loaded(
        BASE_ROWS, [*LATE_ROWS, *(row for row in BASE_ROWS if row[0] == 2)]
    )
    assert_same_rows(table.read(), expected)
    assert count_shuffled_rows(table.read([1])) <= 2 * len(LATE_ROWS)
    assert "Broadcast" not in get_physical_plan(table.read([2]))


@pytest.mark.parametrize(
    "limit", [(incremental, "MAX_PATCH_BYTES"), (salting, "MAX_BROADCAST_BYTES")]
)
def test_exceeding_size_limit_disables_broadcast_without_data_loss(
    loaded, monkeypatch, limit
):
    monkeypatch.setattr(*limit, 100)
    table, expected = loaded(BASE_ROWS, LATE_ROWS)
    assert "Broadcast" not in get_physical_plan(table.read())
    assert_same_rows(table.read(), expected)


def test_upsert_replaces_reading_with_correction(spark, sample_archive, tmp_path):
    readings_df = read_table(spark, sample_archive, "weather_readings")
    base_df = versions.with_arrival_time(
        readings_df, read_table(spark, sample_archive, "weather_files")
    )
    updates_df = base_df.where("line_no = 20").orderBy("file_id").limit(3)
    updates_df = updates_df.withColumn("file_id", col("file_id") + 10**6)
    for batch_df in (base_df, updates_df):
        versions.upsert_deliveries(batch_df, str(tmp_path), "year")
    stored_df = versions.read_current_readings(spark, str(tmp_path))
    assert 0 < count_shuffled_rows(stored_df) <= 6
    assert_same_rows(
        stored_df, rows(versions.get_current_readings(base_df.union(updates_df)))
    )


def test_reexported_appointment_counts_as_new_version(spark, sample_archive, tmp_path):
    base_df = read_table(spark, sample_archive, "appointments")
    updates_df = (
        base_df.orderBy("row_no").limit(3).withColumn("row_no", col("row_no") + 10**7)
    )
    for batch_df in (base_df, updates_df):
        current.upsert_export(batch_df, str(tmp_path))
    stored_df = current.read_current_appointments(spark, str(tmp_path))
    assert 0 < count_shuffled_rows(stored_df) <= 6
    assert_same_rows(
        stored_df, rows(current.get_current_appointments(base_df.union(updates_df)))
    )

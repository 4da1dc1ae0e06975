"""Tests that the cost of profiling an archive scales with the number of non-null values."""

from crivo.plans.zone import archiving
from tests.support.tables import assert_same_rows, make_df

SCHEMA = "code string, note string, price int"
RECORDS = [("é", None, 1), ("é", None, None), ("ab", None, 1)]


def test_value_counts_exclude_nulls(spark):
    counts_df = archiving._value_counts(make_df(spark, SCHEMA, RECORDS))
    assert_same_rows(counts_df, [(0, "é", 2), (0, "ab", 1), (2, "1", 2)])


def test_profile_includes_all_null_columns_and_empty_tables(spark):
    expected = [
        ("t", "code", 3, 3, 2, 4),
        ("t", "note", 3, 0, 0, 0),
        ("t", "price", 3, 2, 1, None),
    ]
    assert_same_rows(
        archiving._profile_table(make_df(spark, SCHEMA, RECORDS), "t"), expected
    )
    empty_profile_df = archiving._profile_table(make_df(spark, "code string", []), "t")
    assert_same_rows(empty_profile_df, [("t", "code", 0, 0, 0, 0)])

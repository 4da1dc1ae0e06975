"""Tests for the column, cleaning, rollup, union and ordering operators, using synthetic rows."""

import math
import random
from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, floor, spark_partition_id, upper

from crivo.errors import DataQualityError, LayoutError, MissingInputError, SetupError
from crivo.functions.checks import FAULT
from crivo.operators import cleaning, columns, ordering, rollup, tables
from crivo.operators.cleaning import Step
from crivo.plans.csv_job import clean_and_publish
from tests.support.files import read_csv_lines
from tests.support.tables import assert_same_rows, make_df, rows


class TestColumns:
    @pytest.fixture
    def table(self, spark):
        return make_df(
            spark, "`Cancel Date` string, `a.b` int, `Região` string", [("x", 1, "y")]
        )

    def test_uppercase_headers_changes_only_case(self, table):
        upper_df = columns.uppercase_headers(table)
        assert upper_df.columns == ["CANCEL DATE", "A.B", "REGIÃO"]
        assert columns.underscore_headers(upper_df).columns == [
            "CANCEL_DATE",
            "A_B",
            "REGIÃO",
        ]

    def test_renames_and_drops_columns(self, table):
        swapped_df = columns.rename_columns(table, {"a.b": "Região", "Região": "a.b"})
        assert rows(columns.drop_columns(swapped_df, ["a.b"])) == [("x", 1)]
        assert columns.rename_positional(table, ["a", "b", "c"]).columns == [
            "a",
            "b",
            "c",
        ]
        assert columns.columns_except(table, ["a.b"]) == ["Cancel Date", "Região"]

    def test_mapping_preserves_column_order_with_special_characters_in_names(
        self, table
    ):
        assert rows(columns.map_text_columns(table, upper)) == [("X", 1, "Y")]
        assert rows(columns.map_columns(table, lambda x: x + 1, ["a.b"])) == [
            ("x", 2, "y")
        ]

    @pytest.mark.parametrize(
        "mistake",
        [
            lambda df: columns.rename_positional(df, ["a", "b"]),
            lambda df: columns.rename_columns(df, {"absent": "b"}),
            lambda df: columns.drop_columns(df, ["absent"]),
            lambda df: columns.uppercase_headers(df.toDF("maß", "MASS", "c")),
        ],
    )
    def test_invalid_column_operations_fail_fast(self, table, mistake):
        with pytest.raises(LayoutError):
            mistake(table)


class TestCleaning:
    def test_step_order_affects_result(self, spark):
        df = make_df(spark, "a string, b string, n int", [("straße", "1º", 3)])
        steps = [Step("strip_accents"), Step("uppercase_text")]
        assert rows(cleaning.apply_steps(df, steps)) == [("STRAE", "1O", 3)]
        assert rows(cleaning.apply_steps(df, steps[::-1])) == [("STRASSE", "1o", 3)]

    def test_fills_missing_text_with_placeholder(self, spark):
        df = make_df(spark, "a string, n int", [(None, None), ("N/A", 1), ("x", 2)])
        assert rows(cleaning.fill_missing_text(df)) == [
            ("nan", None),
            ("nan", 1),
            ("x", 2),
        ]
        assert rows(cleaning.fill_missing_text(df, ["n"]))[:2] == [
            (None, "nan"),
            ("N/A", "1"),
        ]

    @pytest.mark.parametrize("width", [2, 17])
    def test_decimal_parsing_is_independent_of_column_count(self, spark, width):
        names = [f"m{i}" for i in range(width)]
        schema = ", ".join(f"{name} string" for name in ["key", *names])
        df = make_df(spark, schema, [["k", "x", *[" 1,5"] * (width - 1)]])
        assert rows(cleaning.parse_decimals(df, names)) == [
            ("k", None, *[1.5] * (width - 1))
        ]

    def test_steps_convert_raw_readings_to_typed_columns(self, spark):
        raw_rows = [
            ("31.01.2024", "7:05", "81,125", "x"),
            ("n/d", "24:00", "-999", None),
        ]
        steps = [
            Step(
                "rename_positional", options={"names": ["day", "hour", "value", "rest"]}
            ),
            Step("drop_columns", ["rest"]),
            Step("parse_dates", ["day"], {"formats": ["dd.MM.yyyy"]}),
            Step("standardize_times", ["hour"]),
            Step("parse_decimals", ["value"]),
            Step("replace_sentinels", ["value"], {"sentinel": -999}),
            Step("round_numbers", ["value"]),
        ]
        df = make_df(spark, "a string, b string, c string, d string", raw_rows)
        expected = [(date(2024, 1, 31), "07:05:00", 81.12), (None, None, 0)]
        assert rows(cleaning.apply_steps(df, steps)) == expected

    def test_invalid_rules_options_and_columns_raise(self, spark):
        with pytest.raises(SetupError, match="unknown rule"):
            Step("polish")
        with pytest.raises(SetupError, match="mapping"):
            Step("standardize_codes", ["a"])
        with pytest.raises(LayoutError, match="absent"):
            cleaning.apply_steps(spark.range(1), [Step("uppercase_text", ["absent"])])

    def test_unparseable_dates_raise_unless_split_into_rejected_rows(self, spark):
        df = make_df(spark, "day string", [("5/2/2018",), ("13/45/2018",), ("NA",)])
        steps = [Step("uppercase_headers"), Step("standardize_dates", ["DAY"])]
        with pytest.raises(SparkRuntimeException, match="13/45/2018"):
            rows(cleaning.apply_steps(df, steps))
        valid_df, rejected_df = cleaning.split_valid_rejected(df, steps)
        assert rows(valid_df) == [("02/05/2018",), (None,)]
        assert rows(rejected_df.drop(FAULT)) == [("13/45/2018",)]

    def test_each_step_validates_output_of_previous_steps(self, spark, tmp_path):
        records = [
            (" 5/2/2018 ", "1,5", "?"),
            ("logo", "muito", "1"),
            ("5/2/2018", " muito", "1"),
        ]
        df = make_df(spark, "day string, size string, other string", records)
        steps = [
            Step("trim_spaces"),
            Step("rename_columns", options={"mapping": {"day": "due"}}),
            Step("standardize_dates", ["due"]),
            Step("rename_positional", options={"names": ["A", "B", "C"]}),
            Step("parse_decimals", ["B"]),
            Step("parse_decimals", ["C"], {"strict": False}),
        ]
        with pytest.raises(DataQualityError):
            clean_and_publish(
                df.where("day != 'logo'"), steps, str(tmp_path / "out"), strict=True
            )
        clean_and_publish(df, steps, str(tmp_path / "out"))
        assert read_csv_lines(tmp_path / "out") == ["A,B,C", "02/05/2018,1.5,"]
        rejected_df = spark.read.parquet(str(tmp_path / "out_quarantine"))
        assert_same_rows(
            rejected_df.select("day", "size", f"{FAULT}.reason", f"{FAULT}.column"),
            [
                ("logo", "muito", "standardize_dates", "due"),
                ("5/2/2018", " muito", "parse_decimals", "B"),
            ],
        )


class TestRollUp:
    MEASURES = [
        rollup.Measure("total", rollup.SUM, "x"),
        rollup.Measure("mean", rollup.MEAN, "x"),
        rollup.Measure("high", rollup.MAX, "x"),
        rollup.Measure("low", rollup.MIN, "x"),
        rollup.Measure("rows", rollup.COUNT),
    ]

    def test_ignores_null_and_nan_values_and_drops_null_keys(self, spark):
        values = [("a", 0.1), ("a", 0.2), ("a", math.nan), ("b", None), (None, 5.0)]
        df = rollup.aggregate_measures(
            make_df(spark, "key string, x double", values), ["key"], self.MEASURES
        )
        assert sorted(rows(df)) == [
            ("a", 0.3, 0.15, 0.2, 0.1, 3),
            ("b", 0, None, None, None, 1),
        ]

    def test_merged_partial_aggregates_match_single_pass(self, spark):
        rng = random.Random(2)
        values = [
            (rng.randrange(3), n % 5, rng.randrange(400) / 10) for n in range(300)
        ]
        df = make_df(spark, "key int, batch int, x double", values)
        partial_df = rollup.compute_partial_aggregates(
            df, ["key", "batch"], self.MEASURES
        )
        merged_df = rollup.merge_partial_aggregates(partial_df, ["key"], self.MEASURES)
        expected_df = rollup.aggregate_measures(df, ["key"], self.MEASURES)
        assert_same_rows(
            rollup.finalize_aggregates(merged_df, self.MEASURES),
            expected_df,
            tolerance=0,
        )


class TestTables:
    def test_union_aligns_columns_by_name_and_keeps_duplicates(self, spark):
        left_df = make_df(spark, "a int, b int", [(1, 2)])
        right_df = make_df(spark, "c int, b int", [(4, 3)])
        union_df = tables.union_by_name(left_df, right_df, left_df)
        assert rows(union_df) == [(1, 2, None), (None, 3, 4), (1, 2, None)]
        with pytest.raises(MissingInputError):
            tables.union_by_name()

    def test_preview_is_independent_of_partitioning(self, spark):
        df = spark.range(100, 0, -1).repartition(5)
        assert rows(tables.preview(df, ["id"])) == [(n,) for n in range(1, 6)]

    def test_joins_prior_year_by_calendar_date(self, spark):
        prior_year_day = date(2023, 2, 28)
        day = date(2024, 2, 28)
        leap_day = date(2024, 2, 29)
        values = [
            ("a", prior_year_day, 1),
            ("a", day, 2),
            ("a", leap_day, 3),
            ("b", leap_day, 4),
        ]
        daily_df = make_df(spark, "key string, day date, x int", values)
        result_df = tables.with_prior_year(
            daily_df, "day", ["x"], ["key"], suffix="_then"
        )
        assert result_df.columns == ["key", "day", "x", "day_then", "x_then"]
        assert [row[2:] for row in sorted(rows(result_df))] == [
            (1, date(2022, 2, 28), None),
            (2, prior_year_day, 1),
            (3, prior_year_day, 1),
            (4, prior_year_day, None),
        ]


class TestOrdering:
    def test_rows_are_numbered_across_partitions(self, split_spark):
        values = random.Random(3).sample(range(10**6), 2000)
        df = make_df(split_spark, "x int", [(x,) for x in values]).repartition(5)
        indexed_df = ordering.with_row_index(df, ["x"], "place")
        assert indexed_df.select(spark_partition_id()).distinct().count() > 1
        assert rows(indexed_df) == list(enumerate(sorted(values)))
        assert rows(indexed_df.where(col("x") == max(values))) == [(1999, max(values))]

    def test_row_index_handles_empty_dataframe(self, spark):
        assert rows(ordering.with_row_index(spark.range(0), ["id"], "place")) == []

    def test_rank_is_one_plus_count_of_greater_values(self, spark):
        rng = random.Random(4)
        values = [
            (rng.randrange(2), rng.choice([0, rng.randrange(60)])) for _ in range(300)
        ]
        df = make_df(spark, "key int, x int", values)
        bucket = floor(col("x") / 7)
        ranked_df = ordering.with_descending_rank(df, ["key"], "x", bucket, "rank")
        expected = [
            (k, x, 1 + sum(j == k and y > x for j, y in values)) for k, x in values
        ]
        assert_same_rows(ranked_df, expected)

"""Tests that fast paths for simple values match the general parsers. All data is synthetic."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, rand, upper

from crivo.functions import dates, numbers
from crivo.plans.weather import daily_job
from crivo.sources import records
from tests.support.tables import evaluate, make_df, get_physical_plan, rows


def test_only_irregular_station_lines_fall_back_to_csv_parser(spark, monkeypatch):
    """Patch the CSV parser to uppercase its input so the first field shows which path ran."""
    parse = records.fields_of
    monkeypatch.setattr(
        records, "fields_of", lambda text, *args: parse(upper(text), *args)
    )
    base_line = ";".join(["day", "0:00", *map(str, range(1, 18)), ""])
    replacements = [("6", "6"), (";6;", ";;"), (";6;", ';"6,5";'), (";2;", ";two;")]
    lines = [(1, base_line.replace(*replacement), None) for replacement in replacements]
    df = make_df(spark, "record_no bigint, record string, fault string", lines)
    assert rows(daily_job._with_daily_fields(df).drop(*df.columns)) == [
        ("day", "1", "6", "14", "17", False),
        ("day", "1", "", "14", "17", False),
        ("DAY", "1", "6,5", "14", "17", False),
        ("DAY", "1", "6", "14", "17", True),
    ]


@pytest.mark.parametrize(
    "parse, clock, expected",
    [
        (dates.day_first_date, "", date(2024, 5, 2)),
        (dates.day_first_timestamp, " 09:15:42", datetime(2024, 5, 2, 9, 15, 42)),
    ],
)
def test_day_first_parsing_uses_single_regex_match(spark, parse, clock, expected):
    days = [
        "02/05/2024",
        "2/5/2024",
        "02/5/2024",
        "30/02/2024",
        "2/5",
        "2/5/2024/1",
        "",
    ]
    assert (
        evaluate(spark, parse, [day + clock for day in days])
        == [expected] * 3 + [None] * 4
    )
    plan = get_physical_plan(
        spark.range(1).select(parse(col("id").cast("string")).alias("value"))
    )
    assert plan.count("RLIKE") == 1 and "regexp_replace" not in plan


def test_formatting_short_decimals_skips_string_inspection(spark):
    values = [
        0.0,
        -0.0,
        0.001,
        0.002,
        9999999.999,
        1e7,
        *(step / 1000 for step in range(-3000, 0)),
    ]
    formatted_col = numbers.format_plain_decimal("value")
    actual = evaluate(spark, lambda _: formatted_col, [*values, None], "double")
    assert actual == [*map(repr, values), None]
    plan = get_physical_plan(
        spark.range(1).select(rand().alias("value")).select(formatted_col)
    )
    first_branch, _, _ = plan.partition(" else ")
    assert first_branch.count("as string") == 1

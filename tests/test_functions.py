"""The rules for single values. All corrupted values here are made up for the tests."""

import math
import random
import re
import sys
import unicodedata
from datetime import date, datetime, timedelta
from fractions import Fraction
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit, struct

from crivo.functions import checks, codes, dates, labels, numbers, sums, text
from tests.support.tables import evaluate, make_df, rows


def assert_maps(spark, rule, cases: dict, kind: str = "string") -> None:
    assert dict(zip(cases, evaluate(spark, rule, cases, kind))) == cases


def python_fold(value: str) -> str:
    return "".join(filter(str.isascii, unicodedata.normalize("NFKD", value)))


class TestText:
    def test_missing_marks_match_exactly(self, spark):
        cases = {
            "": None,
            "N/A": None,
            "nan": None,
            None: None,
            "NAN": "NAN",
            " NA": " NA",
        }
        assert_maps(spark, text.null_if_missing, cases)

    def test_folding_deletes_what_has_no_ascii_form(self, spark):
        cases = {
            "Conceição": "Conceicao",
            "straße": "strae",
            "1º ½ ﬁ": "1o 12 fi",
            "Łódź": "odz",
            "中🙂": "",
            "c\u0327\n\t": "c\n\t",
            None: None,
        }
        assert_maps(spark, text.fold_to_ascii, cases)

    def test_folding_agrees_with_nfkd_on_every_character(self, spark):
        characters = list(
            map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)])
        )
        texts = [
            "|".join(characters[at : at + 5000])
            for at in range(0, len(characters), 5000)
        ]
        assert evaluate(spark, text.fold_to_ascii, texts) == list(
            map(python_fold, texts)
        )

    @given(st.lists(st.text(), min_size=20, max_size=40))
    def test_folding_twice_changes_nothing_more(self, spark, texts):
        twice = evaluate(
            spark, lambda value: text.fold_to_ascii(text.fold_to_ascii(value)), texts
        )
        assert twice == list(map(python_fold, texts))

    def test_only_plain_spaces_collapse(self, spark):
        cases = {
            "  a   b ": "a b",
            "   ": "",
            "\ta\u00a0\u00a0b\n": "\ta\u00a0\u00a0b\n",
        }
        assert_maps(spark, text.single_spaced, cases)

    def test_name_keys_ignore_case_accents_and_spacing(self, spark):
        cases = {" são\u00a0 joão ": "SAO JOAO", "NA": None, "na": "NA", " 中 ": None}
        assert_maps(spark, text.name_key, cases)


class TestNumbers:
    def test_decimal_commas(self, spark):
        cases = {
            "20,5": 20.5,
            ",5": 0.5,
            " -3. ": -3.0,
            "+7": 7.0,
            "1.013,2": None,
            None: None,
        }
        assert_maps(spark, numbers.parse_decimal, cases)

    def test_parsing_and_checking_agree_with_the_grammar(self, spark):
        short = [
            "".join(letters)
            for n in range(5)
            for letters in product("1,.+- \ted", repeat=n)
        ]
        castable = ["NAN", "Infinity", "-inf", "0x1p3", "1f", "1\n"]
        texts = [*short, *castable, *text.MISSING_MARKS, "1x#IND", "٣", "1;2", ";"]
        grammar = re.compile(r" *[+-]?([0-9]+[.,]?[0-9]*|[.,][0-9]+) *")

        def verdicts(value):
            found = numbers.parse_decimal, numbers.is_bad_number, numbers.any_bad_number
            return struct(*(rule(value).alias(rule.__name__) for rule in found))

        for value, verdict in zip(texts, evaluate(spark, verdicts, texts)):
            number = (
                float(value.replace(",", ".")) if grammar.fullmatch(value) else None
            )
            assert verdict["parse_decimal"] == number, repr(value)
            is_bad = number is None and value not in text.MISSING_MARKS
            assert (
                verdict["is_bad_number"] == verdict["any_bad_number"] == is_bad
            ), repr(value)

    def test_strict_parsing_stops_on_text_but_not_on_missing_values(self, spark):
        def strict(value):
            return checks.parse_or_fail(value, numbers.parse_decimal)

        assert_maps(spark, strict, {"2,5": 2.5, "nan": None, None: None})
        with pytest.raises(SparkRuntimeException, match="unreadable value: 1.234,5"):
            evaluate(spark, strict, ["1.234,5"])

    def test_only_the_whole_sentinel_is_replaced(self, spark):
        values = [-9999.0, -99990.0, None]
        assert evaluate(spark, numbers.replace_sentinel, values, "double") == [
            0,
            -99990,
            None,
        ]
        as_missing = evaluate(
            spark, lambda v: numbers.replace_sentinel(v, None), values, "double"
        )
        assert as_missing == [None, -99990, None]

    def test_rounding_scales_the_double_and_takes_ties_to_even(self, spark):
        cases = {81.125: 81.12, 81.375: 81.38, 1.015: 1.01, 2.345: 2.35, None: None}
        assert_maps(spark, numbers.round_half_even, cases, "double")
        (zero,) = evaluate(spark, numbers.round_half_even, [-0.001], "double")
        assert math.copysign(1, zero) == 1


class TestSums:
    @pytest.mark.parametrize("partitions", [1, 7])
    def test_sums_are_exact_however_the_rows_are_split(self, spark, partitions):
        draw = random.Random(1)
        exact = [Fraction(draw.randrange(-(10**9), 10**12), 10**6) for _ in range(3000)]
        table = make_df(spark, "x double", [(float(x),) for x in exact]).repartition(
            partitions
        )
        total = float(sum(exact))
        found = table.agg(sums.exact_sum(col("x")), sums.exact_mean(col("x")))
        assert rows(found) == [(total, total / len(exact))]

    @pytest.mark.parametrize("partitions", [1, 7])
    def test_no_decimal_is_lost_even_when_tallies_are_merged(self, spark, partitions):
        draw, groups = random.Random(2), []
        for digits, places in product([3, 9, 15], [0, 2, 9, 12, 15, 21, 27]):
            for low in (0, -(10**digits)):
                values = (
                    draw.randrange(low, 10**digits)
                    for _ in range(8 if not places else 60)
                )
                groups.append([Fraction(value, 10**places) for value in values])
        groups.append([Fraction(repr(draw.uniform(-50, 50))) for _ in range(200)])
        groups.append(
            [Fraction(text) for text in ("123456789012.3", "1e-12", "-123456789012.3")]
        )
        listed = [
            (k, n % 5, float(x))
            for k, own in enumerate(groups)
            for n, x in enumerate(own)
        ]
        table = make_df(spark, "key int, load int, x double", listed).repartition(
            partitions
        )
        loads = table.groupBy("key", "load").agg(sums.tally(col("x")).alias("tally"))
        merged = loads.groupBy("key").agg(
            sums.merge_tallies(col("tally")).alias("tally")
        )
        found = merged.select(
            "key", sums.tally_sum(merged.tally), sums.tally_mean(merged.tally)
        )
        totals = [(float(sum(values)), len(values)) for values in groups]
        expected = [
            (key, total, total / count) for key, (total, count) in enumerate(totals)
        ]
        assert sorted(rows(found)) == expected

    def test_the_twelfth_decimal_decides_a_rounding_tie(self, spark):
        pairs = [
            (20.125, 20.125),
            (20.124999999999, 20.125000000001),
            (20.125, 20.125000000001),
        ]
        listed = [(key, x) for key, pair in enumerate(pairs) for x in pair]
        mean = numbers.round_half_even(sums.exact_mean(col("x")))
        found = make_df(spark, "key int, x double", listed).groupBy("key").agg(mean)
        assert sorted(rows(found)) == [(0, 20.12), (1, 20.12), (2, 20.13)]

    def test_products_carry_no_binary_noise(self, spark):
        expected = {0.1: 0.3, 1.015: 3.045, 1e40: 3e40, None: None}
        assert_maps(spark, lambda x: sums.exact_product(lit(3), x), expected, "double")

    def test_empty_and_enormous_sums(self, spark):
        table = make_df(
            spark, "key int, x double", [(1, None), (2, 1e40), (3, math.inf)]
        )
        found = table.groupBy("key").agg(
            sums.exact_sum(col("x")), sums.exact_mean(col("x"))
        )
        assert sorted(rows(found)) == [
            (1, 0, None),
            (2, 1e40, 1e40),
            (3, math.inf, math.inf),
        ]

    def test_differences_carry_no_binary_noise(self, spark):
        assert 20.1 - 10.1 > 10
        assert_maps(
            spark, lambda x: sums.exact_difference(x, lit(10.1)), {20.1: 10}, "double"
        )


class TestDates:
    def test_year_first(self, spark):
        day = date(2024, 1, 31)
        bad = [
            "2024-02-30",
            "2024-1/31",
            "24-01-31",
            "2024-01-31\n",
            "0000-01-01",
            "2024-01",
            None,
        ]
        cases = {"2024-01-31": day, "2024/1/31": day} | dict.fromkeys(bad)
        assert_maps(spark, dates.year_first_date, cases)

    def test_month_first_and_day_first(self, spark):
        texts = ["05/02/2018", "5/2/2018", "05/02/18", "13/02/2018", "02/29/2023"]
        may, february = date(2018, 5, 2), date(2018, 2, 5)
        assert evaluate(spark, dates.month_first_date, texts) == [
            may,
            may,
            None,
            None,
            None,
        ]
        expected = [february, february, None, date(2018, 2, 13), None]
        assert evaluate(spark, dates.day_first_date, texts) == expected

    def test_other_formats_are_tried_in_order(self, spark):
        cases = {
            "01.02.2024": date(2024, 2, 1),
            "20240103": date(2024, 1, 3),
            "n/d": None,
        }
        assert_maps(
            spark,
            lambda x: dates.parse_date_with_formats(x, ["dd.MM.yyyy", "yyyyMMdd"]),
            cases,
        )

    def test_times_of_day(self, spark):
        texts = ["7:05", "23:59", "0:0", "24:00", "7:60", "0100 UTC", None]
        clocks = ["07:05:00", "23:59:00", "00:00:00"]
        assert evaluate(spark, dates.time_of_day, texts) == clocks + [None] * 4
        assert (
            evaluate(spark, dates.second_of_day, texts)
            == [25500, 86340, 0] + [None] * 4
        )

    def test_timestamps_keep_the_clock_as_written(self, spark):
        cases = {
            "2020-03-04T18:38:08Z": "04/03/2020 18:38:08",
            "2020-03-04T18:38:08.999-03:00": "04/03/2020 18:38:08",
            "2024-03-10T02:30:00": "10/03/2024 02:30:00",
            "0987-01-02T03:04:05Z": "02/01/0987 03:04:05",
            "2020-03-04 18:38:08": None,
            "2023-02-29T00:00:00Z": None,
        }
        assert_maps(
            spark, lambda x: dates.format_timestamp(dates.iso_timestamp(x)), cases
        )
        read_back = {
            "10/03/2024 02:30:00": datetime(2024, 3, 10, 2, 30),
            "10/03/2024": None,
        }
        assert_maps(spark, dates.day_first_timestamp, read_back)

    def test_a_year_before_a_leap_day(self, spark):
        cases = {
            date(2024, 2, 29): date(2023, 2, 28),
            date(2025, 2, 28): date(2024, 2, 28),
        }
        assert_maps(spark, dates.year_earlier, cases, "date")

    def test_epoch_seconds_ignore_daylight_saving(self, spark):
        cases = {
            datetime(1969, 12, 31, 23): -3600,
            datetime(2024, 3, 10, 2, 30): 1710037800,
        }
        assert_maps(spark, dates.to_epoch_seconds, cases, "timestamp_ntz")
        assert_maps(
            spark, dates.from_epoch_seconds, {v: k for k, v in cases.items()}, "bigint"
        )


class TestLabels:
    def test_seasons_change_on_their_first_days_only(self, spark):
        days = [date(2024, 1, 1) + timedelta(offset) for offset in range(366)]
        found = evaluate(spark, labels.season, days, "date")
        changes = {
            day: now for day, now, eve in zip(days, found, [None, *found]) if now != eve
        }
        assert changes == {
            date(2024, 1, 1): "VERAO",
            date(2024, 3, 21): "OUTONO",
            date(2024, 6, 21): "INVERNO",
            date(2024, 9, 22): "PRIMAVERA",
            date(2024, 12, 21): "VERAO",
        }

    def test_a_summer_belongs_to_the_year_in_which_it_ends(self, spark):
        cases = {
            date(2023, 12, 20): 2023,
            date(2023, 12, 21): 2024,
            date(2024, 1, 1): 2024,
        }
        assert_maps(spark, labels.season_year, cases, "date")

    def test_a_cut_belongs_to_the_band_above(self, spark):
        found = evaluate(
            spark, labels.temperature_band, [9.99, 10, 17, 24, 30, math.nan], "double"
        )
        assert found == [
            "MUITO_FRIO",
            "FRIO",
            "AGRADAVEL",
            "QUENTE",
            "MUITO_QUENTE",
            None,
        ]

    @pytest.mark.parametrize(
        "names, cuts", [("ab", []), ("ab", [1, 2]), ("abc", [2, 1])]
    )
    def test_bands_must_fit_together(self, names, cuts):
        with pytest.raises(ValueError):
            labels.Bands(list(names), cuts)

    def test_weekdays(self, spark):
        names = {1: "SEGUNDA-FEIRA", 2: "TERÇA-FEIRA", 6: "SÁBADO", 7: "DOMINGO"}
        cases = {date(2024, 1, day): name for day, name in names.items()} | {None: None}
        assert_maps(spark, labels.weekday, cases, "date")


class TestCodes:
    def test_only_exact_answers_become_binary(self, spark):
        answers = ["Yes", "No", "yes", None]
        assert evaluate(spark, codes.yes_no_to_binary, answers) == [
            "1",
            "0",
            "yes",
            None,
        ]
        as_numbers = evaluate(
            spark, lambda x: codes.yes_no_to_binary(x, "null"), answers
        )
        assert as_numbers == [1, 0, None, None]

    def test_codes_follow_the_callers_mapping(self, spark):
        mapping = {"Mulher": "F", "H": "M"}
        cases = {" mulher": "F", "h": "M", "HH": None, None: None}
        assert_maps(spark, lambda value: codes.standardize_code(value, mapping), cases)

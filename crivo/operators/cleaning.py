"""Cleaning rules for the trusted zone, and helpers for chaining them.

A text rule without ``columns`` applies to every string column. Order matters: ``maßa`` gives
``MAA`` if accents are stripped first, and ``MASSA`` if it is uppercased first.
"""

import inspect
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import Any, Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, struct, trim, upper, when

from crivo.errors import SetupError
from crivo.functions import codes, dates, numbers, text
from crivo.functions.checks import FAULT, Parser, build_fault, parse_or_fail
from crivo.operators.columns import (
    column,
    drop_columns,
    map_columns,
    map_text_columns,
    rename_columns,
    rename_positional,
    require_columns,
    uppercase_headers,
    with_required_column,
)

ColumnNames = Sequence[str]

RAW = "_RAW"
"""Name of the struct column that holds a validated row's original values."""

_PARSES_PER_METHOD = 6


def null_missing_marks(
    table: DataFrame, columns: ColumnNames | None = None
) -> DataFrame:
    """Replace ``N/A``, ``null``, empty strings and other missing-value markers with null."""
    return map_text_columns(table, text.null_if_missing, columns)


def fill_missing_text(
    table: DataFrame, columns: ColumnNames | None = None, word: str = "nan"
) -> DataFrame:
    """Cast to string and fill nulls and missing markers with ``word``, as in legacy trusted files."""

    def fill(value: Column) -> Column:
        return coalesce(text.null_if_missing(value.cast("string")), lit(word))

    return map_text_columns(table, fill, columns)


def null_empty_text(table: DataFrame, columns: ColumnNames | None = None) -> DataFrame:
    """Replace strings left empty by cleaning with null."""
    return map_text_columns(table, text.null_if_empty, columns)


def strip_accents(table: DataFrame, columns: ColumnNames | None = None) -> DataFrame:
    """Fold text to ASCII. Column names are unchanged."""
    return map_text_columns(table, text.fold_to_ascii, columns)


def uppercase_text(table: DataFrame, columns: ColumnNames | None = None) -> DataFrame:
    """Uppercase text using full Unicode case mapping."""
    return map_text_columns(table, upper, columns)


def trim_spaces(table: DataFrame, columns: ColumnNames | None = None) -> DataFrame:
    """Trim leading and trailing spaces."""
    return map_text_columns(table, trim, columns)


def collapse_spaces(table: DataFrame, columns: ColumnNames | None = None) -> DataFrame:
    """Collapse repeated spaces into one and trim both ends."""
    return map_text_columns(table, text.single_spaced, columns)


def standardize_codes(
    table: DataFrame, columns: ColumnNames, mapping: Mapping[str, str]
) -> DataFrame:
    """Map values to standard codes, ignoring case. Unmapped values become null."""
    return map_columns(
        table, lambda value: codes.standardize_code(value, mapping), columns
    )


def binary_flags(
    table: DataFrame, columns: ColumnNames, unmapped: Literal["keep", "null"] = "keep"
) -> DataFrame:
    """Map ``Yes`` to 1 and ``No`` to 0. Other values are kept or set to null, per ``unmapped``."""
    return map_columns(
        table, lambda value: codes.yes_no_to_binary(value, unmapped), columns
    )


def parse_decimals(
    table: DataFrame, columns: ColumnNames, strict: bool = False
) -> DataFrame:
    """Parse numbers with a decimal comma or point. Invalid values become null, or raise if strict.

    Spark codegen emits one method per row, and the JVM does not JIT-compile very large methods.
    Long column lists are therefore parsed in groups, at the cost of column pruning.
    """
    parse = _get_parser(numbers.parse_decimal, strict)
    if len(columns) <= _PARSES_PER_METHOD:
        return map_columns(table, parse, columns)
    for start in range(0, len(columns), _PARSES_PER_METHOD):
        group = columns[start : start + _PARSES_PER_METHOD]
        parsed_df, parsed_columns = _parse_in_separate_projection(table, group, parse)
        table = parsed_df.withColumns(parsed_columns).drop("_parsed")
    return table


def replace_sentinels(
    table: DataFrame,
    columns: ColumnNames,
    replacement: float | None = 0.0,
    sentinel: float = numbers.SENTINEL,
) -> DataFrame:
    """Replace the sentinel value for a missing reading with another number or null."""
    return map_columns(
        table,
        lambda value: numbers.replace_sentinel(value, replacement, sentinel),
        columns,
    )


def round_numbers(table: DataFrame, columns: ColumnNames, places: int = 2) -> DataFrame:
    """Round doubles using half-even rounding."""
    return map_columns(
        table, lambda value: numbers.round_half_even(value, places), columns
    )


def parse_dates(
    table: DataFrame, columns: ColumnNames, formats: Sequence[str]
) -> DataFrame:
    """Parse dates with the first matching Spark pattern. Invalid values become null."""
    return map_columns(
        table, lambda value: dates.parse_date_with_formats(value, formats), columns
    )


def parse_year_first_dates(table: DataFrame, columns: ColumnNames) -> DataFrame:
    """Parse dates like ``2024-01-31`` and ``2024/1/31``. Invalid values become null."""
    return map_columns(table, dates.year_first_date, columns)


def format_dates(table: DataFrame, columns: ColumnNames) -> DataFrame:
    """Format dates as day-first strings."""
    return map_columns(table, dates.format_date, columns)


def standardize_times(table: DataFrame, columns: ColumnNames) -> DataFrame:
    """Reformat times like ``7:05`` as ``07:05:00``. Invalid values become null."""
    return map_columns(table, dates.time_of_day, columns)


def standardize_timestamps(
    table: DataFrame, columns: ColumnNames, strict: bool = True
) -> DataFrame:
    """Reformat ISO timestamps as day-first. Invalid values raise, or become null if not strict."""
    parse = _get_parser(dates.iso_timestamp, strict)
    return map_columns(
        table, lambda value: dates.format_timestamp(parse(value)), columns
    )


def standardize_dates(
    table: DataFrame, columns: ColumnNames, strict: bool = True
) -> DataFrame:
    """Reformat month-first dates as day-first. Invalid values raise, or become null if not strict."""
    parse = _get_parser(dates.month_first_date, strict)
    return map_columns(table, lambda value: dates.format_date(parse(value)), columns)


def _get_parser(parse: Parser, strict: bool) -> Parser:
    return partial(parse_or_fail, parse=parse) if strict else parse


RULES: Mapping[str, Callable[..., DataFrame]] = {
    rule.__name__: rule
    for rule in (
        uppercase_headers,
        rename_positional,
        rename_columns,
        drop_columns,
        null_missing_marks,
        fill_missing_text,
        null_empty_text,
        strip_accents,
        uppercase_text,
        trim_spaces,
        collapse_spaces,
        standardize_codes,
        binary_flags,
        parse_decimals,
        replace_sentinels,
        round_numbers,
        parse_dates,
        parse_year_first_dates,
        format_dates,
        standardize_times,
        standardize_timestamps,
        standardize_dates,
    )
}

# Rules that can reject a row, mapped to their (parser, formatter) pair.
_CHECKED_RULES: Mapping[str, tuple[Parser, Callable[[Column], Column]]] = {
    "parse_decimals": (numbers.parse_decimal, lambda number: number),
    "standardize_timestamps": (dates.iso_timestamp, dates.format_timestamp),
    "standardize_dates": (dates.month_first_date, dates.format_date),
}


@dataclass(frozen=True)
class Step:
    """A cleaning step: the name of a rule in ``RULES``, its columns and any other options."""

    rule: str
    columns: ColumnNames | None = None
    options: Mapping[str, Any] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.rule not in RULES:
            raise SetupError(
                f"unknown rule {self.rule!r}; the rules are {sorted(RULES)}"
            )
        try:
            inspect.signature(RULES[self.rule]).bind(None, **self.arguments)
        except TypeError as error:
            raise SetupError(f"rule {self.rule!r}: {error}") from error

    @property
    def arguments(self) -> dict[str, Any]:
        return {
            **self.options,
            **({} if self.columns is None else {"columns": self.columns}),
        }

    @property
    def is_checked(self) -> bool:
        """Whether ``split_valid_rejected`` rejects the rows that this step cannot parse."""
        return self.rule in _CHECKED_RULES and self.options.get("strict", True)

    def with_options(self, **options: Any) -> "Step":
        return Step(self.rule, self.columns, {**self.options, **options})


class Sifted(NamedTuple):
    """The cleaned rows, and the rejected rows with their original values and ``FAULT``."""

    clean: DataFrame
    rejected: DataFrame


def apply_steps(table: DataFrame, steps: Sequence[Step]) -> DataFrame:
    """Apply the steps in order. An unknown column raises before any data is read."""
    for step in steps:
        table = table.transform(RULES[step.rule], **step.arguments)
    return table


def clean_and_validate(
    table: DataFrame, steps: Sequence[Step], carry: ColumnNames = ()
) -> DataFrame:
    """Apply the cleaning steps and set ``FAULT`` on rows with an unparseable number or date.

    Each value is parsed once for both validation and cleaning. A step validates the column names
    and values produced by the preceding steps. ``FAULT`` records the first failure, and an
    existing fault, such as that of a corrupt record, takes precedence. A step with ``strict``
    disabled rejects nothing. The output has the cleaned columns, then ``RAW``, ``FAULT`` and the
    ``carry`` pass-through columns, which must have uppercase names and non-string types.
    """
    if FAULT not in table.columns:
        table = table.withColumn(FAULT, when(lit(False), build_fault("", lit(""))))
    data_columns = [
        column(name) for name in table.columns if name not in (FAULT, *carry)
    ]
    df = table.select(*data_columns, struct(*data_columns).alias(RAW), FAULT, *carry)
    for step in steps:
        if step.rule == "rename_positional":
            step = step.with_options(names=[*step.options["names"], RAW, FAULT, *carry])
        df = (
            _apply_checked_step(df, step)
            if step.is_checked
            else apply_steps(df, [step])
        )
    return df


def split_valid_rejected(table: DataFrame, steps: Sequence[Step]) -> Sifted:
    """Run ``clean_and_validate`` and split the result into valid and rejected DataFrames."""
    validated = clean_and_validate(table, steps)
    is_valid = col(FAULT).isNull()
    rejected = validated.where(~is_valid).select(f"{RAW}.*", FAULT)
    return Sifted(validated.where(is_valid).drop(RAW, FAULT), rejected)


def _apply_checked_step(df: DataFrame, step: Step) -> DataFrame:
    parse, format_value = _CHECKED_RULES[step.rule]
    for start in range(0, len(step.columns), _PARSES_PER_METHOD):
        df, parsed_columns = _parse_in_separate_projection(
            df, step.columns[start : start + _PARSES_PER_METHOD], parse
        )
        faults = (
            when(
                value.isNull() & ~text.is_missing(raw),
                build_fault(step.rule, raw, name),
            )
            for (name, value), raw in zip(
                parsed_columns.items(), map(column, parsed_columns)
            )
        )
        df = df.withColumn(FAULT, coalesce(FAULT, *faults))
        df = df.withColumns(
            {name: format_value(value) for name, value in parsed_columns.items()}
        )
        df = df.drop("_parsed")
    return df


def parse_or_drop(table: DataFrame, columns: ColumnNames, parse: Parser) -> DataFrame:
    """Parse string columns in place, dropping unparseable rows. Missing values become null."""
    df, parsed_columns = _parse_in_separate_projection(table, columns, parse)
    for name, value in parsed_columns.items():
        df = df.where(value.isNotNull() | text.is_missing(column(name)))
    return df.withColumns(parsed_columns).drop("_parsed")


def _parse_in_separate_projection(
    table: DataFrame, columns: ColumnNames, parse: Parser
) -> tuple[DataFrame, dict[str, Column]]:
    """Parse the columns into a ``_parsed`` array in a separate projection.

    Return the DataFrame and a mapping from each column name to its array element.
    """
    require_columns(table, columns)
    parsed_array = array(*(parse(column(name)) for name in columns))
    parsed_columns = {name: col("_parsed")[index] for index, name in enumerate(columns)}
    return with_required_column(table, "_parsed", parsed_array), parsed_columns

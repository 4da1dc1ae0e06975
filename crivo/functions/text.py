"""Column expressions for missing values, accent folding, case and whitespace normalisation."""

import unicodedata
from collections.abc import Iterable
from functools import cache
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    length,
    lit,
    nullif,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    str_to_map,
    transform,
    translate,
    trim,
    upper,
    when,
)

# Placeholder strings that spreadsheets and data tools export for missing values.
MISSING_MARKS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# No character in the higher Unicode planes decomposes into ASCII.
_FOLDABLE_CODE_POINTS = range(0x80, 0x20000)


@cache
def _missing_mark_literals() -> tuple[Column, ...]:
    """Return ``MISSING_MARKS`` as literals, cached because each one costs several JVM calls."""
    return tuple(map(lit, MISSING_MARKS))


def is_missing(text: Column) -> Column:
    """Check whether the value is null or a missing-value placeholder. Never returns null."""
    return text.isNull() | text.isin(*_missing_mark_literals())


def null_if_missing(text: Column) -> Column:
    """Replace missing-value placeholders with null."""
    return when(~text.isin(*_missing_mark_literals()), text)


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def is_ascii(text: Column) -> Column:
    """Check whether the string is pure ASCII, i.e. every character is a single byte."""
    return octet_length(text) == length(text)


def count_char(text: Column, char: str) -> Column:
    """Count the occurrences of an ASCII character."""
    return octet_length(text) - octet_length(replace(text, lit(char)))


def single_spaced(text: Column) -> Column:
    """Collapse repeated spaces and trim both ends. Other whitespace is left unchanged."""
    return trim(regexp_replace(text, "  +", " "))


class _FoldTables(NamedTuple):
    """NFKD mappings from non-ASCII characters to ASCII, as arguments for Spark functions."""

    accented: str
    plain: str
    expansions: str
    expanding_class: str


@cache
def _fold_tables() -> _FoldTables:
    ascii_by_char = {
        char: "".join(filter(str.isascii, unicodedata.normalize("NFKD", char)))
        for char in map(chr, _FOLDABLE_CODE_POINTS)
        if unicodedata.decomposition(char)
    }
    single_char_map = {
        key: value for key, value in ascii_by_char.items() if len(value) == 1
    }
    multi_char_map = {
        key: value for key, value in ascii_by_char.items() if len(value) > 1
    }
    return _FoldTables(
        accented="".join(single_char_map),
        plain="".join(single_char_map.values()),
        expansions="\n".join(
            f"{key}\t{value}" for key, value in multi_char_map.items()
        ),
        expanding_class=_build_character_class(multi_char_map),
    )


def _build_character_class(sorted_chars: Iterable[str]) -> str:
    """Build a regex character class, merging consecutive code points into ranges."""
    runs = groupby(enumerate(sorted_chars), key=lambda item: ord(item[1]) - item[0])
    ranges = ([char for _, char in run] for _, run in runs)
    return "[" + "".join(f"{run[0]}-{run[-1]}" for run in ranges) + "]"


def fold_to_ascii(text: Column) -> Column:
    """Apply Unicode NFKD and drop non-ASCII characters: ``ç`` becomes ``c``, ``ß`` is dropped.

    Spark has no normalisation function, but each character folds independently of its neighbours.
    So ``translate`` handles the one-to-one mappings, a map lookup handles the rare one-to-many
    mappings, such as ``ﬁ`` and ``½``, and all other non-ASCII characters are dropped.
    """
    tables = _fold_tables()
    expansions = str_to_map(lit(tables.expansions), lit("\n"), lit("\t"))
    translated = translate(text, tables.accented, tables.plain)
    segments = transform(
        regexp_extract_all(
            translated, lit(rf"\p{{ASCII}}+|{tables.expanding_class}"), 0
        ),
        lambda segment: when(is_ascii(segment), segment).otherwise(expansions[segment]),
    )
    return when(is_ascii(text), text).otherwise(array_join(segments, ""))


def name_key(text: Column) -> Column:
    """Normalise a name into a matching key: fold to ASCII, upper-case and collapse spaces.

    Returns null for missing-value placeholders and for names that are empty after normalisation.
    """
    return null_if_empty(single_spaced(upper(fold_to_ascii(null_if_missing(text)))))

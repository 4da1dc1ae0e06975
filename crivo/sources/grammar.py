"""Regular expressions and Spark expressions for splitting delimited files into records.

Spark's CSV reader cannot skip a preamble, cannot split a file whose quoted fields may contain line
breaks, and lets an unclosed quote consume the rest of a file. All files are therefore parsed with
these rules:

- A file's first line determines its line ending: LF or CRLF, or else a bare CR.
- A field that starts with a quote extends to the next unescaped (not doubled) quote, across any
  number of lines. That quote must end the field.
- Otherwise the quote is unclosed, and its record ends at the end of the line.
- A stray quote, such as an inch mark, may appear to close an unclosed one. So a multiline record
  with the wrong field count is split back into lines if most of those lines have the expected
  field count on their own.
- Any other quote is a literal character. A preamble and the header after it are split on line
  endings only.

Text is split as Latin-1, which maps every byte to a character, and records are decoded afterwards.
In files with bare CRs, CR and LF are swapped during parsing so the patterns only need to handle LF.
"""

import re
from functools import cache, cached_property
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    flatten,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    transform,
    translate,
    when,
)

from crivo.functions.text import count_char
from crivo.sources.layouts import QUOTE, Dialect

BYTE_PRESERVING_ENCODING = "ISO-8859-1"
LF, CRLF, CR = "LF", "CRLF", "CR"

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_END_OF_INPUT_PATTERN = r"(?![\s\S])"
_SWAP_CR_LF = str.maketrans("\r\n", "\n\r")


class FileHead(NamedTuple):
    """The start of a file through its header, with ``text`` normalized for parsing."""

    line_end: str
    text: str
    header: str

    @property
    def stored_header(self) -> bytes:
        """The original header bytes, without the line ending."""
        stripped = self.header.removesuffix("\r")
        return (
            stripped.translate(_SWAP_CR_LF) if self.line_end == CR else stripped
        ).encode(BYTE_PRESERVING_ENCODING)


class CsvGrammar:
    """Regex patterns for a dialect. They behave identically in Java and Python."""

    def __init__(self, dialect: Dialect) -> None:
        self.dialect = dialect
        separators = re.escape(dialect.separator)

        def build_field_patterns(quoted: str, line_breaks: str) -> tuple[str, str]:
            field = rf'(?>{quoted}|(?!")[^{separators}{line_breaks}]*+)'
            return rf"(?:{field}[{separators}])*+", field

        closing_quote = rf'"(?=[{separators}]|\r?(?:\n|{_END_OF_INPUT_PATTERN}))'
        quoted = rf'"{_QUOTED_CONTENT_PATTERN}{closing_quote}'
        leading_fields, field = build_field_patterns(quoted, r"\n")
        self.record = rf'([^"\n]*+|{leading_fields}(?:{quoted})?+[^\n]*+)\n'
        self.sound = rf"\A{leading_fields}{field}{_END_OF_INPUT_PATTERN}"
        self.field = rf"({quoted}|[^{separators}]*+)[{separators}]"
        self.quoted_field = rf"(?<![^{separators}]){quoted}"
        self.ends_in_quotes = (
            rf'\A{leading_fields}"{_QUOTED_CONTENT_PATTERN}{_END_OF_INPUT_PATTERN}'
        )
        self.has_lone_quote = rf'\A{_QUOTED_CONTENT_PATTERN}"'
        self.closes_quote = rf"\A{_QUOTED_CONTENT_PATTERN}{closing_quote}"

        if dialect.preamble_lines:
            first_fields = ""
            self.head = rf"\A(?:[^\n]*+\n){{{dialect.preamble_lines}}}([^\n]*+)\n"
        else:
            any_quoted = rf'"{_QUOTED_CONTENT_PATTERN}"(?![^{separators}\r\n])'
            first_fields = r"[\r\n]*+{}{}?+".format(
                *build_field_patterns(any_quoted, r"\r\n")
            )
            self.head = rf"\A(?:\r?\n(?!{_END_OF_INPUT_PATTERN}))*+{self.record}"
        self.first_line_end = rf"\A{first_fields}[^\r\n]*+(\r*+\n?)"
        # Pad with blank lines in case the file ends before its header is complete.
        self.padding = "\n" * (dialect.preamble_lines + 1)

    def head_of(self, prefix: str) -> FileHead:
        """Parse the ``FileHead`` of a file whose text starts with ``prefix``."""
        terminator = re.match(self.first_line_end, prefix)[1]
        line_end = (
            CR
            if terminator.endswith("\r")
            else CRLF if terminator.startswith("\r") else LF
        )
        text = prefix.translate(_SWAP_CR_LF) if line_end == CR else prefix
        return FileHead(line_end, *re.match(self.head, text + self.padding).group(0, 1))

    def values_of(self, record: str) -> list[str]:
        """Split a well-formed record into unquoted field values."""
        fields = re.findall(self.field, record + self.dialect.separator)
        return [
            text[1:-1].replace('""', '"') if text[:1] == QUOTE else text
            for text in fields
        ]

    def line_end(self, text: Column) -> Column:
        """Detect the line ending of a file's text: ``LF``, ``CRLF`` or ``CR``."""
        terminator = when(
            text.contains("\r"), regexp_extract(text, self.first_line_end, 1)
        )
        return (
            when(terminator.endswith("\r"), CR)
            .when(terminator.startswith("\r"), CRLF)
            .otherwise(LF)
        )

    @cached_property
    def body_records(self) -> Column:
        """The array of records in the ``body`` column.

        ``body`` must hold lines that follow the header and must not start inside a quoted field.
        """
        text = col("body")
        expected_field_count = self.width

        def split_if_wrongly_merged(record: Column) -> Column:
            lines = split(record, "\n")
            matching_lines = F.filter(
                lines, lambda line: self.field_count(line) == expected_field_count
            )
            is_malformed_multiline = record.contains("\n") & (
                self.field_count(record) != expected_field_count
            )
            should_split = is_malformed_multiline & (
                2 * size(matching_lines) > size(lines)
            )
            return when(should_split, lines).otherwise(array(record))

        candidate_records = regexp_extract_all(
            concat(text, lit("\n")), lit(self.record), 1
        )
        quote_aware_records = flatten(
            transform(candidate_records, split_if_wrongly_merged)
        )
        return when(text.contains(QUOTE), quote_aware_records).otherwise(
            split(text, "\n")
        )

    @cached_property
    def width(self) -> Column:
        """The expected field count: the dialect's ``width`` if set, otherwise ``header_fields``."""
        return lit(self.dialect.width) if self.dialect.width else col("header_fields")

    def outside_quotes(self, record: Column) -> Column:
        """Return the record with its quoted fields removed."""
        unquoted = regexp_replace(record, self.quoted_field, "")
        return when(record.contains(QUOTE), unquoted).otherwise(record)

    def field_count(self, record: Column) -> Column:
        return count_char(self.outside_quotes(record), self.dialect.separator) + 1


@cache
def grammar_of(dialect: Dialect) -> CsvGrammar:
    """Return a dialect's grammar, cached because its expressions take hundreds of JVM calls."""
    return CsvGrammar(dialect)


def swap_cr_lf(text: Column, line_end: Column) -> Column:
    """Swap CR and LF if the file's line ending is CR. Applying it twice restores the text."""
    return when(line_end == CR, translate(text, "\r\n", "\n\r")).otherwise(text)


def is_filled(line: Column) -> Column:
    """Return whether a line is non-empty, ignoring its line ending."""
    return ~line.isin("", "\r")

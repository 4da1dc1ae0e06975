"""Detect the CSV dialect of each file in a directory from its content."""

from typing import NamedTuple

from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, concat_ws, when

from crivo.sources.folders import Files
from crivo.sources.grammar import BYTE_PRESERVING_ENCODING, grammar_of, is_filled
from crivo.sources.layouts import Dialect
from crivo.sources.records import parse_records, read_headers

# Separators used in spreadsheet exports, most common first.
SEPARATORS = {",": "COMMA", ";": "SEMICOLON", "\t": "TAB", "|": "PIPE"}


class FileDialect(NamedTuple):
    """A file's separator (one of ``SEPARATORS``) and line ending (``LF``, ``CRLF`` or ``CR``)."""

    separator: str
    line_end: str


def detect_dialects(files: Files) -> dict[str, FileDialect]:
    """Return the dialect of each non-blank file, keyed by file name.

    The header is usually enough, as it has only one kind of separator outside quotes. If it has
    several (e.g. ``Name;Weight, kg``) or none, the whole file is parsed with each candidate. The
    one with the highest ratio of well-formed records is chosen, with ties going to the one that
    yields the most columns.
    """
    combined_dialect = Dialect(separator="".join(SEPARATORS))
    unquoted_header = grammar_of(combined_dialect).outside_quotes(col("header"))
    seen_separators = concat_ws(
        "", *(when(unquoted_header.contains(sep), sep) for sep in SEPARATORS)
    )
    headers_df = read_headers(files, combined_dialect).where(is_filled(col("header")))
    header_rows = headers_df.select(
        "file_name", "line_end", seen_separators.alias("seen")
    ).collect()
    candidates = {
        row.file_name: row.seen or combined_dialect.separator for row in header_rows
    }

    scores = {}
    for separator in SEPARATORS:
        ambiguous_files = [
            name
            for name, seps in candidates.items()
            if len(seps) > 1 and separator in seps
        ]
        if ambiguous_files:
            records_df = parse_records(
                files.only(ambiguous_files),
                Dialect(separator, BYTE_PRESERVING_ENCODING),
            )
            score_exprs = avg(col("fault").isNull().cast("int")), F.max("header_fields")
            for name, *score in (
                records_df.groupBy("file_name").agg(*score_exprs).collect()
            ):
                scores[name, separator] = score

    def select_best_separator(name: str) -> str:
        return max(
            candidates[name], key=lambda separator: scores.get((name, separator))
        )

    return {
        name: FileDialect(select_best_separator(name), line_end)
        for name, line_end, _ in header_rows
    }

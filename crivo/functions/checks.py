"""Validation helpers that distinguish unparseable values from missing ones."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, raise_error, struct, when

from crivo.functions.text import is_missing

Parser = Callable[[Column], Column]
"""Parses a string column into another type, returning null on failure."""

FAULT = "_FAULT"
"""Name of the column that records why a row is quarantined. It is null for valid rows."""


def build_fault(
    reason: Column | str,
    content: Column,
    column: str | None = None,
    file_name: Column | None = None,
    record_no: Column | None = None,
) -> Column:
    """Build a ``FAULT`` struct: the failure reason, the invalid value or record, its location."""
    return struct(
        lit(reason).alias("reason"),
        lit(column).cast("string").alias("column"),
        content.cast("string").alias("content"),
        lit(file_name).cast("string").alias("file_name"),
        lit(record_no).cast("bigint").alias("record_no"),
    )


def is_unparseable(text: Column, parse: Parser) -> Column:
    """Return true if the value is present but ``parse`` fails on it. Never returns null."""
    return ~is_missing(text) & parse(text).isNull()


def parse_or_fail(text: Column, parse: Parser) -> Column:
    """Apply ``parse`` and fail the job on an unparseable value. Missing values return null."""
    parse_error = raise_error(concat(lit("unreadable value: "), text))
    return coalesce(parse(text), when(~is_missing(text), parse_error))

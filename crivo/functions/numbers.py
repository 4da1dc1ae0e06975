"""Numeric helpers for decimal-comma parsing, sentinel values and rounding."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    expr,
    lit,
    nanvl,
    replace,
    rint,
    trim,
    when,
)

from crivo.functions.text import MISSING_MARKS, is_missing

# Value that weather loggers write when a sensor has no reading.
SENTINEL = -9999.0

_DECIMAL = r" *[+-]?(?:\d+(?:[.,]\d*)?|[.,]\d+) *"
_MISSING = "|".join(rf"\Q{marker}\E" for marker in MISSING_MARKS)
_PARSEABLE_FIELD = f"(?>(?:{_DECIMAL}|{_MISSING});)"
COMMON_FIELD_PATTERN = r"-?+\d*+[.,]?+\d*+(?<![-.,]);"


def is_decimal(text: Column) -> Column:
    """Return true for digits with an optional sign, decimal comma or point, and outer spaces."""
    return text.rlike(rf"\A{_DECIMAL}\z")


def is_bad_number(text: Column) -> Column:
    """Return true if the text is neither a decimal nor missing. Never returns null."""
    return ~is_decimal(text) & ~is_missing(text)


def any_bad_number(*texts: Column | str) -> Column:
    """Return true if ``is_bad_number`` holds for any value. Much cheaper than checking each one.

    The values are concatenated and matched as one string, with a fast path for the common format.
    """
    joined = array_join(array(*texts, lit("")), ";", "")
    is_common_format = joined.rlike(rf"\A{COMMON_FIELD_PATTERN * len(texts)}\z")
    return ~is_common_format & ~joined.rlike(rf"\A{_PARSEABLE_FIELD}{{{len(texts)}}}\z")


def comma_to_point(text: Column) -> Column:
    """Replace every comma with a decimal point."""
    return replace(text, lit(","), lit("."))


def parse_decimal(text: Column) -> Column:
    """Parse text accepted by ``is_decimal`` (``20,5``, ``,5``, ``20.5``); otherwise return null.

    A plain cast would also accept ``NaN``, ``1e3``, ``3d`` and whitespace. Appending an exponent
    makes the cast reject all of those, at half the cost of a regex check.
    """
    trimmed = trim(text)
    starts_like_number = trimmed.between("+", ":")
    with_exponent = concat(comma_to_point(trimmed), lit("e0"))
    return when(starts_like_number, with_exponent.try_cast("double"))


def replace_sentinel(
    value: Column, replacement: float | None = 0.0, sentinel: float = SENTINEL
) -> Column:
    """Replace the sentinel with ``replacement``. Pass ``None`` to convert it to null."""
    return when(value == sentinel, replacement).otherwise(value)


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, since Spark orders NaN above all other numbers."""
    return nanvl(value, lit(None))


def round_half_even(value: Column, places: int = 2) -> Column:
    """Scale the double, round to the nearest integer with ties to even, and scale back.

    This matches the rounding in the published files. Spark's ``round`` and ``bround`` use the
    decimal representation instead, and differ on values such as 81.125 and 1.015. Adding zero
    normalizes ``-0.0`` to ``0.0``.
    """
    scale = 10.0**places
    return rint(value * scale) / scale + 0.0


def format_plain_decimal(value: str) -> Column:
    """Format a double as the shortest round-trip string, with a decimal point and no exponent.

    Java's default format already does this, unless it uses an exponent or, before Java 19, emits a
    redundant digit. ``value`` is a SQL expression, so building the column takes one JVM call
    instead of hundreds.
    """
    default = f"string({value})"
    magnitude = f"abs({value})"
    *shorter, longest = (
        f"format_string('%.{places}e', {magnitude})" for places in (14, 15, 16)
    )
    candidates = ", ".join(
        f"if(double({text}) = {magnitude}, {text}, NULL)" for text in shorter
    )

    point_pos = "(int(substring_index(scientific, 'e', -1)) + 1)"
    digits = "replace(substring_index(scientific, 'e', 1), '.')"
    padded = f"concat(repeat('0', 1 - {point_pos}), {digits}, repeat('0', {point_pos}))"
    integer_len = f"greatest({point_pos}, 1)"
    fraction = f"regexp_replace(substr({padded}, {integer_len} + 1), '(?<=.)0+$', '')"
    expanded = f"concat(left({padded}, {integer_len}), '.', {fraction})"

    # Bind the string to a lambda argument so it is evaluated once, however often it is referenced.
    unsigned = f"transform(array(coalesce({candidates}, {longest})), scientific -> {expanded})[0]"
    signed = f"concat(if({value} < 0, '-', ''), {unsigned})"
    slow_path = (
        f"if(contains({default}, 'E') OR length({default}) > 16, {signed}, {default})"
    )

    # The slow path formats the number three times. An arithmetic check skips it for most readings.
    use_fast_path = f"{magnitude} < 1e7 AND rint({value} * 1e3) / 1e3 = {value}"
    return expr(f"if({use_fast_path}, {default}, {slow_path})")

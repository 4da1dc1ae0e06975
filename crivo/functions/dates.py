"""Parse and format dates and times.

Every parser returns null for unparseable input. Timestamps are wall-clock times without a time
zone (``TIMESTAMP_NTZ``), and nothing here depends on the session time zone.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    coalesce,
    concat,
    concat_ws,
    date_format,
    expr,
    lit,
    lpad,
    regexp_replace,
    replace,
    substring,
    substring_index,
    try_to_date,
    unix_date,
    when,
)

# Date and timestamp formats used in the trusted zone.
DATE_FORMAT = "dd/MM/yyyy"
TIMESTAMP_FORMAT = "dd/MM/yyyy HH:mm:ss"

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_YEAR = r"((?!0000)\d{4})"
_MONTH = r"(0?[1-9]|1[0-2])"
_DAY_OF_MONTH = r"(\d\d?)"
_HOUR_AND_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
_YEAR_FIRST = r"\A(?!0000)\d{4}([-/])\d\d?\1\d\d?\z"
_MONTH_FIRST = rf"\A{_MONTH}/{_DAY_OF_MONTH}/{_YEAR}\z"
_DAY_FIRST = rf"\A{_DAY_OF_MONTH}/{_MONTH}/{_YEAR}\z"
_DAY_FIRST_TIMESTAMP = (
    rf"\A{_DAY_OF_MONTH}/{_MONTH}/{_YEAR} ({_HOUR_AND_MINUTE}:[0-5]\d)\z"
)
_ISO_TIMESTAMP = rf"\A{_YEAR}-\d\d-\d\dT{_HOUR_AND_MINUTE}:[0-5]\d(?:\.\d+)?(?:Z|[+-]{_HOUR_AND_MINUTE})?\z"
_CLOCK = r"\A(?:[01]?\d|2[0-3]):[0-5]?\d\z"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def year_first_date(text: Column) -> Column:
    """Parse a valid year-first date such as ``2024-1-31`` or ``2024/01/31``."""
    iso = replace(text, lit("/"), lit("-"))
    return when(text.rlike(_YEAR_FIRST), iso.try_cast("date"))


def month_first_date(text: Column) -> Column:
    """Parse a valid month-first date such as ``1/31/2024`` or ``01/31/2024``."""
    iso = regexp_replace(text, _MONTH_FIRST, "$3-$1-$2")
    return when(text.rlike(_MONTH_FIRST), iso.try_cast("date"))


def day_first_date(text: Column) -> Column:
    """Parse a valid day-first date such as ``31/1/2024`` or ``31/01/2024``."""
    return when(text.rlike(_DAY_FIRST), _to_year_first(text).try_cast("date"))


def parse_date_with_formats(text: Column, formats: Sequence[str]) -> Column:
    """Parse a date with the first matching Spark pattern, for feeds that use other formats."""
    return coalesce(*(try_to_date(text, pattern) for pattern in formats))


def iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, ignoring the offset and truncating fractional seconds."""
    wall_clock = substring(text, 1, len("2024-01-31T09:15:42"))
    return when(text.rlike(_ISO_TIMESTAMP), wall_clock.try_cast("timestamp_ntz"))


def day_first_timestamp(text: Column) -> Column:
    """Parse a timestamp in the trusted zone's day-first format."""
    iso = concat(_to_year_first(substring_index(text, " ", 1)), substring(text, -9, 9))
    return when(text.rlike(_DAY_FIRST_TIMESTAMP), iso.try_cast("timestamp_ntz"))


def _to_year_first(text: Column) -> Column:
    """Convert ``31/1/2024`` to ``2024-1-31``. Much cheaper than a second regex match."""
    day, year = (substring_index(text, "/", index) for index in (1, -1))
    month = substring_index(substring_index(text, "/", 2), "/", -1)
    return concat_ws("-", year, month, day)


def second_of_day(text: Column) -> Column:
    """Parse a time such as ``7:00`` or ``07:00`` into seconds since midnight."""
    hours = substring_index(text, ":", 1).try_cast("int")
    minutes = substring_index(text, ":", -1).try_cast("int")
    return when(text.rlike(_CLOCK), hours * HOUR + minutes * MINUTE)


def time_of_day(text: Column) -> Column:
    """Normalize a time such as ``7:00`` or ``07:00`` to ``07:00:00``."""
    hours, minutes = (
        lpad(substring_index(text, ":", index), 2, "0") for index in (1, -1)
    )
    return when(text.rlike(_CLOCK), concat_ws(":", hours, minutes, lit("00")))


def format_date(day: Column) -> Column:
    """Format a date for the trusted zone, e.g. ``31/01/2024``."""
    return date_format(day, DATE_FORMAT)


def format_timestamp(moment: Column) -> Column:
    """Format a timestamp for the trusted zone, e.g. ``31/01/2024 09:15:42``.

    ``date_format`` would convert through the session time zone and shift times that fall in a
    daylight saving gap, so the ISO string is rearranged instead.
    """
    return regexp_replace(
        moment.cast("string"), r"(\d+)-(\d+)-(\d+) ([\d:]+).*", "$3/$2/$1 $4"
    )


def year_earlier(day: Column) -> Column:
    """Return the same date one calendar year earlier. 29 February maps to 28 February."""
    return add_months(day, -12)


def to_epoch_seconds(moment: Column) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` to whole seconds since the Unix epoch."""
    return (moment - expr(_EPOCH)).cast("bigint")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert seconds since the Unix epoch to a ``TIMESTAMP_NTZ``."""
    return expr(_EPOCH) + seconds.cast("interval second")


def timestamp_from_day_seconds(day: Column, seconds: Column) -> Column:
    """Build a timestamp from a date and the seconds since midnight."""
    return from_epoch_seconds(unix_date(day).cast("bigint") * DAY + seconds)

"""Parse the raw lines of station files into typed columns.

Raw fields have lower-case names, and typed ones upper-case names. Other columns, such as the
station or the file, pass through unchanged.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from crivo.functions import dates
from crivo.functions.numbers import replace_sentinel
from crivo.operators.cleaning import parse_decimals
from crivo.operators.columns import with_required_column
from crivo.sources.layouts import STATION_FIELDS, STATION_MEASURES

RAIN = "precipitacao_mm"
TEMPERATURE = "temp_ar_c"
HUMIDITY = "umidade_relativa"
WIND_SPEED = "vento_velocidade_ms"
MAIN_MEASURES = (RAIN, TEMPERATURE, HUMIDITY, WIND_SPEED)

PUBLISHED_SENTINEL_REPLACEMENT = 0.0
"""The value that replaces the sentinel in the trusted files. The analyses use null instead."""


def with_typed_measures(
    lines: DataFrame, measures: Sequence[str], sentinel_as: float | None
) -> DataFrame:
    """Parse raw measures into doubles with upper-case names. Unparseable values become null."""
    return parse_decimals(lines, measures).withColumns(
        {name.upper(): replace_sentinel(col(name), sentinel_as) for name in measures}
    )


def parse_dated_readings(
    lines: DataFrame,
    measures: Sequence[str] = STATION_MEASURES,
    sentinel_as: float | None = None,
) -> DataFrame:
    """Parse the lines with a valid date into ``DATA``, ``HORA_UTC`` and typed measures."""
    dated_lines = with_required_column(
        lines, "DATA", dates.year_first_date(col("data"))
    )
    return with_typed_measures(dated_lines, measures, sentinel_as).select(
        *_passthrough_columns(lines),
        "DATA",
        dates.time_of_day(col("hora_utc")).alias("HORA_UTC"),
        *map(str.upper, measures),
    )


def parse_timestamped_readings(
    lines: DataFrame,
    measures: Sequence[str] = STATION_MEASURES,
    sentinel_as: float | None = None,
) -> DataFrame:
    """Parse the lines with a valid date and time into ``observed_at`` and typed measures."""
    observed_at = dates.timestamp_from_day_seconds(
        dates.year_first_date(col("data")), dates.second_of_day(col("hora_utc"))
    )
    timestamped_lines = with_required_column(lines, "observed_at", observed_at)
    return with_typed_measures(timestamped_lines, measures, sentinel_as).select(
        *_passthrough_columns(lines), "observed_at", *map(str.upper, measures)
    )


def _passthrough_columns(lines: DataFrame) -> list[str]:
    return [name for name in lines.columns if name not in STATION_FIELDS]

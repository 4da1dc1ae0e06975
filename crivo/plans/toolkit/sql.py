"""DuckDB reference SQL for the toolkit queries."""

from collections.abc import Callable, Iterable

from crivo.functions import sql as rules
from crivo.plans.weather.sql import RESTORED_LINES, STATION_DAYS, WEATHER_READINGS_TYPED
from crivo.sources.layouts import STATION_FIELDS, STATION_MEASURES

_APPOINTMENT_TEXT = (
    "gender scheduled_day appointment_day neighbourhood notes no_show".split()
)
_CANCELLATION_TEXT = "cancel_date code service staff booking_date canceled_by".split()
_PRODUCT_TEXT = "code description supplier brand category".split()


def _apply_to_columns_sql(rule: Callable[[str], str], names: Iterable[str]) -> str:
    return ", ".join(f"{rule(f't.{name}')} AS {name}" for name in names)


def _null_if_empty_sql(text: str) -> str:
    return f"nullif({text}, '')"


def _latin_1_round_trip_sql(text: str) -> str:
    return _null_if_empty_sql(rf"regexp_replace({text}, '[^\x00-\xFF]', '?', 'g')")


SCAN_CSV_FOLDER = f"""
SELECT salon_id AS Salon, nullif(no_show_date, '') AS "Date",
    {_apply_to_columns_sql(_null_if_empty_sql, ["Code", "Service", "Staff"])}
FROM salon_no_shows t
"""

SCAN_CSV_INFERRED = f"""
SELECT salon_id AS Salon, is_active AS IsActive,
    {_apply_to_columns_sql(rules.present, map(str.title, _PRODUCT_TEXT))}, price AS Price,
    on_hand::BIGINT AS On_Hand, t.minimum::BIGINT AS Minimum, t.maximum::BIGINT AS Maximum,
    cost AS Cost, cog AS COG, ytd AS YTD, is_package AS Package
FROM salon_products t
"""

SCAN_CSV_PREAMBLE = f"""
SELECT file_name, record_no, {_apply_to_columns_sql(_latin_1_round_trip_sql, STATION_FIELDS)} FROM ({RESTORED_LINES}) t
"""

SINK_CSV_BOM = f"SELECT * REPLACE ({_apply_to_columns_sql(_null_if_empty_sql, _PRODUCT_TEXT)}) FROM salon_products t"

SINK_CSV_INDEXED = f"""
SELECT row_number() OVER (ORDER BY row_no) - 1 AS ROW_INDEX,
    * REPLACE ({_apply_to_columns_sql(_null_if_empty_sql, _CANCELLATION_TEXT)})
FROM salon_cancellations t
"""

RENAME_POSITIONAL = f"""
SELECT file_id, line_no, {", ".join(f"{name} AS {name.upper()}" for name in STATION_FIELDS)}
FROM weather_readings
"""

DROP_COLUMNS = "SELECT * EXCLUDE (descartar) FROM weather_readings"

SELECT_RENAME = f"""
SELECT station, "DATA" AS DATA_ANO_ANTERIOR, TEMP_MEDIA_C AS TEMP_MEDIA_C_ANO_ANTERIOR,
    TEMP_MAXIMA_C AS TEMP_MAXIMA_C_ANO_ANTERIOR, TEMP_MINIMA_C AS TEMP_MINIMA_C_ANO_ANTERIOR,
    UMIDADE_MEDIA AS UMIDADE_MEDIA_ANO_ANTERIOR,
    VENTO_VELOCIDADE_MEDIA_MS AS VENTO_VELOCIDADE_MEDIA_MS_ANO_ANTERIOR
FROM ({STATION_DAYS})
"""

UPPERCASE_HEADERS = """
SELECT * FROM salon_cancellations
    AS t(ROW_NO, SALON_ID, CANCEL_DATE, CODE, SERVICE, STAFF, BOOKING_DATE, CANCELED_BY, DAYS)
"""

UNION_BY_NAME = (
    "SELECT * FROM salon_cancellations UNION ALL BY NAME SELECT * FROM salon_no_shows"
)

ORDERED_PREVIEW = "SELECT * FROM appointments ORDER BY row_no LIMIT 5"

UPPERCASE_TEXT = f"SELECT * REPLACE ({_apply_to_columns_sql(rules.upper, _APPOINTMENT_TEXT)}) FROM appointments t"

STRIP_ACCENTS = f"SELECT * REPLACE ({_apply_to_columns_sql(rules.folded, _APPOINTMENT_TEXT)}) FROM appointments t"

COLLAPSE_SPACES = f"""
SELECT * REPLACE ({_apply_to_columns_sql(rules.single_spaced, _PRODUCT_TEXT)}) FROM salon_products t
"""

STANDARDIZE_SEX_CODE = (
    f"SELECT row_no, gender, {rules.standardize_sex('gender')} AS sex FROM appointments"
)

YES_NO_TO_BINARY = f"""
SELECT row_no, no_show, coalesce(({rules.parse_yes_no("no_show")})::VARCHAR, no_show) AS flag_or_answer,
    {rules.parse_yes_no("no_show")} AS flag
FROM appointments
"""

STANDARDIZE_TIMESTAMP = f"""
SELECT row_no, {_apply_to_columns_sql(rules.trusted_timestamp, ["scheduled_day", "appointment_day"])}
FROM appointments t
WHERE {rules.all_parseable_or_missing(rules.iso_timestamp, "t.scheduled_day", "t.appointment_day")}
"""

STANDARDIZE_DATE = f"""
SELECT row_no, {_apply_to_columns_sql(rules.trusted_date, ["cancel_date", "booking_date"])}
FROM salon_cancellations t
WHERE {rules.all_parseable_or_missing(rules.month_first, "t.cancel_date", "t.booking_date")}
"""

PARSE_DATE_LENIENT = f"""
SELECT file_id, line_no, data, {rules.parse_year_first_date("data")} AS day FROM weather_readings
"""

PARSE_TIME_OF_DAY = f"""
SELECT file_id, line_no, hora_utc, {rules.parse_clock_time("hora_utc")}::VARCHAR AS time_of_day
FROM weather_readings
"""

PARSE_DECIMAL_COMMA = f"""
SELECT file_id, line_no, {_apply_to_columns_sql(rules.number, STATION_MEASURES)} FROM weather_readings t
"""

REPLACE_SENTINEL = f"""
SELECT file_id, line_no, temp_ar_c, {rules.measure("temp_ar_c", "0")} AS as_zero,
    {rules.measure("temp_ar_c", "NULL")} AS as_missing
FROM weather_readings
"""

DAILY_ROLLUP = f"""
SELECT "DATA", {rules.exact_sum("PRECIPITACAO_MM")} AS PRECIPITACAO_TOTAL_MM,
    {rules.exact_mean("TEMP_AR_C")} AS TEMP_MEDIA_C, max(TEMP_AR_C) AS TEMP_MAXIMA_C,
    min(TEMP_AR_C) AS TEMP_MINIMA_C, {rules.exact_mean("UMIDADE_RELATIVA")} AS UMIDADE_MEDIA,
    {rules.exact_mean("VENTO_VELOCIDADE_MS")} AS VENTO_VELOCIDADE_MEDIA_MS
FROM ({WEATHER_READINGS_TYPED}) GROUP BY 1
"""

ROUND_HALF_EVEN = f"""
SELECT salon_id, code, {_apply_to_columns_sql(rules.rounded, ["cost", "cog", "ytd"])} FROM salon_products t
"""

SEASON_LABEL = f"SELECT *, {rules.season('day')} AS season FROM ({PARSE_DATE_LENIENT})"

WEEKDAY_LABEL = (
    f"SELECT *, {rules.weekday('day')} AS week_day FROM ({PARSE_DATE_LENIENT})"
)

TEMPERATURE_BAND = f"""
SELECT file_id, line_no, as_missing AS temp_c, {rules.temperature_band("as_missing")} AS band
FROM ({REPLACE_SENTINEL})
"""

"""DuckDB reference SQL for the expected results of the zone queries."""

from collections.abc import Iterator

from crivo.functions.sql import season, weekday
from crivo.plans.appointments.sql import APPOINTMENTS_CLEAN
from crivo.plans.salon.sql import CANCELLATIONS_CLEAN
from crivo.plans.weather.days import MEASURE_NAMES
from crivo.plans.weather.sql import ACCEPTED_FILES, POOLED_DAYS, WEATHER_DAILY
from crivo.plans.zone.archiving import EXPORTS, NETWORKS
from crivo.sources.archive import SCHEMAS
from crivo.sources.layouts import STATION_FIELDS

TRUSTED_ZONE_REFRESH = f"""
WITH counts(dataset, rows_read, rows_used, rows_written) AS (
    SELECT 'weather', (SELECT count(*) FROM weather_readings WHERE file_id IN ({ACCEPTED_FILES})),
        coalesce(sum(line_count), 0), count(*)
    FROM ({POOLED_DAYS})
    UNION ALL
    SELECT 'appointments', (SELECT count(*) FROM appointments), count(*), count(*)
    FROM ({APPOINTMENTS_CLEAN})
    UNION ALL
    SELECT 'cancellations', (SELECT count(*) FROM salon_cancellations), count(*), count(*)
    FROM ({CANCELLATIONS_CLEAN})
)
SELECT dataset, rows_read, (rows_read - rows_used)::BIGINT AS rows_dropped, rows_written FROM counts
"""

TRUSTED_TABLES_LOAD = f"""
WITH written(dataset, day_text) AS (
    SELECT 'weather', "DATA" FROM ({WEATHER_DAILY})
    UNION ALL SELECT 'appointments', APPOINTMENTDAY FROM ({APPOINTMENTS_CLEAN})
    UNION ALL SELECT 'cancellations', BOOKING_DATE FROM ({CANCELLATIONS_CLEAN})
), dated AS (
    SELECT dataset, strptime(left(day_text, 10), '%d/%m/%Y')::DATE AS day FROM written
)
SELECT dataset, coalesce(strftime(day, '%Y-%m'), 'UNKNOWN') AS year_month, count(*) AS row_count,
    count(DISTINCT day) AS distinct_dates, min(day) AS first_date, max(day) AS last_date
FROM dated GROUP BY 1, 2
"""

REFINED_DAILY_TABLE = f"""
WITH weather AS ({WEATHER_DAILY}), events(day_text, kind, outcome) AS (
    SELECT "DATA", 'weather', NULL FROM weather
    UNION ALL SELECT BOOKING_DATE, 'cancellation', NULL FROM ({CANCELLATIONS_CLEAN})
    UNION ALL (
        SELECT left(APPOINTMENTDAY, 10), 'appointment', NO_SHOW FROM ({APPOINTMENTS_CLEAN})
        QUALIFY ROW_INDEX = max(ROW_INDEX) OVER (PARTITION BY APPOINTMENTID)
    )
), days AS (
    SELECT day_text, strptime(day_text, '%d/%m/%Y')::DATE AS day,
        count(*) FILTER (kind = 'appointment') AS appointment_count,
        count(*) FILTER (outcome = '1') AS no_shows, count(*) FILTER (outcome = '0') AS attended,
        count(*) FILTER (kind = 'cancellation') AS cancellations
    FROM events WHERE day_text IS NOT NULL GROUP BY day_text
)
SELECT day AS "DATA", {", ".join(MEASURE_NAMES)}, {season("day")} AS CLASSIFICACAO_ESTACAO,
    CLASSIFICACAO_TEMP_MEDIA, {weekday("day")} AS DIA_SEMANA, appointment_count, no_shows, attended,
    no_shows / nullif(no_shows + attended, 0) AS no_show_rate, cancellations
FROM days LEFT JOIN weather ON day_text = weather."DATA"
"""


def _iter_archive_columns() -> Iterator[tuple[str, str, str, str]]:
    """Yield (table, column, value SQL, FROM clause) for each column reloaded from raw files."""

    def to_latin_1(expr: str) -> str:
        return rf"regexp_replace({expr}, '[^\x00-\xFF]', '?', 'g')"

    safe_name = r"regexp_replace(file_name, '[/\\:[:cntrl:]]', '_', 'g')"
    prefix = (
        f"CASE WHEN left({safe_name}, 1) IN ('_', '.') THEN file_id || '-' ELSE '' END"
    )
    file_name = f"{prefix} || {safe_name}"
    station_exprs = {"station": f"split_part({file_name}, '_', 1)"}
    preamble = " || chr(10) || ".join(
        f"coalesce(preamble[{line}], '')" for line in range(1, 9)
    )
    file_exprs = dict(
        file_name=file_name,
        preamble=to_latin_1(preamble),
        header_line=to_latin_1("header_line"),
    )
    field_exprs = {
        field: f"nullif({to_latin_1(f't.{field}')}, '')" for field in STATION_FIELDS
    }
    for network in NETWORKS:
        files_table = f"{network}_files"
        readings_table = f"{network}_readings"
        for column, value in (station_exprs | file_exprs).items():
            yield files_table, column, value, files_table
        for column, value in (station_exprs | field_exprs).items():
            yield readings_table, column, value, f"{readings_table} t JOIN {files_table} USING (file_id)"
    for export in EXPORTS.values():
        for column in export.headers:
            yield export.table, column, f"nullif(t.{column}::VARCHAR, '')", f"{export.table} t"


def _column_profile_sql(table: str, column: str, value: str, source: str) -> str:
    dtypes = dict(column_ddl.split() for column_ddl in SCHEMAS[table].split(","))
    char_count = "coalesce(sum(length(v)), 0)" if "string" in dtypes[column] else "NULL"
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
        count(v) AS filled, count(DISTINCT v) AS distinct_values, {char_count}::BIGINT AS characters
    FROM (SELECT {value} AS v FROM {source})"""


RAW_ARCHIVE_LOAD = " UNION ALL ".join(
    _column_profile_sql(*column) for column in _iter_archive_columns()
)

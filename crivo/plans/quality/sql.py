"""DuckDB reference queries that define the expected results of the audits."""

from crivo.functions.sql import (
    parse_day_first_date,
    folded,
    iso_timestamp,
    month_first,
    name_key,
    present,
    salon_key,
    upper,
    parse_year_first_date,
)


def _unpivot_sql(table: str, columns: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, *
    FROM {table} UNPIVOT INCLUDE NULLS (value FOR column_name IN ({columns}))"""


def _unpivot_tables_sql(**columns: str) -> str:
    return " UNION ALL ".join(
        f"SELECT table_name, column_name, value FROM ({_unpivot_sql(table, column_names)})"
        for table, column_names in columns.items()
    )


_DATE_VALUES = _unpivot_tables_sql(
    weather_readings="data",
    appointments="scheduled_day, appointment_day",
    salon_cancellations="cancel_date, booking_date",
    salon_no_shows="no_show_date",
)
_TEXT_VALUES = _unpivot_tables_sql(
    appointments="gender, scheduled_day, appointment_day, neighbourhood, notes, no_show",
    salon_cancellations="cancel_date, code, service, staff, booking_date, canceled_by",
    salon_no_shows="no_show_date, code, service, staff",
    salon_services="code, description, category",
    salon_products="code, description, supplier, brand, category",
)

BOOKING_DATE_REJECTS = f"""
SELECT table_name, row_no, column_name AS field, value AS raw_value
FROM ({_unpivot_sql("appointments", "scheduled_day, appointment_day")})
WHERE {present("value")} IS NOT NULL AND {iso_timestamp("value")} IS NULL
UNION ALL
SELECT table_name, row_no, column_name, value
FROM ({_unpivot_sql("salon_cancellations", "cancel_date, booking_date")})
WHERE {present("value")} IS NOT NULL AND {month_first("value")} IS NULL
"""

DATE_FORMAT_CENSUS = f"""
SELECT table_name, column_name,
    CASE WHEN {present("value")} IS NULL THEN 'MISSING'
        WHEN {iso_timestamp("value")} IS NOT NULL THEN 'ISO_TIMESTAMP'
        WHEN {parse_year_first_date("value")} IS NOT NULL THEN 'YEAR_FIRST'
        WHEN {month_first("value")} IS NOT NULL AND {parse_day_first_date("value")} IS NOT NULL THEN 'EITHER'
        WHEN {month_first("value")} IS NOT NULL THEN 'MONTH_FIRST'
        WHEN {parse_day_first_date("value")} IS NOT NULL THEN 'DAY_FIRST' ELSE 'OTHER' END AS form,
    count(*) AS value_count, min(value) AS example
FROM ({_DATE_VALUES}) GROUP BY 1, 2, 3
"""

CONVENTION_AUDIT = rf"""
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(text) AS missing,
    count(*) FILTER ({upper("text")} <> text) AS not_upper,
    count(*) FILTER (regexp_matches(text, '[^\x00-\x7F]')) AS non_ascii,
    count(*) FILTER (regexp_matches(text, '^ | $|  ')) AS bad_spacing
FROM (SELECT *, {present("value")} AS text FROM ({_TEXT_VALUES})) GROUP BY 1, 2
"""

ASCII_FOLD_LOSS = rf"""
WITH characters AS (
    SELECT row_no, column_name, unnest(regexp_extract_all(value, '[^\x00-\x7F]')) AS letter
    FROM ({_unpivot_sql("appointments", "gender, neighbourhood, notes, no_show")})
)
SELECT column_name, unicode(letter) AS code_point, count(*) AS occurrences,
    count(DISTINCT row_no) AS row_count, min(row_no) AS first_row_no
FROM characters WHERE {folded("letter")} = '' AND code_point NOT BETWEEN 768 AND 879 GROUP BY 1, 2
"""


def _orphan_values_sql(
    table: str, name: str, parent_table: str, key: str, normalize=str
) -> str:
    return f"""SELECT '{table}' AS table_name, '{name}' AS column_name, v::VARCHAR AS orphan_value,
        count(*) AS row_count
    FROM (SELECT {normalize(name)} AS v FROM {table})
    WHERE v IS NOT NULL AND NOT EXISTS (FROM {parent_table} r WHERE {normalize(f"r.{key}")} = v)
    GROUP BY v"""


ORPHAN_KEY_AUDIT = " UNION ALL ".join(
    [
        _orphan_values_sql("weather_readings", "file_id", "weather_files", "file_id"),
        _orphan_values_sql("observer_readings", "file_id", "observer_files", "file_id"),
        _orphan_values_sql("neighbourhoods", "station", "weather_files", "station"),
        _orphan_values_sql("salons", "station", "weather_files", "station"),
        _orphan_values_sql("salon_cancellations", "salon_id", "salons", "salon_id"),
        _orphan_values_sql("salon_no_shows", "salon_id", "salons", "salon_id"),
        _orphan_values_sql("salon_products", "salon_id", "salons", "salon_id"),
        _orphan_values_sql(
            "salon_cancellations", "service", "salon_services", "code", salon_key
        ),
        _orphan_values_sql(
            "salon_no_shows", "service", "salon_services", "code", salon_key
        ),
        _orphan_values_sql(
            "appointments", "neighbourhood", "neighbourhoods", "neighbourhood", name_key
        ),
    ]
)

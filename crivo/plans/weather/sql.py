"""Brute-force reference implementations of the weather queries in DuckDB SQL."""

from crivo.functions.sql import (
    temperature_band,
    parse_clock_time,
    exact_mean,
    exact_sum,
    measure,
    number,
    present,
    all_parseable_or_missing,
    rounded,
    season,
    weekday,
    parse_year_first_date,
)
from crivo.plans.stations.sql import STATION_NEAREST_NEIGHBOURS
from crivo.sources.layouts import STATION_MEASURES

_MEASURES = ", ".join(STATION_MEASURES)
_CARRIED = (
    "TEMP_MEDIA_C",
    "TEMP_MAXIMA_C",
    "TEMP_MINIMA_C",
    "UMIDADE_MEDIA",
    "VENTO_VELOCIDADE_MEDIA_MS",
)


def _typed_readings_sql(sentinel_as: str) -> str:
    measure_exprs = (
        f"{measure(f'r.{name}', sentinel_as)} AS {name.upper()}"
        for name in STATION_MEASURES
    )
    return f"""
    SELECT file_id, line_no, station, {parse_year_first_date("r.data")} AS "DATA",
        {parse_clock_time("r.hora_utc")}::VARCHAR AS HORA_UTC, {", ".join(measure_exprs)}
    FROM weather_readings r WHERE {parse_year_first_date("r.data")} IS NOT NULL"""


_DAY_COLUMNS = f"""
    "DATA",
    {rounded(exact_sum("PRECIPITACAO_MM"))} AS PRECIPITACAO_TOTAL_MM,
    {rounded(exact_mean("TEMP_AR_C"))} AS TEMP_MEDIA_C,
    {rounded("max(TEMP_AR_C)")} AS TEMP_MAXIMA_C,
    {rounded("min(TEMP_AR_C)")} AS TEMP_MINIMA_C,
    {rounded(exact_mean("UMIDADE_RELATIVA"))} AS UMIDADE_MEDIA,
    {rounded(exact_mean("VENTO_VELOCIDADE_MS"))} AS VENTO_VELOCIDADE_MEDIA_MS,
    {season("DATA")} AS CLASSIFICACAO_ESTACAO,
    {temperature_band("TEMP_MEDIA_C")} AS CLASSIFICACAO_TEMP_MEDIA,
    {weekday("DATA")} AS DIA_SEMANA,
    count(*) AS line_count"""

WEATHER_READINGS_TYPED = _typed_readings_sql("0")
READINGS_WITHOUT_SENTINELS = _typed_readings_sql("NULL")

ACCEPTED_FILES = """
SELECT file_id FROM weather_files
WHERE file_name ILIKE '%.csv' AND len(string_split(header_line, ';')) = 20
"""

POOLED_DAYS = f"""
SELECT {_DAY_COLUMNS}, count(DISTINCT file_id) AS file_count
FROM ({WEATHER_READINGS_TYPED}) WHERE file_id IN ({ACCEPTED_FILES}) GROUP BY "DATA"
"""

WEATHER_DAILY = f"""
SELECT * EXCLUDE (line_count, file_count) REPLACE (strftime("DATA", '%d/%m/%Y') AS "DATA")
FROM ({POOLED_DAYS})
"""

RESTORED_FILES = r"""
SELECT file_id, header_line,
    file_id || '-' || regexp_replace(file_name, '[/\\:[:cntrl:]]', '_', 'g') AS file_name
FROM weather_files WHERE file_name ILIKE '%.csv'
"""

RESTORED_LINES = f"""
SELECT file_name, row_number() OVER (PARTITION BY file_id ORDER BY line_no) AS record_no, r.*
FROM weather_readings r JOIN ({RESTORED_FILES}) USING (file_id) WHERE file_id IN ({ACCEPTED_FILES})
"""

WEATHER_DAILY_PROBLEMS = f"""
WITH usual AS (
    SELECT header_line FROM weather_files WHERE file_id IN ({ACCEPTED_FILES})
    GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
), problems(file_name, record_no, problem) AS (
    SELECT file_name, 0, CASE WHEN file_id NOT IN ({ACCEPTED_FILES}) THEN 'OTHER_WIDTH'
        WHEN header_line NOT IN (FROM usual) THEN 'OTHER_HEADER' END
    FROM ({RESTORED_FILES})
    UNION ALL
    SELECT file_name, record_no, CASE WHEN {parse_year_first_date("data")} IS NULL THEN 'BAD_DATE'
        WHEN NOT ({all_parseable_or_missing(number, *STATION_MEASURES)}) THEN 'BAD_NUMBER' END
    FROM ({RESTORED_LINES})
)
SELECT file_name, problem, count(*) AS record_count, min(record_no) AS first_record_no
FROM problems WHERE problem IS NOT NULL GROUP BY 1, 2
"""

STATION_DAYS = f"""
SELECT station, {_DAY_COLUMNS} FROM ({READINGS_WITHOUT_SENTINELS}) GROUP BY station, "DATA"
"""

PRIOR_YEAR_JOIN = f"""
WITH days AS ({POOLED_DAYS})
SELECT d."DATA", d.PRECIPITACAO_TOTAL_MM, {", ".join(f"d.{name}" for name in _CARRIED)},
    (d."DATA" - INTERVAL 1 YEAR)::DATE AS DATA_ANO_ANTERIOR,
    {", ".join(f"earlier.{name} AS {name}_ANO_ANTERIOR" for name in _CARRIED)}
FROM days d LEFT JOIN days earlier ON earlier."DATA" = d."DATA" - INTERVAL 1 YEAR
"""

READING_VERSIONS = f"""
SELECT r.station, "DATA" + HORA_UTC::TIME AS observed_at, file_id, line_no,
    count(*) OVER (PARTITION BY r.station, "DATA", HORA_UTC) AS versions, {_MEASURES},
    row_number() OVER (PARTITION BY r.station, "DATA", HORA_UTC
        ORDER BY received_at NULLS FIRST, file_id, line_no) AS version_no
FROM ({READINGS_WITHOUT_SENTINELS}) r LEFT JOIN weather_files USING (file_id)
WHERE HORA_UTC IS NOT NULL
"""

CURRENT_READINGS = f"""
SELECT * EXCLUDE (version_no) FROM ({READING_VERSIONS}) WHERE version_no = versions
"""

WEATHER_FILE_AUDIT = f"""
WITH lines AS (
    SELECT file_id, line_no, {parse_year_first_date("data")} AS day, {parse_clock_time("hora_utc")} AS clock
    FROM weather_readings
)
SELECT file_id, file_name,
    CASE WHEN file_name NOT ILIKE '%.csv' THEN 'NOT_CSV'
        WHEN len(string_split(header_line, ';')) <> 20 THEN 'BAD_HEADER'
        WHEN count(line_no) = 0 THEN 'EMPTY' ELSE 'OK' END AS status,
    len(string_split(header_line, ';'))::INT AS header_fields,
    count(line_no) AS line_count,
    count(line_no) - count(day) AS undated_lines,
    count(line_no) - count(clock) AS untimed_lines,
    min(day) AS first_date, max(day) AS last_date,
    (received_at::DATE - max(day))::INT AS delay_days
FROM weather_files LEFT JOIN lines USING (file_id)
GROUP BY file_id, file_name, header_line, received_at
"""

WEATHER_VALUE_REJECTS = f"""
SELECT file_id, line_no, field, station, raw_value,
    CASE field WHEN 'data' THEN 'BAD_DATE' WHEN 'hora_utc' THEN 'BAD_TIME' ELSE 'BAD_NUMBER' END
        AS reason
FROM weather_readings UNPIVOT INCLUDE NULLS (raw_value FOR field IN (data, hora_utc, {_MEASURES}))
WHERE CASE WHEN field = 'data' THEN {parse_year_first_date("raw_value")} IS NULL
    WHEN {present("raw_value")} IS NULL THEN false
    WHEN field = 'hora_utc' THEN {parse_clock_time("raw_value")} IS NULL
    ELSE {number("raw_value")} IS NULL END
"""

WEATHER_PLAUSIBILITY_CHECKS = f"""
WITH checked AS (
    SELECT file_id, line_no, station, "DATA",
        if(PRECIPITACAO_MM < 0, PRECIPITACAO_MM, NULL) AS NEGATIVE_RAIN,
        if(UMIDADE_RELATIVA < 0 OR UMIDADE_RELATIVA > 100, UMIDADE_RELATIVA, NULL)
            AS HUMIDITY_RANGE,
        if(VENTO_DIRECAO_GRAUS < 0 OR VENTO_DIRECAO_GRAUS > 360, VENTO_DIRECAO_GRAUS, NULL)
            AS DIRECTION_RANGE,
        if(VENTO_RAJADA_MAX_MS < VENTO_VELOCIDADE_MS, VENTO_RAJADA_MAX_MS, NULL)
            AS GUST_BELOW_SPEED,
        if(TEMP_AR_C > TEMP_MAX_C, TEMP_AR_C, NULL) AS TEMP_ABOVE_MAX,
        if(TEMP_AR_C < TEMP_MIN_C, TEMP_AR_C, NULL) AS TEMP_BELOW_MIN,
        if(TEMP_ORVALHO_C > TEMP_AR_C, TEMP_ORVALHO_C, NULL) AS DEW_ABOVE_TEMP
    FROM ({READINGS_WITHOUT_SENTINELS})
)
SELECT file_id, line_no, rule_name, station, "DATA", observed
FROM checked UNPIVOT (observed FOR rule_name IN (NEGATIVE_RAIN, HUMIDITY_RANGE, DIRECTION_RANGE,
    GUST_BELOW_SPEED, TEMP_ABOVE_MAX, TEMP_BELOW_MIN, DEW_ABOVE_TEMP))
"""

WEATHER_SENTINEL_IMPACT = f"""
WITH lines AS (
    SELECT station, {parse_year_first_date("data")} AS day, {number("temp_ar_c")} AS value
    FROM weather_readings
)
SELECT station, day AS "DATA", count(*) FILTER (value = -9999) AS sentinel_lines,
    {rounded(exact_mean("if(value = -9999, 0, value)"))} AS mean_as_zero,
    {rounded(exact_mean("nullif(value, -9999)"))} AS mean_as_missing,
    {temperature_band("mean_as_zero")} AS band_as_zero,
    {temperature_band("mean_as_missing")} AS band_as_missing,
    band_as_zero IS DISTINCT FROM band_as_missing AS band_changed
FROM lines WHERE day IS NOT NULL GROUP BY station, day HAVING sentinel_lines > 0
"""

WEATHER_COMPLETENESS = f"""
WITH lines AS (
    SELECT *, date_trunc('month', "DATA")::DATE AS month_start FROM ({READINGS_WITHOUT_SENTINELS})
), calendar AS (
    SELECT station,
        unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
            AS month_start
    FROM lines GROUP BY station
)
SELECT station, month_start, count(DISTINCT "DATA")::INT AS days_reported,
    (day(last_day(month_start)) - days_reported)::INT AS days_absent,
    count(DISTINCT "DATA") FILTER (PRECIPITACAO_MM IS NOT NULL)::INT AS days_with_rain_value,
    count(DISTINCT "DATA") FILTER (TEMP_AR_C IS NOT NULL)::INT AS days_with_temp,
    count(DISTINCT "DATA") FILTER (UMIDADE_RELATIVA IS NOT NULL)::INT AS days_with_humidity,
    count(DISTINCT "DATA") FILTER (VENTO_VELOCIDADE_MS IS NOT NULL)::INT AS days_with_wind
FROM calendar LEFT JOIN lines USING (station, month_start) GROUP BY station, month_start
"""

WEATHER_REDELIVERY_CHANGES = f"""
SELECT station, observed_at, lower(measure) AS measure,
    max(value) FILTER (version_no = 1) AS old_value,
    max(value) FILTER (version_no = versions) AS new_value,
    CASE WHEN old_value IS NULL THEN 'FILLED' WHEN new_value IS NULL THEN 'LOST'
        ELSE 'CORRECTED' END AS change_kind
FROM ({READING_VERSIONS}) UNPIVOT (value FOR measure IN ({_MEASURES}))
GROUP BY 1, 2, 3 HAVING old_value IS DISTINCT FROM new_value
"""

WEATHER_SENSOR_OUTAGES = f"""
WITH series AS (
    SELECT station, lower(sensor) AS measure, observed_at, value,
        count(value) OVER along AS run, lead(observed_at) OVER along AS next_at
    FROM ({CURRENT_READINGS}) UNPIVOT INCLUDE NULLS
        (value FOR sensor IN (PRECIPITACAO_MM, TEMP_AR_C, UMIDADE_RELATIVA, VENTO_VELOCIDADE_MS))
    WINDOW along AS (PARTITION BY station, sensor ORDER BY observed_at)
)
SELECT station, measure, min(observed_at) AS first_at, max(observed_at) AS last_at,
    count(*) AS reading_count, last(next_at ORDER BY observed_at) AS recovered_at
FROM series WHERE value IS NULL GROUP BY station, measure, run HAVING reading_count >= 3
"""

TEMPERATURE_SERIES = f"""
SELECT station, observed_at, TEMP_AR_C AS temp_c,
    lag(observed_at) OVER along AS previous_at, lag(TEMP_AR_C) OVER along AS previous_c,
    lead(observed_at) OVER along AS next_at, lead(TEMP_AR_C) OVER along AS next_c
FROM ({CURRENT_READINGS}) WHERE TEMP_AR_C IS NOT NULL
WINDOW along AS (PARTITION BY station ORDER BY observed_at)
"""

WEATHER_THERMOMETER_FAULTS = f"""
WITH series AS (
    SELECT *, temp_c::DECIMAL(30, 9) - previous_c::DECIMAL(30, 9) AS over_previous,
        temp_c::DECIMAL(30, 9) - next_c::DECIMAL(30, 9) AS over_next,
        count(*) FILTER (temp_c <> previous_c) OVER (PARTITION BY station ORDER BY observed_at)
            AS run
    FROM ({TEMPERATURE_SERIES})
)
SELECT station, 'STUCK' AS fault, min(observed_at) AS first_at, max(observed_at) AS last_at,
    count(*) AS reading_count, min(temp_c) AS temp_c
FROM series GROUP BY station, run HAVING reading_count >= 6
UNION ALL
SELECT station, 'SPIKE', observed_at, observed_at, 1, temp_c FROM series
WHERE (over_previous > 10 AND over_next > 10 OR over_previous < -10 AND over_next < -10)
    AND previous_at >= observed_at - INTERVAL 12 HOUR AND next_at <= observed_at + INTERVAL 12 HOUR
"""

WEATHER_HOURLY_INTERPOLATION = f"""
WITH series AS ({TEMPERATURE_SERIES}), gaps AS (
    SELECT *, unnest(range(date_trunc('hour', observed_at), next_at, INTERVAL 1 HOUR)) AS hour_at
    FROM series WHERE next_at <= observed_at + INTERVAL 6 HOUR
)
SELECT station, observed_at AS hour_at, temp_c, false AS interpolated
FROM series WHERE minute(observed_at) = 0
UNION ALL
SELECT station, hour_at,
    temp_c + (next_c - temp_c) * (epoch(hour_at - observed_at) / epoch(next_at - observed_at)), true
FROM gaps WHERE hour_at > observed_at
"""

WEATHER_RAIN_EVENTS = f"""
WITH rainy AS (
    SELECT station, observed_at, PRECIPITACAO_MM AS rain,
        lag(observed_at) OVER (PARTITION BY station ORDER BY observed_at) AS previous_at
    FROM ({CURRENT_READINGS}) WHERE PRECIPITACAO_MM > 0
), numbered AS (
    SELECT *, count(*) FILTER (observed_at > previous_at + INTERVAL 6 HOUR)
        OVER (PARTITION BY station ORDER BY observed_at) AS event
    FROM rainy
)
SELECT station, min(observed_at) AS first_at, max(observed_at) AS last_at,
    count(*) AS reading_count, {exact_sum("rain")} AS rain_mm, max(rain) AS peak_mm,
    first(observed_at ORDER BY rain DESC, observed_at) AS peak_at
FROM numbered GROUP BY station, event
"""

WEATHER_BACKFILL_PRIOR_YEAR = f"""
WITH days AS ({STATION_DAYS})
SELECT d.station, d."DATA",
    {", ".join(f"coalesce(d.{name}, earlier.{name}) AS {name}" for name in _CARRIED)},
    {" + ".join(f"(d.{name} IS NULL AND earlier.{name} IS NOT NULL)::INT" for name in _CARRIED)}
        AS filled_count,
    {temperature_band("coalesce(d.TEMP_MEDIA_C, earlier.TEMP_MEDIA_C)")} AS CLASSIFICACAO_TEMP_MEDIA
FROM days d LEFT JOIN days earlier
    ON earlier.station = d.station AND earlier."DATA" = d."DATA" - INTERVAL 1 YEAR
"""

WEATHER_BACKFILL_NEIGHBOURS = f"""
WITH days AS ({STATION_DAYS})
SELECT gap.station, gap."DATA", count(donor.station)::INT AS donor_count,
    sum(donor.TEMP_MEDIA_C / greatest(distance_m, 1))
        / sum(1 / greatest(distance_m, 1)) FILTER (donor.station IS NOT NULL) AS estimated_temp_c
FROM days gap
LEFT JOIN ({STATION_NEAREST_NEIGHBOURS}) near ON near.station = gap.station
LEFT JOIN days donor
    ON donor.station = neighbour AND donor."DATA" = gap."DATA" AND donor.TEMP_MEDIA_C IS NOT NULL
WHERE gap.TEMP_MEDIA_C IS NULL GROUP BY 1, 2
"""

WEATHER_MONTHLY_YEAR_OVER_YEAR = f"""
WITH months AS (
    SELECT station, date_trunc('month', "DATA")::DATE AS month_start, count(*)::INT AS day_count,
        {exact_sum("PRECIPITACAO_TOTAL_MM")} AS rain_mm,
        count(*) FILTER (PRECIPITACAO_TOTAL_MM >= 1)::INT AS rainy_days,
        {exact_mean("TEMP_MEDIA_C")} AS mean_temp_c,
        max(TEMP_MAXIMA_C) AS max_temp_c, min(TEMP_MINIMA_C) AS min_temp_c
    FROM ({STATION_DAYS}) GROUP BY 1, 2
)
SELECT m.*, earlier.day_count AS prior_day_count, earlier.rain_mm AS prior_rain_mm,
    earlier.mean_temp_c AS prior_mean_temp_c
FROM months m LEFT JOIN months earlier
    ON earlier.station = m.station AND earlier.month_start = m.month_start - INTERVAL 1 YEAR
"""

WEATHER_SEASON_BANDS = f"""
SELECT station, year("DATA" + 11)::INT AS season_year, CLASSIFICACAO_ESTACAO AS season,
    count(*)::INT AS day_count,
    count(*) FILTER (CLASSIFICACAO_TEMP_MEDIA = 'MUITO_FRIO')::INT AS muito_frio,
    count(*) FILTER (CLASSIFICACAO_TEMP_MEDIA = 'FRIO')::INT AS frio,
    count(*) FILTER (CLASSIFICACAO_TEMP_MEDIA = 'AGRADAVEL')::INT AS agradavel,
    count(*) FILTER (CLASSIFICACAO_TEMP_MEDIA = 'QUENTE')::INT AS quente,
    count(*) FILTER (CLASSIFICACAO_TEMP_MEDIA = 'MUITO_QUENTE')::INT AS muito_quente,
    count(*) FILTER (CLASSIFICACAO_TEMP_MEDIA IS NULL)::INT AS no_band,
    {exact_sum("PRECIPITACAO_TOTAL_MM")} AS rain_mm
FROM ({STATION_DAYS}) GROUP BY 1, 2, 3
"""

WEATHER_ROLLING_WINDOWS = f"""
WITH days AS ({STATION_DAYS})
SELECT d.station, d."DATA",
    sum(other.PRECIPITACAO_TOTAL_MM) FILTER (d."DATA" - other."DATA" < 7) AS rain_7d_mm,
    sum(other.PRECIPITACAO_TOTAL_MM) AS rain_30d_mm,
    avg(other.TEMP_MEDIA_C) FILTER (d."DATA" - other."DATA" < 7) AS mean_temp_7d_c,
    count(*)::INT AS days_in_30d
FROM days d JOIN days other
    ON other.station = d.station AND other."DATA" BETWEEN d."DATA" - 29 AND d."DATA"
GROUP BY 1, 2
"""

WEATHER_TEMPERATURE_ANOMALIES = f"""
SELECT station, "DATA", TEMP_MEDIA_C, avg(TEMP_MEDIA_C) OVER peers AS normal_c,
    TEMP_MEDIA_C - normal_c AS anomaly_c,
    CASE WHEN count(DISTINCT TEMP_MEDIA_C) OVER peers > 1
        THEN anomaly_c / stddev_samp(TEMP_MEDIA_C) OVER peers END AS z_score
FROM ({STATION_DAYS}) WHERE TEMP_MEDIA_C IS NOT NULL
WINDOW peers AS (PARTITION BY station, month("DATA"))
"""

WEATHER_SPELLS = f"""
WITH kinds AS (
    SELECT station, "DATA" AS day, TEMP_MEDIA_C AS temp_c,
        CASE WHEN TEMP_MEDIA_C >= 24 THEN 'HOT' WHEN TEMP_MEDIA_C < 17 THEN 'COLD' END AS spell_kind
    FROM ({STATION_DAYS})
), numbered AS (
    SELECT k.*, count(*) FILTER (eve.day IS NULL) OVER (PARTITION BY k.station ORDER BY k.day)
        AS spell
    FROM kinds k LEFT JOIN kinds eve
        ON eve.station = k.station AND eve.day = k.day - 1 AND eve.spell_kind = k.spell_kind
)
SELECT station, min(day) AS first_date, max(day) AS last_date, spell_kind,
    count(*)::INT AS day_count, if(spell_kind = 'HOT', max(temp_c), min(temp_c)) AS peak_temp_c
FROM numbered GROUP BY station, spell_kind, spell HAVING day_count >= 3
"""

WEATHER_STATION_RECORDS = f"""
WITH days AS ({STATION_DAYS}), entries(station, "DATA", record_kind, record_value, sign) AS (
    SELECT station, "DATA", 'WETTEST', PRECIPITACAO_TOTAL_MM, -1 FROM days
    WHERE PRECIPITACAO_TOTAL_MM > 0
    UNION ALL SELECT station, "DATA", 'HOTTEST', TEMP_MAXIMA_C, -1 FROM days
    UNION ALL SELECT station, "DATA", 'COLDEST', TEMP_MINIMA_C, 1 FROM days
)
SELECT station, year("DATA")::INT AS record_year, record_kind,
    row_number() OVER (PARTITION BY station, year("DATA"), record_kind
        ORDER BY sign * record_value, "DATA")::INT AS record_rank,
    "DATA", record_value
FROM entries WHERE record_value IS NOT NULL QUALIFY record_rank <= 3
"""

WEATHER_DIURNAL_CYCLE = f"""
SELECT station, {season("DATA")} AS season, hour(HORA_UTC::TIME)::INT AS hour_utc,
    count(*) AS line_count, avg(TEMP_AR_C) AS mean_temp_c, avg(UMIDADE_RELATIVA) AS mean_humidity,
    avg(RADIACAO_KJ_M2) AS mean_radiation
FROM ({READINGS_WITHOUT_SENTINELS}) WHERE HORA_UTC IS NOT NULL GROUP BY 1, 2, 3
"""

WEATHER_WIND_ROSE = f"""
SELECT station,
    if(VENTO_VELOCIDADE_MS = 0, 'CALM', ['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW']
        [floor((VENTO_DIRECAO_GRAUS + 22.5) / 45)::INT % 8 + 1]) AS sector,
    count(*) AS line_count, count(*) / sum(count(*)) OVER (PARTITION BY station) AS share,
    avg(VENTO_VELOCIDADE_MS) AS mean_speed_ms
FROM ({READINGS_WITHOUT_SENTINELS})
WHERE VENTO_VELOCIDADE_MS >= 0 AND VENTO_DIRECAO_GRAUS BETWEEN 0 AND 360 GROUP BY 1, 2
"""


def _plain_decimal_sql(value: str) -> str:
    """Build SQL that formats a double in DuckDB's shortest form, without scientific notation."""
    abs_text = f"abs({value})::VARCHAR"
    digits = f"replace(split_part({abs_text}, 'e', 1), '.', '')"
    exponent = f"split_part({abs_text}, 'e', 2)::INT"
    return f"""CASE WHEN {abs_text} NOT LIKE '%e%' THEN {value}::VARCHAR
        ELSE CASE WHEN {value} < 0 THEN '-' ELSE '' END || CASE WHEN {exponent} < 0
            THEN '0.' || repeat('0', -1 - {exponent}) || {digits}
            ELSE rpad({digits}, {exponent} + 1, '0') || '.0' END END"""


def _first_invalid_measure_sql(result_template: str) -> str:
    when_clauses = (
        f"WHEN NOT {all_parseable_or_missing(number, f't.{name}')} THEN {result_template.format(name)}"
        for name in map(str.upper, STATION_MEASURES)
    )
    return f"CASE {' '.join(when_clauses)} END"


STRICT_NUMBER_CHAIN = f"""
WITH judged AS (
    SELECT file_id, line_no, {parse_year_first_date("t.data")} AS day,
        {_first_invalid_measure_sql("'{}'")} AS failed_column, {_first_invalid_measure_sql("t.{}")} AS raw_value,
        {", ".join(f"{measure(f't.{name}', '0')} AS {name}" for name in STATION_MEASURES)}
    FROM weather_readings t
)
SELECT file_id AS FILE_ID, line_no AS LINE_NO, 'QUARANTINED' AS outcome, failed_column, raw_value,
    NULL::VARCHAR AS "DATA", NULL::VARCHAR AS measures
FROM judged WHERE failed_column IS NOT NULL
UNION ALL
SELECT file_id, line_no, 'PUBLISHED', NULL, NULL, strftime(day, '%d/%m/%Y'),
    {" || ',' || ".join(f"coalesce({_plain_decimal_sql(name)}, '')" for name in STATION_MEASURES)}
FROM judged WHERE failed_column IS NULL
"""

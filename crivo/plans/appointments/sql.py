"""Brute-force reference implementations of the appointment queries in DuckDB SQL."""

from crivo.functions.sql import (
    parse_yes_no,
    clean_clinic_text,
    iso_timestamp,
    name_key,
    present,
    all_parseable_or_missing,
    season,
    standardize_sex,
    single_spaced,
    trusted_timestamp,
    upper,
    weekday,
)
from crivo.plans.weather.sql import STATION_DAYS

_IS_KEPT = all_parseable_or_missing(iso_timestamp, "scheduled_day", "appointment_day")
_RATES = """count(*) AS appointment_count, sum(no_show)::BIGINT AS no_shows,
    no_shows / appointment_count AS no_show_rate"""

CLEANED_ROWS = f"""
SELECT row_no AS ROW_NO, patient_id AS PATIENTID, appointment_id AS APPOINTMENTID,
    {clean_clinic_text("a.gender")} AS GENDER,
    {trusted_timestamp("scheduled_day")} AS SCHEDULEDDAY,
    {trusted_timestamp("appointment_day")} AS APPOINTMENTDAY,
    age AS AGE, {clean_clinic_text("a.neighbourhood")} AS NEIGHBOURHOOD, scholarship AS SCHOLARSHIP,
    hypertension AS HYPERTENSION, diabetes AS DIABETES, sms_received AS SMS_RECEIVED,
    {clean_clinic_text("a.notes")} AS NOTES,
    coalesce(({parse_yes_no("a.no_show")})::VARCHAR, {clean_clinic_text("a.no_show")}) AS NO_SHOW
FROM appointments a WHERE {_IS_KEPT}
"""

APPOINTMENTS_CLEAN = f"""
SELECT ROW_INDEX, cleaned.* EXCLUDE (ROW_NO)
FROM (SELECT row_no, row_number() OVER (ORDER BY row_no) - 1 AS ROW_INDEX FROM appointments)
JOIN ({CLEANED_ROWS}) cleaned USING (row_no)
"""

APPOINTMENTS_DECLARED_STYLE = f"""
SELECT cleaned.* REPLACE (
    {standardize_sex("a.gender")} AS GENDER,
    nullif({single_spaced(upper(present("a.neighbourhood")))}, '') AS NEIGHBOURHOOD,
    nullif({single_spaced(upper(present("a.notes")))}, '') AS NOTES,
    {parse_yes_no("a.no_show")} AS NO_SHOW)
FROM ({CLEANED_ROWS}) cleaned JOIN appointments a ON a.row_no = cleaned.ROW_NO
"""

CURRENT_APPOINTMENTS = f"""
SELECT appointment_id, row_no, count(*) OVER (PARTITION BY appointment_id) AS versions, patient_id,
    {iso_timestamp("scheduled_day")} AS scheduled_at,
    {iso_timestamp("appointment_day")}::DATE AS appointment_date,
    (appointment_date - scheduled_at::DATE)::INT AS lead_days,
    {standardize_sex("gender")} AS sex, age, {name_key("neighbourhood")} AS place,
    scholarship, hypertension, diabetes, sms_received, {parse_yes_no("a.no_show")} AS no_show
FROM appointments a WHERE scheduled_at IS NOT NULL AND appointment_date IS NOT NULL
QUALIFY row_no = max(row_no) OVER (PARTITION BY appointment_id)
"""

APPOINTMENT_CONSISTENCY_CHECKS = f"""
WITH checked AS (
    SELECT appointment_id, patient_id, appointment_date,
        lead_days < 0 AS BOOKED_AFTER_VISIT, age < 0 OR age > 120 AS AGE_RANGE,
        patient_id IS NULL AS NO_PATIENT, no_show IS NULL AS UNKNOWN_OUTCOME,
        NOT NO_PATIENT AND count(DISTINCT sex) OVER (PARTITION BY patient_id) = 2 AS SEX_CONFLICT,
        count(patient_id) OVER (PARTITION BY patient_id, appointment_date) > 1 AS SAME_DAY
    FROM ({CURRENT_APPOINTMENTS})
)
SELECT appointment_id, rule_name, patient_id, appointment_date
FROM checked UNPIVOT (is_broken FOR rule_name IN
    (BOOKED_AFTER_VISIT, AGE_RANGE, NO_PATIENT, UNKNOWN_OUTCOME, SEX_CONFLICT, SAME_DAY))
WHERE is_broken
"""

CLEANED_REGISTER = f"""
SELECT neighbourhood_id, station, {name_key("neighbourhood")} AS place FROM neighbourhoods
"""

APPOINTMENTS_WITH_WEATHER = f"""
WITH places AS (
    SELECT place, first(station ORDER BY neighbourhood_id) AS station
    FROM ({CLEANED_REGISTER}) GROUP BY place
)
SELECT appointment_id, appointment_date, place, no_show, places.station, PRECIPITACAO_TOTAL_MM,
    TEMP_MEDIA_C, {season("appointment_date")} AS CLASSIFICACAO_ESTACAO, CLASSIFICACAO_TEMP_MEDIA,
    {weekday("appointment_date")} AS DIA_SEMANA
FROM ({CURRENT_APPOINTMENTS}) LEFT JOIN places USING (place)
LEFT JOIN ({STATION_DAYS}) days ON days.station = places.station AND "DATA" = appointment_date
"""

NO_SHOW_BY_WEATHER = f"""
WITH rates AS (
    SELECT CLASSIFICACAO_ESTACAO AS season, coalesce(CLASSIFICACAO_TEMP_MEDIA, 'UNKNOWN') AS band,
        CASE WHEN PRECIPITACAO_TOTAL_MM >= 1 THEN 'RAINY' WHEN PRECIPITACAO_TOTAL_MM < 1 THEN 'DRY'
            ELSE 'UNKNOWN' END AS rain,
        {_RATES}
    FROM ({APPOINTMENTS_WITH_WEATHER}) WHERE no_show IS NOT NULL GROUP BY 1, 2, 3
)
SELECT *, no_show_rate / nullif(sum(no_shows) OVER whole / sum(appointment_count) OVER whole, 0)
    AS lift
FROM rates WINDOW whole AS (PARTITION BY season)
"""

NO_SHOW_RATES_CUBE = f"""
WITH described AS (
    SELECT no_show, coalesce(sex, 'UNKNOWN') AS of_sex,
        CASE WHEN age BETWEEN 0 AND 17 THEN '0-17' WHEN age BETWEEN 18 AND 39 THEN '18-39'
            WHEN age BETWEEN 40 AND 59 THEN '40-59' WHEN age BETWEEN 60 AND 120 THEN '60+'
            ELSE 'UNKNOWN' END AS of_age,
        CASE scholarship WHEN 1 THEN 'YES' WHEN 0 THEN 'NO' ELSE 'UNKNOWN' END AS on_welfare,
        {weekday("appointment_date")} AS on_day
    FROM ({CURRENT_APPOINTMENTS}) WHERE no_show IS NOT NULL
)
SELECT coalesce(of_sex, 'ALL') AS sex, coalesce(of_age, 'ALL') AS age_group,
    coalesce(on_welfare, 'ALL') AS welfare, coalesce(on_day, 'ALL') AS week_day, {_RATES}
FROM described GROUP BY CUBE (of_sex, of_age, on_welfare, on_day) HAVING count(*) > 0
"""

NO_SHOW_BY_LEAD_TIME = f"""
SELECT CASE WHEN lead_days = 0 THEN '0' WHEN lead_days <= 7 THEN '1-7'
        WHEN lead_days <= 30 THEN '8-30' ELSE '31+' END AS lead_band,
    CASE sms_received WHEN 1 THEN 'YES' WHEN 0 THEN 'NO' ELSE 'UNKNOWN' END AS reminded,
    {_RATES}, median(lead_days)::DOUBLE AS median_lead_days
FROM ({CURRENT_APPOINTMENTS}) WHERE no_show IS NOT NULL AND lead_days >= 0 GROUP BY 1, 2
"""

NEIGHBOURHOOD_NO_SHOW_RANKING = f"""
WITH rates AS (
    SELECT year(appointment_date)::INT AS visit_year, place, {_RATES}
    FROM ({CURRENT_APPOINTMENTS}) WHERE no_show IS NOT NULL AND place IS NOT NULL
    GROUP BY 1, 2 HAVING count(*) >= 30
)
SELECT *, rank() OVER (PARTITION BY visit_year ORDER BY no_show_rate DESC) AS rate_rank FROM rates
"""

PATIENT_HISTORY = f"""
WITH visits AS ({CURRENT_APPOINTMENTS})
SELECT a.appointment_id, a.patient_id, count(past.no_show) AS prior_appointments,
    count(*) FILTER (past.no_show = 1) AS prior_no_shows,
    count(*) FILTER (past.no_show = 1 AND a.scheduled_at::DATE - past.appointment_date <= 90)
        AS recent_no_shows,
    min(a.scheduled_at::DATE - past.appointment_date) FILTER (past.no_show = 0)::INT
        AS days_since_attended
FROM visits a LEFT JOIN visits past
    ON past.patient_id = a.patient_id AND past.appointment_id <> a.appointment_id
    AND past.appointment_date < a.scheduled_at::DATE
GROUP BY 1, 2
"""

NO_SHOW_REBOOKING = f"""
WITH visits AS ({CURRENT_APPOINTMENTS})
SELECT a.appointment_id, a.patient_id, a.appointment_date,
    later.appointment_id AS next_appointment_id,
    (later.scheduled_at::DATE - a.appointment_date)::INT AS days_to_rebook,
    later.no_show AS next_no_show
FROM visits a LEFT JOIN visits later
    ON later.patient_id = a.patient_id AND later.appointment_id <> a.appointment_id
    AND later.scheduled_at >= a.appointment_date
WHERE a.no_show = 1 AND a.patient_id IS NOT NULL
QUALIFY row_number() OVER
    (PARTITION BY a.appointment_id ORDER BY later.scheduled_at, later.appointment_id) = 1
"""

APPOINTMENT_BACKLOG = f"""
WITH visits AS (
    SELECT place, scheduled_at::DATE AS booked_on, appointment_date AS due_on
    FROM ({CURRENT_APPOINTMENTS}) WHERE lead_days >= 0
), calendar(place, calendar_date) AS (
    SELECT place, booked_on FROM visits UNION SELECT place, due_on FROM visits
)
SELECT place, calendar_date, count(*) FILTER (booked_on = calendar_date) AS booked,
    count(*) FILTER (due_on = calendar_date) AS due,
    count(*) FILTER (booked_on <= calendar_date AND due_on > calendar_date) AS waiting
FROM calendar JOIN visits USING (place) GROUP BY 1, 2
"""

NEIGHBOURHOOD_NAME_REPAIR = f"""
WITH register AS MATERIALIZED ({CLEANED_REGISTER}), typed AS MATERIALIZED (
    SELECT {name_key("neighbourhood")} AS place, count(*) AS row_count FROM appointments GROUP BY 1
)
SELECT typed.place, row_count, neighbourhood_id, register.place AS matched_place,
    levenshtein(typed.place, register.place)::INT AS edit_distance
FROM typed LEFT JOIN register ON levenshtein(typed.place, register.place) <= 2
WHERE typed.place IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY typed.place ORDER BY edit_distance, neighbourhood_id) = 1
    AND edit_distance IS DISTINCT FROM 0
"""

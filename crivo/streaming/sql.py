"""DuckDB reference queries for each streaming job's output after all input is processed."""

from crivo.functions.sql import exact_sum
from crivo.plans.salon.sql import TYPED_CANCELLATIONS, TYPED_NO_SHOWS
from crivo.plans.weather.sql import READINGS_WITHOUT_SENTINELS

TIMED_READINGS = f"""
SELECT *, "DATA" + HORA_UTC::TIME AS observed_at
FROM ({READINGS_WITHOUT_SENTINELS}) WHERE HORA_UTC IS NOT NULL
"""

STREAM_STATION_LATEST = f"""
WITH board AS (
    SELECT station, max(observed_at) AS last_at,
        last(TEMP_AR_C ORDER BY observed_at, file_id, line_no) AS temp_c, count(*) AS line_count
    FROM ({TIMED_READINGS}) WHERE TEMP_AR_C IS NOT NULL GROUP BY station
)
SELECT *, last_at < max(last_at) OVER () - INTERVAL 24 HOUR AS silent FROM board
"""

STREAM_RAIN_ALERTS = f"""
WITH rainy AS (
    SELECT DISTINCT station, observed_at, PRECIPITACAO_MM AS rain
    FROM ({TIMED_READINGS}) WHERE PRECIPITACAO_MM > 0
), windowed AS (
    SELECT *, time_bucket(INTERVAL 6 HOUR, observed_at) - to_hours(unnest([0, 6, 12, 18]))
        AS window_start
    FROM rainy
)
SELECT station, window_start, window_start + INTERVAL 24 HOUR AS window_end,
    {exact_sum("rain")} AS rain_mm, count(*) AS reading_count
FROM windowed GROUP BY station, window_start HAVING rain_mm >= 50
"""

STREAM_CANCEL_NO_SHOW_MATCH = f"""
SELECT row_no, salon_id, code, service, booking_date,
    (booking_date - cancel_date)::INT AS notice_days
FROM ({TYPED_CANCELLATIONS}) cancelled
SEMI JOIN ({TYPED_NO_SHOWS}) absent USING (salon_id, code, service, booking_date)
WHERE cancel_date <= booking_date AND code <> 'AVULSO'
"""

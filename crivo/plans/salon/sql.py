"""Brute-force DuckDB reference SQL for the salon queries."""

from crivo.functions.sql import (
    exact_sum,
    folded,
    month_first,
    present,
    all_parseable_or_missing,
    salon_key,
    clean_salon_text,
    single_spaced,
    trusted_date,
    upper,
)
from crivo.plans.weather.sql import STATION_DAYS

_IS_KEPT = all_parseable_or_missing(month_first, "c.cancel_date", "c.booking_date")


def _clean_text_with_nan_sql(name: str) -> str:
    filled = f"coalesce({present(f'n.{name}')}, 'nan')"
    return f"{folded(upper(filled))} AS {name}"


def _clean_company_name_sql(name: str) -> str:
    return f"coalesce({single_spaced(salon_key(f'p.{name}'))}, 'UNKNOWN') AS {name}"


CANCELLATIONS_CLEAN = f"""
SELECT ROW_INDEX, salon_id AS SALON, {trusted_date("c.cancel_date")} AS CANCEL_DATE,
    {clean_salon_text("c.code")} AS CODE, {clean_salon_text("c.service")} AS SERVICE,
    {clean_salon_text("c.staff")} AS STAFF, {trusted_date("c.booking_date")} AS BOOKING_DATE,
    {clean_salon_text("c.canceled_by")} AS CANCELED_BY, days AS DAYS
FROM (SELECT *, row_number() OVER (ORDER BY row_no) - 1 AS ROW_INDEX FROM salon_cancellations) c
WHERE {_IS_KEPT}
"""

NO_SHOWS_CLEAN = f"""
SELECT salon_id AS SALON, {trusted_date("no_show_date")} AS "DATE", {clean_salon_text("n.code")} AS CODE,
    {clean_salon_text("n.service")} AS SERVICE, {clean_salon_text("n.staff")} AS STAFF
FROM salon_no_shows n WHERE {all_parseable_or_missing(month_first, "no_show_date")}
"""

LISTINGS_CLEAN = f"""
WITH listed AS (
    SELECT 'SERVICE' AS KIND, * FROM salon_services
    UNION ALL BY NAME SELECT 'PRODUCT' AS KIND, * FROM salon_products
)
SELECT KIND, salon_id AS SALON, is_active AS ISACTIVE, {clean_salon_text("listed.code")} AS CODE,
    {clean_salon_text("listed.description")} AS DESCRIPTION, {clean_salon_text("listed.category")} AS CATEGORY,
    price AS PRICE, cost AS COST
FROM listed
"""

TEXT_NULLS_AS_NAN = f"""
SELECT salon_id, {_clean_text_with_nan_sql("code")}, {_clean_text_with_nan_sql("service")}, {_clean_text_with_nan_sql("staff")}
FROM salon_no_shows n
"""

TYPED_CANCELLATIONS = f"""
SELECT row_no, salon_id, days, {month_first("c.cancel_date")} AS cancel_date,
    {month_first("c.booking_date")} AS booking_date, {salon_key("c.code")} AS code,
    {salon_key("c.service")} AS service, {salon_key("c.staff")} AS staff,
    {salon_key("c.canceled_by")} AS canceled_by
FROM salon_cancellations c WHERE {_IS_KEPT}
"""

TYPED_NO_SHOWS = f"""
SELECT salon_id, {month_first("no_show_date")} AS booking_date, {salon_key("n.code")} AS code,
    {salon_key("n.service")} AS service
FROM salon_no_shows n
"""

CANCELLATION_DAYS_AUDIT = f"""
SELECT row_no, salon_id, days AS recorded_days, (booking_date - cancel_date)::INT AS computed_days,
    CASE WHEN days IS NULL THEN 'MISSING' WHEN days <> computed_days THEN 'MISMATCH'
        WHEN days < 0 THEN 'NEGATIVE' END AS finding
FROM ({TYPED_CANCELLATIONS}) WHERE computed_days IS NOT NULL AND finding IS NOT NULL
"""

CANCELLATION_NOTICE_BY_STAFF = f"""
SELECT salon_id, coalesce(c.staff, 'UNKNOWN') AS staff, count(*) AS cancellations,
    count(*) FILTER (days = 0) AS same_day, count(*) FILTER (days < 0) AS after_the_day,
    median(days)::DOUBLE AS median_days, count(*) FILTER (c.staff = canceled_by) AS entered_by_self
FROM ({TYPED_CANCELLATIONS}) c GROUP BY 1, 2
"""

SALON_MISSED_BOOKINGS = f"""
SELECT salon_id, coalesce(entry.code, 'UNKNOWN') AS code,
    coalesce(entry.service, 'UNKNOWN') AS service, booking_date,
    count(row_no) AS cancellations, count(*) - count(row_no) AS no_shows,
    CASE WHEN no_shows = 0 THEN 'CANCELLED' WHEN cancellations = 0 THEN 'NO_SHOW' ELSE 'BOTH' END
        AS outcome,
    (booking_date - min(cancel_date))::INT AS notice_days
FROM ({TYPED_CANCELLATIONS} UNION ALL BY NAME {TYPED_NO_SHOWS}) entry
WHERE booking_date IS NOT NULL GROUP BY 1, 2, 3, 4
"""

SALON_LOST_REVENUE = f"""
WITH prices AS (
    SELECT {salon_key("code")} AS service, {salon_key("s.category")} AS category, price
    FROM salon_services s
    QUALIFY row_number() OVER (PARTITION BY service ORDER BY price DESC NULLS LAST, code) = 1
)
SELECT salon_id, date_trunc('month', booking_date)::DATE AS month_start,
    coalesce(prices.category, 'UNKNOWN') AS category, count(*) AS lost_bookings,
    count(*) FILTER (price IS NULL OR price = 0) AS unpriced,
    coalesce(sum(price), 0)::BIGINT AS lost_revenue
FROM ({SALON_MISSED_BOOKINGS}) LEFT JOIN prices USING (service)
WHERE outcome IN ('NO_SHOW', 'BOTH') OR notice_days <= 0 GROUP BY 1, 2, 3
"""

SALON_CLIENT_RELIABILITY = f"""
WITH days AS (
    SELECT salon_id, code, booking_date, bool_or(no_shows > 0) AS stayed_away
    FROM ({SALON_MISSED_BOOKINGS}) WHERE code NOT IN ('UNKNOWN', 'AVULSO') GROUP BY 1, 2, 3
), counted AS (
    SELECT d.*, count(*) AS ahead FROM days d JOIN days other USING (salon_id, code)
    WHERE other.booking_date - d.booking_date BETWEEN 0 AND 89 GROUP BY ALL
)
SELECT salon_id, code, count(*) AS missed_days, count(*) FILTER (stayed_away) AS no_show_days,
    min(booking_date) AS first_date, max(booking_date) AS last_date, max(ahead) AS most_in_90_days
FROM counted GROUP BY 1, 2 HAVING missed_days >= 2
"""

SALON_MISSES_BY_WEATHER = f"""
SELECT DIA_SEMANA AS week_day, coalesce(CLASSIFICACAO_TEMP_MEDIA, 'UNKNOWN') AS band,
    if(PRECIPITACAO_TOTAL_MM >= 1, 'RAINY', 'DRY') AS rain,
    count(DISTINCT (salons.salon_id, "DATA")) AS salon_days,
    count(*) FILTER (outcome = 'CANCELLED') AS cancelled,
    count(*) FILTER (outcome <> 'CANCELLED') AS no_shows,
    count(outcome) / salon_days AS misses_per_day
FROM salons JOIN ({STATION_DAYS}) USING (station)
LEFT JOIN ({SALON_MISSED_BOOKINGS}) missed
    ON missed.salon_id = salons.salon_id AND booking_date = "DATA"
GROUP BY 1, 2, 3
"""

PRODUCT_REORDER_LIST = f"""
SELECT salon_id, {_clean_company_name_sql("supplier")}, count(*) AS product_count,
    sum(maximum::BIGINT - on_hand)::BIGINT AS units,
    {exact_sum("(maximum::BIGINT - on_hand) * cost")} AS order_cost
FROM (SELECT DISTINCT * FROM salon_products) p
WHERE is_active AND on_hand < minimum AND on_hand < maximum GROUP BY 1, 2
"""

PRODUCT_STOCK_VALUE = f"""
WITH stock AS (
    SELECT {_clean_company_name_sql("supplier")}, {_clean_company_name_sql("brand")}, on_hand * cost AS worth, cog, ytd
    FROM (SELECT DISTINCT * FROM salon_products) p
)
SELECT coalesce(stock.supplier, '(all)') AS supplier, coalesce(stock.brand, '(all)') AS brand,
    count(*) AS product_count, {exact_sum("worth")} AS stock_value,
    {exact_sum("cog")} AS book_value, {exact_sum("ytd")} AS ytd_sales,
    count(*) FILTER (abs(cog - worth) > 0.0005) AS mismatches
FROM stock GROUP BY ROLLUP (stock.supplier, stock.brand) HAVING count(*) > 0
"""

"""Brute-force DuckDB reference SQL for the station queries."""

from crivo.functions.sql import folded, number

DESCRIBED_FILES = f"""
WITH lines AS (
    SELECT file_id, unnest(preamble) AS line, generate_subscripts(preamble, 1) AS place
    FROM weather_files
), entries AS (
    SELECT file_id, place,
        trim(upper({folded("split_part(line, ':;', 1)")}), ' ') AS label,
        trim(substr(line, strpos(line, ':;') + 2), ' ') AS value
    FROM lines WHERE contains(line, ':;')
), found AS (
    SELECT file_id,
        arg_min(value, place) FILTER (label = 'ESTACAO') AS station_name,
        arg_min(value, place) FILTER (label = 'LATITUDE') AS north,
        arg_min(value, place) FILTER (label = 'LONGITUDE') AS east,
        arg_min(value, place) FILTER (label = 'ALTITUDE') AS height
    FROM entries GROUP BY file_id
)
SELECT station, received_at, file_id, nullif(station_name, '') AS station_name,
    {number("north")} AS latitude, {number("east")} AS longitude, {number("height")} AS altitude
FROM weather_files LEFT JOIN found USING (file_id)
"""

STATION_CATALOG = f"""
SELECT station, station_name, latitude, longitude, altitude,
    count(*) OVER (PARTITION BY station) AS file_count
FROM ({DESCRIBED_FILES})
QUALIFY row_number() OVER (PARTITION BY station ORDER BY received_at DESC, file_id DESC) = 1
"""

STATION_HISTORY = f"""
WITH marked AS (
    SELECT *, (station_name, latitude, longitude, altitude) IS DISTINCT FROM
        lag((station_name, latitude, longitude, altitude)) OVER arrival AS changed
    FROM ({DESCRIBED_FILES})
    WINDOW arrival AS (PARTITION BY station ORDER BY received_at, file_id)
), numbered AS (
    SELECT *, sum(changed::INT) OVER arrival::INT AS version_no FROM marked
    WINDOW arrival AS (PARTITION BY station ORDER BY received_at, file_id)
)
SELECT station, version_no, station_name, latitude, longitude, altitude,
    min(received_at) AS valid_from,
    lead(min(received_at)) OVER (PARTITION BY station ORDER BY version_no) AS valid_to,
    count(*) AS file_count
FROM numbered GROUP BY 1, 2, 3, 4, 5, 6
"""

STATION_DISTANCES = f"""
WITH located AS (
    SELECT station, radians(latitude) AS north, radians(longitude) AS east
    FROM ({STATION_CATALOG}) WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
)
SELECT a.station, b.station AS neighbour,
    round(2 * 6371000 * asin(least(1, sqrt(pow(sin((b.north - a.north) / 2), 2)
        + cos(a.north) * cos(b.north) * pow(sin((b.east - a.east) / 2), 2)))))::BIGINT AS distance_m
FROM located a JOIN located b ON a.station <> b.station
"""

STATION_NEAREST_NEIGHBOURS = f"""
SELECT station,
    row_number() OVER (PARTITION BY station ORDER BY distance_m, neighbour)::INT AS neighbour_rank,
    neighbour, distance_m
FROM ({STATION_DISTANCES}) QUALIFY neighbour_rank <= 3
"""

STATION_LOCALITIES = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT * FROM ({STATION_DISTANCES}) WHERE distance_m <= 10000
), reached(station, other) AS (
    SELECT station, station FROM weather_files
    UNION
    SELECT reached.station, links.neighbour FROM reached JOIN links ON links.station = other
)
SELECT station, min(other) AS locality, count(*) AS station_count FROM reached GROUP BY station
"""

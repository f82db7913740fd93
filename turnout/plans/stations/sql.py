"""DuckDB SQL equivalents of the station jobs."""

from turnout.plans.sql import VALID_POINT_CONDITION, WITH_SOURCES, quantile_sql

NEAREST_STATION_RESPONSE = f"""{WITH_SOURCES},
sites AS (SELECT fire_station, longitude AS x, latitude AS y FROM sf_stations WHERE {VALID_POINT_CONDITION}),
assigned AS (
    FROM (FROM sf WHERE usable AND response_s > 0), LATERAL (
        SELECT fire_station, 2 * 6371 * asin(sqrt(least(1,
            sin(radians(latitude - y) / 2) ** 2
            + cos(radians(latitude)) * cos(radians(y)) * sin(radians(longitude - x) / 2) ** 2
        ))) AS km
        FROM sites ORDER BY km, fire_station LIMIT 1))
SELECT fire_station, floor(km / 0.5)::INT AS band, count(*) AS incident_count,
    avg(km) AS mean_distance_km, {quantile_sql("response_s", 1, 2)} AS median_response_s,
    count(*) FILTER (station_area != fire_station) AS other_area_count
FROM assigned GROUP BY fire_station, band
"""

STATION_CLOSURE_IMPACT = f"""{WITH_SOURCES},
sites AS (SELECT fire_station, longitude AS x, latitude AS y FROM sf_stations WHERE {VALID_POINT_CONDITION}),
ranked AS (
    SELECT (SELECT list_sort(list(struct_pack(
                km := sqrt((88 * (longitude - x)) ** 2 + (111 * (latitude - y)) ** 2),
                number := fire_station)))
            FROM sites) AS near
    FROM sf WHERE usable)
SELECT near[1].number AS fire_station, near[2].number AS backup_station,
    count(*) AS incident_count, avg(near[1].km) AS mean_distance_km,
    avg(near[2].km - near[1].km) AS mean_extra_km
FROM ranked WHERE near[1].km <= 10 GROUP BY ALL
"""

CONCURRENT_LOAD_RESPONSE = f"""{WITH_SOURCES},
used AS (
    FROM nyc WHERE zipcode != '99999' AND response_s > 0 AND handling_s >= 0
        AND response_s + handling_s <= 86400),
loaded AS (
    SELECT zipcode, response_s,
        (SELECT count(*) FROM used o
         WHERE o.zipcode = u.zipcode AND o.alarm_ts < u.alarm_ts AND o.cleared_ts > u.alarm_ts)
            AS open_incidents
    FROM used u)
SELECT zipcode, open_incidents, count(*) AS incident_count, avg(response_s) AS mean_response_s
FROM loaded GROUP BY zipcode, open_incidents
"""

STATION_BUSY_TIME = f"""{WITH_SOURCES},
spans AS (
    SELECT DISTINCT fire_station, alarm_ts, cleared_ts
    FROM sf JOIN sf_stations ON fire_station = station_area
    WHERE date_diff('second', alarm_ts, cleared_ts) BETWEEN 1 AND 86400),
steps AS (
    SELECT fire_station, alarm_ts AS ts, 1 AS change FROM spans
    UNION ALL SELECT fire_station, cleared_ts, -1 FROM spans
    UNION ALL SELECT fire_station, date_trunc('month', cleared_ts), 0 FROM spans),
levels AS (
    SELECT fire_station, ts, lead(ts) OVER sweep AS next_ts, sum(sum(change)) OVER sweep AS level
    FROM steps GROUP BY fire_station, ts WINDOW sweep AS (PARTITION BY fire_station ORDER BY ts))
SELECT fire_station, date_trunc('month', ts)::DATE AS month_start,
    sum(date_diff('second', ts, next_ts))::BIGINT AS busy_s, max(level)::BIGINT AS peak_open
FROM levels WHERE level > 0 GROUP BY fire_station, month_start
"""

INCIDENT_TYPE_DURATIONS = f"""{WITH_SOURCES},
types AS (
    SELECT regexp_replace(incident_type, '^[0-9]+ - ', '') AS incident_type,
        count(*) AS incident_count, {quantile_sql("response_s", 1, 2)} AS median_response_s,
        {quantile_sql("handling_s", 1, 2)} AS median_handling_s,
        sum(greatest(coalesce(units, 0), 0)::DOUBLE * handling_s) / 3600 AS unit_hours
    FROM positive WHERE city = 'nyc' GROUP BY 1)
SELECT *, unit_hours / nullif(sum(unit_hours) OVER (), 0) AS unit_hour_share FROM types
"""

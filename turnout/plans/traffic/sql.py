"""DuckDB SQL equivalents of the traffic jobs."""

from turnout.plans.sql import WITH_SOURCES, quantile_sql

TRAFFIC_COUNTER_GAPS = f"""{WITH_SOURCES}
SELECT request_id, segment_id, direction,
    lag(reading_ts) OVER (PARTITION BY request_id, segment_id, direction ORDER BY reading_ts)
        AS last_before,
    reading_ts AS first_after, date_diff('minute', last_before, reading_ts) - 15 AS missing_minutes
FROM readings WHERE request_id IS NOT NULL AND segment_id IS NOT NULL AND direction IS NOT NULL
QUALIFY missing_minutes > 0
"""

TRAFFIC_COUNTER_DEAD_SPELLS = f"""{WITH_SOURCES},
zeros AS (
    SELECT request_id, segment_id, direction, reading_ts,
        reading_ts - lag(reading_ts) OVER (
            PARTITION BY request_id, segment_id, direction ORDER BY reading_ts) AS pause
    FROM readings
    WHERE vol = 0 AND request_id IS NOT NULL AND segment_id IS NOT NULL AND direction IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 15 MINUTE) OVER (
        PARTITION BY request_id, segment_id, direction ORDER BY reading_ts) AS spell
    FROM zeros)
SELECT request_id, segment_id, direction, min(reading_ts) AS start_ts,
    max(reading_ts) + INTERVAL 15 MINUTE AS end_ts,
    date_diff('minute', start_ts, end_ts) AS dead_minutes
FROM numbered GROUP BY request_id, segment_id, direction, spell HAVING dead_minutes >= 60
"""

TRAFFIC_NORMALISED_TREND = f"""{WITH_SOURCES},
once AS (
    SELECT borough, year, segment_id, direction, reading_ts, max(vol) AS vol
    FROM readings JOIN boroughs USING (borough)
    WHERE year BETWEEN 2013 AND 2023 AND segment_id IS NOT NULL AND direction IS NOT NULL
    GROUP BY ALL),
lanes AS (SELECT borough, year, segment_id, direction, avg(vol) AS vol FROM once GROUP BY ALL)
SELECT * FROM (
    SELECT borough, year, count(*) AS reading_count, count(DISTINCT segment_id) AS segment_count,
        avg(vol) AS mean_volume
    FROM once GROUP BY ALL)
JOIN (SELECT borough, year, avg(vol) AS balanced_volume FROM lanes GROUP BY ALL)
    USING (borough, year)
"""

TRAFFIC_RESPONSE_CORRELATION = f"""{WITH_SOURCES}
SELECT borough, count(*) AS year_count,
    CASE WHEN count(*) >= 3 THEN nullif(corr(response, total), 'NaN') END AS total_correlation,
    CASE WHEN count(*) >= 3 THEN nullif(corr(response, mean), 'NaN') END AS per_reading_correlation
FROM (SELECT borough, year, avg(response_s) AS response FROM kept GROUP BY ALL)
JOIN (SELECT boro AS borough, yr AS year, sum(vol) AS total, avg(vol) AS mean
      FROM traffic_counts WHERE vol IS NOT NULL GROUP BY ALL) USING (borough, year)
GROUP BY borough
"""

RESPONSE_HOUR_OF_WEEK = f"""{WITH_SOURCES},
hours AS (
    SELECT borough, (slot // 24 + 1)::INT AS weekday, (slot % 24)::INT AS hour
    FROM (SELECT borough, unnest(range(168)) AS slot FROM boroughs))
SELECT hours.*, coalesce(c.n, 0) AS incident_count, c.mean AS mean_response_s,
    coalesce(r.n, 0) AS reading_count, r.mean AS mean_volume
FROM hours
LEFT JOIN (SELECT borough, isodow(alarm_ts) AS weekday, hour(alarm_ts) AS hour, count(*) AS n,
               avg(response_s) AS mean
           FROM kept GROUP BY ALL) c USING (borough, weekday, hour)
LEFT JOIN (SELECT borough, isodow(reading_ts) AS weekday, hour(reading_ts) AS hour, count(*) AS n,
               avg(vol) AS mean
           FROM readings WHERE year BETWEEN 2013 AND 2023 GROUP BY ALL) r
    USING (borough, weekday, hour)
"""

INCIDENT_TRAFFIC_AT_ALARM = f"""{WITH_SOURCES},
times AS (SELECT borough, reading_ts, count(*) AS n, avg(vol) AS mean FROM readings GROUP BY ALL),
latest AS (
    SELECT i.*, t.reading_ts, n, mean, t.reading_ts >= alarm_ts - INTERVAL 1 HOUR AS fresh
    FROM (FROM nyc WHERE borough IS NOT NULL AND alarm_ts IS NOT NULL) i
    ASOF LEFT JOIN times t ON t.borough = i.borough AND t.reading_ts <= i.alarm_ts)
SELECT incident_id, borough, alarm_ts, response_s, if(fresh, reading_ts, NULL) AS reading_ts,
    if(fresh, n, 0) AS reading_count, if(fresh, mean, NULL) AS mean_volume
FROM latest
"""

_SERIES_KEYS = "request_id, segment_id, direction"

TRAFFIC_SERIES_REPAIR = f"""{WITH_SOURCES},
slots AS (
    SELECT {_SERIES_KEYS}, floor(epoch(reading_ts) / 900)::BIGINT AS slot, max(vol) AS measured_volume
    FROM readings WHERE request_id IS NOT NULL AND segment_id IS NOT NULL AND direction IS NOT NULL
    GROUP BY ALL),
medians AS (
    SELECT {_SERIES_KEYS}, {quantile_sql("measured_volume", 1, 2)} AS usual
    FROM slots WHERE measured_volume > 0 GROUP BY ALL),
runs AS (
    SELECT *,
        slot - row_number() OVER (PARTITION BY {_SERIES_KEYS}, measured_volume ORDER BY slot) AS run
    FROM slots),
judged AS (
    SELECT *, CASE
        WHEN measured_volume = 0
         AND count(*) OVER (PARTITION BY {_SERIES_KEYS}, measured_volume, run) >= 4 THEN 'dead'
        WHEN measured_volume > 10 * usual::HUGEINT THEN 'spike' ELSE 'good' END AS status
    FROM runs LEFT JOIN medians USING ({_SERIES_KEYS})),
good AS (
    SELECT {_SERIES_KEYS}, slot AS start, measured_volume AS level,
        lead(slot) OVER along - slot AS steps,
        lead(measured_volume) OVER along - measured_volume AS rise
    FROM judged WHERE status = 'good' WINDOW along AS (PARTITION BY {_SERIES_KEYS} ORDER BY slot))
SELECT {_SERIES_KEYS}, make_timestamp(slot * 900000000) AS slot_ts, coalesce(status, 'gap') AS status,
    measured_volume, level + coalesce(rise::DOUBLE * (slot - start) / steps, 0) AS volume
FROM (SELECT *, start + unnest(range(IF(steps <= 12, steps, 1))) AS slot FROM good)
LEFT JOIN judged USING ({_SERIES_KEYS}, slot)
"""

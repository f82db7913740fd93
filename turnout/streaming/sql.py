"""DuckDB reference queries for each streaming job's output after all input is processed."""

from turnout.plans.loads.sql import WITH_LINES, field
from turnout.plans.sql import (
    DURATION_STATISTICS,
    WITH_SOURCES,
    outlier_bounds_sql,
    nyc_timestamp_sql,
)

STREAM_CSV_FOLDER_INGEST = f"""{WITH_LINES}
SELECT file_name, count(*) FILTER (status = 'ok') AS accepted_count,
    count(*) FILTER (status != 'ok') AS rejected_count,
    min({nyc_timestamp_sql(field("INCIDENT_DATE_TIME"))}) AS first_alarm_ts,
    max({nyc_timestamp_sql(field("INCIDENT_DATE_TIME"))}) AS last_alarm_ts
FROM (SELECT DISTINCT file_name FROM export_lines) LEFT JOIN lines USING (file_name)
GROUP BY file_name
"""

STREAM_ZIP_RESPONSE = f"""{WITH_SOURCES}
SELECT zipcode, {DURATION_STATISTICS}, count(incident_id) AS incident_count,
    (SELECT nullif(count(*), 0) FROM nyc_firehouses WHERE postcode = zipcode) AS station_count,
    count(incident_id) >= 1000 AS reportable
FROM nyc WHERE zipcode IS NOT NULL AND response_s IS NOT NULL AND handling_s IS NOT NULL
GROUP BY zipcode
"""

STREAM_BOROUGH_WINDOWS = f"""{WITH_SOURCES},
windowed AS (
    SELECT *, date_trunc('hour', alarm_ts) - to_hours(unnest([0, 1])) AS window_start
    FROM nyc WHERE borough IS NOT NULL AND alarm_ts IS NOT NULL)
SELECT borough, window_start, count(*) AS incident_count,
    count(*) FILTER (severity = 'Critical Alarm') AS critical_count,
    avg(response_s) FILTER (response_s > 0) AS mean_response_s,
    max(response_s) FILTER (response_s > 0) AS max_response_s
FROM windowed GROUP BY borough, window_start
"""

STREAM_INCIDENT_TRAFFIC_JOIN = f"""{WITH_SOURCES}
SELECT * FROM (
    SELECT borough, date_trunc('hour', alarm_ts) AS hour_start, count(*) AS incident_count,
        avg(response_s) AS mean_response_s
    FROM nyc WHERE response_s > 0 GROUP BY ALL)
JOIN (
    SELECT borough, date_trunc('hour', reading_ts) AS hour_start, count(*) AS reading_count,
        avg(vol) AS mean_volume
    FROM readings GROUP BY ALL) USING (borough, hour_start)
"""

STREAM_INCIDENT_DEDUP = """
SELECT incident_number AS incident_id, alarm_dttm, arrival_dttm, close_dttm, zipcode
FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM sf_incidents)
"""

STREAM_SLOW_RESPONSE_ALERTS = f"""{WITH_SOURCES},
history AS (FROM nyc WHERE response_s IS NOT NULL AND year < 2023)
SELECT incident_id, n.zipcode, alarm_ts, response_s, coalesce(z.upper_s, c.upper_s) AS upper_s,
    if(z.upper_s IS NULL, 'city', 'zip') AS fence_source
FROM nyc n
JOIN {outlier_bounds_sql("history", "response_s", "city")} c USING (city)
LEFT JOIN {outlier_bounds_sql("history", "response_s", "zipcode")} z
    ON z.zipcode = n.zipcode AND z.value_count >= 30
WHERE year >= 2023 AND response_s > coalesce(z.upper_s, c.upper_s)
"""

STREAM_TRAFFIC_TOTALS = f"""{WITH_SOURCES}
SELECT borough, reading_ts::DATE AS reading_date, count(*) AS reading_count,
    sum(vol)::BIGINT AS traffic_volume, max(vol) AS peak_volume
FROM (SELECT borough, request_id, segment_id, direction, reading_ts, max(vol) AS vol
      FROM readings JOIN boroughs USING (borough) GROUP BY ALL)
GROUP BY ALL
"""

STREAM_FIRE_BOX_EPISODES = f"""{WITH_SOURCES},
marked AS (
    SELECT *,
        date_diff('second', lag(alarm_ts) OVER (PARTITION BY fire_box ORDER BY alarm_ts), alarm_ts)
            AS gap
    FROM nyc WHERE incident_id IS NOT NULL AND fire_box IS NOT NULL AND alarm_ts IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY fire_box ORDER BY alarm_ts) AS episode
    FROM marked)
SELECT fire_box, min(alarm_ts) AS first_alarm_ts, max(alarm_ts) AS last_alarm_ts,
    count(DISTINCT incident_id) AS incident_count,
    bool_or(severity = 'Critical Alarm') AS any_critical
FROM numbered GROUP BY fire_box, episode HAVING count(DISTINCT incident_id) >= 2
"""

"""DuckDB SQL equivalents of the individual pipeline steps."""

from turnout.functions.labels import BOROUGH_LABELS, BOROUGHS
from turnout.plans.borough.sql import SEVERITY_COLUMNS, YEARLY_TRAFFIC_REPORT
from turnout.plans.quality.sql import column_profile_sql
from turnout.plans.sql import (
    DURATION_STATISTICS,
    RESPONSE_STATISTICS,
    WITH_SOURCES,
    outlier_bounds_sql,
    to_sql_literals,
)
from turnout.plans.zips.sql import WITH_SUMMARIES
from turnout.sources.layouts import NYC_SUMMARY

TRAFFIC_CSV_EXPORT = """
SELECT request_id, boro AS borough, yr AS year, m AS month, d AS day, hh AS hour, mm AS minute,
    vol AS volume, segment_id, street, direction
FROM traffic_counts
"""

TRAFFIC_WITH_HEADERS = """
SELECT request_id AS "REQUEST_ID", boro AS "Boro", yr AS "Yr", m AS "M", d AS "D", hh AS "HH",
    mm AS "MM", vol AS "Vol", segment_id AS "SEGMENT_ID", street AS "STREET",
    direction AS "DIRECTION"
FROM traffic_counts
"""

SF_INCIDENTS_TYPED = """
SELECT incident_number AS incident_id, address, incident_date, alarm_dttm AS alarm_text,
    arrival_dttm AS arrival_text, close_dttm AS cleared_text, zipcode, station_area,
    primary_situation AS incident_type, longitude, latitude, loaded_at
FROM sf_incidents
"""

SF_INCIDENTS_WITHOUT_TIME_TEXTS = f"""
SELECT * EXCLUDE (incident_date, alarm_text, arrival_text, cleared_text) FROM ({SF_INCIDENTS_TYPED})
"""

BOROUGH_INPUT_COLUMNS = """
SELECT borough_desc AS borough_label, im_incident_key AS incident_id,
    incident_type_desc AS incident_type, highest_level_desc AS alarm_level,
    incident_date_time AS alarm_text, arrival_date_time AS arrival_text,
    last_unit_cleared_date_time AS cleared_text
FROM nyc_incidents
"""

COMPLETE_INCIDENTS = f"""
SELECT * FROM ({BOROUGH_INPUT_COLUMNS}) WHERE COLUMNS(* EXCLUDE (borough_label)) IS NOT NULL
"""

STACKED_INCIDENTS = f"""{WITH_SOURCES}
SELECT city, incident_id, incident_type, zipcode FROM incidents
"""

PARSED_TIMES = f"""{WITH_SOURCES}
SELECT city, incident_id, alarm_ts, arrival_ts, cleared_ts FROM incidents
"""

RAW_DURATIONS = f"""{WITH_SOURCES}
SELECT city, incident_id, response_s, handling_s,
    date_diff('second', alarm_ts, cleared_ts) AS total_s
FROM incidents
"""

ALARM_YEARS = f"{WITH_SOURCES} SELECT city, incident_id, year FROM incidents"

ALARM_SEVERITIES = f"{WITH_SOURCES} SELECT incident_id, alarm_level, severity FROM nyc"

PLAIN_LABELS = """
SELECT im_incident_key AS incident_id, regexp_replace(borough_desc, '^[0-9]+ - ', '') AS borough,
    regexp_replace(incident_type_desc, '^[0-9]+ - ', '') AS incident_type
FROM nyc_incidents
"""

TIMED_READINGS = f"""{WITH_SOURCES}
SELECT borough, segment_id, direction, vol AS volume, reading_ts, isodow(reading_ts)::INT AS weekday
FROM readings
"""

INCIDENTS_IN_KNOWN_BOROUGHS = f"""
SELECT im_incident_key AS incident_id, borough_desc AS borough_label
FROM nyc_incidents WHERE borough_desc IN ({to_sql_literals(BOROUGH_LABELS)})
"""

POSITIVE_DURATIONS = f"""{WITH_SOURCES}
SELECT incident_id, response_s, handling_s FROM positive WHERE city = 'sf'
"""

TRAFFIC_IN_REPORTED_YEARS = """
SELECT boro AS borough, yr AS year, vol AS volume FROM traffic_counts WHERE yr BETWEEN 2013 AND 2023
"""

SF_RESPONSES_INSIDE_FENCES = f"""{WITH_SOURCES}
SELECT incident_id, response_s, handling_s FROM once_trimmed WHERE city = 'sf'
"""

NYC_INCIDENTS_TRIMMED = f"""{WITH_SOURCES}
SELECT incident_id, zipcode, alarm_ts, response_s, handling_s, response_s + handling_s AS total_s
FROM twice_trimmed WHERE city = 'nyc'
"""

UNTRIMMED_BOROUGH_RESPONSE = f"""{WITH_SOURCES}
SELECT borough, {RESPONSE_STATISTICS} FROM eligible GROUP BY borough
"""

CITYWIDE_RESPONSE = f"{WITH_SOURCES} SELECT {RESPONSE_STATISTICS} FROM kept"

BOROUGH_SEVERITY_COLUMNS = f"""{WITH_SOURCES}
SELECT borough, {SEVERITY_COLUMNS} FROM kept GROUP BY borough
"""

ALL_ZIP_DURATIONS = f"""{WITH_SOURCES}
SELECT zipcode, {DURATION_STATISTICS}, count(incident_id) AS incident_count
FROM nyc WHERE zipcode IS NOT NULL AND response_s IS NOT NULL AND handling_s IS NOT NULL
GROUP BY zipcode
"""

FIRST_ZIP_DURATIONS = f"{ALL_ZIP_DURATIONS} ORDER BY zipcode LIMIT 20"

ZIP_TEXTS_IN_ORDER = """
SELECT zip_code AS zipcode, count(*) AS incident_count
FROM nyc_incidents GROUP BY zip_code ORDER BY zip_code NULLS FIRST
"""

BUSY_ZIPS = f"SELECT * FROM ({ZIP_TEXTS_IN_ORDER}) WHERE incident_count >= 1000"

RESPONSE_QUARTILES = f"""{WITH_SOURCES}
SELECT city, value_count, q1_s, q3_s
FROM {outlier_bounds_sql("(FROM incidents WHERE response_s IS NOT NULL)", "response_s", "city")}
"""

BOROUGH_FENCES = f"""{WITH_SOURCES} SELECT * FROM {outlier_bounds_sql("eligible", "response_s", "borough")}"""

SEGMENT_TRAFFIC = """
SELECT boro AS borough, segment_id, yr AS year, sum(vol)::BIGINT AS traffic_volume
FROM traffic_counts GROUP BY ALL
"""

_BOROUGH_COLUMNS = ", ".join(
    f"max(traffic_volume) FILTER (borough = '{borough}')"
    f" AS {borough.lower().replace(' ', '_')}_traffic_volume"
    for borough in BOROUGHS
)

TRAFFIC_BOROUGH_COLUMNS = f"""
SELECT year, {_BOROUGH_COLUMNS} FROM ({YEARLY_TRAFFIC_REPORT}) GROUP BY year
"""

YEARLY_RESPONSE_BESIDE_TRAFFIC = f"""{WITH_SOURCES}
SELECT * FROM (
    SELECT year, borough, count(*) AS incident_count, avg(response_s) AS mean_response_s
    FROM kept GROUP BY ALL)
LEFT JOIN ({YEARLY_TRAFFIC_REPORT}) USING (year, borough)
"""

STATIONS_IN_ACTIVE_ZIPS = """
SELECT postcode AS zipcode, count(*) AS station_count
FROM nyc_firehouses WHERE postcode IN (SELECT zip_code FROM nyc_incidents) GROUP BY postcode
"""

BOROUGH_CALLS_AND_STATIONS = f"""{WITH_SOURCES}
SELECT * FROM (
    SELECT borough, count(*) AS incident_count FROM nyc WHERE borough IS NOT NULL GROUP BY borough)
LEFT JOIN (SELECT borough, count(*) AS station_count FROM nyc_firehouses GROUP BY borough)
    USING (borough)
"""

SF_ZIP_CALLS_AND_STATIONS = """
SELECT * FROM (SELECT zipcode, count(*) AS incident_count FROM sf_incidents GROUP BY zipcode)
FULL JOIN (SELECT zipcode, count(*) AS station_count FROM sf_stations GROUP BY zipcode)
    USING (zipcode)
"""

SF_ZIP_CENTROIDS = f"""{WITH_SOURCES}
SELECT zipcode, avg(longitude) FILTER (usable) AS longitude,
    avg(latitude) FILTER (usable) AS latitude
FROM sf GROUP BY zipcode
"""

NYC_SUMMARY_RELOADED = f"{WITH_SUMMARIES} SELECT * FROM nyc_summary"

NYC_SUMMARY_COMPLETE = f"""{WITH_SUMMARIES}
SELECT * FROM nyc_summary WHERE incident_count IS NOT NULL AND longitude IS NOT NULL
"""

NYC_SUMMARY_ZERO_FILLED = f"""{WITH_SUMMARIES}
SELECT zipcode, coalesce(COLUMNS(* EXCLUDE (zipcode)), 0) FROM nyc_summary
"""

NYC_SUMMARY_PROFILE = f"""{WITH_SUMMARIES}
SELECT * FROM {column_profile_sql("nyc_summary", NYC_SUMMARY)}
"""

"""DuckDB SQL equivalents of the load jobs."""

from turnout.plans.sql import DURATION_STATISTICS, WITH_SOURCES, nyc_timestamp_sql

_FIELD = """("(?:[^"]|"")*"|[^",]*)"""

WITH_LINES = f"""
WITH split AS (
    SELECT *,
        CASE WHEN regexp_full_match(line_text, '{_FIELD}(,{_FIELD})*') THEN [
            if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
            FOR f IN regexp_extract_all(line_text || ',', '{_FIELD},', 1)
        ] END AS fields
    FROM export_lines),
headers AS (SELECT file_name, line_text AS header, fields AS names FROM split WHERE line_no = 1),
lines AS (
    SELECT *,
        CASE WHEN line_text = '' THEN 'blank' WHEN line_text = header THEN 'header'
             WHEN len(fields) = len(names) THEN 'ok' ELSE 'malformed' END AS status
    FROM split LEFT JOIN headers USING (file_name) WHERE line_no > 1)"""


def field(header: str) -> str:
    """Return a SQL expression that extracts the `header` field from an accepted row of `lines`."""
    return (
        f"if(status = 'ok', nullif(fields[list_position(names, '{header}')], ''), NULL)"
    )


INCIDENT_CSV_INGEST = f"""{WITH_LINES}
SELECT file_name, line_no, status,
    try_cast(regexp_extract({field("IM_INCIDENT_KEY")}, '^[0-9]{{1,18}}$') AS BIGINT)
        AS incident_id,
    {field("INCIDENT_TYPE_DESC")} AS incident_type,
    {nyc_timestamp_sql(field("INCIDENT_DATE_TIME"))} AS alarm_ts,
    {nyc_timestamp_sql(field("ARRIVAL_DATE_TIME"))} AS arrival_ts,
    {nyc_timestamp_sql(field("LAST_UNIT_CLEARED_DATE_TIME"))} AS cleared_ts,
    {field("HIGHEST_LEVEL_DESC")} AS alarm_level,
    {field("ZIP_CODE")} AS zipcode,
    {field("BOROUGH_DESC")} AS borough_label
FROM lines
"""

CSV_SCHEMA_INFERENCE = rf"""{WITH_LINES},
cells AS (
    SELECT file_name, generate_subscripts(fields, 1) AS column_no, nullif(unnest(fields), '') AS v
    FROM lines WHERE status = 'ok'),
named AS (
    SELECT file_name, generate_subscripts(names, 1)::INT AS column_no, unnest(names) AS column_name
    FROM headers)
SELECT named.*,
    CASE WHEN count(v) = 0 THEN 'string'
         WHEN bool_and(regexp_full_match(v, '[+-]?\d+')) AND count(try_cast(v AS INT)) = count(v)
            THEN 'int'
         WHEN bool_and(regexp_full_match(v, '[+-]?\d+')) AND count(try_cast(v AS BIGINT)) = count(v)
            THEN 'bigint'
         WHEN bool_and(regexp_full_match(v, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) THEN 'double'
         ELSE 'string' END AS inferred_type,
    count(v) AS value_count
FROM named LEFT JOIN cells USING (file_name, column_no) GROUP BY ALL
"""

INCIDENTS_CONFORMED = f"""{WITH_SOURCES}
SELECT city, incident_id, incident_type, alarm_ts, arrival_ts, cleared_ts, year, response_s,
    handling_s, borough, if(alarm_level IS NULL, NULL, severity) AS severity, zipcode,
    if(usable, longitude, NULL) AS longitude, if(usable, latitude, NULL) AS latitude
FROM incidents
"""

_GREATEST_TIMES = (
    "cleared_ts DESC NULLS LAST, arrival_ts DESC NULLS LAST, alarm_ts DESC NULLS LAST"
)
_GREATEST_STATE = (
    f"{_GREATEST_TIMES}, alarm_level DESC NULLS LAST, zipcode DESC NULLS LAST"
)

INCIDENT_UPSERT_LATEST = f"""{WITH_SOURCES}
SELECT incident_id, alarm_ts, arrival_ts, cleared_ts, alarm_level, zipcode, loaded_at
FROM nyc WHERE incident_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY loaded_at DESC, {_GREATEST_STATE}) = 1
"""

INCIDENT_REVISION_HISTORY = f"""{WITH_SOURCES},
states AS (
    SELECT *, (cleared_ts, arrival_ts, alarm_ts, alarm_level, zipcode) AS state
    FROM nyc WHERE incident_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY incident_id, loaded_at ORDER BY {_GREATEST_STATE}) = 1),
changes AS (
    FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY incident_id ORDER BY loaded_at))
SELECT incident_id, (row_number() OVER by_load)::INT AS version, alarm_ts, arrival_ts, cleared_ts,
    alarm_level, zipcode, loaded_at AS valid_from, lead(loaded_at) OVER by_load AS valid_to
FROM changes WINDOW by_load AS (PARTITION BY incident_id ORDER BY loaded_at)
"""

INCIDENT_CORRECTION_IMPACT = f"""{WITH_SOURCES},
records AS (
    SELECT *, (cleared_ts, arrival_ts, alarm_ts, alarm_level, zipcode) AS state,
        row_number() OVER (PARTITION BY incident_id ORDER BY loaded_at DESC, {_GREATEST_STATE})
            AS age,
        count(*) OVER (PARTITION BY incident_id) AS oldest
    FROM nyc)
SELECT l.year, count(*) AS incident_count,
    count(*) FILTER (f.state IS DISTINCT FROM l.state) AS corrected_count,
    count(*) FILTER (f.response_s IS DISTINCT FROM l.response_s) AS response_changed_count,
    count(*) FILTER (f.severity != l.severity) AS severity_changed_count,
    count(*) FILTER (f.zipcode IS DISTINCT FROM l.zipcode) AS zip_changed_count
FROM records f JOIN records l USING (incident_id) WHERE f.age = f.oldest AND l.age = 1
GROUP BY l.year
"""

ZIP_SUMMARY_INCREMENTAL = f"""{WITH_SOURCES},
winners AS (
    FROM sf WHERE incident_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY incident_id
        ORDER BY loaded_at DESC, {_GREATEST_TIMES}, zipcode DESC NULLS LAST) = 1)
SELECT zipcode, year, {DURATION_STATISTICS}, count(*) AS incident_count
FROM winners WHERE zipcode IS NOT NULL AND response_s > 0 AND handling_s > 0
GROUP BY zipcode, year
"""

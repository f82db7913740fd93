"""SQL fragments shared by the DuckDB reference queries that the jobs are tested against.

The queries read the source tables under their stored names, and favour readability over speed.
"""

from __future__ import annotations

from collections.abc import Iterable

from turnout.functions.labels import (
    BOROUGH_LABELS,
    BOROUGHS,
    SEVERITY_LEVELS,
    UNCLASSIFIED,
)


def to_sql_literals(values: Iterable[str]) -> str:
    """Format strings as a comma-separated list of SQL literals."""
    return ", ".join(f"'{value}'" for value in values)


def _parse_timestamp_sql(column: str, date_pattern: str, date_format: str) -> str:
    pattern = rf"{date_pattern} (0[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AaPp][Mm]"
    return f"""CASE WHEN regexp_full_match({column}, '{pattern}') AND {column} NOT LIKE '%0000%'
        THEN try_strptime(upper({column}), '{date_format} %I:%M:%S %p') END"""


def nyc_timestamp_sql(column: str) -> str:
    """Build an expression that parses a New York timestamp string, or returns null if invalid."""
    return _parse_timestamp_sql(column, r"\d\d/\d\d/\d\d\d\d", "%m/%d/%Y")


def sf_timestamp_sql(column: str) -> str:
    """Build an expression that parses a San Francisco timestamp string, or returns null if invalid."""
    return _parse_timestamp_sql(column, r"\d\d\d\d/\d\d/\d\d", "%Y/%m/%d")


def quantile_sql(column: str, numerator: int, denominator: int) -> str:
    """Build an aggregate expression for the value at rank ceil(n * numerator / denominator)."""
    rank = f"(count({column}) * {numerator} + {denominator - 1}) // {denominator}"
    return f"list_sort(list({column}))[{rank}]"


def outlier_bounds_sql(source: str, column: str, *keys: str) -> str:
    """Build a subquery for the value count, quartiles and outlier bounds of each group."""
    group_columns = "".join(f"{key}, " for key in keys)
    return f"""(
        SELECT *, q1_s - 1.5e0 * (q3_s - q1_s) AS lower_s, q3_s + 1.5e0 * (q3_s - q1_s) AS upper_s
        FROM (SELECT {group_columns}count({column}) AS value_count,
                     {quantile_sql(column, 1, 4)} AS q1_s, {quantile_sql(column, 3, 4)} AS q3_s
              FROM {source} GROUP BY ALL))"""


def trim_outliers_sql(source: str, column: str) -> str:
    """Build a subquery for the rows of `source` within their city's outlier bounds."""
    return f"""(
        SELECT s.* FROM {source} s JOIN {outlier_bounds_sql(source, column, "city")} f USING (city)
        WHERE {column} BETWEEN lower_s AND upper_s)"""


VALID_POINT_CONDITION = """coalesce(longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90
    AND isfinite(longitude + latitude) AND NOT (longitude = 0 AND latitude = 0), false)"""

RESPONSE_STATISTICS = """avg(response_s) AS mean_response_s,
    stddev_samp(response_s) AS stddev_response_s"""

DURATION_STATISTICS = f"""{RESPONSE_STATISTICS},
    avg(handling_s) AS mean_handling_s, stddev_samp(handling_s) AS stddev_handling_s"""

_SEVERITY_CASES = " ".join(
    f"WHEN highest_level_desc IN ({to_sql_literals(levels)}) THEN '{severity}'"
    for severity, levels in SEVERITY_LEVELS.items()
)

_DERIVED_COLUMNS = """year(alarm_ts)::INT AS year,
    date_diff('second', alarm_ts, arrival_ts) AS response_s,
    date_diff('second', arrival_ts, cleared_ts) AS handling_s"""

# CTEs prepended to the queries: both cities' parsed incidents, their cleaned subsets and valid
# traffic readings.
WITH_SOURCES = f"""
WITH RECURSIVE
boroughs AS (SELECT unnest([{to_sql_literals(BOROUGHS)}]) AS borough),
nyc AS (
    SELECT *, {_DERIVED_COLUMNS} FROM (
        SELECT 'nyc' AS city, im_incident_key AS incident_id, incident_type_desc AS incident_type,
            zip_code AS zipcode, fire_box, units_onscene AS units, loaded_at,
            highest_level_desc AS alarm_level, last_unit_cleared_date_time AS cleared_text,
            CASE WHEN borough_desc IN ({to_sql_literals(BOROUGH_LABELS)})
                 THEN substr(borough_desc, 5) END AS borough,
            CASE {_SEVERITY_CASES} ELSE '{UNCLASSIFIED}' END AS severity,
            {nyc_timestamp_sql("incident_date_time")} AS alarm_ts,
            {nyc_timestamp_sql("arrival_date_time")} AS arrival_ts,
            {nyc_timestamp_sql("last_unit_cleared_date_time")} AS cleared_ts
        FROM nyc_incidents)),
sf AS (
    SELECT *, {_DERIVED_COLUMNS} FROM (
        SELECT 'sf' AS city, incident_number AS incident_id, primary_situation AS incident_type,
            zipcode, address, station_area, longitude, latitude, {VALID_POINT_CONDITION} AS usable, loaded_at,
            {sf_timestamp_sql("alarm_dttm")} AS alarm_ts,
            {sf_timestamp_sql("arrival_dttm")} AS arrival_ts,
            {sf_timestamp_sql("close_dttm")} AS cleared_ts
        FROM sf_incidents)),
incidents AS (FROM nyc UNION ALL BY NAME FROM sf),
stations AS (
    SELECT 'nyc' AS city, postcode AS zipcode, longitude, latitude FROM nyc_firehouses
    UNION ALL SELECT 'sf', zipcode, longitude, latitude FROM sf_stations),
eligible AS (
    FROM nyc
    WHERE borough IS NOT NULL AND incident_id IS NOT NULL AND incident_type IS NOT NULL
      AND alarm_level IS NOT NULL AND cleared_text IS NOT NULL AND response_s IS NOT NULL
      AND year BETWEEN 2013 AND 2023),
kept AS {trim_outliers_sql("eligible", "response_s")},
positive AS (FROM incidents WHERE response_s > 0 AND handling_s > 0),
once_trimmed AS {trim_outliers_sql("positive", "response_s")},
twice_trimmed AS {trim_outliers_sql("once_trimmed", "handling_s")},
readings AS (
    FROM (SELECT boro AS borough, yr AS year, vol, request_id, segment_id, direction,
                 try(make_timestamp(yr, m, d, hh, mm, 0)) AS reading_ts
          FROM traffic_counts
          WHERE yr BETWEEN 1 AND 9999 AND hh BETWEEN 0 AND 23 AND mm BETWEEN 0 AND 59 AND vol >= 0)
    WHERE reading_ts IS NOT NULL)"""

"""DuckDB reference queries for the borough jobs."""

from turnout.functions.labels import BOROUGH_LABELS, SEVERITY_LEVELS
from turnout.plans.sql import (
    RESPONSE_STATISTICS,
    WITH_SOURCES,
    outlier_bounds_sql,
    nyc_timestamp_sql,
    to_sql_literals,
)

SEVERITY_COLUMNS = ", ".join(
    f"{agg_function}(response_s) FILTER (severity = '{severity}')"
    f" AS {severity.split()[0].lower()}_{metric}_response_s"
    for severity in SEVERITY_LEVELS
    for metric, agg_function in (("mean", "avg"), ("stddev", "stddev_samp"))
)

BOROUGH_INCIDENTS_CLEAN = f"""{WITH_SOURCES}
SELECT incident_id, borough, year, severity, response_s FROM kept
"""

BOROUGH_CLEANING_FUNNEL = f"""{WITH_SOURCES},
timed AS (
    SELECT *, {nyc_timestamp_sql("incident_date_time")} AS alarm_ts,
        date_diff('second', alarm_ts, {nyc_timestamp_sql("arrival_date_time")}) AS response_s
    FROM nyc_incidents),
limits AS {outlier_bounds_sql("eligible", "response_s")}
SELECT
    CASE WHEN borough_desc IS NULL OR borough_desc NOT IN ({to_sql_literals(BOROUGH_LABELS)})
            THEN 'bad_borough'
         WHEN im_incident_key IS NULL OR incident_type_desc IS NULL OR highest_level_desc IS NULL
           OR incident_date_time IS NULL OR arrival_date_time IS NULL
           OR last_unit_cleared_date_time IS NULL THEN 'missing_field'
         WHEN alarm_ts IS NULL THEN 'bad_alarm'
         WHEN year(alarm_ts) NOT BETWEEN 2013 AND 2023 THEN 'out_of_years'
         WHEN response_s IS NULL THEN 'bad_arrival'
         WHEN response_s < (SELECT lower_s FROM limits) THEN 'too_fast'
         WHEN response_s > (SELECT upper_s FROM limits) THEN 'too_slow'
         ELSE 'kept' END AS outcome,
    count(*) AS row_count, count(*) / (SELECT count(*) FROM timed) AS row_share
FROM timed GROUP BY outcome
"""

_BY_BOROUGH = f"""
SELECT borough, {RESPONSE_STATISTICS},
    (SELECT nullif(count(*), 0) FROM nyc_firehouses f WHERE f.borough = k.borough) AS station_count
FROM kept k GROUP BY borough
"""

BOROUGH_RESPONSE_REPORT = WITH_SOURCES + _BY_BOROUGH

YEARLY_SEVERITY_REPORT = f"""{WITH_SOURCES}
SELECT year, {SEVERITY_COLUMNS} FROM kept GROUP BY year
"""

YEARLY_TRAFFIC_REPORT = """
SELECT boro AS borough, yr AS year, sum(vol)::BIGINT AS traffic_volume
FROM traffic_counts WHERE yr BETWEEN 2013 AND 2023 GROUP BY boro, yr
"""

BOROUGH_SEVERITY_REPORT = f"""{WITH_SOURCES}
SELECT borough, severity, {RESPONSE_STATISTICS} FROM kept GROUP BY borough, severity
"""

BOROUGH_YEAR_TRAFFIC_REPORT = f"""{WITH_SOURCES}
SELECT * FROM (SELECT year, borough, {SEVERITY_COLUMNS} FROM kept GROUP BY year, borough)
LEFT JOIN ({YEARLY_TRAFFIC_REPORT}) USING (year, borough)
"""

BOROUGH_ANALYSIS_RUN = f"""{WITH_SOURCES},
cells AS (SELECT DISTINCT year, unnest([{to_sql_literals(SEVERITY_LEVELS)}]) AS severity FROM kept)
SELECT report, borough, year, severity, mean_response_s, stddev_response_s, station_count,
    traffic_volume
FROM (
    SELECT 'borough' AS report, * FROM ({_BY_BOROUGH})
    UNION ALL BY NAME
    SELECT 'severity' AS report, year, severity, {RESPONSE_STATISTICS}
    FROM cells LEFT JOIN kept USING (year, severity) GROUP BY year, severity
    UNION ALL BY NAME
    SELECT 'traffic' AS report, * FROM ({YEARLY_TRAFFIC_REPORT}))
"""

RESPONSE_CUBE = f"""{WITH_SOURCES}
SELECT borough, year, severity, count(*) AS incident_count, {RESPONSE_STATISTICS}
FROM kept GROUP BY CUBE (borough, year, severity) HAVING count(*) > 0
"""

BOROUGH_YEAR_OVER_YEAR = f"""{WITH_SOURCES},
yearly AS (
    SELECT borough, year, count(*) AS incident_count, avg(response_s) AS mean_response_s,
        rank() OVER (PARTITION BY year ORDER BY avg(response_s))::INT AS speed_rank
    FROM kept GROUP BY borough, year)
SELECT y.borough, y.year, y.incident_count, y.mean_response_s,
    y.mean_response_s - p.mean_response_s AS change_s, y.speed_rank, p.speed_rank AS previous_rank
FROM yearly y LEFT JOIN yearly p ON p.borough = y.borough AND p.year = y.year - 1
"""

DAILY_ROLLING_RESPONSE = f"""{WITH_SOURCES},
calendar AS (
    SELECT borough,
        unnest(generate_series(DATE '2012-12-01', DATE '2023-12-31', INTERVAL 1 DAY))::DATE
            AS alarm_date
    FROM boroughs),
calls AS (SELECT borough, alarm_ts::DATE AS alarm_date, response_s FROM nyc WHERE response_s > 0),
daily AS (
    SELECT borough, alarm_date, count(response_s) AS n, sum(response_s) AS total
    FROM calendar LEFT JOIN calls USING (borough, alarm_date) GROUP BY ALL)
SELECT borough, alarm_date, n AS incident_count, (sum(n) OVER recent)::BIGINT AS rolling_count,
    sum(total) OVER recent / sum(n) OVER recent AS rolling_mean_response_s,
    n >= 5 AND n > 2 * avg(n) OVER earlier AS surge
FROM daily
WINDOW recent AS (PARTITION BY borough ORDER BY alarm_date ROWS 27 PRECEDING),
    earlier AS (PARTITION BY borough ORDER BY alarm_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
QUALIFY alarm_date >= DATE '2013-01-01'
"""

LATE_LOAD_RESTATEMENT = f"""{WITH_SOURCES}
SELECT borough, year,
    count(*) FILTER (loaded_at < make_date(year + 1, 2, 1)) AS first_count,
    avg(response_s) FILTER (loaded_at < make_date(year + 1, 2, 1)) AS first_mean_response_s,
    count(*) AS final_count, avg(response_s) AS final_mean_response_s,
    max(loaded_at::DATE - alarm_ts::DATE)::INT AS max_delay_days
FROM nyc WHERE borough IS NOT NULL AND year BETWEEN 2013 AND 2023 AND response_s > 0
GROUP BY borough, year
"""

BOROUGH_PAIR_TESTS = f"""{WITH_SOURCES},
samples AS (
    SELECT borough, count(*) AS n, avg(response_s) AS mean, var_samp(response_s) / count(*) AS v
    FROM kept GROUP BY borough HAVING count(*) >= 2)
SELECT a.borough AS borough_a, b.borough AS borough_b, a.mean - b.mean AS difference_s,
    difference_s / sqrt(nullif(a.v + b.v, 0)) AS t_statistic,
    (a.v + b.v) ** 2 / nullif(a.v ** 2 / (a.n - 1) + b.v ** 2 / (b.n - 1), 0) AS degrees_of_freedom,
    abs(t_statistic) > 2.807 AS significant
FROM samples a JOIN samples b ON a.borough < b.borough
"""

_COMPLETE = """borough IS NOT NULL AND incident_id IS NOT NULL AND incident_type IS NOT NULL
    AND alarm_level IS NOT NULL AND cleared_text IS NOT NULL AND response_s IS NOT NULL"""

BOROUGH_EDITION_BACKFILL = f"""{WITH_SOURCES},
editions AS (SELECT DISTINCT date_trunc('month', loaded_at)::DATE AS edition_month FROM nyc),
versions AS MATERIALIZED (
    SELECT incident_id, loaded_at, borough, response_s,
        {_COMPLETE} AND year BETWEEN 2013 AND 2023 AS counts,
        row_number() OVER (
            ORDER BY loaded_at, cleared_ts NULLS FIRST, arrival_ts NULLS FIRST,
                alarm_ts NULLS FIRST, counts,
                list_position([{to_sql_literals(label[4:] for label in sorted(BOROUGH_LABELS))}], borough)
        ) AS version
    FROM nyc WHERE incident_id IS NOT NULL),
winners AS (
    FROM (SELECT edition_month, max(version) AS version
          FROM editions JOIN versions ON date_trunc('month', loaded_at) <= edition_month
          GROUP BY edition_month, incident_id)
    JOIN versions USING (version) WHERE counts)
SELECT edition_month, borough, q1_s, q3_s, count(*) AS incident_count, {RESPONSE_STATISTICS}
FROM winners JOIN {outlier_bounds_sql("winners", "response_s", "edition_month")} USING (edition_month)
WHERE response_s BETWEEN lower_s AND upper_s GROUP BY ALL
"""


def _dst_flag_sql(timestamp: str) -> str:
    """Return SQL for a 0/1 flag marking local times in New York DST, using the rules since 2007."""
    start, end = (
        f"make_date(year({timestamp}), {month}, {last_day})"
        for month, last_day in ((3, 14), (11, 7))
    )
    return f"""({timestamp} >= {start} - dayofweek({start})::INT + INTERVAL 3 HOURS
        AND {timestamp} < {end} - dayofweek({end})::INT + INTERVAL 2 HOURS)::INT"""


_SETTING = "first_year, last_year, fence_factor, time_zone"

BOROUGH_SENSITIVITY_RUN = f"""{WITH_SOURCES},
measured AS (
    SELECT {_SETTING}, borough, response_s - IF(time_zone = 'UTC', 0, 3600)
        * ({_dst_flag_sql("arrival_ts")} - {_dst_flag_sql("alarm_ts")}) AS response_s
    FROM nyc, (VALUES (2013, 2023), (2020, 2024)) y(first_year, last_year),
        unnest([1e0, 1.5e0, 3e0]) f(fence_factor), unnest(['UTC', 'America/New_York']) z(time_zone)
    WHERE {_COMPLETE} AND year BETWEEN first_year AND last_year)
SELECT *, rank() OVER (PARTITION BY {_SETTING} ORDER BY mean_response_s)::INT AS speed_rank
FROM (
    SELECT {_SETTING}, borough, count(*) AS incident_count, {RESPONSE_STATISTICS}
    FROM measured JOIN {outlier_bounds_sql("measured", "response_s", _SETTING)} USING ({_SETTING})
    WHERE response_s BETWEEN q1_s - fence_factor * (q3_s - q1_s)
                         AND q3_s + fence_factor * (q3_s - q1_s)
    GROUP BY ALL)
"""

RESPONSE_CHANGE_DECOMPOSITION = f"""{WITH_SOURCES},
years AS (SELECT year, count(*) AS n, avg(response_s) AS mean FROM kept GROUP BY ALL),
pairs AS (
    SELECT y1.year, borough, severity, y0.mean + y1.mean AS city_means,
        count(*) FILTER (kept.year = y0.year) / y0.n AS w0,
        count(*) FILTER (kept.year = y1.year) / y1.n AS w1,
        coalesce(avg(response_s) FILTER (kept.year = y0.year), avg(response_s)) AS m0,
        coalesce(avg(response_s) FILTER (kept.year = y1.year), avg(response_s)) AS m1
    FROM years y0 JOIN years y1 ON y1.year = y0.year + 1 JOIN kept ON kept.year - y0.year IN (0, 1)
    GROUP BY y1.year, borough, severity, y0.mean, y1.mean, y0.n, y1.n)
SELECT year, borough, severity, (m1 - m0) * (w0 + w1) / 2 AS speed_effect_s,
    (w1 - w0) * (m0 + m1 - city_means) / 2 AS mix_effect_s
FROM pairs
"""

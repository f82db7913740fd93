"""DuckDB SQL equivalents of the ZIP code jobs."""

from turnout.plans.sql import (
    DURATION_STATISTICS,
    VALID_POINT_CONDITION,
    WITH_SOURCES,
    quantile_sql,
    outlier_bounds_sql,
)

CENTROID = f"""avg(longitude) FILTER (zipcode IS NOT NULL AND {VALID_POINT_CONDITION}) AS longitude,
    avg(latitude) FILTER (zipcode IS NOT NULL AND {VALID_POINT_CONDITION}) AS latitude"""


def _untrimmed_summary_sql(city: str) -> str:
    return f"""(
    FROM (SELECT zipcode, {DURATION_STATISTICS}, count(incident_id) AS incident_count
          FROM {city} WHERE zipcode IS NOT NULL AND response_s + handling_s IS NOT NULL
          GROUP BY zipcode HAVING count(incident_id) >= 1000)
    FULL JOIN (SELECT zipcode, count(zipcode) AS station_count, {CENTROID}
               FROM stations WHERE city = '{city}' GROUP BY zipcode) USING (zipcode))"""


def _trimmed_summary_sql(city: str) -> str:
    return f"""(
    SELECT * EXCLUDE (longitude, latitude), longitude, latitude
    FROM (SELECT zipcode, {DURATION_STATISTICS}, count(*) AS incident_count, {CENTROID}
          FROM twice_trimmed WHERE city = '{city}' AND zipcode IS NOT NULL
          GROUP BY zipcode HAVING count(*) > 1000)
    FULL JOIN (SELECT zipcode, count(zipcode) AS station_count
               FROM stations WHERE city = '{city}' GROUP BY zipcode) USING (zipcode))"""


WITH_SUMMARIES = f"""{WITH_SOURCES},
nyc_summary AS {_untrimmed_summary_sql("nyc")},
sf_summary AS {_trimmed_summary_sql("sf")}"""

NYC_ZIP_TRIMMED = f"""{WITH_SOURCES}
SELECT * EXCLUDE (longitude, latitude) FROM {_trimmed_summary_sql("nyc")}
"""

SF_ZIP_UNTRIMMED = f"""{WITH_SOURCES}
SELECT * EXCLUDE (longitude, latitude) FROM {_untrimmed_summary_sql("sf")}
"""

NYC_ZIP_LOCATED = f"{WITH_SUMMARIES} SELECT * FROM nyc_summary"

SF_ZIP_LOCATED = f"{WITH_SUMMARIES} SELECT * FROM sf_summary"

NYC_ZIP_REPORT = (
    f"{WITH_SUMMARIES} SELECT * EXCLUDE (longitude, latitude) FROM nyc_summary"
)

SF_ZIP_REPORT = (
    f"{WITH_SUMMARIES} SELECT * EXCLUDE (longitude, latitude) FROM sf_summary"
)

SF_ZIP_DISPERSION = f"""{WITH_SUMMARIES}
SELECT count(*) AS zip_count, avg(mean_response_s) AS mean_of_zip_means_s,
    stddev_samp(mean_response_s) AS stddev_of_zip_means_s
FROM sf_summary WHERE incident_count IS NOT NULL
"""

SF_INCIDENTS_TRIMMED = f"""{WITH_SOURCES}
SELECT incident_id, zipcode, alarm_ts, response_s, handling_s,
    date_diff('second', alarm_ts, cleared_ts) AS total_s
FROM twice_trimmed WHERE city = 'sf'
"""

CROSS_CITY_COMPARABLE_ZIPS = f"""{WITH_SOURCES}
SELECT city, zipcode, {DURATION_STATISTICS}, count(*) AS incident_count,
    CASE WHEN count(*) > 1000
         THEN rank() OVER (PARTITION BY count(*) > 1000 ORDER BY avg(response_s))::INT
    END AS speed_rank
FROM twice_trimmed WHERE zipcode IS NOT NULL GROUP BY city, zipcode
"""

RESPONSE_BY_STATION_COUNT = f"""{WITH_SOURCES},
served AS (
    SELECT city, zipcode, response_s,
        (SELECT count(*) FROM stations s WHERE s.city = t.city AND s.zipcode = t.zipcode)
            AS station_count
    FROM twice_trimmed t WHERE zipcode != '99999'),
zips AS (
    SELECT city, station_count, count(*) AS n, sum(response_s) AS total
    FROM served GROUP BY city, station_count, zipcode)
SELECT * FROM (
    SELECT city, station_count, count(*) AS zip_count, sum(n)::BIGINT AS incident_count,
        sum(total) / sum(n) AS mean_response_s, avg(total / n) AS mean_of_zip_means_s
    FROM zips GROUP BY ALL)
JOIN (SELECT city, nullif(corr(station_count, response_s), 'NaN') AS city_correlation
      FROM served GROUP BY city) USING (city)
"""

ZIP_RESPONSE_PERCENTILES = f"""{WITH_SOURCES}
SELECT city, zipcode, year, count(*) AS incident_count, {quantile_sql("response_s", 1, 2)} AS p50_s,
    {quantile_sql("response_s", 9, 10)} AS p90_s, {quantile_sql("response_s", 99, 100)} AS p99_s
FROM incidents WHERE zipcode IS NOT NULL AND response_s > 0 GROUP BY city, zipcode, year
"""

ZIP_TARGET_COMPLIANCE = f"""{WITH_SOURCES},
shares AS (
    SELECT city, zipcode, year, count(*) AS n, avg((response_s <= 360)::INT) AS p,
        1.96 * sqrt(p * (1 - p) / n + 1.96 ** 2 / (4 * n * n)) AS reach
    FROM incidents WHERE zipcode IS NOT NULL AND response_s > 0 GROUP BY city, zipcode, year)
SELECT city, zipcode, year, n AS incident_count, p AS share_within,
    (p + 1.96 ** 2 / (2 * n) - reach) / (1 + 1.96 ** 2 / n) AS share_low,
    (p + 1.96 ** 2 / (2 * n) + reach) / (1 + 1.96 ** 2 / n) AS share_high,
    CASE WHEN share_low >= 0.9 THEN 'met' WHEN share_high < 0.9 THEN 'missed'
         ELSE 'unclear' END AS verdict
FROM shares
"""

SLOWEST_INCIDENTS_PER_ZIP = f"""{WITH_SOURCES},
slowest_records AS (
    FROM incidents WHERE incident_id IS NOT NULL AND zipcode IS NOT NULL AND response_s > 0
    QUALIFY row_number() OVER (
        PARTITION BY city, zipcode, incident_id ORDER BY response_s DESC, alarm_ts) = 1)
SELECT city, zipcode,
    row_number() OVER (
        PARTITION BY city, zipcode ORDER BY response_s DESC, alarm_ts, incident_id)::INT
        AS slow_rank,
    incident_id, alarm_ts, response_s
FROM slowest_records QUALIFY slow_rank <= 10
"""

ZIP_LOCAL_OUTLIER_TRIM = f"""{WITH_SOURCES},
used AS (FROM nyc WHERE zipcode IS NOT NULL AND response_s IS NOT NULL)
SELECT zipcode, count(*) AS incident_count, z.lower_s, z.upper_s,
    count(*) FILTER (response_s BETWEEN z.lower_s AND z.upper_s) AS local_count,
    avg(response_s) FILTER (response_s BETWEEN z.lower_s AND z.upper_s) AS local_mean_response_s,
    count(*) FILTER (response_s BETWEEN c.lower_s AND c.upper_s) AS city_count,
    avg(response_s) FILTER (response_s BETWEEN c.lower_s AND c.upper_s) AS city_mean_response_s
FROM used
JOIN {outlier_bounds_sql("used", "response_s", "zipcode")} z USING (zipcode)
JOIN {outlier_bounds_sql("used", "response_s", "city")} c USING (city)
GROUP BY zipcode, z.lower_s, z.upper_s
"""

ZIP_STATION_COVERAGE = f"""{WITH_SOURCES},
counts AS (
    SELECT city, zipcode, coalesce(i.n, 0) AS incident_count, coalesce(s.n, 0) AS station_count
    FROM (SELECT city, zipcode, count(*) AS n FROM incidents GROUP BY ALL) i
    FULL JOIN (SELECT city, zipcode, count(*) AS n FROM stations GROUP BY ALL) s
        USING (city, zipcode)
    WHERE zipcode IS NOT NULL)
SELECT *,
    CASE WHEN station_count = 0 THEN 'no_station' WHEN incident_count = 0 THEN 'no_incidents'
         ELSE 'covered' END AS coverage,
    incident_count / nullif(station_count, 0) AS incidents_per_station,
    incident_count / nullif(sum(incident_count) OVER (PARTITION BY city), 0) AS incident_share
FROM counts
"""

PLACEHOLDER_ZIP_REPAIR = rf"""{WITH_SOURCES},
checked AS (
    SELECT incident_id, fire_box, zipcode,
        regexp_full_match(zipcode, '\d{{5}}') AND zipcode != '99999' AS proper,
        nullif(nullif(regexp_extract(zipcode, '^ *(\d{{5}})(-\d+)? *$', 1), ''), '99999') AS tidied
    FROM nyc),
usual AS (
    SELECT fire_box, zipcode AS usual_zip FROM checked WHERE proper GROUP BY fire_box, zipcode
    QUALIFY row_number() OVER (PARTITION BY fire_box ORDER BY count(*) DESC, zipcode) = 1)
SELECT incident_id, fire_box, zipcode AS recorded_zipcode,
    coalesce(tidied, usual_zip) AS repaired_zipcode,
    CASE WHEN tidied IS NOT NULL THEN 'text' WHEN usual_zip IS NOT NULL THEN 'fire_box'
         ELSE 'none' END AS source
FROM checked LEFT JOIN usual USING (fire_box) WHERE proper IS NOT TRUE
"""

ZIP_RESPONSE_TREND = f"""{WITH_SOURCES},
months AS (
    SELECT city, zipcode, 12 * year + month(alarm_ts) AS month, {quantile_sql("response_s", 1, 2)} AS s
    FROM incidents WHERE zipcode IS NOT NULL AND response_s > 0 GROUP BY ALL),
slopes AS (
    SELECT city, zipcode, 12 * (b.s - a.s) / (b.month - a.month) AS slope
    FROM months a JOIN months b USING (city, zipcode) WHERE a.month < b.month),
spreads AS (
    SELECT city, zipcode, sum(t)::BIGINT AS m,
        1.96 * sqrt((m * (m - 1) * (2 * m + 5) - sum(t * (t - 1) * (2 * t + 5))) / 18) AS reach
    FROM (SELECT city, zipcode, s, count(*) AS t FROM months GROUP BY ALL) GROUP BY city, zipcode)
SELECT city, zipcode, m AS month_count, median(slope) AS slope_s_per_year,
    sum(sign(slope))::BIGINT AS trend_score,
    CASE WHEN trend_score - 1 > reach THEN 'slower' WHEN -trend_score - 1 > reach THEN 'faster'
         ELSE 'unclear' END AS trend
FROM slopes JOIN spreads USING (city, zipcode) GROUP BY city, zipcode, m, reach
"""

CROSS_CITY_MATCHED_GAP = f"""{WITH_SOURCES},
calls AS (SELECT *, hour(alarm_ts) AS hour FROM incidents WHERE response_s > 0),
medians AS (
    SELECT city, incident_type, year, hour, count(*) AS n, {quantile_sql("response_s", 1, 2)} AS s
    FROM calls GROUP BY ALL),
shares AS (
    SELECT incident_type, year, hour, avg(1 + sign(a.response_s - b.response_s)) / 2 AS share
    FROM calls a JOIN calls b USING (incident_type, year, hour)
    WHERE a.city = 'nyc' AND b.city = 'sf' GROUP BY ALL)
SELECT incident_type, year, sum(a.n)::BIGINT AS nyc_count, sum(b.n)::BIGINT AS sf_count,
    sum((a.n + b.n) * (a.s - b.s)) / sum(a.n + b.n) AS gap_s,
    sum((a.n + b.n) * share) / sum(a.n + b.n) AS nyc_slower_share
FROM shares JOIN medians a USING (incident_type, year, hour)
JOIN medians b USING (incident_type, year, hour)
WHERE a.city = 'nyc' AND b.city = 'sf' GROUP BY ALL
"""

"""DuckDB SQL equivalents of the map jobs."""

from turnout.plans.sql import WITH_SOURCES
from turnout.plans.zips.sql import WITH_SUMMARIES

WITH_STACKED = f"""{WITH_SUMMARIES},
stacked AS (SELECT 'nyc' AS city, * FROM nyc_summary UNION ALL SELECT 'sf', * FROM sf_summary),
mappable AS (FROM stacked WHERE incident_count IS NOT NULL AND longitude IS NOT NULL)"""

CROSS_CITY_ZIP_SUMMARY = f"{WITH_STACKED} SELECT * FROM mappable"

CROSS_CITY_ZERO_FILLED = f"""{WITH_STACKED}
SELECT city, zipcode, coalesce(COLUMNS(* EXCLUDE (city, zipcode)), 0) FROM stacked
"""

ZIP_MAP_MARKERS = f"""{WITH_STACKED}
SELECT city, zipcode, longitude, latitude, incident_count, mean_response_s, mean_handling_s,
    station_count, 50 * sqrt(incident_count / max(incident_count) OVER ()) AS marker_size,
    coalesce((mean_response_s - min(mean_response_s) OVER ())
        / nullif(max(mean_response_s) OVER () - min(mean_response_s) OVER (), 0), 0.5)
        AS color_value
FROM mappable
"""

ZIP_MAP_OMISSIONS = f"""{WITH_STACKED}
SELECT city, zipcode, incident_count,
    incident_count / sum(incident_count) OVER (PARTITION BY city) AS incident_share,
    mean_response_s, station_count
FROM stacked WHERE incident_count IS NOT NULL QUALIFY longitude IS NULL
"""

INCIDENT_MAP_TILES = f"""{WITH_SOURCES},
zoomed AS (
    SELECT *, unnest(range(3, 17))::INT AS zoom FROM sf WHERE usable AND abs(latitude) <= 85)
SELECT zoom, least(floor(2 ** zoom * (longitude + 180) / 360), 2 ** zoom - 1)::INT AS tile_x,
    floor(2 ** zoom * (1 - asinh(tan(radians(latitude))) / pi()) / 2)::INT AS tile_y,
    count(*) AS incident_count, avg(response_s) FILTER (response_s > 0) AS mean_response_s,
    avg(longitude) AS longitude, avg(latitude) AS latitude
FROM zoomed GROUP BY zoom, tile_x, tile_y
"""

INCIDENT_HOTSPOT_REGIONS = f"""{WITH_SOURCES},
dense AS (
    SELECT floor(500 * longitude)::INT AS cell_x, floor(500 * latitude)::INT AS cell_y,
        count(*) AS incident_count
    FROM sf WHERE usable GROUP BY cell_x, cell_y QUALIFY count(*) >= 1.5 * avg(count(*)) OVER ()),
reached AS (
    SELECT cell_x, cell_y, cell_x AS x, cell_y AS y FROM dense
    UNION
    SELECT r.cell_x, r.cell_y, d.cell_x, d.cell_y
    FROM reached r JOIN dense d ON abs(d.cell_x - r.x) <= 1 AND abs(d.cell_y - r.y) <= 1),
named AS (
    SELECT cell_x, cell_y, min([x, y])[1] AS region_x, min([x, y])[2] AS region_y
    FROM reached GROUP BY ALL)
SELECT *, count(*) OVER region AS region_cells,
    (sum(incident_count) OVER region)::BIGINT AS region_incidents
FROM dense JOIN named USING (cell_x, cell_y) WINDOW region AS (PARTITION BY region_x, region_y)
"""

"""Incident-to-station distance analysis and station location optimization."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, hypot

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, inline

from turnout.catalog import job
from turnout.functions.constants import array_literal
from turnout.functions.geo import (
    CELL_COLUMNS,
    CELLS_PER_DEGREE,
    KM_PER_DEGREE_EAST,
    KM_PER_DEGREE_NORTH,
    POINT_COLUMNS,
    planar_distance_km,
    grid_cell,
    has_valid_coordinates,
)
from turnout.functions.moments import WEIGHT_COLUMN
from turnout.operators.joins import lookup_join
from turnout.operators.nearest import Site, with_nearest_site
from turnout.operators.quantiles import MEDIAN, compute_group_quantiles
from turnout.operators.summaries import tally
from turnout.operators.times import with_response
from turnout.plans.inputs import read_city_incidents
from turnout.plans.maps.density import count_incidents_per_cell
from turnout.sources.layouts import SF
from turnout.sources.tables import create_literal_df, read_table
from turnout.workspace import materialize

BAND_KM = 0.5

# Incidents farther than this from every station are treated as geocoding errors, not demand.
DEMAND_RADIUS_KM = 10
RELOCATION_ITERATIONS = 10

COVERAGE_RADIUS_KM = 1.0
NUM_NEW_SITES = 5

_CELL_WIDTH_KM = KM_PER_DEGREE_EAST / CELLS_PER_DEGREE
_CELL_HEIGHT_KM = KM_PER_DEGREE_NORTH / CELLS_PER_DEGREE


def summarize_response_by_distance(
    incidents: DataFrame, stations: DataFrame, band_km: float = BAND_KM
) -> DataFrame:
    """Summarize positive response times by nearest station and great-circle distance band.

    `other_area_count` counts the incidents that another station was responsible for. The
    nearest-station search runs once per distinct point.
    """
    keys = ["fire_station", "band"]
    valid_incidents = incidents.filter(has_valid_coordinates()).filter("response_s > 0")
    point_counts = materialize(
        tally(valid_incidents, *POINT_COLUMNS, "station_area", "response_s")
    )
    nearest = with_nearest_site(
        point_counts.select(*POINT_COLUMNS).distinct(),
        _iter_station_sites(stations),
        on_globe=True,
    )
    counts = materialize(
        lookup_join(
            point_counts, nearest.filter("site IS NOT NULL"), POINT_COLUMNS, "inner"
        )
        .selectExpr(
            "*", "site AS fire_station", f"int(distance_km / {band_km}) AS band"
        )
        .groupBy(*keys, "response_s")
        .agg(
            F.sum(WEIGHT_COLUMN).alias(WEIGHT_COLUMN),
            expr(f"sum({WEIGHT_COLUMN} * distance_km) AS total_km"),
            expr(
                f"sum(IF(station_area != fire_station, {WEIGHT_COLUMN}, 0)) AS elsewhere"
            ),
        )
    )
    band_stats = compute_group_quantiles(
        counts,
        keys,
        "response_s",
        {"median_response_s": MEDIAN},
        expr(f"sum(total_km) / sum({WEIGHT_COLUMN}) AS mean_distance_km"),
        F.sum("elsewhere").alias("other_area_count"),
    )
    metric_columns = ["mean_distance_km", "median_response_s", "other_area_count"]
    return band_stats.selectExpr(
        *keys, "value_count AS incident_count", *metric_columns
    )


def compute_closure_impact(
    incidents: DataFrame, stations: DataFrame, radius_km: float = DEMAND_RADIUS_KM
) -> DataFrame:
    """Reassign each station's incidents to the next-nearest station and compute the extra distance.

    Returns one row per station and `backup_station`, which is null if there is no other station.
    """
    nearest = with_nearest_site(
        _count_incidents_by_point(incidents), _iter_station_sites(stations)
    )
    current_assignments = nearest.filter(
        f"distance_km <= {radius_km}"
    ).withColumnsRenamed({"site": "fire_station", "distance_km": "today_km"})
    return (
        with_nearest_site(
            current_assignments,
            _iter_station_sites(stations),
            other_than=["fire_station"],
        )
        .groupBy("fire_station", col("site").alias("backup_station"))
        .agg(
            F.sum(WEIGHT_COLUMN).alias("incident_count"),
            expr(
                f"sum({WEIGHT_COLUMN} * today_km) / sum({WEIGHT_COLUMN}) AS mean_distance_km"
            ),
            expr(
                f"sum({WEIGHT_COLUMN} * (distance_km - today_km)) / sum({WEIGHT_COLUMN}) AS mean_extra_km"
            ),
        )
    )


def relocate_stations(
    incidents: DataFrame,
    stations: DataFrame,
    iterations: int = RELOCATION_ITERATIONS,
    radius_km: float = DEMAND_RADIUS_KM,
) -> DataFrame:
    """Iteratively move each station to the centroid of the incidents nearest to it.

    This is k-means initialized with the existing station locations. Each iteration is one
    aggregation over the distinct incident points, and collects one row per station.
    """
    initial_sites = list(_iter_station_sites(stations))
    point_counts = _count_incidents_by_point(incidents)
    in_range = with_nearest_site(point_counts, initial_sites).filter(
        f"distance_km <= {radius_km}"
    )
    demand = materialize(in_range.select(*point_counts.columns))
    centroids = {site.number: site for site in initial_sites}
    for _ in range(iterations):
        clusters = with_nearest_site(demand, centroids.values()).groupBy("site")
        centroids |= {
            row.site: Site(*row)
            for row in clusters.agg(
                *map(_clamped_weighted_mean, POINT_COLUMNS)
            ).collect()
        }
    workloads = (
        with_nearest_site(demand, centroids.values())
        .groupBy(col("site").alias("fire_station"))
        .agg(
            F.sum(WEIGHT_COLUMN).alias("incident_count"),
            expr(
                f"sum({WEIGHT_COLUMN} * distance_km) / sum({WEIGHT_COLUMN}) AS mean_distance_km"
            ),
        )
    )
    positions = create_literal_df(
        stations.sparkSession,
        (
            (*centroids[site.number], site.longitude, site.latitude)
            for site in initial_sites
        ),
        "fire_station bigint, longitude double, latitude double, start_x double, start_y double",
    ).select(
        "fire_station",
        *POINT_COLUMNS,
        planar_distance_km(col("start_x"), col("start_y")).alias("moved_km"),
    )
    return positions.join(workloads, "fire_station", "left").fillna(
        {"incident_count": 0}
    )


def _clamped_weighted_mean(axis: str) -> Column:
    """Return the weighted mean, clamped to [min, max] so it is exact when all values are equal."""
    mean = f"sum({WEIGHT_COLUMN} * {axis}) / sum({WEIGHT_COLUMN})"
    return expr(f"least(greatest({mean}, min({axis})), max({axis}))")


def _count_incidents_by_point(incidents: DataFrame) -> DataFrame:
    return tally(incidents.filter(has_valid_coordinates()), *POINT_COLUMNS)


def _iter_station_sites(stations: DataFrame) -> Iterator[Site]:
    geocoded = stations.filter(has_valid_coordinates()).select(
        "fire_station", *POINT_COLUMNS
    )
    return (Site(*row) for row in geocoded.toLocalIterator())


def choose_new_sites(
    incidents: DataFrame,
    stations: DataFrame,
    max_sites: int = NUM_NEW_SITES,
    radius_km: float = COVERAGE_RADIUS_KM,
) -> DataFrame:
    """Greedily select the non-empty cells where a new station would add the most incident coverage.

    Each uncovered cell contributes its incident count to every cell within `radius_km` via a fixed
    set of offsets, so one aggregation scores all candidates. Stops early at full coverage.
    """
    demand = count_incidents_per_cell(incidents).join(
        _find_covered_cells(stations, radius_km), [*CELL_COLUMNS], "left"
    )
    cells = materialize(
        demand.selectExpr(
            *CELL_COLUMNS,
            "incident_count",
            "IF(covered, 0, incident_count) AS unreached",
        )
    )
    total_count, uncovered_count = cells.agg(
        F.sum("incident_count"), F.sum("unreached")
    ).first()
    selected_sites = []
    while uncovered_count and len(selected_sites) < max_sites:
        x, y, gain = (
            _compute_coverage_gains(cells, radius_km)
            .orderBy(desc("gain"), *CELL_COLUMNS)
            .first()
        )
        uncovered_count -= gain
        selected_sites.append(
            (
                len(selected_sites) + 1,
                x,
                y,
                gain,
                (total_count - uncovered_count) / total_count,
            )
        )
        distance_expr = f"hypot((cell_x - ({x})) * {_CELL_WIDTH_KM}D, (cell_y - ({y})) * {_CELL_HEIGHT_KM}D)"
        cells = cells.withColumn(
            "unreached", expr(f"IF({distance_expr} <= {radius_km}, 0, unreached)")
        )
    schema = "round_no int, cell_x int, cell_y int, gained_count bigint, covered_share double"
    return create_literal_df(incidents.sparkSession, selected_sites, schema)


def _cell_offsets_within(radius_km: float) -> Column:
    """Return an array literal of the (dx, dy) offsets to all cell centres within `radius_km`."""
    max_offset = ceil(radius_km / min(_CELL_WIDTH_KM, _CELL_HEIGHT_KM))
    offsets = [
        {"dx": dx, "dy": dy}
        for dx in range(-max_offset, max_offset + 1)
        for dy in range(-max_offset, max_offset + 1)
        if hypot(dx * _CELL_WIDTH_KM, dy * _CELL_HEIGHT_KM) <= radius_km
    ]
    return array_literal(offsets, "array<struct<dx:int,dy:int>>")


def _find_covered_cells(stations: DataFrame, radius_km: float) -> DataFrame:
    """Return the cells whose centre is within `radius_km` of a station, flagged as `covered`."""
    offsets = inline(
        _cell_offsets_within(radius_km + hypot(_CELL_WIDTH_KM, _CELL_HEIGHT_KM))
    )
    centre = ((col(column) + 0.5) / CELLS_PER_DEGREE for column in CELL_COLUMNS)
    return (
        stations.filter(has_valid_coordinates())
        .select(*POINT_COLUMNS, *grid_cell(), offsets)
        .selectExpr(*POINT_COLUMNS, "cell_x + dx AS cell_x", "cell_y + dy AS cell_y")
        .filter(planar_distance_km(*centre) <= radius_km)
        .selectExpr(*CELL_COLUMNS, "true AS covered")
        .distinct()
    )


def _compute_coverage_gains(cells: DataFrame, radius_km: float) -> DataFrame:
    """Compute each non-empty cell's `gain`: the incidents a station at its centre would newly cover."""
    return (
        cells.select(
            *CELL_COLUMNS, "unreached", inline(_cell_offsets_within(radius_km))
        )
        .filter("unreached > 0 OR dx = 0 AND dy = 0")
        .groupBy(expr("cell_x + dx AS cell_x"), expr("cell_y + dy AS cell_y"))
        .agg(
            F.sum("unreached").alias("gain"),
            expr("bool_or(dx = 0 AND dy = 0) AS occupied"),
        )
        .filter("occupied")
        .drop("occupied")
    )


@job
def nearest_station_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize San Francisco response times by distance from the nearest station."""
    incidents = read_city_incidents(spark, data_dir, SF, with_response)
    return summarize_response_by_distance(
        incidents, read_table(spark, data_dir, SF.stations)
    )


@job
def station_closure_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the extra response distance caused by closing each San Francisco station."""
    incidents = read_city_incidents(spark, data_dir, SF)
    return compute_closure_impact(incidents, read_table(spark, data_dir, SF.stations))


@job
def station_relocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a location for each San Francisco station at the centroid of the demand it serves."""
    incidents = read_city_incidents(spark, data_dir, SF)
    return relocate_stations(incidents, read_table(spark, data_dir, SF.stations))


@job
def new_station_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select up to five new station sites in San Francisco, ranked by coverage gain."""
    incidents = read_city_incidents(spark, data_dir, SF)
    return choose_new_sites(incidents, read_table(spark, data_dir, SF.stations))

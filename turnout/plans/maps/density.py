"""Spatial distribution of incidents at a finer grain than ZIP codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from turnout.catalog import job
from turnout.functions.geo import (
    CELL_COLUMNS,
    grid_cell,
    has_valid_coordinates,
    map_tile,
)
from turnout.operators.geometric_median import compute_geometric_medians
from turnout.operators.joins import lookup_join
from turnout.operators.regions import with_regions
from turnout.operators.times import with_response
from turnout.plans.inputs import read_city_incidents
from turnout.sources.layouts import SF
from turnout.sources.tables import write_table
from turnout.workspace import materialize, resolve_output_folder

MIN_ZOOM = 3
MAX_ZOOM = 16

# Approximate latitude limit of the Web Mercator projection.
MAX_LATITUDE = 85

# A cell is dense if its incident count is at least this multiple of the mean over non-empty cells.
DENSITY_FACTOR = 1.5


def build_tile_pyramid(
    incidents: DataFrame, min_zoom: int = MIN_ZOOM, max_zoom: int = MAX_ZOOM
) -> DataFrame:
    """Compute the count, mean positive response time and centroid per non-empty tile and zoom.

    Incidents are aggregated once at `max_zoom`; lower zoom levels roll up those partial aggregates.
    """
    base_tiles = (
        incidents.filter(has_valid_coordinates() & (F.abs("latitude") <= MAX_LATITUDE))
        .groupBy(*map_tile(max_zoom))
        .agg(
            count("*").alias("incidents"),
            expr("count_if(response_s > 0) AS responses"),
            expr("sum(greatest(double(response_s), 0)) AS response_sum"),
            F.sum("longitude").alias("longitude_sum"),
            F.sum("latitude").alias("latitude_sum"),
        )
    )
    parent_keys = (
        expr(f"shiftright({axis}, {max_zoom} - zoom) AS {axis}")
        for axis in ("tile_x", "tile_y")
    )
    return (
        base_tiles.selectExpr("*", f"explode(sequence({min_zoom}, {max_zoom})) AS zoom")
        .groupBy("zoom", *parent_keys)
        .agg(
            F.sum("incidents").alias("incident_count"),
            expr("try_divide(sum(response_sum), sum(responses)) AS mean_response_s"),
            expr("sum(longitude_sum) / sum(incidents) AS longitude"),
            expr("sum(latitude_sum) / sum(incidents) AS latitude"),
        )
    )


def count_incidents_per_cell(incidents: DataFrame) -> DataFrame:
    """Compute and materialize the `incident_count` of each non-empty grid cell."""
    cells = incidents.filter(has_valid_coordinates()).groupBy(*grid_cell())
    return materialize(cells.agg(count("*").alias("incident_count")))


def find_hotspot_regions(
    incidents: DataFrame, density_factor: float = DENSITY_FACTOR
) -> DataFrame:
    """Return the dense grid cells, each with the ID and size of its connected component."""
    cells = count_incidents_per_cell(incidents)
    cell_count, total_incidents = cells.agg(count("*"), F.sum("incident_count")).first()
    dense_cells = cells.filter(
        f"incident_count * {cell_count}BD >= {density_factor} * {total_incidents or 0}"
    )
    labelled = materialize(with_regions(dense_cells))
    region_keys = ["region_x", "region_y"]
    region_sizes = labelled.groupBy(*region_keys).agg(
        count("*").alias("region_cells"),
        F.sum("incident_count").alias("region_incidents"),
    )
    return lookup_join(
        labelled.select(*CELL_COLUMNS, "incident_count", *region_keys),
        region_sizes,
        region_keys,
    )


@job
def incident_map_tiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate San Francisco's incidents into map tiles and write them partitioned by zoom."""
    tiles = build_tile_pyramid(read_city_incidents(spark, data_dir, SF, with_response))
    return write_table(
        tiles,
        resolve_output_folder(spark, output_dir),
        "map_tiles",
        partition_by=["zoom"],
    )


@job
def incident_hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous areas of high incident density in San Francisco."""
    return find_hotspot_regions(read_city_incidents(spark, data_dir, SF))


@job
def zip_geometric_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each San Francisco ZIP's geometric median, a marker position robust to bad geocodes."""
    geolocated = read_city_incidents(spark, data_dir, SF).filter(
        has_valid_coordinates()
    )
    return compute_geometric_medians(geolocated, "zipcode")

"""Points, distances, grid cells and map tiles. Points are `longitude`, `latitude` in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, sqrt, when

POINT_COLUMNS = ("longitude", "latitude")
CELL_COLUMNS = ("cell_x", "cell_y")

EARTH_RADIUS_KM = 6371

# Length of one degree at San Francisco's latitude, used for a planar approximation of the city.
KM_PER_DEGREE_EAST = 88
KM_PER_DEGREE_NORTH = 111

# A grid cell is about 180 m by 220 m, roughly one city block.
CELLS_PER_DEGREE = 500


def has_valid_coordinates() -> Column:
    """Check whether coordinates are in range and not (0, 0), which indicates failed geocoding."""
    # NaN sorts above every number, so it fails the range checks too.
    return expr(
        "coalesce(abs(longitude) <= 180 AND abs(latitude) <= 90"
        " AND (longitude != 0 OR latitude != 0), false)"
    )


def valid_coordinates() -> dict[str, Column]:
    """Return both coordinate columns keyed by name, set to null where the point is invalid."""
    return {axis: when(has_valid_coordinates(), col(axis)) for axis in POINT_COLUMNS}


def planar_distance_km(longitude: Column, latitude: Column) -> Column:
    """Return the planar distance in km from a row's coordinates to the given point."""
    east_km = (col("longitude") - longitude) * KM_PER_DEGREE_EAST
    north_km = (col("latitude") - latitude) * KM_PER_DEGREE_NORTH
    return sqrt(east_km * east_km + north_km * north_km)


def grid_cell() -> list[Column]:
    """Return the grid indices `cell_x` and `cell_y` for a row's coordinates."""
    return [
        expr(f"int(floor({CELLS_PER_DEGREE} * {axis})) AS {cell_col}")
        for axis, cell_col in zip(POINT_COLUMNS, CELL_COLUMNS)
    ]


def map_tile(zoom: int) -> list[Column]:
    """Return the Web Mercator tile indices `tile_x` and `tile_y` for a row's coordinates."""
    n_tiles = 2**zoom
    mercator_y = "asinh(tan(radians(latitude))) / pi()"
    return [
        expr(
            f"int(least(floor({n_tiles} * (longitude + 180) / 360), {n_tiles - 1})) AS tile_x"
        ),
        expr(f"int(floor({n_tiles} * (1 - {mercator_y}) / 2)) AS tile_y"),
    ]

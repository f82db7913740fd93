"""Nearest-neighbour search over a list of sites, such as fire stations, without a cross join."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from itertools import islice
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import least, lit, pandas_udf

from turnout.functions.geo import (
    EARTH_RADIUS_KM,
    KM_PER_DEGREE_EAST,
    KM_PER_DEGREE_NORTH,
    POINT_COLUMNS,
)
from turnout.workspace import materialize

# Maximum number of sites sent to the executors in one batch.
SITES_PER_PASS = 5000

_NEAREST_SITE_SCHEMA = "struct<distance_km: double, site: bigint>"


class Site(NamedTuple):
    number: int
    longitude: float
    latitude: float


def with_nearest_site(
    points: DataFrame,
    sites: Iterable[Site],
    on_globe: bool = False,
    other_than: Sequence[str] = (),
    per_pass: int = SITES_PER_PASS,
) -> DataFrame:
    """Add the nearest `site` and its `distance_km` to valid points, or nulls if there is none.

    Distances are planar, or great-circle if `on_globe` is set. Ties go to the smaller site number.
    `other_than` names columns holding the site numbers to exclude for each row.

    Sites are sent in the UDF closure to avoid a shuffle. They are processed in batches of
    `per_pass`, with each pass keeping the nearest site found so far.
    """
    site_iter = iter(sites)
    result_df = points.withColumn("nearest", lit(None).cast(_NEAREST_SITE_SCHEMA))
    while batch := sorted(islice(site_iter, per_pass)):
        candidate = _build_nearest_site_udf(batch, on_globe)(
            *POINT_COLUMNS, *other_than
        )
        result_df = result_df.withColumn("nearest", least("nearest", candidate))
        if len(batch) == per_pass:
            result_df = materialize(result_df)
    nearest_or_null = "IF(nearest.distance_km < double('inf'), nearest, NULL)"
    return result_df.selectExpr(
        "* EXCEPT (nearest)", f"inline(array({nearest_or_null}))"
    )


def _build_nearest_site_udf(sites: list[Site], on_globe: bool) -> Callable:
    """Build a vectorized UDF that finds the nearest site.

    Spark's higher-order array functions are interpreted, which makes them far slower.
    """
    site_ids, longitudes, latitudes = map(np.array, zip(*sites))

    def compute_distances(x: np.ndarray, y: np.ndarray, site_index: int) -> np.ndarray:
        dlon = x - longitudes[site_index]
        dlat = y - latitudes[site_index]
        if not on_globe:
            return np.sqrt(
                (dlon * KM_PER_DEGREE_EAST) ** 2 + (dlat * KM_PER_DEGREE_NORTH) ** 2
            )
        cos_lat_product = np.cos(np.radians(y)) * np.cos(
            np.radians(latitudes[site_index])
        )
        sin_half_dlon = np.sin(np.radians(dlon) / 2)
        sin_half_dlat = np.sin(np.radians(dlat) / 2)
        haversine = np.minimum(sin_half_dlat**2 + cos_lat_product * sin_half_dlon**2, 1)
        return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(haversine))

    @pandas_udf(_NEAREST_SITE_SCHEMA)
    def find_nearest(
        longitude: pd.Series, latitude: pd.Series, *excluded: pd.Series
    ) -> pd.DataFrame:
        x, y = longitude.to_numpy(), latitude.to_numpy()
        min_distance = np.full(len(x), np.inf)
        nearest_index = np.zeros(len(x), dtype=int)
        for site_index in range(len(site_ids)):
            distance = compute_distances(x, y, site_index)
            for column in excluded:
                distance[column.to_numpy() == site_ids[site_index]] = np.inf
            nearest_index[distance < min_distance] = site_index
            min_distance = np.minimum(min_distance, distance)
        return pd.DataFrame(
            {"distance_km": min_distance, "site": site_ids[nearest_index]}
        )

    return find_nearest

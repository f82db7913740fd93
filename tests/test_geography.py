"""Test geometric medians and station siting against brute-force NumPy implementations."""

from __future__ import annotations

import numpy as np
import pytest

from tests.samples import sf
from tests.support import collect_sorted_rows, query_source_rows
from turnout.plans.maps.density import zip_geometric_median
from turnout.plans.sql import VALID_POINT_CONDITION
from turnout.plans.stations.siting import (
    new_station_sites,
    station_closure_impact,
    station_relocation,
)

KM_PER_DEGREE = np.array([88.0, 111.0])
POINT_COLUMNS = ["longitude", "latitude"]


def pairwise_distances_km(points: np.ndarray, targets: np.ndarray) -> np.ndarray:
    return np.linalg.norm((points[:, None] - targets[None]) * KM_PER_DEGREE, axis=2)


def load_demand_and_stations(data_dir: str):
    points = query_source_rows("FROM sf WHERE usable", data_dir)[
        POINT_COLUMNS
    ].to_numpy()
    stations = query_source_rows(
        f"FROM sf_stations WHERE {VALID_POINT_CONDITION} ORDER BY fire_station",
        data_dir,
    )
    return points, stations


def find_min_mean_distance(points: np.ndarray) -> float:
    """Find the minimum mean distance by nested ternary search, as the objective is convex."""

    def ternary_search(cost, low: float, high: float) -> float:
        for _ in range(40):
            left = low + (high - low) * 0.49
            right = low + (high - low) * 0.51
            low, high = (low, right) if cost(left) < cost(right) else (left, high)
        return cost(low)

    unique_points, counts = np.unique(
        points * KM_PER_DEGREE, axis=0, return_counts=True
    )
    x, y = unique_points.T

    def min_cost_at_easting(east: float) -> float:
        return ternary_search(
            lambda north: counts @ np.hypot(x - east, y - north), y.min(), y.max()
        )

    return ternary_search(min_cost_at_easting, x.min(), x.max()) / len(points)


def check_medians(spark, data_dir: str) -> None:
    groups = query_source_rows("FROM sf WHERE usable", data_dir).groupby("zipcode")
    medians = {
        row.zipcode: row for row in zip_geometric_median(spark, data_dir).collect()
    }
    assert set(medians) == set(groups.groups)
    for zipcode, rows in groups:
        points = rows[POINT_COLUMNS].to_numpy()
        median = medians[zipcode]
        mean_distance = pairwise_distances_km(
            points, np.array([[median.longitude, median.latitude]])
        ).mean()
        assert median.point_count == len(points)
        assert median.mean_distance_km == pytest.approx(mean_distance, rel=1e-9, abs=0)
        assert mean_distance <= find_min_mean_distance(points) * 1.0001


def test_geometric_median_handles_edge_case_rows(spark, awkward_dir):
    check_medians(spark, awkward_dir)


def test_geometric_median_handles_degenerate_shapes(spark, tables):
    rng = np.random.default_rng(4)
    centres = np.array([(10, 10), (11, 10.1), (10.1, 11)])
    shapes = {
        "one place": [(-122.41, 37.77)] * 3,
        "two places": [(-122.4, 37.7), (-122.3, 37.8)],
        "a line": [(-122.4 + n / 1000, 37.7 - n / 500) for n in (0, 1, 2, 7, 30, 31)],
        "nearly a heavy point": [(1.0, 1.0)] * 141 + [(1.1, 1.0), (1.0, 1.1)] * 100,
        "far strays": [
            (-122.4, 37.7),
            (-122.400001, 37.7),
            (37.7, -89.0),
            (179.0, 1.0),
        ],
        "three towns": (
            np.repeat(centres, 150, axis=0) + rng.normal(0, 0.02, (450, 2))
        ).tolist(),
    }
    rows = [
        sf(zipcode=name, longitude=x, latitude=y)
        for name in shapes
        for x, y in shapes[name]
    ]
    check_medians(spark, tables(sf_incidents=rows))


@pytest.mark.parametrize("folder", ["awkward_dir", "delivered_dir"])
def test_relocation_matches_ten_k_means_iterations(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    points, stations = load_demand_and_stations(data_dir)
    origins = stations[POINT_COLUMNS].to_numpy()
    points = points[pairwise_distances_km(points, origins).min(axis=1) <= 10]
    centroids = origins.copy()
    for _ in range(10):
        nearest = pairwise_distances_km(points, centroids).argmin(axis=1)
        for index in np.unique(nearest):
            centroids[index] = points[nearest == index].mean(axis=0)
    distances = pairwise_distances_km(points, centroids)

    actual = collect_sorted_rows(station_relocation(spark, data_dir))
    assert [row[0] for row in actual] == list(stations.fire_station)
    for index, row in enumerate(actual):
        assigned_km = distances[distances.argmin(axis=1) == index, index]
        moved_km = np.linalg.norm((centroids[index] - origins[index]) * KM_PER_DEGREE)
        expected = (
            *centroids[index],
            moved_km,
            len(assigned_km),
            assigned_km.mean() if len(assigned_km) else None,
        )
        assert row[1:] == pytest.approx(expected, abs=1e-8)


def test_station_without_demand_is_not_relocated(spark, tables):
    stations = [
        {"fire_station": 1, "zipcode": "1", "longitude": -122.41, "latitude": 37.7},
        {"fire_station": 2, "zipcode": "1", "longitude": -120.0, "latitude": 37.0},
    ]
    incidents = [sf(longitude=-122.41)] * 7 + [sf(latitude=10.0)]
    data_dir = tables(sf_incidents=incidents, sf_stations=stations)
    expected = [(1, -122.41, 37.7, 0, 7, 0), (2, -120, 37, 0, 0, None)]
    assert collect_sorted_rows(station_relocation(spark, data_dir)) == expected


def test_single_station_has_no_backup(spark, tables):
    station = {"fire_station": 1, "zipcode": "1", "longitude": -122.4, "latitude": 37.7}
    data_dir = tables(sf_incidents=[sf()], sf_stations=[station])
    assert collect_sorted_rows(station_closure_impact(spark, data_dir)) == [
        (1, None, 1, 0, None)
    ]


def check_new_sites(spark, data_dir: str) -> int:
    points, stations = load_demand_and_stations(data_dir)
    cells, counts = np.unique(np.floor(points * 500), axis=0, return_counts=True)
    centres = (cells + 0.5) / 500
    covered = (
        pairwise_distances_km(centres, stations[POINT_COLUMNS].to_numpy()) <= 1
    ).any(axis=1)
    within_radius = pairwise_distances_km(centres, centres) <= 1
    expected = []
    while len(expected) < 5 and not covered.all():
        gains = within_radius @ (counts * ~covered)
        best_index = gains.argmax()
        covered |= within_radius[best_index]
        coverage = counts @ covered / len(points)
        expected.append(
            (len(expected) + 1, *cells[best_index], gains[best_index], coverage)
        )
    assert collect_sorted_rows(new_station_sites(spark, data_dir)) == expected
    return len(expected)


def test_new_sites_match_exhaustive_search(spark, awkward_dir, delivered_dir):
    assert (
        check_new_sites(spark, awkward_dir)
        == check_new_sites(spark, delivered_dir)
        == 5
    )


def test_site_search_stops_at_full_coverage(spark, tables):
    data_dir = tables(sf_incidents=[sf(), sf(longitude=-122.405), sf(longitude=-122.0)])
    assert check_new_sites(spark, data_dir) == 2

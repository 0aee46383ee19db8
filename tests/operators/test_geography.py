"""Tests for spatial searches and joins against brute-force pairwise distances."""

import math
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mortise.functions.geo import EARTH_RADIUS_M
from mortise.operators import proximity, spatial
from tests.support.frames import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
)

SCHEMA = "id bigint, longitude double, latitude double"
COORDINATES = st.tuples(st.floats(-180, 180), st.floats(-90, 90))
EDGE_CASE_LOCATIONS = [
    (0.0, 0.0),
    (180.0, 10.0),
    (-179.999, -45.0),
    (33.0, 90.0),
    (-120.0, -89.99),
]


def unit_vector(longitude: float, latitude: float) -> tuple[float, float, float]:
    lon = math.radians(longitude)
    lat = math.radians(latitude)
    return math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)


def distance_metres(a: tuple, b: tuple) -> float:
    chord = math.dist(unit_vector(*a[1:3]), unit_vector(*b[1:3]))
    return 2 * EARTH_RADIUS_M * math.asin(min(chord / 2, 1))


def random_points(count: int, spread_m: float, seed: int) -> list[tuple]:
    """Generate points around the edge-case locations, including near and exact duplicates."""
    rng = random.Random(seed)
    locations = [*EDGE_CASE_LOCATIONS, (-180.0, 10.0), (-77.0, 90.0)]
    while len(locations) < count:
        sigma = rng.choice([spread_m, spread_m, spread_m / 100]) / EARTH_RADIUS_M
        x, y, z = (
            rng.gauss(coord, sigma)
            for coord in unit_vector(*rng.choice(EDGE_CASE_LOCATIONS))
        )
        location = math.degrees(math.atan2(y, x)), math.degrees(
            math.atan2(z, math.hypot(x, y))
        )
        locations += [location] * rng.choice([1] * 20 + [6])
    return [(n, *location) for n, location in enumerate(locations)]


@pytest.mark.parametrize("centre", EDGE_CASE_LOCATIONS)
def test_grid_search_pushes_down_cell_filter_and_finds_all_matches(
    spark, store, centre
):
    points = random_points(400, 4000, seed=1)
    index = store.write(
        "cells", spatial.with_grid_cells(spark.createDataFrame(points, SCHEMA), 0.01)
    )
    result_df = spatial.search_cells(index, *centre, radius_m=5000)
    distances = [(point[0], distance_metres((0, *centre), point)) for point in points]
    assert_same_rows(
        collect_sorted_rows(result_df, "id", "distance_m"),
        [row for row in distances if row[1] <= 5000],
    )
    assert "GreaterThanOrEqual(cell_y" in get_physical_plan(result_df)


@settings(max_examples=2000, derandomize=True, database=None, deadline=None)
@given(COORDINATES, COORDINATES)
def test_bounding_box_contains_circle_boundary(centre, boundary_point):
    longitudes, (south, north) = spatial.bounding_box(
        *centre, distance_metres((0, *centre), (1, *boundary_point))
    )
    assert south <= boundary_point[1] <= north
    assert any(west <= boundary_point[0] <= east for west, east in longitudes)


def test_bounding_box_rejects_out_of_range_centre():
    with pytest.raises(ValueError):
        spatial.bounding_box(0, 91, 100)


@pytest.mark.parametrize("leaf_points", [20, 1000])
def test_radius_join_handles_tiny_to_infinite_radii(spark, monkeypatch, leaf_points):
    monkeypatch.setattr(proximity, "RADIUS_LEAF_POINTS", leaf_points)
    points = random_points(300, 4000, seed=2)
    radii = [0.001, 30.0, 5000.0, 9e6, 2.1e7, math.inf]
    centres = [(*point, radii[point[0] % len(radii)]) for point in points[:60]]
    pairs_df = proximity.radius_join(
        spark.createDataFrame(centres, f"{SCHEMA}, radius_m double"),
        spark.createDataFrame(points, SCHEMA),
    )
    expected = [
        (c[0], p[0]) for c in centres for p in points if distance_metres(c, p) <= c[3]
    ]
    assert collect_sorted_rows(pairs_df, "id", "target.id") == expected


@pytest.mark.parametrize("leaf_points", [3, 1000])
def test_nearest_join_matches_brute_force_for_any_leaf_size(
    spark, monkeypatch, leaf_points
):
    monkeypatch.setattr(proximity, "LEAF_POINTS", leaf_points)
    probes, targets = (
        [(*p, p[0] % 2) for p in random_points(300, 3000, seed)] for seed in (3, 4)
    )
    expected = []
    for probe in probes:
        candidates = (
            t for t in targets if t[3] == probe[3] and distance_metres(probe, t) <= 2000
        )
        ranked = sorted(
            candidates,
            key=lambda target: (round(distance_metres(probe, target), 3), target[0]),
        )
        expected += [
            (probe[0], n, t[0], distance_metres(probe, t))
            for n, t in enumerate(ranked[:2], 1)
        ]
    dfs = (
        spark.createDataFrame(rows, f"{SCHEMA}, kind int") for rows in (probes, targets)
    )
    nearest_df = proximity.nearest_join(*dfs, k=2, radius_m=2000, by=["kind"], key="id")
    assert_same_rows(
        collect_sorted_rows(nearest_df, "id", "position", "target.id", "distance_m"),
        expected,
    )


@pytest.mark.parametrize("leaf_points", [1, 1000])
def test_cluster_points_groups_neighbours_transitively(spark, monkeypatch, leaf_points):
    monkeypatch.setattr(proximity, "LEAF_POINTS", leaf_points)
    points = random_points(700, 350, seed=5)
    labels = list(range(len(points)))
    for a in points:
        for b in points[: a[0]]:
            if labels[a[0]] != labels[b[0]] and distance_metres(a, b) <= 100:
                low, high = sorted((labels[a[0]], labels[b[0]]))
                labels = [low if label == high else label for label in labels]
    sizes = Counter(labels)
    clusters_df = proximity.cluster_points(
        spark.createDataFrame(points, SCHEMA), "id", 100
    )
    assert collect_sorted_rows(clusters_df) == [
        (n, label, sizes[label]) for n, label in enumerate(labels)
    ]

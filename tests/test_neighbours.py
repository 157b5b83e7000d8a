"""Test neighbour searches against a brute-force distance matrix."""

import numpy as np
import pytest

from swellmark.operators.neighbours import (
    find_connected_components,
    find_nearest_neighbours,
)
from tests.support import assert_same_rows, create_df, collect_rows

HOME_SCHEMA = "station string, latitude double, longitude double"


@pytest.fixture(scope="module")
def homes():
    """Return station locations: worldwide, densely clustered, identical, across the antimeridian and near the pole."""
    rng = np.random.default_rng(0)
    coordinates = [
        *rng.uniform([-90, -180], [90, 180], (60, 2)),
        *rng.normal([54, 8], 1e-4, (60, 2)),
        *[(55.0, 9.0)] * 8,
        *[
            (lat, (lon + 180) % 360 - 180)
            for lat, lon in rng.normal([-20, 180], 2, (50, 2))
        ],
        *rng.uniform([88, -180], [90, 180], (15, 2)),
    ]
    return [
        (f"S{i:03}", *map(float, lat_lon))
        for i, lat_lon in enumerate(rng.permutation(coordinates))
    ]


def distance_matrix(locations):
    lat, lon = np.radians([location[1:] for location in locations]).T
    unit_vectors = np.c_[
        np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)
    ]
    return (
        2
        * 6371
        * np.arcsin(
            np.linalg.norm(unit_vectors[:, None] - unit_vectors, axis=-1).clip(max=2)
            / 2
        )
    )


@pytest.mark.parametrize("n_stations", [1, 3, None])
def test_nearest_neighbours_match_brute_force(spark, homes, n_stations):
    homes = homes[:n_stations]
    expected = []
    for (station, *_), distances in zip(homes, distance_matrix(homes).tolist()):
        neighbours = sorted(
            (km, other[0]) for km, other in zip(distances, homes) if other[0] != station
        )
        expected += [
            (station, rank, name, km)
            for rank, (km, name) in enumerate(neighbours[:3], start=1)
        ]
    assert_same_rows(
        collect_rows(find_nearest_neighbours(create_df(spark, HOME_SCHEMA, homes))),
        expected,
    )


def test_connected_components_and_degrees_match_brute_force(spark, homes):
    adjacency = distance_matrix(homes) <= 150
    reachability = np.linalg.matrix_power(adjacency, len(homes))
    expected = [
        (
            location[0],
            homes[component_mask.argmax()][0],
            component_mask.sum(),
            neighbour_mask.sum() - 1,
        )
        for location, neighbour_mask, component_mask in zip(
            homes, adjacency, reachability
        )
    ]
    assert (
        sorted(
            collect_rows(
                find_connected_components(
                    create_df(spark, HOME_SCHEMA, homes), tile_size=16
                )
            )
        )
        == expected
    )

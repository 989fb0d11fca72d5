"""Tests for connected components and nearest neighbours against locally computed reference results."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from cratewise.operators.components import connected_components
from cratewise.operators.nearest import find_nearest_neighbour
from tests.support import MANY_PARTITIONS, settings, collect_sorted_tuples

POINTS_SCHEMA = "id long, lat double, lon double, open boolean"


@pytest.mark.parametrize("collapsed_at_once", [7, 1_000_000])
def test_connected_components_handles_long_chains_stars_and_cycles(
    spark, collapsed_at_once
):
    nodes = [f"{letter}{i}" for letter in "añZ😀" for i in range(60)]
    random.Random(1).shuffle(nodes)
    chain = nodes[:150]
    star = nodes[150:230]
    cycle = nodes[230:239]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        *zip(cycle, cycle[1:] + cycle),
    ]
    edges_df = spark.createDataFrame(
        [*edges, (nodes[-1], nodes[-1]), (nodes[0], None)], "a string, b string"
    )
    expected = sorted(
        (node, min(component))
        for component in (chain, star, cycle)
        for node in component
    )
    assert (
        collect_sorted_tuples(
            connected_components(edges_df, "a", "b", collapsed_at_once)
        )
        == expected
    )


def brute_force_nearest(points):
    ids, lat, lon, is_open = map(np.array, zip(*points))
    delta_lat = np.radians(lat - lat[:, None])
    delta_lon = np.radians(lon - lon[:, None])
    cos_lat_product = np.outer(np.cos(np.radians(lat)), np.cos(np.radians(lat)))
    haversine = np.minimum(
        np.sin(delta_lat / 2) ** 2 + cos_lat_product * np.sin(delta_lon / 2) ** 2, 1
    )
    distances_km = np.where(
        is_open & (ids != ids[:, None]),
        2 * 6371 * np.arcsin(np.sqrt(haversine)),
        np.inf,
    )
    return (
        ids[distances_km.round(9).argmin(axis=1)].tolist(),
        distances_km.min(axis=1).tolist(),
    )


def test_nearest_neighbour_handles_clusters_poles_antimeridian_and_remote_points(spark):
    rng = random.Random(2)

    def generate_cluster(count, lat, lon, spread, open_probability):
        for _ in range(count):
            wrapped_lon = (lon + rng.uniform(-spread, spread) + 180) % 360 - 180
            yield min(
                lat + rng.uniform(-spread, spread), 90.0
            ), wrapped_lon, rng.random() < open_probability

    locations = [
        *generate_cluster(600, 20, -40, 0.0001, 0.5),
        *generate_cluster(300, 20, -40, 3, 0.1),
        *generate_cluster(200, 5, 5, 0, 0.3),
        *generate_cluster(100, 0, 180, 0.5, 0.3),
        *generate_cluster(60, 89.5, 0, 1, 0.3),
        *generate_cluster(100, -30, 60, 55, 0),
        *(
            (float(lat), float(lon), True)
            for lat in (-1, 0, 1)
            for lon in (-101, -100, -99)
        ),
    ]
    points = [
        (point_id, *location)
        for point_id, location in enumerate(rng.sample(locations, len(locations)))
    ]
    with settings(spark, MANY_PARTITIONS):
        df = spark.createDataFrame(points, POINTS_SCHEMA)
        _, actual_ids, actual_km = zip(
            *collect_sorted_tuples(
                find_nearest_neighbour(df, "id", "lat", "lon", col("open"))
            )
        )
    expected_ids, expected_km = brute_force_nearest(points)
    assert list(actual_ids) == expected_ids
    assert list(actual_km) == pytest.approx(expected_km, abs=1e-9)


def test_single_candidate_has_no_neighbour(spark):
    df = spark.createDataFrame(
        [(1, 3.0, 4.0, True), (2, 3.0, 4.0, None)], POINTS_SCHEMA
    )
    assert collect_sorted_tuples(
        find_nearest_neighbour(df, "id", "lat", "lon", col("open"))
    ) == [
        (1, None, None),
        (2, 1, 0.0),
    ]

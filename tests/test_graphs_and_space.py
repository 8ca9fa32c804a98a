"""Check connected components, nearest neighbours and distance clusters against brute-force implementations."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest

from citytide.operators import spatial
from citytide.operators.components import with_connected_component
from citytide.operators.spatial import find_nearest_neighbours, with_distance_cluster
from citytide.schemas import DOUBLE, INT
from tests.compare import assert_same_rows
from tests.samples import make_df
from tests.test_shuffles import find_write_plan, shuffles

DEGREES_PER_METRE = 180 / math.pi / 6_371_000


def haversine_metres(point_a: tuple, point_b: tuple) -> float:
    lat_term, lon_term = (
        math.sin(math.radians(b - a) / 2) ** 2 for a, b in zip(point_a, point_b)
    )
    haversine = (
        lat_term
        + math.cos(math.radians(point_a[0]))
        * math.cos(math.radians(point_b[0]))
        * lon_term
    )
    return 2 * 6_371_000 * math.asin(math.sqrt(min(haversine, 1)))


def brute_force_components(node_count: int, edges) -> set[frozenset]:
    components = [{node} for node in range(node_count)]
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            for node in components[b].copy():
                components[node] = components[a]
    return set(map(frozenset, components))


def collect_components(labelled_df) -> set[frozenset]:
    ids_by_component = defaultdict(set)
    for row in labelled_df.select("id", "component").collect():
        ids_by_component[row.component].add(row.id)
    return set(map(frozenset, ids_by_component.values()))


@pytest.fixture(scope="module")
def positions() -> list[tuple[float, float]]:
    """Return (lat, lon) points that cover a range of densities and edge cases.

    Includes clusters from millimetres to kilometres wide, duplicates, points near the pole and the antimeridian,
    and two pairs of parallel lines just over the 250 m threshold apart, one of them bridged by an extra point.
    """
    rng = random.Random(5)

    def make_cluster(lat, lon, width_m, count):
        return [
            (
                lat + rng.random() * width_m * DEGREES_PER_METRE,
                lon + rng.random() * width_m * DEGREES_PER_METRE,
            )
            for _ in range(count)
        ]

    def make_line(lat, lon):
        return [(lat, lon + step * 4 * DEGREES_PER_METRE) for step in range(30)]

    return [
        *make_cluster(10, 20, 4000, 150),
        *make_cluster(10.01, 20.01, 30, 120),
        *make_cluster(10.01, 20.01, 0.002, 40),
        *make_cluster(10.03, 20.03, 0.000_001, 12),
        *[(10.02, 20.02)] * 7,
        *[
            (90 - rng.random() * 700 * DEGREES_PER_METRE, rng.uniform(-180, 180))
            for _ in range(20)
        ],
        *[
            (lat, (lon + 180) % 360 - 180)
            for lat, lon in make_cluster(-5, 179.996, 900, 20)
        ],
        *make_line(30, 40),
        *make_line(30 + 250.01 * DEGREES_PER_METRE, 40),
        *make_line(31, 40),
        *make_line(31 + 250.01 * DEGREES_PER_METRE, 40),
        (31 + 0.02 * DEGREES_PER_METRE, 40 + 60 * DEGREES_PER_METRE),
        (-60, -60),
    ]


def make_points_df(spark, positions):
    return make_df(
        spark,
        {"id": INT, "lat": DOUBLE, "lon": DOUBLE},
        [(point_id, *point) for point_id, point in enumerate(positions)],
    )


def test_connected_components_handle_long_chains_and_hubs(spark):
    nodes = random.Random(1).sample(range(300), 300)
    edges = [
        *zip(nodes, nodes[1:150]),
        *((nodes[150], leaf) for leaf in nodes[151:280]),
        (nodes[290], nodes[290]),
    ]
    edges_df = make_df(spark, {"a": INT, "b": INT}, edges * 2)
    labelled_df = with_connected_component(
        make_df(spark, {"id": INT}, [(node,) for node in nodes]), "id", edges_df
    )
    assert collect_components(labelled_df) == brute_force_components(300, edges)


def test_nearest_neighbours_are_exact_at_every_density(strained, positions):
    # Exclude evenly spaced points, because floating-point rounding in the sine would decide their ties.
    positions = [point for point in positions if not 29 < point[0] < 32]
    expected = []
    for point_id, point in enumerate(positions):
        neighbours = sorted(
            (haversine_metres(point, other), other_id)
            for other_id, other in enumerate(positions)
            if other_id != point_id
        )
        expected += [
            (point_id, rank, other_id, distance)
            for rank, (distance, other_id) in enumerate(neighbours[:3], 1)
            if distance <= 1000
        ]
    assert_same_rows(
        find_nearest_neighbours(make_points_df(strained, positions), 3, 1000.0),
        expected,
    )


def test_distance_clusters_are_exact_at_every_density(spark, positions):
    edges = [
        (a, b)
        for a, point in enumerate(positions)
        for b in range(a)
        if haversine_metres(point, positions[b]) <= 250
    ]
    labelled_df = with_distance_cluster(make_points_df(spark, positions), 250.0)
    assert collect_components(labelled_df) == brute_force_components(
        len(positions), edges
    )


def test_unresolved_pairs_raise_instead_of_being_treated_as_unlinked(
    spark, monkeypatch
):
    monkeypatch.setattr(spatial, "_LEVELS", 0)
    with pytest.raises(RuntimeError, match="halvings"):
        with_distance_cluster(make_points_df(spark, [(37.5, 127.0)]), 250.0)


def test_cube_pair_shuffles_get_enough_partitions_for_few_cubes(small_tasks, writes):
    isolated_points = [(10.0 + step, 20.0) for step in range(20)]
    assert len(
        collect_components(
            with_distance_cluster(make_points_df(small_tasks, isolated_points), 250.0)
        )
    ) == len(isolated_points)
    plan = find_write_plan(writes, "cube_pairs")
    assert set(shuffles(plan)) == {12}

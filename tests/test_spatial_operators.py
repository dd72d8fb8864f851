"""Tests that compare spatial joins and graph operators with brute-force reference results."""

import heapq
import itertools
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, assert_same_rows, box, haversine
from zonescout.operators import containment
from zonescout.operators.components import connected_components
from zonescout.operators.neighbourhoods import neighbourhoods
from zonescout.operators.paths import compute_shortest_distances
from zonescout.operators.proximity import join_within_distance
from zonescout.plans.clusters import find_dbscan_clusters
from zonescout.storage.scratch import materialize

SHAPE_SCHEMA = "shape array<array<array<array<double>>>>"
POSITION_SCHEMA = "latitude double, longitude double"


def random_points_around(
    rng, count: int, latitude: float, longitude: float, sigma_m: float
) -> list[tuple]:
    lat_sigma = sigma_m / 111_195
    lon_sigma = lat_sigma / math.cos(math.radians(latitude))
    return [
        (
            min(rng.gauss(latitude, lat_sigma), 90.0),
            (rng.gauss(longitude, lon_sigma) + 180) % 360 - 180,
        )
        for _ in range(count)
    ]


def test_point_on_shared_boundary_matches_exactly_one_area(spark):
    side = 1 / 64
    upper_left = [[0.0, 0.0], [side, side], [0.0, side], [0.0, 0.0]]
    lower_right = [[0.0, 0.0], [side, side], [side, 0.0], [0.0, 0.0]]
    shapes = [
        upper_left,
        lower_right,
        box(side, 0, 2 * side, side),
        box(0, -side, 2 * side, 0),
    ]
    areas = spark.createDataFrame(
        [(n, [[s]]) for n, s in enumerate(shapes)], f"area int, {SHAPE_SCHEMA}"
    )
    expected = [
        ("diagonal", side / 2, side / 2, 1, 1),
        ("upright", side / 2, side, 2, 1),
        ("level", 0.0, side / 2, 1, 1),
        ("corner of three", 0.0, side, 2, 1),
        ("western rim", side / 2, 0.0, 0, 1),
        ("northern rim", side, side / 2, None, 0),
        ("eastern rim", side / 2, 2 * side, None, 0),
    ]
    points = spark.createDataFrame(
        [row[:3] for row in expected], f"name string, {POSITION_SCHEMA}"
    )
    assert_rows(containment.first_containing(points, areas), expected)


def test_containment_join_handles_annulus_with_many_cells_and_vertices(spark):
    def make_circle(radius: float) -> list[list[float]]:
        angles = [math.tau * (step % 3000) / 3000 for step in range(3001)]
        return [
            [radius * math.cos(angle), radius * math.sin(angle)] for angle in angles
        ]

    rng = random.Random(1)
    points = [(rng.uniform(-0.3, 0.3), rng.uniform(-0.3, 0.3)) for _ in range(1000)]
    areas = spark.createDataFrame(
        [(7, [[make_circle(0.25), make_circle(0.1)]])], f"area int, {SHAPE_SCHEMA}"
    )
    actual = containment.join_containing_areas(
        spark.createDataFrame(points, POSITION_SCHEMA), areas
    )
    assert_rows(
        actual, [(*point, 7) for point in points if 0.1 < math.hypot(*point) < 0.25]
    )


def test_intersection_join_handles_corner_and_edge_contacts(spark):
    rng, step = random.Random(7), 1 / 128

    def random_interval() -> list[int]:
        start = rng.randrange(-9, 9)
        return [start, start + rng.choice([0, 0, 1, 2, 9])]

    def make_shape(*boxes: tuple) -> list:
        return [[box(*(bound * step for bound in bounds)) for bounds in boxes]]

    def rasterize_box(
        west: int, south: int, east: int, north: int, inset: int = 0
    ) -> set:
        """Return a box's points on a double-resolution grid; ``inset=1`` excludes the boundary."""
        xs = range(2 * west + inset, 2 * east + 1 - inset)
        ys = range(2 * south + inset, 2 * north + 1 - inset)
        return set(itertools.product(xs, ys))

    shell = (-5, -5, 5, 5)
    hole = (-3, -3, 3, 3)
    small_box = (6, 6, 7, 7)
    areas = [(0, make_shape(shell, hole)), (1, make_shape(small_box))]
    area_points = [
        rasterize_box(*shell) - rasterize_box(*hole, inset=1),
        rasterize_box(*small_box),
    ]
    shapes, expected = [], []
    for shape_id in range(1500):
        (west, east), (south, north) = random_interval(), random_interval()
        kind = ["point", "line", "polygon"][(west < east) + (south < north)]
        ((ring,),) = make_shape((west, south, east, north))
        vertices = {"point": ring[:1], "line": ring[2::-2], "polygon": ring}[kind]
        shapes.append((shape_id, kind, [[vertices]]))
        points = rasterize_box(west, south, east, north)
        expected += [
            (area, shape_id, kind) for area in (0, 1) if points & area_points[area]
        ]
    actual = containment.join_intersecting_areas(
        spark.createDataFrame(shapes, f"number int, kind string, {SHAPE_SCHEMA}"),
        spark.createDataFrame(areas, f"area int, {SHAPE_SCHEMA}"),
    )
    assert_rows(actual, expected)


@pytest.mark.parametrize("targets_per_task", [None, 3])
def test_distance_join_across_latitudes_and_the_antimeridian(spark, targets_per_task):
    rng = random.Random(2)
    centres = [(0, 0), (31, 30), (-55, -70), (80, 179.99), (89.998, 0)]
    points = list(
        enumerate(
            p for centre in centres for p in random_points_around(rng, 60, *centre, 500)
        )
    )
    rows = [(n, n % 2, *position) for n, position in points]
    origins = spark.createDataFrame(rows, f"a int, kind int, {POSITION_SCHEMA}")
    targets = origins.withColumnRenamed("a", "b")
    pairs = join_within_distance(
        origins, targets, 400, ["kind"], targets_per_task=targets_per_task
    )
    expected = [
        (a, b)
        for a, origin in points
        for b, target in points
        if a % 2 == b % 2 and haversine(*origin, *target) <= 400
    ]
    assert_rows(pairs.select("a", "b"), expected)


def test_box_aggregation_counts_dense_sites_exactly_without_enumerating_pairs(spark):
    rng = random.Random(3)
    positions = random_points_around(rng, 700, 60, -3, 20) + random_points_around(
        rng, 300, 60, -3, 300
    )
    rows = [(n, 1 + n % 3, *position) for n, position in enumerate(positions)]
    sites = materialize(
        spark.createDataFrame(rows, f"site int, weight bigint, {POSITION_SCHEMA}")
    )
    neighbour_weights = [
        [w for _, w, *target in rows if haversine(*origin, *target) <= 200]
        for origin in positions
    ]

    neighbours = materialize(neighbourhoods(sites, 200, [], max_sites=16))
    weights = neighbours.groupBy("site").agg(F.sum("other_weight"))
    assert_rows(weights, list(enumerate(map(sum, neighbour_weights))))
    assert neighbours.count() < sum(map(len, neighbour_weights)) / 10


def test_hotspot_handling_does_not_materialize_distant_sites(spark, monkeypatch):
    rng = random.Random(7)
    positions = random_points_around(rng, 300, 31, 30, 2) + random_points_around(
        rng, 3_000, 40, 10, 20_000
    )
    rows = [(n, 1, *position) for n, position in enumerate(positions)]
    sites = materialize(
        spark.createDataFrame(rows, f"site int, weight bigint, {POSITION_SCHEMA}")
    )
    materialized_dfs = []
    monkeypatch.setattr(
        "zonescout.operators.neighbourhoods.materialize",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )
    neighbours = neighbourhoods(sites, 200, [], max_sites=16)
    weights = neighbours.filter("site < 300").groupBy("site").sum("other_weight")
    assert_rows(weights, [(site, 300) for site in range(300)])
    assert materialized_dfs
    assert all(df.filter("latitude > 32").isEmpty() for df in materialized_dfs)


def test_dbscan_clusters_match_with_and_without_box_aggregation(spark):
    rng = random.Random(4)
    positions = [
        p
        for step in range(6)
        for p in random_points_around(rng, 40, 31, 30 + step / 150, 110)
    ]
    rows = [(f"p{n}", "cafe", *position) for n, position in enumerate(positions)]
    places = spark.createDataFrame(
        rows, f"place_id string, category string, {POSITION_SCHEMA}"
    )
    baseline = find_dbscan_clusters(places, metres=100)
    assert baseline.select("standing").distinct().count() == 3
    assert_same_rows(find_dbscan_clusters(places, metres=100, max_sites=2), baseline)


@pytest.mark.parametrize("node_type", ["bigint", "string"])
def test_connected_components_of_long_chains_and_a_hub_across_partitions(
    spark, settings, node_type
):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 50,
        }
    )
    rng = random.Random(5)
    ids = [
        n if node_type == "bigint" else f"é{n}" for n in rng.sample(range(10**6), 2002)
    ]
    chains = [ids[:1000], ids[1000:1500]]
    spokes = ids[1500:2001]
    self_loop = ids[2001:]
    edges = [(c[n], c[n + 1], 0.0, n / 100) for c in chains for n in range(len(c) - 1)]
    edges += [
        (spoke, spokes[0], rng.uniform(0, 9), rng.uniform(0, 9)) for spoke in spokes[1:]
    ]
    edges += [(*self_loop, *self_loop, 5.0, 5.0), *edges[:20]]
    edges_df = spark.createDataFrame(
        edges, f"source {node_type}, target {node_type}, {POSITION_SCHEMA}"
    )
    expected = [
        (node, min(component))
        for component in [*chains, spokes, self_loop]
        for node in component
    ]
    assert_rows(connected_components(edges_df, edges_per_stretch=100), expected)


@pytest.mark.parametrize("every_node", [1, 7])
@pytest.mark.parametrize("max_edges", [10_000, 150])
def test_shortest_distances_match_dijkstra(spark, max_edges, every_node):
    rng = random.Random(6)
    coords = {
        30 * y + x: (31 + y / 400, 30 + x / 300) for y in range(8) for x in range(30)
    }
    neighbours = [
        (n, n + step) for n in coords for step in (1, 30) if n + step in coords
    ]
    edges = [
        (
            a,
            b,
            haversine(*coords[a], *coords[b]) * rng.uniform(1, 1.5),
            a % 5 > 0,
            b % 7 > 0,
            *coords[a],
        )
        for a, b in neighbours
        if rng.random() < 0.8
    ]
    sources = [
        (node, label, *coords[node])
        for label in "xy"
        for node in rng.sample(sorted(coords), 5)
    ]

    adjacency, distances = defaultdict(list), {}
    for a, b, length, forward, backward, *_ in edges:
        adjacency[a] += [(b, length)] * forward
        adjacency[b] += [(a, length)] * backward
    heap = sorted((0.0, node, label) for node, label, *_ in sources)
    while heap:
        distance, node, label = heapq.heappop(heap)
        if distance <= 1200 and (node, label) not in distances:
            distances[node, label] = distance
            for neighbour, length in adjacency[node]:
                heapq.heappush(heap, (distance + length, neighbour, label))

    edge_schema = "source bigint, target bigint, length_m double, forward boolean, backward boolean"
    targets = [(node, *coords[node]) for node in coords if node % every_node == 0]
    actual = compute_shortest_distances(
        spark.createDataFrame(edges, f"{edge_schema}, {POSITION_SCHEMA}"),
        spark.createDataFrame(sources, f"node bigint, label string, {POSITION_SCHEMA}"),
        1200,
        max_edges,
        (
            spark.createDataFrame(targets, f"node bigint, {POSITION_SCHEMA}")
            if every_node > 1
            else None
        ),
    )
    assert_rows(
        actual,
        [
            (*key, distance)
            for key, distance in distances.items()
            if key[0] % every_node == 0
        ],
    )

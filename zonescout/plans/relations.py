"""Assemble the member ways of OSM relations into polygons with holes."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonescout.functions.columns import with_pushdown_barrier
from zonescout.functions.geometry import area_centroid, to_square_km
from zonescout.functions.tags import TagQuery, has_any_tag, tag
from zonescout.plans.features import build_way_paths
from zonescout.storage.scratch import materialize

AREA_TYPES = ("multipolygon", "boundary")

Ring = list[list[float]]


def assemble(
    elements: DataFrame, way_nodes: DataFrame, members: DataFrame
) -> DataFrame:
    """Return ``(relation_id, members, status, boundary)`` for every area relation.

    ``members`` has ``relation_id``, ``type``, ``ref`` (the raw value), ``member_id`` and
    ``role``. Only outer and inner ways are used, deduplicated per role. ``status`` is 'incomplete'
    if there is no outer way or a member way is missing or broken, 'unclosed' if the endpoints of a
    role's ways do not pair up, and otherwise 'ok'. Only 'ok' relations get a boundary. Building it
    collects the relation's ways into one row; OSM limits a relation to 32,000 members.
    """
    relations = elements.filter("osm_type = 'relation'").filter(
        tag("type").isin(*AREA_TYPES)
    )
    relations = relations.select(F.col("osm_id").alias("relation_id")).distinct()
    member_ways = materialize(
        members.filter("type = 'way' AND role IN ('outer', 'inner')")
        .join(relations, "relation_id", "semi")
        .selectExpr(
            "relation_id",
            "role",
            "member_id AS way_id",
            "nvl2(member_id, NULL, ref) AS ref",
        )
        .distinct()
    )
    paths = build_way_paths(
        member_ways.select("way_id").dropna(), elements, way_nodes, few=True
    )
    valid_paths = paths.filter("NOT is_broken").selectExpr(
        "way_id",
        "array(path[0].node_id, element_at(path, -1).node_id) AS ends",
        "transform(path, v -> array(v.longitude, v.latitude)) AS coords",
    )
    ways = materialize(member_ways.join(valid_paths, "way_id", "left"))
    statuses = materialize(_validate_relations(relations, ways))
    boundaries = (
        ways.join(statuses.filter("status = 'ok'"), "relation_id", "semi")
        .groupBy("relation_id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(way_id, role, ends, coords))) AS ways"
            )
        )
        .select("relation_id", _stitch_boundary("ways").alias("boundary"))
    )
    return statuses.join(boundaries, "relation_id", "left")


def compute_geometry_metrics(assembled: DataFrame) -> DataFrame:
    """Replace ``boundary`` with its shell count, hole count, centroid and area."""
    shell_count = F.array_size("boundary")
    return assembled.withColumn(
        "centre", with_pushdown_barrier(area_centroid("boundary"))
    ).select(
        *assembled.drop("boundary").columns,
        shell_count.alias("shells"),
        (F.array_size(F.flatten("boundary")) - shell_count).alias("holes"),
        F.col("centre.y").alias("latitude"),
        F.col("centre.x").alias("longitude"),
        to_square_km("centre.weight", "centre.y").alias("area_km2"),
    )


def with_boundaries(elements: DataFrame, assembled: DataFrame) -> DataFrame:
    """Add ``boundary`` to the elements; it is null except for assembled relations."""
    boundaries = assembled.select(F.col("relation_id").alias("osm_id"), "boundary")
    relations = elements.filter("osm_type = 'relation'").join(
        boundaries, "osm_id", "left"
    )
    non_relations = elements.filter("osm_type != 'relation'")
    return non_relations.unionByName(relations, allowMissingColumns=True)


def find_unassembled_relations(
    elements: DataFrame, assembled: DataFrame, queries: dict[str, TagQuery]
) -> DataFrame:
    """Return ``(relation_id, name, status)`` for matching named relations with no boundary."""
    matches_any_query = F.array_contains(
        F.array(*map(has_any_tag, queries.values())), True
    )
    return (
        elements.filter("osm_type = 'relation'")
        .filter(matches_any_query & tag("name").isNotNull())
        .select(F.col("osm_id").alias("relation_id"), tag("name").alias("name"))
        .join(assembled.select("relation_id", "status"), "relation_id", "left")
        .fillna("no_area", "status")
        .filter("status != 'ok'")
    )


def _validate_relations(relations: DataFrame, ways: DataFrame) -> DataFrame:
    """Derive each relation's member count and status from the endpoints of its ways.

    Every way contributes two endpoints; both are null for a missing or broken way.
    """
    endpoints = ways.selectExpr(
        "relation_id", "role", "explode(array(ends[0], ends[1])) AS node_id"
    )
    relation_stats = (
        endpoints.groupBy(*endpoints.columns)
        .count()
        .groupBy("relation_id")
        .agg(
            F.expr("int(sum(count) / 2) AS members"),
            F.expr(
                "bool_or(role = 'outer') AND bool_and(node_id IS NOT NULL) AS is_complete"
            ),
            F.expr("bool_and(count = 2) AS is_closed"),
        )
    )
    return relations.join(relation_stats, "relation_id", "left").selectExpr(
        "relation_id",
        "coalesce(members, 0) AS members",
        "IF(is_complete, IF(is_closed, 'ok', 'unclosed'), 'incomplete') AS status",
    )


def _stitch_boundary(ways_column: str) -> Column:
    @F.arrow_udf("array<array<array<array<double>>>>")
    def stitch(relations: pa.Array) -> pa.Array:
        boundary_type = pa.list_(pa.list_(pa.list_(pa.list_(pa.float64()))))
        return pa.concat_arrays(
            [
                pa.array([_build_polygons(ways.as_py())], boundary_type)
                for ways in relations
            ]
        )

    return stitch(ways_column)


def _build_polygons(ways: list[dict]) -> list[list[Ring]]:
    """Build polygons, assigning each hole to the innermost shell containing most of its vertices."""
    shells, holes = (
        _build_rings([w for w in ways if w["role"] == role])
        for role in ("outer", "inner")
    )
    polygons = [
        [shell]
        for shell in sorted(shells, key=lambda ring: np.ptp(ring, axis=0).prod())
    ]
    for hole in holes:
        inside_counts = (
            [_count_vertices_inside(hole, shell) for shell, *_ in polygons]
            if shells[1:]
            else [0]
        )
        polygons[np.argmax(inside_counts)].append(hole)
    return polygons


def _build_rings(ways: list[dict]) -> list[Ring]:
    """Chain ways into closed rings, assuming exactly two endpoints meet at every end node."""
    way_indices_by_node = defaultdict(list)
    for index, way in enumerate(ways):
        for node in way["ends"]:
            way_indices_by_node[node].append(index)
    rings, unvisited = [], dict(enumerate(ways))
    while unvisited:
        _, way = unvisited.popitem()
        (start, node), ring = way["ends"], list(way["coords"])
        while node != start:
            way = unvisited.pop(
                next(index for index in way_indices_by_node[node] if index in unvisited)
            )
            direction = 1 if way["ends"][0] == node else -1
            ring += way["coords"][::direction][1:]
            _, node = way["ends"][::direction]
        rings.append(ring)
    return rings


def _count_vertices_inside(ring: Ring, shell: Ring) -> int:
    (x1, y1), (x2, y2) = np.transpose(shell[:-1]), np.transpose(shell[1:])

    def is_inside(x: float, y: float) -> int:
        is_east = ((x2 - x1) * (y - y1) > (x - x1) * (y2 - y1)) == (y2 > y1)
        return np.count_nonzero(((y1 <= y) != (y2 <= y)) & is_east) % 2

    return sum(is_inside(x, y) for x, y in ring)

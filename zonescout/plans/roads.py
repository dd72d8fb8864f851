"""Road network segments, density per zone, connected components and shortest-path distances."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonescout.functions.columns import constant
from zonescout.functions.geometry import distance_m
from zonescout.functions.tags import tag
from zonescout.operators.components import connected_components
from zonescout.operators.paths import compute_shortest_distances
from zonescout.operators.proximity import join_within_distance
from zonescout.operators.sequences import with_next_row
from zonescout.operators.skew import MAX_GROUP_ROWS, find_large_groups, lookup_join
from zonescout.plans import zones as zoning
from zonescout.plans.features import resolve_way_vertices

# Accessibility weight per kilometre of each road class; other classes default to 1.
CLASS_WEIGHTS = {"motorway": 2.0, "trunk": 2.0, "primary": 2.0}

_JUNCTION_DEGREE = 3


def build_segments(
    elements: DataFrame, way_nodes: DataFrame, *extra_tags: str
) -> DataFrame:
    """Split roads into segments between consecutive nodes, with a column per extra tag.

    A missing node drops only its two adjacent segments.
    """
    roads = (
        elements.filter("osm_type = 'way'")
        .select(
            F.col("osm_id").alias("way_id"),
            *(tag(key).alias(key) for key in ["highway", *extra_tags]),
        )
        .filter("highway IS NOT NULL")
    )
    # A way too long for one task must have large absolute seq values, so filtering on seq lets
    # Parquet statistics skip nearly all rows.
    high_seq_nodes = way_nodes.filter(
        ~F.col("seq").between(-MAX_GROUP_ROWS // 4, MAX_GROUP_ROWS // 4)
    )
    long_ways = find_large_groups(high_seq_nodes, "way_id", MAX_GROUP_ROWS // 2)
    return (
        with_next_row(
            resolve_way_vertices(roads, elements, way_nodes),
            "way_id",
            ["seq"],
            long_ways,
        )
        .filter(
            "node_id != next.node_id AND latitude IS NOT NULL AND next.latitude IS NOT NULL"
        )
        .selectExpr(
            "way_id",
            "seq",
            "highway",
            *(f"`{key}`" for key in extra_tags),
            "node_id AS from_node",
            "next.node_id AS to_node",
            "longitude AS lon1",
            "latitude AS lat1",
            "next.longitude AS lon2",
            "next.latitude AS lat2",
        )
        .withColumn("length_m", distance_m("lat1", "lon1", "lat2", "lon2"))
    )


def explode_segment_endpoints(road_segments: DataFrame) -> DataFrame:
    """Return ``(way_id, node_id, latitude, longitude)`` for both endpoints of every segment."""
    return road_segments.selectExpr(
        "way_id",
        "inline(array("
        "  struct(from_node AS node_id, lat1 AS latitude, lon1 AS longitude),"
        "  struct(to_node AS node_id, lat2 AS latitude, lon2 AS longitude)))",
    )


def get_node_positions(road_segments: DataFrame) -> DataFrame:
    """Deduplicate segment endpoints by position, keeping the lowest ``node_id``."""
    endpoints = explode_segment_endpoints(road_segments)
    return endpoints.groupBy("latitude", "longitude").agg(
        F.min("node_id").alias("node_id")
    )


def to_graph_edges(
    road_segments: DataFrame, forward: str = "true", backward: str = "true"
) -> DataFrame:
    """Convert segments to the edge schema used by the graph operators.

    ``forward`` and ``backward`` are SQL predicates for whether each direction is traversable.
    """
    return road_segments.selectExpr(
        "from_node AS source",
        "to_node AS target",
        "length_m",
        f"{forward} AS forward",
        f"{backward} AS backward",
        "lat1 AS latitude",
        "lon1 AS longitude",
    )


def sum_length_per_zone(
    road_segments: DataFrame,
    zones: DataFrame,
    class_weights: Mapping[str, float] = CLASS_WEIGHTS,
) -> DataFrame:
    """Sum ``road_km`` and ``weighted_km`` per zone with roads, assigning segments by midpoint."""
    weight = F.try_element_at(
        constant(dict(class_weights), "map<string,double>"), "highway"
    )
    midpoints = road_segments.select(
        "way_id",
        "seq",
        F.expr("(lat1 + lat2) / 2 AS latitude"),
        F.expr("(lon1 + lon2) / 2 AS longitude"),
        F.expr("length_m / 1000 AS km"),
        F.coalesce(weight, F.lit(1.0)).alias("weight"),
    )
    return (
        zoning.locate_points(midpoints, zones)
        .filter("zone_id IS NOT NULL")
        .groupBy("zone_id")
        .agg(F.expr("sum(km) AS road_km"), F.expr("sum(km * weight) AS weighted_km"))
    )


def accessibility(road_segments: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute each zone's road length, junction count and weighted km per square kilometre."""
    junctions = (
        explode_segment_endpoints(road_segments)
        .groupBy("node_id", "latitude", "longitude")
        .count()
        .filter(F.col("count") >= _JUNCTION_DEGREE)
    )
    zone_junctions = zoning.locate_points(junctions, zones)
    junction_counts = zone_junctions.groupBy("zone_id").agg(
        F.count("*").alias("junctions")
    )
    return (
        zoning.with_centre_and_area(zones)
        .join(sum_length_per_zone(road_segments, zones), "zone_id", "left")
        .join(junction_counts, "zone_id", "left")
        .fillna(0, ["road_km", "weighted_km", "junctions"])
        .select(
            "zone_id",
            "road_km",
            "weighted_km",
            "junctions",
            F.try_divide("weighted_km", "area_km2").alias("accessibility"),
        )
    )


def find_road_components(road_segments: DataFrame) -> DataFrame:
    """Label each road node with its connected component (lowest node ID) and component size."""
    edges = to_graph_edges(road_segments)
    labels = connected_components(edges).toDF("node_id", "component_id")
    outgoing_lengths = edges.groupBy(F.col("source").alias("node_id")).agg(
        F.expr("sum(length_m) AS metres")
    )
    component_sizes = (
        labels.join(outgoing_lengths, "node_id", "left")
        .groupBy("component_id")
        .agg(
            F.count("*").alias("component_nodes"),
            F.expr("sum(metres) / 1000 AS component_km"),
        )
    )
    return lookup_join(labels, component_sizes, ["component_id"])


def find_nearest_nodes(
    businesses: DataFrame, road_segments: DataFrame, radius_m: float = 250
) -> DataFrame:
    """Find each business's nearest road node within ``radius_m``, or nulls if there is none.

    Distances are compared at millimetre precision, and ties are broken by the lowest node ID.
    The output ``latitude`` and ``longitude`` are the node's coordinates.
    """
    nodes = get_node_positions(road_segments)
    places = businesses.select("place_id", "category", "latitude", "longitude")
    nearest_node_sql = """min_by(
        struct(node_id, distance_m, target_latitude AS latitude, target_longitude AS longitude),
        IF(node_id IS NULL, NULL, struct(floor(distance_m * 1000 + 0.5D), node_id))
    ) AS closest"""
    return (
        join_within_distance(places, nodes, radius_m, how="left")
        .groupBy("place_id", "category")
        .agg(F.expr(nearest_node_sql))
        .select("place_id", "category", "closest.*")
    )


def compute_distances_to_businesses(
    businesses: DataFrame, road_segments: DataFrame, limit_m: float = 3000
) -> DataFrame:
    """Compute road distance to the nearest business within ``limit_m``, per node and category."""
    destinations = (
        find_nearest_nodes(businesses, road_segments)
        .filter("node_id IS NOT NULL")
        .selectExpr("node_id AS node", "category AS label", "latitude", "longitude")
        .distinct()
    )
    distances = compute_shortest_distances(
        to_graph_edges(road_segments), destinations, limit_m
    )
    return distances.toDF("node_id", "category", "distance_m")

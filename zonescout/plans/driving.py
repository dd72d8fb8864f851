"""Driving catchments: the population within driving distance of a zone, respecting one-way streets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonescout.functions.geometry import distance_m
from zonescout.operators.paths import compute_shortest_distances
from zonescout.operators.skew import lookup_join
from zonescout.plans import roads
from zonescout.plans import zones as zoning
from zonescout.storage.scratch import materialize

# Road classes that are closed to cars.
NOT_DRIVABLE = ("footway", "pedestrian", "path", "steps", "cycleway")


def build_drivable_segments(elements: DataFrame, way_nodes: DataFrame) -> DataFrame:
    """Return the segments from ``roads.build_segments`` open to cars, with their ``oneway`` tag."""
    segments = roads.build_segments(elements, way_nodes, "oneway")
    return segments.filter(~F.col("highway").isin(*NOT_DRIVABLE))


def snap_zones_to_nodes(road_segments: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the id and coordinates of the road node in each zone that is nearest its centre.

    Zones without a road node are omitted. Distances are rounded to the millimetre, and ties are
    broken by lowest ``node_id``.
    """
    centres = zoning.with_centre_and_area(zones).selectExpr(
        "zone_id", "latitude AS centre_latitude", "longitude AS centre_longitude"
    )
    zoned_nodes = zoning.locate_points(
        roads.get_node_positions(road_segments), zones
    ).dropna()
    distance_to_centre = distance_m(
        "centre_latitude", "centre_longitude", "latitude", "longitude"
    )
    sort_key = F.struct(
        F.floor(distance_to_centre * 1000 + 0.5), "node_id", "latitude", "longitude"
    )
    return (
        lookup_join(zoned_nodes, centres, ["zone_id"], "inner")
        .groupBy("zone_id")
        .agg(F.min(sort_key).alias("closest"))
        .select("zone_id", "closest.node_id", "closest.latitude", "closest.longitude")
    )


def compute_catchments(
    road_segments: DataFrame,
    zones: DataFrame,
    zone_census: DataFrame,
    max_distance_m: float = 5000,
) -> DataFrame:
    """For each zone, count the origin zones and their residents within driving distance.

    Distances are measured between the zones' snapped road nodes. ``road_segments`` is the
    materialized output of ``build_drivable_segments``. ``mean_drive_m`` is the population-weighted
    mean of the origins' shortest-path distances.
    """
    zone_nodes = materialize(snap_zones_to_nodes(road_segments, zones))
    edges = roads.to_graph_edges(
        road_segments, "NOT oneway <=> '-1'", "NOT oneway <=> 'yes'"
    )
    origins = zone_nodes.selectExpr(
        "node_id AS node", "zone_id AS label", "latitude", "longitude"
    )
    distances = compute_shortest_distances(
        edges, origins, max_distance_m, ends=origins.drop("label")
    )
    origin_population = zone_census.selectExpr("zone_id AS label", "population")
    node_totals = (
        lookup_join(distances, origin_population, ["label"])
        .groupBy(F.col("node").alias("node_id"))
        .agg(
            F.count("*").alias("origins"),
            F.sum("population").alias("residents"),
            F.expr(
                "try_divide(sum(population * distance_m), sum(population)) AS mean_drive_m"
            ),
        )
    )
    catchments = zone_nodes.select("zone_id", "node_id").join(node_totals, "node_id")
    all_zones = zones.select("zone_id").join(catchments, "zone_id", "left")
    return all_zones.fillna(0, ["origins", "residents"])

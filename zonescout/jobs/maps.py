"""Geospatial jobs for map features, points of interest, zones and roads."""

import logging

from pyspark.sql import DataFrame, SparkSession

from zonescout.functions.tags import CATEGORY_TAGS, TagQuery
from zonescout.jobs.inputs import business_positions, map_tables
from zonescout.operators.skew import get_parallelism
from zonescout.plans import features, roads, zones
from zonescout.sources.tables import InputTables
from zonescout.storage.datasets import VersionedDataset, OutputFolder
from zonescout.storage.formats import CSV, SPREADSHEET_CSV
from zonescout.storage.scratch import materialize, materialize_and_count

log = logging.getLogger(__name__)


def extract_cafes(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract each city's named cafes with their coordinates.

    Publishes ``cafes`` as spreadsheet-compatible CSV partitioned by city, unless none are found.
    """
    dataset = OutputFolder(spark, output_dir)["cafes"]
    return publish_points_of_interest(
        InputTables(spark, input_dir), CATEGORY_TAGS["cafe"], dataset
    )


def extract_gyms(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract each city's named gyms and sports centres with their coordinates.

    Publishes ``gyms`` as spreadsheet-compatible CSV partitioned by city, unless none are found.
    """
    dataset = OutputFolder(spark, output_dir)["gyms"]
    return publish_points_of_interest(
        InputTables(spark, input_dir), CATEGORY_TAGS["gym"], dataset
    )


def assemble_ways(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assemble each way's nodes into a line or polygon, or flag the way as broken."""
    return features.assemble_ways(*map_tables(InputTables(spark, input_dir)))


def feature_centroids(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the centroid latitude and longitude of every tagged point, line and polygon."""
    shapes = features.build_shapes(*map_tables(InputTables(spark, input_dir)))
    return features.with_centroid(shapes).drop("shape")


def features_within_city(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the map features that intersect or lie within each city's boundary."""
    tables = InputTables(spark, input_dir)
    return features.join_to_cities(
        features.build_shapes(*map_tables(tables)), tables["cities"]
    )


def export_feature_wkt(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export named features as well-known text (WKT) for loading into a spatial database.

    Publishes ``features_wkt`` as CSV.
    """
    wkt_df = materialize(
        features.export_named_features_as_wkt(
            *map_tables(InputTables(spark, input_dir))
        )
    )
    OutputFolder(spark, output_dir)["features_wkt"].publish(wkt_df, CSV)
    return wkt_df


def tag_fill_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the fill rate of each OSM tag for cafes, gyms and pharmacies."""
    return features.compute_tag_fill_rates(
        InputTables(spark, input_dir)["osm_elements"]
    )


def zone_measures(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each zone's centroid, area and perimeter in metric units."""
    return zones.compute_geometry_metrics(InputTables(spark, input_dir)["zones"])


def road_segments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Split the roads into node-to-node segments with their class and length."""
    return roads.build_segments(*map_tables(InputTables(spark, input_dir)))


def road_accessibility(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each zone's class-weighted road density and junction count."""
    segments = materialize(road_segments(spark, input_dir))
    return roads.accessibility(segments, InputTables(spark, input_dir)["zones"])


def road_components(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the connected components of the road network to identify disconnected streets."""
    return roads.find_road_components(materialize(road_segments(spark, input_dir)))


def nearest_road_node(
    spark: SparkSession, input_dir: str, metres: float = 250.0
) -> DataFrame:
    """Snap each business to its nearest road node within the search radius."""
    places = business_positions(InputTables(spark, input_dir))
    nearest_nodes = roads.find_nearest_nodes(
        places, road_segments(spark, input_dir), metres
    )
    return nearest_nodes.select("place_id", "node_id", "distance_m")


def road_distance_to_business(
    spark: SparkSession, input_dir: str, metres: float = 3000.0
) -> DataFrame:
    """Compute the shortest road distance from each node to the nearest business per category."""
    places = business_positions(InputTables(spark, input_dir))
    segments = materialize(road_segments(spark, input_dir))
    return roads.compute_distances_to_businesses(places, segments, metres)


def publish_points_of_interest(
    tables: InputTables, query: TagQuery, dataset: VersionedDataset
) -> DataFrame:
    """Publish and return each city's named features that match any of the given tags.

    An empty result more likely indicates a bad extract than that every business has closed, so
    the write is skipped and the previous output is preserved.
    """
    pois = features.points_of_interest(*map_tables(tables), tables["cities"], query)
    pois, row_count = materialize_and_count(pois)
    if row_count:
        # Range partitioning writes one file for a small city and splits a large city across tasks.
        repartitioned = pois.repartitionByRange(
            get_parallelism(pois), "city_id", "latitude", "longitude"
        )
        dataset.publish(repartitioned, SPREADSHEET_CSV, partition_by=["city_id"])
    else:
        log.warning(
            "no named feature matches %s; nothing is written to %s",
            query,
            dataset.folder,
        )
    return pois

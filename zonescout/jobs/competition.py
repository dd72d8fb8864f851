"""Competitor analysis jobs: location, density and clustering of existing businesses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from zonescout.jobs.inputs import all_pois, business_positions
from zonescout.plans import businesses, census, clusters, pois
from zonescout.plans.businesses import CATEGORIES
from zonescout.sources.tables import InputTables
from zonescout.storage.datasets import OutputFolder


def current_businesses(
    spark: SparkSession, input_dir: str, categories: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Deduplicate place sightings into open businesses with coordinates in the given categories."""
    return businesses.current(
        InputTables(spark, input_dir)["place_sightings"], categories
    )


def assign_zones(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign every business to the zone whose boundary contains it."""
    return _businesses_with_zones(InputTables(spark, input_dir)).drop(
        "latitude", "longitude"
    )


def competitor_density(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each zone's businesses by category, per square kilometre and per 10,000 residents."""
    tables = InputTables(spark, input_dir)
    counts_df = businesses.count_per_zone(_businesses_with_zones(tables))
    return businesses.compute_density(
        counts_df, census.density(tables["census_rows"], tables["zones"])
    )


def competitors_within_radius(
    spark: SparkSession, input_dir: str, metres: float = 500.0
) -> DataFrame:
    """Pair every business with its competitors within the given radius."""
    return businesses.find_competitor_pairs(
        business_positions(InputTables(spark, input_dir)), metres
    )


def nearest_competitors(
    spark: SparkSession, input_dir: str, count: int = 3, metres: float = 2000.0
) -> DataFrame:
    """Find the nearest existing businesses of each category to the centre of every zone."""
    tables = InputTables(spark, input_dir)
    businesses_df = business_positions(tables)
    return businesses.find_nearest_to_zone_centres(
        businesses_df, tables["zones"], count, metres
    )


def heatmap_grid(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count businesses and their reviews per grid cell at three zoom levels."""
    sightings_df = InputTables(spark, input_dir)["place_sightings"]
    return businesses.build_heatmap(
        businesses.current(sightings_df, details=["review_count"])
    )


def competitor_clusters(
    spark: SparkSession, input_dir: str, metres: float = 200.0, min_neighbours: int = 4
) -> DataFrame:
    """Find arbitrarily shaped clusters of same-category businesses, such as cafe strips, with DBSCAN."""
    businesses_df = business_positions(InputTables(spark, input_dir))
    return clusters.find_dbscan_clusters(businesses_df, metres, min_neighbours)


def cluster_hotspots(spark: SparkSession, input_dir: str, count: int = 5) -> DataFrame:
    """Detect each city's business hotspots with K-Means."""
    return clusters.find_hotspots(
        _businesses_with_zones(InputTables(spark, input_dir)), count
    )


def unify_pois(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union OSM cafes and gyms, directory pharmacies and listed businesses into one POI table.

    Publishes ``pois``, partitioned by category.
    """
    pois_df = all_pois(InputTables(spark, input_dir))
    return (
        OutputFolder(spark, output_dir)["pois"]
        .publish(pois_df, partition_by=["category"])
        .read()
    )


def merge_duplicate_pois(
    spark: SparkSession, input_dir: str, metres: float = 50.0
) -> DataFrame:
    """Resolve duplicate POI records to one entity per business to avoid double counting."""
    return pois.resolve_entities(all_pois(InputTables(spark, input_dir)), metres)


def _businesses_with_zones(tables: InputTables) -> DataFrame:
    return businesses.in_zones(business_positions(tables), tables["zones"])

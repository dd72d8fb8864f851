"""Spatial clustering of businesses: DBSCAN per category and K-Means hotspots per city."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonescout.functions.geometry import KM_PER_DEGREE
from zonescout.operators.kmeans import kmeans_per_group
from zonescout.operators.neighbourhoods import (
    MAX_SITES_PER_BOX,
    sum_weights_within_distance,
    with_spatial_component,
)
from zonescout.operators.proximity import join_within_distance
from zonescout.operators.skew import lookup_join
from zonescout.storage.scratch import materialize

_SITE_KEY = ["category", "latitude", "longitude"]


def find_dbscan_clusters(
    businesses: DataFrame,
    metres: float = 200,
    min_neighbours: int = 4,
    max_sites: int = MAX_SITES_PER_BOX,
) -> DataFrame:
    """Run DBSCAN per category and return ``neighbours``, ``standing`` and ``cluster_id`` per business.

    A 'core' business has at least ``min_neighbours`` neighbours within ``metres``. Each connected
    component of core businesses forms a cluster, identified by its lowest ``place_id``. A 'border'
    business takes the lowest ``cluster_id`` among its core neighbours; the rest are 'isolated'.
    Businesses with identical coordinates are processed as one weighted site.
    """
    places = businesses.select("place_id", *_SITE_KEY)
    sites = materialize(
        places.groupBy(*_SITE_KEY).agg(
            F.min("place_id").alias("site"), F.count("*").alias("weight")
        )
    )
    site_totals = sites.join(
        sum_weights_within_distance(sites, metres, ["category"], max_sites), "site"
    )
    sites = materialize(
        site_totals.selectExpr(*_SITE_KEY, "site", "total_weight - 1 AS neighbours")
    )
    is_core = F.col("neighbours") >= min_neighbours

    components = with_spatial_component(
        sites.filter(is_core), metres, ["category"], max_sites
    )
    cluster_ids = components.groupBy("group").agg(F.min("site").alias("cluster_id"))
    core_sites = materialize(
        lookup_join(components, cluster_ids, ["group"]).drop("group")
    )
    # Non-core sites have few neighbours by definition, so this join is small.
    non_core_sites = (
        join_within_distance(
            sites.filter(~is_core),
            core_sites.select(*_SITE_KEY, "cluster_id"),
            metres,
            ["category"],
            "left",
        )
        .groupBy(*_SITE_KEY, "neighbours")
        .agg(F.min("cluster_id").alias("cluster_id"))
    )
    point_type = (
        F.when(is_core, "core")
        .when(F.isnull("cluster_id"), "isolated")
        .otherwise("border")
    )
    return lookup_join(
        places,
        non_core_sites.union(core_sites.select(*non_core_sites.columns)),
        _SITE_KEY,
    ).select(
        "place_id", "category", "neighbours", point_type.alias("standing"), "cluster_id"
    )


def find_hotspots(located_businesses: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Cluster each city's businesses into hotspots with K-Means on coordinates projected to metres."""
    places = materialize(
        located_businesses.filter("city_id IS NOT NULL").select(
            "place_id", "city_id", "latitude", "longitude"
        )
    )
    # Decimal sums do not depend on row order, which keeps the hotspots deterministic.
    mean_latitude = F.expr(
        "double(avg(CAST(latitude AS decimal(14, 11)))) AS mean_latitude"
    )
    metres_per_degree = 1000 * KM_PER_DEGREE
    projected = lookup_join(
        places, places.groupBy("city_id").agg(mean_latitude), ["city_id"]
    ).withColumns(
        {
            "x": F.col("longitude")
            * metres_per_degree
            * F.cos(F.radians("mean_latitude")),
            "y": F.col("latitude") * metres_per_degree,
        }
    )
    assignments = kmeans_per_group(
        materialize(projected), "city_id", "place_id", ["x", "y"], num_clusters
    )
    centres = assignments.groupBy("city_id", "cluster").agg(
        F.avg("latitude").alias("centre_latitude"),
        F.avg("longitude").alias("centre_longitude"),
        F.count("*").alias("members"),
    )
    members = assignments.select("place_id", "city_id", "cluster")
    return lookup_join(members, centres, ["city_id", "cluster"]).withColumnRenamed(
        "cluster", "hotspot"
    )

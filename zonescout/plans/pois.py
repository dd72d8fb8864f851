"""Combine and deduplicate businesses from OSM, the pharmacy directory and the listing service."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonescout.functions.listings import split_branch
from zonescout.functions.text import alphanumeric_key, null_if_empty
from zonescout.operators.neighbourhoods import with_spatial_component
from zonescout.operators.skew import lookup_join
from zonescout.storage.scratch import materialize

# Same-name records are sparse, so wide cells add few comparisons and cut shuffled rows by 75%.
_RADII_PER_CELL = 4


def union_sources(
    map_features: DataFrame, stores: DataFrame, businesses: DataFrame
) -> DataFrame:
    """Union the three sources into a common schema without deduplicating across them."""
    map_pois = (
        map_features.groupBy("category", "name", "latitude", "longitude")
        .agg(F.min(F.concat_ws("/", "osm_type", "osm_id")).alias("poi_id"))
        .selectExpr(
            "'map' AS source", "category", "poi_id", "name", "latitude", "longitude"
        )
    )
    directory_pois = stores.selectExpr(
        "'directory' AS source",
        "'pharmacy' AS category",
        "listing_id AS poi_id",
        "name",
    )
    places_pois = businesses.selectExpr(
        "'places' AS source",
        "category",
        "place_id AS poi_id",
        "place_name AS name",
        "latitude",
        "longitude",
    )
    return map_pois.unionByName(places_pois).unionByName(
        directory_pois, allowMissingColumns=True
    )


def resolve_entities(pois: DataFrame, max_distance_m: float = 50) -> DataFrame:
    """Assign each record with coordinates a ``business_id``: the minimum ``poi_id`` of its group.

    Records are linked if they share a category and name (ignoring case and punctuation) and lie
    within ``max_distance_m`` of each other. Each connected component is one business.
    """
    records = _group_duplicates(pois, max_distance_m)
    group_stats = records.groupBy("group").agg(
        F.min("poi_id").alias("business_id"),
        F.count("*").alias("records"),
        F.size(F.collect_set("source")).alias("sources"),
    )
    members = records.select("source", "category", "poi_id", "group")
    return lookup_join(members, group_stats, ["group"]).drop("group")


def merge_duplicate_businesses(
    pois: DataFrame, max_distance_m: float = 50
) -> DataFrame:
    """Keep the minimum-``poi_id`` record of each ``resolve_entities`` group, with all ``sources``."""
    record = F.struct(
        F.col("poi_id").alias("business_id"),
        "category",
        "name",
        "latitude",
        "longitude",
    )
    return (
        _group_duplicates(pois, max_distance_m)
        .groupBy("group")
        .agg(
            F.min(record).alias("first"),
            F.sort_array(F.collect_set("source")).alias("sources"),
        )
        .select("first.*", "sources")
    )


def append_unmatched_stores(
    zoned_businesses: DataFrame, stores: DataFrame
) -> DataFrame:
    """Append unmatched directory stores to the zoned output of ``merge_duplicate_businesses``.

    Directory stores have no coordinates, so a store counts as matched if a pharmacy in the same
    zone has its chain name.
    """
    chain, _ = split_branch("name_key")
    known_brands = zoned_businesses.filter("category = 'pharmacy'").select(
        "zone_id", _normalize_brand("name").alias("brand")
    )
    unmatched_stores = (
        stores.select("listing_id", "name", "zone_id", chain)
        .withColumn("brand", _normalize_brand("chain"))
        .join(known_brands.dropna().distinct(), ["zone_id", "brand"], "anti")
        .selectExpr(
            "listing_id AS business_id",
            "'pharmacy' AS category",
            "name",
            "array('directory') AS sources",
            "zone_id",
        )
    )
    return zoned_businesses.drop("zone_count").unionByName(
        unmatched_stores, allowMissingColumns=True
    )


def _normalize_brand(column: str) -> Column:
    key = null_if_empty(alphanumeric_key(column))
    return F.replace(key, F.lit("pharmacies"), F.lit("pharmacy"))


def _group_duplicates(pois: DataFrame, max_distance_m: float) -> DataFrame:
    """Add a ``group`` ID per business to records with coordinates; unnamed ones are singletons."""
    records = materialize(
        pois.dropna(subset=["latitude", "longitude"])
        .withColumn("name_key", alphanumeric_key("name"))
        .fillna("", "name_key")
    )
    named = with_spatial_component(
        records.filter("name_key != ''"),
        max_distance_m,
        ["category", "name_key"],
        cell_metres=_RADII_PER_CELL * max_distance_m,
    )
    singleton_group_id = F.to_json(F.struct("source", "category", "poi_id"))
    unnamed = records.filter("name_key = ''").withColumn("group", singleton_group_id)
    return materialize(named.unionByName(unnamed))

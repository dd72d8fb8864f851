"""Zone geometry metrics, and zone lookup by point or place name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonescout.functions.columns import with_pushdown_barrier
from zonescout.functions.geometry import area_centroid, perimeter_m, to_square_km
from zonescout.operators.containment import first_containing
from zonescout.operators.names import match_names
from zonescout.operators.skew import (
    lookup_join,
    repartition_evenly,
    spread_if_few_files,
)


def with_centre_and_area(zones: DataFrame) -> DataFrame:
    """Add ``latitude``, ``longitude`` and ``area_km2``, which are null without a boundary."""
    centroid = with_pushdown_barrier(area_centroid("boundary"))
    zones_with_centroid = spread_if_few_files(zones).withColumn("centre", centroid)
    return zones_with_centroid.select(
        *zones.columns,
        F.col("centre.y").alias("latitude"),
        F.col("centre.x").alias("longitude"),
        to_square_km("centre.weight", "centre.y").alias("area_km2"),
    )


def compute_geometry_metrics(zones: DataFrame) -> DataFrame:
    """Compute each zone's centroid, area and perimeter."""
    perimeter_km = (perimeter_m("boundary") / 1000).alias("perimeter_km")
    metrics = with_centre_and_area(zones)
    return metrics.select("zone_id", "latitude", "longitude", "area_km2", perimeter_km)


def locate_points(points: DataFrame, zones: DataFrame, *zone_columns: str) -> DataFrame:
    """Spatially join points to zones, adding ``zone_id``, ``zone_columns`` and ``zone_count``.

    ``points`` must have distinct rows with ``latitude`` and ``longitude``. Where zones overlap, the
    lowest ID is used to avoid double counting. A point outside all zones gets a null ``zone_id``.
    """
    areas = zones.select("zone_id", *zone_columns, F.col("boundary").alias("shape"))
    located = first_containing(points, spread_if_few_files(areas))
    return located.withColumn("zone_count", F.col("area_count").cast("int")).drop(
        "area_count"
    )


def names(zones: DataFrame) -> DataFrame:
    """Return ``(zone_id, city_id, name)`` for each zone's name and each of its aliases."""
    names_sql = "array_prepend(coalesce(aliases, array()), zone_name)"
    return zones.selectExpr("zone_id", "city_id", f"explode({names_sql}) AS name")


def match_by_name(texts: DataFrame, zones: DataFrame) -> DataFrame:
    """Replace ``text`` with the matching ``zone_id`` in its ``city_id`` and the match ``method``."""
    zone_names = names(zones).withColumnRenamed("zone_id", "target")
    return match_names(texts, zone_names, scope="city_id").withColumnRenamed(
        "target", "zone_id"
    )


def assign_zone_by_name(df: DataFrame, name_column: str, zones: DataFrame) -> DataFrame:
    """Add ``zone_id`` and ``method`` by matching ``name_column``; both are null for a null name.

    Each distinct name is matched once. ``df`` is scanned twice and should be materialized.
    """
    distinct_names = repartition_evenly(
        df.select("city_id", name_column).dropna().distinct()
    )
    matches = match_by_name(
        distinct_names.withColumn("text", F.col(name_column)), zones
    )
    return lookup_join(df, matches, ["city_id", name_column])

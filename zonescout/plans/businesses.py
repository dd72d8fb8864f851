"""Current state, zone assignment and competitor analysis for businesses from the listing service."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonescout.functions.geometry import HAS_VALID_POSITION
from zonescout.operators.groups import latest_per_key, top_n_per_group
from zonescout.operators.proximity import join_within_distance
from zonescout.plans import zones as zoning

CATEGORIES = ("cafe", "gym", "pharmacy")

_COMPETITORS_PER_TASK = 500


def latest_sightings(sightings: DataFrame) -> DataFrame:
    """Return the latest record for each place. Nulls are not filled from older records."""
    return latest_per_key(sightings, ["place_id"], ["fetched_at"])


def is_active_business(categories: Sequence[str] = CATEGORIES) -> Column:
    """Match sightings in ``categories`` that have valid coordinates and are not permanently closed."""
    return F.col("category").isin(*categories) & F.expr(
        f"business_status IS DISTINCT FROM 'CLOSED_PERMANENTLY' AND {HAS_VALID_POSITION}"
    )


def current(
    sightings: DataFrame,
    categories: Sequence[str] = CATEGORIES,
    details: Sequence[str] = ("place_name",),
) -> DataFrame:
    """Return the places whose latest sighting is active, with its coordinates and ``details``."""
    output_columns = ["place_id", "category", *details, "latitude", "longitude"]
    latest = latest_sightings(
        sightings.select(*output_columns, "business_status", "fetched_at")
    )
    return latest.filter(is_active_business(categories)).drop("business_status")


def in_zones(
    businesses: DataFrame, zones: DataFrame, zone_columns: Sequence[str] = ("city_id",)
) -> DataFrame:
    """Return each business with its ``zone_id``, ``zone_columns`` and number of containing zones."""
    points = businesses.select("place_id", "category", "latitude", "longitude")
    return zoning.locate_points(points, zones, *zone_columns)


def get_latest_states(sightings: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the latest ``fetched_at``, ``category`` and assigned ``zone_id`` for each place.

    Inactive places are kept with a null zone, so that they supersede late-arriving older sightings.
    """
    required_columns = [
        "place_id",
        "fetched_at",
        "category",
        "latitude",
        "longitude",
        "business_status",
    ]
    latest = latest_sightings(sightings.select(*required_columns))
    is_active = F.equal_null(is_active_business(), F.lit(True))
    active_places = zoning.locate_points(latest.filter(is_active), zones)
    all_places = active_places.unionByName(
        latest.filter(~is_active), allowMissingColumns=True
    )
    return all_places.select("place_id", "fetched_at", "category", "zone_id")


def count_per_zone(located_businesses: DataFrame) -> DataFrame:
    """Count ``businesses`` per zone and category, omitting combinations that have none."""
    zoned_businesses = located_businesses.filter("zone_id IS NOT NULL")
    return zoned_businesses.groupBy("zone_id", "category").agg(
        F.count("*").alias("businesses")
    )


def explode_categories(
    rows: DataFrame, categories: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Repeat each row once per distinct ``category``."""
    return rows.withColumn(
        "category", F.explode(F.lit(list(dict.fromkeys(categories))))
    )


def compute_density(counts: DataFrame, zone_population: DataFrame) -> DataFrame:
    """Compute businesses per square kilometre and per 10,000 residents, by zone and category."""
    return (
        explode_categories(zone_population)
        .join(counts, ["zone_id", "category"], "left")
        .fillna(0, "businesses")
        .selectExpr(
            "zone_id",
            "category",
            "businesses",
            "try_divide(businesses, area_km2) AS per_km2",
            "try_divide(10000 * businesses, population) AS per_10k_people",
        )
    )


def find_competitor_pairs(
    businesses: DataFrame,
    metres: float = 500,
    competitors_per_task: int = _COMPETITORS_PER_TASK,
) -> DataFrame:
    """Pair each business with every other business of the same category within ``metres``."""
    places = businesses.select("place_id", "category", "latitude", "longitude")
    competitors = places.withColumnRenamed("place_id", "competitor_id")
    pairs = join_within_distance(
        places,
        competitors,
        metres,
        same=["category"],
        targets_per_task=competitors_per_task,
    )
    non_self_pairs = pairs.filter("place_id != competitor_id")
    return non_self_pairs.select("place_id", "competitor_id", "category", "distance_m")


def find_nearest_to_zone_centres(
    businesses: DataFrame, zones: DataFrame, count: int = 3, metres: float = 2000
) -> DataFrame:
    """Return the businesses nearest each zone's centre, ranked by ``nearness`` within a category.

    Distances are rounded to the millimetre for ranking, and ties are broken by lowest ``place_id``.
    """
    centres = zoning.with_centre_and_area(zones.filter("boundary IS NOT NULL"))
    pairs = join_within_distance(
        centres.select("zone_id", "latitude", "longitude"),
        businesses.select("place_id", "category", "latitude", "longitude"),
        metres,
    )
    order_by = [F.expr("floor(distance_m * 1000 + 0.5D)"), "place_id"]
    nearest = top_n_per_group(
        pairs, ["zone_id", "category"], order_by, count, "nearness"
    )
    return nearest.select("zone_id", "category", "nearness", "place_id", "distance_m")


def build_heatmap(
    businesses: DataFrame, cells_per_degree: Sequence[int] = (16, 64, 256)
) -> DataFrame:
    """Aggregate business and review counts per category and grid cell at each zoom level."""
    return (
        businesses.withColumn(
            "cells_per_degree", F.explode(F.lit(list(cells_per_degree)))
        )
        .groupBy(
            "cells_per_degree",
            "category",
            F.expr("int(floor(longitude * cells_per_degree)) AS cell_x"),
            F.expr("int(floor(latitude * cells_per_degree)) AS cell_y"),
        )
        .agg(
            F.count("*").alias("businesses"),
            F.expr("coalesce(sum(review_count), 0) AS reviews"),
        )
    )


def filter_newer_than_stored(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Keep incoming rows that are for a new place or strictly newer than its stored rows."""
    stored_versions = stored.selectExpr(
        "place_id AS stored_id", "fetched_at AS stored_at"
    )
    return incoming.join(
        stored_versions,
        F.expr("place_id = stored_id AND fetched_at <= stored_at"),
        "anti",
    )


def with_upsert_outcome(
    after: DataFrame, before: DataFrame, incoming: DataFrame
) -> DataFrame:
    """Add ``outcome``: 'inserted', 'updated', 'stale' (incoming but not newer) or 'untouched'."""
    outcome = """CASE
        WHEN stored_at IS NULL THEN 'inserted'
        WHEN fetched_at > stored_at THEN 'updated'
        WHEN was_offered THEN 'stale'
        ELSE 'untouched'
    END AS outcome"""
    return (
        after.join(
            before.selectExpr("place_id", "fetched_at AS stored_at"), "place_id", "left"
        )
        .join(
            incoming.selectExpr("place_id", "true AS was_offered"), "place_id", "left"
        )
        .selectExpr(*after.columns, outcome)
    )

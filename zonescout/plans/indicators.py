"""Compute the five indicators used to score a zone as a business location."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonescout.plans.businesses import CATEGORIES, explode_categories

# Maps each indicator to the sign of its effect: 1 if higher is better, -1 if lower is better.
INDICATORS = {
    "pop_density": 1,
    "nightlight": 1,
    "accessibility": 1,
    "rent": -1,
    "competitors": -1,
}


def surroundings(
    zone_density: DataFrame, zone_light: DataFrame, zone_roads: DataFrame
) -> DataFrame:
    """Return each zone's area and slowly changing indicators: density, light and accessibility."""
    return (
        zone_density.join(zone_light, "zone_id", "left")
        .join(zone_roads, "zone_id", "left")
        .selectExpr(
            "zone_id",
            "city_id",
            "area_km2",
            "pop_density",
            "mean_radiance AS nightlight",
            "try_divide(coalesce(weighted_km, 0), area_km2) AS accessibility",
        )
    )


def combine_indicators(
    zone_surroundings: DataFrame,
    zone_rents: DataFrame,
    business_counts: DataFrame,
    categories: Sequence[str] = CATEGORIES,
) -> DataFrame:
    """Return all five indicators per zone and category, with a ``complete`` flag.

    A zone with a boundary but no roads or businesses gets 0 for that indicator. Other missing
    values stay null and are not imputed.
    """
    return (
        explode_categories(
            zone_surroundings.join(zone_rents, "zone_id", "left"), categories
        )
        .join(business_counts, ["zone_id", "category"], "left")
        .withColumns(
            {
                "rent": F.col("zone_median"),
                "competitors": F.expr("try_divide(coalesce(businesses, 0), area_km2)"),
            }
        )
        .selectExpr(
            "zone_id",
            "category",
            "city_id",
            *INDICATORS,
            " AND ".join(f"{name} IS NOT NULL" for name in INDICATORS) + " AS complete",
        )
    )


def summarize_coverage(zone_indicators: DataFrame) -> DataFrame:
    """Count total zones, nulls per indicator and complete zones for each city and category."""
    return zone_indicators.groupBy("city_id", "category").agg(
        F.count("*").alias("zones"),
        *(F.count_if(F.isnull(name)).alias(f"without_{name}") for name in INDICATORS),
        F.count_if("complete").alias("scored_zones"),
        F.expr("count_if(complete) / count(*) AS scored_share"),
    )

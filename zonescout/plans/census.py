"""Census aggregations.

The raw data contains duplicated blocks of rows and lists some neighbourhoods under several districts.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonescout.functions.census import (
    activity_level,
    normalize_census_name,
    parse_grouped_int,
)
from zonescout.functions.columns import tier
from zonescout.operators.skew import lookup_join
from zonescout.plans import zones as zoning

_NEIGHBORHOOD_KEY = ["city_id", "neighborhood"]
_IS_USABLE = "district IS NOT NULL AND neighborhood IS NOT NULL AND figure IS NOT NULL"


def rollup(census_rows: DataFrame) -> DataFrame:
    """Roll up population by neighbourhood, district and city without double counting.

    Each neighbourhood uses its maximum reported population, split equally among its districts.
    """
    deduplicated = (
        _parse_census_rows(census_rows)
        .filter(_IS_USABLE)
        .groupBy("city_id", "district", "neighborhood")
        .agg(F.max("figure").alias("figure"))
    )
    shares = deduplicated.groupBy(*_NEIGHBORHOOD_KEY).agg(
        F.expr("max(figure) / count(*) AS share"), F.expr("count(*) > 1 AS is_split")
    )
    levels = ["city_id", "district", "neighborhood"]
    return (
        lookup_join(deduplicated, shares, _NEIGHBORHOOD_KEY)
        .groupingSets([levels, levels[:2], levels[:1]], *levels)
        .agg(
            tier({0b00: "neighborhood", 0b01: "district", 0b11: "city"}),
            F.sum("share").alias("population"),
            F.bool_or("is_split").alias("has_split"),
        )
        .select(
            "city_id", "tier", "district", "neighborhood", "population", "has_split"
        )
    )


def audit_double_counting(census_rows: DataFrame) -> DataFrame:
    """Compare each city's raw total with its totals deduplicated by row and by neighbourhood."""
    row_counts = (
        _parse_census_rows(census_rows)
        .groupBy(*_NEIGHBORHOOD_KEY, "district", "figure")
        .count()
    )
    neighborhood_stats = row_counts.groupBy(
        *_NEIGHBORHOOD_KEY, F.expr(f"{_IS_USABLE} AS usable")
    ).agg(
        F.expr("sum(count) AS row_count"),
        F.expr("sum(count * figure) AS total_as_given"),
        F.expr("sum(figure) AS total_distinct"),
        F.expr("max(figure) AS total_resolved"),
        F.expr("min(district) != max(district) AS multi_district"),
        F.expr("min(figure) != max(figure) AS conflicting"),
    )
    total_columns = ("total_as_given", "total_distinct", "total_resolved")
    return neighborhood_stats.groupBy("city_id").agg(
        F.expr("sum(row_count) AS row_count"),
        F.expr("sum(IF(usable, 0, row_count)) AS unusable_rows"),
        *(
            F.expr(f"sum(IF(usable, {column}, 0)) AS {column}")
            for column in total_columns
        ),
        F.expr("count_if(usable AND multi_district) AS multi_district"),
        F.expr("count_if(usable AND conflicting) AS conflicting"),
    )


def map_names_to_zones(zones: DataFrame) -> DataFrame:
    """Map each city's normalized ``neighborhood`` names to the lowest matching ``zone_id``."""
    return (
        zoning.names(zones)
        .groupBy("city_id", normalize_census_name("name").alias("neighborhood"))
        .agg(F.min("zone_id").alias("zone_id"))
    )


def aggregate_per_zone(census_rows: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the maximum ``population`` and ``activity_level`` for each zone in the census."""
    zone_lookup = map_names_to_zones(zones)
    return (
        lookup_join(
            _parse_census_rows(census_rows).filter("neighborhood IS NOT NULL"),
            zone_lookup,
            _NEIGHBORHOOD_KEY,
            "inner",
        )
        .groupBy("zone_id")
        .agg(
            F.max("figure").alias("population"),
            F.max("activity_level").alias("activity_level"),
        )
    )


def density(census_rows: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the population, area and population per square kilometre of every zone."""
    return (
        zoning.with_centre_and_area(zones)
        .join(aggregate_per_zone(census_rows, zones), "zone_id", "left")
        .select("zone_id", "city_id", "population", "area_km2")
        .withColumn("pop_density", F.try_divide("population", "area_km2"))
    )


def _parse_census_rows(census_rows: DataFrame) -> DataFrame:
    return census_rows.select(
        "city_id",
        normalize_census_name("district").alias("district"),
        normalize_census_name("neighborhood").alias("neighborhood"),
        parse_grouped_int("estimated_population").alias("figure"),
        activity_level("urban_activity").alias("activity_level"),
    )

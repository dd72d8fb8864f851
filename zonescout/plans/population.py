"""Census population distribution within zones, business catchments and service coverage."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonescout.functions.geometry import EARTH_RADIUS_M, distance_m, to_square_km
from zonescout.operators.skew import lookup_join, never_broadcast, repartition_evenly
from zonescout.plans import lights
from zonescout.plans.businesses import CATEGORIES, explode_categories
from zonescout.plans.lights import NORTH, PIXEL_KEY, PIXELS_PER_DEGREE, WEST
from zonescout.storage.scratch import materialize


def redistribute(
    zone_census: DataFrame, pixels: DataFrame, zones: DataFrame
) -> DataFrame:
    """Allocate each zone's population to its pixels in proportion to their radiance.

    ``basis`` is 'light', or 'even' if the zone's total radiance is zero. A zone with no pixels
    gets a single 'unallocated' row, so every zone's rows sum to its census population.
    """
    zone_pixels = lights.assign_pixels_to_zones(pixels.drop("months"), zones)
    pixel_light = materialize(
        zone_pixels.selectExpr("zone_id", *PIXEL_KEY, "greatest(radiance, 0D) AS light")
    )
    totals = pixel_light.groupBy("zone_id").agg(
        F.sum("light").alias("total"), F.count("*").alias("pixels")
    )
    populations = zone_census.filter("population IS NOT NULL").select(
        "zone_id", "population"
    )
    allocated = lookup_join(
        pixel_light, populations.join(totals, "zone_id"), ["zone_id"], "inner"
    ).selectExpr(
        "zone_id",
        *PIXEL_KEY,
        "IF(total > 0, population * light / total, population / pixels) AS population",
        "IF(total > 0, 'light', 'even') AS basis",
    )
    unallocated = populations.join(totals, "zone_id", "anti").withColumn(
        "basis", F.lit("unallocated")
    )
    return allocated.unionByName(unallocated, allowMissingColumns=True)


def build_heatmap(residents: DataFrame, block_size: int = 2) -> DataFrame:
    """Aggregate population and density into blocks of ``block_size`` by ``block_size`` pixels.

    Blocks can span zone boundaries.
    """
    blocks = (
        _filter_allocated(residents)
        .groupBy(
            F.expr(f"int(floor(grid_row / {block_size})) AS block_row"),
            F.expr(f"int(floor(grid_col / {block_size})) AS block_col"),
        )
        .agg(
            F.count("*").cast("int").alias("pixels"),
            F.count_distinct("zone_id").cast("int").alias("zone_count"),
            F.sum("population").alias("population"),
        )
    )
    area_km2 = to_square_km(F.lit((block_size / PIXELS_PER_DEGREE) ** 2), "latitude")
    return lights.with_centre(blocks, "block_row", "block_col", block_size).select(
        "block_row",
        "block_col",
        "latitude",
        "longitude",
        "pixels",
        "zone_count",
        "population",
        (F.col("population") / area_km2).alias("pop_density"),
    )


def catchments(
    residents: DataFrame, businesses: DataFrame, radius_m: float = 1000
) -> DataFrame:
    """Compute the population within ``radius_m`` of each business, and its ``fair_share``.

    Each pixel's population is split equally among the same-category businesses that cover it.
    """
    businesses = materialize(
        businesses.select("place_id", "category", "latitude", "longitude")
    )
    catchment_pixels = never_broadcast(
        materialize(explode_nearby_pixels(businesses, radius_m))
    )
    pixel_shares = (
        catchment_pixels.groupBy(*PIXEL_KEY, "category")
        .agg(F.count("*").alias("rivals"))
        .join(_filter_allocated(residents), PIXEL_KEY)
        .selectExpr(
            *PIXEL_KEY, "category", "population", "population / rivals AS share"
        )
    )
    totals = (
        lookup_join(catchment_pixels, pixel_shares, [*PIXEL_KEY, "category"], "inner")
        .groupBy("place_id")
        .agg(
            F.count("*").alias("pixels"),
            F.sum("population").alias("population"),
            F.sum("share").alias("fair_share"),
        )
    )
    return (
        businesses.drop("latitude", "longitude")
        .join(totals, "place_id", "left")
        .fillna(0)
    )


def with_service_coverage(
    pixels: DataFrame, businesses: DataFrame, radius_m: float, categories: Sequence[str]
) -> DataFrame:
    """Return one row per pixel and ``category``, flagged ``served`` if one is within ``radius_m``."""
    nearby_pixels = explode_nearby_pixels(
        businesses.select("category", "latitude", "longitude"), radius_m
    )
    served = nearby_pixels.withColumn("served", F.lit(True)).distinct()
    coverage = explode_categories(pixels, categories).join(
        served, [*PIXEL_KEY, "category"], "left"
    )
    return coverage.fillna(False, "served")


def compute_service_gaps(
    residents: DataFrame,
    businesses: DataFrame,
    radius_m: float = 500,
    categories: Sequence[str] = CATEGORIES,
) -> DataFrame:
    """Compute the population with no business within ``radius_m``, per zone and category."""
    return (
        with_service_coverage(
            _filter_allocated(residents), businesses, radius_m, categories
        )
        .groupBy("zone_id", "category")
        .agg(
            F.expr("sum(population) AS population"),
            F.expr("count_if(NOT served) AS unserved_pixels"),
            F.expr("sum(IF(served, 0D, population)) AS unserved_population"),
        )
        .withColumn("unserved_share", F.try_divide("unserved_population", "population"))
    )


def explode_nearby_pixels(places: DataFrame, radius_m: float) -> DataFrame:
    """Explode each place into one row per pixel within ``radius_m``, dropping its coordinates.

    Pixel indices are computed from the raster grid, so no join is needed.
    """
    passthrough_columns = places.drop("latitude", "longitude").columns
    radius_deg = math.degrees(radius_m / EARTH_RADIUS_M)
    latitude = F.col("place_lat")
    longitude = F.col("place_lon")
    min_cos_lat = F.cos(F.radians(F.least(F.abs(latitude) + radius_deg, F.lit(90))))

    def explode_indices(offset_deg: Column, half_width: Column | float) -> Column:
        bounds = (offset_deg - half_width, offset_deg + half_width)
        first, last = (
            F.floor(bound * PIXELS_PER_DEGREE).cast("int") for bound in bounds
        )
        return F.explode(F.sequence(first, last))

    candidates = (
        repartition_evenly(places)
        .selectExpr(
            *passthrough_columns, "latitude AS place_lat", "longitude AS place_lon"
        )
        .withColumn("grid_row", explode_indices(NORTH - latitude, radius_deg))
        .withColumn(
            "grid_col",
            explode_indices(
                longitude - WEST, F.least(radius_deg / min_cos_lat, F.lit(180))
            ),
        )
    )
    return (
        lights.with_centre(candidates)
        .filter(
            distance_m("place_lat", "place_lon", "latitude", "longitude") <= radius_m
        )
        .select(*passthrough_columns, *PIXEL_KEY)
        .transform(never_broadcast)
    )


def _filter_allocated(residents: DataFrame) -> DataFrame:
    return residents.filter("grid_row IS NOT NULL")

"""Aggregate satellite night-light radiance as a proxy for economic activity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonescout.functions.columns import is_finite
from zonescout.operators.skew import lookup_join, never_broadcast, get_parallelism
from zonescout.plans import zones as zoning

# Raster origin (north-west corner), resolution and nodata value.
NORTH, WEST = 75, -180
PIXELS_PER_DEGREE = 240
NO_DATA = -999

PIXEL_KEY = ["grid_row", "grid_col"]

_COLUMNS_PER_BLOCK = 256


def compute_monthly_radiance(strips: DataFrame) -> DataFrame:
    """Return each covered pixel's maximum valid ``radiance`` per month, or null if it has none.

    Strips are split at column block boundaries and shuffled as arrays. Grouping the result by
    ``block`` and pixel needs no further shuffle.
    """
    block_width = _COLUMNS_PER_BLOCK
    last_col = "(first_col + size(radiance) - 1)"
    block_ids = (
        f"sequence(floor(first_col / {block_width}), floor({last_col} / {block_width}))"
    )
    block_slice = f"slice(radiance, start - first_col + 1, {block_width} - pmod(start, {block_width}))"
    segments = (
        strips.filter("size(radiance) > 0")
        .selectExpr("*", f"explode_outer({block_ids}) AS block")
        .selectExpr("*", f"int(greatest(first_col, block * {block_width})) AS start")
        .selectExpr(
            "light_month",
            "grid_row",
            "block",
            "start",
            f"nvl2(block, {block_slice}, radiance) AS radiance",
        )
        .repartition(get_parallelism(strips), "grid_row", "block")
    )
    pixels = segments.select("*", F.posexplode("radiance"))
    valid_radiance = F.when(is_finite("col") & (F.col("col") != NO_DATA), F.col("col"))
    return pixels.groupBy(
        "block", "grid_row", F.expr("start + pos AS grid_col"), "light_month"
    ).agg(F.max(valid_radiance).alias("radiance"))


def with_centre(
    cells: DataFrame,
    row: str = "grid_row",
    column: str = "grid_col",
    cell_size: int = 1,
) -> DataFrame:
    """Add the centre ``latitude`` and ``longitude`` of grid cells ``cell_size`` pixels wide."""
    cells_per_degree = PIXELS_PER_DEGREE / cell_size
    return cells.selectExpr(
        "*",
        f"{NORTH} - ({row} + 0.5D) / {cells_per_degree!r}D AS latitude",
        f"{WEST} + ({column} + 0.5D) / {cells_per_degree!r}D AS longitude",
    )


def composite(strips: DataFrame) -> DataFrame:
    """Return each covered pixel's coordinates, mean ``radiance`` and count of valid ``months``."""
    pixels = (
        compute_monthly_radiance(strips)
        .groupBy("block", *PIXEL_KEY)
        .agg(
            F.expr("int(count(radiance)) AS months"),
            F.avg("radiance").alias("radiance"),
        )
    )
    return with_centre(pixels).select(
        *PIXEL_KEY, "latitude", "longitude", "months", "radiance"
    )


def assign_pixels_to_zones(pixels: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the ``zone_id`` containing each pixel's centre, dropping pixels outside all zones."""
    return (
        zoning.locate_points(pixels, zones)
        .filter("zone_id IS NOT NULL")
        .drop("zone_count")
    )


def aggregate_per_zone(pixels: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute pixel counts and radiance statistics for zones with at least one pixel."""
    return (
        assign_pixels_to_zones(
            pixels.select("latitude", "longitude", "radiance"), zones
        )
        .groupBy("zone_id")
        .agg(
            F.count("*").alias("pixels"),
            F.count("radiance").alias("valid_pixels"),
            F.avg("radiance").alias("mean_radiance"),
            F.sum("radiance").alias("total_radiance"),
            F.max("radiance").alias("max_radiance"),
        )
    )


def compute_zonal_statistics(pixels: DataFrame, zones: DataFrame) -> DataFrame:
    """Extend ``aggregate_per_zone`` to all zones, even those with no pixel or no boundary."""
    zone_stats = zones.select("zone_id").join(
        aggregate_per_zone(pixels, zones), "zone_id", "left"
    )
    return zone_stats.fillna(0, ["pixels", "valid_pixels"])


def activity(pixels: DataFrame, zones: DataFrame, zone_census: DataFrame) -> DataFrame:
    """Return each zone's night light, imputing missing values by city and census activity level."""
    group_cols = ["city_id", "activity_level"]
    zone_radiance = (
        zones.select("zone_id", "city_id")
        .join(zone_census, "zone_id", "left")
        .join(aggregate_per_zone(pixels, zones), "zone_id", "left")
    )
    group_means = zone_radiance.groupBy(*group_cols).agg(
        F.expr(
            "avg(mean_radiance) FILTER (WHERE activity_level IS NOT NULL) AS typical"
        )
    )
    return lookup_join(zone_radiance, group_means, group_cols).selectExpr(
        "zone_id",
        "activity_level",
        "coalesce(mean_radiance, typical) AS nightlight",
        "CASE WHEN mean_radiance IS NOT NULL THEN 'measured' WHEN typical IS NOT NULL THEN 'label'"
        " ELSE 'none' END AS basis",
    )


def compute_trend(strips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute each zone's first and last monthly radiance and its least-squares slope per month."""
    monthly = compute_monthly_radiance(strips).filter("radiance IS NOT NULL")
    pixel_zones = assign_pixels_to_zones(
        with_centre(monthly.select(*PIXEL_KEY).distinct()), zones
    )
    month_index = F.expr("12 * year(light_month) + month(light_month)")
    trends = (
        never_broadcast(monthly)
        .join(pixel_zones, PIXEL_KEY)
        .groupBy("zone_id", "light_month")
        .agg(F.avg("radiance").alias("light"))
        .groupBy("zone_id")
        .agg(
            F.count("*").cast("int").alias("months"),
            F.min_by("light", "light_month").alias("first_light"),
            F.max_by("light", "light_month").alias("last_light"),
            F.regr_slope("light", month_index).alias("slope"),
        )
    )
    return zones.select("zone_id").join(trends, "zone_id", "left").fillna(0, "months")

"""Commercial rental market statistics: median rents, outliers, trends and supply."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonescout.functions.columns import tier
from zonescout.functions.dates import utc_month
from zonescout.operators.groups import exact_median, latest_per_key, top_n_per_group
from zonescout.operators.skew import lookup_join
from zonescout.plans import locations, rents
from zonescout.storage.scratch import materialize

# Approximate quantiles have a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000
# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14


def compute_zone_medians(listings: DataFrame) -> DataFrame:
    """Compute the ad count and ``zone_median`` rent per square metre for zones with listings."""
    zoned_listings = listings.filter("zone_id IS NOT NULL")
    return exact_median(zoned_listings, ["zone_id"], "rent_per_m2").toDF(
        "zone_id", "ads", "zone_median"
    )


def compute_city_medians(listings: DataFrame) -> DataFrame:
    """Compute the ``city_median`` rent per square metre, including listings without a zone."""
    medians = exact_median(listings, ["city_id"], "rent_per_m2")
    return medians.selectExpr("city_id", "median AS city_median")


def affordability(listings: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute the ratio of city to zone median rent for every zone; higher means cheaper."""
    zone_medians = zones.select("zone_id", "city_id").join(
        compute_zone_medians(listings), "zone_id", "left"
    )
    medians = lookup_join(
        zone_medians.fillna(0, "ads"), compute_city_medians(listings), ["city_id"]
    )
    return medians.withColumn(
        "affordability", F.try_divide("city_median", "zone_median")
    )


def flag_outliers(
    listings: DataFrame,
    factor: float = 8,
    min_zone_ads: int = 10,
    only: DataFrame | None = None,
    zone_rents: DataFrame | None = None,
) -> DataFrame:
    """Add each listing's baseline rent (``typical``), its ``basis`` and an outlier ``direction``.

    The baseline is the zone median, or the city median for zones below ``min_zone_ads`` ads.

    ``only`` is the subset of listings to check and return; the medians still use all listings.
    ``zone_rents`` is the precomputed output of ``compute_zone_medians``, if available.
    """
    if zone_rents is None:
        zone_rents = compute_zone_medians(listings)
    eligible_zones = zone_rents.filter(F.col("ads") >= min_zone_ads)
    with_zone_median = lookup_join(
        listings if only is None else only, eligible_zones, ["zone_id"]
    )
    with_baseline = lookup_join(
        with_zone_median, compute_city_medians(listings), ["city_id"]
    ).selectExpr(
        *listings.columns,
        "coalesce(zone_median, city_median) AS typical",
        "IF(zone_median IS NULL, 'city', 'zone') AS basis",
    )
    rent = F.col("rent_per_m2")
    baseline = F.col("typical")
    direction = F.when(rent > baseline * factor, "high").when(
        rent < baseline / factor, "low"
    )
    return with_baseline.withColumn("direction", direction)


def find_outliers(listings: DataFrame) -> DataFrame:
    """Return listings with an outlier rent per square metre, e.g. a range parsed as one number."""
    outliers = flag_outliers(listings).filter("direction IS NOT NULL")
    return outliers.drop("unit_type", "rent_egp", "area_m2")


def build_shortlist(
    listings: DataFrame,
    recommended: DataFrame,
    top_n: int = 3,
    zone_rents: DataFrame | None = None,
) -> DataFrame:
    """Return the cheapest non-outlier shops per square metre in each recommended zone.

    ``offer_no`` is the rank within the zone. See ``flag_outliers`` for ``zone_rents``.
    """
    recommended_zones = materialize(recommended.select("zone_id", "category", "choice"))
    shops = listings.filter("unit_type = 'shop' AND rent_egp > 0").join(
        recommended_zones, "zone_id", "semi"
    )
    inliers = flag_outliers(listings, only=shops, zone_rents=zone_rents).filter(
        "direction IS NULL"
    )
    offers = top_n_per_group(
        inliers, ["zone_id"], ["rent_per_m2", "ad_id"], top_n, "offer_no"
    )
    return offers.join(recommended_zones, "zone_id").select(
        "zone_id",
        "category",
        "offer_no",
        "choice",
        "ad_id",
        "rent_egp",
        "area_m2",
        "rent_per_m2",
    )


def compute_monthly_trend(
    sightings: DataFrame, zones: DataFrame, phrase_book: DataFrame
) -> DataFrame:
    """Compute median rent per square metre by zone and month, from each ad's last monthly row."""
    month = utc_month("scraped_at").alias("scrape_month")
    detail_cols = ["city_id", "location_text", "rent_text", "area_m2"]
    latest = latest_per_key(
        sightings.select("ad_id", month, *rents.SIGHTING_ORDER, *detail_cols),
        ["ad_id", "scrape_month"],
        rents.SIGHTING_ORDER,
    )
    priced_ads = rents.with_rent_per_m2(rents.with_rent(latest))
    monthly_rents = materialize(
        priced_ads.select("scrape_month", "city_id", "location_text", "rent_per_m2")
    )
    zone_matches = locations.match_zones(monthly_rents, zones, phrase_book)
    zoned_rents = materialize(
        rents.assign_zones(monthly_rents, zone_matches).filter("zone_id IS NOT NULL")
    )
    previous = F.lag(F.struct("scrape_month", "median")).over(
        Window.partitionBy("zone_id").orderBy("scrape_month")
    )
    return (
        exact_median(zoned_rents, ["zone_id", "scrape_month"], "rent_per_m2")
        .withColumn("before", previous)
        .selectExpr(
            "zone_id",
            "scrape_month",
            "count AS ads",
            "median AS median_rent_per_m2",
            "IF(before.scrape_month = add_months(scrape_month, -1),"
            " try_divide(median, before.median), NULL) AS ratio_to_previous",
        )
    )


def estimate_rent_quantiles(sightings: DataFrame) -> DataFrame:
    """Estimate p10, p50 and p90 of current rent per square metre, rolled up by city and unit type."""
    latest = rents.latest_sightings(
        sightings, "city_id", "unit_type", "rent_text", "area_m2"
    )
    return (
        rents.with_rent_per_m2(rents.with_rent(latest))
        .rollup("city_id", "unit_type")
        .agg(
            tier({0b00: "unit_type", 0b01: "city", 0b11: "all"}),
            F.count("*").alias("ads"),
            F.percentile_approx(
                "rent_per_m2", [0.1, 0.5, 0.9], _QUANTILE_ACCURACY
            ).alias("at"),
        )
        .selectExpr(
            "tier", "city_id", "unit_type", "ads", "at[0] p10", "at[1] p50", "at[2] p90"
        )
    )


def estimate_supply(sightings: DataFrame) -> DataFrame:
    """Estimate the distinct ad count per city and month, per city, per month and overall.

    One scan builds a HyperLogLog sketch per city and month; coarser tiers merge those sketches.
    """
    sketches = sightings.groupBy(
        "city_id", utc_month("scraped_at").alias("scrape_month")
    ).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg("ad_id", _SKETCH_BITS).alias("sketch"),
    )
    merged = sketches.cube("city_id", "scrape_month").agg(
        tier({0b00: "city_month", 0b01: "city", 0b10: "month", 0b11: "all"}),
        F.sum("row_count").alias("row_count"),
        F.hll_union_agg("sketch").alias("sketch"),
    )
    # Union each sketch with itself, because an unmerged sketch's estimate depends on input order.
    distinct_ads = F.hll_sketch_estimate(F.hll_union("sketch", "sketch"))
    return merged.select(
        "tier", "city_id", "scrape_month", "row_count", distinct_ads.alias("ads")
    )

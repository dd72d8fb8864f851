"""Transformations for the rent feed, which has one message per crawler sighting of an ad."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonescout.functions.columns import with_pushdown_barrier
from zonescout.functions.rents import parse_rent, rent_per_m2, unpriced_reason
from zonescout.operators.groups import latest_per_key
from zonescout.operators.sequences import find_consecutive_runs
from zonescout.operators.skew import find_large_groups, lookup_join
from zonescout.plans import locations
from zonescout.storage.scratch import materialize

SIGHTING_ORDER = ["scraped_at", "sighting_id"]
CLEANED_COLUMNS = (
    "ad_id sighting_id city_id scraped_at rent_egp location area_m2 unit_type".split()
)

_AD_DETAIL_COLUMNS = ["city_id", "location_text", "unit_type", "rent_text", "area_m2"]


def with_rent(sightings: DataFrame) -> DataFrame:
    """Add ``rent_egp``, which is null for a sighting without a price."""
    return sightings.withColumn(
        "rent_egp", with_pushdown_barrier(parse_rent("rent_text"))
    )


def priced(sightings: DataFrame) -> DataFrame:
    """Add ``rent_egp`` and keep only the sightings that have a price."""
    return with_rent(sightings).filter("rent_egp IS NOT NULL")


def with_outcome(sightings: DataFrame) -> DataFrame:
    """Add ``rent_egp`` and ``outcome``, which is 'priced' or the reason the rent is missing."""
    outcome = F.when(F.isnull("rent_egp"), unpriced_reason("rent_text")).otherwise(
        "priced"
    )
    return with_rent(sightings).withColumn("outcome", outcome)


def latest_sightings(sightings: DataFrame, *columns: str) -> DataFrame:
    """Return the latest sighting of each ad, whether or not it has a price.

    If ``columns`` are given, select only those plus ``ad_id`` and the ordering columns.
    """
    if columns:
        sightings = sightings.select("ad_id", *SIGHTING_ORDER, *columns)
    return latest_per_key(sightings, ["ad_id"], SIGHTING_ORDER)


def cleaned_ads(sightings: DataFrame, phrase_book: DataFrame) -> DataFrame:
    """Return the ads whose latest sighting has a price, with ``location`` translated to English."""
    latest = latest_sightings(sightings, *_AD_DETAIL_COLUMNS)
    return locations.translate(priced(latest), phrase_book).select(*CLEANED_COLUMNS)


def with_rent_per_m2(df: DataFrame) -> DataFrame:
    """Add ``rent_per_m2``, dropping rows that lack a ``rent_egp`` or a valid ``area_m2``."""
    enriched = df.withColumn("rent_per_m2", rent_per_m2("rent_egp", "area_m2"))
    return enriched.filter("rent_per_m2 IS NOT NULL")


def assign_zones(df: DataFrame, matches: DataFrame) -> DataFrame:
    """Replace ``location_text`` with the ``zone_id`` matched by ``locations.match_zones``."""
    zone_lookup = matches.filter("zone_id IS NOT NULL").drop("method")
    return lookup_join(df, zone_lookup, ["city_id", "location_text"]).drop(
        "location_text"
    )


def listings(
    sightings: DataFrame, zones: DataFrame, phrase_book: DataFrame
) -> DataFrame:
    """Return the ads with a current price and area, with their zone and rent per square metre."""
    current_ads = with_rent_per_m2(
        with_rent(latest_sightings(sightings, *_AD_DETAIL_COLUMNS))
    )
    current_ads = materialize(current_ads.drop("rent_text", *SIGHTING_ORDER))
    return assign_zones(
        current_ads, locations.match_zones(current_ads, zones, phrase_book)
    ).select(
        "ad_id", "city_id", "zone_id", "unit_type", "rent_egp", "area_m2", "rent_per_m2"
    )


def build_price_history(sightings: DataFrame) -> DataFrame:
    """Return one row per ad and constant-price period; unpriced sightings do not end a period."""
    prices = priced(sightings).select("ad_id", *SIGHTING_ORDER, "rent_egp").distinct()
    skewed_ads = find_large_groups(sightings, "ad_id")
    return find_consecutive_runs(
        prices, "ad_id", SIGHTING_ORDER, "rent_egp", skewed_ads
    ).selectExpr(
        "ad_id",
        "int(run_no) AS period_no",
        "rent_egp",
        "previous_value AS previous_rent",
        "scraped_at AS valid_from",
        "next_start AS valid_to",
        "run_length AS sightings",
    )

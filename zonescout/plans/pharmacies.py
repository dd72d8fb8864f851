"""Clean the scraped pharmacy directory and aggregate its listings into stores and chains."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonescout.functions.listings import parse_crawl_time, normalize_phone, split_branch
from zonescout.functions.text import collapse_spaces, to_single_spaces
from zonescout.operators.groups import rank_by_counts
from zonescout.operators.skew import lookup_join
from zonescout.plans import zones as zoning
from zonescout.storage.scratch import materialize

STORE_KEY = ["city_id", "name_key", "address_key"]


def normalized_listings(scrapes: DataFrame) -> DataFrame:
    """Project scraped rows to the five processed columns, normalizing address and phone."""
    return scrapes.select(
        F.col("pharmacy_name").alias("name"),
        collapse_spaces("address").alias("address"),
        normalize_phone("phone").alias("phone"),
        "source_file",
        "web_scraper_start_url",
    )


def stores(scrapes: DataFrame) -> DataFrame:
    """Deduplicate listings to the latest record per store, with first and last seen timestamps.

    Stores are keyed by city, name and address. Phone is excluded because chains share a hotline.
    """

    def normalize_key(column: str):
        return F.lower(to_single_spaces(F.coalesce(column, F.lit(""))))

    source_cols = ["source_file", "web_scraper_order"]
    listings = (
        scrapes.select(*source_cols, "city_id", "pharmacy_name", "address", "phone")
        .distinct()
        .withColumns(
            {
                "name_key": normalize_key("pharmacy_name"),
                "address_key": normalize_key("address"),
                "seen_at": parse_crawl_time("web_scraper_order"),
            }
        )
        .filter("name_key != ''")
    )
    grouped = listings.groupBy(*STORE_KEY).agg(
        F.max(F.struct("seen_at", *source_cols, "pharmacy_name", "phone")).alias(
            "latest"
        ),
        F.count("*").alias("listings"),
        F.min("seen_at").alias("first_seen"),
    )
    return grouped.select(
        *STORE_KEY,
        F.concat_ws("#", "latest.source_file", "latest.web_scraper_order").alias(
            "listing_id"
        ),
        F.col("latest.pharmacy_name").alias("name"),
        normalize_phone("latest.phone").alias("phone"),
        "listings",
        "first_seen",
        F.col("latest.seen_at").alias("last_seen"),
    )


def parse_branch_names(scrapes: DataFrame) -> DataFrame:
    """Split each distinct listing name into ``chain`` and ``locality``."""
    names = scrapes.select("pharmacy_name").dropna().distinct()
    return names.select("pharmacy_name", *split_branch("pharmacy_name"))


def compute_chain_footprint(all_stores: DataFrame) -> DataFrame:
    """Compute store, locality and shared-phone counts, market share and rank per city and chain."""
    chain_key = ["city_id", "chain"]
    branches = all_stores.select("city_id", *split_branch("name_key"), "phone")
    # Count stores per phone and per locality in one pass; each grouping set nulls the other column.
    store_counts = branches.groupingSets(
        [[*chain_key, "phone"], [*chain_key, "locality"]],
        *chain_key,
        "phone",
        "locality",
    ).agg(F.count("*").alias("n"), (F.grouping("phone") == 0).alias("by_phone"))
    chains = materialize(
        store_counts.groupBy(*chain_key).agg(
            F.expr("sum(IF(by_phone, n, 0)) AS stores"),
            F.expr("count(locality) AS localities"),
            F.expr("sum(IF(phone IS NOT NULL AND n > 1, n, 0)) AS shared_phone_stores"),
        )
    )
    city_totals = chains.groupBy("city_id").agg(F.sum("stores").alias("market"))
    ranked = rank_by_counts(chains, ["city_id"], "stores", "chain_rank")
    return lookup_join(ranked, city_totals, ["city_id"]).selectExpr(
        *chains.columns,
        "stores / market AS market_share",
        "int(chain_rank) AS chain_rank",
    )


def assign_zones(all_stores: DataFrame, zones: DataFrame) -> DataFrame:
    """Add each store's branch ``locality``, the matching ``zone_id`` and the match ``method``."""
    _, locality = split_branch("name_key")
    branches = materialize(all_stores.select("*", locality))
    return zoning.assign_zone_by_name(branches, "locality", zones).fillna(
        "no_locality", "method"
    )

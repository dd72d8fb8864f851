"""Jobs that process the scraped pharmacy directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonescout.functions.addresses import address_fields
from zonescout.jobs.inputs import map_tables
from zonescout.plans import geocoding, pharmacies
from zonescout.plans.pharmacies import STORE_KEY
from zonescout.sources.tables import InputTables
from zonescout.storage.datasets import OutputFolder
from zonescout.storage.formats import CSV


def normalize_pharmacy_listings(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Normalize the raw directory to the five-column listing schema, keeping every row.

    Publishes ``pharmacy_listings`` as CSV after validating that the written row count matches the
    input.
    """
    scrapes_df = InputTables(spark, input_dir)["pharmacy_scrapes"]
    listings_df = pharmacies.normalized_listings(scrapes_df)
    dataset = OutputFolder(spark, output_dir)["pharmacy_listings"]
    version = dataset.write(listings_df, CSV)
    input_count = scrapes_df.count()
    output_count = version.read().count()
    if input_count != output_count:
        raise RuntimeError(
            f"read {input_count} listings, but {version.path} holds {output_count}"
        )
    dataset.commit(version)
    return listings_df


def dedupe_pharmacy_listings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deduplicate repeated crawls to one row per store, with first-seen and last-seen times."""
    return pharmacies.stores(InputTables(spark, input_dir)["pharmacy_scrapes"])


def split_branches(spark: SparkSession, input_dir: str) -> DataFrame:
    """Split each distinct listing name into its chain and its branch locality."""
    return pharmacies.parse_branch_names(
        InputTables(spark, input_dir)["pharmacy_scrapes"]
    )


def chain_footprint(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each pharmacy chain's store count and market share per city."""
    return pharmacies.compute_chain_footprint(
        dedupe_pharmacy_listings(spark, input_dir)
    )


def match_pharmacy_zones(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign directory pharmacies, which have no coordinates, to zones by branch locality."""
    stores_df = dedupe_pharmacy_listings(spark, input_dir).select(*STORE_KEY)
    return pharmacies.assign_zones(stores_df, InputTables(spark, input_dir)["zones"])


def parse_store_addresses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse store addresses into house number or km mark, street, cross street and landmark."""
    stores_df = dedupe_pharmacy_listings(spark, input_dir).select(*STORE_KEY)
    return stores_df.withColumns(address_fields("address_key"))


def geocode_directory_listings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Geocode each directory pharmacy from its address and report the match precision.

    The branch locality narrows the search to a zone, since street names are not unique within a
    city. The optional ``address_points`` reference table is used if present in the input.
    """
    tables = InputTables(spark, input_dir)
    stores_df = pharmacies.stores(tables["pharmacy_scrapes"]).select(
        *STORE_KEY, "listing_id", "name"
    )
    addresses_df = pharmacies.assign_zones(stores_df, tables["zones"]).select(
        *stores_df.columns, "zone_id", F.col("address_key").alias("address")
    )
    address_points_df = tables["address_points"] if "address_points" in tables else None
    geocoded_df = geocoding.geocode(
        addresses_df, *map_tables(tables), tables["zones"], address_points_df
    )
    return geocoded_df.drop("address")
